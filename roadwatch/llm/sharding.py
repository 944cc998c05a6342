"""A uniform shuffle into shards of exact size, by a hypergeometric exchange plan.

Rows are cut into blocks by a hash of their id. A matrix says how many rows each
block sends to each shard: it is drawn without replacement from the shards' free
places, so every row has the same chance of every place and the shards come out
at most one row apart. Each block then orders its rows at random and deals them
out by its row of the matrix; each shard orders what it receives at random again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.draws import split_sample

# Rows a task orders at once, in a block and in a piece of a shard.
ROWS_PER_TASK = 100_000
# Small tables are cut at least this fine, so that all cores take part.
MIN_BLOCKS = 64


def exchange_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; the columns' sums are at most one apart."""
    total = sum(block_rows)
    free = np.array([total // shards + (k < total % shards) for k in range(shards)], np.int64)
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for k, rows in enumerate(block_rows):
        matrix[k] = split_sample(rng, free, rows)
        free -= matrix[k]
    return matrix


def shuffled_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with a ``shard`` (from 0) and a gapless ``slot`` (from 0) in it.

    Rows are told apart by their id alone, so ids should differ; equal ids, null
    ones too, share a block but still take places of their own. Columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(id_col).alias("_id"))
    rows = ids.count()
    blocks = max(-(-rows // ROWS_PER_TASK), min(MIN_BLOCKS, rows), 1)
    counts = {r["_block"]: r["n"] for r in ids.groupBy(_part("block", seed, blocks)).agg(F.count("*").alias("n")).collect()}
    matrix = exchange_matrix([counts.get(k, 0) for k in range(blocks)], shards, seed)
    ends = spark.createDataFrame(
        [(k, row.tolist()) for k, row in enumerate(np.cumsum(matrix, axis=1))], "_block int, _ends array<bigint>"
    )

    pieces = max(-(-rows // (shards * ROWS_PER_TASK)), 1)
    held = (
        _dealt(ids, ends, seed, blocks)
        .groupBy("shard", _part("piece", seed, pieces))
        .agg(F.count("*").alias("n"))
        .orderBy("shard", "_piece")
        .collect()
    )
    starts, before, last = [], 0, None
    for r in held:
        before = before if r["shard"] == last else 0
        starts.append((r["shard"], r["_piece"], before))
        before, last = before + r["n"], r["shard"]
    offsets = spark.createDataFrame(starts, "shard int, _piece int, _start bigint")

    dealt = _dealt(docs.withColumn("_id", F.col(id_col)), ends, seed, blocks).withColumn("_piece", _part("piece", seed, pieces))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(_draw("slot", seed), "_id"))
    return (
        dealt.withColumn("_place", place)
        .join(F.broadcast(offsets), ["shard", "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .select(*[F.col(_quoted(c)) for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
    )


def _dealt(rows: DataFrame, ends: DataFrame, seed: int, blocks: int) -> DataFrame:
    """Each row's shard: its random place in its block, looked up in the block's row of the matrix."""
    place = F.row_number().over(Window.partitionBy("_block").orderBy(_draw("deal", seed), "_id"))
    return (
        rows.withColumn("_block", _part("block", seed, blocks))
        .withColumn("_place", place)
        .join(F.broadcast(ends), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
        .drop("_block", "_place", "_ends")
    )


def _draw(purpose: str, seed: int):
    return F.xxhash64(F.lit(purpose), F.lit(seed), "_id")


def _part(purpose: str, seed: int, parts: int):
    return F.pmod(_draw(purpose, seed), F.lit(parts)).cast("int").alias(f"_{purpose}")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
