"""Mix sources to target weights: exact block quotas dealt to output shards by a splitting tree.

Each source's documents are put in random order. The source gives its target in
words from that order, starting over when the target exceeds its size, and this
tape is cut into blocks of equal words. A tree splits all sources' block counts
among the output shards: every node draws, without replacement, the blocks of
its left half, so each shard gets equally many blocks and each source's blocks
are spread at random. Every shard is shuffled again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.draws import split_sample
from roadwatch.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], share: float, cap: float) -> list[float]:
    """Divide ``share`` times all sizes by weight; no target exceeds ``cap`` times its size.

    What a capped source cannot take goes to the others by weight, until none is
    above its cap.
    """
    targets, rest, open_ = [0.0] * len(sizes), share * sum(sizes), [k for k, s in enumerate(sizes) if s]
    while open_:
        unit = rest / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > cap * sizes[k]]
        for k in full or open_:
            targets[k] = float(cap * sizes[k]) if full else unit * weights[k]
        if not full:
            break
        rest -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets; shards differ by one block at most."""
    if shards == 1:
        return quotas[None, :]
    total, half = int(quotas.sum()), shards // 2
    left = split_sample(rng, quotas, total * half // shards)
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


@dataclass(frozen=True)
class MixPlan:
    """``sources``: source, source_size, target. ``blocks``: the hash range of ids in each block, and its shard."""

    sources: DataFrame
    blocks: DataFrame


def plan_mix(
    sized: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    cap: int = 2,
    shards: int = 24,
    blocks_per_shard: int = 16,
    seed: int = 0,
) -> MixPlan:
    """Plan the mix of ``sized`` documents (columns ``id``, ``source``, ``size`` in words).

    Sources in code-point order, null last, take the ``weights`` in turn. The
    table of sources comes to the driver: a name and a number for each.
    """
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = capped_targets(sizes, [weights[k % len(weights)] for k in range(len(found))], share, cap)
    per_block = sum(targets) / (shards * blocks_per_shard) or 1.0
    quotas = np.array([max(round(t / per_block), 1) if t else 0 for t in targets], np.int64)
    per_shard = split_quotas(quotas, shards, np.random.default_rng(seed))
    homes = [np.repeat(np.arange(shards), per_shard[:, k]).tolist() for k in range(len(found))]
    sources = spark.createDataFrame(
        [(r["source"], r["size"], t, int(q)) for r, t, q in zip(found, targets, quotas)],
        "source string, source_size long, target double, quota long",
    )
    homes = spark.createDataFrame(
        [(r["source"], b, h) for r, own in zip(found, homes) for b, h in enumerate(own)],
        "source string, block long, mix_shard int",
    )

    draws = sized.groupBy("source", order_of(F.col("id"), seed).alias("draw")).agg(F.sum("size").alias("size"))
    draws = staged(draws.withColumn("slice", F.shiftright("draw", 52)), "draws")  # 4,096 slices
    slices = draws.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    within = Window.partitionBy("source", "slice").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(within) - F.col("size") / 2
    placed = (
        _join_source(draws, slices, "slice")
        .withColumn("middle", middle)
        .transform(lambda df: _join_source(df, sources))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(cap - 1))))
        .withColumn("at", F.col("pass") * F.col("source_size") + F.col("middle"))
        .where("at < target")
        .withColumn("block", F.least(F.floor(F.col("at") * F.col("quota") / F.col("target")), F.col("quota") - 1))
        .groupBy("source", "pass", "block")
        .agg(F.min("draw").alias("first"), F.max("draw").alias("last"))
    )
    blocks = staged(_join_source(placed, homes, "block"), "blocks")
    return MixPlan(sources.drop("quota"), blocks.select("source", "pass", "first", "last", "mix_shard"))


def order_of(ids: Column, seed: int) -> Column:
    """A document's random place in its source."""
    return F.xxhash64(F.lit("mix"), F.lit(seed), ids)


def mixed(docs: DataFrame, plan: MixPlan, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """A row for each time the mix takes a row of ``docs``: ``doc``, all its columns as a struct, and its ``mix_shard``.

    ``turn`` is the row's random place in the shard. Documents that the mix leaves out
    have no row. Rows with equal ids in one source are taken alike.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(doc.alias("doc"), F.col(source_col).cast("string").alias("own"), order_of(F.col(id_col), seed).alias("draw"))
    fits = F.col("own").eqNullSafe(F.col("source")) & F.col("draw").between(F.col("first"), F.col("last"))
    return rows.join(plan.blocks, fits).select("doc", "mix_shard", F.xxhash64(F.lit("turn"), "draw", "pass").alias("turn"))


def shuffled_mix(taken: DataFrame) -> DataFrame:
    """The documents of each output shard together and in random order, over as many tasks as they need."""
    return taken.repartitionByRange("mix_shard", "turn").sortWithinPartitions("mix_shard", "turn").select("doc.*")


def _join_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Inner join on ``source``, null equal to null, and on the columns ``also``."""
    right = right.select(*[F.col(c).alias(f"_{c}") if c in ("source", *also) else F.col(c) for c in right.columns])
    match = F.col("source").eqNullSafe(F.col("_source"))
    for c in also:
        match &= F.col(c) == F.col(f"_{c}")
    return left.join(right, match).drop("_source", *[f"_{c}" for c in also])
