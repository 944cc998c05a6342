"""Approximate nearest neighbours: an NN-descent graph and greedy search over it.

The graph holds each vector's nearest others found so far. It starts from
neighbours in sort orders along random directions and improves by NN-descent
(Dong et al., 2011): two vectors with a common neighbour are likely near each
other, so every round joins the neighbours of each vector with their vectors,
compares them among themselves and keeps the nearest, until few lists change.
Only pairs with a neighbour that is new since the last round are compared. A
search walks the graph from the nearest vectors it knows to their neighbours
until no nearer ones turn up. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.staging import Rewritten, staged

# Neighbours of a node; fresh ones came with the last round.
NEAR = "array<struct<d: float, id: bigint, fresh: boolean>>"


class Settings:
    """How thorough graph and search are."""

    neighbours = 40  # of each vector in the graph
    linked_back = 32  # vectors that name it, nearest first, that a round adds
    orders = 4  # random sort orders to start from
    block = 512  # vectors compared with each other in a sort order
    settled = 0.001  # share of new neighbours in a round of NN-descent that is the last
    pool = 256  # nearest vectors that a search remembers
    steps = 7  # of a search at least; each visits the neighbours of `width` vectors
    width = 40
    entries = 64  # vectors where a search for an unknown vector starts


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id``, ``vector`` without null, zero and non-finite vectors, of the most common length, each row once."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0)).distinct()


def neighbour_graph(nodes: DataFrame, settings: type[Settings] = Settings) -> DataFrame:
    """Each node's nearest others: ``id``, ``near`` (distance, id and whether it is fresh, nearest first)."""
    nodes = staged(nodes.select("id", "vector").mapInArrow(_compact, "id long, code binary"), "codes")
    count = nodes.count()
    parts = max(-(-count // (settings.block * 8)), 1)
    starts = [
        nodes.mapInArrow(_ordered(k), "id long, code binary, place double")
        .repartitionByRange(parts, "place")
        .sortWithinPartitions("place", "id")
        .mapInArrow(_near_in_block(settings.block, settings.neighbours), f"id long, near {NEAR}")
        for k in range(settings.orders)
    ]
    table, fresh_ones = Rewritten("graph"), F.filter("near", lambda x: x["fresh"])
    graph = table.staged(_merged(reduce(DataFrame.union, starts), settings.neighbours))
    fresh = count * settings.neighbours if count > settings.block else 0
    while fresh > settings.settled * count * settings.neighbours:
        met = _meetings(graph, nodes, settings).mapInArrow(_introduced(settings.neighbours), f"id long, near {NEAR}")
        known = F.transform("near", lambda x: x.withField("fresh", F.lit(False)))
        graph = table.staged(_merged(graph.select("id", known.alias("near")).union(met), settings.neighbours))
        fresh = graph.agg(F.sum(F.size(fresh_ones))).first()[0]
    return graph


def _compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as a scale (float32) and one signed byte per component, for building the graph."""
    for batch in batches:
        x = _matrix(batch.column(1), len(batch))
        scale = (np.abs(x).max(axis=1, initial=0) / 127).astype(np.float32)
        code = np.rint(x / np.maximum(scale, 1e-30)[:, None]).clip(-127, 127).astype(np.int8)
        codes = [s.tobytes() + c.tobytes() for s, c in zip(scale, code)]
        yield pa.record_batch([batch.column(0), pa.array(codes, pa.binary())], names=["id", "code"])


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(rows, -1) if rows else flat.reshape(0, 1)


def _expanded(codes: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    return raw[:, 4:] * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _distances(x: np.ndarray) -> np.ndarray:
    square = np.einsum("ij,ij->i", x, x)
    d = np.maximum(square[:, None] + square[None] - 2 * (x @ x.T), 0)
    np.fill_diagonal(d, np.inf)
    return d


def _ordered(seed: int):
    """Place vectors along a random direction inside cells cut by other random directions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _expanded(batch.column(1).to_pylist()) if len(batch) else np.zeros((0, 1), np.float32)
            along = x @ np.random.default_rng(seed).standard_normal((x.shape[1], 6)).astype(np.float32)
            cell = (along[:, :5] > 0) @ (1 << np.arange(5))
            inside = np.arctan(along[:, 5].astype(np.float64)) / np.pi + 0.5
            yield pa.record_batch([*batch.columns, pa.array(cell + inside)], names=["id", "code", "place"])

    return place


def _near_in_block(block: int, keep: int):
    """The nearest others of each vector among those next to it in the sort order."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block):
                # The last block reaches back, so that it is a full one too.
                part = batch.slice(max(min(start, len(batch) - block), 0), block)
                ids, d = part.column(0).to_numpy(), _distances(_expanded(part.column(1).to_pylist()))
                near, others = _smallest(d, ids, keep)
                owner = np.repeat(ids, near.shape[1])
                yield _lists(owner, near.ravel(), others.ravel(), np.ones(near.size, bool))

    return near


def _smallest(d: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    keep = min(keep, len(ids) - 1)
    chosen = np.argpartition(d, keep, axis=1)[:, :keep] if keep else np.zeros((len(ids), 0), int)
    return np.take_along_axis(d, chosen, 1), ids[chosen]


def _lists(to: np.ndarray, d: np.ndarray, other: np.ndarray, fresh: np.ndarray) -> pa.RecordBatch:
    """One list for each run of equal nodes in ``to``."""
    first = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else np.zeros(0, int)
    columns = [pa.array(d.astype(np.float32)), pa.array(other), pa.array(fresh)]
    near = pa.StructArray.from_arrays(columns, ["d", "id", "fresh"])
    offsets = pa.array(np.append(first, len(to)).astype(np.int32))
    return pa.record_batch([pa.array(to[first]), pa.ListArray.from_arrays(offsets, near)], names=["id", "near"])


def _nearest(to: np.ndarray, d: np.ndarray, other: np.ndarray, fresh: np.ndarray, keep: int) -> pa.RecordBatch:
    """Lists of the nearest distinct others of each node; one known before is not fresh."""
    order = np.lexsort((d, fresh, other, to))
    to, d, other, fresh = (x[order] for x in (to, d, other, fresh))
    once = np.ones(len(to), bool)
    once[1:] = (to[1:] != to[:-1]) | (other[1:] != other[:-1])
    to, d, other, fresh = (x[once] for x in (to, d, other, fresh))
    order = np.lexsort((other, d, to))
    to, d, other, fresh = (x[order] for x in (to, d, other, fresh))
    near = np.arange(len(to)) - np.searchsorted(to, to) < keep
    return _lists(*(x[near] for x in (to, d, other, fresh)))


def _merged(lists: DataFrame, keep: int) -> DataFrame:
    """All lists of each node as one, cut to the nearest."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(1)
            to = np.repeat(batch.column(0).to_numpy(), near.value_lengths().to_numpy())
            d, other, fresh = (near.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
            yield _nearest(to, d, other, fresh, keep)

    gathered = lists.groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near"))
    return gathered.mapInArrow(merge, f"id long, near {NEAR}")


def _meetings(graph: DataFrame, nodes: DataFrame, settings: type[Settings]) -> DataFrame:
    """For each node, its neighbours and the nearest that name it, with their vectors and their own reach.

    Nodes without a fresh one among these are left out.
    """
    reach = F.col("near")[F.size("near") - 1]["d"]
    named = graph.select("id", F.explode("near").alias("other"))
    back = named.select(F.col("other.id").alias("host"), F.col("id").alias("guest"), "other.fresh", F.col("other.d").alias("d"))
    rank = F.row_number().over(Window.partitionBy("host").orderBy("d", "guest"))
    back = back.withColumn("rank", rank).where(F.col("rank") <= settings.linked_back).select("host", "guest", "fresh")
    ahead = named.select(F.col("id").alias("host"), F.col("other.id").alias("guest"), "other.fresh")
    met = ahead.union(back).groupBy("host").agg(F.collect_set(F.struct("guest", "fresh")).alias("guests"))
    met = met.where(F.exists("guests", lambda g: g["fresh"])).select("host", F.inline("guests"))
    guests = nodes.join(graph.select("id", reach.alias("reach")), "id").withColumnRenamed("id", "guest")
    met = met.join(guests, "guest").select("host", F.struct("guest", "reach", "code", "fresh").alias("with"))
    return met.groupBy("host").agg(F.collect_list("with").alias("guests"))


def _introduced(keep: int):
    """Compare the guests of each node with the fresh ones; tell each of those nearer than it had."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                lists = batch.column(1).slice(start, 256)
                ids, reach, codes, fresh = (lists.flatten().field(k) for k in range(4))
                x, ids, reach = _expanded(codes.to_pylist()), ids.to_numpy(), reach.to_numpy()
                fresh = fresh.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().to_numpy())
                to, d, other = [], [], []
                for a, b in zip([0, *ends], ends):
                    near, new = _distances(x[a:b]), fresh[a:b]
                    wanted = (near < reach[a:b, None]) & (new[:, None] | new) & (ids[a:b, None] != ids[a:b])
                    row, column = np.nonzero(wanted)
                    to.append(ids[a:b][row])
                    other.append(ids[a:b][column])
                    d.append(near[row, column])
                to, d, other = map(np.concatenate, (to, d, other))
                yield _nearest(to, d, other, np.ones(len(to), bool), keep)

    return introduce


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: type[Settings] = Settings,
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries`` (same columns).

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``, the Euclidean
    distance in double precision; ties go to the smaller id. A row is no neighbour
    of the query with its own id. Null, zero and non-finite vectors take no part;
    a row stored more than once counts once.
    """
    rows = usable_vectors(table, id_col, vector_col)
    # Of equal vectors, no more than the first few can be among the nearest; one of these may be the query.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = staged(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1), "first-copies")
    nodes = first.where("copy = 1").select("id", "vector")
    copies = first.select("vector", F.col("id").alias("vec_id")).join(nodes, "vector").select(F.col("id").alias("node"), "vec_id")

    asked = usable_vectors(queries, id_col, vector_col).withColumnRenamed("id", "query_id")
    asked = asked.join(nodes.withColumnRenamed("id", "node"), "vector", "left")
    found = search_graph(neighbour_graph(nodes, settings), nodes, staged(asked, "queries"), settings, k + 1)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        found.select("query_id", F.col("id").alias("node"), F.col("d").alias("score"))
        .join(copies, "node")
        .where("vec_id <> query_id")
        .withColumn("rank", place)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_graph(
    graph: DataFrame, nodes: DataFrame, queries: DataFrame, settings: type[Settings] = Settings, nearest: int = 11
) -> DataFrame:
    """The nearest nodes found for each query: ``query_id``, ``id``, ``d``.

    ``queries`` has ``query_id``, ``vector`` and ``node``, the query's own node if
    it has one. A search starts there and at a few fixed nodes, and goes on until
    the ``nearest`` nodes of no query change.
    """
    pairs = graph.select("id", F.explode("near.id").alias("link"))
    links = staged(pairs.union(pairs.select("link", "id")).distinct(), "graph-links")
    entries = [r["id"] for r in nodes.select("id").orderBy(F.xxhash64("id")).limit(settings.entries).collect()]
    starts = F.array_distinct(F.array_compact(F.array("node", *map(F.lit, entries))))
    pool = _scored(queries.select("query_id", F.explode(starts).alias("id")), nodes, queries)
    table = Rewritten("pool")
    pool = table.staged(_best(pool.withColumn("seen", F.lit(False)), settings.pool))
    step, rank = 0, F.row_number().over(Window.partitionBy("query_id").orderBy("d", "id"))
    # Each step visits the nearest nodes not seen yet, so any of them left is new.
    while step < settings.steps or not pool.withColumn("rank", rank).where((F.col("rank") <= nearest) & ~F.col("seen")).isEmpty():
        step += 1
        turn = F.row_number().over(Window.partitionBy("query_id", "seen").orderBy("d", "id"))
        pool = pool.withColumn("visit", ~F.col("seen") & (turn <= settings.width))
        reached = pool.where("visit").join(links, "id").select("query_id", F.col("link").alias("id")).distinct()
        reached = _scored(reached, nodes, queries).withColumn("seen", F.lit(False))
        known = pool.select("query_id", "id", "d", (F.col("seen") | F.col("visit")).alias("seen"))
        pool = table.staged(_best(known.union(reached), settings.pool))
    return pool.select("query_id", "id", "d")


def _scored(pairs: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``d``, the distance between query and node, to pairs of their ids."""
    both = pairs.join(nodes, "id").join(queries.select("query_id", F.col("vector").alias("asked")), "query_id")
    gaps = F.zip_with("vector", "asked", lambda x, y: x.cast("double") - y.cast("double"))
    return both.select("query_id", "id", F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda t, x: t + x * x)).alias("d"))


def _best(pool: DataFrame, keep: int) -> DataFrame:
    """The nearest nodes of each query, once each; a node seen before stays seen."""
    once = pool.groupBy("query_id", "id").agg(F.min("d").alias("d"), F.max("seen").alias("seen"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("d", "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= keep).drop("rank")
