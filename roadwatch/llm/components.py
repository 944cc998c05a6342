"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.staging import Rewritten

# A node with more than this share of all links is looked up in a broadcast table, which so has fewer than 1,000 rows.
HOT_SHARE = 0.001


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked node reaches: columns ``node``, ``component``.

    Alternates the two star steps of Kiveris et al. (2014): every node hands its
    greater neighbours, then its smaller ones, to its least neighbour. Each
    round is a few aggregations and joins over the links, written to the
    shared folder; long chains shrink by a constant factor a round. The links of
    a node that very many name are not brought together. A component's least
    node is not listed itself. Links with a null end and links of a node with
    itself count for nothing.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    table, half, least = Rewritten("links"), Rewritten("links"), Rewritten("least-neighbours")
    edges = table.staged(edges)
    before = _fingerprint(edges)
    while before[0]:
        # A node without smaller neighbours is the least one around it, and its links stay.
        large = _with_least(edges, "v", before[0], least).select("u", F.coalesce("least", "v").alias("v"))
        large = half.staged(large.distinct())
        small = _with_least(large, "u", before[0], least)
        moved = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u > v")
        edges = table.staged(moved.distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _with_least(edges: DataFrame, end: str, count: int, table: Rewritten) -> DataFrame:
    """Add ``least``, the least smaller neighbour of the node at one ``end``; null if it has none.

    The nodes are written to ``table`` first, so that a round's plan stays small.
    """
    nodes = edges.select("u", "v", F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(
        F.min(F.when(F.col("node") == F.col("u"), F.col("v"))).alias("least"),
        F.count_if(F.col("node") == F.col(end)).alias("links"),
    )
    nodes = table.staged(nodes.withColumnRenamed("node", end))
    hot = nodes.where(F.col("links") > count * HOT_SHARE).drop("links")
    of_hot = edges.join(F.broadcast(hot), end)
    rest = edges.join(F.broadcast(hot.select(end)), end, "left_anti")
    return of_hot.unionByName(rest.join(nodes.drop("links"), end))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
