"""Traffic jams: slow stretches of road that touch in place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.summaries import segment_traffic
from roadwatch.workspace import landed

INTERVAL_SECONDS = 300
SLOW_MPH = 40
_ROAD = ["xway", "dir"]


def traffic_jams(reports: DataFrame, slow_mph: float = SLOW_MPH) -> DataFrame:
    """One row per jam: its first and last interval, extent, cells and vehicles.

    A cell is a segment in an interval of ``segment_traffic``. It is slow if its mean speed
    is below ``slow_mph``. Slow cells of a carriageway touch if neither their segments nor
    their intervals are more than one apart, and cells that touch, also through others,
    belong together. They are a jam if at least two vehicles reported there.
    """
    slow = segment_traffic(reports, INTERVAL_SECONDS).where(F.col("avg_spd") < slow_mph).select(*_ROAD, "seg", "interval_start")
    cells = jam_cells(slow)
    interval = (F.floor(F.col("time") / INTERVAL_SECONDS) * INTERVAL_SECONDS).alias("interval_start")
    seen = reports.select(*_ROAD, "seg", interval, "vid").distinct()
    vehicles = cells.join(seen, [*_ROAD, "seg", "interval_start"]).select(*_ROAD, "jam", "vid").distinct()
    vehicles = vehicles.groupBy(*_ROAD, "jam").agg(F.count("*").alias("n_vehicles")).where("n_vehicles > 1")
    extent = cells.groupBy(*_ROAD, "jam").agg(
        F.max("interval_start").alias("last_start"),
        F.min("seg").alias("min_seg"),
        F.max("seg").alias("max_seg"),
        F.count("*").alias("n_cells"),
    )
    return extent.join(vehicles, [*_ROAD, "jam"]).select(
        *_ROAD,
        F.col("jam.interval_start").alias("first_start"),
        F.col("jam.seg").alias("first_seg"),
        "last_start",
        "min_seg",
        "max_seg",
        "n_cells",
        "n_vehicles",
    )


def jam_cells(slow: DataFrame) -> DataFrame:
    """The slow cells with ``jam``, the first cell ``(interval_start, seg)`` that each is linked to.

    Slow segments next to each other in one interval are one stretch from the start, so only
    stretches have to be linked.
    """
    along = Window.partitionBy(*_ROAD, "interval_start").orderBy("seg")
    starts = F.when(F.col("seg") - F.lag("seg").over(along) <= 1, 0).otherwise(1)
    cells = slow.withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(along)).drop("starts")
    ends = cells.groupBy(*_ROAD, "interval_start", "stretch").agg(F.min("seg").alias("low"), F.max("seg").alias("high"))
    ends = landed(ends.withColumn("jam", F.struct("interval_start", F.col("low").alias("seg"))), "stretches")

    before, after = ends.alias("a"), ends.alias("b")
    touch = (
        (F.col("a.xway") == F.col("b.xway"))
        & (F.col("a.dir") == F.col("b.dir"))
        & (F.col("a.interval_start") + INTERVAL_SECONDS == F.col("b.interval_start"))
        & (F.col("a.low") <= F.col("b.high") + 1)
        & (F.col("b.low") <= F.col("a.high") + 1)
    )
    links = before.join(after, touch).select("a.xway", "a.dir", F.col("a.jam").alias("one"), F.col("b.jam").alias("other"))
    named = ends.join(_joined(landed(links, "jam-links")), [*_ROAD, "jam"], "left").withColumn("jam", F.coalesce("least", "jam"))
    return cells.join(named.select(*_ROAD, "interval_start", "stretch", "jam"), [*_ROAD, "interval_start", "stretch"]).drop("stretch")


def _joined(links: DataFrame) -> DataFrame:
    """For every linked jam, the ``least`` that it is linked to over any number of links.

    In each round every name gives way to the least one that it is linked to, and that one's
    own successor is followed to the end, twice as far with each step.
    """
    ends = links.select(*_ROAD, F.col("one").alias("jam")).union(links.select(*_ROAD, F.col("other").alias("jam")))
    names = landed(ends.distinct().withColumn("least", F.col("jam")), "jams")
    while True:
        one = names.select(*_ROAD, F.col("jam").alias("one"), F.col("least").alias("of_one"))
        other = names.select(*_ROAD, F.col("jam").alias("other"), F.col("least").alias("of_other"))
        apart = links.join(one, [*_ROAD, "one"]).join(other, [*_ROAD, "other"]).where("of_one <> of_other")
        moves = apart.select(*_ROAD, F.greatest("of_one", "of_other").alias("least"), F.least("of_one", "of_other").alias("to"))
        moves = landed(moves.groupBy(*_ROAD, "least").agg(F.min("to").alias("to")), "jam-moves")
        if moves.isEmpty():
            return names
        while True:
            onward = moves.select(*_ROAD, F.col("least").alias("to"), F.col("to").alias("further"))
            followed = landed(moves.join(onward, [*_ROAD, "to"], "left"), "jam-moves")
            if followed.where("further is not null").isEmpty():
                break
            moves = followed.select(*_ROAD, "least", F.coalesce("further", "to").alias("to"))
        renamed = names.join(moves, [*_ROAD, "least"], "left")
        names = landed(renamed.select(*_ROAD, "jam", F.coalesce("to", "least").alias("least")), "jams")


# What traffic_jams returns, stated over the position_reports table.
TRAFFIC_JAMS_SQL = f"""
WITH RECURSIVE cell AS (
  SELECT xway, dir, seg, CAST(floor(time / {INTERVAL_SECONDS}) * {INTERVAL_SECONDS} AS BIGINT) AS t
  FROM position_reports GROUP BY ALL HAVING avg(spd) < {SLOW_MPH}
), reach AS (
  SELECT xway, dir, seg, t, t AS t0, seg AS seg0 FROM cell
  UNION
  SELECT b.xway, b.dir, b.seg, b.t, a.t0, a.seg0
  FROM reach a JOIN cell b ON a.xway = b.xway AND a.dir = b.dir AND abs(a.seg - b.seg) <= 1 AND abs(a.t - b.t) <= {INTERVAL_SECONDS}
), jam AS (
  SELECT xway, dir, seg, t, min((t0, seg0)) AS first FROM reach GROUP BY xway, dir, seg, t
), seen AS (
  SELECT j.xway, j.dir, j.first, count(DISTINCT vid) AS n FROM jam j JOIN position_reports r
    ON r.xway = j.xway AND r.dir = j.dir AND r.seg = j.seg AND r.time >= j.t AND r.time < j.t + {INTERVAL_SECONDS}
  GROUP BY ALL
)
SELECT xway, dir, first[1] AS first_start, first[2] AS first_seg, max(t) AS last_start, min(seg) AS min_seg,
       max(seg) AS max_seg, count(*) AS n_cells, any_value(n) AS n_vehicles
FROM jam JOIN seen USING (xway, dir, first) WHERE n > 1 GROUP BY xway, dir, first
"""
