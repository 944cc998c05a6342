"""Forecasts of the mean speed of road segments, five minutes ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.workspace import landed

INTERVAL_SECONDS = 300
# Traffic that reaches a segment in the next interval was seen at most this many segments before it.
REACH_SEGMENTS = 9
# How many reports a segment's own past counts for beside the traffic on its way there, ...
PAST_WEIGHT = 1
# ... and how many reports all roads' past counts for beside the segment's own.
ROADS_WEIGHT = 500
# Expected where nothing was reported before.
UNKNOWN_MPH = 60.0


def speed_forecast(reports: DataFrame, since: int = 86_400) -> DataFrame:
    """The mean speed of each segment and interval from ``since`` on, and what was expected before it began.

    Drivers keep their speed. So a segment's forecast is the mean speed of the reports
    that the previous interval brought from the segment and the nine that lead to it,
    drawn towards the segment's mean so far, which is drawn towards that of all roads.
    Reports of the forecast interval or later have no part in it. Late ones count in the
    interval of their time, and copies and resent reports count like any other.
    """
    start = (F.floor(F.col("time") / INTERVAL_SECONDS) * INTERVAL_SECONDS).cast("long").alias("interval_start")
    cells = reports.groupBy("xway", "dir", "seg", start).agg(F.sum("spd").alias("total"), F.count("spd").alias("n"))
    cells = landed(cells.where("n > 0"), "segment-speeds")
    place = ["xway", "dir", "seg", "interval_start"]

    ahead = F.explode(F.sequence(F.lit(0), F.lit(REACH_SEGMENTS)))
    coming = cells.where(F.col("interval_start") >= since - INTERVAL_SECONDS).withColumn("ahead", ahead)
    coming = coming.groupBy(
        "xway",
        "dir",
        F.when(F.col("dir") == 0, F.col("seg") + F.col("ahead")).otherwise(F.col("seg") - F.col("ahead")).alias("seg"),
        (F.col("interval_start") + INTERVAL_SECONDS).alias("interval_start"),
    ).agg(F.sum("total").alias("coming_total"), F.sum("n").alias("coming_n"))

    # One row an interval, however many reports there are.
    before = Window.orderBy("interval_start").rowsBetween(Window.unboundedPreceding, -1)
    roads = cells.groupBy("interval_start").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    roads_mph = F.coalesce(F.sum("total").over(before) / F.sum("n").over(before), F.lit(UNKNOWN_MPH))
    roads = roads.select("interval_start", roads_mph.alias("roads_mph"))

    before = before.partitionBy("xway", "dir", "seg")
    past = cells.withColumns({"past_total": F.sum("total").over(before), "past_n": F.sum("n").over(before)})
    known = past.where(F.col("interval_start") >= since).join(roads, "interval_start").join(coming, place, "left").na.fill(0)
    past_mph = (F.col("past_total") + ROADS_WEIGHT * F.col("roads_mph")) / (F.col("past_n") + ROADS_WEIGHT)
    forecast = (F.col("coming_total") + PAST_WEIGHT * past_mph) / (F.col("coming_n") + PAST_WEIGHT)
    return known.select(*place, (F.col("total") / F.col("n")).alias("avg_spd"), forecast.alias("forecast"))


SPEED_FORECAST_SQL = """
WITH cells AS (
  SELECT xway, dir, seg, CAST(floor(time / 300.0) * 300 AS BIGINT) AS interval_start,
         CAST(sum(spd) AS DOUBLE) AS total, count(spd) AS n
  FROM position_reports GROUP BY ALL HAVING count(spd) > 0
), roads AS (
  SELECT a.interval_start, coalesce(sum(b.total) / sum(b.n), 60) AS mph
  FROM (SELECT DISTINCT interval_start FROM cells WHERE interval_start >= 86400) a
  LEFT JOIN cells b ON b.interval_start < a.interval_start GROUP BY ALL
), past AS (
  SELECT a.xway, a.dir, a.seg, a.interval_start, a.total / a.n AS avg_spd,
         coalesce(sum(b.total), 0) AS past_total, coalesce(sum(b.n), 0) AS past_n,
         coalesce(sum(b.total) FILTER (b.interval_start = a.interval_start - 300), 0) AS here_total,
         coalesce(sum(b.n) FILTER (b.interval_start = a.interval_start - 300), 0) AS here_n
  FROM cells a LEFT JOIN cells b
    ON b.xway = a.xway AND b.dir = a.dir AND b.seg = a.seg AND b.interval_start < a.interval_start
  WHERE a.interval_start >= 86400 GROUP BY ALL
), behind AS (
  SELECT a.xway, a.dir, a.seg, a.interval_start, sum(b.total) AS total, sum(b.n) AS n
  FROM past a JOIN cells b ON b.xway = a.xway AND b.dir = a.dir AND b.interval_start = a.interval_start - 300
    AND CASE WHEN a.dir = 0 THEN a.seg - b.seg ELSE b.seg - a.seg END BETWEEN 1 AND 9
  GROUP BY ALL
)
SELECT xway, dir, seg, interval_start, avg_spd,
       (here_total + coalesce(behind.total, 0) + (past_total + 500 * mph) / (past_n + 500))
         / (here_n + coalesce(behind.n, 0) + 1) AS forecast
FROM past JOIN roads USING (interval_start) LEFT JOIN behind USING (xway, dir, seg, interval_start)
"""
