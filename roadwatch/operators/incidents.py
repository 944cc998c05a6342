"""Stopped vehicles as incidents: one row per stop instead of one alert per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.accidents import sliding_count_window
from roadwatch.operators.tracks import ROWS_PER_SLICE
from roadwatch.schemas import TRACK


def stopped_vehicle_incidents(reports: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """One row per run of equal positions of a track that raises an alert.

    A run alerts if it has four reports, or three and the track goes on. Only
    reports that repeat their predecessor's position, and those that end such a
    run, are put in order again: few, even in a track that many vehicles share.
    """
    windows = sliding_count_window(reports, rows_per_slice=rows_per_slice)
    stays = F.coalesce(F.col("pos") == F.col("w3.pos"), F.lit(False))
    ends = ~stays & (F.col("w1.pos") == F.col("w2.pos")) & (F.col("w2.pos") == F.col("w3.pos"))
    steps = windows.select(*TRACK, "seq", "time", F.col("w3").alias("before"), stays.alias("stays"), ends.alias("ends"))
    steps = steps.where(F.col("stays") | F.col("ends"))
    in_track = Window.partitionBy(*TRACK).orderBy("seq", "before.seq")
    starts = ~F.coalesce(F.lag("seq").over(in_track) == F.col("before.seq"), F.lit(False)) | ~F.coalesce(
        F.lag("stays").over(in_track), F.lit(False)
    )
    runs = steps.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_track))
    first = F.min("before")
    return (
        runs.groupBy(*TRACK, "run")
        .agg(
            first.alias("first"),
            F.min(F.when(F.col("stays"), F.col("time"))).alias("least"),
            F.max(F.when(F.col("stays"), F.col("time"))).alias("greatest"),
            (F.count_if("stays") + 1).alias("n_reports"),
            F.max("ends").alias("goes_on"),
        )
        .where((F.col("n_reports") >= 4) | ((F.col("n_reports") == 3) & F.col("goes_on")))
        .select(
            F.col("first.seq").cast("long").alias("first_seq"),
            "vid",
            "xway",
            F.col("dir").cast("smallint").alias("dir"),
            F.col("first.seg").cast("smallint").alias("seg"),
            F.col("first.pos").cast("int").alias("pos"),
            F.least("first.time", "least").cast("int").alias("first_time"),
            F.greatest("first.time", "greatest").cast("int").alias("last_time"),
            "n_reports",
        )
    )


# What stopped_vehicle_incidents returns, stated over the position_reports table.
STOPPED_VEHICLE_INCIDENTS_SQL = """
WITH a AS (
  SELECT *, row_number() OVER t AS n, lag(pos) OVER t AS before, count(*) OVER (PARTITION BY vid, xway, dir) AS size
  FROM position_reports WINDOW t AS (PARTITION BY vid, xway, dir ORDER BY seq)
), b AS (
  SELECT *, sum(CASE WHEN pos = before THEN 0 ELSE 1 END) OVER (PARTITION BY vid, xway, dir ORDER BY n) AS run FROM a
)
SELECT min(seq) AS first_seq, vid, xway, CAST(dir AS SMALLINT) AS dir, CAST(arg_min(seg, n) AS SMALLINT) AS seg,
       CAST(min(pos) AS INTEGER) AS pos, CAST(min(time) AS INTEGER) AS first_time,
       CAST(max(time) AS INTEGER) AS last_time, count(*) AS n_reports
FROM b GROUP BY vid, xway, dir, run, size
HAVING count(*) >= 4 OR (count(*) = 3 AND max(n) < size)
"""
