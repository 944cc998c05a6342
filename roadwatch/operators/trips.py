"""Trips: what a vehicle drives in one go, and what follows from where trips begin and end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schemas import TRACK

# Vehicles report every 30 seconds while they drive.
TRIP_GAP = 60
# Spans of time in which reports are joined before their tracks meet as a whole.
PART_SECONDS = 900
# Sent by units without an id, so it stands for many vehicles at once.
PLACEHOLDER = "0"


def trips(reports: DataFrame, gap_seconds: int = TRIP_GAP) -> DataFrame:
    """One row per trip of a track: ``first`` and ``last`` report ``(time, seq, seg, pos)``.

    A trip ends where the next report of its track comes more than ``gap_seconds`` later.
    Of several reports at one time the earliest arrival counts, so copies and resent
    reports change nothing. The placeholder id has no trips.

    Reports are first joined to parts of trips within each ``PART_SECONDS``, which spreads a
    busy id over many tasks. Only the parts, a few per trip, then meet by track.
    """
    report = F.struct("time", "seq", "seg", "pos")
    # Its least value is the earliest arrival at the greatest time.
    from_end = F.struct((-F.col("time").cast("bigint")).alias("back"), "seq", "seg", "pos")
    driven = reports.where(F.col("vid") != PLACEHOLDER).withColumn("span", F.floor(F.col("time") / PART_SECONDS))
    # Hardly any reports can be joined where they are read, so they move before they are sorted and grouped.
    driven = driven.repartition(*TRACK, "span")
    together = F.session_window(F.timestamp_seconds("time"), f"{gap_seconds} seconds")
    parts = driven.groupBy(*TRACK, "span", together).agg(F.min(report).alias("first"), F.min(from_end).alias("end"))
    last = F.struct((-F.col("end.back")).cast("int").alias("time"), "end.seq", "end.seg", "end.pos")
    parts = parts.select(*TRACK, "first", last.alias("last"))
    until_gap = F.make_interval(secs=F.col("last.time") - F.col("first.time") + gap_seconds)
    trip = F.session_window(F.timestamp_seconds("first.time"), until_gap)
    ends = parts.groupBy(*TRACK, trip).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ends.select(*TRACK, "first", "last")


def trip_flows(reports: DataFrame, gap_seconds: int = TRIP_GAP) -> DataFrame:
    """Trips between every two segments of a carriageway, and their median duration."""
    flows = trips(reports, gap_seconds).groupBy(
        "xway", F.col("dir").cast("short").alias("dir"), F.col("first.seg").alias("from_seg"), F.col("last.seg").alias("to_seg")
    )
    seconds = F.col("last.time") - F.col("first.time")
    return flows.agg(F.count("*").alias("n_trips"), F.median(seconds).cast("double").alias("median_seconds"))


def _behind(direction: Column, first: Column, last: Column) -> Column:
    return F.when(direction == 0, last < first).otherwise(last > first)


def wrong_way_drives(reports: DataFrame, gap_seconds: int = TRIP_GAP) -> DataFrame:
    """Trips that end behind their start, as seen in the direction of their carriageway."""
    wrong = trips(reports, gap_seconds).where(_behind(F.col("dir"), F.col("first.pos"), F.col("last.pos")))
    return wrong.select(
        "vid",
        "xway",
        F.col("dir").cast("short").alias("dir"),
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        F.col("first.pos").alias("start_pos"),
        F.col("last.pos").alias("end_pos"),
    )


_TRIPS_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN time - lag(time) OVER t <= {TRIP_GAP} THEN 0 ELSE 1 END AS starts
  FROM position_reports WHERE vid <> '{PLACEHOLDER}' WINDOW t AS (PARTITION BY vid, xway, dir ORDER BY time, seq)
), b AS (
  SELECT *, sum(starts) OVER (PARTITION BY vid, xway, dir ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS trip FROM a
), trips AS (
  SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time,
         first(seg ORDER BY time, seq) AS from_seg, first(seg ORDER BY time DESC, seq) AS to_seg,
         first(pos ORDER BY time, seq) AS start_pos, first(pos ORDER BY time DESC, seq) AS end_pos
  FROM b GROUP BY vid, xway, dir, trip
)
"""
# What trip_flows returns, stated over the position_reports table.
TRIP_FLOWS_SQL = f"""{_TRIPS_SQL}
SELECT xway, dir, from_seg, to_seg, count(*) AS n_trips, CAST(median(end_time - start_time) AS DOUBLE) AS median_seconds
FROM trips GROUP BY xway, dir, from_seg, to_seg
"""
# What wrong_way_drives returns, stated over the position_reports table.
WRONG_WAY_DRIVES_SQL = f"""{_TRIPS_SQL}
SELECT vid, xway, dir, start_time, end_time, start_pos, end_pos
FROM trips WHERE CASE WHEN dir = 0 THEN end_pos < start_pos ELSE end_pos > start_pos END
"""
