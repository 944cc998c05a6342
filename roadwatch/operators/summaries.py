"""Summaries for planning: road load, zone passes by hour, lateness, and one notice per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.sections import AVG_SPEED_FINES_SQL, AVG_SPEED_LIMIT, ZONE_TRAVERSALS_SQL, avg_speed_fines, zone_traversals
from roadwatch.operators.speeding import SPEED_FINES_SQL, speed_fines

# The id that units without one send; it stands for many vehicles.
PLACEHOLDER_VID = "0"


def segment_traffic(reports: DataFrame, interval: int = 300) -> DataFrame:
    """Vehicles and mean speed of every road segment in each interval of event time.

    Rows are first summed up per vehicle, so a busy segment is spread over tasks.
    """
    start = (F.floor(F.col("time") / interval) * interval).cast("long").alias("interval_start")
    place = ["xway", "dir", "seg", "interval_start"]
    vehicles = reports.groupBy("xway", "dir", "seg", start, "vid").agg(F.sum("spd").alias("total"), F.count("spd").alias("n"))
    return vehicles.groupBy(*place).agg(
        F.count("*").alias("n_vehicles"), F.try_divide(F.sum("total").cast("double"), F.sum("n")).alias("avg_spd")
    )


def zone_pass_counts(reports: DataFrame) -> DataFrame:
    """Passes through the whole zone, and those fined, per expressway, direction and hour of the day of entry."""
    hour = F.pmod(F.floor(F.col("time1") / 3600), F.lit(24)).cast("int").alias("hour")
    passes = zone_traversals(reports)
    return passes.groupBy("xway", "dir", hour).agg(
        F.count("*").alias("n_passes"), F.count_if(F.col("mph") > AVG_SPEED_LIMIT).alias("n_fined")
    )


def lateness_profile(reports: DataFrame) -> DataFrame:
    """How many reports arrive how many minutes behind the newest event time received before them.

    The newest time is carried on in two steps: over the minutes of arrival, one
    row each, and within each minute.
    """
    arrivals = reports.groupBy("received_at").agg(F.max("time").alias("newest"))
    arrivals = arrivals.withColumn("minute", F.date_trunc("minute", "received_at"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = arrivals.groupBy("minute").agg(F.max("newest").alias("newest"))
    minutes = minutes.select("minute", F.max("newest").over(earlier).alias("until"))
    inside = Window.partitionBy("minute").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = arrivals.withColumn("inside", F.max("newest").over(inside)).join(minutes, "minute")
    seen = seen.select("received_at", F.greatest("inside", "until").alias("seen"))
    late = F.greatest(F.coalesce(F.col("seen") - F.col("time"), F.lit(0)), F.lit(0))
    counts = reports.select("received_at", "time").join(seen, "received_at")
    counts = counts.groupBy(F.floor(late / 60).cast("long").alias("minutes")).agg(F.count("*").alias("n_reports"))
    above = Window.orderBy(F.desc("minutes")).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("n_at_risk", F.sum("n_reports").over(above))


def fine_notices(reports: DataFrame) -> DataFrame:
    """All fines of each vehicle in one row; a report sent or stored again is one offence."""
    speeding = speed_fines(reports).where(F.col("vid") != PLACEHOLDER_VID).distinct()
    passes = avg_speed_fines(reports).where(F.col("vid") != PLACEHOLDER_VID)
    fines = speeding.select("vid", "spd", F.col("time").alias("first"), F.col("time").alias("last")).unionByName(
        passes.select(
            "vid",
            F.lit(None).cast("smallint").alias("spd"),
            F.least("time1", "time2").alias("first"),
            F.greatest("time1", "time2").alias("last"),
        )
    )
    return fines.groupBy("vid").agg(
        F.count("spd").alias("n_speed"),
        F.max("spd").alias("max_spd"),
        F.count_if(F.col("spd").isNull()).alias("n_avg"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )


# What the summaries return, stated over the position_reports table.
SEGMENT_TRAFFIC_SQL = """
SELECT xway, dir, seg, CAST(floor(time / 300.0) * 300 AS BIGINT) AS interval_start,
       count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_spd
FROM position_reports GROUP BY ALL
"""
ZONE_PASS_COUNTS_SQL = f"""
SELECT xway, dir, CAST(((CAST(floor(time1 / 3600.0) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
       count(*) AS n_passes, count(*) FILTER (mph > 60) AS n_fined
FROM ({ZONE_TRAVERSALS_SQL}) GROUP BY ALL
"""
LATENESS_PROFILE_SQL = """
WITH a AS (
  SELECT time, max(time) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM position_reports
), b AS (
  SELECT CAST(floor(greatest(coalesce(seen - time, 0), 0) / 60.0) AS BIGINT) AS minutes, count(*) AS n_reports FROM a GROUP BY ALL
)
SELECT minutes, n_reports, CAST(sum(n_reports) OVER (ORDER BY minutes DESC) AS BIGINT) AS n_at_risk FROM b
"""
FINE_NOTICES_SQL = f"""
WITH f AS (
  SELECT vid, spd, time AS first, time AS last FROM (SELECT DISTINCT * FROM ({SPEED_FINES_SQL}))
  UNION ALL
  SELECT vid, NULL, least(time1, time2), greatest(time1, time2) FROM ({AVG_SPEED_FINES_SQL})
)
SELECT vid, count(spd) AS n_speed, max(spd) AS max_spd, count(*) - count(spd) AS n_avg,
       min(first) AS first_time, max(last) AS last_time
FROM f WHERE vid <> '0' GROUP BY vid
"""
