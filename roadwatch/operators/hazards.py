"""Warnings for vehicles that drive towards a stopped one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.incidents import STOPPED_VEHICLE_INCIDENTS_SQL, stopped_vehicle_incidents
from roadwatch.operators.tracks import ROWS_PER_SLICE

WARNING_METRES = 8000
# Length of a cell in time. A stop lasts some minutes, so it lies in one or two.
CELL_SECONDS = 600


def hazard_warnings(
    reports: DataFrame, metres: int = WARNING_METRES, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """One row per stop and other vehicle that came towards it while it lasted.

    Stops are ``stopped_vehicle_incidents``. A vehicle comes towards one if it reports
    1 to ``metres`` short of it on the same carriageway, from the stop's first to its
    last time. ``warn_time`` is its first such report and ``distance`` the metres from
    there, the fewest if several share that time.

    Road and time are cut into cells as long as the warning distance and
    ``CELL_SECONDS``. A stop is put in all cells that it concerns and a report in its own,
    so reports only meet the stops near them, not all those of their road.
    """
    stops = stopped_vehicle_incidents(reports, rows_per_slice).select(
        "first_seq", F.col("vid").alias("stopped"), "xway", "dir", F.col("pos").alias("at"), "first_time", "last_time"
    )
    ahead = F.when(F.col("dir") == 0, -1).otherwise(1)
    near, far = F.col("at") + ahead, F.col("at") + ahead * metres
    metre_cell = F.explode(F.sequence(F.floor(F.least(near, far) / metres), F.floor(F.greatest(near, far) / metres)))
    second_cell = F.explode(F.sequence(F.floor(F.col("first_time") / CELL_SECONDS), F.floor(F.col("last_time") / CELL_SECONDS)))
    stops = stops.withColumn("metre_cell", metre_cell).withColumn("second_cell", second_cell)

    passing = reports.select(
        "vid",
        "xway",
        "dir",
        "time",
        "pos",
        F.floor(F.col("pos") / metres).alias("metre_cell"),
        F.floor(F.col("time") / CELL_SECONDS).alias("second_cell"),
    )
    distance = F.when(F.col("dir") == 0, F.col("at") - F.col("pos")).otherwise(F.col("pos") - F.col("at"))
    met = (
        passing.join(stops, ["xway", "dir", "metre_cell", "second_cell"])
        .where((F.col("vid") != F.col("stopped")) & F.col("time").between(F.col("first_time"), F.col("last_time")))
        .withColumn("distance", distance)
        .where(F.col("distance").between(1, metres))
    )
    first = met.groupBy("first_seq", "vid").agg(F.min(F.struct("time", "distance")).alias("first"))
    return first.select(
        "first_seq",
        "vid",
        F.col("first.time").cast("int").alias("warn_time"),
        F.col("first.distance").cast("int").alias("distance"),
    )


# What hazard_warnings returns, stated over the position_reports table.
HAZARD_WARNINGS_SQL = f"""
WITH stops AS ({STOPPED_VEHICLE_INCIDENTS_SQL}), met AS (
  SELECT first_seq, r.vid, time, CASE WHEN r.dir = 0 THEN s.pos - r.pos ELSE r.pos - s.pos END AS distance
  FROM stops s JOIN position_reports r
    ON s.xway = r.xway AND s.dir = r.dir AND s.vid <> r.vid AND r.time BETWEEN s.first_time AND s.last_time
)
SELECT first_seq, vid, CAST(min(time) AS INTEGER) AS warn_time, CAST(arg_min(distance, (time, distance)) AS INTEGER) AS distance
FROM met WHERE distance BETWEEN 1 AND {WARNING_METRES} GROUP BY first_seq, vid
"""
