"""Jobs over a folder of landed tables, one function per published result.

Each job takes a SparkSession and the folder that holds the landed Parquet
tables (``position_reports``, ``report_lines``, ``upload_lines``) and returns
its result as a DataFrame. Jobs that write files or tables put them in a fresh
folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.accidents import EVENT_ORDER, accidents
from roadwatch.operators.hazards import hazard_warnings
from roadwatch.operators.incidents import stopped_vehicle_incidents
from roadwatch.operators.forecast import speed_forecast
from roadwatch.operators.jams import traffic_jams
from roadwatch.operators.sections import (
    SHORT_SESSION_GAP,
    avg_speed_fines,
    section_speeds,
    session_endpoints,
    zone_sessions,
    zone_traversals,
)
from roadwatch.operators.speeding import speed_fines
from roadwatch.operators.summaries import fine_notices, lateness_profile, segment_traffic, zone_pass_counts
from roadwatch.operators.tracks import vehicle_tracks
from roadwatch.operators.trips import trip_flows, wrong_way_drives
from roadwatch.plans.archive import load_archive
from roadwatch.plans.runs import (
    land_reports,
    quarantine_uploads,
    traffic_run,
    traffic_table_run,
    upload_results_after_quarantine,
)
from roadwatch.schemas import ACCIDENTS_FILE, AVG_SPEED_FINES_FILE, SPEED_FINES_FILE
from roadwatch.sources.lines import ingest_reports
from roadwatch.sources.results import write_results
from roadwatch.workspace import new_run_folder


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed position reports, in arrival order ``seq``."""
    return load_table(spark, tables_dir, "position_reports")


def gateway_lines(spark: SparkSession, tables_dir: str, table: str = "report_lines") -> DataFrame:
    """Gateway text lines as ``(seq, line)``, with ``seq`` the line's arrival id."""
    return load_table(spark, tables_dir, table).select(F.col("line_id").alias("seq"), "line")


def published(result: DataFrame, file_name: str) -> DataFrame:
    """Land a result, write its text file from the landed rows, and return those rows.

    The file is one headerless ``file_name`` in the run's folder.
    """
    landed, folder = land_reports(result, file_name.partition(".")[0])
    write_results({file_name: landed}, f"{folder}-file")
    return landed


def run_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fine per report above 90 mph, written as ``speedfines.csv`` too."""
    return published(speed_fines(position_reports(spark, tables_dir)), SPEED_FINES_FILE)


def run_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fine per zone pass over 52-56 averaging more than 60 mph, written as ``avgspeedfines.csv`` too."""
    return published(avg_speed_fines(position_reports(spark, tables_dir)), AVG_SPEED_FINES_FILE)


def run_avg_speed_fines_short_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines with passes split by gaps of more than 60 s."""
    return avg_speed_fines(position_reports(spark, tables_dir), gap_seconds=SHORT_SESSION_GAP)


def run_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped-vehicle alerts: three equal positions, then any fourth report; written as ``accidents.csv`` too."""
    return published(accidents(position_reports(spark, tables_dir)), ACCIDENTS_FILE)


def run_accidents_four_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped-vehicle alerts that need all four positions equal."""
    return accidents(position_reports(spark, tables_dir), matching=4)


def run_accidents_event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped-vehicle alerts with tracks ordered by event time, then arrival."""
    return accidents(position_reports(spark, tables_dir), order_by=EVENT_ORDER)


def run_stopped_vehicle_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop of a vehicle that raised alerts."""
    return stopped_vehicle_incidents(position_reports(spark, tables_dir))


def run_hazard_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that drove towards a stopped one while it stood, 8 km away at most."""
    return hazard_warnings(position_reports(spark, tables_dir))


def run_traffic_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow stretches of road that touch in place and time, joined into jams."""
    return traffic_jams(position_reports(spark, tables_dir))


def run_speed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed of every segment in each five minutes of the second day, beside its forecast."""
    return speed_forecast(position_reports(spark, tables_dir))


def run_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between every two segments, with their median duration."""
    return trip_flows(position_reports(spark, tables_dir))


def run_wrong_way_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips against the direction of their carriageway."""
    return wrong_way_drives(position_reports(spark, tables_dir))


def run_report_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new archive of all landed reports, gateway lines and uploads, each report once."""
    folder = new_run_folder(spark, "archive")
    lines, uploads = gateway_lines(spark, tables_dir), load_table(spark, tables_dir, "upload_lines")
    return load_archive(position_reports(spark, tables_dir), lines, uploads, f"{folder}/reports", f"{folder}/quarantine")


def run_segment_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and mean speed of every segment in each five minutes."""
    return segment_traffic(position_reports(spark, tables_dir))


def run_zone_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone passes per expressway, direction and hour of the day."""
    return zone_pass_counts(position_reports(spark, tables_dir))


def run_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports by the minutes that they arrive late."""
    return lateness_profile(position_reports(spark, tables_dir))


def run_fine_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice per fined vehicle."""
    return fine_notices(position_reports(spark, tables_dir))


def run_vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report count of every track."""
    return vehicle_tracks(position_reports(spark, tables_dir))


def run_zone_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes of each track through segments 52-56."""
    return zone_sessions(position_reports(spark, tables_dir))


def run_session_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least- and greatest-position reports of every zone pass."""
    return session_endpoints(position_reports(spark, tables_dir))


def run_section_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed of every zone pass, before any limit."""
    return section_speeds(position_reports(spark, tables_dir))


def run_zone_traversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pass that spans the whole zone, whatever its speed."""
    return zone_traversals(position_reports(spark, tables_dir))


def run_ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway lines parsed strictly and written as the typed report table."""
    path = new_run_folder(spark, "ingested-reports")
    ingest_reports(gateway_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_quarantine_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded lines validated: reports landed, malformed lines quarantined."""
    run = new_run_folder(spark, "upload-quarantine")
    lines = load_table(spark, tables_dir, "upload_lines")
    _, quarantine = quarantine_uploads(lines, f"{run}/reports", f"{run}/quarantine")
    return quarantine


def run_traffic_table_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three result files from the typed report table."""
    out = new_run_folder(spark, "traffic-table-run")
    return traffic_table_run(position_reports(spark, tables_dir), out)


def run_traffic_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three result files from the gateways' text lines."""
    out = new_run_folder(spark, "traffic-run")
    return traffic_run(gateway_lines(spark, tables_dir), out)


def run_traffic_upload_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text entry point on hand-uploaded lines; fails on a malformed line."""
    out = new_run_folder(spark, "traffic-upload-run")
    return traffic_run(gateway_lines(spark, tables_dir, "upload_lines"), out)


def run_upload_results_after_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three result files from uploaded lines, malformed lines set aside."""
    run = new_run_folder(spark, "upload-results")
    lines = load_table(spark, tables_dir, "upload_lines")
    return upload_results_after_quarantine(
        lines, f"{run}/out", f"{run}/reports", f"{run}/quarantine"
    )
