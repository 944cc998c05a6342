"""Running the streaming jobs: sinks, checkpoints and exactly-once outputs.

Every streaming query has its own checkpoint folder, so it resumes after a
stop exactly where it left off; one that starts with a new checkpoint replaces
the output of earlier runs (``roadwatch.streaming.outputs``).

- Speeding fines and stopped-vehicle alerts only ever grow. They go to file
  sinks in append mode, whose commit log makes each micro-batch visible once.
- Average-speed fines change as late reports merge sessions. The aggregation
  runs in complete mode with no watermark, so no report is ever late and
  every session stays open until the input ends; each micro-batch replaces
  the fines file with the full current set, an idempotent write.
- Text is parsed once: every micro-batch of arriving files lands in a typed
  table under its batch id, in one step, and all results read that table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.sections import (
    AVG_SPEED_LIMIT,
    SESSION_GAP,
    ZONE_BEGIN,
    ZONE_END,
    avg_speed_fines,
)
from roadwatch.operators.speeding import speed_fines
from roadwatch.schemas import ACCIDENTS_FILE, AVG_SPEED_FINES_FILE, REPORT_SCHEMA, SPEED_FINES_FILE
from roadwatch.sources.lines import ingest_reports, quarantine_lines, read_files
from roadwatch.sources.results import format_lines, write_single_file
from roadwatch.streaming.accidents import PERIOD_ORIGIN, period_event_time, stream_accidents
from roadwatch.streaming.outputs import current_run, open_run
from roadwatch.streaming.sources import report_stream
from roadwatch.workspace import exists, hadoop_path, read_text, replace_text

AVAILABLE_NOW = {"availableNow": True}


def start_append(
    result: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream's rows to Parquet files; ``read_output`` reads them."""
    return _start_files(result, open_run(result.sparkSession, output, checkpoint), checkpoint, "parquet", trigger)


def _start_files(
    result: DataFrame, folder: str, checkpoint: str, fmt: str, trigger: dict | None
) -> StreamingQuery:
    return (
        result.writeStream.format(fmt)
        .outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_complete_table(
    result: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a Parquet table holding the full current result of a complete-mode aggregation."""
    folder = open_run(result.sparkSession, output, checkpoint)
    return _start_complete(result, lambda rows: rows.write.mode("overwrite").parquet(folder), checkpoint, trigger)


def _start_complete(
    result: DataFrame, replace: Callable[[DataFrame], object], checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        replace(batch)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()


def stream_avg_speed_fines(
    reports: DataFrame,
    limit: int = AVG_SPEED_LIMIT,
    seg_begin: int = ZONE_BEGIN,
    seg_end: int = ZONE_END,
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """Average-speed fines of a report stream, for a complete-mode sink.

    No watermark: any disorder is accepted and a late report can merge
    sessions seen earlier. The state holds one small aggregation buffer per
    session, not the reports.
    """
    return avg_speed_fines(reports, limit, seg_begin, seg_end, gap_seconds)


def live_avg_speed_fines(
    reports: DataFrame,
    delay: str = "2 hours",
    limit: int = AVG_SPEED_LIMIT,
    seg_begin: int = ZONE_BEGIN,
    seg_end: int = ZONE_END,
    gap_seconds: int = SESSION_GAP,
    origin_seconds: int = PERIOD_ORIGIN,
) -> DataFrame:
    """Average-speed fines on an unbounded stream, for an append-mode sink.

    Event time counts ``time`` from ``origin_seconds``; the watermark trails
    the newest event time by ``delay``. A fine is
    emitted once the watermark passes its session's end plus the gap, and
    state for that session is dropped; reports older than the watermark are
    dropped as too late.
    """
    timed = reports.withColumn("event_time", period_event_time(origin_seconds)).withWatermark(
        "event_time", delay
    )
    return avg_speed_fines(timed, limit, seg_begin, seg_end, gap_seconds)


def start_traffic_streams(
    reports: DataFrame,
    output: str,
    checkpoint_root: str,
    order_cols: tuple[str, ...] = ("seq",),
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the three result streams over one report stream, each with its checkpoint.

    The three belong to one run, which replaces that of another ``checkpoint_root`` as a
    whole. In its folder ``speedfines.csv`` and ``accidents.csv`` are folders written by
    text file sinks; ``avgspeedfines.csv`` is one file, replaced on every micro-batch.
    ``read_traffic_outputs`` reads them.
    """
    spark = reports.sparkSession
    root = checkpoint_root.rstrip("/")
    run = open_run(spark, output, root)
    if not exists(spark, f"{run}/{AVG_SPEED_FINES_FILE}"):
        replace_text(spark, f"{run}/{AVG_SPEED_FINES_FILE}", "")
    alerts = stream_accidents(reports, order_cols=order_cols)
    return [
        _start_files(format_lines(speed_fines(reports)), f"{run}/{SPEED_FINES_FILE}", f"{root}/speed", "text", trigger),
        _start_complete(
            stream_avg_speed_fines(reports),
            lambda rows: write_single_file(format_lines(rows), run, AVG_SPEED_FINES_FILE),
            f"{root}/avg",
            trigger,
        ),
        _start_files(format_lines(alerts), f"{run}/{ACCIDENTS_FILE}", f"{root}/accidents", "text", trigger),
    ]


def start_text_traffic_streams(
    files: DataFrame,
    folder: str,
    table: str,
    output: str,
    checkpoint_root: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """The three result streams of gateway text files as they arrive under ``folder``.

    ``files`` is a ``text_file_stream``. Its lines are parsed once, into ``table``, which
    the results read. With the default trigger this call ends when the files that are there
    have landed, and the returned queries when their reports have been worked through.
    """
    root = checkpoint_root.rstrip("/")
    ingest = start_line_ingest(files, folder, table, f"{root}/ingest", trigger=trigger)
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        ingest.awaitTermination()
    reports = report_stream(files.sparkSession, f"{current_run(files.sparkSession, table)}/batch_id=*", REPORT_SCHEMA)
    return [ingest, *start_traffic_streams(reports, output, f"{root}/results", trigger=trigger)]


def read_traffic_outputs(spark: SparkSession, output: str) -> DataFrame:
    """The streamed result lines of the run that counts as ``(file, line)`` rows."""
    result = spark.createDataFrame([], "file string, line string")
    run = current_run(spark, output)
    for name in (SPEED_FINES_FILE, AVG_SPEED_FINES_FILE, ACCIDENTS_FILE):
        if run and exists(spark, f"{run}/{name}"):
            lines = spark.read.option("lineSep", "\n").text(f"{run}/{name}")
            result = result.unionByName(lines.select(F.lit(name).alias("file"), F.col("value").alias("line")))
    return result


# --- text files into a typed table ----------------------------------------------------


def _land_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch to a table in one step; one that is there already stays as it is."""
    spark = rows.sparkSession
    target = f"{table}/batch_id={batch_id}"
    if exists(spark, target):
        return
    draft = f"{table}/_batch-{uuid.uuid4().hex}"
    rows.write.parquet(draft)
    path, fs = hadoop_path(spark, draft)
    if not fs.rename(path, hadoop_path(spark, target)[0]):
        raise RuntimeError(f"could not land {target}")


def start_line_ingest(
    files: DataFrame,
    folder: str,
    table: str,
    checkpoint: str,
    quarantine: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append arriving text files to the typed report table, every line exactly once.

    ``files`` is a ``text_file_stream`` of ``folder``. A micro-batch reads its new files as
    a batch job does, so a large file is split over many tasks. Each line gets ``seq``: the
    number of lines in earlier files (by name, across all micro-batches) plus its line
    number. Without ``quarantine`` a malformed line fails the stream; with it malformed
    lines go to that table with their reason instead. ``read_landed`` reads both tables.
    """
    spark = files.sparkSession
    run = open_run(spark, table, checkpoint)
    bad_run = quarantine and open_run(spark, quarantine, f"{checkpoint.rstrip('/')}/quarantine")

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One row per new file, as many as the source's max_files_per_trigger allows.
        paths = [row.path for row in batch.select("path").collect()]
        before = int(read_text(session, f"{run}/_lines/{batch_id - 1}") or 0) if batch_id else 0
        if paths:
            lines, total = read_files(session, paths, folder, before)
            if quarantine:
                reports, bad = quarantine_lines(lines)
                _land_batch(bad, bad_run, batch_id)
            else:
                reports = ingest_reports(lines, "line_id")
            replace_text(session, f"{run}/_lines/{batch_id}", str(total))
            _land_batch(reports, run, batch_id)
        else:
            replace_text(session, f"{run}/_lines/{batch_id}", str(before))

    return (
        files.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_landed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table landed by ``start_line_ingest``, as its latest run left it."""
    run = current_run(spark, table)
    path, fs = hadoop_path(spark, f"{run}/batch_id=*")
    if run is None or not fs.globStatus(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{run}/batch_id=*")
