"""Average-speed checks over the monitored stretch of road (segments 52-56).

Reports inside the zone are split, per track, into event-time sessions: a new
session starts where a report's time exceeds the previous one's by more than
the gap. Each session's least- and greatest-position reports prove a pass from
the zone's first to its last segment; their distance over their time gap is
the pass's average speed.

In batch, reports are first collapsed per ``(track, time)``, a grouping that
spreads even a placeholder id shared by many vehicles over many tasks; then
one ``groupBy(track, session_window)`` merges the instants into sessions. Only
constant-size aggregation buffers (``min_by`` of small structs) travel, and a
track reaches the session step with at most one row per distinct time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.speed import entry_exit_times, section_mph, wrap_int16
from roadwatch.schemas import AVG_SPEED_FINE_COLUMNS, TRACK

AVG_SPEED_LIMIT = 60
ZONE_BEGIN = 52
ZONE_END = 56
# The session gap in units of ``time`` (seconds): a vehicle's reports more
# than this far apart belong to separate passes. The default keeps all
# reports of a day in one pass; the short gap splits at any pause over a
# minute.
SESSION_GAP = 60000
SHORT_SESSION_GAP = 60


def in_zone(reports: DataFrame, seg_begin: int = ZONE_BEGIN, seg_end: int = ZONE_END) -> DataFrame:
    """Reports whose segment lies in the inclusive range ``[seg_begin, seg_end]``."""
    return reports.where(F.col("seg").between(seg_begin, seg_end))


def with_event_time(reports: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``event_time``, a timestamp taken from the integer seconds in ``time_col``.

    A stream that already carries ``event_time`` (with a watermark on it) is
    left as it is.
    """
    if "event_time" in reports.columns:
        return reports
    return reports.withColumn("event_time", F.timestamp_seconds(F.col(time_col)))


def _end_report() -> Column:
    return F.struct(
        F.col("time").alias("time"),
        F.col("seg").alias("seg"),
        F.col("pos").alias("pos"),
        F.col("seq").alias("seq"),
    )


def _lo_key(report: Column) -> Column:
    return F.struct(report["pos"].cast("bigint"), report["seq"])


def _hi_key(report: Column) -> Column:
    return F.struct(-report["pos"].cast("bigint"), report["seq"])


def _per_instant(zone: DataFrame) -> DataFrame:
    """Collapse a track's reports that share one ``time`` into one row.

    Reports with equal time always fall into the same session, so this is an
    exact pre-aggregation. It is hash-partitioned on ``(track, time)``, which
    spreads even a track holding a large share of all rows over many tasks;
    afterwards a track has at most one row per distinct time.
    """
    report = _end_report()
    return zone.groupBy(*TRACK, "time").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(report, _lo_key(report)).alias("lo"),
        F.min_by(report, _hi_key(report)).alias("hi"),
    )


def zone_session_summary(
    reports: DataFrame,
    gap_seconds: int = SESSION_GAP,
    seg_begin: int = ZONE_BEGIN,
    seg_end: int = ZONE_END,
) -> DataFrame:
    """One row per zone session of every track, with its extent and end reports.

    Columns: the track, ``session_start``/``session_end`` (least/greatest
    time), ``n_reports``, and ``lo``/``hi`` structs ``(time, seg, pos, seq)``
    of the least- and greatest-position reports. Ties on position go to the
    smaller ``seq`` at both ends, which is why ``hi`` is a ``min_by`` on the
    negated position and not a ``max_by``.

    Batch input is first collapsed per ``(track, time)``; a stream, which
    allows one aggregation only, goes straight to the session window, whose
    state keeps one small buffer per session.
    """
    zone = in_zone(reports, seg_begin, seg_end)
    if zone.isStreaming:
        report = _end_report()
        rows = zone.select(
            *TRACK, "time", F.lit(1).cast("bigint").alias("n"),
            report.alias("lo"), report.alias("hi"),
            *(["event_time"] if "event_time" in zone.columns else []),
        )
    else:
        rows = _per_instant(zone)
    session = F.session_window(F.col("event_time"), f"{int(gap_seconds)} seconds")
    return with_event_time(rows).groupBy(*TRACK, session).agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("n").alias("n_reports"),
        F.min_by(F.col("lo"), _lo_key(F.col("lo"))).alias("lo"),
        F.min_by(F.col("hi"), _hi_key(F.col("hi"))).alias("hi"),
    )


def _track_columns() -> list[Column]:
    return [
        F.col("vid").cast("string").alias("vid"),
        F.col("xway").cast("string").alias("xway"),
        F.col("dir").cast("smallint").alias("dir"),
    ]


def zone_sessions(reports: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Passes of each track through the zone: start, end and report count."""
    return zone_session_summary(reports, gap_seconds).select(
        *_track_columns(),
        F.col("session_start").cast("int").alias("session_start"),
        F.col("session_end").cast("int").alias("session_end"),
        F.col("n_reports").cast("bigint").alias("n_reports"),
    )


def session_endpoints(reports: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Least- and greatest-position reports of every zone session."""
    return zone_session_summary(reports, gap_seconds).select(
        *_track_columns(),
        F.col("session_start").cast("int").alias("session_start"),
        F.col("lo.time").cast("int").alias("lo_time"),
        F.col("lo.seg").cast("smallint").alias("lo_seg"),
        F.col("lo.pos").cast("int").alias("lo_pos"),
        F.col("hi.time").cast("int").alias("hi_time"),
        F.col("hi.seg").cast("smallint").alias("hi_seg"),
        F.col("hi.pos").cast("int").alias("hi_pos"),
    )


def _with_mph(summary: DataFrame) -> DataFrame:
    mph = section_mph(F.col("lo.pos"), F.col("hi.pos"), F.col("lo.time"), F.col("hi.time"))
    return summary.withColumn("mph", mph)


def section_speeds(reports: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Average speed of every zone session, before any limit is applied."""
    return _with_mph(zone_session_summary(reports, gap_seconds)).select(
        *_track_columns(),
        F.col("session_start").cast("int").alias("session_start"),
        F.col("mph").cast("int").alias("mph"),
    )


def spans_zone(sessions: DataFrame, seg_begin: int = ZONE_BEGIN, seg_end: int = ZONE_END) -> DataFrame:
    """Sessions whose end reports lie in the zone's first and last segments."""
    return sessions.where((F.col("lo.seg") == seg_begin) & (F.col("hi.seg") == seg_end))


def _traversals(
    reports: DataFrame, gap_seconds: int, seg_begin: int, seg_end: int
) -> DataFrame:
    summary = zone_session_summary(reports, gap_seconds, seg_begin, seg_end)
    passes = _with_mph(spans_zone(summary, seg_begin, seg_end))
    time1, time2 = entry_exit_times(F.col("dir"), F.col("lo.time"), F.col("hi.time"))
    return passes.withColumn("time1", time1.cast("int")).withColumn("time2", time2.cast("int"))


def zone_traversals(
    reports: DataFrame,
    gap_seconds: int = SESSION_GAP,
    seg_begin: int = ZONE_BEGIN,
    seg_end: int = ZONE_END,
) -> DataFrame:
    """Every pass that spans the whole zone, with entry/exit times and speed."""
    return _traversals(reports, gap_seconds, seg_begin, seg_end).select(
        *_track_columns(), "time1", "time2", F.col("mph").cast("int").alias("mph")
    )


def fast_traversals(passes: DataFrame, limit: int = AVG_SPEED_LIMIT) -> DataFrame:
    """Passes whose truncated average speed is strictly above ``limit``."""
    return passes.where(F.col("mph") > F.lit(limit))


def avg_speed_fines(
    reports: DataFrame,
    limit: int = AVG_SPEED_LIMIT,
    seg_begin: int = ZONE_BEGIN,
    seg_end: int = ZONE_END,
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """One fine per session that crosses the whole zone faster than ``limit``.

    The speed is narrowed to 16 bits only after the comparison, so a pass in
    zero time is fined with ``avg_spd = -1``.
    """
    passes = fast_traversals(_traversals(reports, gap_seconds, seg_begin, seg_end), limit)
    return passes.select(
        "time1",
        "time2",
        *_track_columns(),
        wrap_int16(F.col("mph")).alias("avg_spd"),
    ).select(*AVG_SPEED_FINE_COLUMNS)


def _session_sql(gap: int) -> str:
    return f"""
WITH zone AS (
  SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56
), flagged AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time, seq) > {gap}
                 THEN 1 ELSE 0 END AS brk
  FROM zone
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid, xway, dir ORDER BY time, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
), sessions AS (
  SELECT vid, xway, dir, sid,
         min(time) AS session_start, max(time) AS session_end, count(*) AS n_reports,
         first(time ORDER BY pos, seq) AS lo_time, first(seg ORDER BY pos, seq) AS lo_seg,
         first(pos ORDER BY pos, seq) AS lo_pos,
         first(time ORDER BY pos DESC, seq) AS hi_time, first(seg ORDER BY pos DESC, seq) AS hi_seg,
         first(pos ORDER BY pos DESC, seq) AS hi_pos
  FROM numbered GROUP BY vid, xway, dir, sid
), speeds AS (
  SELECT *,
         CASE WHEN hi_time = lo_time THEN CASE WHEN hi_pos = lo_pos THEN 0 ELSE 2147483647 END
              ELSE CAST(trunc(least(
                     (CAST(abs(CAST(hi_pos AS BIGINT) - lo_pos) AS DOUBLE) / CAST(1609.344 AS DOUBLE))
                     / (CAST(abs(CAST(hi_time AS BIGINT) - lo_time) AS DOUBLE) / CAST(3600.0 AS DOUBLE)),
                     CAST(2147483647 AS DOUBLE))) AS INTEGER) END AS mph,
         CASE WHEN dir = 0 THEN lo_time ELSE hi_time END AS time1,
         CASE WHEN dir = 0 THEN hi_time ELSE lo_time END AS time2
  FROM sessions
)"""


# What zone_sessions returns, stated over the position_reports table.
ZONE_SESSIONS_SQL = _session_sql(SESSION_GAP) + """
SELECT vid, xway, CAST(dir AS SMALLINT) AS dir, CAST(session_start AS INTEGER) AS session_start,
       CAST(session_end AS INTEGER) AS session_end, CAST(n_reports AS BIGINT) AS n_reports
FROM speeds
"""

# What session_endpoints returns, stated over the position_reports table.
SESSION_ENDPOINTS_SQL = _session_sql(SESSION_GAP) + """
SELECT vid, xway, CAST(dir AS SMALLINT) AS dir, CAST(session_start AS INTEGER) AS session_start,
       CAST(lo_time AS INTEGER) AS lo_time, CAST(lo_seg AS SMALLINT) AS lo_seg,
       CAST(lo_pos AS INTEGER) AS lo_pos, CAST(hi_time AS INTEGER) AS hi_time,
       CAST(hi_seg AS SMALLINT) AS hi_seg, CAST(hi_pos AS INTEGER) AS hi_pos
FROM speeds
"""

# What section_speeds returns, stated over the position_reports table.
SECTION_SPEEDS_SQL = _session_sql(SESSION_GAP) + """
SELECT vid, xway, CAST(dir AS SMALLINT) AS dir, CAST(session_start AS INTEGER) AS session_start,
       CAST(mph AS INTEGER) AS mph
FROM speeds
"""

# What zone_traversals returns, stated over the position_reports table.
ZONE_TRAVERSALS_SQL = _session_sql(SESSION_GAP) + """
SELECT vid, xway, CAST(dir AS SMALLINT) AS dir, CAST(time1 AS INTEGER) AS time1,
       CAST(time2 AS INTEGER) AS time2, CAST(mph AS INTEGER) AS mph
FROM speeds WHERE lo_seg = 52 AND hi_seg = 56
"""


def _fines_sql(gap: int) -> str:
    return _session_sql(gap) + """
SELECT CAST(time1 AS INTEGER) AS time1, CAST(time2 AS INTEGER) AS time2, vid, xway,
       CAST(dir AS SMALLINT) AS dir,
       CAST(((CAST(mph AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS avg_spd
FROM speeds WHERE lo_seg = 52 AND hi_seg = 56 AND mph > 60
"""


# What avg_speed_fines returns, stated over the position_reports table.
AVG_SPEED_FINES_SQL = _fines_sql(SESSION_GAP)
# What avg_speed_fines returns with the 60-second session gap.
AVG_SPEED_FINES_SHORT_GAP_SQL = _fines_sql(SHORT_SESSION_GAP)
