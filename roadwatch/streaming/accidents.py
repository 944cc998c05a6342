"""Stopped-vehicle alerts on a stream, with each track's last reports as keyed state.

Streams have no count window and reject ``lag``, so the window of four is
kept by hand. Tracks are dealt into a fixed number of groups by a hash, and
``applyInPandasWithState`` holds, per group, the last three reports seen of each
of its tracks. Each micro-batch sorts a group's new reports into arrival order,
puts the saved ones in front, tests every window that ends on a new report with
vectorised comparisons over all tracks at once, emits the alerts and saves each
track's last three again. So the number of Python calls does not grow with the
number of vehicles. Alerts are appended and never retracted; windows span
micro-batch boundaries exactly, so the union of all batches equals the batch
result, as long as each micro-batch only brings reports that arrived after
those of earlier batches.

A group's new reports of one micro-batch meet in one task; the micro-batch
size (``maxFilesPerTrigger`` on the source) bounds that work, even for a
placeholder id shared by many units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.schemas import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA, TRACK

# Start of the observed period in Unix seconds, for event time on live
# streams: a watermark starts at the Unix epoch and treats events at or before
# it as late, so event time must not start there.
PERIOD_ORIGIN = 946684800  # 2000-01-01T00:00:00Z

# Tracks are dealt into so many groups. A checkpoint holds its state by them.
TRACK_GROUPS = 256

_SAVED = [*TRACK, "time", "seg", "pos", "newest_ms"]
_STATE_SCHEMA = (
    "vid array<string>, xway array<string>, dir array<smallint>, "
    "time array<int>, seg array<smallint>, pos array<int>, newest_ms array<bigint>"
)
_KEEP = 3


def period_event_time(origin_seconds: int = PERIOD_ORIGIN) -> Column:
    """Event time of a report: ``time`` seconds after the period's origin."""
    return F.timestamp_seconds(F.col("time").cast("bigint") + F.lit(origin_seconds))


def _alert_rows(rows: pd.DataFrame, track: np.ndarray, fresh: np.ndarray, matching: int) -> pd.DataFrame:
    """Alerts of all windows that end on a fresh report; ``rows`` are in order of tracks, then arrival."""
    pos = rows["pos"].to_numpy()
    hit = fresh[3:] & (track[3:] == track[:-3]) & (pos[:-3] == pos[1:-2]) & (pos[1:-2] == pos[2:-1])
    if matching == 4:
        hit &= pos[2:-1] == pos[3:]
    end = np.flatnonzero(hit) + 3
    alerts = rows.iloc[end - 3].rename(columns={"time": "time_begin"})
    alerts["time_end"] = rows["time"].to_numpy()[end]
    types = {"time_begin": "int32", "time_end": "int32", "seg": "int16", "dir": "int16", "pos": "int32"}
    return alerts[ACCIDENT_COLUMNS].astype(types)


def _track_windows(
    matching: int, order_cols: tuple[str, ...], quiet_ms: int | None, origin_ms: int = 0
):
    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        saved = pd.DataFrame(dict(zip(_SAVED, state.get if state.exists else [[]] * len(_SAVED))))
        if quiet_ms is not None:
            # Tracks that have been quiet for too long start afresh.
            saved = saved[saved["newest_ms"] + quiet_ms >= state.getCurrentWatermarkMs()]
        parts = [] if state.hasTimedOut else [chunk for chunk in chunks if len(chunk)]
        frames = [saved] if len(saved) else []
        if parts:
            new = pd.concat(parts, ignore_index=True)
            new = new.iloc[np.lexsort([new[name].to_numpy() for name in reversed(order_cols)])]
            frames.append(new.assign(newest_ms=new["time"].astype("int64") * 1000 + origin_ms)[_SAVED])
        if not frames:
            if state.exists:
                state.remove()
            return
        rows = pd.concat(frames, ignore_index=True)
        track = rows.groupby(TRACK, sort=False, dropna=False).ngroup().to_numpy()
        order = np.argsort(track, kind="stable")
        rows, track = rows.iloc[order], track[order]
        if parts:
            alerts = _alert_rows(rows, track, order >= len(saved), matching)
            if len(alerts):
                yield alerts
        ends = np.flatnonzero(np.append(track[1:] != track[:-1], True))
        newest = np.maximum.reduceat(rows["newest_ms"].to_numpy(), np.append(0, ends[:-1] + 1))
        kept = ends[track] - np.arange(len(track)) < _KEEP
        rows = rows.assign(newest_ms=newest[track])[kept]
        state.update(tuple(rows[name].tolist() for name in _SAVED))
        if quiet_ms is not None:
            state.setTimeoutTimestamp(max(int(newest.min()) + quiet_ms, state.getCurrentWatermarkMs() + 1))

    return step


def _by_track_group(reports: DataFrame) -> GroupedData:
    group = F.pmod(F.xxhash64(*TRACK), F.lit(TRACK_GROUPS))
    return reports.withColumn("track_group", group).groupBy("track_group")


def stream_accidents(
    reports: DataFrame, matching: int = 3, order_cols: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Append-only alerts over a report stream that arrives in ``order_cols`` order.

    Tracks never expire, so every window is tested however long a track
    pauses. ``order_cols`` names the columns that give arrival order (a
    sequence number, or a file name and a line number).
    """
    if matching not in (3, 4):
        raise ValueError("matching must be 3 or 4")
    cols = list(dict.fromkeys(TRACK + list(order_cols) + ["time", "seg", "pos"]))
    return (
        _by_track_group(reports.select(*cols))
        .applyInPandasWithState(
            _track_windows(matching, tuple(order_cols), None),
            ACCIDENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def live_accidents(
    reports: DataFrame,
    quiet_seconds: int = 3600,
    delay: str = "1 hour",
    matching: int = 3,
    order_cols: tuple[str, ...] = ("seq",),
    origin_seconds: int = PERIOD_ORIGIN,
) -> DataFrame:
    """Alerts on an unbounded stream, forgetting tracks that have gone quiet.

    Event time is the report's ``time`` counted from ``origin_seconds`` (the
    start of the observed period as Unix seconds); the watermark trails the
    newest event time by ``delay``. A track whose newest report lies ``quiet_seconds``
    behind the watermark loses its saved reports, so state stays bounded by
    the tracks active in the recent past. Reports older than the watermark
    are dropped, and a track that resumes after expiry starts a new window.
    """
    cols = list(dict.fromkeys(TRACK + list(order_cols) + ["time", "seg", "pos"]))
    timed = reports.select(*cols).withColumn("event_time", period_event_time(origin_seconds))
    return (
        _by_track_group(timed.withWatermark("event_time", delay))
        .applyInPandasWithState(
            _track_windows(matching, tuple(order_cols), quiet_seconds * 1000, origin_seconds * 1000),
            ACCIDENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
