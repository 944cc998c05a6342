"""Structured Streaming forms of the traffic jobs."""

from roadwatch.streaming.accidents import live_accidents, stream_accidents
from roadwatch.streaming.outputs import current_run, read_output
from roadwatch.streaming.runs import (
    live_avg_speed_fines,
    read_landed,
    read_traffic_outputs,
    start_append,
    start_complete_table,
    start_line_ingest,
    start_text_traffic_streams,
    start_traffic_streams,
    stream_avg_speed_fines,
)
from roadwatch.streaming.sources import report_stream, text_file_stream

__all__ = [
    "current_run",
    "live_accidents",
    "live_avg_speed_fines",
    "read_landed",
    "read_output",
    "read_traffic_outputs",
    "report_stream",
    "start_append",
    "start_complete_table",
    "start_line_ingest",
    "start_text_traffic_streams",
    "start_traffic_streams",
    "stream_accidents",
    "stream_avg_speed_fines",
    "text_file_stream",
]
