"""DataFrame operators over typed position reports, shared by every job."""
from roadwatch.operators.sections import (
    avg_speed_fines,
    fast_traversals,
    in_zone,
    section_speeds,
    session_endpoints,
    spans_zone,
    with_event_time,
    zone_session_summary,
    zone_sessions,
    zone_traversals,
)

__all__ = [
    "hazard_warnings",
    "avg_speed_fines",
    "fast_traversals",
    "in_zone",
    "section_speeds",
    "session_endpoints",
    "spans_zone",
    "with_event_time",
    "zone_session_summary",
    "zone_sessions",
    "zone_traversals",
]
