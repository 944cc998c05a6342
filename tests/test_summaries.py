"""Incidents and summaries against their SQL, and hand-worked cases."""

import os
from collections import Counter

import duckdb
import pytest
from roadwatch.operators import incidents, summaries

CASES = {
    "stopped_vehicle_incidents": (incidents.stopped_vehicle_incidents, incidents.STOPPED_VEHICLE_INCIDENTS_SQL),
    "segment_traffic": (summaries.segment_traffic, summaries.SEGMENT_TRAFFIC_SQL),
    "zone_pass_counts": (summaries.zone_pass_counts, summaries.ZONE_PASS_COUNTS_SQL),
    "lateness_profile": (summaries.lateness_profile, summaries.LATENESS_PROFILE_SQL),
    "fine_notices": (summaries.fine_notices, summaries.FINE_NOTICES_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_dir, name):
    operator, sql = CASES[name]
    path = os.path.join(data_dir, "sf0.001", "position_reports.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW position_reports AS SELECT * FROM read_parquet('{path}')")
    got = operator(spark.read.parquet(path))
    assert Counter(tuple(r) for r in got.collect()) == Counter(con.sql(sql).fetchall())


# Made up for the test: one van stands twice, a second one stops as its track ends.
STOPS = """
10,a,0,1,1,0,5,8100
40,a,0,1,1,0,5,8100
70,a,0,1,1,0,5,8100
60,a,9,1,1,0,5,8200
90,a,0,1,1,0,5,8100
120,a,0,1,1,0,5,8100
10,b,0,1,1,0,7,9900
40,b,0,1,1,0,7,9900
70,b,0,1,1,0,7,9900
"""
