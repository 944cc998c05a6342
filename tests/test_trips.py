"""Trips, their flows and wrong-way drives, on made-up reports."""

import random
from collections import Counter, defaultdict
from statistics import median

from helpers import shuffled_rows
from roadwatch.operators.trips import trip_flows, trips, wrong_way_drives
from roadwatch.schemas import REPORT_SCHEMA


def _model(rows):
    tracks = defaultdict(list)
    for r in rows:
        if r[2] != "0":
            tracks[r[2], r[4], r[6]].append(r)
    for track, reports in tracks.items():
        reports.sort(key=lambda r: (r[1], r[0]))
        trip = []
        for r in [*reports, None]:
            if r is None or trip and r[1] - trip[-1][1] > 60:
                yield track, trip[0], min(trip, key=lambda x: (-x[1], x[0]))
                trip = []
            trip.append(r)


def _rows(seed):
    rng, rows = random.Random(seed), []
    for _ in range(400):
        vid, xway, direction = rng.choice(["0", "00", "a", "A", ""]), rng.choice("01"), rng.choice([0, 1, 2])
        time, pos = rng.randrange(0, 90_000), rng.randrange(0, 20_000)
        for _ in range(rng.randrange(1, 7)):
            rows.append((len(rows), time, vid, 50, xway, 1, direction, rng.choice([pos // 5000, -1]), pos))
            time += rng.choice([0, 30, 60, 61])
            pos += rng.choice([-900, 0, 900])
    return rows


def test_flows_and_wrong_ways_match_a_plain_model(spark):
    rows = _rows(1)
    flows, wrong = defaultdict(list), Counter()
    for (vid, xway, direction), first, last in _model(rows):
        flows[xway, direction, first[7], last[7]].append(last[1] - first[1])
        if last[8] < first[8] if direction == 0 else last[8] > first[8]:
            wrong[vid, xway, direction, first[1], last[1], first[8], last[8]] += 1
    resent = [(seq + 10_000, *rest) for seq, *rest in rows[::3]]
    for given in (rows, rows + rows[::5] + resent):
        table = spark.createDataFrame(given, REPORT_SCHEMA).repartition(4)
        got = {tuple(r)[:4]: (r.n_trips, r.median_seconds) for r in trip_flows(table).collect()}
        assert got == {k: (len(v), median(v)) for k, v in flows.items()}
        assert Counter(map(tuple, wrong_way_drives(table).collect())) == wrong


def test_a_minute_apart_is_one_trip_and_a_second_more_is_two(spark):
    def flows(pause):
        rows = [(0, 0, "a", 50, "0", 1, 0, 5, 9000), (1, pause, "a", 50, "0", 1, 0, 4, 7000)]
        return sorted(map(tuple, trip_flows(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()))

    assert flows(60) == [("0", 0, 5, 4, 1, 60.0)]
    assert flows(61) == [("0", 0, 4, 4, 1, 0.0), ("0", 0, 5, 5, 1, 0.0)]


def test_a_long_trip_is_one_trip_with_the_earliest_arrivals_at_its_ends(spark):
    # An hour of reports with a resent one at both ends, and times before 0.
    rows = [(i, 30 * i - 1800, "a", 50, "0", 1, 0, i % 100, 10 * i) for i in range(121)]
    rows += [(500, -1800, "a", 50, "0", 1, 0, 77, 7), (501, 1800, "a", 50, "0", 1, 0, 78, 8)]
    got = trips(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()
    assert [(r.vid, tuple(r.first), tuple(r.last)) for r in got] == [("a", (-1800, 0, 0, 0), (1800, 120, 20, 1200))]


def test_trips_keep_missing_values_apart_and_skip_reports_without_vehicle_or_time(spark):
    rows = [
        (0, 0, "a", None, None, None, None, None, 500),
        (1, 30, "a", None, None, None, None, 3, None),
        (2, 30, "a", None, "0", None, None, 4, 400),
        (3, 60, None, None, "0", None, 0, 5, 300),
        (4, None, "a", None, "0", None, 0, 6, 200),
    ]
    table = spark.createDataFrame(rows + rows[:3], REPORT_SCHEMA)
    got = {(r.vid, r.xway, r.dir): (tuple(r.first), tuple(r.last)) for r in trips(table).collect()}
    assert got == {
        ("a", None, None): ((0, 0, None, 500), (30, 1, 3, None)),
        ("a", "0", None): ((30, 2, 4, 400), (30, 2, 4, 400)),
    }
    assert trips(table.limit(0)).count() == 0


def test_only_parts_of_trips_meet_by_track(spark):
    # Ten vehicles that drive for half an hour.
    rows = [(60 * v + i, 30 * i, f"car{v}", 50, "0", 1, 0, 5, 100 * i) for v in range(10) for i in range(60)]
    by_track, reports = shuffled_rows(trips(spark.createDataFrame(rows, REPORT_SCHEMA)))
    assert reports == 600 and by_track == 20


def test_reports_are_sorted_only_after_they_moved(spark):
    table = spark.createDataFrame(_rows(2), REPORT_SCHEMA)
    plan = wrong_way_drives(table)._jdf.queryExecution().executedPlan().toString()
    before = plan.rpartition("Exchange hashpartitioning")[2]
    assert "Sort" not in before and "Aggregate" not in before
