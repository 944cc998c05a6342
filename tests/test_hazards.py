"""Hazard warnings against a comparison of every stop with every report, on made-up traffic."""

import random
from collections import Counter

import pytest

from roadwatch.operators.hazards import hazard_warnings
from roadwatch.operators.incidents import stopped_vehicle_incidents
from roadwatch.schemas import REPORT_SCHEMA


def _report(seq, time, vid, direction, pos, xway="0"):
    return (seq, time, vid, 50, xway, 1, direction, pos // 1609, pos)


def _stop(direction, pos, vid="s", first=0):
    """Three reports at one place and one that drives on."""
    ahead = 100 if direction == 0 else -100
    return [_report(first + k, 600 + 30 * k, vid, direction, pos + (ahead if k == 3 else 0)) for k in range(4)]


@pytest.mark.parametrize("direction,sign", [(0, -1), (1, 1), (2, 1)])
def test_who_is_warned_and_from_where(spark, direction, sign):
    at = 40_000
    near = [
        _report(10, 600, "far", direction, at + sign * 8000),
        _report(11, 630, "far", direction, at + sign * 7000),
        _report(12, 660, "too far", direction, at + sign * 8001),
        _report(13, 660, "past", direction, at - sign),
        _report(14, 660, "there", direction, at),
        _report(15, 660, "close", direction, at + sign),
        _report(16, 599, "early", direction, at + sign * 500),
        _report(17, 661, "late", direction, at + sign * 500),
        _report(18, 660, "other way", 3 - direction, at + sign * 500),
        _report(19, 660, "other road", direction, at + sign * 500, "00"),
        _report(20, 640, "twice", direction, at + sign * 900),
        _report(21, 640, "twice", direction, at + sign * 800),
        _report(21, 640, "twice", direction, at + sign * 800),
    ]
    got = hazard_warnings(spark.createDataFrame(_stop(direction, at) + near, REPORT_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(0, "close", 660, 1), (0, "far", 600, 8000), (0, "twice", 640, 800)]


def test_warnings_match_a_full_comparison(spark):
    rng = random.Random(4)
    rows, seq = [], 0
    for _ in range(350):
        vid, direction, xway = rng.choice(["0", "a", "A", "b", "c ", ""]), rng.choice([0, 0, 1, 2]), rng.choice("01")
        time, pos = rng.randrange(0, 4000), rng.randrange(0, 40_000)
        for _ in range(rng.randrange(2, 12)):
            seq += 1
            time += 30
            pos += rng.choice([0, 0, 700]) * (1 if direction == 0 else -1)
            rows.append(_report(seq, time, vid, direction, max(pos, 0), xway))
            rows += [rows[-1]] * (rng.random() < 0.05)
    table = spark.createDataFrame(rows, REPORT_SCHEMA)
    expected = {}
    for stop in stopped_vehicle_incidents(table).collect():
        for _, time, vid, _, xway, _, direction, _, pos in rows:
            distance = stop.pos - pos if direction == 0 else pos - stop.pos
            if (xway, direction) == (stop.xway, stop.dir) and vid != stop.vid and stop.first_time <= time <= stop.last_time:
                if 1 <= distance <= 8000:
                    key = stop.first_seq, vid
                    expected[key] = min(expected.get(key, (time, distance)), (time, distance))
    got = hazard_warnings(table, rows_per_slice=300).collect()
    assert Counter(map(tuple, got)) == Counter((*k, *v) for k, v in expected.items())
    assert len(got) > 100
