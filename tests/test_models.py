"""Operators against brute-force models written from the rules, on random reports.

The random reports are invented here: a few look-alike vehicle ids, one id
shared by many units, standing vehicles, late reports, copies stored twice,
null speeds, wrong directions and segments. Heavy-track cutting is forced with
tiny slices, which must not change any result.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from roadwatch.operators.sections import avg_speed_fines, session_endpoints
from roadwatch.schemas import REPORT_SCHEMA

IDS = ["0", "7", "007", "t5", "T5", "a ", "a", "", "é1"]


def random_reports(seed: int, n: int = 1500):
    rnd = random.Random(seed)
    rows, seq = [], 0
    while len(rows) < n:
        vid = rnd.choice(IDS)
        xway = rnd.choice(["0", "0", "1", "01"])
        d = rnd.choice([0, 0, 1, 2])
        t = rnd.randrange(0, 120000)
        pos = rnd.randrange(82000, 92000)
        for _ in range(rnd.randrange(1, 12)):
            seq += 1
            stand = rnd.random() < 0.4
            pos = pos if stand else pos + rnd.choice([-700, 0, 700, 900])
            t += 30 if rnd.random() > 0.05 else rnd.randrange(-5000, 65000)
            seg = pos // 1609 if rnd.random() > 0.05 else rnd.choice([-1, 52, 56])
            spd = None if rnd.random() < 0.03 else rnd.randrange(0, 130)
            row = (seq, t, vid, spd, xway, rnd.randrange(0, 4), d, seg, pos)
            rows.append(row)
            if rnd.random() < 0.03:
                rows.append(row)
    rnd.shuffle(rows)
    return rows


def model_accidents(rows, order_key, matching=3):
    tracks = defaultdict(list)
    for r in rows:
        tracks[(r[2], r[4], r[6])].append(r)
    out = Counter()
    for (vid, xway, d), rs in tracks.items():
        rs.sort(key=order_key)
        for i in range(3, len(rs)):
            w1, w2, w3, r = rs[i - 3], rs[i - 2], rs[i - 1], rs[i]
            if w1[8] == w2[8] == w3[8] and (matching == 3 or w3[8] == r[8]):
                out[(w1[1], r[1], vid, xway, w1[7], d, w1[8])] += 1
    return out


def java_mph(lo, hi):
    dp, dt = abs(hi[8] - lo[8]), abs(hi[1] - lo[1])
    if dt == 0:
        return 0 if dp == 0 else 2147483647
    v = (dp / 1609.344) / (dt / 3600.0)
    return 2147483647 if v >= 2147483647 else math.trunc(v)


def model_sessions(rows, gap=60000):
    tracks = defaultdict(list)
    for r in rows:
        if 52 <= r[7] <= 56:
            tracks[(r[2], r[4], r[6])].append(r)
    sessions = []
    for key, rs in tracks.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        cur = [rs[0]]
        for r in rs[1:]:
            if r[1] - cur[-1][1] > gap:
                sessions.append((key, cur))
                cur = []
            cur.append(r)
        sessions.append((key, cur))
    out = []
    for key, rs in sessions:
        lo = min(rs, key=lambda r: (r[8], r[0]))
        hi = min(rs, key=lambda r: (-r[8], r[0]))
        out.append((key, min(r[1] for r in rs), lo, hi))
    return out


def model_fines(rows, gap=60000):
    out = Counter()
    for (vid, xway, d), _, lo, hi in model_sessions(rows, gap):
        mph = java_mph(lo, hi)
        if lo[7] == 52 and hi[7] == 56 and mph > 60:
            t1, t2 = (lo[1], hi[1]) if d == 0 else (hi[1], lo[1])
            out[(t1, t2, vid, xway, d, (mph + 32768) % 65536 - 32768)] += 1
    return out


@pytest.mark.parametrize("seed,gap", [(6, 60000), (7, 60), (8, 600)])
def test_zone_fines_match_model(spark, seed, gap):
    rows = random_reports(seed)
    df = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(7)
    got = Counter(tuple(r) for r in avg_speed_fines(df, gap_seconds=gap).collect())
    assert got == model_fines(rows, gap)


def test_session_endpoints_match_model(spark):
    rows = random_reports(9)
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    expected = Counter(
        (k[0], k[1], k[2], start, lo[1], lo[7], lo[8], hi[1], hi[7], hi[8])
        for k, start, lo, hi in model_sessions(rows)
    )
    assert Counter(tuple(r) for r in session_endpoints(df).collect()) == expected
