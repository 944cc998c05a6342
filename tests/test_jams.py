"""Traffic jams against a walk from cell to cell, on made-up reports."""

import random
from collections import defaultdict

from roadwatch.operators.jams import traffic_jams
from roadwatch.schemas import REPORT_SCHEMA


def _model(rows):
    cells = defaultdict(list)
    for _, time, vid, spd, xway, _, direction, seg, _ in rows:
        cells[xway, direction, time // 300 * 300, seg].append((vid, spd))
    speeds = {c: [s for _, s in seen if s is not None] for c, seen in cells.items()}
    open_ = {c for c, s in speeds.items() if s and sum(s) / len(s) < 40}
    while open_:
        group, queue = set(), [min(open_)]
        while queue:
            x, d, t, s = cell = queue.pop()
            if cell in open_:
                open_.remove(cell)
                group.add(cell)
                queue += [(x, d, t + a, s + b) for a in (-300, 0, 300) for b in (-1, 0, 1)]
        vids = {vid for c in group for vid, _ in cells[c]}
        if len(vids) > 1:
            x, d, t, s = min(group)
            segs = [c[3] for c in group]
            yield x, d, t, s, max(c[2] for c in group), min(segs), max(segs), len(group), len(vids)


def _report(time, vid, spd, seg, xway="0", direction=0):
    return (time, time, vid, spd, xway, 1, direction, seg, seg * 1609)


def test_jams_match_a_walk_over_the_cells(spark):
    rng = random.Random(3)
    rows = [
        _report(rng.randrange(12_000), rng.choice("0abcd"), rng.choice([None, 10, 30, 60, 90]), rng.randrange(-1, 25), rng.choice(["0", "00"]), rng.choice([0, 1]))
        for _ in range(2500)
    ]
    got = sorted(map(tuple, traffic_jams(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()))
    assert got == sorted(_model(rows)) and len(got) > 20


def test_a_jam_that_winds_back_and_forth_is_one(spark):
    # It moves up and down the road for 60 intervals, one segment in each.
    rows = [_report(300 * k, vid, 5, 10 + abs(k % 8 - 4)) for k in range(60) for vid in "ab"]
    got = traffic_jams(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("0", 0, 0, 14, 59 * 300, 10, 14, 60, 2)]
