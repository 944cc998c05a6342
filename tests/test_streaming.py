"""Streaming jobs equal their batch forms across micro-batch cuts and restarts.

Reports are invented for the tests and delivered as files with rising
modification times, one file per micro-batch.
"""

import os
import random
import time
from collections import Counter

import pytest
from roadwatch.schemas import ACCIDENT_SCHEMA, AVG_SPEED_FINE_SCHEMA, POSITION_REPORT_SCHEMA, REPORT_SCHEMA
from roadwatch.streaming.accidents import TRACK_GROUPS, live_accidents, stream_accidents
from roadwatch.streaming.outputs import read_output
from roadwatch.streaming.runs import (
    await_all,
    live_avg_speed_fines,
    read_landed,
    read_traffic_outputs,
    start_append,
    start_complete_table,
    start_line_ingest,
    stream_avg_speed_fines,
)
from roadwatch.streaming.sources import text_file_stream, report_stream


def _reports(seed=11, n=1200):
    rnd = random.Random(seed)
    rows, seq = [], 0
    while len(rows) < n:
        vid, xway, d = rnd.choice(["0", "a", "b", "c"]), rnd.choice(["0", "1"]), rnd.choice([0, 1])
        t, pos = rnd.randrange(0, 500), rnd.randrange(83000, 86000)
        for _ in range(rnd.randrange(2, 20)):
            seq += 1
            pos += rnd.choice([0, 0, 900, 1300])
            t += 30 if rnd.random() > 0.1 else -rnd.randrange(0, 3000)
            rows.append((seq, None, max(t, 0), vid, rnd.randrange(40, 120), xway, 1, d, pos // 1609, pos))
    return rows


class Inbox:
    def __init__(self, spark, folder):
        self.spark, self.folder, self.clock, self.n = spark, folder, time.time() - 5000, 0
        os.makedirs(folder, exist_ok=True)

    def add_reports(self, rows):
        staging = f"{self.folder}-staging-{self.n}"
        self.spark.createDataFrame(rows, POSITION_REPORT_SCHEMA).coalesce(1).write.parquet(staging)
        part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
        dst = os.path.join(self.folder, f"reports-{self.n:04d}.parquet")
        os.rename(os.path.join(staging, part), dst)
        self._stamp(dst)

    def add_text(self, name, lines):
        dst = os.path.join(self.folder, name)
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        with open(dst + ".tmp", "w", newline="") as handle:
            handle.write("".join(l + "\n" for l in lines))
        os.rename(dst + ".tmp", dst)
        self._stamp(dst)

    def _stamp(self, path):
        self.n += 1
        self.clock += 1
        os.utime(path, (self.clock, self.clock))


def _cuts(rows, pieces):
    step = len(rows) // pieces + 1
    return [rows[i : i + step] for i in range(0, len(rows), step)]


def test_late_report_merges_sessions_across_batches(spark, scratch):
    # Two halves of one fast pass arrive in separate files, the later time first.
    inbox = Inbox(spark, f"{scratch}/in")
    inbox.add_reports([(1, None, 240, "late", 0, "0", 1, 0, 56, 91000)])
    inbox.add_reports([(2, None, 0, "late", 0, "0", 1, 0, 52, 84000)])
    stream = report_stream(spark, inbox.folder, max_files_per_trigger=1)
    await_all([start_complete_table(stream_avg_speed_fines(stream), f"{scratch}/avg", f"{scratch}/cp")])
    got = [tuple(r) for r in read_output(spark, f"{scratch}/avg", AVG_SPEED_FINE_SCHEMA).collect()]
    assert got == [(0, 240, "late", "0", 0, 65)]


def test_line_ingest_is_exactly_once_across_restart(spark, scratch):
    inbox = Inbox(spark, f"{scratch}/in")
    files = {f"gw/{i:03d}.csv": [f"{i * 10 + j},v{j},50,0,1,0,3,{j}" for j in range(5 + i)] for i in range(6)}
    names = sorted(files)
    table, cp = f"{scratch}/reports", f"{scratch}/cp"

    def run():
        await_all([start_line_ingest(text_file_stream(spark, inbox.folder, max_files_per_trigger=2), inbox.folder, table, cp)])

    for name in names[:3]:
        inbox.add_text(name, files[name])
    run()
    for name in names[3:]:
        inbox.add_text(name, files[name])
    run()
    landed = read_landed(spark, table, REPORT_SCHEMA).orderBy("seq").collect()
    expected = [line for name in names for line in files[name]]
    assert [r.seq for r in landed] == list(range(1, len(expected) + 1))
    assert [f"{r.time},{r.vid},{r.spd},{r.xway},{r.lane},{r.dir},{r.seg},{r.pos}" for r in landed] == expected


def test_live_accidents_expire_quiet_tracks(spark, scratch):
    inbox = Inbox(spark, f"{scratch}/in")
    stop = [(i + 1, None, 30 * i, "q", 0, "0", 1, 0, 3, 5000) for i in range(5)]
    inbox.add_reports(stop)
    # Much later, the same track reports twice more at the same place, and
    # another track drives the watermark on.
    later = [(10, None, 90000, "q", 0, "0", 1, 0, 3, 5000), (11, None, 90030, "q", 0, "0", 1, 0, 3, 5000)]
    inbox.add_reports([(9, None, 90000, "other", 50, "0", 1, 0, 9, 15000)])
    inbox.add_reports(later)
    stream = report_stream(spark, inbox.folder, max_files_per_trigger=1)
    await_all([start_append(live_accidents(stream, quiet_seconds=600, delay="10 minutes"), f"{scratch}/out", f"{scratch}/cp")])
    got = sorted(tuple(r)[:2] for r in read_output(spark, f"{scratch}/out", ACCIDENT_SCHEMA).collect())
    # Within the first stop: windows ending on reports 4 and 5 (a report at
    # time 0 counts). After expiry the two late reports alone fill no window.
    assert got == [(0, 90), (30, 120)]


def test_alerts_of_many_vehicles_need_no_state_row_each(spark, scratch):
    inbox, vehicles = Inbox(spark, f"{scratch}/in"), 2 * TRACK_GROUPS
    rows = [(k + 1, None, 30 * (k // vehicles), f"v{k % vehicles}", 0, "0", 1, 0, 3, 5000) for k in range(5 * vehicles)]
    for cut in _cuts(rows, 2):
        inbox.add_reports(cut)
    query = start_append(stream_accidents(report_stream(spark, inbox.folder, max_files_per_trigger=1)), f"{scratch}/out", f"{scratch}/cp")
    await_all([query])
    got = Counter(tuple(r) for r in read_output(spark, f"{scratch}/out", ACCIDENT_SCHEMA).collect())
    assert got == Counter((t, t + 90, f"v{k}", "0", 3, 0, 5000) for k in range(vehicles) for t in (0, 30))
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= TRACK_GROUPS


def test_live_fines_appear_when_the_watermark_passes_and_late_reports_are_dropped(spark, scratch):
    inbox = Inbox(spark, f"{scratch}/in")
    start = [(1, None, 1000, "a", 0, "0", 1, 0, 52, 84000), (2, None, 1240, "a", 0, "0", 1, 0, 56, 91000)]

    def fines(*files):
        for rows in files:
            inbox.add_reports(rows)
        live = live_avg_speed_fines(report_stream(spark, inbox.folder, max_files_per_trigger=1), "10 minutes", gap_seconds=300)
        await_all([start_append(live, f"{scratch}/out", f"{scratch}/cp")])
        return sorted(tuple(r) for r in read_output(spark, f"{scratch}/out", AVG_SPEED_FINE_SCHEMA).collect())

    def other(seq, time):
        return [(seq, None, time, "other", 0, "0", 1, 0, 54, 88000)]

    assert fines(start) == []
    # The pass is over 300 s after its last report, at 1540; the watermark is 600 s behind.
    assert fines(other(3, 2130)) == []
    assert fines(other(4, 2150)) == [(1000, 1240, "a", "0", 0, 65)]
    late = [(5, None, 1000, "b", 0, "0", 1, 0, 52, 84000), (6, None, 1240, "b", 0, "0", 1, 0, 56, 91000)]
    assert fines(late, other(7, 9000)) == [(1000, 1240, "a", "0", 0, 65)]


def _lines(spark, output):
    return Counter(tuple(r) for r in read_traffic_outputs(spark, output).collect())


def test_a_new_run_replaces_single_results_even_without_rows(spark, scratch):
    full, empty = Inbox(spark, f"{scratch}/full"), Inbox(spark, f"{scratch}/empty")
    full.add_reports(_reports(n=300))

    def count(folder, checkpoint):
        stream = report_stream(spark, folder)
        await_all([
            start_append(stream_accidents(stream), f"{scratch}/acc", f"{checkpoint}-acc"),
            start_complete_table(stream_avg_speed_fines(stream), f"{scratch}/avg", f"{checkpoint}-avg"),
        ])
        alerts = read_output(spark, f"{scratch}/acc", ACCIDENT_SCHEMA).count()
        return alerts, read_output(spark, f"{scratch}/avg", AVG_SPEED_FINE_SCHEMA).count()

    first = count(full.folder, f"{scratch}/cp1")
    assert min(first) > 0
    assert count(empty.folder, f"{scratch}/cp2") == (0, 0)
    assert count(full.folder, f"{scratch}/cp1") == first
    with pytest.raises(ValueError, match="belongs to a run"):
        start_append(stream_accidents(report_stream(spark, full.folder)), f"{scratch}/other", f"{scratch}/cp1-acc")


def test_a_large_file_is_numbered_alike_when_it_is_split(spark, scratch):
    inbox = Inbox(spark, f"{scratch}/in")
    lines = [f"{k},v{k},50,0,1,0,3,{k}" for k in range(2000)]
    inbox.add_text("a.csv", lines[:5])
    inbox.add_text("b.csv", lines[5:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        stream = text_file_stream(spark, inbox.folder)
        await_all([start_line_ingest(stream, inbox.folder, f"{scratch}/table", f"{scratch}/cp")])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    landed = read_landed(spark, f"{scratch}/table", "seq long, time int").collect()
    assert sorted(map(tuple, landed)) == [(k + 1, k) for k in range(2000)]


def test_many_small_files_do_not_need_a_task_each(spark, scratch):
    inbox, files = Inbox(spark, f"{scratch}/in"), 10 * spark.sparkContext.defaultParallelism
    for k in range(files):
        inbox.add_text(f"{k:03d}.csv", [f"{k},v,50,0,1,0,3,{k}", "no report"])
    lines = text_file_stream(spark, inbox.folder)
    query = start_line_ingest(lines, inbox.folder, f"{scratch}/table", f"{scratch}/cp", f"{scratch}/bad")
    await_all([query])
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    # Stages that were skipped have no info.
    stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) < files
    assert read_landed(spark, f"{scratch}/table", "seq long").count() == files
    assert read_landed(spark, f"{scratch}/bad", "line_id long").count() == files


def test_bytes_that_are_no_text_do_not_stop_a_quarantine(spark, scratch):
    # Deliberately broken for the test: the second line holds a byte that is not UTF-8.
    os.makedirs(f"{scratch}/it's in")
    with open(f"{scratch}/it's in/a.txt", "wb") as file:
        file.write(b"0,a,95,0,1,0,10,16100\n0,b\xff,x,0,1,0,10,16100\n")
    lines = text_file_stream(spark, f"{scratch}/it's in")
    await_all([start_line_ingest(lines, f"{scratch}/it's in", f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/bad")])
    assert read_landed(spark, f"{scratch}/table", "seq long").count() == 1
    assert [r.file_name for r in read_landed(spark, f"{scratch}/bad", "line_id long, file_name string").collect()] == ["a.txt"]
