"""The report archive, loaded again and again, on made-up reports and lines."""

import os

import pytest

from roadwatch.plans.archive import add_to_archive, load_archive, read_archive
from roadwatch.schemas import REPORT_SCHEMA

REPORT = (1, 86399, "a", None, "0", 2, 0, 5, 8100)
LINE = "86399,a,70,0,1,0,5,8100"


def _load(spark, scratch, reports, lines, uploads):
    return load_archive(
        spark.createDataFrame(reports, REPORT_SCHEMA),
        spark.createDataFrame(list(enumerate(lines)), "seq long, line string"),
        spark.createDataFrame([(k, "f", t) for k, t in enumerate(uploads)], "line_id long, file_name string, line string"),
        f"{scratch}/archive",
        f"{scratch}/quarantine",
    )


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_report_is_kept_once_wherever_it_comes_from(spark, scratch):
    uploads = [LINE, "86400,a,80,0,1,0,5,8100,more", "86399,a ,1,0,1,0,5,8100", "86399,,1,0,1,0,5,8100", "time,vid"]
    archive = _load(spark, scratch, [REPORT, REPORT], [LINE, LINE], uploads)
    expected = [
        (0, 86399, "a", 70, "0", 2, 0, 5, 8100),
        (1, 86400, "a", 80, "0", 1, 0, 5, 8100),
        (0, 86399, "a ", 1, "0", 1, 0, 5, 8100),
        (0, 86399, "", 1, "0", 1, 0, 5, 8100),
    ]
    assert archive.columns == ["day", "time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]
    assert _rows(archive) == sorted(expected, key=str)
    assert [(r.line, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [("time,vid", "fields")]
    assert _rows(_load(spark, scratch, [REPORT], [LINE], uploads)) == sorted(expected, key=str)


def test_a_later_load_adds_to_its_days_and_leaves_the_others(spark, scratch):
    path = f"{scratch}/archive"
    for time, speed in ((10, 50), (90_000, 60), (20, 70), (10, 55)):
        add_to_archive(spark.createDataFrame([(1, time, "a", speed, "0", 1, 0, 5, 8100)], REPORT_SCHEMA), path)
    assert [(r.day, r.time, r.spd) for r in read_archive(spark, path).orderBy("time").collect()] == [
        (0, 10, 55), (0, 20, 70), (1, 90_000, 60),
    ]


def test_a_malformed_gateway_line_leaves_the_archive_alone(spark, scratch):
    before = _rows(_load(spark, scratch, [REPORT], [], []))
    with pytest.raises(Exception, match="malformed report line 0"):
        _load(spark, scratch, [(*REPORT[:8], 1)], ["no report"], [])
    assert _rows(read_archive(spark, f"{scratch}/archive")) == before


def test_a_load_writes_the_archive_alone(spark, scratch):
    folder = spark.conf.get("spark.checkpoint.dir") + "/roadwatch"
    before = os.listdir(folder) if os.path.exists(folder) else []
    for time in (10, 20):
        add_to_archive(spark.createDataFrame([(1, time, "a", 50, "0", 1, 0, 5, 8100)], REPORT_SCHEMA), f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").count() == 2
    assert (os.listdir(folder) if os.path.exists(folder) else []) == before
