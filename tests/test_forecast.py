"""Speed forecasts: a worked case, no look ahead, and the error on the second day."""

import os
import random

import pytest

from roadwatch.operators.forecast import SPEED_FORECAST_SQL, speed_forecast
from roadwatch.schemas import REPORT_SCHEMA


def _report(time, spd, seg, direction=0, xway="0"):
    return (time, time, "made up", spd, xway, 1, direction, seg, seg * 1609)


def _forecasts(spark, rows, since=600):
    found = speed_forecast(spark.createDataFrame(rows, REPORT_SCHEMA), since).collect()
    return {(r.xway, r.dir, r.seg, r.interval_start): (r.avg_spd, r.forecast) for r in found}


def test_forecast_takes_the_traffic_on_its_way(spark):
    rows = [_report(0, 40, 20), _report(300, 80, 11), _report(599, 70, 20), _report(400, 10, 10), _report(400, 10, 21)]
    rows += [_report(600, 50, 20), _report(899, 60, 20), _report(700, None, 20), _report(700, None, 30), _report(650, 30, 20, 1)]
    roads = (40 + 80 + 70 + 10 + 10) / 5
    got = _forecasts(spark, rows)
    assert got == {
        ("0", 0, 20, 600): (55, pytest.approx((80 + 70 + (40 + 70 + 500 * roads) / 502) / 3)),
        ("0", 1, 20, 600): (30, pytest.approx(roads)),
    }


def test_falling_roads_and_roads_without_a_past(spark):
    assert _forecasts(spark, [_report(0, 50, 3, 2)], since=0) == {("0", 2, 3, 0): (50, 60)}
    got = _forecasts(spark, [_report(300, 90, 8, 2), _report(300, 10, 4, 2), _report(600, 70, 5, 2)])
    assert got["0", 2, 5, 600][1] == pytest.approx((90 + 50) / 2)
    assert _forecasts(spark, []) == {}


def test_later_reports_change_no_forecast(spark):
    rng = random.Random(2)
    rows = [_report(rng.randrange(2400), rng.randrange(90), rng.randrange(12), rng.randrange(2)) for _ in range(300)]
    later = [_report(r[1], 5, r[8] // 1609, r[6]) if r[1] >= 1500 else r for r in rows]
    before, after = _forecasts(spark, rows), _forecasts(spark, later)
    early = [k for k in before if k[3] <= 1500]
    assert early and all(before[k][1] == after[k][1] for k in early)


def test_forecast_beats_the_first_days_mean_and_matches_sql(spark):
    duckdb = pytest.importorskip("duckdb")
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "position_reports.parquet")
    reports = spark.read.parquet(path)
    mean = reports.where("time < 86400").selectExpr("avg(spd)").first()[0]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in speed_forecast(reports).collect()}
    error = sum(abs(forecast - speed) for speed, forecast in got.values())
    assert error < 0.7 * sum(abs(mean - speed) for speed, _ in got.values())
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW position_reports AS FROM '{path}'")
        expected = {tuple(r[:4]): r[4:] for r in db.execute(SPEED_FORECAST_SQL).fetchall()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
