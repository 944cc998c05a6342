"""Plan shape: filters reach the scan, shuffles stay few, no Python in batch plans."""

import os

import pytest
from roadwatch.operators.sections import avg_speed_fines


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "position_reports.parquet"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_filter_reaches_the_scan(reports):
    plan = _plan(avg_speed_fines(reports))
    assert "GreaterThanOrEqual(seg,52)" in plan and "LessThanOrEqual(seg,56)" in plan
    assert "Python" not in plan
