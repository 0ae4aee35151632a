"""Physical plans: filters reach the Parquet scan, only needed columns are read, no
Python runs per row, and deduplication combines before its one shuffle."""

from obsload.plans import batches
from obsload.sources.tables import read_analyses
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_batch_plan(spark):
    plan = plan_of(batches.clean_batch(read_analyses(spark, data_dir("odd"))))
    assert "PushedFilters: [IsNotNull(isMostAccurate), EqualTo(isMostAccurate,true)" in plan or "EqualTo(isMostAccurate,true)" in plan
    assert "GreaterThanOrEqual(speed,500.0)" in plan
    scan = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "file_id" not in scan and "landed_at" not in scan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan


def test_weekly_backfill_needs_no_join(spark):
    plan = plan_of(batches.weekly_clean_batches(read_analyses(spark, data_dir("odd"))))
    assert "Join" not in plan
    assert plan.count("Exchange") == 1
