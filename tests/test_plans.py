"""Physical plan checks for the core reports: one scan of the fact table, the date
filter pushed into the scan, no Python evaluation, partial top-k before the shuffle."""

import os

import pytest

from jobpulse.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_weekly_metrics_plan(spark, root):
    plan = _plan(reports.weekly_metrics(spark, root))
    assert plan.count("vacancies.parquet") == 1
    assert "GreaterThanOrEqual(dt,2024-05-27)" in plan and "LessThanOrEqual(dt,2024-06-02)" in plan
    assert "BroadcastNestedLoopJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "skills" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan


def test_weekly_top_skills_plan(spark, root):
    plan = _plan(reports.weekly_top_skills(spark, root))
    assert plan.count("vacancies.parquet") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EvalPython" not in plan


def test_history_metrics_plan(spark, root):
    plan = _plan(reports.history_metrics(spark, root))
    assert plan.count("vacancies.parquet") == 1
    assert "IsNotNull(dt_t)" in plan
    assert "EvalPython" not in plan


def test_as_loaded_cutoff_ignores_session_time_zone(spark, root):
    from jobpulse.plans import analytics

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
        shifted = sorted(tuple(r) for r in analytics.weekly_metrics_as_loaded(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    plain = sorted(tuple(r) for r in analytics.weekly_metrics_as_loaded(spark, root).collect())
    assert shifted == plain
