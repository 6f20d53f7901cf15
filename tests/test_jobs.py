"""Write jobs: idempotent reruns, dictionary validation and their summaries."""

import datetime as dt
import os

import pytest

from jobpulse import schemas
from jobpulse.plans import jobs, reports
from jobpulse.plans.sql import load
from jobpulse.sources import warehouse
from tests import golden
from tests.helpers import assert_same_rows, spark_rows


def test_weekly_load_rerun_keeps_one_copy_and_other_dates(spark, scratch):
    v, p = golden.frames(spark)
    first = jobs.weekly_load_job(spark, v, p, scratch, golden.AS_OF).collect()
    assert {(r.table_name, r.rows) for r in first} == {("metrics", 3), ("skills", 10)}
    other = dt.date(2024, 1, 22)
    jobs.weekly_load_job(spark, v, p, scratch, other)
    again = jobs.weekly_load_job(spark, v, p, scratch, golden.AS_OF).collect()
    assert sorted(first) == sorted(again)
    stored = warehouse.read_table(spark, f"{scratch}/metrics", schemas.METRICS)
    assert_same_rows(
        spark_rows(stored.where(stored.dt == golden.AS_OF)), golden.WEEKLY_METRICS
    )
    assert stored.where(stored.dt == other).count() == reports.weekly_metrics_report(v, p, other).count()


def test_weekly_load_rejects_repeated_profession_ids(spark, scratch):
    v, _ = golden.frames(spark)
    p = spark.createDataFrame(golden.PROFESSIONS + [(1, "x", None), (None, "y", None)], schemas.PROFESSION)
    with pytest.raises(jobs.InvalidDictionary):
        jobs.weekly_load_job(spark, v, p, scratch, golden.AS_OF)
    assert not warehouse.exists(spark, f"{scratch}/metrics")


def test_backfill_rerun_is_idempotent(spark, scratch):
    v, p = golden.frames(spark)
    a = jobs.backfill_load_job(spark, v, p, scratch).collect()
    b = jobs.backfill_load_job(spark, v, p, scratch).collect()
    assert sorted(a) == sorted(b)
    assert {(r.table_name, r.rows, r.dates) for r in a} == {("metrics", 5, 3), ("skills", 12, 3)}
    stored = warehouse.read_table(spark, f"{scratch}/skills", schemas.SKILLS)
    assert_same_rows(spark_rows(stored), golden.HISTORY_SKILLS)


def test_metrics_merge_rerun(spark, scratch):
    v, p = golden.frames(spark)
    first = spark_rows(jobs.metrics_merge_job(spark, v, p, scratch))
    again = spark_rows(jobs.metrics_merge_job(spark, v, p, scratch))
    assert_same_rows(again, first)
    from jobpulse.plans import analytics

    weekly = spark_rows(analytics.weekly_series_report(v, p))
    assert_same_rows([r[:-1] for r in first if r[-1] == "weekly"], weekly)
    history = spark_rows(reports.history_metrics_report(v, p))
    weekly_keys = {r[:3] for r in weekly}
    assert_same_rows([r[:-1] for r in first if r[-1] == "history"], [r for r in history if r[:3] not in weekly_keys])


def test_upsert_replaces_only_matching_keys(spark, scratch):
    from pyspark.sql import functions as F

    v, p = golden.frames(spark)
    history = reports.history_metrics_report(v, p).withColumn("source", F.lit("history"))
    warehouse.upsert(spark, scratch, history, jobs.METRICS_KEY, jobs.MERGED_METRICS)
    changed = history.where(F.col("dt") == golden.AS_OF).limit(1).withColumn("source", F.lit("weekly"))
    warehouse.upsert(spark, scratch, changed, jobs.METRICS_KEY, jobs.MERGED_METRICS)
    stored = warehouse.read_table(spark, scratch, jobs.MERGED_METRICS)
    assert stored.count() == 5
    assert stored.where(F.col("source") == "weekly").count() == 1


def test_weekly_rerun_with_an_empty_report_leaves_no_rows(spark, scratch):
    v, p = golden.frames(spark)
    jobs.weekly_load_job(spark, v, p, scratch, golden.AS_OF)
    again = jobs.weekly_load_job(spark, v.limit(0), p, scratch, golden.AS_OF).collect()
    assert {(r.table_name, r.rows) for r in again} == {("metrics", 0), ("skills", 0)}
    assert warehouse.read_table(spark, f"{scratch}/metrics", schemas.METRICS).count() == 0
