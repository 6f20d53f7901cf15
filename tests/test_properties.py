"""Properties of the reports on real-shaped rows with NULLs and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobpulse.plans import reports
from jobpulse.sources.tables import inputs
from tests.helpers import assert_same_rows, spark_rows

AS_OF = dt.date(2024, 3, 11)


@pytest.fixture(scope="module")
def tables(spark, odd):
    t = inputs(spark, odd)
    v = t.vacancies.where(F.col("dt").between(F.lit(dt.date(2024, 2, 26)), F.lit(dt.date(2024, 3, 17))))
    return v.checkpoint(), t.profession.checkpoint()


def test_all_professions_equal_union_of_each(spark, tables):
    v, p = tables
    together = spark_rows(reports.weekly_metrics_report(v, p, AS_OF))
    ids = [r.profession_id for r in p.collect()]
    alone = []
    for pid in ids:
        alone += spark_rows(reports.weekly_metrics_report(v, p.where(F.col("profession_id") == pid), AS_OF))
    assert_same_rows(together, alone)


def test_backfill_equals_weekly_when_report_date_is_the_run_date(spark, tables):
    v, p = tables
    in_window = F.col("dt").between(F.lit(AS_OF - dt.timedelta(days=7)), F.lit(AS_OF - dt.timedelta(days=1)))
    stamped = v.withColumn("dt_t", F.when(in_window, F.lit(AS_OF)))
    assert_same_rows(
        spark_rows(reports.history_metrics_report(stamped, p)), spark_rows(reports.weekly_metrics_report(v, p, AS_OF))
    )
    assert_same_rows(
        spark_rows(reports.history_top_skills_report(stamped, p)),
        spark_rows(reports.weekly_top_skills_report(v, p, AS_OF)),
    )


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, tables, parts):
    v, p = tables
    base = spark_rows(reports.weekly_metrics_report(v, p, AS_OF))
    assert_same_rows(spark_rows(reports.weekly_metrics_report(v.repartition(parts), p, AS_OF)), base)
    skills = spark_rows(reports.weekly_top_skills_report(v, p, AS_OF))
    assert_same_rows(spark_rows(reports.weekly_top_skills_report(v.repartition(parts), p, AS_OF)), skills)
