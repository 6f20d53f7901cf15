"""The core reports on the hand-built fixture and against reference SQL."""

import pytest

from jobpulse.operators import breakdowns
from jobpulse.operators.classify import classify
from jobpulse.plans import reports
from jobpulse.plans.sql import load
from jobpulse.schemas import METRICS, SKILLS
from tests import golden
from tests.helpers import assert_columns, assert_same_rows, spark_rows


def test_weekly_metrics_golden(spark):
    v, p = golden.frames(spark)
    out = reports.weekly_metrics_report(v, p, golden.AS_OF)
    assert_columns(out, METRICS)
    assert_same_rows(spark_rows(out), golden.WEEKLY_METRICS)


def test_history_metrics_golden(spark):
    v, p = golden.frames(spark)
    out = reports.history_metrics_report(v, p)
    assert_columns(out, METRICS)
    assert_same_rows(spark_rows(out), golden.HISTORY_METRICS)


def test_weekly_top_skills_golden(spark):
    v, p = golden.frames(spark)
    out = reports.weekly_top_skills_report(v, p, golden.AS_OF)
    assert_columns(out, SKILLS)
    assert_same_rows(spark_rows(out), golden.WEEKLY_SKILLS)


def test_history_top_skills_golden(spark):
    v, p = golden.frames(spark)
    assert_same_rows(spark_rows(reports.history_top_skills_report(v, p)), golden.HISTORY_SKILLS)


def test_top_k_tie_break(spark):
    v, p = golden.frames(spark)
    out = reports.weekly_top_skills_report(v, p, golden.AS_OF, k=2)
    got = sorted((r.profession_id, r.city_id, r.name, r.cnt) for r in out.collect() if r.profession_id == 1)
    assert got == [(1, 1, "Python", 1), (1, 1, "SQL", 3)]


def test_single_aggregate_equals_joined_breakdowns(spark):
    """The one-pass metrics equal the four separate breakdowns inner-joined."""
    v, p = golden.frames(spark)
    from jobpulse.operators import periods

    c = classify(periods.weekly_period(v, golden.AS_OF), p)
    keys = ["city_id", "profession_id", "dt"]
    joined = (
        breakdowns.vacancy_totals(c)
        .join(breakdowns.experience_counts(c), keys)
        .join(breakdowns.experience_salaries(c), keys)
        .join(breakdowns.schedule_counts(c), keys)
        .select(*METRICS.fieldNames())
    )
    assert_same_rows(spark_rows(joined), spark_rows(breakdowns.metrics(c)))


def test_gram_index_classification_matches_broadcast(spark, odd):
    """The large-dictionary path returns exactly the rows of the broadcast path."""
    from jobpulse.sources.tables import inputs

    t = inputs(spark, odd)
    v = t.vacancies.where("dt between date'2024-03-01' and date'2024-03-20'")
    cols = ["vacancy_id", "profession", "loaded_at", "profession_id"]
    small = classify(v, t.profession).select(*cols)
    large = classify(v, t.profession, max_broadcast=0).select(*cols)
    assert_same_rows(spark_rows(large), spark_rows(small))


def test_gram_index_short_and_empty_aliases(spark):
    v, _ = golden.frames(spark)
    p = spark.createDataFrame(
        [(1, "", None), (2, "c", "ан"), (3, "data analyst", None)], "profession_id int, name string, en_name string"
    )
    cols = ["vacancy_id", "profession", "profession_id"]
    small = classify(v, p).select(*cols)
    large = classify(v, p, max_broadcast=0).select(*cols)
    assert_same_rows(spark_rows(large), spark_rows(small))
    # the empty alias matches every non-NULL title
    assert small.where("profession_id = 1").count() == 13


ORACLE_QUERIES = [
    "weekly_metrics",
    "weekly_top_skills",
    "history_metrics",
    "history_top_skills",
    "classify_vacancies",
    "trailing_week",
    "history_period",
    "salary_midpoint",
    "vacancy_totals",
    "experience_counts",
    "experience_salaries",
    "schedule_counts",
    "explode_skills",
    "skill_counts",
]

FUNCTIONS = {"normalize_title": reports.normalize_title_query}
SQL_NAMES = {"joined_breakdowns": "weekly_metrics"}
