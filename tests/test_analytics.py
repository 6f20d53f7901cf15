"""Further reports against reference SQL, on small and odd data."""

import os

import pytest

from jobpulse.plans import analytics
from jobpulse.plans.sql import load
from tests.helpers import assert_same_rows, duckdb_rows

WITH_SQL = [
    "weekly_series",
    "weekly_metrics_as_loaded",
    "monthly_metrics",
    "metrics_week_over_week",
    "rolling_4week_metrics",
    "profession_ranking",
    "experience_mix_trend",
    "region_metrics_rollup",
    "profession_cube",
    "unmatched_titles",
    "ambiguous_titles",
    "skill_trends_weekly",
    "salary_by_skill",
    "top_skills_per_city",
    "skill_share",
    "skill_normalization",
    "profession_similarity",
    "salary_in_rur",
    "converted_salary_metrics",
    "salary_quantiles_exact",
    "salary_outliers",
    "salary_band_histogram",
    "late_arrivals",
    "distinct_vacancies_per_week",
    "current_vacancies",
    "quarantine_vacancies",
    "profession_check",
    "unknown_cities",
    "vacancy_duplicates_report",
    "vacancy_lifetime",
    "salary_by_region_rur",
]


ROUNDING_TIES = {"converted_salary_metrics": 3, "salary_by_region_rur": 3}


def test_current_vacancies_with_tied_scrapes(spark, odd):
    """Where differing rows share the latest loaded_at any may be kept: compare the
    fixed part, and check that every kept row is one of the input rows."""
    from jobpulse.schemas import VACANCY_COLUMNS

    got = analytics.current_vacancies(spark, odd)
    want, _ = duckdb_rows(load("current_vacancies"), odd)
    assert_same_rows([(r.vacancy_id, r.loaded_at) for r in got.collect()], [(r[0], r[-1]) for r in want])
    from jobpulse.sources.tables import inputs

    assert got.select(*VACANCY_COLUMNS).subtract(inputs(spark, odd).vacancies).count() == 0


def test_approx_distinct_within_bounds(spark, odd):
    got = {(r.city_id, r.week_start): (r.rows, r.approx_ids) for r in analytics.approx_distinct_vacancies(spark, odd).collect()}
    exact = {(r.city_id, r.week_start): (r.rows, r.ids) for r in analytics.distinct_vacancies_per_week(spark, odd).collect()}
    assert got.keys() == exact.keys()
    errs = []
    for k, (rows, ids) in exact.items():
        assert got[k][0] == rows
        est = got[k][1]
        err = abs(est - ids) / ids if ids else float(est != 0)
        assert err <= 0.15, (k, est, ids)
        errs.append(err)
    assert sum(errs) / len(errs) <= 0.05


def test_approx_quantiles_rank_error(spark, odd):
    import math
    from collections import defaultdict

    from jobpulse.operators import quantiles
    from jobpulse.operators.classify import classify
    from jobpulse.sources.tables import inputs

    t = inputs(spark, odd)
    values = defaultdict(list)
    for r in quantiles.home_salaries(classify(t.vacancies, t.profession)).collect():
        values[r.profession_id].append(r.salary)
    got = analytics.approx_salary_quantiles(spark, odd).collect()
    assert {r.profession_id for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.profession_id])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = max(0, math.floor(q * n - 0.01 * n) - 1)
            hi = min(n - 1, math.ceil(q * n + 0.01 * n))
            assert v in vals[lo : hi + 1], (r.profession_id, q, v)


def test_approx_top_skills_support(spark, odd):
    from collections import Counter, defaultdict

    from jobpulse.operators.classify import classify
    from jobpulse.sources.tables import inputs

    t = inputs(spark, odd)
    counts = defaultdict(Counter)
    for r in classify(t.vacancies, t.profession).select("profession_id", "skills").collect():
        for s in r.skills or []:
            if s is not None:
                counts[r.profession_id][s] += 1
    got = {(r.profession_id, r.name): r.approx_mentions for r in analytics.approx_top_skills(spark, odd).collect()}
    for pid, c in counts.items():
        total = sum(c.values())
        for name, n in c.items():
            if n >= 0.01 * total:
                assert (pid, name) in got
            if (pid, name) in got:
                assert n >= 0.005 * total
                assert abs(got[(pid, name)] - n) <= 0.005 * total
