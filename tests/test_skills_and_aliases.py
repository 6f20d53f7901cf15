"""Skill pay, skill sets and alias repair, against brute force and reference SQL."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobpulse import schemas
from jobpulse.operators.skill_pay import skill_pay
from jobpulse.operators.skill_sets import skill_sets
from jobpulse.plans import aliases, jobs, reports
from jobpulse.plans.sql import load
from jobpulse.sources import warehouse
from tests import golden
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

ALIASES = [(1, "повар", "cook"), (2, "senior", None), (3, "baker", None)]
SKILLS = ["soup", " Soup", "fish", "bread", "Knives ", "rare", "", None]


def vacancies(spark, rows):
    blank = dict.fromkeys(schemas.VACANCIES.fieldNames())
    return spark.createDataFrame([tuple((blank | row).values()) for row in rows], schemas.VACANCIES)


def made_up(count, seed=0):
    """Random vacancies made up for the test, some repeated."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        salary = draw.choice([None, 0.0, *[draw.uniform(50, 400) for _ in range(8)]])
        rows.append({
            "vacancy_id": draw.choice([i, i, i, i // 2, None]),
            "city_id": draw.choice([1, 2, None]),
            "profession": draw.choice(["Cook", "Senior-Cook", "baker", "Senior baker", "driver", None]),
            "salary_currency": draw.choice(["RUR", "RUR", "RUR", "USD"]),
            "salary_from": salary, "salary_to": salary,
            "experience": draw.choice(["noExperience", "moreThan6", None]),
            "skills": draw.choice([None, draw.choices(SKILLS, [5, 2, 4, 4, 3, 0.3, 1, 1], k=draw.randint(0, 6))]),
        })
    return rows + rows[:20]


def skills_of(row):
    return {s.strip().lower() for s in row["skills"] or [] if s and s.strip()}


def professions_of(row):
    title = (row["profession"] or "").lower().replace("-", " ")
    return [i for i, *names in ALIASES if any(name and name in title for name in names)]


def test_skill_pay_solves_the_ridge_regression(spark):
    rows = made_up(400)
    got = {r.skill: r for r in skill_pay(vacancies(spark, rows), spark.createDataFrame(ALIASES, schemas.PROFESSION)).collect()}
    kept = [r for r in rows if professions_of(r) and r["salary_currency"] == "RUR" and r["salary_from"]]
    counts = Counter(skill for row in kept for skill in skills_of(row))
    named = sorted(skill for skill, n in counts.items() if n >= 30)
    assert {skill: r.vacancies for skill, r in got.items()} == {skill: counts[skill] for skill in named} and "rare" not in got
    facts = [
        {*[("skill", s) for s in skills_of(r) if s in named], *[("job", p) for p in professions_of(r)], ("city", r["city_id"]), ("level", r["experience"])}
        for r in kept
    ]
    columns = sorted({f for row in facts for f in row if f[1] is not None}, key=str)
    x = np.array([[f in row for f in columns] + [1.0] for row in facts], float)
    y = np.log([r["salary_from"] for r in kept])
    solved = np.linalg.solve(x.T @ x + np.diag([1.0] * len(columns) + [0.0]), x.T @ y)
    for skill in named:
        assert abs(got[skill].pay_factor - np.exp(solved[columns.index(("skill", skill))])) < 1e-6


def test_skill_pay_without_frequent_skills(spark):
    dictionary = spark.createDataFrame(ALIASES, schemas.PROFESSION)
    assert skill_pay(vacancies(spark, made_up(20)), dictionary).count() == 0
    assert skill_pay(vacancies(spark, []), dictionary).count() == 0


def test_skill_sets_like_brute_force(spark):
    rows = made_up(500, seed=2)
    got = skill_sets(vacancies(spark, rows), spark.createDataFrame(ALIASES, schemas.PROFESSION), least=12, share=0.1)
    asked = defaultdict(lambda: defaultdict(set))
    for row in rows:
        for p in professions_of(row) if row["vacancy_id"] is not None and skills_of(row) else []:
            asked[p][row["vacancy_id"]] |= skills_of(row)
    want = []
    for p, sets in asked.items():
        n, share = len(sets), Counter(skill for s in sets.values() for skill in s)
        for size in range(2, 7):
            for some in itertools.combinations(sorted(share), size):
                together = sum(set(some) <= s for s in sets.values())
                if together >= max(12, 0.1 * n):
                    want.append((p, list(some), together, together / n / np.prod([share[s] / n for s in some])))
    assert max(len(row[1]) for row in want) >= 3
    assert_same_rows(spark_rows(got), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_metrics_against_reference_sql(spark, folder):
    got = aliases.alias_repair(spark, data_dir(folder))
    want, columns = duckdb_rows(load("alias_repair"), data_dir(folder))
    assert got.columns == columns
    assert_same_rows(spark_rows(got), want)


def test_repaired_tables_equal_the_reports_over_the_repaired_dictionary(spark, scratch):
    v, p = golden.frames(spark)
    jobs.backfill_load_job(spark, v, p, scratch)
    # a row of the profession to repair that no report gives any more, alone on its day
    stale = [(1, 4, golden.D(2023, 1, 2), "old", 1)]
    warehouse.write_partitions(spark.createDataFrame(stale, schemas.SKILLS), f"{scratch}/skills")
    repaired = aliases.repaired_aliases(p).drop("changed")
    for _ in range(2):  # a repeated job leaves one copy of each row
        found = aliases.repair_aliases_job(spark, v, p, scratch)
        assert {r.profession_id for r in found.collect()} == {4}
        for name, report in (("metrics", reports.history_metrics_report), ("skills", reports.history_top_skills_report)):
            stored = warehouse.read_table(spark, f"{scratch}/{name}", getattr(schemas, name.upper()))
            assert_same_rows(spark_rows(stored), spark_rows(report(v, repaired)))
    assert aliases.repaired_aliases(repaired).where("changed").count() == 0
