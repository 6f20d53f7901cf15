"""Reports on a few rows made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from jobpulse import schemas
from jobpulse.plans import analytics

MONDAY = dt.date(2024, 5, 6)


@pytest.fixture()
def tables(spark, scratch):
    """Writes vacancies of one profession, given as dicts of the columns that matter."""

    def write(rows):
        blank = dict.fromkeys(schemas.VACANCIES.fieldNames()) | {"profession": "Старший Повар", "city_id": 1, "dt": MONDAY}
        full = [tuple((blank | {"vacancy_id": i} | row).values()) for i, row in enumerate(rows)]
        spark.createDataFrame(full, schemas.VACANCIES).write.parquet(f"{scratch}/vacancies.parquet")
        cooks = [(7, "повар", "cook"), (8, "старший", None)]
        spark.createDataFrame(cooks, "profession_id int, name string, en_name string").write.parquet(
            f"{scratch}/profession.parquet"
        )
        return scratch

    return write


def test_skill_share_counts_each_row_once(spark, tables):
    rows = [{"skills": ["soup", "soup", None]}, {"skills": ["soup", "fish"]}, {"skills": []}, {"skills": None}]
    got = {tuple(r) for r in analytics.skill_share(spark, tables(rows)).collect()}
    assert got == {(p, *row) for p in (7, 8) for row in (("soup", 2, 4, 0.5), ("fish", 1, 4, 0.25))}


def test_skill_trends_compare_with_the_week_before_only(spark, tables):
    later = [MONDAY + dt.timedelta(days=n) for n in (7, 21)]
    rows = [{"skills": ["soup", "soup"]}, {"skills": None}, *({"skills": ["soup"], "dt": day} for day in later)]
    got = analytics.skill_trends_weekly(spark, tables(rows)).where("profession_id = 7").collect()
    found = {(r.week_start, r.mentions, r.vacancies, r.share, r.prev_mentions) for r in got}
    assert found == {(MONDAY, 2, 2, 1.0, None), (later[0], 1, 1, 1.0, 2), (later[1], 1, 1, 1.0, None)}


def test_ambiguous_titles_count_all_spellings(spark, tables):
    rows = [{}, {"profession": "старший-повар"}, {"profession": "повар"}, {"profession": None}]
    got = analytics.ambiguous_titles(spark, tables(rows)).collect()
    assert [tuple(r) for r in got] == [("старший повар", [7, 8], 2)]


def test_top_skills_per_city_keep_ties(spark, tables):
    rows = [{"skills": ["a", "b", "c"]}, {"skills": ["a"]}, {"skills": ["z", None], "city_id": 2}]
    got = analytics.top_skills_per_city(spark, tables(rows), k=2).where("profession_id = 7").collect()
    assert {(r.city_id, r.name) for r in got} == {(1, "a"), (1, "b"), (1, "c"), (2, "z")}


def paid(amount, day=MONDAY, **other):
    return {"dt": day, "salary_currency": "RUR", "salary_from": amount, "salary_to": amount, **other}


def test_week_over_week_compares_neighbouring_weeks_only(spark, tables):
    later = [MONDAY + dt.timedelta(days=n) for n in (7, 28)]
    rows = [paid(100.0), paid(300.0), paid(250.0, later[0]), paid(9.0, later[1]), paid(9.0, city_id=None)]
    got = analytics.metrics_week_over_week(spark, tables(rows)).where("profession_id = 7").collect()
    runs = [day + dt.timedelta(days=7) for day in (MONDAY, *later)]
    assert {tuple(r)[2:] for r in got} == {
        (runs[0], 2, None, None, 200.0, None, None),
        (runs[1], 1, 2, -1, 250.0, 200.0, 25.0),
        (runs[2], 1, None, None, 9.0, None, None),
    }


def test_rolling_metrics_hold_each_row_for_four_mondays(spark, tables):
    rows = [paid(100.0), paid(None), paid(400.0, MONDAY + dt.timedelta(days=21)), {"vacancy_id": None}]
    got = analytics.rolling_4week_metrics(spark, tables(rows)).where("profession_id = 7").collect()
    after = [MONDAY + dt.timedelta(days=7 * n) for n in range(1, 8)]
    want = {(day, 2, 3, 100.0) for day in after[:3]} | {(after[3], 3, 4, 250.0)} | {(day, 1, 1, 400.0) for day in after[4:]}
    assert {tuple(r)[2:] for r in got} == want


def test_regions_roll_up_to_countries_and_all(spark, tables):
    rows = [paid(100.0), paid(200.0, city_id=2), paid(600.0, city_id=3), paid(5.0, city_id=9), {"city_id": 1, "vacancy_id": None}]
    root = tables(rows)
    areas = [(1, "a", 10, "A", "RU"), (2, "b", 11, "B", "RU"), (3, "c", 20, "C", "KZ")]
    spark.createDataFrame(areas, schemas.AREAS).write.parquet(f"{root}/areas.parquet")
    got = analytics.region_metrics_rollup(spark, root).where("profession_id = 8").collect()
    assert {tuple(r) for r in got} == {
        ("region", "RU", 10, 8, 1, 2, 100.0), ("region", "RU", 11, 8, 1, 1, 200.0), ("region", "KZ", 20, 8, 1, 1, 600.0),
        ("country", "RU", None, 8, 2, 3, 150.0), ("country", "KZ", None, 8, 1, 1, 600.0), ("all", None, None, 8, 3, 4, 300.0),
    }
