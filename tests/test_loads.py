"""Tables kept load by load: loading in parts, repeating loads, and failures in between."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from jobpulse import schemas
from jobpulse.operators.classify import classify
from jobpulse.plans import analytics, corrections, loads
from jobpulse.plans.sql import load
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs
from tests import golden
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

T0 = dt.datetime(2024, 5, 6, 3)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture()
def scrapes(spark):
    def rows(*given):
        blank = dict.fromkeys(schemas.VACANCIES.fieldNames()) | {"vacancy_id": 1, "profession": "Cook", "dt": T0.date()}
        return spark.createDataFrame([tuple((blank | row).values()) for row in given], schemas.VACANCIES)

    return rows


def history(spark, folder):
    columns = ("vacancy_id", "version", "salary_from", "skills", "valid_from", "valid_to")
    return spark_rows(loads.read_history(spark, folder).select(*columns))


FEED = [
    {"loaded_at": at(0), "salary_from": 10.0},
    {"loaded_at": at(0), "salary_from": 10.0},  # an exact copy
    {"loaded_at": at(1), "salary_from": 10.0},
    {"loaded_at": at(2), "salary_from": None},
    {"loaded_at": at(3), "salary_from": None, "skills": ["soup", None]},
    {"loaded_at": at(4), "salary_from": None, "skills": ["soup", None]},
    {"loaded_at": at(5), "salary_from": 10.0},
    {"loaded_at": at(1), "vacancy_id": 2},
    {"loaded_at": at(9), "vacancy_id": None},
]
VERSIONS = [
    (1, 1, 10.0, None, at(0), at(2)),
    (1, 2, None, None, at(2), at(3)),
    (1, 3, None, ["soup", None], at(3), at(5)),
    (1, 4, 10.0, None, at(5), None),
    (2, 1, None, None, at(1), None),
]


@pytest.mark.parametrize("hours", [[99], [1, 99], [2, 3, 4, 99], [4, 99]])
def test_history_is_the_same_in_any_number_of_loads(spark, scratch, scrapes, hours):
    start = -1
    for end in hours:
        part = scrapes(*FEED).where(f"loaded_at > timestamp_ntz'{at(start)}' AND loaded_at <= timestamp_ntz'{at(end)}'")
        loads.add_scrapes(part, scratch, compact_every=2)
        loads.add_scrapes(part, scratch, compact_every=2)  # a repeated load adds nothing
        start = end
    assert_same_rows(history(spark, scratch), VERSIONS)


def test_history_ignores_a_load_that_failed(spark, scratch, scrapes):
    loads.add_scrapes(scrapes(*FEED[:3]), scratch)
    loads.add_scrapes(scrapes(*FEED), scratch)
    fs, path = warehouse._fs(spark, f"{scratch}/loads/load=2/_SUCCESS")
    fs.delete(path, False)  # as if the second load had been stopped
    assert_same_rows(history(spark, scratch), [(1, 1, 10.0, None, at(0), None)])
    loads.add_scrapes(scrapes(*FEED), scratch)
    assert_same_rows(history(spark, scratch), VERSIONS)


def test_history_of_no_rows(spark, scratch, scrapes):
    loads.add_scrapes(scrapes(FEED[-1]), scratch)
    assert history(spark, scratch) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_against_reference_sql(spark, folder):
    root = data_dir(folder)
    got = loads.vacancy_history(spark, root)
    want, columns = duckdb_rows(load("vacancy_history"), root)
    assert got.columns == columns
    # where differing rows of a vacancy were loaded at one moment, any of them may count
    ties, _ = duckdb_rows(
        "SELECT DISTINCT vacancy_id FROM (SELECT DISTINCT * FROM vacancies) GROUP BY vacancy_id, loaded_at HAVING count(*) > 1", root
    )
    tied = {row[0] for row in ties}
    rows = spark_rows(got)
    assert_same_rows([r for r in rows if r[0] not in tied], [r for r in want if r[0] not in tied])
    assert {r[0] for r in rows} == {r[0] for r in want}
    latest = analytics.current_vacancies(spark, root).drop("loaded_at")
    assert_same_rows(spark_rows(got.where("valid_to IS NULL").select(*latest.columns)), spark_rows(latest))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_against_reference_sql(spark, folder):
    got = corrections.metrics_corrections(spark, data_dir(folder))
    want, columns = duckdb_rows(load("metrics_corrections"), data_dir(folder))
    assert got.columns == columns
    assert_same_rows(spark_rows(got), want)


def test_corrected_metrics_equal_the_series(spark, scratch):
    t = inputs(spark, data_dir("sf0.001"))
    published = corrections.published_series(t.vacancies, t.profession)
    warehouse.write_partitions(published, f"{scratch}/metrics")
    before = spark_rows(warehouse.read_table(spark, f"{scratch}/metrics", schemas.METRICS))
    found = corrections.correct_metrics_job(t.vacancies, t.profession, scratch, "a")
    changes = spark_rows(found)
    want = spark_rows(analytics.weekly_series(spark, data_dir("sf0.001")))
    for run in ("a", "a", "b"):  # repeated, and run anew when nothing has changed since
        again = spark_rows(corrections.correct_metrics_job(t.vacancies, t.profession, scratch, run))
        assert sorted(map(str, again)) == (sorted(map(str, changes)) if run == "a" else [])
        stored = spark_rows(warehouse.read_table(spark, f"{scratch}/metrics", schemas.METRICS))
        assert_same_rows(stored, want)
    corrected = {row[:3] for row in changes}
    assert {r for r in before if r[:3] not in corrected} == {r for r in stored if r[:3] not in corrected}


def test_corrections_by_hand(spark, scratch):
    """Rows of the golden fixture are loaded on 16 January, a day after the run that reports on them."""
    v, p = golden.frames(spark)
    in_time = v.where("vacancy_id IN (1, 6)").selectExpr(
        *[c for c in v.columns if c != "loaded_at"], "timestamp_ntz'2024-01-14 00:00:00' AS loaded_at"
    )
    rows = v.where("vacancy_id NOT IN (1, 6) OR vacancy_id IS NULL").unionByName(in_time)
    warehouse.write_partitions(corrections.published_series(rows, p, golden.AS_OF, golden.AS_OF), f"{scratch}/metrics")
    got = spark_rows(corrections.correct_metrics_job(rows, p, scratch, "a", golden.AS_OF, golden.AS_OF))
    extra = {1: ("update", 1, 125000.0), 2: ("insert", None, None), 3: ("insert", None, None)}
    assert_same_rows(got, [(*row, *extra[row[1]]) for row in golden.WEEKLY_METRICS])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_weeks_against_reference_sql(spark, folder):
    got = loads.skill_first_seen(spark, data_dir(folder))
    want, columns = duckdb_rows(load("skill_first_seen"), data_dir(folder))
    assert got.columns == columns
    assert_same_rows(spark_rows(got), want)


def test_first_weeks_only_move_earlier(spark, scratch, scrapes):
    cook = spark.createDataFrame([(7, "cook", None)], schemas.PROFESSION)
    weeks = [dt.date(2024, 5, 5), dt.date(2024, 5, 13), dt.date(2024, 4, 29)]  # a Sunday and two Mondays
    names = [[" Soup", None, " "], ["soup", "fish"], ["SOUP "]]
    for day, skills in [*zip(weeks, names), (weeks[0], names[0])]:
        got = loads.add_first_seen(scrapes({"dt": day, "skills": skills}), cook, scratch)
    assert_same_rows(spark_rows(got), [(7, "soup", weeks[2]), (7, "fish", weeks[1])])


@pytest.mark.parametrize("days", [("2024-02-10", "2024-09-20"), ("2024-03-05", "2024-03-05"), ("2023-01-01", "2023-02-01")])
def test_ranges_within_their_error(spark, scratch, days):
    t = inputs(spark, data_dir("odd"))
    for name, rows in [*loads.feed_loads(t.vacancies, 200), ("again", t.vacancies.limit(0))]:
        loads.add_summaries(rows, t.profession, scratch, name)
        loads.add_summaries(rows, t.profession, scratch, name)  # replaces its own rows
    got = loads.read_range(spark, scratch, *days).collect()
    ids, skills = defaultdict(set), defaultdict(Counter)
    for r in classify(t.vacancies.where(f"dt BETWEEN '{days[0]}' AND '{days[1]}'"), t.profession).collect():
        ids[r.profession_id] |= {r.vacancy_id} - {None}
        skills[r.profession_id].update(s for s in r.skills or [] if s is not None)
    counts = {r.profession_id: r.approx_cnt for r in got if r.measure == "vacancies"}
    assert counts.keys() == ids.keys()
    assert all(abs(counts[p] - len(found)) <= 0.05 * len(found) for p, found in ids.items())
    listed = {(r.profession_id, r.name): r.approx_cnt for r in got if r.measure == "skill"}
    for p, found in skills.items():
        total = sum(found.values())
        assert {name for name, n in found.items() if n >= 0.01 * total} <= {name for q, name in listed if q == p}
        assert all(found[name] >= 0.005 * total and abs(found[name] - n) <= 0.005 * total for (q, name), n in listed.items() if q == p)
