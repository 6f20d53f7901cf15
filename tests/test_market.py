"""Market reports: against reference SQL, and on rows made up for the test."""

import datetime as dt
import re

import pytest

from jobpulse import schemas
from jobpulse.operators import forecast, misspellings, pay, runs
from jobpulse.plans import market
from jobpulse.plans.sql import load
from tests.helpers import assert_close_rows, assert_same_rows, data_dir, duckdb_rows, spark_rows

DAY = dt.date(2024, 5, 6)  # a Monday
COOKS = [(7, "повар", "cook"), (8, "пекарь", None)]


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.fixture()
def vacancies(spark):
    def rows(*given):
        blank = dict.fromkeys(schemas.VACANCIES.fieldNames()) | {
            "profession": "Cook", "city_id": 1, "dt": DAY, "salary_currency": "RUR", "experience": "noExperience",
            "loaded_at": dt.datetime(2024, 5, 7),
        }
        full = [tuple((blank | {"vacancy_id": i} | row).values()) for i, row in enumerate(given)]
        return spark.createDataFrame(full, schemas.VACANCIES)

    return rows


@pytest.fixture()
def cooks(spark):
    return spark.createDataFrame(COOKS, schemas.PROFESSION)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name", ["duplicate_postings", "scrape_gaps", "open_vacancies", "salary_index", "employer_pay", "misspelt_titles"]
)
def test_against_reference_sql(spark, name, folder):
    got = getattr(market, name)(spark, data_dir(folder))
    want, columns = duckdb_rows(load(name), data_dir(folder))
    assert got.columns == columns
    if name == "employer_pay":
        # a market rate is a mean of means, so one on a .xx5 boundary may round either way
        assert_close_rows(spark_rows(got), want, 4, 0.0100001)
    else:
        assert_same_rows(spark_rows(got), want)


def test_reposted_jobs_form_runs(spark, vacancies):
    given = [
        {"vacancy_id": 1}, {"vacancy_id": 1, "dt": day(3)},  # scraped again
        {"vacancy_id": 2, "dt": day(10), "profession": "COOK"},  # 7 days after the last scrape
        {"vacancy_id": 3, "dt": day(18)}, {"vacancy_id": 4, "dt": day(18)},  # 8 days later: a run of its own
        {"vacancy_id": 5, "city_id": 2}, {"vacancy_id": None}, {"vacancy_id": 6}, {"vacancy_id": 9, "profession": None},
    ]
    employers = [(i, 70) for i in (1, 2, 3, 4, 5, 9)] + [(6, None)]
    employers = spark.createDataFrame(employers, schemas.VACANCY_EMPLOYERS)
    got = runs.duplicate_postings(vacancies(*given), employers)
    assert_same_rows(spark_rows(got), [(70, 1, "cook", DAY, day(10), 2, [1, 2]), (70, 1, "cook", day(18), day(18), 2, [3, 4])])
    assert runs.duplicate_postings(vacancies(), employers).count() == 0


def test_scrape_gaps_at_the_edges_and_between(vacancies, cooks):
    given = [{"dt": DAY, "city_id": 2}, {"dt": day(2)}, {"dt": day(2)}, {"dt": day(3)}, {"dt": day(6)}, {"dt": day(7), "profession": None}]
    got = runs.scrape_gaps(vacancies(*given), cooks)
    assert_same_rows(spark_rows(got), [(7, DAY, day(1), 2), (7, day(4), day(5), 2), (7, day(7), day(7), 1), (8, DAY, day(7), 8)])
    assert runs.scrape_gaps(vacancies(), cooks).count() == 0


def test_open_vacancies_hold_until_the_last_scrape(vacancies, cooks):
    def scraped(n):
        return dt.datetime.combine(day(n), dt.time(23))

    given = [
        {"vacancy_id": 1, "loaded_at": scraped(3)}, {"vacancy_id": 1, "loaded_at": scraped(1)},
        {"vacancy_id": 2, "dt": day(3), "loaded_at": scraped(0)},  # loaded before its publication day
        {"vacancy_id": 3, "dt": day(6), "loaded_at": scraped(6)}, {"vacancy_id": None},
    ]
    got = runs.open_vacancies(vacancies(*given), cooks)
    want = [(7, DAY, 1, 1, 0), (7, day(1), 1, 0, 0), (7, day(2), 1, 0, 0), (7, day(3), 2, 1, 2), (7, day(6), 1, 1, 1)]
    assert_same_rows(spark_rows(got), want)


def test_salary_index_ignores_a_shift_between_cities(vacancies, cooks):
    def paid(city, month, amount):
        return {"city_id": city, "dt": dt.date(2024, month, 9), "salary_from": amount, "salary_to": amount}

    january = [paid(1, 1, 100.0), paid(1, 1, 100.0), paid(2, 1, 400.0)]
    february = [paid(1, 2, 110.0), *[paid(2, 2, 400.0)] * 3, paid(3, 2, 900.0)]
    odd = [paid(3, 3, 5.0), paid(1, 4, 1.0) | {"experience": None}, paid(1, 4, 1.0) | {"salary_currency": "USD"}]
    got = pay.salary_index(vacancies(*january, *february, *odd), cooks)
    assert_same_rows(spark_rows(got), [(7, dt.date(2024, 1, 1), 2, 100.0), (7, dt.date(2024, 2, 1), 2, 100 * 620 / 600)])
    free = pay.salary_index(vacancies(paid(1, 1, 0.0), paid(1, 2, 9.0)), cooks)
    assert {r.salary_index for r in free.collect()} == {None}


def test_employers_are_compared_with_their_own_cities(spark, vacancies, cooks):
    def paid(vacancy, city, amount):
        return {"vacancy_id": vacancy, "city_id": city, "salary_from": amount, "salary_to": amount}

    given = [paid(1, 1, 100.0), paid(2, 1, 200.0), paid(3, 2, 900.0), paid(3, 2, 900.0), paid(None, 2, 300.0), paid(5, 3, 0.0)]
    links = spark.createDataFrame([(1, 70), (2, 71), (3, 71), (5, 72), (6, 70)], schemas.VACANCY_EMPLOYERS)
    names = spark.createDataFrame([(70, "Ложка"), (71, None)], schemas.EMPLOYERS)
    got = pay.employer_pay(vacancies(*given), cooks, links, names)
    want = [
        (70, 7, "Ложка", 1, 100.0, 150.0, 100 / 150),
        (71, 7, None, 2, 666.67, 516.67, 2000 / 1550),
        (72, 7, None, 1, 0.0, 0.0, None),
    ]
    assert_same_rows(spark_rows(got), want)


def test_forecast_beats_last_week_and_reads_nothing_later(spark):
    from jobpulse.operators.classify import classify
    from jobpulse.sources.tables import inputs

    t = inputs(spark, data_dir("sf0.01"))
    cutoff = dt.date.fromisoformat(forecast.CUTOFF)
    got = {(r.profession_id, r.week_start): r.forecast for r in forecast.demand_forecast(t.vacancies, t.profession).collect()}
    demand = {}
    for r in classify(t.vacancies.where("vacancy_id IS NOT NULL"), t.profession).select("profession_id", "dt").collect():
        week = r.profession_id, r.dt - dt.timedelta(days=r.dt.weekday())
        demand[week] = demand.get(week, 0) + 1
    error = sum(abs(value - demand.get(key, 0)) for key, value in got.items())
    last_week = cutoff - dt.timedelta(days=7)
    naive = sum(abs(demand.get((p, last_week), 0) - demand.get((p, week), 0)) for p, week in got)
    assert error < naive
    before = forecast.demand_forecast(t.vacancies.where(f"dt < DATE '{cutoff}'"), t.profession)
    assert {(r.profession_id, r.week_start): r.forecast for r in before.collect()} == got


def test_forecast_of_sparse_demand(vacancies, cooks):
    start = day(14)
    given = [{}, {"dt": day(1)}, {"dt": day(15)}, {"dt": day(2), "vacancy_id": None}]
    got = forecast.demand_forecast(vacancies(*given), cooks, start, horizon=2).collect()
    # two vacancies in the first of two weeks; forecasting the second, both spans fail alike
    assert [(r.profession_id, r.week_start, r.forecast) for r in got] == [(7, start, 1.0), (7, day(21), 1.0)]
    assert forecast.demand_forecast(vacancies(), cooks, start).count() == 0
    with pytest.raises(ValueError):
        forecast.demand_forecast(vacancies(), cooks, day(1))


def typing_errors(alias):
    """Every string that one typing error makes of the alias, over the letters of the test's titles."""
    letters = set("".join(ODD_TITLES)) | {"?"}
    for i in range(len(alias) + 1):
        yield from (alias[:i] + c + alias[i:] for c in letters)
        if i < len(alias):
            yield alias[:i] + alias[i + 1 :]
            yield from (alias[:i] + c + alias[i + 1 :] for c in letters if c != alias[i])
        if i + 1 < len(alias) and alias[i] != alias[i + 1]:
            yield alias[:i] + alias[i + 1] + alias[i] + alias[i + 2 :]


#: Deliberately misspelt for the test.
ODD_TITLES = [
    "Data Analyst", "dataanalyst", "data  analyst", "dat aanalyst", "data anlayst", "data analyts", "adta analyst",
    "data analist+", "daataa analyst", "data-analyst", "data analyzt engineer", "c+", "c++ dev", "+c+", "", "d", "c", "я",
]


def test_misspelt_titles_like_brute_force(spark, vacancies):
    aliases = [(1, "data analyst", None), (2, "c++", "dev"), (3, "Engineer", "я"), (4, None, None)]
    got = misspellings.misspelt_titles(vacancies(*({"profession": t} for t in [*ODD_TITLES, None])), spark.createDataFrame(aliases, schemas.PROFESSION))
    want = []
    for title in {re.sub("-", " ", t.lower()) for t in ODD_TITLES}:
        matched = {p for p, *names in aliases if any(n is not None and n in title for n in names)}
        for p, *names in aliases:
            if p not in matched and any(e in title for n in names if n for e in typing_errors(n)):
                rows = sum(t.lower().replace("-", " ") == title for t in ODD_TITLES)
                want.append((title, p, rows, bool(matched)))
    assert_same_rows(spark_rows(got), want)
    assert {t for t, p, *_ in want if p == 1} >= {"data analyst", "dat aanalyst", "data anlayst"}
