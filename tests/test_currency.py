"""Rouble conversion: the shuffle join beyond the broadcast bound gives the same rows,
and the rate in force is the latest one on or before the day."""

import datetime as dt


from jobpulse import schemas
from jobpulse.operators import currency
from jobpulse.sources.tables import inputs
from tests.helpers import assert_same_rows, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_path_equals_broadcast_path(spark, odd):
    t = inputs(spark, odd)
    cols = ["vacancy_id", "dt", "salary_currency", "rate_to_rur", "salary_rur"]
    small = currency.salary_in_rur(t.vacancies, t.currency_rates).select(*cols)
    large = currency.salary_in_rur(t.vacancies, t.currency_rates, max_broadcast_rows=0).select(*cols)
    assert "BroadcastHashJoin" in _plan(small)
    assert_same_rows(spark_rows(large), spark_rows(small))


def test_rate_in_force(spark):
    rates = spark.createDataFrame(
        [
            (dt.date(2024, 1, 5), "USD", 1, 90.0),
            (dt.date(2024, 1, 9), "USD", 1, 91.0),
            (dt.date(2024, 1, 9), "USD", 1, 91.0),  # a repeated copy
            (dt.date(2024, 1, 5), "KZT", 100, 20.0),
        ],
        schemas.CURRENCY_RATES,
    )
    days = [dt.date(2024, 1, d) for d in (4, 5, 8, 9, 30)]
    rows = [(i, c, d) for i, d in enumerate(days) for c in ("USD", "KZT", "RUR", "RUB", None)]
    v = spark.createDataFrame(rows, "vacancy_id long, salary_currency string, dt date")
    got = {(r.salary_currency, r.dt): r.rate_to_rur for r in currency.with_rate(v, rates).collect()}
    assert got[("USD", dt.date(2024, 1, 4))] is None
    assert got[("USD", dt.date(2024, 1, 8))] == 90.0
    assert got[("USD", dt.date(2024, 1, 9))] == 91.0
    assert got[("USD", dt.date(2024, 1, 30))] == 91.0
    assert got[("KZT", dt.date(2024, 1, 30))] == 0.2
    assert got[("RUR", dt.date(2024, 1, 4))] == 1.0
    assert got[("RUB", dt.date(2024, 1, 9))] is None and got[(None, dt.date(2024, 1, 9))] is None
    assert len(got) == len(rows)
