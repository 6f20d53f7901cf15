"""Salary expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpulse.schemas import HOME_CURRENCY


def midpoint(salary_from: Column = None, salary_to: Column = None) -> Column:
    """Midpoint of the salary bounds; NULL when either bound is NULL."""
    lo = F.col("salary_from") if salary_from is None else salary_from
    hi = F.col("salary_to") if salary_to is None else salary_to
    return (lo + hi) / F.lit(2.0)


def round2(value: Column) -> Column:
    """Round half-up to two decimal places (on the value's decimal form)."""
    return F.round(value, 2)


def is_home_currency(currency: Column = None) -> Column:
    """True only for rows whose currency is exactly the home currency; never NULL."""
    cur = F.col("salary_currency") if currency is None else currency
    return F.coalesce(cur == F.lit(HOME_CURRENCY), F.lit(False))


def home_salary(currency: Column = None) -> Column:
    """The salary midpoint of home-currency rows, NULL for every other row."""
    return F.when(is_home_currency(currency), midpoint())

