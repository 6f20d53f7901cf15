"""Period selection: which rows a report uses and which report date they get.

Every report groups by a `period` column holding its output date. The weekly
report keeps the seven days before the run date and stamps the run date; the
backfill keeps rows with a report date and uses it; the series and monthly
reports derive the period from the publication date. The filters touch only raw
columns, so they reach the Parquet scan as pushed-down predicates.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.dates import as_date, midnight, month_start, next_monday, trailing_days

# Default run date of the weekly reports.
DEFAULT_AS_OF = _dt.date(2024, 6, 3)
# Mondays that the weekly series covers by default.
SERIES_FIRST_MONDAY = _dt.date(2024, 1, 8)
SERIES_LAST_MONDAY = _dt.date(2024, 12, 30)

WEEK_DAYS = 7


def trailing_week(vacancies: DataFrame, as_of=DEFAULT_AS_OF, days: int = WEEK_DAYS) -> DataFrame:
    """Rows published in the `days` days before as_of; as_of itself is excluded."""
    return vacancies.where(trailing_days(F.col("dt"), as_of, days))


def weekly_period(vacancies: DataFrame, as_of=DEFAULT_AS_OF, days: int = WEEK_DAYS) -> DataFrame:
    """The trailing week, with period = as_of."""
    return trailing_week(vacancies, as_of, days).withColumn("period", F.lit(as_date(as_of)))


def loaded_before(vacancies: DataFrame, as_of) -> DataFrame:
    """Rows already written at 00:00 of as_of (loaded_at has no time zone)."""
    return vacancies.where(F.col("loaded_at") < midnight(as_of))


def history_rows(vacancies: DataFrame) -> DataFrame:
    """Rows that carry a report date, with dt replaced by that report date."""
    return vacancies.where(F.col("dt_t").isNotNull()).withColumn("dt", F.col("dt_t"))


def history_period(vacancies: DataFrame) -> DataFrame:
    """Rows that carry a report date, with period = dt_t."""
    return vacancies.where(F.col("dt_t").isNotNull()).withColumn("period", F.col("dt_t"))


def series_period(
    vacancies: DataFrame, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY
) -> DataFrame:
    """Every weekly run from Monday `first` to Monday `last` at once.

    A row published on day d belongs to the run of the first Monday after d, which
    is the only run whose trailing week holds d, so each row is used at most once
    and all runs come out of one aggregation.
    """
    a, b = as_date(first), as_date(last)
    return (
        vacancies.where(
            F.col("dt").between(F.lit(a - _dt.timedelta(days=WEEK_DAYS)), F.lit(b - _dt.timedelta(days=1)))
        )
        .withColumn("period", next_monday(F.col("dt")))
        .where(F.col("period").between(F.lit(a), F.lit(b)))
    )


def monthly_period(vacancies: DataFrame) -> DataFrame:
    """Every row, with period = the first day of its publication month."""
    return vacancies.withColumn("period", month_start(F.col("dt")))
