"""Conversion of salaries into roubles with the official rate in force on a day.

The rate in force on day d is the one with the latest rate date on or before d.
Instead of a range join, the published rates are expanded into a daily table, one
row per currency and calendar day between the currency's first and last rate date
(its size grows with days times currencies, not with vacancies). A vacancy then
finds its rate with an equi-join on (currency, day), its day clamped to the last
published date so that later days keep the last rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.salary import midpoint
from jobpulse.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast
from jobpulse.schemas import HOME_CURRENCY


def daily_rates(rates: DataFrame) -> DataFrame:
    """(currency, day, rate_to_rur) for every day from a currency's first rate date
    to its last; repeated rate rows are copies and count once."""
    r = rates.select(
        "currency", "rate_date", (F.col("rate") / F.col("nominal")).alias("rate_to_rur")
    ).dropDuplicates(["currency", "rate_date"])
    w = Window.partitionBy("currency").orderBy("rate_date")
    r = r.withColumn(
        "valid_to", F.coalesce(F.date_sub(F.lead("rate_date").over(w), 1), F.col("rate_date"))
    )
    return r.select(
        "currency", F.explode(F.sequence("rate_date", "valid_to")).alias("day"), "rate_to_rur"
    )


def with_rate(
    vacancies: DataFrame, rates: DataFrame, day_col: str = "dt", max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add rate_to_rur: 1 for the home currency, else the rate in force on `day_col`,
    NULL when the currency has no rate on or before that day."""
    daily = daily_rates(rates)
    spans = daily.groupBy("currency").agg(
        F.min("day").alias("_first_day"), F.max("day").alias("_last_day")
    )
    v = vacancies.join(
        bounded_broadcast(spans.withColumnRenamed("currency", "_span_currency"), max_broadcast_rows),
        F.col("salary_currency") == F.col("_span_currency"),
        "left",
    ).withColumn(
        "_rate_day",
        F.when(F.col(day_col) >= F.col("_first_day"), F.least(F.col(day_col), F.col("_last_day"))),
    )
    d = daily.select(
        F.col("currency").alias("_rate_currency"), F.col("day").alias("_day"), F.col("rate_to_rur").alias("_rate")
    )
    v = v.join(
        bounded_broadcast(d, max_broadcast_rows),
        (F.col("salary_currency") == F.col("_rate_currency")) & (F.col("_rate_day") == F.col("_day")),
        "left",
    )
    rate = F.when(F.col("salary_currency") == F.lit(HOME_CURRENCY), F.lit(1.0)).otherwise(F.col("_rate"))
    return v.withColumn("rate_to_rur", rate).drop(
        "_span_currency", "_first_day", "_last_day", "_rate_day", "_rate_currency", "_day", "_rate"
    )


def salary_in_rur(vacancies: DataFrame, rates: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add salary (midpoint), rate_to_rur and salary_rur = salary * rate_to_rur."""
    return (
        with_rate(vacancies, rates, max_broadcast_rows=max_broadcast_rows)
        .withColumn("salary", midpoint())
        .withColumn("salary_rur", F.col("salary") * F.col("rate_to_rur"))
    )
