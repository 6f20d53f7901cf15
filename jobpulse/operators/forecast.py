"""Forecasts of weekly demand per profession."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.dates import as_date, week_start
from jobpulse.operators.classify import classify

CUTOFF = "2024-12-02"
HORIZON = 4

#: Numbers of past weeks whose mean may serve as forecast.
SPANS = (1, 2, 4, 8, 13, 26, 52)


def weekly_demand(vacancies: DataFrame, profession: DataFrame, cutoff: dt.date) -> DataFrame:
    """(profession_id, week_start, demand) for the weeks before cutoff, 0 in weeks without a vacancy.

    Covers every profession found before cutoff, from the first week of `vacancies` on.
    """
    before = vacancies.where(F.col("dt") < F.lit(cutoff)).select("vacancy_id", "profession", "dt")
    first = before.agg(F.min("dt")).first()[0]
    found = classify(before, profession).groupBy("profession_id", week_start(F.col("dt")).alias("week_start")).agg(
        F.count("vacancy_id").alias("demand")
    )
    weeks = F.sequence(week_start(F.lit(first).cast("date")), F.lit(cutoff - dt.timedelta(days=7)), F.expr("INTERVAL 7 DAYS"))
    none = found.select("profession_id").distinct().select(
        "profession_id", F.explode(weeks).alias("week_start"), F.lit(0).cast("bigint").alias("demand")
    )
    return found.union(none).groupBy("profession_id", "week_start").agg(F.sum("demand").alias("demand"))


def demand_forecast(vacancies: DataFrame, profession: DataFrame, cutoff=CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Expected vacancies per profession for each of `horizon` weeks from cutoff, a Monday.

    The forecast is the mean of a profession's latest weeks. How many weeks is learned by
    forecasting the past: for every earlier week each span in SPANS is tried, and the one
    with the smallest absolute error over all professions wins. Long spans win where
    demand only scatters, short ones where it moves. Rows from cutoff on are never read.
    """
    cutoff = as_date(cutoff)
    if cutoff.weekday():
        raise ValueError(f"the forecast must start on a Monday, not on {cutoff}")
    series = Window.partitionBy("profession_id").orderBy("week_start")
    # a row per profession and week, read twice below
    demand = weekly_demand(vacancies, profession, cutoff).checkpoint()
    levels = demand.select("*", *[F.avg("demand").over(series.rowsBetween(1 - n, 0)).alias(f"mean_{n}") for n in SPANS])
    ahead = levels.select("*", *[F.lead("demand", h).over(series).alias(f"ahead_{h}") for h in range(1, horizon + 1)])

    def error(span: int):
        misses = [F.coalesce(F.abs(F.col(f"mean_{span}") - F.col(f"ahead_{h}")), F.lit(0.0)) for h in range(1, horizon + 1)]
        return F.coalesce(F.sum(sum(misses, F.lit(0.0))), F.lit(0.0)).alias(f"mean_{span}")

    errors = ahead.agg(*[error(n) for n in SPANS]).first().asDict()
    best = min(reversed(errors), key=errors.get)  # of equally good spans the longest
    weeks = F.array(*[F.lit(cutoff + dt.timedelta(days=7 * h)) for h in range(horizon)])
    return levels.where(F.col("week_start") == F.lit(cutoff - dt.timedelta(days=7))).select(
        "profession_id", F.explode(weeks).alias("week_start"), F.col(best).alias("forecast")
    )
