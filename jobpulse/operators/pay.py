"""Pay comparisons that keep the mix of jobs equal: over time, and between employers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.dates import as_date, month_start
from jobpulse.functions.salary import home_salary, round2
from jobpulse.operators.classify import classify
from jobpulse.operators.joins import bounded_broadcast

BASE_MONTH = "2024-01-01"


def _paid(vacancies: DataFrame, *columns: str) -> DataFrame:
    """The columns of vacancies with a city and both salary bounds in roubles, and their salary."""
    rows = vacancies.select("profession", "city_id", *columns, home_salary().alias("salary"))
    return rows.where(F.col("city_id").isNotNull() & F.col("salary").isNotNull())


def salary_index(vacancies: DataFrame, profession: DataFrame, base_month=BASE_MONTH) -> DataFrame:
    """Monthly pay level of each profession, 100 in the base month.

    A fixed-basket index. The basket is the base month's vacancies by city and experience
    level; each month prices the part of it that it shares, against the same part in the
    base month. So a month with more vacancies in dear cities doesn't look like a pay
    rise. `cells` says how many (city, experience) cells the two months share. Months that
    share none have no row, and the index is NULL where the shared base pay is zero.
    """
    base = as_date(base_month).replace(day=1)
    cell = ["profession_id", "city_id", "experience"]
    monthly = (
        classify(_paid(vacancies.where(F.col("experience").isNotNull()), "experience", "dt"), profession)
        .groupBy(*cell, month_start(F.col("dt")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean"))
    )
    # a cell has at most one row per month, so the window stays small
    in_base = F.max(F.when(F.col("month") == F.lit(base), F.struct("n", "mean"))).over(Window.partitionBy(*cell))
    shared = monthly.withColumn("base", in_base).where(F.col("base").isNotNull())
    then, now = F.sum(F.col("base.n") * F.col("base.mean")), F.sum(F.col("base.n") * F.col("mean"))
    return shared.groupBy("profession_id", "month").agg(
        F.count(F.lit(1)).alias("cells"), F.when(then != 0, 100 * now / then).alias("salary_index")
    )


def employer_pay(
    vacancies: DataFrame, profession: DataFrame, vacancy_employers: DataFrame, employers: DataFrame
) -> DataFrame:
    """What each employer offers per profession, beside the going rate in the same cities.

    market_salary weighs each city's mean by the employer's own vacancies there, so an
    employer in dear cities is compared with dear cities. ratio is above 1 for those who
    pay more than their market; it is NULL where the market pays nothing.
    """
    paid = classify(_paid(vacancies, "vacancy_id"), profession)
    # a row per city and profession
    market = paid.groupBy("city_id", "profession_id").agg(F.avg("salary").alias("market"))
    known = vacancy_employers.where(F.col("employer_id").isNotNull()).select("vacancy_id", "employer_id")
    offers = (
        paid.join(known, "vacancy_id")
        .join(bounded_broadcast(market), ["city_id", "profession_id"])
        .groupBy("employer_id", "profession_id")
        .agg(
            F.countDistinct("vacancy_id").alias("vacancies"),
            F.avg("salary").alias("own"),
            F.avg("market").alias("market"),
        )
    )
    return offers.join(employers.select("employer_id", "employer_name"), "employer_id", "left").select(
        "employer_id",
        "profession_id",
        "employer_name",
        "vacancies",
        round2(F.col("own")).alias("avg_salary"),
        round2(F.col("market")).alias("market_salary"),
        F.when(F.col("market") != 0, F.col("own") / F.col("market")).alias("ratio"),
    )
