"""Reports on the labour market: reposted jobs, open vacancies, pay comparisons, demand."""

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import forecast, misspellings, pay, runs
from jobpulse.operators import skill_pay as pay_model
from jobpulse.operators import skill_sets as item_sets
from jobpulse.sources.tables import inputs


def duplicate_postings(spark: SparkSession, root: str, gap_days: int = runs.GAP_DAYS) -> DataFrame:
    """Jobs that an employer posted again under new vacancy ids, which inflate the vacancy counts."""
    t = inputs(spark, root)
    return runs.duplicate_postings(t.vacancies, t.vacancy_employers, gap_days)


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days for which the daily scrape left no vacancies of a profession, as runs to scrape again."""
    t = inputs(spark, root)
    return runs.scrape_gaps(t.vacancies, t.profession)


def open_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Vacancies open on each day per profession, and how many opened and closed."""
    t = inputs(spark, root)
    return runs.open_vacancies(t.vacancies, t.profession)


def demand_forecast(
    spark: SparkSession, root: str, cutoff=forecast.CUTOFF, horizon: int = forecast.HORIZON
) -> DataFrame:
    """Expected vacancies per profession for the weeks after cutoff, from those before."""
    t = inputs(spark, root)
    return forecast.demand_forecast(t.vacancies, t.profession, cutoff, horizon)


def salary_index(spark: SparkSession, root: str, base_month=pay.BASE_MONTH) -> DataFrame:
    """Monthly pay trend per profession at a constant mix of cities and experience levels."""
    t = inputs(spark, root)
    return pay.salary_index(t.vacancies, t.profession, base_month)


def employer_pay(spark: SparkSession, root: str) -> DataFrame:
    """What each employer offers per profession, beside the going rate in the same cities."""
    t = inputs(spark, root)
    return pay.employer_pay(t.vacancies, t.profession, t.vacancy_employers, t.employers)


def misspelt_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles that miss a profession by a single typing error, with their vacancy rows."""
    t = inputs(spark, root)
    return misspellings.misspelt_titles(t.vacancies, t.profession)


def skill_pay(spark: SparkSession, root: str) -> DataFrame:
    """How much more vacancies pay that ask for a skill, all else being equal."""
    t = inputs(spark, root)
    return pay_model.skill_pay(t.vacancies, t.profession)


def skill_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of skills that a profession's vacancies often ask for together, and whether more often than by chance."""
    t = inputs(spark, root)
    return item_sets.skill_sets(t.vacancies, t.profession)
