"""The core reports: weekly and backfill metrics and top skills, and their parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.salary import midpoint
from jobpulse.functions.titles import normalize_title
from jobpulse.operators import breakdowns, periods
from jobpulse.operators import skills as skill_ops
from jobpulse.operators.classify import classify
from jobpulse.operators.periods import DEFAULT_AS_OF
from jobpulse.schemas import METRICS_COLUMNS, VACANCY_COLUMNS
from jobpulse.sources.tables import inputs


# --- reusable report builders over DataFrames -------------------------------------


def weekly_metrics_report(vacancies: DataFrame, profession: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Metrics of the seven days before as_of, stamped with as_of."""
    return breakdowns.metrics(classify(periods.weekly_period(vacancies, as_of), profession))


def history_metrics_report(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """Metrics for all history, one set per report date dt_t."""
    return breakdowns.metrics(classify(periods.history_period(vacancies), profession))


def weekly_top_skills_report(
    vacancies: DataFrame, profession: DataFrame, as_of=DEFAULT_AS_OF, k: int = skill_ops.TOP_K
) -> DataFrame:
    """Each profession's k most mentioned (city, skill) pairs of the trailing week."""
    return skill_ops.top_skills(classify(periods.weekly_period(vacancies, as_of), profession), k)


def history_top_skills_report(
    vacancies: DataFrame, profession: DataFrame, k: int = skill_ops.TOP_K
) -> DataFrame:
    """Each profession's k most mentioned (city, report date, skill) triples."""
    return skill_ops.top_skills(classify(periods.history_period(vacancies), profession), k)


# --- queries over a data folder ------------------------------------------------------


def weekly_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly report: vacancy counts and salaries per city and profession, split by
    experience and schedule, for the seven days before as_of."""
    t = inputs(spark, root)
    return weekly_metrics_report(t.vacancies, t.profession, as_of)


def weekly_top_skills(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = skill_ops.TOP_K) -> DataFrame:
    """Weekly report: each profession's k most mentioned (city, skill) pairs."""
    t = inputs(spark, root)
    return weekly_top_skills_report(t.vacancies, t.profession, as_of, k)


def history_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Backfill report: the metrics for every report date dt_t."""
    t = inputs(spark, root)
    return history_metrics_report(t.vacancies, t.profession)


def history_top_skills(spark: SparkSession, root: str, k: int = skill_ops.TOP_K) -> DataFrame:
    """Backfill report: each profession's k most mentioned (city, report date, skill)."""
    t = inputs(spark, root)
    return history_top_skills_report(t.vacancies, t.profession, k)


def normalize_title_query(spark: SparkSession, root: str) -> DataFrame:
    """Every vacancy row's title with its normalised form for keyword matching."""
    v = inputs(spark, root).vacancies
    return v.select("vacancy_id", "profession", normalize_title(F.col("profession")).alias("lower_name"))


def classify_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Every vacancy row tagged with each profession whose alias its title contains."""
    t = inputs(spark, root)
    return classify(t.vacancies, t.profession).select(
        "vacancy_id", "city_id", "profession_id", "profession", "dt", "dt_t"
    )


def trailing_week(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The vacancy rows published in the seven days before as_of, unchanged."""
    return periods.trailing_week(inputs(spark, root).vacancies, as_of).select(*VACANCY_COLUMNS)


def history_period(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a report date, dt replaced by that report date."""
    return periods.history_rows(inputs(spark, root).vacancies).select(*VACANCY_COLUMNS)


def salary_midpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each vacancy row's salary midpoint, without currency conversion."""
    v = inputs(spark, root).vacancies
    return v.select("vacancy_id", "salary_currency", "salary_from", "salary_to", midpoint().alias("salary"))


def _weekly_classified(spark: SparkSession, root: str, as_of) -> DataFrame:
    t = inputs(spark, root)
    return classify(periods.weekly_period(t.vacancies, as_of), t.profession)


def vacancy_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city and profession for the week: vacancy id count and mean salary."""
    return breakdowns.vacancy_totals(_weekly_classified(spark, root, as_of))


def experience_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city and profession for the week: row counts per experience level."""
    return breakdowns.experience_counts(_weekly_classified(spark, root, as_of))


def experience_salaries(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city and profession for the week: mean rouble salary per experience level."""
    return breakdowns.experience_salaries(_weekly_classified(spark, root, as_of))


def schedule_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city and profession for the week: row counts per work schedule."""
    return breakdowns.schedule_counts(_weekly_classified(spark, root, as_of))


def explode_skills(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed skill of each vacancy row, with its position."""
    return skill_ops.explode_skills(inputs(spark, root).vacancies)


def joined_breakdowns(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly metrics assembled from the four separate breakdowns by inner joins on
    (city_id, profession_id, dt). Same rows as weekly_metrics, which computes them in
    one aggregation; kept as the join form for checking and for callers that want a
    single breakdown at a time."""
    c = _weekly_classified(spark, root, as_of)
    keys = ["city_id", "profession_id", "dt"]
    return (
        breakdowns.vacancy_totals(c)
        .join(breakdowns.experience_counts(c), keys)
        .join(breakdowns.experience_salaries(c), keys)
        .join(breakdowns.schedule_counts(c), keys)
        .select(*METRICS_COLUMNS)
    )


def skill_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city, profession and skill for the week: mentions, with no limit."""
    counts = skill_ops.skill_counts(
        _weekly_classified(spark, root, as_of), ["city_id", "profession_id", "period"]
    )
    return counts.select("city_id", "profession_id", F.col("period").alias("dt"), "name", "cnt")

