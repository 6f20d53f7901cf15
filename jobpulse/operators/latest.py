"""Latest state of each vacancy from its scrapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.operators import repeats
from jobpulse.schemas import VACANCY_COLUMNS

_OTHER = [c for c in VACANCY_COLUMNS if c not in ("vacancy_id", "loaded_at")]


def latest_struct_value() -> F.Column:
    """struct(loaded_at, other columns): its maximum is the latest row, ties broken
    by the remaining columns so that the choice is deterministic."""
    return F.struct(F.col("loaded_at"), *[F.col(c) for c in _OTHER])


def latest_struct() -> F.Column:
    return F.max(latest_struct_value()).alias("_latest")


def combined(rows: DataFrame, *more_keys: str) -> DataFrame:
    """One row per vacancy_id (and more_keys) from rows that carry first_loaded_at and versions:
    the latest state, the smallest first_loaded_at and the sum of versions."""
    alone, merged = combined_parts(rows, *more_keys)
    return alone.unionByName(merged)


def combined_parts(rows: DataFrame, *more_keys: str) -> tuple[DataFrame, DataFrame]:
    """The rows of combined() in two parts: those that stood alone, where they were, and the others.

    Only vacancies with several rows are shuffled as whole rows; partial aggregation
    reduces one scraped many times to one row per task before that.
    """
    keys = [*more_keys, "vacancy_id"]
    columns = [*more_keys, *VACANCY_COLUMNS, "first_loaded_at", "versions"]
    alone, several = repeats.apart(rows, repeats.repeated(rows, *keys))
    latest = several.groupBy(*keys).agg(
        latest_struct(), F.min("first_loaded_at").alias("first_loaded_at"), F.sum("versions").alias("versions")
    )
    return alone.select(*columns), latest.select(*keys, "_latest.*", "first_loaded_at", "versions").select(*columns)


def current_vacancies(vacancies: DataFrame) -> DataFrame:
    """One row per non-NULL vacancy_id: its row with the greatest loaded_at."""
    return current_with_history(vacancies).select(*VACANCY_COLUMNS)


def current_with_history(vacancies: DataFrame) -> DataFrame:
    """current_vacancies plus first_loaded_at and versions (row count, copies included)."""
    rows = vacancies.where(F.col("vacancy_id").isNotNull())
    return combined(rows.select("*", F.col("loaded_at").alias("first_loaded_at"), F.lit(1).cast("long").alias("versions")))
