"""Skill mentions: unnesting, counting and per-profession top-k."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 50


def explode_skills(vacancies: DataFrame) -> DataFrame:
    """One row per element of each non-NULL skills array, with its 1-based position.

    NULL elements are kept; NULL and empty arrays give no rows.
    """
    return vacancies.select(
        "vacancy_id",
        "city_id",
        "dt",
        F.posexplode("skills").alias("position", "name"),
    ).withColumn("position", (F.col("position") + F.lit(1)).cast("int"))


def mentions(classified: DataFrame, keys: list) -> DataFrame:
    """One row per array element of classified rows: `keys` plus the skill `name`."""
    return classified.select(*keys, F.explode("skills").alias("name"))


def skill_counts(classified: DataFrame, keys: list) -> DataFrame:
    """Mentions per (keys, name); NULL names and NULL keys form their own groups."""
    return mentions(classified, keys).groupBy(*keys, "name").agg(F.count(F.lit(1)).alias("cnt"))


def top_k_per_group(counts: DataFrame, group: list, order: list, k: int = TOP_K) -> DataFrame:
    """The first k rows of each group under `order` (a total order), as a filter.

    Written as row_number() <= k so that Spark plans a partial per-partition group
    limit before the shuffle on the group key: each task sends at most k rows per
    group, however hot the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def top_skills(classified: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each profession's k most mentioned (city, period, skill) triples.

    Ties are broken by city_id, period and name ascending with NULLs last.
    Output: city_id, profession_id, dt, name, cnt.
    """
    counts = skill_counts(classified, ["profession_id", "city_id", "period"])
    order = [
        F.col("cnt").desc(),
        F.col("city_id").asc_nulls_last(),
        F.col("period").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]
    return top_k_per_group(counts, ["profession_id"], order, k).select(
        "city_id", "profession_id", F.col("period").alias("dt"), "name", "cnt"
    )
