"""Data-quality rules and reports for the vacancy feed and its dictionaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas
from jobpulse.functions.dates import day_start
from jobpulse.schemas import VACANCY_COLUMNS


def rejection_reason() -> Column:
    """Why a vacancy row fails validation (the first rule that applies), NULL if it passes."""
    return (
        F.when(F.col("vacancy_id").isNull(), F.lit("null_vacancy_id"))
        .when(F.col("dt").isNull(), F.lit("null_dt"))
        .when(
            F.col("salary_from").isNotNull()
            & F.col("salary_to").isNotNull()
            & (F.col("salary_from") > F.col("salary_to")),
            F.lit("salary_from_above_salary_to"),
        )
    )


def with_reason(vacancies: DataFrame) -> DataFrame:
    return vacancies.withColumn("reason", rejection_reason())


def good_rows(vacancies: DataFrame) -> DataFrame:
    return with_reason(vacancies).where(F.col("reason").isNull()).select(*VACANCY_COLUMNS)


def bad_rows(vacancies: DataFrame) -> DataFrame:
    return with_reason(vacancies).where(F.col("reason").isNotNull()).select(*VACANCY_COLUMNS, "reason")


def row_digest(columns: list) -> Column:
    """A SHA-256 digest that rows share only if they agree in these columns (NULLs equal,
    arrays element by element)."""
    values = [(F.col(c.name) + F.lit(0.0)).alias(c.name) if c.dataType == T.DoubleType() else F.col(c.name) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def duplicates_report(vacancies: DataFrame) -> DataFrame:
    """Per publication day: rows, NULL ids, exact copies, distinct and repeated ids.

    Exact copies share day, id, load time and the digest of the other columns, so no long
    column is shuffled. The groups are rolled up per id and then per day, so no day is ever
    gathered into one task as raw rows.
    """
    keys = ["dt", "vacancy_id", "loaded_at"]
    others = [field for field in schemas.VACANCIES.fields if field.name not in keys]
    copies = vacancies.select(*keys, row_digest(others).alias("_digest")).groupBy(*keys, "_digest").agg(F.count(F.lit(1)).alias("_n"))
    ids = copies.groupBy("dt", "vacancy_id").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"))
    has_id = F.col("vacancy_id").isNotNull()
    return ids.groupBy("dt").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_n"))), F.lit(0)).alias("null_id_rows"),
        (F.sum("_n") - F.sum("_distinct")).alias("exact_copy_rows"),
        F.count("vacancy_id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(has_id, F.col("_n") - 1)), F.lit(0)).alias("repeated_id_rows"),
    )


def unknown_cities(vacancies: DataFrame, areas: DataFrame) -> DataFrame:
    """City ids used by vacancies but missing from the city dictionary.

    Vacancies are first reduced to one row per city, so the anti-join only sees as
    many rows as there are cities.
    """
    per_city = (
        vacancies.where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )
    return per_city.join(areas.select("city_id"), "city_id", "left_anti")


def profession_problems(profession: DataFrame) -> DataFrame:
    """One row per problem in the profession dictionary: repeated or NULL ids, rows
    without aliases, aliases that are not lower case or contain a hyphen (such
    aliases can never match a normalised title)."""
    counted = profession.join(
        profession.where(F.col("profession_id").isNotNull())
        .groupBy("profession_id")
        .agg(F.count(F.lit(1)).alias("_n")),
        "profession_id",
        "left",
    )
    none = F.lit(None).cast("string")
    duplicate = counted.where(F.col("_n") > 1).select("profession_id", F.lit("duplicate_id").alias("problem"), none.alias("alias"))
    null_id = profession.where(F.col("profession_id").isNull()).select(
        "profession_id", F.lit("null_id").alias("problem"), none.alias("alias")
    )
    no_alias = profession.where(F.col("name").isNull() & F.col("en_name").isNull()).select(
        "profession_id", F.lit("no_alias").alias("problem"), none.alias("alias")
    )
    aliases = profession.select("profession_id", F.explode(F.array("name", "en_name")).alias("alias")).where(
        F.col("alias").isNotNull()
    )
    not_lower = aliases.where(F.col("alias") != F.lower("alias")).select(
        "profession_id", F.lit("alias_not_lower").alias("problem"), "alias"
    )
    hyphen = aliases.where(F.col("alias").contains("-")).select(
        "profession_id", F.lit("alias_has_hyphen").alias("problem"), "alias"
    )
    return duplicate.unionByName(null_id).unionByName(no_alias).unionByName(not_lower).unionByName(hyphen)


def late_arrivals(vacancies: DataFrame) -> DataFrame:
    """Per publication day: rows, rows written two or more days later, rows written
    after the first Monday after the day, and the longest delay in days."""
    return vacancies.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("loaded_at") >= day_start(F.date_add("dt", 2)), 1)).alias("late_rows"),
        F.count(F.when(F.col("loaded_at") >= day_start(F.next_day("dt", "Mon")), 1)).alias(
            "missed_by_weekly_run"
        ),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("dt"))).cast("int").alias("max_delay_days"),
    )
