"""Tables kept up to date load by load, each reading only the rows that a load brings.

A load is a set of vacancy rows that were written together or one after another. The
queries at the end replay the whole feed in a few loads, as a scheduled job would see it.
"""

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.functions.dates import as_date, midnight, week_start
from jobpulse.functions.skills import canonical_skill
from jobpulse.operators import repeats, summaries, versions
from jobpulse.operators.classify import classify
from jobpulse.session import run_folder
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs

DAYS_PER_LOAD = 183


def feed_loads(vacancies: DataFrame, days: int = DAYS_PER_LOAD) -> Iterator[tuple[str, DataFrame]]:
    """The rows in the order they were written, `days` days at a time, named by first day."""
    first, last = vacancies.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
    while first is not None and first <= last:
        following = first + _dt.timedelta(days=days)
        loaded = (F.col("loaded_at") >= midnight(first)) & (F.col("loaded_at") < midnight(following))
        yield first.isoformat(), vacancies.where(loaded)
        first = following


# --- vacancy history -------------------------------------------------------------------

HISTORY_COLUMNS = [name for name in versions.VERSIONS.fieldNames() if name != "seen_until"]
_LOADED = T.StructType([*versions.VERSIONS.fields, T.StructField("is_open", T.BooleanType()), T.StructField("load", T.IntegerType())])


def _last_load(spark: SparkSession, table_dir: str) -> int:
    return max(warehouse.committed_versions(spark, f"{table_dir}/loads", "load"), default=0)


def _loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The versions that each completed load wrote."""
    last = _last_load(spark, table_dir)
    if not last:
        return spark.createDataFrame([], _LOADED)
    return spark.read.schema(_LOADED).parquet(f"{table_dir}/loads").where(F.col("load") <= last)


def _open_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The versions that had no end when they were written; a vacancy may have several."""
    base = max(warehouse.committed_versions(spark, f"{table_dir}/open"), default=0)
    rows = _loaded(spark, table_dir).where(F.col("is_open") & (F.col("load") > base)).select(*versions.VERSIONS.fieldNames())
    if base:
        rows = rows.unionByName(spark.read.schema(versions.VERSIONS).parquet(f"{table_dir}/open/v={base}"))
    return rows


def _latest_version(rows: DataFrame) -> DataFrame:
    """The version without an end of each vacancy: of those written so far, its latest."""
    names = versions.VERSIONS.fieldNames()
    alone, several = repeats.apart(rows, repeats.repeated(rows, "vacancy_id"))
    rest = [name for name in names if name not in ("vacancy_id", "version", "seen_until")]
    latest = several.groupBy("vacancy_id").agg(F.max(F.struct("version", "seen_until", *rest)).alias("latest"))
    return alone.select(*names).unionByName(latest.select("vacancy_id", "latest.*").select(*names))


def add_scrapes(vacancies: DataFrame, table_dir: str, compact_every: int = 50) -> int:
    """Add a load of vacancy rows to the history table in table_dir; returns the load's number.

    A load writes only the versions it changes, in one write to `loads/load=<n>`: those
    that it closes are final, and an open one replaces the vacancy's open version of
    earlier loads. Every compact_every loads, the open versions are written together, so
    that reading them doesn't grow with the number of loads. A vacancy with a single row in
    the load and none before it gives its first version as it is; only the rows of the
    others are brought together.

    Loads must come in the order of loaded_at. Scrapes that are in the table already
    change nothing, so a load may be repeated, also after a failure.
    """
    spark = vacancies.sparkSession
    number = _last_load(spark, table_dir) + 1
    rows = vacancies.where(F.col("vacancy_id").isNotNull() & F.col("loaded_at").isNotNull())
    open_rows = _open_rows(spark, table_dir)
    scraped_again = repeats.repeated(rows.select("vacancy_id").unionByName(open_rows.select("vacancy_id")), "vacancy_id")
    new, others = repeats.apart(rows, scraped_again)
    found = versions.scrapes(others)
    stored = repeats.apart(open_rows, scraped_again)[1].join(found.select("vacancy_id").distinct(), "vacancy_id", "left_semi")
    changed = versions.first_versions(new).unionByName(versions.extend(found, _latest_version(stored)))
    changed = changed.withColumn("is_open", F.col("valid_to").isNull())
    changed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("is_open").parquet(f"{table_dir}/loads/load={number}")
    if number % compact_every == 0:
        _latest_version(_open_rows(spark, table_dir)).write.mode("overwrite").parquet(f"{table_dir}/open/v={number}")
    return number


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version of every vacancy, with the period it held; the last has no end."""
    closed = _loaded(spark, table_dir).where(~F.col("is_open"))
    return closed.select(*HISTORY_COLUMNS).unionByName(_latest_version(_open_rows(spark, table_dir)).select(*HISTORY_COLUMNS))


# --- first week of each skill ------------------------------------------------------------

FIRST_SEEN = T.StructType(
    [T.StructField("profession_id", T.IntegerType()), T.StructField("skill", T.StringType()), T.StructField("first_week", T.DateType())]
)


def first_seen(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """The Monday of the week in which each profession's vacancies first list a skill."""
    listed = classify(vacancies.select("profession", "skills", "dt"), profession)
    names = listed.select("profession_id", "dt", F.explode("skills").alias("raw"))
    each = names.select("profession_id", canonical_skill(F.col("raw")).alias("skill"), "dt").where(F.col("skill").isNotNull())
    return each.groupBy("profession_id", "skill").agg(week_start(F.min("dt")).alias("first_week"))


def add_first_seen(vacancies: DataFrame, profession: DataFrame, table_dir: str) -> DataFrame:
    """Merge a load into the table of first weeks and return the table.

    A load can add skills and move a first week earlier, never later, so loads may come
    in any order and be repeated. The table has a row per profession and skill, so it is
    small beside a load, and each load writes it anew as `v=<n>`.
    """
    spark = vacancies.sparkSession
    version = max(warehouse.committed_versions(spark, table_dir), default=0)
    rows = first_seen(vacancies, profession)
    if version:
        rows = rows.unionByName(spark.read.schema(FIRST_SEEN).parquet(f"{table_dir}/v={version}"))
        rows = rows.groupBy("profession_id", "skill").agg(F.min("first_week").alias("first_week"))
    rows.write.mode("overwrite").parquet(f"{table_dir}/v={version + 1}")
    return spark.read.schema(FIRST_SEEN).parquet(f"{table_dir}/v={version + 1}")


# --- daily summaries -----------------------------------------------------------------------


def add_summaries(vacancies: DataFrame, profession: DataFrame, table_dir: str, load: str) -> None:
    """Store the daily summaries of a load in `<table_dir>/load=<load>`.

    A load may bring rows for any day, old ones included; a read merges them with those of
    other loads. Repeating a load replaces its own summaries, so no row counts twice.
    """
    summaries.summarise(vacancies, profession).write.mode("overwrite").parquet(f"{table_dir}/load={load}")


def read_range(spark: SparkSession, table_dir: str, first_day, last_day) -> DataFrame:
    """Vacancies and frequent skills per profession in a range of days, from the summaries alone."""
    return summaries.count_range(spark.read.parquet(table_dir), as_date(first_day), as_date(last_day))


# --- queries over a data folder ----------------------------------------------------------


def vacancy_history(spark: SparkSession, root: str, days_per_load: int = DAYS_PER_LOAD) -> DataFrame:
    """Every state of each vacancy with the period it held, to trace salary changes and past reports."""
    table_dir = run_folder(spark, "vacancy-history")
    for _, rows in feed_loads(inputs(spark, root).vacancies, days_per_load):
        add_scrapes(rows, table_dir)
    return read_history(spark, table_dir)


def skill_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The first week in which each skill appears for each profession, to spot emerging skills."""
    t = inputs(spark, root)
    return add_first_seen(t.vacancies, t.profession, run_folder(spark, "skill-first-seen"))


def range_counts(spark: SparkSession, root: str, first_day="2024-02-10", last_day="2024-09-20") -> DataFrame:
    """How many vacancies and which skills each profession had in a range of days, from
    stored daily summaries instead of the whole vacancies table."""
    t = inputs(spark, root)
    table_dir = run_folder(spark, "daily-summaries")
    for name, rows in feed_loads(t.vacancies):
        add_summaries(rows, t.profession, table_dir, name)
    return read_range(spark, table_dir, first_day, last_day)
