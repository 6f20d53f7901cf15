"""Jobs on the raw vacancy feed: validated ingest and the current-vacancy table."""

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas
from jobpulse.functions.dates import midnight, month_start
from jobpulse.operators import latest, quality
from jobpulse.session import run_folder
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs

QUARANTINE = T.StructType(schemas.VACANCIES.fields + [T.StructField("reason", T.StringType())])


INGESTED = T.StructType(
    QUARANTINE.fields + [T.StructField("load", T.StringType()), T.StructField("status", T.StringType())]
)


def ingest_job(
    spark: SparkSession, raw_path: str, out_dir: str, fmt: str = "parquet", load_id: str = None
) -> DataFrame:
    """Read raw vacancy files with the declared schema and split them into a clean
    table and a quarantine table, both partitioned by dt.

    Every row gets its validation reason (NULL when it passes) and a status, and the
    raw files are read once. Each load is written to a folder of its own,
    `<out_dir>/vacancies/load=<id>`, partitioned by (status, dt). Ingesting the same
    load again replaces that folder alone, so files that bring late rows for a
    publication day add to the day. A publication day's rows are brought together first,
    so that a day gets few files; a day too large for one task is split. load_id names
    the load; by default it is a digest of raw_path. Returns (status, rows) for the rows
    of this load.
    """
    load_id = load_id or hashlib.sha256(raw_path.encode()).hexdigest()[:16]
    raw = spark.read.schema(schemas.VACANCIES).format(fmt).load(raw_path)
    tagged = quality.with_reason(raw).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    )
    path = f"{out_dir}/vacancies/load={load_id}"
    (
        tagged.hint("rebalance", F.col("dt"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("status", "dt")
        .parquet(path)
    )
    written = _ingested(spark, out_dir).where(F.col("load") == load_id)
    return written.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(f"{out_dir}/vacancies")


def good_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ingested(spark, out_dir).where("status = 'good'").select(*schemas.VACANCIES.fieldNames())


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ingested(spark, out_dir).where("status = 'quarantine'").select(*QUARANTINE.fieldNames())


CURRENT = T.StructType(
    schemas.VACANCIES.fields
    + [T.StructField("first_loaded_at", T.TimestampNTZType()), T.StructField("versions", T.LongType())]
)
_DAYS = "day date, rows long, run int"
_MONTHS = "month date, run int"


#: A day or month whose rows lie in more tasks than this is brought together before it is written.
FILES_PER_FOLDER = 8


def _write_combined(rows: DataFrame, state_dir: str, unit: str, scattered: bool = False) -> None:
    """Write one row per vacancy_id of each day or month: its latest state, first loaded_at
    and number of scrapes. Rows that stand alone stay in their task unless scattered."""
    alone, merged = latest.combined_parts(rows, unit)
    alone = alone.hint("rebalance", F.col(unit)) if scattered else alone
    warehouse.write_partitions(alone.unionByName(merged.hint("rebalance", F.col(unit))), f"{state_dir}/{unit}s", unit)


def _log(spark: SparkSession, path: str, schema: str) -> list:
    """The entries of a log; it has one per day or month and run that merged it."""
    return spark.read.schema(schema).parquet(path).orderBy("run").collect() if warehouse.exists(spark, path) else []


def _note(spark: SparkSession, path: str, schema: str, entries: list) -> None:
    spark.createDataFrame(entries, schema).coalesce(1).write.mode("append").parquet(path)


def _stale_months(spark: SparkSession, state_dir: str) -> tuple[dict, set]:
    """The merged days of each month, and the months whose own table lacks some of them."""
    written = {m.month: m.run for m in _log(spark, f"{state_dir}/_merged_months", _MONTHS)}
    days, stale = {}, set()
    for entry in _log(spark, f"{state_dir}/_merged_days", _DAYS):
        month = entry.day.replace(day=1)
        days.setdefault(month, set()).add(entry.day)
        if entry.run > written.get(month, 0):
            stale.add(month)
    return days, stale


def _folders(spark: SparkSession, state_dir: str, unit: str, values: list) -> DataFrame:
    """The rows merged for some days or months, which are the only folders read."""
    if not values:
        return spark.createDataFrame([], T.StructType([*CURRENT.fields, T.StructField(unit, T.DateType())]))
    stored = spark.read.schema(T.StructType([*CURRENT.fields, T.StructField(unit, T.DateType())]))
    return stored.parquet(f"{state_dir}/{unit}s").where(F.col(unit).isin(values))


def _merge_months(spark: SparkSession, state_dir: str, run: int) -> None:
    """Bring together the days of each month that is over, if any was merged since."""
    days, stale = _stale_months(spark, state_dir)
    over = sorted(stale - {max(days, default=None)})
    if over:
        rows = _folders(spark, state_dir, "day", [day for month in over for day in days[month]])
        # a task reads whole files of days, so it writes no more files than it reads
        _write_combined(rows.withColumn("month", month_start(F.col("day"))), state_dir, "month")
        _note(spark, f"{state_dir}/_merged_months", _MONTHS, [(month, run) for month in over])


def merged_vacancies(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-vacancy table in state_dir: one row per vacancy_id."""
    days, stale = _stale_months(spark, state_dir)
    by_month = _folders(spark, state_dir, "month", sorted(days.keys() - stale))
    by_day = _folders(spark, state_dir, "day", [day for month in sorted(stale) for day in days[month]])
    return latest.combined(by_month.drop("month").unionByName(by_day.drop("day"))).select(*CURRENT.fieldNames())


def merge_batches_job(
    spark: SparkSession,
    vacancies: DataFrame,
    state_dir: str,
    days_per_job: int = 366,
    max_jobs: int = None,
) -> DataFrame:
    """Merge daily load batches, in day order, into the current-vacancy table.

    Batch b is the rows loaded on calendar day b. Each is merged by vacancy_id into a
    folder of its own, which keeps a vacancy's latest row (ties go to the larger one), its
    first loaded_at and the number of its rows. Once a month is over, its days are brought
    together, and `merged_vacancies` combines months and remaining days. So a run writes
    what its own days and months hold, however long the history is.

    `vacancies` is the whole feed, or at least whole load days of it, and only ever gains
    rows. A log keeps the number of rows merged of each day. Days with more rows than that
    are merged again and replace their folder, so late rows count whatever their loaded_at,
    and none twice. Each job merges up to `days_per_job` days and then logs them, which is
    the commit: a run that was stopped resumes at the first day not logged. `max_jobs` stops
    early, as a stop would. Rows without vacancy_id or loaded_at are left out.
    Returns the current table.
    """
    log_path = f"{state_dir}/_merged_days"
    log = _log(spark, log_path, _DAYS)
    run, merged = max((e.run for e in log), default=0) + 1, {e.day: e.rows for e in log}
    day = F.to_date("loaded_at")
    # the batch calendar: one entry per load day
    in_tasks = vacancies.where("loaded_at IS NOT NULL").select(day.alias("day"), F.spark_partition_id().alias("task")).groupBy("day", "task").count()
    batches = in_tasks.groupBy("day").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("tasks")).orderBy("day").collect()
    scattered = any(b.tasks > FILES_PER_FOLDER for b in batches)
    grown = [(b.day, b["count"], run) for b in batches if b["count"] > merged.get(b.day, 0)]
    for start in range(0, len(grown), days_per_job)[:max_jobs]:
        chunk = grown[start : start + days_per_job]
        days = [entry[0] for entry in chunk]
        written = (F.col("loaded_at") >= midnight(days[0])) & (F.col("loaded_at") < midnight(days[-1] + dt.timedelta(days=1)))
        rows = vacancies.where(written & day.isin(days) & F.col("vacancy_id").isNotNull()).select(
            "*", day.alias("day"), F.col("loaded_at").alias("first_loaded_at"), F.lit(1).cast("long").alias("versions")
        )
        _write_combined(rows, state_dir, "day", scattered)
        _note(spark, log_path, _DAYS, chunk)
    _merge_months(spark, state_dir, run)
    return merged_vacancies(spark, state_dir)


# --- queries over a data folder ------------------------------------------------------


def ingest_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """The clean side of a validated ingest of the vacancies files, read back."""
    out = run_folder(spark, "ingest")
    ingest_job(spark, f"{root.rstrip('/')}/vacancies.parquet", out)
    return good_table(spark, out)


def merge_vacancy_batches(spark: SparkSession, root: str) -> DataFrame:
    """The current-vacancy table after merging every daily load batch in order."""
    return merge_batches_job(spark, inputs(spark, root).vacancies, run_folder(spark, "current-vacancies"))
