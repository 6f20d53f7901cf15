"""Jobs that write report tables: the weekly load, the backfill, the metrics upsert.

Each job reads its inputs with declared schemas, validates the profession
dictionary, builds the reports, writes them idempotently and returns one summary
row per written table. Errors propagate and fail the job.
"""


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas
from jobpulse.functions.dates import as_date
from jobpulse.operators import quality
from jobpulse.operators.periods import DEFAULT_AS_OF, SERIES_FIRST_MONDAY, SERIES_LAST_MONDAY
from jobpulse.plans import analytics, reports
from jobpulse.session import run_folder
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs


class InvalidDictionary(ValueError):
    """The profession dictionary has NULL or repeated ids."""


def check_profession_ids(profession: DataFrame) -> None:
    """Fail when a profession id is NULL or repeated: each id must name one profession."""
    problems = quality.profession_problems(profession).where(
        F.col("problem").isin("duplicate_id", "null_id")
    )
    found = problems.groupBy("problem").count().collect()
    if found:
        raise InvalidDictionary(", ".join(f"{r['problem']}: {r['count']} rows" for r in found))


def _written(spark: SparkSession, path: str, schema, dates: list = None) -> DataFrame:
    df = warehouse.read_table(spark, path, schema)
    return df.where(F.col("dt").isin(dates)) if dates is not None else df


def weekly_load_job(
    spark: SparkSession, vacancies: DataFrame, profession: DataFrame, warehouse_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Build both weekly reports for as_of and write them to the metrics and skills
    tables under warehouse_dir, replacing any earlier rows of dt = as_of.

    Returns (table_name, dt, rows) with the row count found in each table for as_of.
    """
    day = as_date(as_of)
    check_profession_ids(profession)
    metrics_path, skills_path = f"{warehouse_dir}/metrics", f"{warehouse_dir}/skills"
    warehouse.replace_partition(reports.weekly_metrics_report(vacancies, profession, day), metrics_path, day)
    warehouse.replace_partition(reports.weekly_top_skills_report(vacancies, profession, day), skills_path, day)
    # the summary counts what the tables hold for as_of after the write
    counts = []
    for name, path, schema in (("metrics", metrics_path, schemas.METRICS), ("skills", skills_path, schemas.SKILLS)):
        n = _written(spark, path, schema, [day]).count()
        counts.append((name, day, n))
    return spark.createDataFrame(counts, "table_name string, dt date, rows bigint")


def backfill_load_job(
    spark: SparkSession, vacancies: DataFrame, profession: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Build both reports over all history by report date and write them, each
    report date replacing the rows stored for it.

    Returns (table_name, rows, dates) for the rows and report dates written.
    """
    check_profession_ids(profession)
    out = []
    for name, report, schema in (
        ("metrics", reports.history_metrics_report(vacancies, profession), schemas.METRICS),
        ("skills", reports.history_top_skills_report(vacancies, profession), schemas.SKILLS),
    ):
        path = f"{warehouse_dir}/{name}"
        # computed once: the checkpoint feeds both the write and the summary
        report = report.checkpoint()
        warehouse.write_partitions(report, path)
        dates = report.select("dt").distinct()
        written = warehouse.read_table(spark, path, schema).join(dates, "dt", "left_semi")
        summary = written.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("dt").alias("dates")).first()
        out.append((name, summary["rows"], summary["dates"]))
    return spark.createDataFrame(out, "table_name string, rows bigint, dates bigint")


MERGED_METRICS = T.StructType(schemas.METRICS.fields + [T.StructField("source", T.StringType())])
METRICS_KEY = ["city_id", "profession_id", "dt"]


def metrics_merge_job(
    spark: SparkSession,
    vacancies: DataFrame,
    profession: DataFrame,
    table_dir: str,
    first=SERIES_FIRST_MONDAY,
    last=SERIES_LAST_MONDAY,
) -> DataFrame:
    """Upsert the backfill metrics, then the weekly metrics of every Monday from
    `first` to `last`, into the metrics table keyed by (city_id, profession_id, dt).

    Weekly runs of different Mondays write disjoint keys (dt is the run date), so
    upserting all of them at once leaves the same table as upserting them one by one
    in order; they are computed together as the weekly series. Returns the table.
    """
    check_profession_ids(profession)
    history = reports.history_metrics_report(vacancies, profession).withColumn("source", F.lit("history"))
    warehouse.upsert(spark, table_dir, history, METRICS_KEY, MERGED_METRICS)
    weekly = analytics.weekly_series_report(vacancies, profession, first, last).withColumn(
        "source", F.lit("weekly")
    )
    warehouse.upsert(spark, table_dir, weekly, METRICS_KEY, MERGED_METRICS)
    return warehouse.read_table(spark, table_dir, MERGED_METRICS)


# --- queries over a data folder ------------------------------------------------------


def weekly_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly job run into a new warehouse folder below the shared folder."""
    t = inputs(spark, root)
    return weekly_load_job(spark, t.vacancies, t.profession, run_folder(spark, "weekly-load"), as_of)


def backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """The backfill job run into a new warehouse folder below the shared folder."""
    t = inputs(spark, root)
    return backfill_load_job(spark, t.vacancies, t.profession, run_folder(spark, "backfill-load"))


def metrics_merge(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after the backfill and every weekly run, as upserts."""
    t = inputs(spark, root)
    return metrics_merge_job(spark, t.vacancies, t.profession, run_folder(spark, "metrics-merge"))


__all__ = ["weekly_load", "backfill_load", "metrics_merge"]
