"""Corrections of published weekly metrics for rows that arrived after a Monday's run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas
from jobpulse.functions.dates import as_date, day_start
from jobpulse.operators import breakdowns, periods
from jobpulse.operators.classify import classify
from jobpulse.operators.periods import SERIES_FIRST_MONDAY, SERIES_LAST_MONDAY
from jobpulse.plans.jobs import METRICS_KEY
from jobpulse.session import run_folder
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs

CORRECTIONS = T.StructType(
    schemas.METRICS.fields
    + [
        T.StructField("action", T.StringType()),
        T.StructField("published_cnt", T.LongType()),
        T.StructField("published_avg_salary", T.DoubleType()),
    ]
)
VALUES = [name for name in schemas.METRICS_COLUMNS if name not in METRICS_KEY]


def is_late() -> Column:
    """Whether a row was written only after the run that reports on its week began."""
    return F.col("loaded_at") >= day_start(F.col("period"))


def published_series(
    vacancies: DataFrame, profession: DataFrame, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY
) -> DataFrame:
    """The weekly metrics as the run of each Monday saw them, all Mondays in one job."""
    return breakdowns.metrics(classify(periods.series_period(vacancies, first, last).where(~is_late()), profession))


def find_corrections(
    published: DataFrame, vacancies: DataFrame, profession: DataFrame, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY
) -> DataFrame:
    """The rows of the weekly metrics from `first` to `last` that late rows change or add.

    Each comes with its new values, an action (insert or update) and the count and salary
    published so far. Only groups that hold a late row are compared, with NULLs equal.
    Late rows add to a group and never empty it, so nothing has to be deleted.
    """
    rows = classify(periods.series_period(vacancies, first, last), profession)
    final = breakdowns.metrics(rows, has_late=F.max(is_late())).where("has_late")
    stored = published.where(F.col("dt").between(F.lit(as_date(first)), F.lit(as_date(last)))).select(
        *METRICS_KEY, F.struct(*VALUES).alias("published")
    )
    return (
        final.join(stored, METRICS_KEY, "left")
        .where(~F.struct(*VALUES).eqNullSafe(F.col("published")))
        .select(
            *schemas.METRICS_COLUMNS,
            F.when(F.col("published").isNull(), "insert").otherwise("update").alias("action"),
            F.col("published.cnt").alias("published_cnt"),
            F.col("published.avg_salary").alias("published_avg_salary"),
        )
    )


def correct_metrics_job(
    vacancies: DataFrame,
    profession: DataFrame,
    warehouse_dir: str,
    run_id: str,
    first=SERIES_FIRST_MONDAY,
    last=SERIES_LAST_MONDAY,
) -> DataFrame:
    """Bring the stored weekly metrics up to date and return the corrections made.

    The corrections are first written to `corrections/run=<run_id>` and then upserted into
    the metrics table, whose other rows stay as published. A repeated run with the same
    run_id applies the corrections stored for it again, which changes nothing or finishes
    what a failure interrupted. A new run_id finds only what has changed since.
    """
    spark = vacancies.sparkSession
    metrics_path, path = f"{warehouse_dir}/metrics", f"{warehouse_dir}/corrections/run={run_id}"
    if not warehouse.exists(spark, f"{path}/_SUCCESS"):
        published = warehouse.read_table(spark, metrics_path, schemas.METRICS)
        find_corrections(published, vacancies, profession, first, last).write.mode("overwrite").parquet(path)
    corrections = warehouse.read_table(spark, path, CORRECTIONS)
    warehouse.upsert(spark, metrics_path, corrections, METRICS_KEY, schemas.METRICS)
    return corrections


def metrics_corrections(
    spark: SparkSession, root: str, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY
) -> DataFrame:
    """Corrections that late rows make to the weekly metrics published every Monday.

    Publishes the report of every Monday as its run saw it, then corrects the table."""
    t = inputs(spark, root)
    folder = run_folder(spark, "metrics-corrections")
    warehouse.write_partitions(published_series(t.vacancies, t.profession, first, last), f"{folder}/metrics")
    return correct_metrics_job(t.vacancies, t.profession, folder, "first", first, last)
