"""Streaming weekly metrics, one report per publication week, emitted once when closed.

A row belongs to the week (Monday M to M+6) holding its publication day and counts only
if it was written before M+10 00:00; later rows are dropped as too late.

Each micro-batch is summed per week, city and profession, and the sums are stored under
its batch id. The feed arrives in the order of loaded_at, so the first row written at or
after M+10 00:00 closes the week: the batch that brings it adds up the week's sums and
writes the report. All folders belong to one batch, and a replay after a restart
overwrites them with the same rows, so no week is repeated or lost.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas
from jobpulse.functions.dates import day_start, week_start
from jobpulse.functions.salary import is_home_currency, midpoint, round2
from jobpulse.operators.classify import classify
from jobpulse.schemas import EXPERIENCE_LEVELS, METRICS_COLUMNS, SCHEDULES
from jobpulse.streaming import batches
from jobpulse.streaming.source import start

CLOSE_AFTER_DAYS = 10  # a week closes at 00:00 three days after its Sunday

KEYS = ["week_start", "city_id", "profession_id"]
LEVELS = [name for _, name in EXPERIENCE_LEVELS]
SUMS = ["salary_sum", *[f"{name}_sum" for name in LEVELS]]
COUNTS = [
    "cnt",
    "salary_n",
    "home",
    *[f"{name}_{what}" for name in LEVELS for what in ("cnt", "n")],
    *[column for _, column in SCHEDULES],
]
PARTIAL = T.StructType(
    [T.StructField("week_start", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in KEYS[1:]]
    + [T.StructField(c, T.DoubleType()) for c in SUMS]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
)
MARK = T.StructType([T.StructField("written", T.DateType())])


def in_time() -> F.Column:
    """Whether a row was written before its publication week closed."""
    return F.col("loaded_at") < day_start(F.date_add(week_start(F.col("dt")), CLOSE_AFTER_DAYS))


def partial_sums(rows: DataFrame, profession: DataFrame) -> DataFrame:
    """What a set of rows adds to the report of each week, city and profession."""
    salary, home = midpoint(), is_home_currency()
    adds = [
        F.count("vacancy_id").alias("cnt"),
        F.sum(salary).alias("salary_sum"),
        F.count(salary).alias("salary_n"),
        F.count_if(home).alias("home"),
    ]
    for level, name in EXPERIENCE_LEVELS:
        at_level = F.col("experience") == level
        paid = F.when(home & at_level, salary)
        adds += [
            F.count_if(at_level).alias(f"{name}_cnt"),
            F.sum(paid).alias(f"{name}_sum"),
            F.count(paid).alias(f"{name}_n"),
        ]
    adds += [F.count_if(F.col("schedule") == value).alias(column) for value, column in SCHEDULES]
    counted = rows.where(in_time() & F.col("city_id").isNotNull()).withColumn("week_start", week_start(F.col("dt")))
    return classify(counted, profession).groupBy(*KEYS).agg(*adds).select(*PARTIAL.fieldNames())


def report(parts: DataFrame) -> DataFrame:
    """The metrics columns from partial sums; groups without a home-currency row are
    dropped, as in the batch report."""
    total = parts.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS + COUNTS]).where("home > 0")

    def mean(sums: str, n: str) -> F.Column:
        return round2(F.when(F.col(n) > 0, F.col(sums) / F.col(n)))

    columns = {
        "city_id": F.col("city_id"),
        "profession_id": F.col("profession_id"),
        "dt": F.date_add("week_start", 7),
        "cnt": F.col("cnt"),
        "avg_salary": mean("salary_sum", "salary_n"),
    }
    for name in LEVELS:
        columns[f"{name}_cnt"] = F.nullif(F.col(f"{name}_cnt"), F.lit(0))
        columns[f"{name}_avg_salary"] = mean(f"{name}_sum", f"{name}_n")
    for _, column in SCHEDULES:
        columns[column] = F.nullif(F.col(column), F.lit(0))
    return total.select(*[columns[c].alias(c) for c in METRICS_COLUMNS])


def last_day(marks: DataFrame) -> dt.date | None:
    """The latest day on which a row was written."""
    return marks.agg(F.max("written")).first()[0]


def add_batch(batch: DataFrame, batch_id: int, profession: DataFrame, table_dir: str) -> None:
    """Store the sums of a micro-batch and report the weeks that it closes."""
    spark = batch.sparkSession
    (
        partial_sums(batch, profession)
        .repartition("week_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("week_start")
        .parquet(f"{table_dir}/sums/batch_id={batch_id}")
    )
    mark = batch.agg(F.max(F.to_date("loaded_at")).alias("written"))
    mark.write.mode("overwrite").parquet(f"{table_dir}/marks/batch_id={batch_id}")

    marks = batches.read_batches(spark, f"{table_dir}/marks", MARK)
    before, now = last_day(marks.where(F.col("batch_id") < batch_id)), last_day(marks.where(F.col("batch_id") <= batch_id))
    closes = F.date_add("week_start", CLOSE_AFTER_DAYS)
    closed = (F.col("batch_id") <= batch_id) & (closes <= F.lit(now))
    if before is not None:
        closed &= closes > F.lit(before)
    parts = batches.read_batches(spark, f"{table_dir}/sums", PARTIAL).where(closed)
    report(parts).write.mode("overwrite").parquet(f"{table_dir}/report/batch_id={batch_id}")


def start_weekly_metrics(
    stream: DataFrame, profession: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict = None
):
    """Start the query that reports each week once it has closed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, profession, table_dir)

    return start(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), trigger)


def weekly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reports of all weeks closed so far."""
    return batches.read_batches(spark, f"{table_dir}/report", schemas.METRICS).select(*METRICS_COLUMNS)


def counted_rows(vacancies: DataFrame) -> DataFrame:
    """Batch view of the rows the streaming report counts: written before their
    week closed. With period = the week's report date (Monday after the week)."""
    return vacancies.where(in_time()).withColumn("period", F.date_add(week_start(F.col("dt")), 7))


def late_row_audit(vacancies: DataFrame) -> DataFrame:
    """Per publication week (dt = its report date M+7): rows, and the rows the
    streaming report drops because they were written at or after M+10 00:00."""
    return vacancies.groupBy(F.date_add(week_start(F.col("dt")), 7).alias("dt")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~in_time()).alias("late_rows")
    )
