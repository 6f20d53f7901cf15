"""Streaming ingest: validated rows to a dt-partitioned table, bad rows to quarantine.

An exact copy of a row is dropped whenever it arrives: a micro-batch compares its rows
with those stored for the same publication days, so no row is lost for being late and
no state grows with the stream. Each batch writes to folders of its own, which a replay
after a restart overwrites with the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas
from jobpulse.operators import quality
from jobpulse.schemas import VACANCY_COLUMNS
from jobpulse.streaming import batches
from jobpulse.streaming.source import start

QUARANTINE = T.StructType([*schemas.VACANCIES.fields, T.StructField("reason", T.StringType())])


def new_rows(batch: DataFrame, batch_id: int, table_dir: str, files_per_day: int) -> DataFrame:
    """Distinct valid rows of a micro-batch that no earlier batch has stored.

    The rows of a publication day come in up to `files_per_day` partitions. They are
    shuffled once, together with the stored rows that may equal them.
    """
    rows = quality.good_rows(batch)
    # copies share their publication day and load time, so only stored rows with these are read
    found = rows.agg(F.collect_set("dt").alias("days"), *[f("loaded_at").cast("string").alias(f.__name__) for f in (F.min, F.max)]).first()
    first, last = (F.lit(found[name]).cast("timestamp_ntz") for name in ("min", "max"))
    stored = batches.read_batches(batch.sparkSession, f"{table_dir}/vacancies", schemas.VACANCIES).where(
        (F.col("batch_id") < batch_id)
        & F.col("dt").isin(found["days"])
        & (F.col("loaded_at").between(first, last) | F.col("loaded_at").isNull())
    )
    both = rows.withColumn("_known", F.lit(False)).unionByName(stored.select(*VACANCY_COLUMNS, F.lit(True).alias("_known")))
    return (
        both.withColumn("_part", F.pmod(F.hash("vacancy_id"), F.lit(files_per_day)))
        .repartition("dt", "_part")
        .groupBy("_part", *VACANCY_COLUMNS)
        .agg(F.max("_known").alias("_known"))
        .where(~F.col("_known"))
        .select(*VACANCY_COLUMNS)
    )


def start_ingest(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict = None, files_per_day: int = 4
):
    """Start the query that fills `<table_dir>/vacancies` and `<table_dir>/quarantine`.

    A batch writes up to `files_per_day` files for each publication day, which also
    spreads a day that holds most rows over as many tasks.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            new_rows(batch, batch_id, table_dir, files_per_day)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("dt")
            .parquet(f"{table_dir}/vacancies/batch_id={batch_id}")
        )
        quality.bad_rows(batch).write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch_id={batch_id}")

    return start(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), trigger)


def clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid rows stored so far, each once."""
    return batches.read_batches(spark, f"{table_dir}/vacancies", schemas.VACANCIES).select(*VACANCY_COLUMNS)


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rejected rows so far, with the reason."""
    return batches.read_batches(spark, f"{table_dir}/quarantine", QUARANTINE).select(*QUARANTINE.fieldNames())
