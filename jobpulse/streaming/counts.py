"""Streaming skill mentions per profession and publication day, kept up to date.

Each micro-batch counts the mentions of its own rows and adds those partial counts to
the table; the running count of a key is their sum, taken when the table is read. The
work per batch grows with the batch, not with the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.operators.classify import classify
from jobpulse.streaming import batches
from jobpulse.streaming.source import start

SKILL_COUNTS = T.StructType(
    [
        T.StructField("profession_id", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("mentions", T.LongType()),
    ]
)
KEYS = ["profession_id", "dt", "name"]


def skill_mentions(rows: DataFrame, profession: DataFrame) -> DataFrame:
    """Mention counts per (profession_id, dt, name) of a set of rows."""
    c = classify(rows, profession)
    return (
        c.select("profession_id", "dt", F.explode("skills").alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def summed(parts: DataFrame) -> DataFrame:
    """One row per key from the partial counts of several batches."""
    return parts.groupBy(*KEYS).agg(F.sum("mentions").alias("mentions"))


def start_skill_counts(
    stream: DataFrame,
    profession: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict = None,
    compact_every: int = 50,
):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.add_batch(skill_mentions(batch, profession), batch_id, table_dir, summed, compact_every)

    return start(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), trigger)


def read_counts(spark, table_dir: str) -> DataFrame:
    """The running counts over every batch written so far."""
    return batches.read_table(spark, table_dir, SKILL_COUNTS, summed)
