"""Helpers of the corpus operators: reading tables and storing intermediate ones."""

from pyspark.sql import DataFrame, SparkSession

from jobpulse.session import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the shared folder and return it as read back.

    It cuts the lineage: later steps read the files, so a lost executor costs only
    the tasks it was running, and what was random or order-dependent stays fixed.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
