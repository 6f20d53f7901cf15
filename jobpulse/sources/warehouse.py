"""Parquet report tables partitioned by date, written idempotently.

A report run owns the date partitions it produces. Writing uses dynamic partition
overwrite: only the partitions present in the new rows are replaced, atomically at
job commit, so a rerun or a restart after a failure leaves exactly one copy of each
date and never touches other dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_partitions(df: DataFrame, path: str, partition_col: str = "dt") -> None:
    """Replace the `partition_col` partitions of the table at `path` present in df."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, value, partition_col: str = "dt") -> None:
    """Make the rows of df all that the table at `path` holds for one partition value.

    The partition's own folder is overwritten, so an empty df leaves it empty.
    """
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report table back with its declared column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, path: str, name: str = "v") -> list:
    """Numbers of the `<name>=<n>` folders under `path` whose write committed."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        key, _, number = status.getPath().getName().partition("=")
        if status.isDirectory() and key == name and number.isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(number))
    return out


def upsert(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: list,
    schema: StructType,
    partition_col: str = "dt",
) -> None:
    """Merge `incoming` into the table at `path`: an incoming row replaces the stored
    row with the same key, other stored rows stay.

    The key includes the partition column, so only the partitions that receive rows
    are read, merged and rewritten. The merged partitions are checkpointed to the
    shared folder before the write, which cuts the lineage back to the files that
    the write replaces.
    """
    # the incoming rows are needed three times below: compute them once
    incoming = incoming.select(*schema.fieldNames()).checkpoint()
    if exists(spark, path):
        touched = incoming.select(partition_col).distinct()
        stored = read_table(spark, path, schema).join(touched, partition_col, "left_semi")
        kept = stored.join(incoming.select(*keys), keys, "left_anti")
        merged = kept.unionByName(incoming).checkpoint()
    else:
        merged = incoming
    write_partitions(merged, path, partition_col)


def replace_rows(
    spark: SparkSession, path: str, incoming: DataFrame, owners: DataFrame, schema: StructType, partition_col: str = "dt"
) -> None:
    """Make `incoming` all that the table at `path` holds for the keys in `owners`.

    Rows of other keys stay. Only partitions that held or get rows of these keys are
    rewritten, from a checkpoint; those that are left without any row become empty.
    """
    keys = owners.columns
    incoming = incoming.select(*schema.fieldNames()).checkpoint()
    stored = read_table(spark, path, schema)
    days = [partition_col]
    held = stored.join(owners, keys, "left_semi").select(*days)
    touched = held.union(incoming.select(*days)).distinct().checkpoint()
    kept = stored.join(touched, days, "left_semi").join(owners, keys, "left_anti")
    merged = kept.select(*schema.fieldNames()).unionByName(incoming).checkpoint()
    write_partitions(merged, path, partition_col)
    # at most one row per partition of the table
    for (value,) in touched.join(merged, days, "left_anti").collect():
        replace_partition(merged.limit(0), path, value, partition_col)
