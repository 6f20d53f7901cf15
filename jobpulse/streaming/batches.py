"""Tables that a stream builds up from one folder per micro-batch.

A micro-batch writes only its own rows, to `<table_dir>/changes/batch_id=<n>`. Replayed
after a restart, it overwrites that folder with the same rows, so nothing is lost or
counted twice. Now and then the table so far is written to `<table_dir>/base/v=<n>`; a
read takes the newest base and the changes after it. Older folders are never read again
and can be removed by whoever runs the stream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse.sources import warehouse

#: Brings the rows of several batches down to the table's own: a sum, or the latest row.
Combine = Callable[[DataFrame], DataFrame]


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all `batch_id=<n>` folders under `path`, with batch_id as last column."""
    tagged = StructType(list(schema.fields)).add("batch_id", "long")
    if not warehouse.exists(spark, path):
        return spark.createDataFrame([], tagged)
    return spark.read.schema(tagged).parquet(path)


def add_batch(rows: DataFrame, batch_id: int, table_dir: str, combine: Combine, compact_every: int = 50) -> None:
    """Write the rows of a micro-batch; every `compact_every` batches, a new base too."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        so_far = read_table(rows.sparkSession, table_dir, rows.schema, combine, through=batch_id)
        so_far.write.mode("overwrite").parquet(f"{table_dir}/base/v={batch_id}")


def read_table(
    spark: SparkSession, table_dir: str, schema: StructType, combine: Combine, through: int = None
) -> DataFrame:
    """The table after all batches, or after batch `through` without using a base of its own."""
    bases = warehouse.committed_versions(spark, f"{table_dir}/base")
    base = max((v for v in bases if through is None or v < through), default=-1)
    written = warehouse.committed_versions(spark, f"{table_dir}/changes", "batch_id")
    if base < 0 and len(written) == 1 and through in (None, *written):
        # a batch is combined before it is written, so a single one is the table
        return spark.read.schema(schema).parquet(f"{table_dir}/changes/batch_id={written[0]}")
    changes = read_batches(spark, f"{table_dir}/changes", schema).where(F.col("batch_id") > base)
    if through is not None:
        changes = changes.where(F.col("batch_id") <= through)
    rows = changes.select(*schema.fieldNames())
    if base >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{table_dir}/base/v={base}"))
    return combine(rows)
