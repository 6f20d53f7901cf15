"""JDBC source and sink for the vacancy database (PostgreSQL in production).

Reading splits the table into `num_partitions` ranges of a numeric column so that
every executor reads a slice in parallel; rows whose split column is NULL go to
the first slice. Column types are declared, not inferred: scalar types through the
reader's customSchema, and an array column either read natively (PostgreSQL
text[]) or decoded from JSON text for databases without an array type.

Writing appends; a missing table is created from a schema whose columns are all
nullable, so later rows with NULLs are accepted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def custom_schema(schema: T.StructType, skip: tuple = ()) -> str:
    """customSchema option text for the scalar columns of `schema`."""
    return ", ".join(
        f"{f.name} {f.dataType.simpleString().upper()}"
        for f in schema.fields
        if f.name not in skip and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    )


def bounds_query(table: str, column: str) -> str:
    """A subquery returning the smallest and largest value of the split column."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
    json_arrays: bool = False,
) -> DataFrame:
    """Read `table` with declared types, in parallel ranges of `partition_column` if one is given."""
    props = dict(properties)
    lo = hi = None
    if partition_column:
        lo, hi = spark.read.jdbc(url, bounds_query(table, partition_column), properties=props).first()
    arrays = [f for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    reader = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", "true")
        .option("customSchema", custom_schema(schema))
    )
    if lo is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    for f in arrays:
        if json_arrays:
            df = df.withColumn(f.name, F.from_json(F.col(f.name), f.dataType))
        else:
            df = df.withColumn(f.name, F.col(f.name).cast(f.dataType))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def append(
    df: DataFrame, url: str, table: str, properties: dict, json_arrays: bool = False, batch_size: int = 10_000
) -> None:
    """Append the rows of df to `table`, creating it with nullable columns if missing."""
    out = df.to(nullable(df.schema))
    if json_arrays:
        for f in out.schema.fields:
            if isinstance(f.dataType, T.ArrayType):
                out = out.withColumn(f.name, F.to_json(F.col(f.name)))
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=dict(properties))
