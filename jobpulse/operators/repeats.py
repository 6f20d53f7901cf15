"""Tell the rows whose key occurs once from the rest, without shuffling whole rows.

Most vacancies are scraped once or twice, so work that brings the rows of a vacancy
together is needed for few of them. The keys concerned are marked in a bitmap of fixed
size, which every task gets. A key whose place isn't marked is certainly not concerned.
Other keys may share a marked place, so callers treat the marked rows as possible
members: their result must hold for a row that stands alone too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places in the bitmap (32 MB), dealt out in blocks of 256 bytes.
PLACES, BLOCK = 1 << 28, 2048


def repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)


def _place(keys: list) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PLACES)).cast("int")


def apart(rows: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is certainly not in `marked`, and the others.

    The columns of `marked` are the key. Neither part is shuffled.
    """
    place = _place(marked.columns)
    # all marks of a block are brought together first: a partial bitmap is as large as a full one
    marks = marked.select((place / BLOCK).cast("int").alias("_block"), (place % BLOCK).cast("bigint").alias("_bit"))
    bitmap = marks.repartition("_block").groupBy("_block").agg(F.substring(F.bitmap_construct_agg("_bit"), 1, BLOCK // 8).alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_block", (F.col("_place") / BLOCK).cast("int"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_place") % BLOCK / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.coalesce(F.getbit(byte, F.col("_place") % 8) == 1, F.lit(False))
    found = placed.join(F.broadcast(bitmap), "_block", "left").withColumn("_marked", is_marked)
    return found.where(~F.col("_marked")).select(*rows.columns), found.where("_marked").select(*rows.columns)
