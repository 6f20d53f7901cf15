"""Mixing the sources of a corpus to target weights by systematic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from jobpulse.llm.shared import stored
from jobpulse.operators.joins import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.0, max_repeat: int = 3) -> DataFrame:
    """The words to take from each source, given (source, source_size).

    The sources, by code point with null last, get `weights` in turn and together
    `share` of all words. A source gives at most max_repeat times its words; what is
    above that goes to the others by weight. With the sources in order of the level
    at which they fill up, that is one water level found from running sums.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("full_at", "place")
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    behind = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("place", F.row_number().over(every))
        .withColumn(
            "weight",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1),
        )
        .withColumn("most", F.col("source_size") * float(max_repeat))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("most").over(ahead), F.lit(0.0))) / F.sum("weight").over(behind),
        )
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.0, max_repeat: int = 3, seed: int = 17
) -> DataFrame:
    """How many copies of every document the mix takes.

    docs needs doc_id, source and text. Every document of a source is expected
    target / source_size times. Those expectations are summed along the documents in
    order of size, one random offset per source is added, and a document is taken
    once for each integer the sum crosses. The order by size keeps the words taken
    within about one document of the target.

    The running sum is distributed: a global sort numbers the rows, and each row's
    place in its source follows from the first number of the source in its partition
    and the rows of the source in earlier partitions. A source may hold most rows.

    Returns doc_id, size (words), source_size, target, taken (copies * size), copies
    and source. A null text has size 0. A source without words has target 0 and none
    of its documents is taken. The same rows and seed give the same copies.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeat
    )
    numbered = stored(
        sizes.orderBy("source", "size", "doc_id").withColumn("number", F.monotonically_increasing_id()), "numbered"
    )
    part = F.shiftright("number", 33)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        numbered.groupBy("source", part.alias("part"))
        .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    )
    starts = stored(
        blocks.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select(
            F.col("b.source").alias("of_source"),
            "part",
            (F.col("before") - F.col("first")).alias("shift"),
            "source_size",
            "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"),
            (F.pmod(F.xxhash64(F.lit(seed), "b.source"), F.lit(1 << 20)) / float(1 << 20)).alias("offset"),
        ),
        "source-starts",
    )
    place = F.col("number") + F.col("shift")
    crossed = [F.floor(F.col("offset") + p * F.col("expected")) for p in (place, place + 1)]
    return (
        numbered.join(
            bounded_broadcast(starts), F.col("source").eqNullSafe(F.col("of_source")) & (part == F.col("part"))
        )
        .withColumn("copies", F.least(crossed[1] - crossed[0], F.ceil("expected")).cast("int"))
        .select(
            "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
        )
    )
