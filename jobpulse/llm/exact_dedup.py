"""Exact de-duplication of documents, with the most frequent texts handled map-side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from jobpulse.llm.shared import stored

SUMMARIES = 128

#: What exact_duplicates returns for a table `documents`, in DuckDB's dialect.
REFERENCE_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY sha256(coalesce(text, '')))
"""


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = 1000, tracked: int = 20_000
) -> DataFrame:
    """For every row of docs, the row that stays among those with the same text.

    Only SHA-256 digests are compared and moved, never texts. Misra-Gries summaries
    (approx_top_k, which keeps `tracked` counters per task) name up to `frequent`
    digests that may hold many rows. They are merged in SUMMARIES groups first, so that
    no task has to merge those of all others. They are counted exactly; those that occur
    more than once are broadcast (at most `frequent` rows), so their rows are
    decided where they lie. The rows of all other digests are shuffled.

    Returns keep_id (the largest id of the group), group_size, kept and text_sha256
    beside the id, one row per input row. A null text equals an empty one. Rows that
    repeat an id within a group are marked alike; a null id is smaller than any other.
    """
    digests = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")
        ),
        "digests",
    )
    summaries = digests.groupBy((F.spark_partition_id() % SUMMARIES).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(hex(digest), {int(tracked)})").alias("summary")
    )
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {int(tracked)}), {int(frequent)})")
    # grouped, as the sketches of no rows can't be merged
    named = summaries.groupBy(F.lit("all")).agg(top.alias("top")).select(F.explode("top.item").alias("item"))
    winners = (
        digests.join(F.broadcast(named.select(F.unhex("item").alias("digest"))), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )
    winners = stored(winners, "frequent-digests")
    decided = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest",
        "doc_id",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return decided.unionByName(others).select(
        F.col("doc_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
