"""From raw documents to token ids, in stages that each store their result.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")

STAGES lists (name, function). Each function takes (spark, docs, root) and returns
the documents it keeps, with their columns, or the final table. `run` writes each
result to the shared folder and passes on what it reads back, so a failure costs one
stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from jobpulse.llm.shared import stored, table


def key_of(docs: DataFrame) -> str:
    """The column that tells the rows apart: the last one, which the first stage adds."""
    return docs.columns[-1]


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of docs whose key is in the only column of chosen."""
    key = key_of(docs)
    return docs.join(chosen.toDF(key), key, "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity, learned from the table `labels`.

    Null and empty texts are scored like others without a toxic word. Each row gets a key,
    as several may have one doc_id or none, in a last column whose name no other has.
    """
    model = toxicity.scorer(docs, table(spark, root, "labels"))
    clean = docs.filter(toxicity.toxicity(docs["text"], *model) < 0.3)
    key = "row_key"
    while key in {name.lower() for name in docs.columns}:
        key += "_"
    return clean.withColumn(key, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, that with the largest doc_id. A null text equals an empty one."""
    row = F.struct("doc_id", F.col(key_of(docs)).alias("row"))
    decided = exact_dedup.exact_duplicates(docs.select(row.alias("doc_id"), "text"))
    return keep(docs, decided.filter("kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by 80% of their five-word shingles, that with the smallest doc_id.

    Texts that are null or without words are in no group and stay.
    """
    rows = docs.select(F.col(key_of(docs)).alias("row"), "doc_id", "text")
    groups = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    placed = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return keep(docs, first.select("first.row"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix takes them, without their key. None of a source without words is taken."""
    key = key_of(docs)
    row = F.struct("doc_id", F.col(key).alias("row"))
    taken = mixing.mix(docs.select(row.alias("doc_id"), "source", "text")).filter("copies > 0")
    each = taken.select("doc_id.row", F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(each.select(F.col("row").alias(key)), key).select(*docs.columns[:-1])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the token ids as little-endian unsigned 32-bit integers, none for a null text."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table `documents` in the folder root; returns the last result."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
