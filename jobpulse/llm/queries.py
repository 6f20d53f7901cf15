"""The corpus operators applied to the tables of a folder: each takes (spark, root)."""

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm import (
    byte_bpe,
    exact_dedup,
    fill_in_middle,
    language_id,
    mixing,
    near_dedup,
    passage_quality,
    pseudonyms,
    token_counts,
    topk_search,
    toxicity,
    warc,
)
from jobpulse.llm.shared import table
from jobpulse.session import run_folder


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from training: one of `parts` parts of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents, their sources weighted 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, from a cache that starts empty."""
    cache = run_folder(spark, "token-counts")
    return token_counts.count_tokens(table(spark, root, "documents"), token_counts.read_tokenizer(), cache)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays among its exact copies."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = topk_search.scaled(table(spark, root, "embeddings"))
    return topk_search.search(vectors, vectors.filter("vec_id % 50 = 0"))


def private_values(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms in place of personal numbers, dates and addresses.

    Whoever has the key can undo them. It comes from the environment variable PSEUDONYM_KEY;
    without it each run draws a key of its own, so that pseudonyms link values within that
    run only. The key is part of the query's plan: keep event logs as safe as the key.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymise(table(spark, root, "documents"), key)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies, by shingles of four words."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), words=4)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded and decoded again, as counts and digests."""
    ranks = byte_bpe.read_ranks()
    both = byte_bpe.decode(byte_bpe.encode(table(spark, root, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = run_folder(spark, "web-archive")
    archives = warc.write(table(spark, root, "pages"), folder)
    return warc.read(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language_id.fit(docs.filter("NOT held_out"))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    score = toxicity.toxicity(F.col("text"), *toxicity.scorer(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def rearranged_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged to fill their middle, as digests of the result and of the text restored from it."""
    cut = fill_in_middle.rearrange(table(spark, root, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    lengths = "doc_id", "n", "form", "prefix_chars", "middle_chars"
    return cut.select(*lengths, F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs, kept = table(spark, root, "documents"), held_out(F.col("doc_id"), parts=5, part=0)
    model = passage_quality.fit(docs, table(spark, root, "labels").filter(~kept))
    score = passage_quality.quality(F.col("text"), model)
    return docs.select("doc_id", kept.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
