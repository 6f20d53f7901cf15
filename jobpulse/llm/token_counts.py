"""Token counts of documents, with a cache so that no text is encoded twice."""

import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.byte_bpe import REMEMBERED, SPLIT
from jobpulse.llm.shared import stored
from jobpulse.sources.warehouse import exists

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"

_loaded: dict = {}


class Counter:
    """Counts the tokens that a tokenizer's file gives for a text.

    A byte-level tokenizer encodes each word of a text on its own, so the counts of
    words are remembered and added up. Texts that hold an added token's string, and
    those of any other kind of tokenizer, are encoded as a whole.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer, parts = Tokenizer.from_str(spec), json.loads(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            not parts.get("normalizer")
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        self.added = [token["content"] for token in parts.get("added_tokens") or []]
        self.words = regex.compile(SPLIT).findall
        self.known: dict[str, int] = {}

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if not self.by_word or any(token in text for token in self.added):
            return self.encoded([text])[0]
        words = self.words(text)
        if new := set(words).difference(self.known):
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, set(words)
            new = list(new)
            self.known.update(zip(new, self.encoded(new), strict=True))
        return sum(map(self.known.__getitem__, words))


def counter(spec: str) -> Counter:
    """The counter of a tokenizer, kept by the Python worker from task to task."""
    key = hashlib.sha256(spec.encode()).digest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Counter(spec)
    return _loaded[key]


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file. Default: byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """The number of tokens of every whole text, encoding only texts the cache lacks.

    The cache is a folder of Parquet files with the counts by SHA-256 of the text and
    of the tokenizer's file. Of each text that it lacks one copy is encoded, and the new
    counts are appended. Texts that hold more than a thousandth of all rows, a thousand at
    most, get their counts by broadcast, so that no task has to take all rows of one. A run that fails
    half-way appends nothing, and a count that two runs append is the same in both.

    docs needs doc_id and text. Returns doc_id, n_bytes, n_tokens and over_limit
    (n_tokens > limit), one row per input row. A null text counts as empty.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    digests = stored(
        docs.select("doc_id", content.alias("content"), F.octet_length(text).cast("long").alias("n_bytes")), "contents"
    )

    def counts() -> DataFrame:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(content.alias("content"), text.alias("text"))
    if exists(spark, cache):
        texts = texts.join(counts(), "content", "left_anti")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer)
        for batch in rows:
            n = pa.array([own.count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n], ["content", "n_tokens"])

    (
        texts.groupBy("content")
        .agg(F.first("text").alias("text"))
        .mapInArrow(batches, "content binary, n_tokens long")
        .select("content", F.lit(version).alias("tokenizer"), "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    often = digests.groupBy("content").count().filter(F.col("count") * 1000 > digests.count())
    frequent = stored(counts().join(F.broadcast(often.select("content")), "content"), "frequent-counts")
    rest = digests.join(F.broadcast(frequent.select("content")), "content", "left_anti").join(counts(), "content")
    return digests.join(F.broadcast(frequent), "content").unionByName(rest).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
