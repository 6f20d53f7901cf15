"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes."""

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut into the words that are merged on their own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 400_000

_loaded: dict = {}


class Codec:
    """Encodes and decodes by the ranks of one vocabulary, remembering words it has met."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pieces = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.pieces[rank] = token
        self.words = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: of all neighbours whose union is a token, those of the
        lowest rank, leftmost first, are joined until none are left.

        A heap holds the candidates, so a word of n bytes takes n log n steps.
        """
        if word in self.ranks:
            return [self.ranks[word]]
        n, rank = len(word), self.ranks.get
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at i
        joined = [False] * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if joined[i] or middle == n or ends[middle] != end:
                continue  # one of the two has grown since
            ends[i], joined[middle] = end, True
            if end < n:
                before[end] = i
                if (r := rank(word[i : ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, ends[end]))
            if (left := before[i]) >= 0 and (r := rank(word[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        return [self.ranks[word[i : ends[i]]] for i in range(n) if not joined[i]]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words = self.words(text)
        if new := set(words).difference(self.known):
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, set(words)
            for word in new:
                self.known[word] = np.array(self.merge(word.encode("utf-8", "replace")), "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec(ranks: bytes) -> Codec:
    """The codec of a rank file's content, kept by the Python worker from task to task."""
    key = hashlib.sha256(ranks).digest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Codec(ranks)
    return _loaded[key]


def read_ranks(path: str | None = None) -> bytes:
    """A rank file: lines of a base64 token and its rank. Default: in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text, as (id, ids): little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Rows stay where they are; a task merges every
    distinct word once and looks up the others.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in rows:
            ids = pa.array((own.encode(text.as_py() or "") for text in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(batches, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """encoded with a further column `decoded`: the bytes that its column ids stands for."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in rows:
            text = pa.array((own.decode(ids.as_py() or b"") for ids in batch.column("ids")), pa.binary())
            yield batch.append_column("decoded", text)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(batches, f"{schema}, decoded binary")
