"""Token ids and counts equal those of the public libraries."""

import os
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

from jobpulse.llm import byte_bpe, token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public tokenizer files")

TEXTS = [
    None, "", " ", "a", "it's  two  spaces\n\n\tand tabs ", "naïve café – 東京 🎉🎉", "x" * 3000, "<|endoftext|> inside",
    "1234567 !!?? don't", "  odd\u0000spaces", "word " * 20_000, "it's  two  spaces\n\n\tand tabs ",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    ranks = byte_bpe.read_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.Codec(ranks).ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        want = own.encode_ordinary(text)
        assert bytes(row.ids) == struct.pack(f"<{len(want)}I", *want)
        assert bytes(row.decoded) == text.encode()


def test_counts_equal_the_library_and_fill_the_cache_once(spark, docs, scratch):
    spec, cache = token_counts.read_tokenizer(), f"{scratch}/cache"
    library = Tokenizer.from_str(spec)
    for _ in range(2):
        for row in token_counts.count_tokens(docs, spec, cache, limit=5).collect():
            text = TEXTS[row.doc_id] or ""
            assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
            assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 5)
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_no_rows(docs, scratch):
    none = docs.filter("doc_id < 0")
    assert byte_bpe.encode(none, byte_bpe.read_ranks()).count() == 0
    assert token_counts.count_tokens(none, token_counts.read_tokenizer(), f"{scratch}/none").count() == 0


def test_repeated_rows_and_rows_without_an_id_are_encoded_once(spark, scratch):
    rows = [(1, "same text")] * 50 + [(None, "same text"), (None, "other"), (None, "other"), (1, "third")]
    docs, cache = spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/repeated"
    assert token_counts.count_tokens(docs, token_counts.read_tokenizer(), cache).count() == len(rows)
    assert spark.read.parquet(cache).count() == 3
