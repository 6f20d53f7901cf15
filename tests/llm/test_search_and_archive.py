"""Vector search against all scores; archives against the pages they were made from."""

import hashlib
import random

import pytest

from jobpulse.llm import topk_search, warc


def test_search_equals_all_scores(spark):
    draw = random.Random(5)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(20)]  # ties
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")]), (550, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = topk_search.scaled(table)
    whole = {r.vec_id: r.vector for r in vectors.collect() if r.vec_id is not None}
    assert set(whole) == {i for i, _ in rows}
    got = topk_search.search(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_among_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, topk_search.search(two, two).collect())) == [(0, 1, 1, 3), (1, 1, 0, 3)]
    assert topk_search.search(two.limit(0), two.limit(0)).count() == 0


def pages(spark):
    """Made-up pages: copies, small ones, an empty and a null one, a long one and odd addresses."""
    html = ["<p>same</p>" * 20] * 3 + ["tiny", "tiny", "", None, "é\r\n\r\n" * 100_000]
    html += [f"<html>{i} {'text ' * i}</html>" for i in range(60)]
    rows = [(i, None if i == 1 else f"http://site.example/{i}\r\nx", h, "d") for i, h in enumerate(html)]
    return html, spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_archives_give_the_pages_back(spark, scratch):
    html, table = pages(spark)
    folder = f"{scratch}/archives"
    got = {r.page_id: r for r in warc.read(warc.write(table, folder, archive_bytes=5000), folder).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = html.index(text) if len(data) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert bytes(got[i].payload) == (data if first == i else b"")


def test_damaged_records_are_refused():
    digest = hashlib.sha256(b"x").hexdigest()
    whole = warc.record(1, "u", "x", None, digest, "2024-01-01T00:00:00Z")
    assert warc.parse(whole)["payload"] == b"x"
    for damaged in (whole[:-1], whole.replace(b"\r\n\r\nx", b"\r\n\r\ny"), whole.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(warc.DamagedArchive):
            warc.parse(damaged)


def test_archives_of_no_pages(spark, scratch):
    _, table = pages(spark)
    assert warc.read(warc.write(table.limit(0), scratch), scratch).count() == 0


def test_a_page_without_an_id_is_kept(spark, scratch):
    rows = [(None, None, "long enough " * 20), (4, None, "long enough " * 20), (None, "u", "tiny")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read(warc.write(table, scratch), scratch).collect()
    assert sorted((str(r.page_id), r.payload_bytes) for r in got) == [("4", 240), ("None", 4), ("None", 240)]
