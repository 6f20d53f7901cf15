"""The stages of the corpus pipeline on rows that share a doc_id or have none."""

from collections import Counter

import corpus_pipeline
from jobpulse.llm.shared import stored


def test_rows_that_share_an_id_are_decided_one_by_one(spark, scratch):
    texts = [" ".join(f"{name}{w}" for w in range(40)) for name in ("red", "blue", "green", "grey")]
    same = [(1, texts[0], "s")] * 3 + [(None, texts[1], "s")] * 2
    rows = [*same, (1, texts[2], "s"), (None, texts[3], "s"), (7, texts[3] + " end", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, scratch), name.replace(" ", "-"))
        kept.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    once = Counter({(1, texts[0]): 1, (None, texts[1]): 1, (1, texts[2]): 1, (None, texts[3]): 1})
    assert kept[0] == Counter(row[:2] for row in rows)
    assert kept[1] == once + Counter([(7, texts[3] + " end")])
    assert kept[2] == once and kept[3] == once


def test_columns_that_clash_and_odd_texts_pass_all_stages(spark, scratch):
    texts = [None, "", "word " * 50_000, "one text", "one text", "another text"]
    rows = [(i, text, "s", "copy", "key", "row") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string, ROW_KEY string, row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, scratch), name.replace(" ", "-"))
    assert docs.columns == ["doc_id", "text", "source", "copy", "ROW_KEY", "row"]
    assert {r.doc_id for r in docs.collect()} >= {2, 4, 5} and {r.ROW_KEY for r in docs.collect()} == {"key"}
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.columns == ["doc_id", "ids", "n_tokens"] and {r.doc_id for r in encoded.collect()} >= {2, 4, 5}


def test_no_documents_pass_all_stages(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
