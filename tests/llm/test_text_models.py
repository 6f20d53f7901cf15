"""Pseudonyms keep formats and links; language and toxicity models find what they were taught."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from jobpulse.llm import language_id, passage_quality, pseudonyms, toxicity


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    # made-up personal values
    texts = [
        "card 4111 1111 1111 1111, 4111111111111111; wrong 4111111111111112",
        "from 10.2.3.4 on 1980-02-29 and 3.4.1999, call +1 (017) 555-7713, ssn 123-45-6789, not 300.1.1.1",
        "10.2.3.4", "4111111111111111", "a.b@mail.example", None, "", "nothing " * 30_000,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, replaced int")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert [got[i].replaced for i in range(len(texts))] == [2, 5, 1, 1, 1, 0, 0, 0]
    assert [got[i].text for i in (5, 6, 7)] == texts[5:]
    for i in (0, 1):
        assert re.sub(r"\d+", "9", got[i].text) == re.sub(r"\d+", "9", texts[i])
    assert "4111111111111112" in got[0].text and "300.1.1.1" in got[1].text
    assert got[2].text in got[1].text and got[3].text in got[0].text
    assert not any(v in got[1].text for v in ("10.2.3.4", "1980-02-29", "3.4.1999", "555-7713", "123-45-6789"))


def test_pseudonyms_are_one_to_one(spark):
    digits = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("v"))
    assert digits.select(pseudonyms.permuted_digits(F.col("v"), "k", "test")).distinct().count() == 10_000
    days = spark.sql("SELECT explode(sequence(date'1990-01-01', date'1999-12-31')) AS v").select(F.col("v").cast("string"))
    assert days.select(pseudonyms.date(F.col("v"), "k").alias("n")).dropna().distinct().count() == days.count()


def sentences(syllables, count, seed):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(40)) for _ in range(count)]


def test_languages_and_their_spans(spark):
    north, south = ["ska", "gen", "ørd", "het"], ["ola", "cio", "amo", "que"]
    east = ["ова", "при", "ный"]
    rows = [(text, lang) for lang, s in (("n", north), ("s", south), ("e", east)) for text in sentences(s, 30, 1)]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "n"), ("x", None)], "text string, lang string"))
    new = [sentences(s, 1, 2)[0] for s in (north, south, east)]
    texts = [*new, f"{new[0]}. {new[2]} {new[1]}", None, "", "12 !?", "amo " * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [r.p for r in docs.select("id", language_id.identify(F.col("text"), model).alias("p")).orderBy("id").collect()]
    assert [p.lang for p in got[:3]] == ["n", "s", "e"] and [p.lang for p in got[4:]] == ["und"] * 3 + ["s"]
    assert [s.lang for s in got[3].spans] == ["n", "e", "s"]
    first, second, third = got[3].spans
    assert (first.first, first.last) == (0, len(new[0])) and texts[3][second.first : second.last] == new[2]
    assert third.last == len(texts[3])


def test_toxic_words_are_found_behind_disguises(spark):
    # an invented insult stands for real ones
    plain = sentences(["the", "ran", "mol", "tis"], 400, 3)
    rows = [(i, text + (" you grobnak" if i % 8 == 0 else ""), int(i % 8 == 0)) for i, text in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.scorer(docs, docs.select("doc_id", "toxic"))
    assert set(model[1]) == {"grobnak", "you"}
    bad = ["a GROBNAK", "you gr0bn4k", "g r o b n a k you", "you grooobnak!!", "gr0bn4k", "g r o b n a k", "grooobnak!!"]
    bad += ["groobnak", "ggrobnakk", "r a n g r o b n a k", "g r o b n a k t h e m o l"]
    good = [None, "", "the ran mol", "12345 !!! a@b.example", "mol " * 50_000]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(bad + good)], "id int, text string")
    scores = [r.s for r in texts.select("id", toxicity.toxicity(F.col("text"), *model).alias("s")).orderBy("id").collect()]
    assert all(s >= 0.3 for s in scores[: len(bad)]) and all(0 <= s < 0.3 for s in scores[len(bad) :])


def test_rare_toxic_words_are_learned_beside_many_common_ones(spark):
    # an invented insult stands for real ones
    common = ["".join(w) for w in itertools.product("bdfgklmnprstvz", "aeiou", "bdfgklmnprstvz", "aeiou", "klmn")][:20_100]
    common += [w + "s" for w in common][: 20_100 - len(common)]
    draw = random.Random(5)
    rows = [(i, " ".join(draw.sample(common, len(common)) + ["grobnak"] * (i < 5)), int(i < 6)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(toxicity.scorer(docs, docs.select("doc_id", "toxic"))[1]) == {"grobnak"}


def test_models_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    one = spark.createDataFrame([("text",)], "text string")
    model = language_id.fit(none)
    assert one.select(language_id.identify(F.col("text"), model)["lang"]).first()[0] == "und"
    assert one.select(toxicity.toxicity(F.col("text"), *toxicity.scorer(none, none))).first()[0] == 0


def test_quality_of_held_out_texts(spark):
    """Good texts and four kinds of junk, all made up; junk may fill only the end of a long text."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(500)]

    def prose(n):
        return " ".join(" ".join(draw.choices(words, k=8)).capitalize() + "." for _ in range(n))

    junk = [
        lambda: " | ".join(draw.choices(words, k=150)),
        lambda: " ".join(w.upper() + "!!" for w in draw.choices(words, k=150)),
        lambda: " ".join(w + "$$$" for w in draw.choices(words, k=150)),
        lambda: (draw.choice(words) + " ") * 200,
    ]
    rows = [(i, prose(draw.randint(3, 80)), 1) for i in range(160)]
    rows += [(160 + i, prose(draw.choice([0, 40])) + " " + junk[i % 4](), 0) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    test = docs.filter("doc_id % 5 = 0")
    model = passage_quality.fit(docs.drop("quality"), docs.join(test, "doc_id", "left_anti").select("doc_id", "quality"))
    found = test.select("quality", passage_quality.quality(F.col("text"), model).alias("score")).collect()
    assert sum((row.score >= 0.5) == row.quality for row in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("é" * 20_000,), ("\n",)], "text string")
    scores = [row[0] for row in odd.select(passage_quality.quality(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = passage_quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [row[0] for row in docs.select(passage_quality.quality(F.col("text"), model)).collect()] == [0.5]
    assert docs.limit(0).select(passage_quality.quality(F.col("text"), model)).count() == 0


def test_quality_gradients_are_those_of_the_loss():
    random_numbers = np.random.default_rng(0)
    features = random_numbers.random((7, passage_quality.FEATURES)).astype(np.float64)
    sizes, labels = np.array([3, 1, 3]), np.array([0.0, 1.0, 1.0])
    model = passage_quality.Model.new(hidden=5, attention=3)

    def loss():
        score = model.forward(features, sizes)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for weights, gradient in zip(model.weights(), model.gradients(features, sizes, labels)):
        place = tuple(random_numbers.integers(0, n) for n in weights.shape)
        before, step = weights[place], 1e-5
        weights[place] = before + step
        more = loss()
        weights[place] = before - step
        less = loss()
        weights[place] = before
        assert abs((more - less) / (2 * step) - gradient[place]) < 1e-6


def test_pseudonyms_of_dates_are_one_to_one_as_written(spark):
    """Written month first, or day first where only that is a date."""
    days = spark.sql("SELECT explode(sequence(date'1990-01-01', date'1993-12-31')) AS d")
    written = days.select(F.date_format("d", "MM/dd/yyyy").alias("v")).union(
        days.filter("day(d) > 12").select(F.date_format("d", "dd/MM/yyyy"))
    )
    new = written.select(pseudonyms.date(F.col("v"), "k").alias("n")).dropna()
    assert new.distinct().count() == written.count()


def test_a_phone_number_has_one_pseudonym_however_written(spark):
    # made-up numbers
    rows = spark.createDataFrame([("+49 171 1234567",), ("+491711234567",), ("+49-171-123 4567",)], "v string")
    found = {re.sub(r"\D", "", row[0]) for row in rows.select(pseudonyms.phone(F.col("v"), "k")).collect()}
    assert len(found) == 1 and found != {"491711234567"}


def test_words_end_where_the_script_changes_and_keep_their_marks():
    def words(text):
        found = language_id.words_of([text], language_id.script_numbers())
        return [text[a : a + n] for a, n in zip(found.first, found.length)]

    assert words("使用Python处理 data") == ["使用", "Python", "处理", "data"]
    assert words("हिन्दी ที่นี่, été ́") == ["हिन्दी", "ที่นี่", "été"]
