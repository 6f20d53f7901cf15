"""Language identification that labels spans of mixed-language texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.characters import code_points, letters, marks, slices

#: First and last code point of the scripts that narrow the candidates of a word.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F), (0x8A0, 0x8FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FFFF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
FEATURES = 1 << 16
AT_ONCE = 2_000_000  # characters


def script_numbers() -> np.ndarray:
    """The number of each code point's script: from 1 in the order of SCRIPTS, 0 for others."""
    numbers = np.zeros(0x110000, np.uint8)
    for i, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            numbers[first : last + 1] = i
    return numbers


@dataclass
class Words:
    """The words of several texts: runs of letters of one script, with their marks."""

    text: np.ndarray  # the text each word is in
    first: np.ndarray  # where it starts in that text
    length: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray  # features of all words, one after another
    starts: np.ndarray  # each word's first trigram


def words_of(texts: list[str], numbers: np.ndarray) -> Words:
    """Words with their trigrams of letters, the word's edges included, hashed to FEATURES."""
    sizes = np.array([len(t) + 2 for t in texts])
    codes = np.concatenate([np.zeros(2, np.uint32), code_points("\0\0".join(texts)), np.zeros(2, np.uint32)])
    is_mark = marks()[codes]
    # a mark counts as a letter if it follows one
    is_letter = letters()[np.where(is_mark, codes[np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(codes))))], codes)]
    script = numbers[codes]
    turns = is_letter[1:] & is_letter[:-1] & (script[1:] != script[:-1]) & (script[1:] > 0) & (script[:-1] > 0)
    small = np.where(is_letter, codes, 0)
    lower = (small >= 65) & (small <= 90) | (small >= 0xC0) & (small <= 0xDE) | (small >= 0x410) & (small <= 0x42F)
    small = small + np.uint32(32) * lower
    within = np.flatnonzero(is_letter[2:] | is_letter[1:-1]) + 2
    a, b, c = (small[within - k] for k in (2, 1, 0))
    mixed = (np.where(b > 0, a, 0) * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    begins = np.flatnonzero(is_letter[1:] & ~is_letter[:-1] | turns) + 1
    ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] | turns) + 1
    edges = np.concatenate([[2], 2 + np.cumsum(sizes)])
    text = np.searchsorted(edges, begins, side="right") - 1
    return Words(
        text, begins - edges[text], ends - begins, script[begins], mixed >> np.uint32(16), np.searchsorted(within, begins)
    )


class Model:
    """Trigram and script frequencies of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, switch: float):
        """counts: by language, of FEATURES trigrams and then of each script's words."""
        self.languages, self.switch, self.numbers = languages, switch, script_numbers()
        grams, scripts = counts[:, :FEATURES] + 0.5, counts[:, FEATURES:]
        self.log = np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32)
        share = scripts / np.maximum(1, scripts.sum(axis=1, keepdims=True))
        candidates = share.T >= 0.01
        candidates[~candidates.any(axis=1)] = True
        self.barred = np.where(candidates, 0, -1e4).astype(np.float32)

    def label(self, words: Words, texts: int) -> np.ndarray:
        """The language of every word: per text, the labels with the highest sum of the
        words' scores less `switch` for each change of language. All texts advance
        together, a word at a time, the longest first."""
        n = len(self.languages)
        score = np.add.reduceat(self.log[words.trigrams], words.starts, axis=0) + self.barred[words.script]
        count = np.bincount(words.text, minlength=texts)
        first = np.concatenate([[0], np.cumsum(count)[:-1]])
        order = np.argsort(-count, kind="stable")
        first, count = first[order], count[order]
        active = np.searchsorted(-count, -np.arange(count[0]), side="left")
        came_from = np.empty(score.shape, np.uint8 if n < 256 else np.uint32)
        total, own = np.zeros((texts, n), np.float32), np.arange(n)
        for t, k in enumerate(active):
            at, now = first[:k] + t, total[:k]
            best = now.argmax(axis=1)
            now -= now[np.arange(k), best][:, None]  # the best so far is 0
            stays = now >= -self.switch
            came_from[at] = np.where(stays, own, best[:, None])
            total[:k] = np.maximum(now, -self.switch) + score[at]
        label = np.empty(len(score), np.int64)
        state = total.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            k = active[t]
            at = first[:k] + t
            label[at] = state[:k]
            state[:k] = came_from[at, state[:k]]
        return label

    def predict(self, texts: list[str]) -> list[dict]:
        """For each text its main language, that language's share of the letters, and the spans."""
        out: list[dict] = []
        for start, end in slices(texts, AT_ONCE):
            words = words_of(texts[start:end], self.numbers)
            some = [{"lang": "und", "share": 0.0, "spans": []} for _ in range(end - start)]
            if len(words.text):
                label = self.label(words, end - start)
                total = np.zeros((end - start, len(self.languages)))
                np.add.at(total, (words.text, label), words.length)
                opens = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(label, prepend=-1))
                closes = np.append(opens[1:], len(label)) - 1
                last = words.first[closes] + words.length[closes]
                for i, a, b, l in zip(words.text[opens], words.first[opens], last, label[opens], strict=True):
                    some[i]["spans"].append({"first": int(a), "last": int(b), "lang": self.languages[l]})
                for i in np.flatnonzero(total.sum(axis=1)):
                    main = total[i].argmax()
                    some[i] |= {"lang": self.languages[main], "share": total[i, main] / total[i].sum()}
            out += some
        return out


def fit(docs: DataFrame, switch: float = 8.0) -> Model:
    """Learn the languages of the column lang from the texts of docs, all of them.

    Tasks count trigrams and scripts; what reaches the driver is at most FEATURES and
    len(SCRIPTS) + 1 counts for each language. Rows without text or lang are ignored.
    """
    docs = docs.select("text", "lang").dropna()
    languages = sorted(row[0] for row in docs.select("lang").distinct().collect())
    place, width = {lang: i for i, lang in enumerate(languages)}, FEATURES + len(SCRIPTS) + 1

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, numbers = np.zeros(len(languages) * width, np.int64), script_numbers()
        for batch in rows:
            texts = batch.column("text").to_pylist()
            lang = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for start, end in slices(texts, AT_ONCE):
                words = words_of(texts[start:end], numbers)
                at = lang[start:end][words.text] * width
                sizes = np.diff(words.starts, append=len(words.trigrams))
                counts += np.bincount(np.repeat(at, sizes) + words.trigrams, minlength=len(counts))
                counts += np.bincount(at + FEATURES + words.script, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    total = docs.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * width)
    counts[total.place.to_numpy(np.int64)] = total.n
    return Model(languages, counts.reshape(len(languages), width), switch)


def identify(text: Column, model: Model) -> Column:
    """A struct of lang, share and spans for each text.

    lang is the language with most letters and share its part of them; spans lists
    (first, last, lang) by character, last exclusive. A text that is null or has no
    letter gets `und`, 0 and no spans, as does every text if no language was learned.
    """

    @F.pandas_udf("lang string, share double, spans array<struct<first:int,last:int,lang:string>>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame([{"lang": "und", "share": 0.0, "spans": []}] * len(texts))
        return pd.DataFrame(model.predict([t or "" for t in texts]), columns=["lang", "share", "spans"])

    return predicted(text)
