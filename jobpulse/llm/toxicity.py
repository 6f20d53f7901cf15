"""Toxicity scores that see through disguised spelling."""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.characters import code_points, slices
from jobpulse.llm.shared import stored
from jobpulse.llm.shingles import shingle_set

#: What a character may stand for in disguised spelling, besides itself.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¥": "y",
}
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .\-_*]{1,2}){2,}[^\W_](?![^\W_])")
REPEATED = re.compile(r"(.)\1")
WORDS = re.compile(r"[^\W\d_]+")
EDGES = ".,;:?'\"`()[]{}<>*#%&_-~=/\\^…“”‘’«»¡¿"

#: Symbols of the character model: none, a to z, any other letter.
SYMBOLS = 28
#: Log-costs of the channel: another letter is meant, a mark or repetition is left out,
#: a character that resembles a letter is left out; and what each letter earns, or
#: leaving everything out would win.
CHANGED, DROPPED, LOST, EARNED = -1.0, -0.5, -4.0, 4.0

#: In spaced letters a word may end where one does in at least 1% of all cases, and has
#: at most so many letters.
ENDS, LONGEST = np.log(0.01), 50


def symbols() -> np.ndarray:
    """The symbol of each code point."""
    out = np.zeros(0x110000, np.uint8)
    out[0xC0:0x2000] = out[0x3040:0xD7B0] = SYMBOLS - 1
    out[65:91] = out[97:123] = np.arange(1, 27)
    return out


def character_model(docs: DataFrame, at_once: int = 2_000_000) -> np.ndarray:
    """log P(symbol | the two before), from every text of docs."""

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, numbers = np.zeros(SYMBOLS**3, np.int64), symbols()
        for batch in rows:
            texts = [text for text in batch.column(0).to_pylist() if text]
            for start, end in slices(texts, at_once):
                s = numbers[code_points("\n".join(["", *texts[start:end], ""]))].astype(np.int32)
                before = np.where(s[1:-1] > 0, s[:-2], 0)
                counts += np.bincount((before * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    total = docs.select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(SYMBOLS**3, 0.1)
    counts[total.place.to_numpy(np.int64)] += total.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Decoder:
    """Restores the plain spelling of disguised words under a character model."""

    def __init__(self, log: np.ndarray):
        self.log = log.tolist()
        self.known: dict[str, str] = {}

    def restore(self, written: str) -> str:
        """The likeliest plain word behind a disguised one.

        Every character is kept, read as a letter it resembles, or dropped if it
        repeats the one before or is no letter. Viterbi: of all readings that end in
        the same two symbols, the likeliest is carried on.
        """
        paths = {(0, 0): (0.0, None)}
        previous = ""
        for char in written.lower():
            step: dict = {}
            letter = "a" <= char <= "z"
            readings = [(char, 0.0)] if letter else [(c, CHANGED) for c in LEET.get(char, "")]
            if not readings and char.isalpha():
                readings = [(char, 0.0)]
            dropped = DROPPED if char == previous or not readings else None if char.isalpha() else LOST
            for (a, b), (score, path) in paths.items():
                if dropped is not None and ((a, b) not in step or step[a, b][0] < score + dropped):
                    step[a, b] = (score + dropped, path)
                for c, cost in readings:
                    s = ord(c) - 96 if "a" <= c <= "z" else SYMBOLS - 1
                    new = score + cost + self.log[a][b][s] + EARNED
                    if (b, s) not in step or step[b, s][0] < new:
                        step[b, s] = (new, (path, c))
            paths, previous = step, char
        _, path = max(((score + self.log[a][b][0], path) for (a, b), (score, path) in paths.items()), key=lambda x: x[0])
        out = []
        while path:
            path, c = path
            out.append(c)
        return "".join(reversed(out))

    def split(self, letters: str) -> set[str]:
        """The words that letters without gaps may hold, and all of them as one."""
        s = [0, *(ord(c) - 96 if "a" <= c <= "z" else SYMBOLS - 1 for c in letters)]
        ends = [0]
        for i in range(1, len(letters)):
            alone = ends[-1] == i - 1 and self.log[0][s[i]][0] > ENDS
            if alone or self.log[s[i - 1]][s[i]][0] > ENDS:
                ends.append(i)
        ends.append(len(letters))
        found = {letters}
        for i, start in enumerate(ends):
            found.update(letters[start:end] for end in ends[i + 1 : i + 1 + LONGEST] if end - start <= LONGEST)
        return found

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, disguised ones restored."""
        found = set()
        for token in set(text.lower().split()):
            word = token.strip(EDGES)
            if word.isalpha() and not REPEATED.search(word):
                found.add(word)
            elif word:
                found.update(WORDS.findall(word))
                if not word.isdigit():
                    if word not in self.known:
                        if len(self.known) > 100_000:
                            self.known.clear()
                        self.known[word] = self.restore(word)
                    found.add(self.known[word])
        for match in SPACED.finditer(text):
            found.update(self.split(self.restore(match[0])))
        return found


def labelled_sample(labels: DataFrame, most: int) -> DataFrame:
    """About `most` rows of labels (doc_id, toxic) chosen by hash, or all if there are fewer."""
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labels.count()))) < most)


def lower_bound(hits: Column, misses: Column, z: float = 1.96) -> Column:
    """What the share of hits is at least, by Wilson's 95% interval."""
    return (hits + z * z / 2 - z * (hits * misses / (hits + misses) + z * z / 4) ** 0.5) / (hits + misses + z * z)


def words_by_passage(texts: DataFrame, log: np.ndarray) -> DataFrame:
    """(toxic, passage, words) for texts (toxic, text), with most near copies as one.

    Texts of one label that agree in the smallest hash of their three-word passages
    give one row. Near copies mostly do, other texts hardly ever.
    """

    def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(log)
        for batch in rows:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            passages = [int(items[0].view(np.int64)) if len(items) else None for items in (shingle_set(text, 3) for text in texts)]
            words = pa.array([sorted(decoder.words(text)) for text in texts], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(passages, pa.int64()), words], ["toxic", "passage", "words"])

    each = texts.select(F.col("toxic").cast("long"), "text").mapInArrow(found, "toxic long, passage long, words array<string>")
    return each.groupBy("toxic", "passage").agg(F.min("words").alias("words"))


def fit(docs: DataFrame, labels: DataFrame, log: np.ndarray, most: int = 100_000) -> tuple[dict, float]:
    """Words that mark toxic texts with their precision, and the rate of toxic texts without any.

    docs (doc_id, text) are joined to about `most` labels. Every word is learned whose
    texts are mostly toxic ones with 95% confidence. Near copies count as one text, so
    words that merely stand beside a toxic one in copies of a text are not learned.
    """
    chosen = docs.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, most)), "doc_id")
    texts = stored(words_by_passage(chosen, log), "labelled-words")
    each = texts.select("toxic", "passage", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("clean"))
    marking = counts.filter(lower_bound(F.col("n"), F.col("clean")) > 0.5).collect()
    learned = {row.word: row.n / (row.n + row.clean + 1) for row in marking}
    telling = docs.sparkSession.createDataFrame([(word,) for word in learned], "word string")
    explained = each.filter("toxic = 1").join(F.broadcast(telling), "word").select("passage").distinct().count()
    return learned, (texts.filter("toxic = 1").count() - explained) / (texts.count() + 1)


def toxicity(text: Column, log: np.ndarray, learned: dict[str, float], rest: float) -> Column:
    """The score of each text, from 0 to 1: the highest precision among its learned
    words once disguised spelling is undone, or `rest` without any, as for a null text."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder, known = Decoder(log), set(learned)
        for some in texts:
            found = (decoder.words(text or "") & known for text in some)
            yield pd.Series([max((learned[word] for word in words), default=rest) for words in found], dtype="float64")

    return scored(text)


def scorer(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, float], float]:
    """What toxicity() needs: the character model of docs and the words learned from labels."""
    log = character_model(docs)
    return log, *fit(docs, labels, log)
