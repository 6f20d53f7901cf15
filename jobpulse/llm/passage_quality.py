"""Text quality by attention over passages.

Labels say whether a document is good, not which part of it makes it so. Every passage of a
document is therefore encoded on its own, gated attention learns from the document labels how
much each passage counts, and the weighted mean of the encodings is scored. One long run of
junk can decide the score of a text that is fine elsewhere.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.characters import code_points, slices

#: Characters of a passage.
PASSAGE = 1_000
AT_ONCE = 1_000_000

#: Character classes: each ASCII mark is its own; small and capital letters, other letters,
#: digits, white space, line feeds and whatever is left share one each.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SMALL, CAPITAL, DIGIT, SPACE, LINE, OTHER = range(len(MARKS), len(MARKS) + 6)
CLASSES = OTHER + 1
#: Besides the share of each class: distinct words, words that repeat the one before, mean
#: length of the words, and whether there is any text.
FEATURES = CLASSES + 4


@cache
def classes() -> np.ndarray:
    """The class of each code point."""

    def of(char: str) -> int:
        if char in MARKS:
            return MARKS.index(char)
        if char.isalpha() or unicodedata.category(char)[0] == "M":
            return CAPITAL if char.isupper() else SMALL
        return LINE if char == "\n" else SPACE if char.isspace() else DIGIT if char.isdigit() else OTHER

    return np.fromiter((of(chr(c)) for c in range(0x110000)), np.uint8, 0x110000)


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of every text, and the number of passages of each text.

    An empty text has one passage with all features 0.
    """
    sizes = np.array([max(1, -(-len(text) // PASSAGE)) for text in texts], np.int64)
    features = np.zeros((sizes.sum(), FEATURES), np.float32)
    first = np.cumsum(sizes) - sizes
    for start, end in slices(texts, AT_ONCE):
        lengths = np.array([len(text) for text in texts[start:end]], np.int64)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        passage = np.repeat(first[start:end] - first[start], lengths) + place // PASSAGE
        kind = classes()[code_points("".join(texts[start:end]))]
        n = sizes[start:end].sum()
        counts = np.bincount(passage * CLASSES + kind, minlength=n * CLASSES).reshape(n, CLASSES)
        at = slice(first[start], first[start] + n)
        # square roots set a little of something apart from nothing
        features[at, :CLASSES] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    for i, text in enumerate(texts):
        for k, begin in enumerate(range(0, len(text), PASSAGE)):
            words = text[begin : begin + PASSAGE].split()
            if words:
                repeats = sum(map(str.__eq__, words, words[1:]))
                length = min(20, sum(map(len, words)) / len(words)) / 20
                features[first[i] + k, CLASSES:] = len(set(words)) / len(words), repeats / len(words), length, 1
    return features, sizes


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights of the encoder, of the attention and its gate, and of the score."""

    encode: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray

    @classmethod
    def new(cls, hidden: int = 16, attention: int = 8, seed: int = 0) -> "Model":
        random = np.random.default_rng(seed)
        shapes = (FEATURES + 1, hidden), (hidden, attention), (hidden, attention), (attention,), (hidden + 1,)
        return cls(*(random.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes))

    def weights(self) -> list[np.ndarray]:
        return [self.encode, self.attend, self.gate, self.weigh, self.score]

    def forward(self, features: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """All steps from passages to the score of each document."""
        starts = np.cumsum(sizes) - sizes
        inputs = np.hstack([features, np.ones((len(features), 1))])
        encoded = np.tanh(inputs @ self.encode)
        heed, gate = np.tanh(encoded @ self.attend), sigmoid(encoded @ self.gate)
        raw = (heed * gate) @ self.weigh
        attention = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        document = np.add.reduceat(attention[:, None] * encoded, starts)
        return {
            "starts": starts, "inputs": inputs, "encoded": encoded, "heed": heed, "gate": gate,
            "attention": attention, "document": document, "score": sigmoid(document @ self.score[:-1] + self.score[-1]),
        }

    def gradients(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss changes with each weight."""
        f = self.forward(features, sizes)
        encoded, heed, gate, attention = f["encoded"], f["heed"], f["gate"], f["attention"]
        error = (f["score"] - labels) / len(labels)
        score = np.append(error @ f["document"], error.sum())
        to_document = np.repeat(error[:, None] * self.score[:-1], sizes, axis=0)
        gain = (to_document * encoded).sum(axis=1)
        mean_gain = np.repeat(np.add.reduceat(attention * gain, f["starts"]), sizes)
        to_raw = attention * (gain - mean_gain)
        to_heed = to_raw[:, None] * self.weigh * gate * (1 - heed**2)
        to_gate = to_raw[:, None] * self.weigh * heed * gate * (1 - gate)
        to_encoded = attention[:, None] * to_document + to_heed @ self.attend.T + to_gate @ self.gate.T
        encode = f["inputs"].T @ (to_encoded * (1 - encoded**2))
        return [encode, encoded.T @ to_heed, encoded.T @ to_gate, (heed * gate).T @ to_raw, score]

    def train(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Fit the weights by Adam on all documents at once."""
        weights = self.weights()
        mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            for w, gradient, m, v in zip(weights, self.gradients(features, sizes, labels), mean, spread):
                gradient = gradient + decay * w
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def training_passages(docs: DataFrame, labels: DataFrame, most: int, most_passages: int) -> DataFrame:
    """(quality, features) for about `most` labelled documents chosen by hash, or all if there are fewer.

    features holds the passages' features one after another, as 32-bit floats. Of a longer text, most_passages
    evenly spaced passages are kept.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labels.count()))) < most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("long"), "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for quality, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                features, _ = passages([text.as_py() or ""])
                if len(features) > most_passages:
                    features = features[np.linspace(0, len(features) - 1, most_passages).astype(int)]
                yield pa.RecordBatch.from_arrays([pa.array([quality]), pa.array([features.tobytes()])], ["quality", "features"])

    return texts.mapInArrow(encoded, "quality long, features binary")


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000, most_passages: int = 50) -> Model:
    """Learn from labels (doc_id, quality 0 or 1) of docs (doc_id, text).

    At most about `most` documents with most_passages passages each reach the driver, a few
    hundred MB at worst. Without labels every text scores 0.5.
    """
    rows = training_passages(docs, labels, most, most_passages).toPandas()
    model = Model.new()
    if rows.empty:
        model.score[:] = 0
        return model
    # the order in which rows arrive must not change the result
    rows["features"] = rows.features.map(bytes)
    rows = rows.sort_values(["quality", "features"])
    features = np.frombuffer(b"".join(rows.features), np.float32).reshape(-1, FEATURES)
    sizes = np.array([len(row) // (4 * FEATURES) for row in rows.features])
    model.train(features, sizes, rows.quality.to_numpy(float))
    return model


def quality(text: Column, model: Model) -> Column:
    """The score of each whole text from 0 to 1, higher for better ones. A null text is an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = ["" if text is None else text for text in texts]
            scores = [model.forward(*passages(texts[a:b]))["score"] for a, b in slices(texts, AT_ONCE)]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return scored(text)
