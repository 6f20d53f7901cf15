"""Fill-in-the-middle rearrangement of training texts.

A text is cut in three and its middle moved to the end, so that a model trained on it learns
to fill gaps. Lines end at bytes, but lengths are told in characters. A sparse index of the
characters that take more than one byte converts between the two; everything between them
is arithmetic, so text in plain ASCII needs no index at all.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Markers:
    """What opens each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class Text:
    """A text in UTF-8 with cuts by line, character and byte."""

    def __init__(self, data: bytes):
        self.data = data
        self.array = np.frombuffer(data, np.uint8)

    @cached_property
    def wide(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each character of several bytes starts, and the bytes beyond one per
        character up to and including it."""
        at = np.flatnonzero(self.array >= 0xC0)
        first = self.array[at]
        return at, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))

    def characters(self, end: int) -> int:
        """How many characters the first `end` bytes hold."""
        at, extra = self.wide
        before = np.searchsorted(at, end)
        return end - int(extra[before - 1]) if before else end

    def bytes(self, end: int) -> int:
        """How many bytes the first `end` characters take."""
        at, extra = self.wide
        # the place of each wide character, counted in characters
        before = np.searchsorted(at - np.concatenate([[0], extra[:-1]]), end) if len(at) else 0
        return end + int(extra[before - 1]) if before else end

    @cached_property
    def line_ends(self) -> np.ndarray:
        """The byte after each line; the last line may lack its line feed."""
        ends = np.flatnonzero(self.array == 10) + 1
        return ends if not self.data or self.data.endswith(b"\n") else np.append(ends, len(self.data))

    def size(self, unit: str) -> int:
        return len(self.line_ends) if unit == "line" else self.characters(len(self.data))

    def place(self, units: int, unit: str) -> int:
        """The byte at which the first `units` lines or characters end."""
        if unit == "character":
            return self.bytes(units)
        return int(self.line_ends[units - 1]) if units else 0


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    markers: Markers = Markers(),
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for docs (doc_id, text).

    The text is cut after whole lines or characters, n of them, at two random places.
    `percent` of the texts are rearranged, and of these `suffix_first` percent start with the
    suffix (form spm), the others with the prefix (form psm). Empty texts and texts that
    contain a marker stay as they are (form plain), with null lengths. A null text is an
    empty one. Rows with the same doc_id are cut by the same draws; other columns are ignored.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"no such unit: {unit}")
    opening = [marker.encode() for marker in markers.all()]
    p, s, m = opening

    def one(doc_id, data: bytes) -> tuple:
        text = Text(data)
        n = text.size(unit)
        a, b, plain, order = draws(seed, doc_id)
        if not data or any(marker in data for marker in opening) or plain % 100 >= percent:
            return n, "plain", None, None, data
        first, second = (text.place(units, unit) for units in sorted((a % (n + 1), b % (n + 1))))
        prefix, middle, suffix = data[:first], data[first:second], data[second:]
        chars = text.characters(first)
        lengths = chars, text.characters(second) - chars
        if order % 100 < suffix_first:
            return n, "spm", *lengths, b"".join((s, suffix, p, prefix, m, middle))
        return n, "psm", *lengths, b"".join((p, prefix, s, suffix, m, middle))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            # some rows at a time: the texts of a batch may be long
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                texts = (value.as_py() or b"" for value in some.column(1).cast(pa.binary()))
                rows = [one(doc_id.as_py(), data) for doc_id, data in zip(some.column(0), texts)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([some.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that was rearranged into output.

    Exact because a text that contains a marker is never rearranged, so that each marker
    occurs once.
    """
    def between(start: str, end: str | None = None) -> Column:
        after = F.split_part(output, F.lit(start), F.lit(2))
        return after if end is None else F.split_part(after, F.lit(end), F.lit(1))

    p, s, m = markers.all()
    return (
        F.when(form == "psm", F.concat(between(p, s), between(m), between(s, m)))
        .when(form == "spm", F.concat(between(p, m), between(m), between(s, p)))
        .otherwise(output)
    )
