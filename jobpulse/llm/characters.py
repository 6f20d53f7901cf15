"""Texts as numpy arrays of code points, for operators that score characters."""

import unicodedata
from functools import cache

import numpy as np


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def marks() -> np.ndarray:
    """Whether each code point is a mark that belongs to the letter before it, such as a vowel sign."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)), bool, 0x110000)


def slices(texts: list[str], most: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about `most` characters together, or one text."""
    ranges, start, size = [], 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            ranges.append((start, i))
            start, size = i, 0
        size += len(text)
    return [*ranges, (start, len(texts))] if texts else []
