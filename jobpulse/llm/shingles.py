"""Sets of word shingles as sorted 64-bit hashes, computed with numpy inside tasks."""

import numpy as np

_draw = np.random.default_rng(20240607)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_VALUE = _draw.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_VALUE[_SPACE] = 0
_POWER = np.multiply.accumulate(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that spreads every bit over all."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word `[^\\x20\\x09-\\x0D]+` of text, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.arange(len(data))
    inside = at - np.maximum.accumulate(np.where(begins, at, 0))
    weight = _POWER[inside % len(_POWER)]
    if (long := inside >= len(_POWER)).any():
        weight[long] *= _POWER[-1] ** (inside[long] // len(_POWER)).astype(np.uint64)
    return mix(np.add.reduceat(_VALUE[data] * weight, starts))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of `words` words, sorted; of a shorter text, all its words as one."""
    hashes = word_hashes(text or "")
    size = min(words, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
    return np.unique(joined)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least `percent` per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
