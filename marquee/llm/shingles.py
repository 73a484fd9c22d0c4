"""Sets of word n-grams of a text, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_known = [_powers(_ODD, 1 << 14), _powers(_INVERSE, 1 << 14)]


def word_codes(text: str | None) -> np.ndarray:
    """A hash for each word: a run of characters other than ASCII white space, A-Z lower-cased."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(raw) > len(_known[0]):
        _known[:] = _powers(_ODD, 2 * len(raw)), _powers(_INVERSE, 2 * len(raw))
    upto = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _known[0][: len(raw)], out=upto[1:])
    return _mixed((upto[ends] - upto[starts]) * _known[1][starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; fewer words make one run, no words none."""
    words = word_codes(text)
    if not len(words):
        return words
    length = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs += words[k : k + len(runs)] * _known[0][k + 1]
    runs = _mixed(runs)
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def set_code(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set; equal sets have equal numbers."""
    return int(_mixed(np.add.reduce(_mixed(shingles + np.uint64(7)), dtype=np.uint64, keepdims=True)).view(np.int64)[0])
