"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
#: Texts are hashed in pieces of about so many bytes, which keeps the arrays per byte small.
_PIECE_BYTES = 1 << 20
#: Longer words get a digest: a polynomial modulo a power of two can't tell some long words with a repeating pattern apart.
_LONG_BYTES = 100

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of a number and of its inverse modulo 2 ** 64, as many as were needed so far."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < count:
            steps = np.full(2 * count, _ODD, np.uint64), np.full(2 * count, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self._up, self._down = (np.multiply.accumulate(s) for s in steps)
        return self._up[:count], self._down[:count]


_powers = _Powers()


def _window_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of ``values[start:end]`` for each pair of bounds, whatever the place."""
    up, down = _powers(len(values) + 1)
    upto = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=upto[1:])
    return mixed((upto[ends] - upto[starts]) * down[starts])


def _word_codes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    codes = _window_sums(raw.astype(np.uint64) + np.uint64(1), starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_BYTES):
        codes[i] = int.from_bytes(blake2b(raw[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return codes


@dataclass
class Tokens:
    """The words of a list of texts, in order.

    ``codes`` has a hash per word, ``row`` the index of its text and ``piece``
    a number that two neighbours share when no break lies between them.
    ``raw[starts[i]:ends[i]]`` are the bytes of word ``i``; the byte after it is
    never part of a word.
    """

    codes: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray

    def word(self, at: int) -> bytes:
        return self.raw[self.starts[at] : self.ends[at]].tobytes()


def _pieces(encoded: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(encoded):
        size += len(text) + 1
        if size >= _PIECE_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(encoded):
        yield first, len(encoded)


def tokens(texts: Sequence[str | None], separators: bytes = ASCII_SPACE, breaks: bytes = b"", lower: bool = False) -> Tokens:
    """Split texts into words at the ``separators``, which must be ASCII and hold the line feed.

    ``breaks`` are separators that end a piece, as the end of a text always
    does. ``lower`` folds A-Z only. Null texts have no words.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    inside, breaking = np.ones(256, bool), np.zeros(256, bool)
    inside[list(separators)] = False
    breaking[list(breaks)] = True
    found: list[tuple[np.ndarray, ...]] = []
    offset = pieces = 0
    for first, last in _pieces(encoded):
        joined = b"\n".join(encoded[first:last]) + b"\n"
        raw = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        within = np.concatenate([[False], inside[raw]])
        edges = np.flatnonzero(within[1:] != within[:-1])
        starts, ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in encoded[first:last]])
        row = np.searchsorted(text_ends, starts, side="right")
        broken = np.cumsum(breaking[raw])[starts] + row + pieces if len(starts) else starts
        pieces = int(broken[-1]) + 1 if len(broken) else pieces
        found.append((_word_codes(raw, starts, ends), row + first, broken, starts + offset, ends + offset, raw))
        offset += len(raw)
    if not found:
        none = np.empty(0, np.int64)
        return Tokens(none.astype(np.uint64), none, none, none, none, np.empty(0, np.uint8))
    return Tokens(*(np.concatenate(column) for column in zip(*found)))


def runs(codes: np.ndarray, within: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` words whose ``within`` (text or piece) is the same all along."""
    if len(codes) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.flatnonzero(within[: len(codes) - length + 1] == within[length - 1 :])
    return starts, _window_sums(codes, starts, starts + length)


def marked(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` from one of the ``starts``, which are distinct."""
    steps = np.zeros(size + length + 1, np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps)[:size] > 0


def grouping_order(codes: np.ndarray) -> np.ndarray:
    """An order that puts equal codes next to each other, those in their old order.

    The codes should be evenly spread over 64 bits. Their leading bits are
    sorted with the places below them, which is several times as fast as
    sorting places by codes. Only if two different codes begin alike, which is
    rare, the slower way is taken.
    """
    bits = np.uint64(len(codes).bit_length())
    ordered = np.sort((codes >> bits << bits) | np.arange(len(codes), dtype=np.uint64))
    order, leading = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), ordered >> bits
    whole = codes[order]
    alike = (leading[1:] == leading[:-1]) & (whole[1:] != whole[:-1])
    return np.argsort(codes, kind="stable") if alike.any() else order
