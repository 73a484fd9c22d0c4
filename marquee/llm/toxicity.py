"""Toxicity by compression distance.

Two zstandard dictionaries are built, one from windows typical of toxic texts
and one from windows typical of ordinary texts. A window of a new text that
the toxic dictionary shortens much more than the ordinary one speaks for
toxicity. The length difference that counts, and what a hit is worth, are
calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import sample_per_class

_WINDOW = re.compile(r"[^\W\d_]{1,24}")
#: zstandard finds no match in the last bytes of its input or dictionary, so both end in bytes that match nothing else.
_AFTER_WINDOW = b"\n" * 16
_AFTER_DICTIONARY = bytes(range(128, 152))
#: A search that tells apart dictionary words with the same beginning, where faster ones only know the last of them.
_SEARCH = {"strategy": zstandard.STRATEGY_BTLAZY2, "window_log": 17, "chain_log": 17, "hash_log": 16, "search_log": 6, "min_match": 4, "target_length": 64}
_REMEMBERED = 100_000
#: Weight of the bytes that the toxic dictionary leaves unexplained.
_LEFTOVER = 2
#: Candidate pairs: a window above the first gives one point, above the second two.
_THRESHOLDS = ((0.3, 0.5), (0.3, 0.6), (0.4, 0.5), (0.4, 0.6), (0.5, 0.6))
_MOST_POINTS = 6


def windows(text: str | None) -> set[str]:
    """The distinct windows of a text: its words (at most 24 letters at a time) with a space on either side."""
    return {f" {w} " for w in _WINDOW.findall(text.lower())} if text else set()


@dataclass
class ToxicityModel:
    """The two dictionaries, the gains that earn a window one or two points, and the score by a text's points."""

    toxic: bytes
    ordinary: bytes
    thresholds: tuple[float, float] = _THRESHOLDS[0]
    scores: tuple[float, ...] = (0.0,)

    def gains(self) -> "Gains":
        return Gains(self)

    def score(self, gains: list[float]) -> float:
        return self.scores[min(len(self.scores) - 1, points(gains, self.thresholds))]


def points(gains: list[float], thresholds: tuple[float, float]) -> int:
    return sum((g >= thresholds[0]) + (g >= thresholds[1]) for g in gains)


class Gains:
    """How much shorter a window gets with the toxic dictionary than with the ordinary one, per byte.

    Bytes that the toxic dictionary leaves unexplained count against the
    window, so that sharing a stem with a toxic word is not enough.
    Results are remembered per window.
    """

    def __init__(self, model: ToxicityModel):
        self._toxic, self._ordinary = (_compressor(x) for x in (model.toxic, model.ordinary))
        self._known: dict[str, float] = {}
        known = windows(model.toxic.decode("utf-8", "ignore"))
        self._explained = min((len(self._toxic(w.encode() + _AFTER_WINDOW)) for w in known), default=0)

    def __call__(self, window: str) -> float:
        gain = self._known.get(window)
        if gain is None:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            raw = window.encode("utf-8", "replace")
            padded = raw + _AFTER_WINDOW
            toxic = len(self._toxic(padded))
            gain = (len(self._ordinary(padded)) - toxic - _LEFTOVER * (toxic - self._explained)) / len(raw)
            self._known[window] = gain
        return gain


def _compressor(content: bytes):
    data = zstandard.ZstdCompressionDict(content + _AFTER_DICTIONARY, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=zstandard.ZstdCompressionParameters(**_SEARCH))
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False).compress


def _dictionary(ranked: list[str], size: int) -> bytes:
    """The first windows that fit, the very first at the end, where it is cheapest to refer to.

    zstandard indexes every third byte of a dictionary, so each window starts at one.
    """
    parts, length = [], 0
    for window in ranked:
        raw = window.encode("utf-8", "replace")
        raw += b" " * (-len(raw) % 3)
        length += len(raw)
        if length > size:
            break
        parts.append(raw)
    return b"".join(reversed(parts))


def _dictionaries(toxic: list[tuple[str, ...]], ordinary: list[tuple[str, ...]], least_share: float, size: int) -> ToxicityModel:
    """A dictionary of windows typical of toxic texts, and one of ordinary windows.

    A typical window is in ``least_share`` of the toxic texts and, by share,
    ten times as often as in ordinary ones. It stays out of the ordinary
    dictionary even if some ordinary texts have it; what it is worth is left to
    calibration. Other windows of ordinary texts that would still be hits come
    first in the ordinary dictionary.
    """
    own, other = (Counter(w for ws in texts for w in ws) for texts in (toxic, ordinary))
    needed = max(3, least_share * len(toxic))
    typical = [w for w, n in own.items() if n >= needed and n / len(toxic) >= 10 * other[w] / max(1, len(ordinary))]
    common = sorted(other.keys() - set(typical), key=lambda w: (-other[w], w))
    model = ToxicityModel(_dictionary(sorted(typical, key=lambda w: (-own[w], w)), size), _dictionary(common, size))
    if model.toxic:
        gain = model.gains()
        mistaken = [w for w in common if gain(w) >= _THRESHOLDS[0][0]]
        model.ordinary = _dictionary(mistaken + common, size)
    return model


def fit(toxic: list[str], ordinary: list[str], *, least_share: float = 0.008, size: int = 1 << 15) -> ToxicityModel:
    """Build both dictionaries from all texts; calibrate each half of the texts with dictionaries of the other half.

    Repeated texts count once. With no toxic text nothing is ever a hit, and
    every score is 0.
    """
    # texts share most of their windows, so each is kept once
    known: dict[str, str] = {}
    found = [[tuple(known.setdefault(w, w) for w in windows(t)) for t in sorted(set(texts))] for texts in (toxic, ordinary)]
    del known
    model = _dictionaries(*found, least_share, size)
    if not model.toxic:
        return model
    tables = {pair: [[0] * (_MOST_POINTS + 1) for _ in found] for pair in _THRESHOLDS}
    for half in (0, 1):
        gain = _dictionaries(*[texts[half::2] for texts in found], least_share, size).gains()
        for kind, texts in enumerate(found):
            for ws in texts[1 - half :: 2]:
                gains = [gain(w) for w in ws]
                for pair, table in tables.items():
                    table[kind][min(_MOST_POINTS, points(gains, pair))] += 1
    best = -1.0
    for pair, (hit, other) in tables.items():
        scores = [(hit[n] + 0.5 * (n > 0)) / (hit[n] + other[n] + 1) for n in range(_MOST_POINTS + 1)]
        scores = tuple(max(scores[: n + 1]) for n in range(_MOST_POINTS + 1))
        right, wrong = (sum(n for n, s in zip(table, scores) if s >= 0.5) for table in (hit, other))
        quality = 2 * right / max(1, right + wrong + sum(hit))
        if quality >= best:
            best, model.thresholds, model.scores = quality, pair, scores
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, text: str = "text", label: str = "toxic", key: str = "doc_id",
                   docs_per_class: int = 3000) -> ToxicityModel:
    """Fit on about ``docs_per_class`` documents labelled 1 and as many labelled 0.

    They are picked among the labels, so only their texts are moved. Null
    labels and texts are left out.
    """
    rows = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("l"))
    picked = F.broadcast(sample_per_class(rows, "l", "k", docs_per_class))
    found = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null").join(picked, "k").collect()
    return fit([r["t"] for r in found if r["l"] == 1], [r["t"] for r in found if r["l"] == 0])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for a text column, over the whole text; null and empty texts score as texts without a hit."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gain = model.gains()
        for texts in batches:
            yield pd.Series([model.score([gain(w) for w in windows(t)]) for t in texts], dtype="float64")

    return score(text)
