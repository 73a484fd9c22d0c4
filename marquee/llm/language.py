"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model over characters. The
n-grams of all languages share one sorted array of 64-bit hashes per order,
next to one column of log-probabilities per language, so a text is scored for
all languages in one pass of binary searches. The language with the lowest
cross-entropy per character wins; a text that even the best model finds far
stranger than that language's own texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import sample_per_class

UNDETERMINED = "und"
_SPACE = 32
_PIECE = 1 << 19
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() or 0x300 <= c < 0x370 for c in range(0x32000)), bool, 0x32000)


_letters: list[np.ndarray] = []


def letters_of(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, each run of non-letters turned into one space.

    The result starts with a space. It is empty when the text is null or has no letter.
    """
    if not text:
        return np.empty(0, np.uint32)
    if not _letters:
        _letters.append(_letter_table())
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters[0][np.minimum(codes, 0x31FFF)]
    if not letter.any():
        return np.empty(0, np.uint32)
    codes = np.concatenate(([np.uint32(_SPACE)], np.where(letter, codes, np.uint32(_SPACE))))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    return codes[keep]


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position; earlier ones count as spaces."""
    padded = np.concatenate((np.full(order - 1, _SPACE, np.uint32), codes)).astype(np.uint64)
    out = np.zeros(len(codes), np.uint64)
    for k in range(order):
        out = (out + padded[k : k + len(codes)] + np.uint64(1)) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageModels:
    """Character models of several languages, and when to reject a text."""

    languages: list[str]
    order: int
    grams: list[np.ndarray] = field(default_factory=list)
    logp: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    floor: float = 0.0
    mean: np.ndarray | None = None
    between: np.ndarray | None = None
    within: np.ndarray | None = None

    def char_logp(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each character under each language."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.arange(len(codes))
        for order in range(self.order, 0, -1):
            hashed = _hashes(codes, order)[open_]
            at = _find(self.grams[order - 1], hashed)
            hit = at >= 0
            out[open_[hit]] += self.logp[order - 1][at[hit]]
            open_ = open_[~hit]
            if not len(open_):
                return out
            if order > 1:
                before = _hashes(np.concatenate(([np.uint32(_SPACE)], codes[:-1])), order - 1)[open_]
                at = _find(self.contexts[order - 1], before)
                out[open_[at >= 0]] += self.backoff[order - 1][at[at >= 0]]
        out[open_] += self.floor
        return out

    def entropy(self, codes: np.ndarray) -> np.ndarray:
        """Cross-entropy per character, in nats, under each language; long texts go piece by piece."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(codes), _PIECE):
            total += self.char_logp(codes[start : start + _PIECE]).sum(axis=0, dtype=np.float64)
        return -total / max(1, len(codes))


def _find(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Position of each hash in the sorted table, or -1."""
    if not len(table):
        return np.full(len(hashed), -1)
    at = np.minimum(np.searchsorted(table, hashed), len(table) - 1)
    return np.where(table[at] == hashed, at, -1)


def _kneser_ney(texts: list[np.ndarray], order: int, discount: float) -> list[dict[str, np.ndarray]]:
    """Per order: the n-grams, their discounted shares, contexts, and the weight each context leaves to lower orders."""
    windows = [np.lib.stride_tricks.sliding_window_view(np.concatenate((np.full(order - 1, _SPACE, np.uint32), t)), order)
               for t in texts if len(t)]
    grams, counts = np.unique(np.concatenate(windows), axis=0, return_counts=True)
    levels = []
    for k in range(order, 0, -1):
        ends = np.cumsum(np.r_[True, (grams[1:, :-1] != grams[:-1, :-1]).any(axis=1)]) - 1 if k > 1 else np.zeros(len(grams), int)
        total = np.bincount(ends, counts)
        kinds = np.bincount(ends)
        levels.append({
            "grams": grams,
            "share": np.maximum(counts - discount, 0) / total[ends],
            "contexts": grams[np.searchsorted(ends, np.arange(len(total))), :-1],
            "left": discount * kinds / total,
        })
        if k > 1:
            grams, counts = np.unique(grams[:, 1:], axis=0, return_counts=True)
    return levels[::-1]


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        out = (out + rows[:, k].astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def fit(samples: dict[str, list[str]], order: int = 4, discount: float = 0.75) -> LanguageModels:
    """Fit one model per language; every fifth text is kept back to calibrate rejection.

    Languages without any letter in their texts are left out. Raises
    ``ValueError`` when no language is left.
    """
    coded = {k: [c for c in map(letters_of, v) if len(c)] for k, v in sorted(samples.items())}
    coded = {k: v for k, v in coded.items() if v}
    if not coded:
        raise ValueError("no labelled text to learn a language from")
    held = {k: (v[::5] if len(v) >= 10 else v) for k, v in coded.items()}
    learned = {k: ([t for i, t in enumerate(v) if i % 5] if len(v) >= 10 else v) for k, v in coded.items()}
    levels = [_kneser_ney(v, order, discount) for v in learned.values()]
    models = LanguageModels(list(coded), order)
    alphabet = len(np.unique(np.concatenate([x[0]["grams"] for x in levels]))) + 1
    models.floor = float(-np.log(alphabet * 50))
    lower: np.ndarray | None = None
    for k in range(order):
        rows = np.unique(np.concatenate([x[k]["grams"] for x in levels]), axis=0)
        hashed = _row_hashes(rows)
        rank = np.argsort(hashed)
        rows, hashed = rows[rank], hashed[rank]
        before = np.unique(np.concatenate([x[k]["contexts"] for x in levels]), axis=0)
        before_hashed = _row_hashes(before)
        before_rank = np.argsort(before_hashed)
        before_hashed = before_hashed[before_rank]
        base = np.full((len(rows), len(levels)), 1 / alphabet) if lower is None else lower[_find(models.grams[-1], _row_hashes(rows[:, 1:]))]
        left = np.ones((len(before_hashed), len(levels)))
        share = np.zeros((len(rows), len(levels)))
        for i, x in enumerate(levels):
            left[_find(before_hashed, _row_hashes(x[k]["contexts"])), i] = x[k]["left"]
            share[_find(hashed, _row_hashes(x[k]["grams"])), i] = x[k]["share"]
        weight = left[_find(before_hashed, _row_hashes(rows[:, :-1]))]
        lower = share + weight * base
        models.grams.append(hashed)
        models.logp.append(np.log(lower).astype(np.float32))
        models.contexts.append(before_hashed)
        models.backoff.append(np.log(left).astype(np.float32))
    _calibrate(models, held)
    return models


def _calibrate(models: LanguageModels, held: dict[str, list[np.ndarray]]) -> None:
    """Learn how the cross-entropy of a language's own texts spreads, between texts and within one."""
    spread = []
    for i, texts in enumerate(held.values()):
        size = np.array([len(t) for t in texts], float)
        total, squares = np.zeros(len(texts)), np.zeros(len(texts))
        for at, text in enumerate(texts):
            for start in range(0, len(text), _PIECE):
                logp = models.char_logp(text[start : start + _PIECE])[:, i].astype(np.float64)
                total[at], squares[at] = total[at] + logp.sum(), squares[at] + (logp**2).sum()
        level = -total / size
        mean = np.average(level, weights=np.minimum(size, 1000))
        spread.append((mean, np.average((level - mean) ** 2, weights=np.minimum(size, 1000)), np.average(squares / size - level**2)))
    models.mean, models.between, models.within = np.array(spread).T


def judge(models: LanguageModels, text: str | None, tolerance: float = 8.0) -> tuple[str, float, bool]:
    """Best language, confidence from 0 to 1, and whether the text is rejected.

    A null text, or one without a letter, is ``und`` with confidence 0 and
    rejected. Without any language to compare with, other texts are ``und``
    with confidence 0 too, but not rejected. Ties go to the language first in code point order.
    ``tolerance`` is how many standard deviations above the usual
    cross-entropy of its language a text of that length may lie.
    """
    codes = letters_of(text)
    if not len(codes):
        return UNDETERMINED, 0.0, True
    if not models.languages:
        return UNDETERMINED, 0.0, False
    entropy = models.entropy(codes)
    best = int(entropy.argmin())
    score = 1 / np.exp(-(entropy - entropy[best]) * min(len(codes), 100)).sum()
    limit = models.mean[best] + tolerance * np.sqrt(models.between[best] + 2 * models.within[best] / len(codes))
    return models.languages[best], float(score), bool(entropy[best] > limit)


def learn_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    docs_per_language: int = 400) -> LanguageModels:
    """Fit models on about ``docs_per_language`` labelled rows of each language.

    Rows with a null text or language are left out. If no text with a letter
    is labelled, the models know no language.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    samples: dict[str, list[str]] = {}
    for row in sorted(sample_per_class(rows, "l", "k", docs_per_language).collect()):
        samples.setdefault(row["l"], []).append(row["t"])
    lettered = any(len(letters_of(t)) for texts in samples.values() for t in texts)
    return fit(samples) if lettered else LanguageModels([], 0)


def language_of(text: Column, models: LanguageModels) -> Column:
    """Struct ``lang``, ``score``, ``rejected`` for a text column; see :func:`judge`."""
    shared = F.pandas_udf("lang string, score double, rejected boolean")

    @shared
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(models, t) for t in texts], columns=["lang", "score", "rejected"])

    return identify(text)
