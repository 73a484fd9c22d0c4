"""Removing passages that a document with a smaller id has too.

Only word runs at the places of a difference cover are compared at first:
whatever the places of two equal passages of ``SPAN`` words in their
documents, one pair of runs inside them is at such places in both. Where other
documents have a run, all windows of ``SPAN`` words around it are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import hash_exchange as exchange
from marquee.llm.tokens import Tokens, marked, runs, tokens

SPAN = 13
#: Any number is the difference of two of these places modulo the period.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = SPAN - PERIOD + 1

_KEYS_PER_PART = 1 << 20
_ANCHOR_BYTES = 6
_NO_ID = (1 << 63) - 1


def anchors(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the runs of ``ANCHOR`` words at cover places of their texts."""
    starts, codes = runs(words.codes, words.row, ANCHOR)
    first = np.searchsorted(words.row, words.row[starts])
    at_cover = np.isin((starts - first) % PERIOD, COVER)
    return starts[at_cover], codes[at_cover]


def _windows_around(words: Tokens, hits: np.ndarray) -> np.ndarray:
    """For each window of ``SPAN`` words, by start, whether one of the anchors at ``hits`` lies in it."""
    starts, _ = runs(words.codes, words.row, SPAN)
    # an anchor at h lies in the windows that start from h - PERIOD + 1 to h
    near = marked(hits, PERIOD, len(words.codes) + PERIOD)
    return starts[near[starts + PERIOD - 1]]


def _window_codes(words: Tokens, at: np.ndarray) -> np.ndarray:
    starts, codes = runs(words.codes, words.row, SPAN)
    return codes[np.searchsorted(starts, at)]


def _kept_texts(words: Tokens, removed: np.ndarray, count: int) -> list[str]:
    """The words that stay in each of ``count`` texts, joined by one space."""
    raw, keep = words.raw.copy(), np.flatnonzero(~removed)
    raw[words.ends[keep]] = 32
    steps = np.zeros(len(raw) + 1, np.int8)
    steps[words.starts[keep]] += 1
    steps[words.ends[keep] + 1] -= 1
    staying = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    left = raw[staying].tobytes()
    lengths = np.bincount(words.row[keep], words.ends[keep] - words.starts[keep] + 1, count).astype(np.int64)
    stops = np.cumsum(lengths)
    return [left[b - n : b - 1].decode("utf-8", "replace") if n else "" for n, b in zip(lengths, stops)]


def without_repeats(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text that is left.

    Words are runs of characters other than ASCII white space. A word goes if
    it lies in a window of ``SPAN`` words that a document with a smaller
    ``doc_id`` has too; windows are judged on the texts as given. The words
    left are joined by one space. Null texts and texts without words give an
    empty text. Rows that share a ``doc_id`` count as one document and stay;
    a null ``doc_id`` counts as greater than all others. Other columns are
    ignored; an empty table gives an empty result. Windows are compared by
    64-bit hashes.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), F.col(text).alias("text"))
    total = exchange.text_bytes(docs)
    # a word and its space take about six bytes
    parts = total // 6 * len(COVER) // PERIOD // _KEYS_PER_PART + 1
    placed = exchange.dealt(docs, total)

    def words_of(group: pd.DataFrame) -> tuple[pd.DataFrame, Tokens]:
        group = group.sort_values("doc_id", kind="stable")
        return group, tokens(group["text"])

    def ask_anchors(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, codes = anchors(words_of(group)[1])
        return exchange.asked(key[0], np.unique(codes), parts, _ANCHOR_BYTES)

    def find_shared(group: pd.DataFrame) -> pd.DataFrame:
        keys = [exchange.unpacked(k, _ANCHOR_BYTES) for k in group["keys"]]
        _, which, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        return exchange.answered(group, np.split(times[which] > 1, np.cumsum([len(k) for k in keys])[:-1]))

    def ask_windows(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return exchange.asked(0, np.empty(0, np.uint64), parts)
        group, words = words_of(group)
        starts, codes = anchors(words)
        known, which, times = np.unique(codes, return_inverse=True, return_counts=True)
        shared = exchange.bits_of(answers, known, parts) | (times > 1)
        at = _windows_around(words, starts[shared[which]])
        asked_at = np.zeros(len(words.codes), bool)
        asked_at[at] = True
        keys, first = np.unique(_window_codes(words, at), return_index=True)
        ids = group["doc_id"].to_numpy(np.int64)[words.row[at[first]]]
        # the batch's own list of windows comes back to it from a partition of its own
        own = pd.DataFrame([(-1 - key[0], key[0], np.packbits(asked_at).tobytes(), b"")], columns=["part", "batch", "keys", "notes"])
        return pd.concat([own, exchange.asked(key[0], keys, parts, notes=ids.astype(np.uint64) ^ np.uint64(1 << 63))])

    def find_earlier(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return group.rename(columns={"keys": "bits"})[["batch", "part", "bits"]]
        keys, ids = ([exchange.unpacked(x) for x in group[c]] for c in ("keys", "notes"))
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        least, own = np.full(len(found), np.iinfo(np.uint64).max, np.uint64), np.concatenate(ids)
        np.minimum.at(least, which, own)
        return exchange.answered(group, np.split(least[which] < own, np.cumsum([len(k) for k in keys])[:-1]))

    def remove(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "no_id", "n_words", "n_removed", "kept"]
        if not len(group):
            return pd.DataFrame(columns=columns)
        group, words = words_of(group)
        own = answers["part"] < 0
        at = np.flatnonzero(np.unpackbits(np.frombuffer(answers[own]["bits"].iloc[0], np.uint8), count=len(words.codes)))
        keys, first, which = np.unique(_window_codes(words, at), return_index=True, return_inverse=True)
        ids = group["doc_id"].to_numpy(np.int64)
        earlier = exchange.bits_of(answers[~own], keys, parts)[which] | (ids[words.row[at[first]]][which] < ids[words.row[at]])
        removed = marked(at[earlier], SPAN, len(words.codes))
        return pd.DataFrame({
            "doc_id": ids, "no_id": group["no_id"].to_numpy(), "n_words": np.bincount(words.row, minlength=len(ids)),
            "n_removed": np.bincount(words.row[removed], minlength=len(ids)), "kept": _kept_texts(words, removed, len(ids)),
        }, columns=columns)

    shared = placed.groupBy("batch").applyInPandas(ask_anchors, exchange.ASKED).groupBy("part").applyInPandas(find_shared, exchange.ANSWERED)
    asked = placed.groupBy("batch").cogroup(shared.groupBy("batch")).applyInPandas(ask_windows, exchange.ASKED)
    earlier = asked.groupBy("part").applyInPandas(find_earlier, exchange.ANSWERED)
    done = placed.groupBy("batch").cogroup(earlier.groupBy("batch")).applyInPandas(remove, "doc_id long, no_id boolean, n_words long, n_removed long, kept string")
    return done.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_words", "n_removed", "kept")
