"""Scoring documents with a backed-off n-gram model of the whole corpus.

The count tables of words, pairs and longer n-grams are partitioned by hash.
The n-grams of each batch of documents are matched with them there, and the
counts come back to be summed per document. An n-gram can only occur elsewhere
if both n-grams inside it do, so longer ones are looked up only then.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import hash_exchange as exchange
from marquee.llm.mixture import word_count
from marquee.llm.tokens import Tokens, grouping_order, mixed, runs, tokens

_BACKOFF = 0.4
_KEYS_PER_PART = 1 << 20
_KEY_BYTES = 6
#: A batch holds several n-grams per word in memory.
_BATCH_BYTES = 4 << 20


def _squeezed(counts: np.ndarray) -> bytes:
    """Counts, most of which are 0, in few bytes."""
    return zstandard.compress(exchange.packed(counts), 1)


def _counts(squeezed: bytes) -> np.ndarray:
    return exchange.unpacked(zstandard.decompress(squeezed))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first one does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run that each place lies in and the length of each run, given where runs start."""
    return np.cumsum(first) - 1, np.diff(np.append(np.flatnonzero(first), len(first)))


class Grams:
    """The n-grams of some texts that are looked up together."""

    def __init__(self, words: Tokens, orders: tuple[int, ...], known: dict[int, np.ndarray]):
        found = []
        for n in orders:
            starts, codes = runs(words.codes, words.row, n)
            if n > 2:
                inside = (known[n - 1][starts] > 0) & (known[n - 1][starts + 1] > 0)
                starts, codes = starts[inside], codes[inside]
            found.append((starts, mixed(codes + np.uint64(n)), np.full(len(starts), n)))
        self.words, self.orders = words, orders
        self.starts, codes, self.lengths = (np.concatenate(x) for x in zip(*found))
        # equal n-grams stay in the order of their texts, so one sort shows those of the batch and those of each text
        order = grouping_order(codes)
        codes, row = codes[order], words.row[self.starts[order]]
        other = _changes(codes)
        self.keys = codes[other]
        self.which, self._own = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
        self.which[order], self.times = _runs(other)
        place, own = _runs(other | _changes(row))
        self._own[order] = own[place]

    def elsewhere(self, others: np.ndarray) -> dict[int, np.ndarray]:
        """By order and start, how often the n-gram occurs in other texts, given its counts in other batches."""
        counts = (others + self.times)[self.which] - self._own
        found = {n: np.zeros(len(self.words.codes), np.int64) for n in self.orders}
        for n, by_start in found.items():
            by_start[self.starts[self.lengths == n]] = counts[self.lengths == n]
        return found


def counts_elsewhere(words: Tokens, rounds: list[tuple[int, ...]], answers: np.ndarray) -> dict[int, np.ndarray]:
    """:meth:`Grams.elsewhere` of all orders that were asked about in these ``rounds``, whose answers follow each other."""
    known: dict[int, np.ndarray] = {}
    for orders in rounds:
        grams = Grams(words, orders, known)
        known |= grams.elsewhere(answers[: len(grams.keys)])
        answers = answers[len(grams.keys) :]
    return known


def word_scores(words: Tokens, order: int, known: dict[int, np.ndarray], total: int) -> tuple[np.ndarray, np.ndarray]:
    """Log score of every word, and whether its longest n-gram was not found in other texts."""
    place = np.arange(len(words.codes)) - np.searchsorted(words.row, words.row)
    lengths = np.bincount(words.row)[words.row] if len(words.row) else words.row
    score = _BACKOFF ** (place == 0) * np.maximum(known[1], 0.5) / np.maximum(1, total - lengths)
    backed_off = place == 0
    for n in range(2, order + 1):
        at = np.flatnonzero(place >= n - 1)
        whole, before = known[n][at - n + 1], known[n - 1][at - n + 1]
        score[at] = np.where(whole > 0, whole / np.maximum(1, np.maximum(before, whole)), _BACKOFF * score[at])
        backed_off[at] = whole == 0
    return np.log(score), backed_off


def corpus_scores(docs: DataFrame, *, text: str = "text", order: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_backed_off`` and ``score``.

    The score is the mean log of the words' scores. A word scores the share of
    the n-gram of ``order`` words that it ends among all with the same words
    before it. If no other document has the n-gram, the next shorter one
    counts, times 0.4 for each step, and at last the word's share of all words.
    ``n_backed_off`` counts the words that needed such a step, and the first
    word, which has none before it and takes one step too. A document's own
    words are taken out of the counts; a word that no other document has
    counts as half a word. Null texts and texts without words have no score.
    Rows that repeat a ``doc_id`` stay. Other columns are ignored; an empty
    table gives an empty result.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    docs = docs.select(exchange.whole_id("doc_id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    parts = 2 * total // _KEYS_PER_PART + 1
    placed = exchange.dealt(docs, exchange.text_bytes(docs), _BATCH_BYTES)
    rounds = [(1, 2), *((n,) for n in range(3, order + 1))]

    def ask_first(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(tokens(group["text"], lower=True), rounds[0], {})
        return exchange.asked(key[0], grams.keys, parts, _KEY_BYTES, grams.times)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        if group["part"].iloc[0] < 0:
            return group.rename(columns={"keys": "bits"})[["batch", "part", "bits"]]
        keys = [exchange.unpacked(k, _KEY_BYTES) for k in group["keys"]]
        own = np.concatenate([exchange.unpacked(n) for n in group["notes"]]).astype(np.int64)
        codes = mixed(np.concatenate(keys))
        order, which = grouping_order(codes), np.empty(len(codes), np.int64)
        which[order], _ = _runs(_changes(codes[order]))
        others = np.bincount(which, own).astype(np.int64)[which] - own
        return pd.DataFrame({"batch": group["batch"], "part": group["part"],
                             "bits": [_squeezed(c) for c in np.split(others, np.cumsum([len(k) for k in keys])[:-1])]})

    def all_answers(answers: pd.DataFrame) -> np.ndarray:
        """The counts of all rounds so far. A batch keeps earlier ones in a partition of its own, with a number below 0."""
        found = [_counts(counts) for counts in answers.sort_values("part")["bits"]]
        return np.concatenate([np.empty(0, np.uint64), *found]).astype(np.int64)

    def ask_more(done: int):
        def ask(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            words, counts = tokens(group["text"], lower=True), all_answers(answers)
            grams = Grams(words, rounds[done], counts_elsewhere(words, rounds[:done], counts))
            own = pd.DataFrame([(-1 - key[0], key[0], _squeezed(counts), b"")], columns=["part", "batch", "keys", "notes"])
            return pd.concat([own, exchange.asked(key[0], grams.keys, parts, _KEY_BYTES, grams.times)])

        return ask

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        words = tokens(group["text"], lower=True)
        scores, backed_off = word_scores(words, order, counts_elsewhere(words, rounds, all_answers(answers)), total)
        lengths = np.bincount(words.row, minlength=len(group))
        means = np.bincount(words.row, scores, len(group)) / np.maximum(1, lengths)
        return pd.DataFrame({"doc_id": group["doc_id"], "n_words": lengths, "n_backed_off": np.bincount(words.row, backed_off, len(group)).astype(np.int64),
                             "score": pd.Series(means, group.index).where(lengths > 0)})

    answers = placed.groupBy("batch").applyInPandas(ask_first, exchange.ASKED).groupBy("part").applyInPandas(count, exchange.ANSWERED)
    for done in range(1, len(rounds)):
        asked = placed.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(ask_more(done), exchange.ASKED)
        answers = asked.groupBy("part").applyInPandas(count, exchange.ANSWERED)
    scored = placed.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(score, "doc_id long, n_words long, n_backed_off long, score double")
    return scored.select(exchange.id_or_null("doc_id"), "n_words", "n_backed_off", "score")
