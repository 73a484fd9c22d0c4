"""Mining phrases whose words occur together more often than apart.

The word n-grams of all documents are counted in Misra-Gries summaries, one
per hash partition. A summary has more counters than its n-grams' mass divided
by the least count asked for, so every phrase frequent enough keeps a counter.
A second pass counts the n-grams that are left exactly.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import hash_exchange as exchange
from marquee.llm.storage import stored
from marquee.llm.tokens import Tokens, mixed, runs, tokens

BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"

_KEYS_PER_PART = 1 << 20
#: A batch holds several n-grams per word in memory.
_BATCH_BYTES = 4 << 20
_KEY_BYTES = 6


class Summary:
    """A Misra-Gries summary of n-gram counts with room for ``capacity`` counters.

    A counter is at most ``lost`` too low, and ``lost`` is below the mass
    counted divided by the capacity. Summaries of parts of the data can be
    added in any order.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._added: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._added.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting > 4 * self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add up what was added and give up the smallest counters until all fit."""
        keys = np.concatenate([self.keys, *(k for k, _ in self._added)])
        counts = np.concatenate([self.counts, *(c for _, c in self._added)])
        self._added, self._waiting = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            left = self.counts > cut
            self.keys, self.counts, self.lost = self.keys[left], self.counts[left] - cut, self.lost + cut

    def possibly(self, least: int) -> np.ndarray:
        """Sorted n-grams that may have been counted ``least`` times; with ``lost`` below ``least`` all that were."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def _language_code(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), "big"))


def _grams(group: pd.DataFrame, longest: int) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts, and their distinct n-grams by language: sorted keys, counts, a start and the length of each."""
    words = tokens(group["text"], BREAKS + b" \t", BREAKS, lower=True)
    codes = {lang: _language_code(lang) for lang in group["lang"].unique()}
    language = np.array([codes[x] for x in group["lang"]], np.uint64)[words.row]
    found = []
    for n in range(1, longest + 1):
        starts, keys = runs(words.codes, words.piece, n)
        keys, first, counts = np.unique(mixed(keys ^ (language[starts] + np.uint64(n))), return_index=True, return_counts=True)
        found.append((keys, counts, starts[first], np.full(len(keys), n, np.int8)))
    keys, counts, starts, lengths = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    return words, keys[order], counts[order], starts[order], lengths[order]


def phrase_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases of up to ``longest`` words with ``least`` occurrences.

    The row with 0 words has the number of all word occurrences of a language.
    Phrases lie within pieces of text between line ends and ``.,;:!?``; A-Z are
    lower-cased. A null language counts as ``und``, a null text as empty.
    """
    docs = docs.select("doc_id", F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    total = exchange.text_bytes(docs)
    # a word and its space take about six bytes
    parts = longest * total // 6 // _KEYS_PER_PART + 1
    placed = exchange.dealt(docs, total, _BATCH_BYTES).drop("doc_id")

    def ask(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, keys, counts, _, _ = _grams(group, longest)
        return exchange.asked(key[0], keys, parts, _KEY_BYTES, counts)

    def find_frequent(group: pd.DataFrame) -> pd.DataFrame:
        keys = [exchange.unpacked(k, _KEY_BYTES) for k in group["keys"]]
        counts = [exchange.unpacked(n).astype(np.int64) for n in group["notes"]]
        summary = Summary(int(sum(c.sum() for c in counts)) // least + 1)
        for k, c in zip(keys, counts):
            summary.add(k, c)
        frequent = summary.possibly(least)
        return exchange.answered(group, [np.isin(k, frequent, assume_unique=False) for k in keys])

    def count(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["lang", "phrase", "words", "count"]
        if not len(group):
            return pd.DataFrame(columns=columns)
        words, keys, counts, starts, lengths = _grams(group, longest)
        kept = np.flatnonzero(exchange.bits_of(answers, keys, parts))
        starts, lengths, raw = starts[kept], lengths[kept], words.raw.tobytes()
        languages = group["lang"].to_numpy()
        phrases = [b" ".join(raw[a:b].split()).decode("utf-8", "replace") for a, b in zip(words.starts[starts], words.ends[starts + lengths - 1])]
        rows = pd.DataFrame({"lang": languages[words.row[starts]], "phrase": phrases, "words": lengths, "count": counts[kept]})
        sizes = pd.DataFrame({"lang": languages, "phrase": "", "words": 0, "count": np.bincount(words.row, minlength=len(group))})
        return pd.concat([rows, sizes.groupby(["lang", "phrase", "words"], as_index=False).sum()])[columns]

    frequent = placed.groupBy("batch").applyInPandas(ask, exchange.ASKED).groupBy("part").applyInPandas(find_frequent, exchange.ANSWERED)
    counted = placed.groupBy("batch").cogroup(frequent.groupBy("batch")).applyInPandas(count, "lang string, phrase string, words int, count long")
    exact = counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return exact.where((F.col("count") >= least) | (F.col("words") == 0))


def _part(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to ``longest`` words and ``a`` >= ``least`` occurrences. Cut
    in two, its parts occur ``l`` and ``r`` times, and the score is the whole
    part of 1,000,000 * a * a / (l * r); the cut with the lowest score counts,
    the first of equal ones. ``n`` is the number of words of the language. A
    phrase inside a longer one with at least ``inside_percent`` of its
    occurrences is left out. Equal scores are ordered by ``a``, greatest first,
    then by phrase. An empty table gives an empty result; see
    :func:`phrase_counts` for how texts are read.
    """
    counts = stored(phrase_counts(docs, text=text, lang=lang, longest=longest, least=least))
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "a", "k", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    known = counts.where("words > 0").select("lang", "phrase", "count")
    scored = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # squares of counts may pass 64 bits, but not 38 digits
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    scored = scored.withColumns({"over": wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(38,0)"), "under": wide("l") * wide("r")}).withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    shorter = phrases.withColumn("size", F.explode(F.filter(F.sequence(F.lit(1), F.col("words") - 1), lambda n: n > 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inside = shorter.groupBy("lang", _part(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = lowest.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {inside_percent} * a"))

    sizes = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
