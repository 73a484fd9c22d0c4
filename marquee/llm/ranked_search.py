"""Ranking all documents for a set of queries, with bounds from small sketches.

A term's impact in a document grows with its occurrences and falls with the
document's length. Each document folds the impacts of all its terms into a
fixed number of coordinates, chosen by hash, and keeps the greatest of each.
Weighted by a query's terms, the sketch bounds the document's score from
above. Documents are then scored exactly in the order of their bounds, until
no bound reaches the worst of the best scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import grouping_order, tokens

#: ASCII characters that are no part of a term: all but digits and letters.
NOT_TERM = bytes(c for c in range(128) if not chr(c).isalnum())
COORDINATES = 1024

_QUERIES_PER_BLOCK = 500
_DOCS_AT_ONCE = 1000
_SCORED_AT_ONCE = 64
_GROUPS = 64
_NO_ID = (1 << 63) - 1


@dataclass
class Queries:
    """Distinct terms of some queries, sorted by hash; each query's terms by their place in that order."""

    ids: list
    codes: np.ndarray
    terms: list[np.ndarray]


@dataclass
class Corpus:
    """Documents with a term, terms with repeats, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def read_queries(ids: list, texts: list[str | None]) -> Queries:
    words = tokens(texts, NOT_TERM, lower=True)
    codes, place = np.unique(words.codes, return_inverse=True)
    return Queries(ids, codes, [np.unique(place[words.row == i]) for i in range(len(texts))])


def _counts(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct terms, their occurrences, and the length of each text in terms."""
    words = tokens(texts, NOT_TERM, lower=True)
    order = grouping_order(words.codes)
    rows, codes = words.row[order], words.codes[order]
    new = np.ones(len(order), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return rows[first], codes[first], np.diff(np.append(first, len(order))), np.bincount(words.row, minlength=len(texts))


def _places(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each code among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, at, -1)


def _slices(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for start in range(0, len(frame), _DOCS_AT_ONCE):
        yield frame.iloc[start : start + _DOCS_AT_ONCE]


def survey(docs: DataFrame, queries: Queries) -> Corpus:
    """The statistics over all documents that the scores of these queries need."""
    known = queries.codes

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, length = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for part in _slices(batch):
                _, codes, _, lengths = _counts(part["text"])
                place = _places(codes, known)
                holding += np.bincount(place[place >= 0], minlength=len(known))
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        yield pd.DataFrame({"term": range(-2, len(known)), "n": [documents, length, *holding]})

    found = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in found}
    documents = counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(known))]
    return Corpus(documents, counts.get(-1, 0), np.array(weights, np.int64))


def impacts(times: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> np.ndarray:
    """Impact of terms that occur so many times in texts of these lengths."""
    return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * lengths * corpus.documents // corpus.length))


def sketches(rows: np.ndarray, codes: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` documents the greatest impact in every coordinate."""
    folded = np.zeros((count, COORDINATES))
    np.maximum.at(folded, (rows, (codes % np.uint64(COORDINATES)).astype(np.int64)), values)
    return folded


class _Best:
    """The best documents found so far for one query."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _search(part: pd.DataFrame, queries: Queries, corpus: Corpus, weighted: np.ndarray, best: list[_Best]) -> None:
    rows, codes, times, lengths = _counts(part["text"])
    place = _places(codes, queries.codes)
    kept = place >= 0
    if not kept.any():
        return
    values = impacts(times, lengths[rows], corpus)
    bounds = sketches(rows, codes, values, len(part)) @ weighted
    entries = rows[kept] * len(queries.codes) + place[kept]
    order = np.argsort(entries)
    entries, scored = entries[order], (values * corpus.weights[place])[kept][order]
    ids = part["doc_id"].to_numpy(np.int64)
    for q, found in enumerate(best):
        bound = bounds[:, q]
        ranked = np.flatnonzero(bound >= found.least)
        ranked = ranked[np.argsort(-bound[ranked])]
        for start in range(0, len(ranked), _SCORED_AT_ONCE):
            now = ranked[start : start + _SCORED_AT_ONCE]
            if bound[now[0]] < found.least:
                break
            at = _places((now[:, None] * len(queries.codes) + queries.terms[q]).ravel(), entries).reshape(len(now), -1)
            found.add(np.where(at >= 0, scored[at], 0).sum(axis=1), ids[now])


def _best_rows(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` per query. Groups of rows are ranked first, so that no task gets all rows of a query."""
    order = F.col("score").desc(), F.col("doc_id")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(_GROUPS))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", group).orderBy(*order))).where(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def _ranked_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Results for queries few enough to be sent to every task."""
    rows = asked.collect()
    queries = read_queries([r["id"] for r in rows], [r["text"] for r in rows])
    corpus = survey(docs, queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weighted = np.zeros((COORDINATES, len(queries.terms)))
        for q, terms in enumerate(queries.terms):
            np.add.at(weighted[:, q], (queries.codes[terms] % np.uint64(COORDINATES)).astype(np.int64), corpus.weights[terms])
        best = [_Best(k) for _ in queries.terms]
        for batch in batches:
            for part in _slices(batch):
                if corpus.length:
                    _search(part, queries, corpus, weighted, best)
        for q, found in enumerate(best):
            yield pd.DataFrame({"query": q, "doc_id": found.ids, "score": found.scores})

    found = _best_rows(docs.mapInPandas(search, "query int, doc_id long, score long"), k)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {asked.schema['id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, queries: DataFrame, *, text: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``; they are searched in blocks of
    bounded size, each against all documents. Terms are runs of digits,
    letters and non-ASCII characters, A-Z lower-cased. Equal scores are ordered
    by ``doc_id``, rows without one last. Only scores above 0 count, so null
    and empty texts find nothing and are never found. Rows that repeat a
    document or a query stay. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col("item_id").alias("id"), "text")
    blocks = queries.count() // _QUERIES_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    results = [_ranked_block(docs, queries.where(block == b), k) for b in range(blocks)]
    whole = results[0]
    for result in results[1:]:
        whole = whole.unionByName(result)
    return whole
