"""Suggestions for searches that find nothing."""

from __future__ import annotations

from random import Random

import pytest

from marquee.operators.suggestions import nearest_spellings, search_suggestions
from marquee.schema import STORED_SCHEMA


def edits(a: str, b: str) -> int:
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limits", [(1, 2, 4), (3,), ()])
def test_equals_comparing_every_spelling(spark, limits):
    random = Random(3)
    words = ["".join(random.choice("abé%") for _ in range(random.randrange(1, 12))) for _ in range(160)]
    terms, spellings = [*words[:60], "a much longer term than all others", " a"], words[60:]
    found = nearest_spellings(spark.createDataFrame([(t,) for t in [*terms, terms[0], None]], "term STRING"),
                              spark.createDataFrame([(s,) for s in [*spellings, "", None]], "spelling STRING"), limits)
    near = {term: min((edits(term, s), s) for s in spellings) for term in terms}
    assert sorted(map(tuple, found.collect())) == sorted((term, s, distance) for term, (distance, s) in near.items())


def test_suggests_what_the_catalog_holds(spark):
    # search requests made up for this test
    asked = spark.createDataFrame([(1, "genre", "Dramma", None), (2, "director", None, "ada"), (3, "genre", "drama", None)],
                                  "request_id BIGINT, route STRING, genre STRING, director STRING")
    requests = asked.selectExpr("request_id", "timestamp'2024-01-01' AS asked_at", "route", "null AS start_year", "null AS end_year", "genre", "director")
    catalog = spark.createDataFrame([("A", 2001, 2001, "Comedy, Drama", 7.0, None, None, '[" Ada","  ",null]', 1, None, None)], STORED_SCHEMA)
    found = search_suggestions(requests, catalog)
    assert sorted(map(tuple, found.collect())) == [("director", "ada", " ada", 1), ("genre", "dramma", "drama", 1)]
    without = search_suggestions(requests, catalog.limit(0))
    assert {tuple(row)[2:] for row in without.collect()} == {(None, None)} and without.count() == 3
