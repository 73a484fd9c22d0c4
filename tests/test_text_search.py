"""Word search over titles and synopses."""

from __future__ import annotations

import pytest

from marquee.operators.text_search import ranked_text_search

SCHEMA = "movies STRING, year_from INT, year_to INT, plot STRING"


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([
        ("The Letter", 2001, 2001, "A clerk finds it."), ("Élan", 1999, None, "The letter, the letter!"), (None, None, None, None),
        ("Quiet", 1990, 1991, "Nothing happens"),
    ], SCHEMA)


def test_spelling_of_the_search_does_not_matter(catalog):
    one, other = (sorted(map(tuple, ranked_text_search(catalog, text).select("plot", "score").collect())) for text in ("the letter", "LETTER... the, The"))
    assert one == other and len(one) == 2


def test_accents_and_missing_words(catalog):
    assert [row["movies"] for row in ranked_text_search(catalog, "élan").collect()] == ["Élan"]
    assert ranked_text_search(catalog, "absent").isEmpty()
    assert ranked_text_search(catalog.limit(0), "letter").isEmpty()


def test_a_search_without_words_is_rejected(catalog):
    with pytest.raises(ValueError):
        ranked_text_search(catalog, " -- ")
