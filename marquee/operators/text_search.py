"""Searching the catalog by words of titles and synopses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How soon repeats of a word stop counting, and how much long texts are held back.
_SATURATION, _LENGTH_SHARE = 1.2, 0.75


def text_words(*texts: Column | str) -> Column:
    """Lower-cased runs of letters, combining marks and digits of several texts, repeats kept."""
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(_WORD), F.lit(0))


def ranked_text_search(catalog: DataFrame, text: str) -> DataFrame:
    """Rows whose title or synopsis holds a word of ``text``, with a ``score``.

    Rare words count more than common ones, and a word counts more in a short
    text than in a long one (BM25). Case, order, repeats and punctuation of
    ``text`` don't matter; a text without words raises ``ValueError``. One pass
    over the catalog counts the rows of each searched word, a second one
    scores them; nothing is shuffled.
    """
    wanted = sorted(set(catalog.sparkSession.range(1).select(text_words(F.lit(text))).first()[0]))
    if not wanted:
        raise ValueError(f"no words to search for in {text!r}")
    rows = catalog.select("movies", "year_from", "year_to", "plot", text_words("movies", "plot").alias("_words"))
    holders = [F.count(F.when(F.array_contains("_words", word), 1)) for word in wanted]
    total, mean_length, *held = rows.agg(F.count(F.lit(1)), F.avg(F.size("_words")), *holders).first()

    counted = rows.where(F.arrays_overlap("_words", F.array(*map(F.lit, wanted))))
    dampened = _SATURATION * (1 - _LENGTH_SHARE) + _SATURATION * _LENGTH_SHARE * F.size("_words") / F.lit(mean_length)
    score = F.lit(0.0)
    for word, rows_with_word in zip(wanted, held):
        times = F.size(F.filter("_words", lambda w: w == word))
        rarity = F.log(F.lit(1 + (total - rows_with_word + 0.5) / (rows_with_word + 0.5)))
        score += rarity * (_SATURATION + 1) * times / (times + dampened)
    return counted.select("movies", "year_from", "year_to", "plot", score.alias("score"))
