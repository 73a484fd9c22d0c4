"""Suggesting what users meant when a search finds nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import strip_space
from marquee.operators.search import director_names, unmet_terms
from marquee.sources.folders import stored

_PIECE = ["part", "size", "piece"]


def _part_start(part: Column, size: Column, parts: int) -> Column:
    """Where a part of a text of ``size`` characters starts when it is cut into equal parts, from 0."""
    return F.floor(part * size / parts).cast("int")


def _pieces(spellings: DataFrame, edits: int) -> DataFrame:
    """Each spelling cut into one part more than there may be edits, so that one part at least has none."""
    parts = edits + 1
    cut = spellings.select("spelling", F.length("spelling").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part"))
    start, end = (_part_start(F.col("part") + k, F.col("size"), parts) for k in (0, 1))
    return cut.select(*_PIECE[:2], F.substring("spelling", start + 1, end - start).alias("piece"), "spelling")


def _wanted_pieces(terms: DataFrame, edits: int) -> DataFrame:
    """The pieces of which a spelling within so many edits of the term must have one; edits move a part by their number at most."""
    parts, length = edits + 1, F.length("term")
    sized = terms.select("term", F.explode(F.sequence(F.greatest(length - edits, F.lit(1)), length + edits)).alias("size"))
    cut = sized.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part"))
    start, end = (_part_start(F.col("part") + k, F.col("size"), parts) for k in (0, 1))
    cut = cut.select("*", start.alias("start"), (end - start).alias("width"))
    first, last = F.greatest(F.col("start") - edits, F.lit(0)), F.least(F.col("start") + edits, length - F.col("width"))
    moved = cut.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("at"))
    return moved.select("term", *_PIECE[:2], F.substring("term", F.col("at") + 1, F.col("width")).alias("piece")).distinct()


def nearest_spellings(terms: DataFrame, spellings: DataFrame, edits: tuple[int, ...] = (1, 2, 4), blocks: int = 64) -> DataFrame:
    """``term``, the nearest ``suggestion`` and its ``distance`` for each distinct non-NULL ``term``.

    The distance is the least number of characters to insert, delete or
    replace; ties go to the smallest spelling. NULL and empty spellings don't
    count; without any there are no rows. Spellings within a few ``edits`` are
    found by joining on an unchanged piece. Only terms without such a spelling
    are compared with all of them, in ``blocks``.
    """
    left = stored(terms.where("term is not null").select("term").distinct())
    spellings = stored(spellings.where("spelling != ''").select("spelling").distinct())
    found = []

    def nearest(pairs: DataFrame, distance: Column) -> DataFrame:
        near = pairs.select("term", F.struct(distance.alias("distance"), "spelling").alias("near")).where("near.distance >= 0")
        best = near.groupBy("term").agg(F.min("near").alias("near"))
        return stored(best.select("term", F.col("near.spelling").alias("suggestion"), "near.distance"))

    for most in edits:
        pairs = _wanted_pieces(left, most).join(_pieces(spellings, most), _PIECE)
        found.append(nearest(pairs, F.levenshtein("term", "spelling", most)))
        left = left.join(found[-1], "term", "left_anti")
    spread = left.select("term", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    blocked = spellings.withColumn("block", F.pmod(F.xxhash64("spelling"), F.lit(blocks)).cast("int"))
    result = nearest(spread.join(blocked, "block"), F.levenshtein("term", "spelling"))
    for part in found:
        result = result.unionByName(part)
    return result


def search_suggestions(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The closest genre or director that the catalog holds for each term searched for in vain.

    ``term`` is lower-cased and keeps its padding. Directors are suggested with
    their padding, since a search needs it, and genres one by one. Without
    anything to suggest, ``suggestion`` and ``distance`` are NULL.
    """
    unmet = stored(unmet_terms(requests, catalog).select("route", "term"))
    held = {
        "genre": F.transform(F.split("genre", ","), strip_space),
        "director": director_names(catalog),
    }
    suggested = []
    for route, names in held.items():
        spellings = catalog.select(F.explode(names).alias("name")).where(~F.coalesce(strip_space("name") == "", F.lit(True)))
        asked = unmet.where(F.col("route") == route)
        near = nearest_spellings(asked, spellings.select(F.lower("name").alias("spelling")))
        suggested.append(asked.join(near, "term", "left").select("route", "term", "suggestion", "distance"))
    return suggested[0].unionByName(suggested[1])
