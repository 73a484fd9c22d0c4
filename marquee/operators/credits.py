"""Aggregates over credited names: ratings, counts, leaderboards and name variants.

Credits come from the catalog's list columns. Every aggregate groups by the
name with Spark's two-phase hash aggregation, so each task combines its own
rows before the shuffle and a heavily credited name costs one row per task.
Sums are taken in ``decimal(38,18)``, which is exact for stored doubles, so
totals and the best director do not depend on how the rows are partitioned.

Lists are flattened with ``explode_outer`` and a NULL filter on the item:
with a plain ``explode`` the optimizer would add a non-empty filter on the
list and evaluate the whole list expression twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.fields import strip_space, trim_items

EXACT = "decimal(38,18)"


def explode_credits(catalog: DataFrame, names: str = "directors", name_col: str = "director") -> DataFrame:
    """One (name, rating) row per credited item of rows that have a rating.

    Rows with a NULL or empty list or a NULL rating credit nothing; NULL items
    are skipped; a name listed twice is credited twice.
    """
    return (
        catalog.where(F.col("rating").isNotNull())
        .select(F.explode_outer(names).alias(name_col), "rating")
        .where(F.col(name_col).isNotNull())
    )


def rating_totals(credits: DataFrame, name_col: str = "director") -> DataFrame:
    """Sum, count and unweighted mean of rating per name."""
    totals = credits.groupBy(name_col).agg(
        F.sum(F.col("rating").cast(EXACT)).alias("total_exact"), F.count(F.lit(1)).alias("titles")
    )
    return totals.select(
        name_col,
        F.col("total_exact").cast("double").alias("total_rating"),
        "titles",
        (F.col("total_exact").cast("double") / F.col("titles")).alias("avg_rating"),
    )


def director_ratings(catalog: DataFrame) -> DataFrame:
    """Per exact director name: total_rating, titles (credits) and avg_rating."""
    return rating_totals(explode_credits(catalog, "directors", "director"), "director")


def star_ratings(catalog: DataFrame) -> DataFrame:
    """Per exact star name: total_rating, titles (credits) and avg_rating."""
    return rating_totals(explode_credits(catalog, "stars", "star"), "star")


def director_decade_ratings(catalog: DataFrame) -> DataFrame:
    """Per exact director name and decade of year_from: titles (credits) and avg_rating.

    Over rated rows with a first year; the decade is year_from rounded down to
    a multiple of ten (1994 gives 1990). Sums are exact, as for director_ratings.
    """
    credits = catalog.where(F.col("rating").isNotNull() & F.col("year_from").isNotNull()).select(
        F.explode_outer("directors").alias("director"),
        (F.floor(F.col("year_from") / 10) * 10).cast("int").alias("decade"),
        "rating",
    ).where(F.col("director").isNotNull())
    totals = credits.groupBy("director", "decade").agg(
        F.sum(F.col("rating").cast(EXACT)).alias("total_exact"), F.count(F.lit(1)).alias("titles")
    )
    return totals.select(
        "director", "decade", "titles", (F.col("total_exact").cast("double") / F.col("titles")).alias("avg_rating")
    )


def best_by_average(totals: DataFrame, name_col: str = "director") -> DataFrame:
    """The single name with the greatest mean, ties to the smallest name in code-point order.

    No rows when there is no credit.
    """
    return (
        totals.orderBy(F.col("avg_rating").desc(), F.col(name_col).asc())
        .limit(1)
        .select(F.col(name_col).alias("best_director"), "avg_rating")
    )


def best_director(catalog: DataFrame) -> DataFrame:
    """Director with the highest average rating; names compare exactly."""
    return best_by_average(director_ratings(catalog))


def best_director_trimmed(catalog: DataFrame) -> DataFrame:
    """Best director after stripping white space around names, so padded spellings count together."""
    trimmed = catalog.select(trim_items("directors").alias("directors"), "rating")
    return best_by_average(director_ratings(trimmed))


RANK_RANGES = 64


def rank_descending(values: DataFrame, value: str, ranges: int = RANK_RANGES) -> DataFrame:
    """Competition rank of each distinct value, largest first: 1 plus the number of larger rows.

    ``values`` holds one row per item with a ``value`` column. Ranks come from
    counts, never from a single sorted partition: items are counted per
    distinct value, the distinct values are split into ranges at approximate
    quantiles, and each value's rank adds the counts of all higher ranges (a
    table of ``ranges`` rows) to a running count inside its own range. Equal
    values always share a range, so the ranks are exact.
    """
    per_value = values.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    cuts = per_value.agg(
        F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 1000).alias("cuts")
    ).first()["cuts"] or []
    cut_points = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    ranged = per_value.withColumn("__range", F.size(F.filter(cut_points, lambda c: c < F.col(value))))
    higher_ranges = Window.orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = ranged.groupBy("__range").agg(F.sum("__n").alias("__range_n")).select(
        "__range", F.coalesce(F.sum("__range_n").over(higher_ranges), F.lit(0)).alias("__above_ranges")
    )
    within = Window.partitionBy("__range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.select(
        value, "__range", F.coalesce(F.sum("__n").over(within), F.lit(0)).alias("__above_within")
    ).join(F.broadcast(range_offsets), "__range")
    return ranked.select(value, (F.col("__above_ranges") + F.col("__above_within") + 1).cast("int").alias("rank"))


def director_leaderboard(catalog: DataFrame) -> DataFrame:
    """Every director with avg_rating, titles and rank, best first.

    rank is 1 plus the number of directors with a strictly greater mean;
    equal means share a rank and the next rank skips.
    """
    ratings = director_ratings(catalog)
    ranks = rank_descending(ratings.select("avg_rating"), "avg_rating")
    return ratings.join(ranks, "avg_rating").select("director", "avg_rating", "titles", "rank")


def titles_per_director(catalog: DataFrame) -> DataFrame:
    """Per exact director name: list items credited (titles) and those in rated rows."""
    items = catalog.select(F.explode_outer("directors").alias("director"), "rating").where(
        F.col("director").isNotNull()
    )
    return items.groupBy("director").agg(
        F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated_titles")
    )


def fold_name(c: Column | str) -> Column:
    """A name stripped of surrounding white space and lower-cased."""
    return F.lower(strip_space(c))


def director_name_variants(catalog: DataFrame) -> DataFrame:
    """Folded names with two or more exact spellings, which the catalog counts apart.

    Spellings are counted per exact name first, so each folded group gathers
    only its distinct spellings, never its credits.
    """
    items = catalog.select(F.explode_outer("directors").alias("name")).where(F.col("name").isNotNull())
    spellings = items.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy(fold_name("name").alias("folded")).agg(
        F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").alias("credits")
    )
    return grouped.where(F.size("variants") >= 2)


def director_filmography(catalog: DataFrame) -> DataFrame:
    """One row per (director, title) credit with the title's years and rating, ordered by director and year.

    The order is a global sort on (director, year_from, year_to, movies, rating),
    so Spark range-partitions on the whole key: a heavily credited director
    spreads over as many ranges as their titles need.
    """
    credits = catalog.select(
        F.explode_outer("directors").alias("director"), "movies", "year_from", "year_to", "rating"
    ).where(F.col("director").isNotNull())
    return credits.orderBy(
        "director", F.col("year_from").asc_nulls_last(), F.col("year_to").asc_nulls_last(),
        F.col("movies").asc_nulls_last(), F.col("rating").asc_nulls_last(),
    )


def title_case_variants(catalog: DataFrame) -> DataFrame:
    """Folded titles held by two or more catalog rows under different exact spellings.

    Loads key the catalog by exact title, so ``Heat``, ``heat`` and `` Heat ``
    stay three rows. Rows are counted per exact title first; each folded group
    then gathers only its distinct spellings.
    """
    spellings = catalog.where(F.col("movies").isNotNull()).groupBy("movies").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy(fold_name("movies").alias("folded")).agg(
        F.array_sort(F.collect_list("movies")).alias("variants"), F.sum("n").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def genre_names(genre: Column | str = "genre") -> Column:
    """The distinct genre names of a genre text: comma-separated, each stripped, empty names dropped."""
    return F.array_distinct(F.filter(
        F.transform(F.split(genre, ",", -1), lambda g: strip_space(g)), lambda g: g != ""
    ))


def genre_title_counts(catalog: DataFrame) -> DataFrame:
    """Catalog rows per genre name; a genre text lists names separated by commas."""
    genres = catalog.select(F.explode_outer(genre_names()).alias("genre")).where(F.col("genre").isNotNull())
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))


def genre_ratings(catalog: DataFrame) -> DataFrame:
    """Per genre name: titles, rated_titles and avg_rating, the mean over the rated ones.

    A row counts once for each distinct name in its genre text. Ratings are
    summed exactly, like the credit aggregates; a genre with no rated title
    has a NULL mean.
    """
    genres = catalog.select(F.explode_outer(genre_names()).alias("genre"), "rating").where(
        F.col("genre").isNotNull()
    )
    totals = genres.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated_titles"),
        F.sum(F.col("rating").cast(EXACT)).alias("total_exact"),
    )
    return totals.select(
        "genre", "titles", "rated_titles",
        F.when(F.col("rated_titles") > 0, F.col("total_exact").cast("double") / F.col("rated_titles"))
        .alias("avg_rating"),
    )
