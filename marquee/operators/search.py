"""Catalog searches: by years, genre and director, request checks and bulk answers.

The three searches return lazy filtered frames of the catalog. Answering a
whole log of requests never compares every request with every catalog row:
each kind of search is reduced to an equi-join against a small summary of the
catalog whose size is bounded by the year range or by the catalog's distinct
values, not by the number of requests.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.fields import decode_json_list, is_blank, like_pattern, strip_space
from marquee.operators.credits import best_director

MIN_YEAR = 1800
# The year grid is broadcast when it has at most this many cells (a grid
# from 1800 to the year 2800).
MAX_BROADCAST_CELLS = 1_002_001


def check_years(start, end, current_year: int | None = None) -> tuple[int, int]:
    """Validate search bounds: integers from 1800 to the current year, end not below start."""
    current_year = current_year or date.today().year
    bounds = []
    for name, value in (("start", start), ("end", end)):
        if isinstance(value, bool):
            raise ValueError(f"{name} year must be an integer")
        try:
            if not isinstance(value, int) and not re.fullmatch(r"[+-]?[0-9]+", str(value).strip()):
                raise ValueError
            number = int(value)
        except (TypeError, ValueError):
            raise ValueError(f"{name} year must be an integer, got {value!r}") from None
        if not MIN_YEAR <= number <= current_year:
            raise ValueError(f"{name} year must lie from {MIN_YEAR} to {current_year}, got {number}")
        bounds.append(number)
    if bounds[1] < bounds[0]:
        raise ValueError(f"end year {bounds[1]} is before start year {bounds[0]}")
    return bounds[0], bounds[1]


def check_term(term, what: str) -> str:
    """Reject a NULL or blank search term; any other term is used as given."""
    if term is None or not isinstance(term, str) or term.strip() == "" or all(ch.isspace() for ch in term):
        raise ValueError(f"{what} must not be blank")
    return term


def titles_between_years(catalog: DataFrame, start, end, current_year: int | None = None) -> DataFrame:
    """Rows whose whole year span lies within [start, end], both inclusive.

    A NULL year never matches; the row's own span is not order-checked. The
    predicate reaches the Parquet scan as pushed filters.
    """
    lo, hi = check_years(start, end, current_year)
    return catalog.where((F.col("year_from") >= lo) & (F.col("year_to") <= hi))


def titles_by_genre(catalog: DataFrame, term: str) -> DataFrame:
    """Rows whose genre contains the term, ignoring case; ``%`` and ``_`` are wildcards."""
    term = check_term(term, "genre")
    return catalog.where(F.col("genre").ilike("%" + like_pattern(term) + "%"))


def titles_by_director(catalog: DataFrame, name: str, directors: str = "directors") -> DataFrame:
    """Rows whose director list holds an item equal to the name, ignoring case.

    The stored list is JSON text; it is decoded, and rows whose list does not
    decode never match. Wildcards match within one item; padding counts.
    """
    name = check_term(name, "director")
    pattern = F.lit(like_pattern(name))
    decoded = decode_json_list(F.col(directors))
    return catalog.where(F.coalesce(F.exists(decoded, lambda item: F.ilike(item, pattern)), F.lit(False)))


def sql_query(spark: SparkSession, catalog: DataFrame, text: str, args=None, one: bool = False,
              view: str = "movies") -> DataFrame:
    """Run SQL with bound parameters over the catalog registered as a view.

    Parameters are bound as values, never spliced into the text: a list binds
    ``?`` markers, a dict binds ``:name`` markers. With ``one`` only the first
    row is returned, and a result without rows raises ``LookupError``.
    """
    catalog.createOrReplaceTempView(view)
    result = spark.sql(text, args=args)
    if one:
        result = result.limit(1)
        if result.isEmpty():
            raise LookupError("the query returned no rows")
    return result


def utc_year(c: Column | str, spark: SparkSession) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.year(F.to_utc_timestamp(F.col(c) if isinstance(c, str) else c, zone))


def year_bound(c: Column | str) -> Column:
    """A bound as an integer when, trimmed, it is an optional sign and ASCII digits."""
    text = strip_space(c)
    digits = F.regexp_extract(text, r"^([+-]?)0*([0-9]+)\z", 2)
    negative = F.regexp_extract(text, r"^([+-]?)0*([0-9]+)\z", 1) == "-"
    value = F.when(text.rlike(r"^[+-]?[0-9]+\z") & (F.length(digits) <= 9), digits.cast("int"))
    return F.when(negative, -value).otherwise(value)


def validate_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mark each logged request valid or not, with the reason for a rejection.

    A year bound must be an integer from 1800 to the calendar year the request
    was asked; ``years`` needs both bounds and end not below start. ``genre``
    and ``director`` need a term that is not blank. ``best_director`` is
    always valid and any other route is not. ``keep`` names further columns of
    the log to return.
    """
    spark = requests.sparkSession
    asked_year = utc_year("asked_at", spark)
    start, end = year_bound("start_year"), year_bound("end_year")
    start_ok = start.between(F.lit(MIN_YEAR), asked_year)
    end_ok = end.between(F.lit(MIN_YEAR), asked_year)
    route = F.col("route")
    reason = (
        F.when(route == "years",
               F.when(~F.coalesce(start_ok, F.lit(False)), F.lit("bad_start_year"))
               .when(~F.coalesce(end_ok, F.lit(False)), F.lit("bad_end_year"))
               .when(end < start, F.lit("end_before_start")))
        .when(route == "genre", F.when(is_blank("genre"), F.lit("blank_genre")))
        .when(route == "director", F.when(is_blank("director"), F.lit("blank_director")))
        .when(route == "best_director", F.lit(None).cast("string"))
        .otherwise(F.lit("unknown_route"))
    )
    return requests.select(
        "request_id", "route", reason.isNull().alias("valid"), reason.alias("reason"),
        F.when(route == "years", start).alias("start"), F.when(route == "years", end).alias("end"),
        F.when(route == "genre", F.col("genre")).alias("genre"),
        F.when(route == "director", F.col("director")).alias("director"),
        asked_year.alias("asked_year"), *keep,
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """One row per parameter for which a logged request is rejected, with the reason.

    ``value`` is the parameter as logged. A year bound is ``missing``,
    ``not_integer`` or ``out_of_range``; ``end_year`` is ``before_start`` when
    both bounds are good by themselves. A term is ``empty``, a route
    ``unknown``. Parameters that a route doesn't use are not judged.
    """
    asked_year = utc_year("asked_at", requests.sparkSession)

    def good(name: str) -> Column:
        return F.coalesce(year_bound(name).between(F.lit(MIN_YEAR), asked_year), F.lit(False))

    def year_fault(name: str) -> Column:
        number = strip_space(name).rlike(r"^[+-]?[0-9]+\z")
        return F.when(F.col(name).isNull(), "missing").when(~number, "not_integer").when(~good(name), "out_of_range")

    reversed_bounds = F.when(good("start_year") & good("end_year") & (year_bound("end_year") < year_bound("start_year")), "before_start")
    judged = [
        ("years", "start_year", year_fault("start_year")),
        ("years", "end_year", F.coalesce(year_fault("end_year"), reversed_bounds)),
        ("genre", "genre", F.when(is_blank("genre"), "empty")),
        ("director", "director", F.when(is_blank("director"), "empty")),
    ]
    faults = [F.struct(F.lit(name).alias("parameter"), F.col(name).alias("value"), F.when(F.col("route") == route, fault).alias("reason"))
              for route, name, fault in judged]
    known = F.coalesce(F.col("route").isin("years", "genre", "director", "best_director"), F.lit(False))
    faults.append(F.struct(F.lit("route").alias("parameter"), F.col("route").alias("value"), F.when(~known, "unknown").alias("reason")))
    return requests.select("request_id", "route", F.inline(F.filter(F.array(*faults), lambda f: f["reason"].isNotNull())))


def catalog_summary(catalog: DataFrame) -> dict[str, DataFrame]:
    """Small aggregates of the stored catalog that answer every kind of request.

    - ``cells``: rows per (year_from, year_to);
    - ``genres``: rows per lower-cased genre;
    - ``item_sets``: rows per set of distinct lower-cased director names;
    - ``best``: the single best-director answer (no row when there is none),
      which answering reads once as a value.

    Each is bounded by the catalog's distinct values, not its size, and can be
    built once and reused for any number of requests.
    """
    decoded = catalog.select(decode_json_list("directors").alias("directors"), "rating")
    return {
        "cells": catalog.where(F.col("year_from").isNotNull() & F.col("year_to").isNotNull())
        .groupBy("year_from", "year_to").agg(F.count(F.lit(1)).alias("n")),
        "genres": catalog.where(F.col("genre").isNotNull())
        .groupBy(F.lower("genre").alias("g")).agg(F.count(F.lit(1)).alias("n")),
        "item_sets": catalog.select(
            F.array_distinct(F.transform(
                F.filter(decode_json_list("directors"), lambda x: x.isNotNull()), lambda x: F.lower(x)
            )).alias("items")
        ).where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n")),
        "best": best_director(decoded),
    }


def _year_hits(spark: SparkSession, wanted: DataFrame, cells: DataFrame, max_year: int) -> DataFrame:
    """Matching row counts for (s, e) pairs by two-dimensional prefix sums.

    A row matches (s, e) when year_from >= s and year_to <= e. With every
    valid bound inside [1800, max_year], a year_from above max_year acts as
    max_year and a year_to below 1800 as 1800, and rows outside never match.
    The catalog's cells fold into that square; running sums along each axis
    then give, per cell (s, e), the number of rows it dominates. The square
    has at most (max_year - 1799)^2 cells whatever the catalog size, so it is
    broadcast to the requests.
    """
    folded = (
        cells.where((F.col("year_from") >= MIN_YEAR) & (F.col("year_to") <= max_year))
        .select(F.least("year_from", F.lit(max_year)).alias("s"), F.greatest("year_to", F.lit(MIN_YEAR)).alias("e"), "n")
        .groupBy("s", "e").agg(F.sum("n").alias("n"))
    )
    grid = spark.range(MIN_YEAR, max_year + 1).select(
        F.col("id").cast("int").alias("s"), F.explode(F.sequence(F.lit(MIN_YEAR), F.lit(max_year))).alias("e")
    )
    dense = grid.join(folded, ["s", "e"], "left").select("s", "e", F.coalesce("n", F.lit(0)).alias("n"))
    along_e = Window.partitionBy("s").orderBy("e").rowsBetween(Window.unboundedPreceding, 0)
    down_s = Window.partitionBy("e").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    prefix = dense.withColumn("r", F.sum("n").over(along_e)).select("s", "e", F.sum("r").over(down_s).alias("hits"))
    cells_in_grid = (max_year - MIN_YEAR + 1) ** 2
    return wanted.join(F.broadcast(prefix) if cells_in_grid <= MAX_BROADCAST_CELLS else prefix, ["s", "e"], "left")


def _has_wildcard(c: Column) -> Column:
    return c.contains("%") | c.contains("_")


_ESCAPED_TERM = "replace(t, '\\\\', '\\\\\\\\')"


def _substrings(c: Column, longest: int) -> Column:
    """Distinct substrings of a text, of lengths 1 to ``longest``."""
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.length(c), F.lit(longest))),
        lambda size: F.transform(F.sequence(F.lit(1), F.length(c) - size + 1), lambda start: F.substring(c, start, size)),
    )))


def _longest_literal(c: Column) -> Column:
    """The longest run of characters other than the wildcards ``%`` and ``_``."""
    runs = F.split(c, "[%_]", -1)
    return F.aggregate(runs, F.lit(""), lambda best, run: F.when(F.length(run) > F.length(best), run).otherwise(best))


def _term_bounds(t: Column, where: Column | None = None) -> list[Column]:
    """Aggregates that size the matching of search terms: the longest plain term,
    the longest literal run of a wildcard term and the number of wildcard-only terms."""
    keep = where if where is not None else F.lit(True)
    wild = _has_wildcard(t)
    run = F.length(_longest_literal(t))
    return [
        F.max(F.when(keep & ~wild, F.length(t))).alias("plain"),
        F.max(F.when(keep & wild & (run > 0), run)).alias("anchor"),
        F.count(F.when(keep & wild & (run == 0), 1)).alias("bare"),
    ]


def _bounds_of(terms: DataFrame) -> dict:
    return terms.agg(*_term_bounds(F.col("t"))).first().asDict()


def _like_pairs(terms: DataFrame, values: DataFrame, whole: bool, bounds: dict | None = None) -> DataFrame:
    """(t, v) for every wildcard pattern t and distinct value v it matches, through equi-joins.

    With ``whole`` the pattern must match the whole value, else it may match
    anywhere inside it (``%t%``). A match must contain the pattern's longest
    literal run, so values are expanded into their distinct substrings no
    longer than the longest such run and joined with the runs on equality;
    only those candidates are checked with LIKE. A pattern with no literal
    character matches by length alone and joins the values on their length.
    No pattern is compared with every value. ``bounds`` (see
    ``_term_bounds``) saves a pass over the terms when already known.
    """
    bounds = bounds or _bounds_of(terms)
    anchored = terms.where(_has_wildcard(F.col("t"))).select("t", _longest_literal(F.col("t")).alias("a"))
    with_run = anchored.where(F.length("a") > 0)
    longest = bounds["anchor"] or 0
    candidates = []
    if longest:
        subs = values.where(F.length("v") >= 1).select("v", F.explode_outer(_substrings(F.col("v"), longest)).alias("a"))
        candidates.append(with_run.join(subs.where(F.col("a").isNotNull()), "a").select("t", "v"))
    if bounds["bare"]:
        bare = anchored.where(F.length("a") == 0).select(
            "t", F.length(F.regexp_replace("t", "[^_]", "")).alias("k"),
            (F.col("t").contains("%") | F.lit(not whole)).alias("open"),
        )
        widest = values.agg(F.max(F.length("v"))).first()[0] or 0
        lengths = bare.select("t", F.explode(F.when(
            F.col("open"), F.sequence(F.col("k"), F.greatest(F.col("k"), F.lit(widest)))
        ).otherwise(F.array(F.col("k")))).alias("size"))
        candidates.append(lengths.join(values.select("v", F.length("v").alias("size")), "size").select("t", "v"))
    if not candidates:
        return terms.select("t", F.lit(None).cast("string").alias("v")).where(F.lit(False))
    pattern = _ESCAPED_TERM if whole else f"concat('%', {_ESCAPED_TERM}, '%')"
    pairs = candidates[0] if len(candidates) == 1 else candidates[0].unionByName(candidates[1])
    return pairs.where(F.expr(f"v LIKE {pattern}")).distinct()


def _genre_pairs(terms: DataFrame, genres: DataFrame, bounds: dict | None = None) -> DataFrame:
    """(t, g, n) for every lower-cased term t and lower-cased genre g it matches.

    Case is ignored by comparing lower-cased text, as ILIKE does. A term
    without wildcards matches when it is a substring of the genre, so the
    distinct genres are expanded into their distinct substrings no longer than
    the longest term and joined on equality; the work grows with the distinct
    genres, not with requests times genres. Terms with wildcards go through
    ``_like_pairs``.
    """
    bounds = bounds or _bounds_of(terms)
    plain = terms.where(~_has_wildcard(F.col("t")))
    longest = bounds["plain"] or 1
    subs = genres.where(F.length("g") >= 1).select("g", "n", F.explode_outer(_substrings(F.col("g"), longest)).alias("t"))
    plain_pairs = subs.where(F.col("t").isNotNull()).join(plain, "t").select("t", "g", "n")
    wild = terms.where(_has_wildcard(F.col("t")))
    matched = _like_pairs(wild, genres.select(F.col("g").alias("v")), whole=False, bounds=bounds)
    wild_pairs = matched.withColumnRenamed("v", "g").join(genres, "g").select("t", "g", "n")
    return plain_pairs.unionByName(wild_pairs)


def _genre_hits(terms: DataFrame, genres: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Matching row counts per lower-cased genre term (column ``t``)."""
    return _genre_pairs(terms, genres, bounds).groupBy("t").agg(F.sum("n").alias("hits"))


def _wild_item_sets(terms: DataFrame, item_sets: DataFrame, items: str = "items",
                    bounds: dict | None = None) -> DataFrame:
    """(t, set) for every wildcard name pattern t and distinct name set holding a name it matches."""
    by_name = item_sets.select(items, F.explode_outer(items).alias("v")).where(F.col("v").isNotNull())
    matched = _like_pairs(terms, by_name.select("v").distinct(), whole=True, bounds=bounds)
    return matched.join(by_name, "v").select("t", items).distinct()


def _director_hits(terms: DataFrame, item_sets: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Matching row counts per lower-cased director term (column ``t``).

    Each catalog row contributes its distinct lower-cased names once, so a
    row counts once per term however many of its names match. Plain terms
    join on equality; terms with wildcards first find the names they match
    (``_like_pairs``), then the name sets that hold them.
    """
    per_item = item_sets.select(F.explode_outer("items").alias("t"), "n").where(F.col("t").isNotNull()) \
        .groupBy("t").agg(F.sum("n").alias("hits"))
    plain = terms.where(~_has_wildcard(F.col("t")))
    plain_hits = per_item.join(plain, "t")
    wild = terms.where(_has_wildcard(F.col("t")))
    bounds = bounds or _bounds_of(terms)
    if not (bounds["anchor"] or bounds["bare"]):
        return plain_hits
    wild_hits = _wild_item_sets(wild, item_sets, bounds=bounds).join(item_sets, "items") \
        .groupBy("t").agg(F.sum("n").alias("hits"))
    return plain_hits.unionByName(wild_hits)


def genre_matches(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """``t`` and ``g`` for every lower-cased search term ``t`` and lower-cased genre ``g`` that it finds."""
    return _genre_pairs(terms, genres.select("g", F.lit(1).alias("n"))).select("t", "g")


def name_matches(terms: DataFrame, item_sets: DataFrame) -> DataFrame:
    """``t`` and ``items`` for every lower-cased search term ``t`` and set of lower-cased names with one that it finds."""
    named = item_sets.select("items", F.explode_outer("items").alias("t")).where(F.col("t").isNotNull())
    plain = named.join(terms.where(~_has_wildcard(F.col("t"))), "t").select("t", "items")
    return plain.unionByName(_wild_item_sets(terms.where(_has_wildcard(F.col("t"))), item_sets))


def answer_with_summary(requests: DataFrame, summary: dict[str, DataFrame]) -> DataFrame:
    """Answer requests from a catalog summary (see ``catalog_summary``).

    status is 400 for a rejected request, else 200. hits counts matching
    catalog rows for years, genre and director searches; best_director and
    avg_rating carry the single best-director answer. Columns that do not
    apply are NULL. The year grid ends at the latest end year of a valid
    request, so it covers only the years actually asked about.
    """
    spark = requests.sparkSession
    checked = validate_requests(requests)
    ok = checked.where("valid")
    years = ok.where(F.col("route") == "years").select("request_id", "start", "end")
    term = F.lower(F.coalesce("genre", "director"))
    stats = ok.agg(
        F.max("end").alias("max_end"),
        F.struct(*_term_bounds(term, F.col("route") == "genre")).alias("genre"),
        F.struct(*_term_bounds(term, F.col("route") == "director")).alias("director"),
    ).first()
    max_year = stats["max_end"] or MIN_YEAR
    wanted = years.select(F.col("start").alias("s"), F.col("end").alias("e")).distinct()
    year_hits = _year_hits(spark, wanted, summary["cells"], max_year)
    years = years.join(year_hits, (years["start"] == year_hits["s"]) & (years["end"] == year_hits["e"]), "left") \
        .select("request_id", "hits")

    genre_req = ok.where(F.col("route") == "genre").select("request_id", F.lower("genre").alias("t"))
    genre_hits = _genre_hits(genre_req.select("t").distinct(), summary["genres"], stats["genre"].asDict())
    genre = genre_req.join(genre_hits, "t", "left") \
        .select("request_id", "hits")

    director_req = ok.where(F.col("route") == "director").select("request_id", F.lower("director").alias("t"))
    director_hits = _director_hits(director_req.select("t").distinct(), summary["item_sets"], stats["director"].asDict())
    director = director_req.join(director_hits, "t", "left") \
        .select("request_id", "hits")

    hits = years.unionByName(genre).unionByName(director)
    best = summary["best"].first()
    is_best = F.col("valid") & (F.col("route") == "best_director")
    answered = checked.select("request_id", "route", "valid").join(hits, "request_id", "left")
    return answered.select(
        "request_id",
        F.when(F.col("valid"), 200).otherwise(400).alias("status"),
        F.when(F.col("valid") & (F.col("route") != "best_director"), F.coalesce("hits", F.lit(0)))
        .cast("bigint").alias("hits"),
        F.when(is_best, F.lit(best["best_director"] if best else None)).cast("string").alias("best_director"),
        F.when(is_best, F.lit(best["avg_rating"] if best else None)).cast("double").alias("avg_rating"),
    )


def director_names(catalog: DataFrame) -> Column:
    """The directors list of each row, decoded where it is stored as JSON text."""
    listed = isinstance(catalog.schema["directors"].dataType, T.ArrayType)
    return F.col("directors") if listed else decode_json_list("directors")


def term_hits(terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """``route``, ``term`` and ``hits`` of the lower-cased genre and director terms that match any catalog row."""
    genres = catalog.where("genre is not null").groupBy(F.lower("genre").alias("g")).agg(F.count(F.lit(1)).alias("n"))
    names = F.transform(F.filter(director_names(catalog), lambda x: x.isNotNull()), lambda x: F.lower(x))
    item_sets = catalog.select(F.array_distinct(names).alias("items")).where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    of = lambda route: terms.where(F.col("route") == route).select(F.col("term").alias("t")).distinct()
    found = [_genre_hits(of("genre"), genres).withColumn("route", F.lit("genre")), _director_hits(of("director"), item_sets).withColumn("route", F.lit("director"))]
    return found[0].unionByName(found[1]).select("route", F.col("t").alias("term"), "hits")


def unmet_terms(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``route``, ``term`` and ``requests`` of the valid genre and director terms that match no catalog row.

    Terms are lower-cased and keep their padding, since padding changes what a search finds.
    """
    asked = validate_requests(requests).where(F.col("valid") & F.col("route").isin("genre", "director"))
    terms = asked.groupBy("route", F.lower(F.coalesce("genre", "director")).alias("term")).agg(F.count(F.lit(1)).alias("requests"))
    return terms.join(term_hits(terms, catalog), ["route", "term"], "left_anti")


def unmet_searches(requests: DataFrame, catalog: DataFrame, loaded: DataFrame) -> DataFrame:
    """:func:`unmet_terms` with ``hits_after_load``, the rows of a later catalog that they match."""
    terms = unmet_terms(requests, catalog)
    found = term_hits(terms, loaded).withColumnRenamed("hits", "hits_after_load")
    return terms.join(found, ["route", "term"], "left").na.fill(0, ["hits_after_load"])


def answer_search_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer every logged request against the stored catalog in bulk."""
    return answer_with_summary(requests, catalog_summary(catalog))


def matching_rows(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each valid search request's matching catalog rows, with its request_id.

    Every kind of search reaches the catalog rows through an equi-join, so the
    work follows the size of the answers. A requested span (s, e) is expanded
    into the year_to values from 1800 to e (bounded by the year range) and
    joined on year_to, then filtered on year_from. Genre and director terms
    are first matched against the catalog's distinct genres and names, then
    joined to the rows carrying them.
    """
    checked = validate_requests(requests).where("valid")
    max_year = checked.agg(F.max("end")).first()[0] or MIN_YEAR
    items = F.array_distinct(F.transform(
        F.filter(decode_json_list("directors"), lambda x: x.isNotNull()), lambda x: F.lower(x)))
    rows = catalog.withColumns({"__g": F.lower("genre"), "__items": items})

    years = checked.where(F.col("route") == "years").select("request_id", "start", "end")
    spans = years.select("start", "end").distinct().select(
        "start", "end", F.explode(F.sequence(F.lit(MIN_YEAR), F.col("end"))).alias("__t"))
    dated = rows.where(F.col("year_to") <= max_year).withColumn("__t", F.greatest("year_to", F.lit(MIN_YEAR)))
    by_span = spans.join(dated, "__t").where(F.col("year_from") >= F.col("start")).drop("__t")
    year_rows = years.join(by_span, ["start", "end"]).drop("start", "end")

    genre_terms = checked.where(F.col("route") == "genre").select("request_id", F.lower("genre").alias("t"))
    genres = rows.where(F.col("__g").isNotNull()).groupBy(F.col("__g").alias("g")).agg(F.count(F.lit(1)).alias("n"))
    pairs = _genre_pairs(genre_terms.select("t").distinct(), genres).select("t", F.col("g").alias("__g"))
    genre_rows = genre_terms.join(pairs, "t").join(rows, "__g").drop("t")

    director_terms = checked.where(F.col("route") == "director").select("request_id", F.lower("director").alias("t"))
    plain = director_terms.where(~_has_wildcard(F.col("t")))
    named = rows.withColumn("t", F.explode_outer("__items")).where(F.col("t").isNotNull())
    plain_rows = plain.join(named, "t").drop("t")
    wild = director_terms.where(_has_wildcard(F.col("t")))
    sets = _wild_item_sets(wild.select("t").distinct(), rows.select("__items").distinct(), "__items")
    wild_rows = wild.join(sets, "t").join(rows, "__items").drop("t")
    out = year_rows.unionByName(genre_rows).unionByName(plain_rows).unionByName(wild_rows)
    return out.drop("__g", "__items")


def request_outcomes_by_day(requests: DataFrame) -> DataFrame:
    """Requests and rejections per UTC day and route."""
    spark = requests.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    checked = validate_requests(requests).join(requests.select("request_id", "asked_at"), "request_id")
    day = F.to_date(F.to_utc_timestamp("asked_at", zone)).alias("day")
    return checked.groupBy(day, "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(~F.col("valid"), 1)).alias("rejected")
    )


def top_search_terms(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most asked valid terms per route (genre, director), folded to trimmed lower case.

    Ties at the cut are broken by the term in code-point order.
    """
    checked = validate_requests(requests).where("valid")
    terms = checked.where(F.col("route").isin("genre", "director")).select(
        "route", F.lower(strip_space(F.coalesce("genre", "director"))).alias("term")
    )
    counts = terms.groupBy("route", "term").agg(F.count(F.lit(1)).alias("requests"))
    order = Window.partitionBy("route").orderBy(F.col("requests").desc(), F.col("term"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
