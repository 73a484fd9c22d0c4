"""Operators on small frames built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from marquee.operators import columns, credits, search


def test_map_columns_in_order_see_earlier_results(spark):
    listing = spark.createDataFrame([("95 min",), ("95",), (None,)], "runtime STRING")
    steps = [("runtime", lambda c: F.regexp_replace(c, " min$", "")), ("runtime", lambda c: F.concat(c, F.lit("'")))]
    assert [r.runtime for r in columns.map_columns(listing, steps).collect()] == ["95'", "95'", None]
    assert columns.map_columns(listing, []).columns == ["runtime"]


def test_rename_columns_ignores_unknown_names(spark):
    listing = spark.createDataFrame([("Salt Road", "A quiet town.", "$1.5M")], "movies STRING, one_line STRING, gross STRING")
    out = columns.rename_columns(listing, {"one_line": "summary", "budget": "cost", "summary": "plot"})
    assert out.columns == ["movies", "plot", "gross"]
    assert out.first().plot == "A quiet town."


def test_cast_columns_gives_null_for_bad_values(spark):
    df = spark.createDataFrame([(" 42 ",), ("7.5",), ("12,345",), ("",), ("3000000000",), (None,)], "v STRING")
    out = columns.cast_columns(df, {"v": "int"})
    assert [r.v for r in out.collect()] == [42, 7, None, None, None, None]
    assert out.schema["v"].dataType.simpleString() == "int"


def test_drop_null_rows_keeps_blank_text(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, " ")], "id BIGINT, name STRING")
    assert sorted(r.id for r in columns.drop_null_rows(df, "name").collect()) == [1, 3]


def test_apply_column_spec_runs_rename_cast_map_filter(spark):
    df = spark.createDataFrame([("1", "\n x "), ("n/a", "y"), ("2", None)], "row_no STRING, g STRING")
    out = columns.apply_column_spec(
        df, not_null="id", functions={"g": F.trim}, casts={"id": "int"}, renames={"row_no": "id"}
    )
    assertDataFrameEqual(out, spark.createDataFrame([(1, "\n x"), (2, None)], "id INT, g STRING"))


def test_lowercase_names(spark):
    header = ["MOVIES", "ONE-LINE", "RunTime", "gross"]
    out = columns.lowercase_names(spark.createDataFrame([("a", "b", "c", "d")], header))
    assert out.columns == ["movies", "one-line", "runtime", "gross"]


def test_keep_first_per_key_orders_by_several_columns(spark):
    listing = spark.createDataFrame(
        [("Salt Road", 7, 12, 5.5), ("Salt Road", 9, 3, 6.5), ("Salt Road", 9, 4, 7.5), (None, 1, 1, 1.5), (None, None, 8, 2.5)],
        "movies STRING, drop_id INT, row_no INT, rating DOUBLE",
    )
    last = columns.keep_first_per_key(listing, ["movies"], [("drop_id", "desc"), ("row_no", "desc")])
    assert {r.movies: r.rating for r in last.collect()} == {"Salt Road": 7.5, None: 1.5}
    mixed = columns.keep_first_per_key(listing.where("movies is not null"), ["movies"], [("drop_id", "desc"), ("row_no", "asc")])
    assert [r.rating for r in mixed.collect()] == [6.5]


def test_keep_first_per_key_rejects_unknown_direction(spark):
    df = spark.createDataFrame([(1, 1)], "k INT, v INT")
    with pytest.raises(ValueError):
        columns.keep_first_per_key(df, ["k"], {"v": "downward"})


def test_keep_first_per_key_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    once = columns.keep_first_per_key(df, ["k"], [("v", "desc")])
    spread = columns.keep_first_per_key(df.repartition(13), ["k"], [("v", "desc")])
    assertDataFrameEqual(once, spread)


def test_upsert_replaces_inserts_and_keeps(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2), (None, 5), (None, 6)], "k STRING, v INT")
    incoming = spark.createDataFrame([("b", None), ("c", 3), (None, 9)], "k STRING, v INT")
    once = columns.upsert_by_key(stored, incoming, "k")
    expected = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), (None, 9)], "k STRING, v INT")
    assertDataFrameEqual(once, expected)
    assertDataFrameEqual(columns.upsert_by_key(once, incoming, "k"), expected)


def test_best_director_counts_each_credit(spark):
    catalog = spark.createDataFrame(
        [(["a", "b"], 8.0), (["a"], 6.0), (["c"], None), (None, 10.0), (["b", "b"], 0.0), ([None, "d"], 1.0)],
        "directors ARRAY<STRING>, rating DOUBLE",
    )
    ratings = {r.director: (r.titles, r.avg_rating) for r in credits.director_ratings(catalog).collect()}
    assert ratings == {"a": (2, 7.0), "b": (3, 8.0 / 3), "d": (1, 1.0)}
    assert [tuple(r) for r in credits.best_director(catalog).collect()] == [("a", 7.0)]


def test_best_director_ties_go_to_smallest_name_and_empty_gives_no_row(spark):
    catalog = spark.createDataFrame([(["b"], 7.0), (["a"], 7.0), (["É"], 7.0)], "directors ARRAY<STRING>, rating DOUBLE")
    assert [r.best_director for r in credits.best_director(catalog).collect()] == ["a"]
    empty = spark.createDataFrame([([], 7.0), (["a"], None)], "directors ARRAY<STRING>, rating DOUBLE")
    assert credits.best_director(empty).count() == 0


def test_best_director_trimmed_merges_padding(spark):
    catalog = spark.createDataFrame([([" Ada "], 9.0), (["Ada"], 1.0), (["Bo"], 6.0), ([" "], 10.0)],
                                    "directors ARRAY<STRING>, rating DOUBLE")
    assert [tuple(r) for r in credits.best_director_trimmed(catalog).collect()] == [("Bo", 6.0)]
    assert [tuple(r) for r in credits.best_director(catalog).collect()] == [(" ", 10.0)]


def test_leaderboard_ranks_share_and_skip(spark):
    catalog = spark.createDataFrame([(["a"], 9.0), (["b"], 9.0), (["c"], 5.0)], "directors ARRAY<STRING>, rating DOUBLE")
    ranks = {r.director: r.rank for r in credits.director_leaderboard(catalog).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_name_variants(spark):
    catalog = spark.createDataFrame([([" Ada", "ada", "Bo"],), (["Ada "],), (["Bo"],)], "directors ARRAY<STRING>")
    rows = [tuple(r) for r in credits.director_name_variants(catalog).collect()]
    assert rows == [("ada", [" Ada", "Ada ", "ada"], 3)]


STORED = "movies STRING, year_from INT, year_to INT, genre STRING, directors STRING"


def test_titles_between_years_is_containment(spark):
    catalog = spark.createDataFrame(
        [("a", 2000, 2010, None, None), ("b", 1999, 2005, None, None), ("c", 2005, 2011, None, None),
         ("d", None, 2005, None, None), ("e", 2009, 2001, None, None)], STORED)
    got = sorted(r.movies for r in search.titles_between_years(catalog, 2000, 2010, current_year=2026).collect())
    assert got == ["a", "e"]
    for bad in [(1799, 2000), (2000, 1999), ("x", 2000), (2000, 2100)]:
        with pytest.raises(ValueError):
            search.titles_between_years(catalog, *bad, current_year=2026)


def test_titles_by_genre_substring_and_wildcards(spark):
    catalog = spark.createDataFrame(
        [("a", 1, 1, "Music", None), ("b", 1, 1, "Musical", None), ("c", 1, 1, "Drama", None),
         ("d", 1, 1, None, None), ("e", 1, 1, "ÉPIQUE", None), ("f", 1, 1, "a\\b", None)], STORED)
    assert sorted(r.movies for r in search.titles_by_genre(catalog, "music").collect()) == ["a", "b"]
    assert sorted(r.movies for r in search.titles_by_genre(catalog, "m_s%l").collect()) == ["b"]
    assert sorted(r.movies for r in search.titles_by_genre(catalog, "épique").collect()) == ["e"]
    assert sorted(r.movies for r in search.titles_by_genre(catalog, "\\").collect()) == ["f"]
    for bad in [None, "", " \t "]:
        with pytest.raises(ValueError):
            search.titles_by_genre(catalog, bad)


def test_titles_by_director_whole_items(spark):
    catalog = spark.createDataFrame(
        [("a", 1, 1, None, '["Ada Li"]'), ("b", 1, 1, None, '["Ada Lin"]'), ("c", 1, 1, None, '[" Ada Li "]'),
         ("d", 1, 1, None, "not json"), ("e", 1, 1, None, None), ("f", 1, 1, None, '["Bo","ADA LI"]')], STORED)
    assert sorted(r.movies for r in search.titles_by_director(catalog, "ada li").collect()) == ["a", "f"]
    assert sorted(r.movies for r in search.titles_by_director(catalog, "ada li_").collect()) == ["b"]


def test_sql_query_binds_parameters(spark):
    catalog = spark.createDataFrame([("a", 1995, 1996, None, None), ("b", 2001, 2002, None, None)], STORED)
    text = "SELECT * FROM movies WHERE year_from >= ? AND year_to <= ?"
    assert [r.movies for r in search.sql_query(spark, catalog, text, [1990, 1999]).collect()] == ["a"]
    assert search.sql_query(spark, catalog, text, [1990, 1999], one=True).count() == 1
    with pytest.raises(LookupError):
        search.sql_query(spark, catalog, text, [1800, 1801], one=True)


@pytest.mark.parametrize("distinct", [1, 5, 700])
def test_rank_descending_equals_brute_force(spark, distinct):
    import random

    rng = random.Random(distinct)
    values = [float(rng.randrange(distinct)) / 7 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = {r.v: r.rank for r in credits.rank_descending(df, "v").collect()}
    want = {v: 1 + sum(1 for w in values if w > v) for v in set(values)}
    assert got == want


def test_leaderboard_of_empty_catalog(spark):
    empty = spark.createDataFrame([], "directors ARRAY<STRING>, rating DOUBLE")
    assert credits.director_leaderboard(empty).count() == 0


@pytest.mark.parametrize("whole", [True, False])
def test_like_pairs_equal_brute_force(spark, whole):
    import random
    import re

    rng = random.Random(7)
    values = sorted({"".join(rng.choice("ab\\c") for _ in range(rng.randrange(0, 6))) for _ in range(300)})
    patterns = ["%", "_", "__", "a%", "%a", "%a%b%", "a_c", "\\%", "%\\_", "b__", "%%", "ab%c", "_b_"]

    def like(value, pattern):
        regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
        if not whole:
            regex = ".*" + regex + ".*"
        return re.fullmatch(regex, value, re.S) is not None

    terms = spark.createDataFrame([(p,) for p in patterns], "t STRING")
    vals = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = {(r.t, r.v) for r in search._like_pairs(terms, vals, whole).collect()}
    want = {(p, v) for p in patterns for v in values if like(v, p)}
    assert got == want
