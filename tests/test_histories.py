"""Histories of titles and loads, checked loads, exports and connections between people."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual
from marquee.plans.history import  title_history
from marquee.plans.works import consolidated_works
from marquee.schema import LISTING_FIELDS, STORED_SCHEMA

ROWS = "drop_id BIGINT, " + ", ".join(f"{name} STRING" for name in LISTING_FIELDS)
DROPS = "drop_id BIGINT, file_name STRING, landed_at TIMESTAMP, declared_rows INT"


def day(number: int) -> datetime:
    return datetime(2024, 1, number, tzinfo=timezone.utc)


def record(drop, row_no, title, rating="7.0", year="(2001)", genre="Drama"):
    return (drop, row_no, title, year, genre, rating, "A plot", "Director:Ada|Star:Bo", "10", "90", None)


def stored_row(title, rating=7.0, votes=10):
    return (title, 2001, 2001, "Drama", rating, "A plot", '["Bo"]', '["Ada"]', votes, "90", None)


@pytest.fixture()
def tables(spark):
    """Four files: 1 brings A as stored and B; 2 and 3 land together; 4 repeats 3 and has one record too few."""
    rows = spark.createDataFrame([
        record(1, "1", "A"), record(1, "2", "B"), record(1, "x", "C"),
        record(2, "1", "A", "1.0"), record(3, "1", "A", "2.0"), record(3, "2", None), record(4, "1", "A", "2.0"), record(4, "2", None),
    ], ROWS)
    drops = spark.createDataFrame([(1, "a", day(1), 3), (2, "b", day(2), 1), (3, "c", day(2), 2), (4, "c", day(3), 3), (5, "e", day(4), None)], DROPS)
    stored = spark.createDataFrame([stored_row("A"), stored_row("Old"), stored_row(None, votes=1), stored_row(None, votes=2)], STORED_SCHEMA)
    return rows, drops, stored


def test_versions_end_where_the_next_one_starts(spark, tables):
    got = {(r.movies, r.rating, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in title_history(*tables).collect()}
    assert got == {("A", 7.0, None, 2), ("A", 2.0, 2, None), ("B", 7.0, 1, None), ("Old", 7.0, None, None)}


def test_versions_at_a_time_are_the_catalog_of_that_time(spark, data_dir):
    from marquee.plans.listing import with_landing
    from marquee.plans.load import apply_records
    from marquee.operators.columns import conform_schema

    rows, drops, stored = (spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("listing_rows", "listing_drops", "stored_catalog"))
    moment = F.lit(drops.agg(F.percentile_approx("landed_at", 0.6)).first()[0])
    history = title_history(rows, drops, stored).where((F.col("valid_from").isNull() | (F.col("valid_from") < moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment)))
    then = apply_records(conform_schema(stored), with_landing(rows, drops.where(F.col("landed_at") < moment)))
    assertDataFrameEqual(history.drop("valid_from", "valid_to"), then.where("movies is not null"))


def test_each_column_keeps_its_newest_known_value(spark, tables):
    _, drops, stored = tables
    rows = spark.createDataFrame([
        record(1, "1", " a ", "9.0", genre="Comedy"), record(2, "5", "A", None, genre="\n"), record(2, "4", "A", "3.0"),
        record(2, "1", "A", "5.0", year="(1990)"), record(9, "1", "A", "1.0")], ROWS)
    got = {(r.work, r.year_from): r for r in consolidated_works(rows, drops, stored).collect()}
    assert set(got) == {("a", 2001), ("a", 1990), ("old", 2001)}
    work = got["a", 2001]
    assert (work.movies, work.rating, work.genre, work.records) == ("A", 3.0, "Drama", 4)
