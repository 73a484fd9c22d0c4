"""Loading drops, the snapshot store and the refresh jobs."""

from __future__ import annotations

import csv
import os
import threading
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from marquee.operators.columns import conform_schema, upsert_by_key
from marquee.plans.listing import clean_catalog, incoming_catalog_rows, with_landing, without_replaced
from marquee.plans.load import catalog_as_of, changes_nothing, load_catalog, load_tables, merge_by_landing
from marquee.schema import CATALOG_SCHEMA, LISTING_FIELDS

T0 = 1_700_000_000


def write_drop(folder: str, drop_id: int, landed: int, rows: list[list]) -> None:
    """Write one listing file the way a feed delivers it, stamped with its landing time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{drop_id}.csv")
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerow([None, "MOVIES", "YEAR", "GENRE", "RATING", "ONE-LINE", "STARS", "VOTES", "RunTime", "Gross"])
        writer.writerows(rows)
    os.utime(path, (landed, landed))


def record(row_no, title, rating="7.0", directors="Ada"):
    return [row_no, title, "(2001)", "\nDrama ", rating, 'A "quoted"\nplot', f"Director:{directors}|Stars:Bo",
            "1,000", "90", "$1.5M"]


def titles(df):
    return {r.movies: r for r in df.collect()}


def test_combined_load_equals_applying_drops_one_by_one(spark, data_dir):
    tables = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{tables}/listing_rows.parquet")
    drops = spark.read.parquet(f"{tables}/listing_drops.parquet")
    stored = spark.read.parquet(f"{tables}/stored_catalog.parquet")
    combined = load_tables(rows, drops, stored)

    catalog = conform_schema(stored)
    order = drops.orderBy("landed_at", "drop_id").select("drop_id").collect()
    for drop in order:
        incoming = clean_catalog(rows.where(F.col("drop_id") == drop.drop_id)).drop("drop_id")
        catalog = upsert_by_key(catalog, incoming, "movies").checkpoint()
    assertDataFrameEqual(combined, catalog)


def test_later_landing_file_wins_and_header_goes(spark, scratch):
    landing, catalog = f"{scratch}/landing", f"{scratch}/catalog"
    write_drop(landing, 1, T0, [record("9", "A", "9.0"), record("1", " B ", "1.0"), record("n/a", "C")])
    write_drop(landing, 2, T0 + 60, [record("1", "A", "2.0"), record("5", "D", "5.0"), record("6", "D", "6.0")])
    out = titles(load_catalog(spark, landing, catalog))
    assert set(out) == {"A", " B ", "D"}
    assert out["A"].rating == 2.0 and out["D"].rating == 6.0
    assert out["A"].plot == 'A "quoted"plot' and out["A"].genre == "Drama"
    assert out["A"].directors == ["Ada"] and out["A"].votes is None and out["A"].gross == 1500000.0


def test_rerun_changes_nothing_and_edits_are_followed(spark, scratch):
    landing, catalog = f"{scratch}/landing", f"{scratch}/catalog"
    write_drop(landing, 1, T0, [record("1", "A", "3.0")])
    first = load_catalog(spark, landing, catalog)
    assertDataFrameEqual(load_catalog(spark, landing, catalog), first)
    write_drop(landing, 1, T0, [record("1", "A", "4.0")])
    assert titles(load_catalog(spark, landing, catalog))["A"].rating == 4.0


def test_catalog_as_of_before_every_landing_is_the_base(spark, scratch):
    landing, catalog = f"{scratch}/landing", f"{scratch}/catalog"
    write_drop(landing, 1, T0, [record("1", "A")])
    write_drop(landing, 2, T0 + 100, [record("1", "B")])
    load_catalog(spark, landing, catalog)
    early = catalog_as_of(spark, landing, catalog, datetime.fromtimestamp(T0 - 1, tz=timezone.utc))
    assert early.count() == 0
    middle = catalog_as_of(spark, landing, catalog, datetime.fromtimestamp(T0 + 50, tz=timezone.utc))
    assert set(titles(middle)) == {"A"}


def test_reapplying_the_last_drop_changes_nothing(spark, data_dir):
    from marquee.plans.listing import with_landing
    from marquee.plans.load import apply_records

    tables = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{tables}/listing_rows.parquet")
    drops = spark.read.parquet(f"{tables}/listing_drops.parquet")
    loaded = load_tables(rows, drops, spark.read.parquet(f"{tables}/stored_catalog.parquet")).checkpoint()
    last = drops.orderBy(F.col("landed_at").desc(), F.col("drop_id").desc()).limit(1).select("drop_id")
    again = apply_records(loaded, with_landing(rows.join(last, "drop_id", "left_semi"), drops))
    assertDataFrameEqual(again, loaded)


def test_reload_without_checkpoint_folder_sees_edited_and_new_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    landing, catalog = f"{scratch}/landing", f"{scratch}/catalog"
    write_drop(landing, 1, T0, [record("1", "Glass Harbour", "3.0")])
    load_catalog(spark, landing, catalog)
    write_drop(landing, 1, T0, [record("1", "Glass Harbour", "4.0")])
    write_drop(landing, 2, T0 + 5, [record("1", "Tin Orchard")])
    out = titles(load_catalog(spark, landing, catalog))
    assert set(out) == {"Glass Harbour", "Tin Orchard"} and out["Glass Harbour"].rating == 4.0


def test_loading_an_older_folder_keeps_the_later_landing_time(spark, scratch):
    catalog = f"{scratch}/catalog"
    write_drop(f"{scratch}/late", 2, T0 + 100, [record("1", "Salt Road")])
    write_drop(f"{scratch}/early", 1, T0, [record("1", "Glass Harbour")])
    load_catalog(spark, f"{scratch}/late", catalog)
    load_catalog(spark, f"{scratch}/early", catalog)
    before = catalog_as_of(spark, f"{scratch}/early", catalog, datetime.fromtimestamp(T0 + 50, tz=timezone.utc))
    assert set(titles(before)) == {"Glass Harbour"}


def test_changes_nothing_tells_what_a_merge_would_do(spark):
    early, late = datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc)

    def rows(*some):
        frame = spark.createDataFrame(list(some), "movies STRING, rating DOUBLE, plot STRING, landed_at TIMESTAMP, drop_id LONG")
        missing = [f for f in CATALOG_SCHEMA.fields if f.name not in frame.columns]
        return frame.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])

    old, new = ("Glass Harbour", 1.0, None, early, 1), ("Glass Harbour", 2.0, None, late, 2)
    untitled = (None, None, "x", None, None)
    other = ("Salt Road", None, None, None, None)
    cases = [([old, other], old), ([new], old), ([old], new), ([old, old], old), ([other], old), ([old, new], old),
             ([untitled, untitled], (None, None, "x", early, 1)), ([(None, None, "x", early, 1)], (None, None, "x", early, 1)),
             ([(None, None, "x", late, 2)], (None, None, "y", early, 1)), ([(None, None, "x", early, 1)], (None, None, "y", late, 2)),
             ([old], ("Glass Harbour", 1.0, "y", early, 1)), ([old, other], ("Salt Road", None, None, early, 1))]
    for stored, incoming in cases:
        before, after = rows(*stored), merge_by_landing(rows(*stored), rows(incoming))
        same = before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
        assert changes_nothing(before, rows(incoming)) == same, (stored, incoming)


def test_replaced_records_go_before_the_ranking(spark, data_dir):
    tables = f"{data_dir}/odd"
    records = with_landing(*[spark.read.parquet(f"{tables}/{name}.parquet") for name in ("listing_rows", "listing_drops")])
    assertDataFrameEqual(incoming_catalog_rows(without_replaced(records)), incoming_catalog_rows(records))

    texts = [name for name in LISTING_FIELDS if name not in ("row_no", "movies")]
    title = F.when(F.col("id") % 7 > 0, F.concat(F.lit("Title "), F.col("id") % 7))
    many = spark.range(7000).select(
        F.col("id").cast("string").alias("row_no"), title.alias("movies"), *[F.lit("x").alias(name) for name in texts],
        (F.col("id") % 100).alias("drop_id"), F.timestamp_seconds(F.col("id") % 50).alias("landed_at"))
    assert 7 <= without_replaced(many).count() < 20
    assertDataFrameEqual(incoming_catalog_rows(without_replaced(many)), incoming_catalog_rows(many))
