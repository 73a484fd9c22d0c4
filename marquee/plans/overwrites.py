"""Titles that a late delivery set back to an older export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import keep_first_per_key
from marquee.plans.listing import clean_free_text, tie_break, typed_rows, valid_records
from marquee.schema import CATALOG_COLUMNS, LISTING_FIELDS


def stale_overwrites(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """One row per title whose last loaded file was exported before another file that carries it.

    ``changed`` names the catalog columns in which the two files differ. The
    titles are found from ids and times alone; only their records in the two
    files are then read whole and parsed. Titles that are NULL, and files that
    ``drops`` doesn't list, are left out.
    """
    times = drops.select("drop_id", "landed_at", "exported_at")
    carried = valid_records(rows.select("drop_id", "row_no", "movies").where("movies is not null")).join(times, "drop_id")
    stale = carried.groupBy("movies").agg(
        F.max(F.struct("landed_at", "drop_id", "exported_at")).alias("loaded"),
        F.max(F.struct("exported_at", "landed_at", "drop_id")).alias("newest"),
    ).where("newest.exported_at > loaded.exported_at")

    files = F.explode(F.array("loaded.drop_id", "newest.drop_id"))
    records = valid_records(rows.select("drop_id", *LISTING_FIELDS)).join(stale.withColumn("drop_id", files), ["drop_id", "movies"])
    last = keep_first_per_key(records, ["drop_id", "movies"], [("id", "desc")] + tie_break())
    versions = typed_rows(clean_free_text(last), keep=("drop_id", "loaded", "newest"))

    values = F.struct(*CATALOG_COLUMNS[1:])
    both = versions.groupBy("movies", "loaded", "newest").agg(
        F.max(F.when(F.col("drop_id") == F.col("loaded.drop_id"), values)).alias("_now"),
        F.max(F.when(F.col("drop_id") == F.col("newest.drop_id"), values)).alias("_better"))
    differing = [F.when(~F.col(f"_now.{name}").eqNullSafe(F.col(f"_better.{name}")), F.lit(name)) for name in CATALOG_COLUMNS[1:]]
    return both.select(
        "movies", F.col("loaded.drop_id").alias("loaded_drop_id"), F.col("loaded.exported_at").alias("loaded_exported_at"),
        F.col("newest.drop_id").alias("newest_drop_id"), F.col("newest.exported_at").alias("newest_exported_at"),
        F.array_compact(F.array(*differing)).alias("changed"))
