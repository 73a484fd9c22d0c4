"""How the catalog changed over time: versions of titles, and what each load did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.columns import conform_schema, keep_first_per_key
from marquee.plans.listing import clean_free_text, tie_break, typed_rows, valid_records, with_landing
from marquee.plans.load import commit_records
from marquee.schema import CATALOG_COLUMNS, LISTING_FIELDS
from marquee.sources.store import CatalogStore, SnapshotFolder

_VALUES = CATALOG_COLUMNS[1:]
_ORDER = ("landed_at", "drop_id")
LOAD_SCHEMA = "snapshot BIGINT, drop_id BIGINT, latest_landing TIMESTAMP, rows BIGINT, inserted BIGINT, updated BIGINT"


def _applied(base: DataFrame, records: DataFrame, moment: tuple[str, ...]) -> DataFrame:
    """Catalog rows in the order they were applied to their titles, the rows of ``base`` first.

    Of the records of a title at one ``moment`` the one applied last counts.
    ``stored`` is the number of base rows of the title, ``first`` marks the
    first row that a file brought and ``same`` whether the row has the values
    of the one before it.
    """
    records = valid_records(records.select(*_ORDER, *LISTING_FIELDS))
    last = keep_first_per_key(records, [*moment, "movies"], [("drop_id", "desc"), ("id", "desc")] + tie_break())
    rows = typed_rows(clean_free_text(last), keep=_ORDER)
    unmoved = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in _ORDER]
    by_title = Window.partitionBy("movies").orderBy(*[F.col(name).asc_nulls_first() for name in _ORDER])
    values = F.struct(*_VALUES)
    return base.select(*unmoved, *CATALOG_COLUMNS).unionByName(rows).withColumns({
        "stored": F.count(F.when(F.col("landed_at").isNull(), 1)).over(by_title),
        "first": F.col("landed_at").isNotNull() & F.lag("landed_at").over(by_title).isNull(),
        "same": F.lag(values).over(by_title).eqNullSafe(values),
    })


def catalog_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Every row that the catalog has held, with the time span in which it was current.

    ``records`` are listing records with their landing time, applied to the rows
    of the old store. Rows of the NULL title are versions of one title.
    """
    applied = _applied(conform_schema(stored), records, ("landed_at",))
    starts = F.col("landed_at").isNull() | ~F.col("same") | (F.col("first") & (F.col("stored") > 1))
    ends = F.expr("lead(landed_at) IGNORE NULLS OVER (PARTITION BY movies ORDER BY landed_at ASC NULLS FIRST)")
    return applied.where(starts).select("movies", F.col("landed_at").alias("valid_from"), ends.alias("valid_to"), *_VALUES)


def title_history(rows: DataFrame, drops: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each non-NULL title with the time span in which it was current.

    The stored rows come first, with ``valid_from`` NULL; current versions have
    ``valid_to`` NULL. A file starts a version when it brings a new title or
    changes a column of a known one. Files that landed at the same instant
    count as one change. Several stored rows of a title all end at the first
    file that carries it.
    """
    return catalog_versions(stored.where("movies is not null"), with_landing(rows, drops).where("movies is not null"))


def load_effects(base: DataFrame, records: DataFrame) -> DataFrame:
    """Per drop with valid records: titles inserted and updated, and rows added to the catalog.

    ``base`` is the catalog before the first of these drops. A title whose rows
    change in number or in any column counts as updated. NULL titles only
    count as rows.
    """
    applied = _applied(base, records, ("drop_id",)).where("landed_at is not null")
    known = ~F.col("first") | (F.col("stored") > 0)
    titled = F.col("movies").isNotNull()
    changed = ~F.col("same") | (F.col("first") & (F.col("stored") > 1))
    return applied.groupBy("drop_id").agg(
        F.count(F.when(titled & ~known, 1)).alias("inserted"),
        F.count(F.when(titled & known & changed, 1)).alias("updated"),
        F.sum(F.when(F.col("first"), 1 - F.col("stored")).otherwise(0)).alias("added"),
    )


def running_sums(rows: DataFrame, order: tuple[str, ...], sums: dict[str, Column], ranges: int = 64) -> DataFrame:
    """``rows`` with the sum of each expression over all rows up to and including their own.

    ``order`` starts with a timestamp. Rows are summed within ranges of it at
    approximate quantiles, and a table of one row per range adds what came
    before, so no task sorts all rows.
    """
    timed = rows.withColumn("_at", F.unix_micros(order[0]))
    cuts = timed.agg(F.percentile_approx("_at", [i / ranges for i in range(1, ranges)], 1000)).first()[0] or []
    ranged = timed.withColumn("_range", sum((F.when(F.col("_at") > c, 1).otherwise(0) for c in sorted(set(cuts))), F.lit(0)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(*[F.sum(x).alias(name) for name, x in sums.items()])
    before = totals.select("_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({name: F.sum(x).over(within) for name, x in sums.items()}).join(F.broadcast(before), "_range")
    return summed.select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])


def read_load_history(store: CatalogStore) -> DataFrame:
    """One row per load that the catalog has seen, in the order of ``snapshot``.

    The whole history is written anew, beside the catalog, for each snapshot
    and counts only if the snapshot was completed. Pruned ones were.
    """
    written, complete = SnapshotFolder(store.spark, f"{store.root}/loads"), store.committed()
    kept = [n for n in written.committed() if n in complete or n < min(complete, default=0)]
    return store.spark.read.schema(LOAD_SCHEMA).parquet(written.path(kept[-1])) if kept else store.spark.createDataFrame([], LOAD_SCHEMA)


def load_with_history(store: CatalogStore, rows: DataFrame, drops: DataFrame) -> DataFrame:
    """Load all delivered files that the history does not list yet, and return the longer history.

    Every file is one load, also one without records. All are applied in one
    pass and committed as one new catalog snapshot; each gets the numbers that
    it would have had if the loads had run one by one.
    """
    history = read_load_history(store)
    base = store.read(store.create_if_absent())
    new = drops.join(history.select("drop_id"), "drop_id", "left_anti").select("drop_id", "landed_at")
    seen = history.agg(F.coalesce(F.max("snapshot"), F.lit(0)), F.max("latest_landing")).first()
    records = with_landing(rows, new)
    effects = new.join(load_effects(base, records), "drop_id", "left").na.fill(0, ["inserted", "updated", "added"])
    numbered = running_sums(effects, _ORDER, {"snapshot": F.lit(1), "rows": F.col("added")})
    added = numbered.select(
        (F.col("snapshot") + seen[0]).alias("snapshot"), "drop_id", F.greatest("landed_at", F.lit(seen[1]).cast("timestamp")).alias("latest_landing"),
        (F.col("rows") + base.count()).alias("rows"), "inserted", "updated")
    longer = SnapshotFolder(store.spark, f"{store.root}/loads").path(store.next_number())
    history.unionByName(added).write.mode("overwrite").parquet(longer)
    commit_records(store, records)
    return read_load_history(store)
