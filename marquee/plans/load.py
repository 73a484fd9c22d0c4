"""Loading listing drops into the stored catalog.

A load applies every drop in landing order: each title takes all its columns
from the last drop that carries it, other titles keep their stored rows and
nothing is deleted. Applying the drops one after another would rewrite the
catalog once per drop; instead the latest record per title is found in one
ranking over all drops, and the catalog is upserted once. The result is the
same, since a later drop always overrides an earlier one for the titles it
carries.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import list_to_json
from marquee.operators.audit import drop_manifest_check, quarantine_listing_rows
from marquee.operators.columns import conform_schema, upsert_by_key
from marquee.plans.listing import incoming_catalog_rows, with_landing, without_replaced
from marquee.schema import CATALOG_COLUMNS, STORED_SCHEMA
from marquee.sources.csv import read_listing_files
from marquee.sources.store import ORIGIN, CatalogStore, SnapshotFolder, StaleBase, merge_by_landing


def as_utc(moment: datetime) -> datetime:
    """A datetime with a time zone; naive values are taken as UTC."""
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def apply_records(base: DataFrame, records: DataFrame) -> DataFrame:
    """The catalog after applying listing records (with ``landed_at``) to ``base``.

    The incoming rows feed both the anti-join and the union of the upsert.
    With a checkpoint folder on the session they are written there first, so
    the raw records are ranked once; nothing stays in the executors' cache.
    """
    incoming = incoming_catalog_rows(records)
    if incoming.sparkSession.sparkContext.getCheckpointDir():
        incoming = incoming.checkpoint()
    return upsert_by_key(base, incoming, "movies")


def changes_nothing(stored: DataFrame, incoming: DataFrame) -> bool:
    """Whether ``merge_by_landing`` would return the stored rows as they are, repeated rows included.

    Rows are compared by origin and a digest of their content, so whole rows are not moved.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CATALOG_COLUMNS)), 256)).alias("digest")
    old, new = (rows.select("movies", F.struct(*ORIGIN, digest).alias(name)) for rows, name in ((stored, "old"), (incoming, "new")))
    titles = old.unionByName(new, allowMissingColumns=True).groupBy("movies").agg(
        F.max("new").alias("new"), F.min("old").alias("first"), F.max("old").alias("last"), F.count("old").alias("rows"))
    origin = {name: F.struct(*[F.col(name)[field] for field in ORIGIN]) for name in ("new", "first", "last")}
    same = F.when(origin["last"] > origin["new"], origin["first"] > origin["new"]).otherwise((F.col("rows") == 1) & (F.col("last") == F.col("new")))
    return titles.where(F.col("new").isNotNull() & ((F.col("rows") == 0) | ~same)).isEmpty()


def commit_records(store: CatalogStore, records: DataFrame, skip_unchanged: bool = False) -> int:
    """Apply listing records (with ``landed_at``) to the store's newest snapshot and commit the next one.

    If another writer commits meanwhile, the records are merged again with
    its snapshot. With ``skip_unchanged`` a load that changes no row commits
    nothing. Returns the number of the newest snapshot.
    """
    incoming = incoming_catalog_rows(without_replaced(records), keep=tuple(ORIGIN)).persist()
    try:
        while True:
            base = store.create_if_absent()
            before = store.read_with_origin(base)
            if skip_unchanged and changes_nothing(before, incoming):
                return base
            try:
                return store.commit(merge_by_landing(before, incoming), base)
            except StaleBase:
                continue
    finally:
        incoming.unpersist()


def add_records(store: CatalogStore, records: DataFrame, compare: bool = True) -> int:
    """Apply listing records (with ``landed_at``) as a snapshot that holds only the rows they bring.

    Made for few records and a large catalog, which is not rewritten. Records
    that change no row add nothing; without ``compare`` the catalog is not
    read to find out. Returns the number of the newest snapshot.
    """
    incoming = incoming_catalog_rows(records, keep=tuple(ORIGIN)).coalesce(max(1, records.rdd.getNumPartitions()))
    if not compare:
        return store.add(incoming)
    incoming.persist()
    try:
        base = store.create_if_absent()
        return base if changes_nothing(store.read_with_origin(base), incoming) else store.add(incoming)
    finally:
        incoming.unpersist()


def load_tables(rows: DataFrame, drops: DataFrame, stored: DataFrame) -> DataFrame:
    """The catalog after loading listing records of known drops into old-store rows."""
    return apply_records(conform_schema(stored), with_landing(rows, drops))


def landing_records(spark: SparkSession, landing_dir: str, landed_before: datetime | None = None) -> DataFrame:
    """Records of the landing folder's files, optionally only those landed before a time.

    The time filter is on file metadata, so files landed later are not read.
    """
    records = read_listing_files(spark, landing_dir)
    if landed_before is not None:
        records = records.where(F.col("landed_at") < F.lit(as_utc(landed_before)))
    return records


def load_catalog(spark: SparkSession, landing_dir: str, catalog_dir: str, landed_before: datetime | None = None,
                 store: CatalogStore | None = None, skip_unchanged: bool = False) -> DataFrame:
    """Load every file of a landing folder into the catalog and commit a new snapshot.

    The catalog is created empty when absent. Every run reads the folder's
    current files, so a run over unchanged files changes nothing and edited
    files are followed. A failed run leaves the previous snapshot current.
    Returns the rows of the new snapshot. Passing a ``store`` lets its owner
    later prune the snapshots it wrote; ``skip_unchanged`` commits nothing when
    no row differs.
    """
    store = store or CatalogStore(spark, catalog_dir)
    return store.read(commit_records(store, landing_records(spark, landing_dir, landed_before), skip_unchanged))


def catalog_as_of(spark: SparkSession, landing_dir: str, catalog_dir: str, moment: datetime) -> DataFrame:
    """The catalog as it stood after the loads of files that landed before ``moment``.

    Starts from the newest snapshot without a row that landed later and
    applies the files landed before ``moment``; reapplying files the snapshot
    already holds changes nothing.
    """
    base = CatalogStore(spark, catalog_dir).read_as_of(as_utc(moment))
    incoming = incoming_catalog_rows(landing_records(spark, landing_dir, moment), keep=tuple(ORIGIN))
    return merge_by_landing(base, incoming).select(*CATALOG_COLUMNS)


def load_verified(store: CatalogStore, rows: DataFrame, drops: DataFrame, apart_dir: str) -> DataFrame:
    """Load only delivered files whose declared record count holds, and return the new catalog.

    Every file is checked before anything is loaded. Files that fail, or
    declare no count, are held back whole: ``apart_dir/held`` lists them with
    declared and actual counts. ``apart_dir/unusable`` has all records without
    a valid id, with the reason.
    """
    checked = drops.join(drop_manifest_check(drops, rows), "drop_id").select("drop_id", "landed_at", "file_name", drops["declared_rows"], "actual_rows", "matches")
    checked.where(~F.col("matches")).drop("matches").write.parquet(f"{apart_dir}/held")
    quarantine_listing_rows(rows).write.parquet(f"{apart_dir}/unusable")
    return store.read(commit_records(store, with_landing(rows, checked.where("matches"))))


def export_to_old_layout(rows: DataFrame, drops: DataFrame, stored: DataFrame, published: SnapshotFolder) -> DataFrame:
    """Publish the catalog after all loads in the old store's layout, and return it as published.

    Rows of titles that no file carries stay exactly as stored. The table is
    written as a whole; readers take the newest complete one, so a failed
    export leaves the one before readable.
    """
    loaded = incoming_catalog_rows(with_landing(rows, drops)).withColumns({
        "stars": list_to_json("stars"), "directors": list_to_json("directors"), "runtime": F.col("runtime").cast("string")})
    number = published.write(upsert_by_key(stored.select(*CATALOG_COLUMNS), loaded, "movies"))
    return published.spark.read.schema(STORED_SCHEMA).parquet(published.path(number))
