"""From raw listing records to typed catalog rows.

Listing records carry the ten text fields of a listing file plus ``drop_id``,
the file they came in. Loads that know when each file landed also carry
``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import clean_text, parse_credits, parse_millions, to_double, to_int, year_span
from marquee.operators.columns import drop_invalid_ids, keep_first_per_key
from marquee.schema import CATALOG_COLUMNS, LISTING_FIELDS

FREE_TEXT = ("genre", "one_line", "stars")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer partitions than cores.

    A small table stored as a single row group is scanned by one task; the
    row-wise parsing that follows is CPU-bound, so spreading it pays for the
    extra exchange. Large inputs already have more partitions than cores and
    pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def is_header(row_no: str = "row_no", movies: str = "movies"):
    """True for a header record: no row number and the title field reads ``MOVIES``."""
    return F.col(row_no).isNull() & F.coalesce(F.col(movies) == "MOVIES", F.lit(False))


def valid_records(rows: DataFrame) -> DataFrame:
    """Records whose row number gives an integer id; the id replaces ``row_no``."""
    return drop_invalid_ids(rows)


def clean_free_text(rows: DataFrame) -> DataFrame:
    """Delete line feeds and trim spaces in the genre, synopsis and credits fields."""
    return rows.withColumns({name: clean_text(name) for name in FREE_TEXT if name in rows.columns})


def typed_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse cleaned records (one per title) into the catalog's typed columns.

    ``keep`` names extra columns, such as ``drop_id``, placed before the
    catalog columns.
    """
    year_from, year_to = year_span("year")
    directors, stars = parse_credits("stars")
    parsed = {
        "movies": F.col("movies"),
        "year_from": year_from,
        "year_to": year_to,
        "genre": F.col("genre"),
        "rating": to_double("rating"),
        "plot": F.col("one_line"),
        "stars": stars,
        "directors": directors,
        "votes": to_int("votes"),
        "runtime": to_int("runtime"),
        "gross": parse_millions("gross"),
    }
    return records.select(*keep, *[parsed[name].alias(name) for name in CATALOG_COLUMNS])


CONTENT = [name for name in LISTING_FIELDS if name != "row_no"]


def tie_break() -> list[tuple[str, str]]:
    """Trailing sort keys that make the choice among records with equal ids repeatable.

    Records that tie on every earlier key are ordered by their content (NULLs
    first), so every run, and every order of the input, keeps the same
    record. Spark compares these keys only for rows that tie on the earlier
    keys, so they cost nothing otherwise.
    """
    return [(name, "asc") for name in CONTENT]


def clean_catalog(rows: DataFrame) -> DataFrame:
    """Typed catalog rows, one per drop and exact title.

    Within each drop, records without a valid id go and, per exact title
    (NULL is one title), the record with the highest id is kept. Cleaning
    never changes the title or the id, so the free text is cleaned and the
    fields are parsed only for the surviving records.
    """
    records = valid_records(rows.select("drop_id", *LISTING_FIELDS))
    latest = keep_first_per_key(records, ["drop_id", "movies"], [("id", "desc")] + tie_break())
    return typed_rows(clean_free_text(latest), keep=("drop_id",))


def with_landing(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """Records of known drops with the time their file landed."""
    return rows.join(drops.select("drop_id", "landed_at"), "drop_id", "inner")


def latest_record_per_title(records: DataFrame) -> DataFrame:
    """Per exact title, the valid raw record that a combined load applies last.

    ``records`` are listing records with ``landed_at``. The winner comes from
    the latest-landing drop (ties by the greatest ``drop_id``) and, within it,
    has the highest id; remaining ties are broken by content (``tie_break``).
    Applying every drop in landing order leaves each title with exactly this
    record, so one ranking replaces a chain of upserts.
    """
    valid = valid_records(records.select("drop_id", "landed_at", *LISTING_FIELDS))
    latest = keep_first_per_key(
        valid, ["movies"], [("landed_at", "desc"), ("drop_id", "desc"), ("id", "desc")] + tie_break()
    )
    return latest.select(
        "movies", "drop_id", "landed_at", "id", "year", "genre", "rating", "one_line", "stars", "votes",
        "runtime", "gross",
    )


#: Bits that mark the records which ``without_replaced`` keeps (8 MB), and how many of them one row holds.
MARKS, MARKS_PER_ROW = 1 << 26, 1 << 15


def without_replaced(records: DataFrame) -> DataFrame:
    """Listing records without most of those that ``latest_record_per_title`` passes over anyway.

    Texts are long and most titles come in several files. So each title's last
    file and id are found first, from these columns alone, and marked by hash
    in a bitmap that every task gets. A record without a mark is surely
    replaced; the few others that share a mark do no harm. The records are
    read twice, but only about one for each title is shuffled with its texts.
    """
    order = {"landed_at": F.col("landed_at"), "drop_id": F.col("drop_id"), "id": to_int("row_no")}
    place = F.pmod(F.xxhash64("movies", *order.values()), F.lit(MARKS))
    last = records.select("movies", *[c.alias(name) for name, c in order.items()]).where("id IS NOT NULL") \
        .groupBy("movies").agg(F.max(F.struct(*order)).alias("last"))
    kept = last.select(F.pmod(F.xxhash64("movies", *[F.col("last")[name] for name in order]), F.lit(MARKS)).alias("place"))
    marks = kept.groupBy(F.floor(F.col("place") / MARKS_PER_ROW).alias("_row")).agg(
        F.bitmap_construct_agg(F.col("place") % MARKS_PER_ROW).alias("_marks"))
    at = F.col("_place") % MARKS_PER_ROW
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = records.withColumn("_place", place).withColumn("_row", F.floor(F.col("_place") / MARKS_PER_ROW))
    return placed.join(F.broadcast(marks), "_row").where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*records.columns)


def incoming_catalog_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalog rows, unique by title, that a combined load of these records applies, with the columns ``keep``."""
    return typed_rows(clean_free_text(latest_record_per_title(records)), keep)
