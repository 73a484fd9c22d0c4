"""One record per work out of all listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.fields import strip_space
from marquee.operators.columns import conform_schema
from marquee.plans.listing import clean_free_text, typed_rows, valid_records, with_landing
from marquee.schema import CATALOG_SCHEMA, LISTING_FIELDS

_AGE = ("landed_at", "drop_id", "id")


def consolidated_works(rows: DataFrame, drops: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge stored rows and listing records per work, each column taking its newest known value.

    A work is a title, trimmed and lower-cased, with its first year; rows
    without a title are left out. NULL and empty text are no known values.
    Stored rows are the oldest, listing records are ordered by landing, drop
    and id; among equally old ones the greatest value wins. Everything happens
    in one aggregation, so a title with a large share of the rows is reduced
    before it is shuffled.
    """
    records = valid_records(with_landing(rows, drops).select("landed_at", "drop_id", *LISTING_FIELDS)).where("movies is not null")
    listed = typed_rows(clean_free_text(records), keep=_AGE)
    ageless = [F.lit(None).cast(listed.schema[name].dataType).alias(name) for name in _AGE]
    known = conform_schema(stored).where("movies is not null").select(*ageless, "*").unionByName(listed)

    def newest(field: T.StructField):
        value = F.col(field.name)
        usable = value.isNotNull() & (value != "") if isinstance(field.dataType, T.StringType) else value.isNotNull()
        return F.max(F.when(usable, F.struct(*_AGE, value.alias("value"))))["value"].alias(field.name)

    merged = known.groupBy(F.lower(strip_space("movies")).alias("work"), F.col("year_from").alias("_year")).agg(
        *[newest(f) for f in CATALOG_SCHEMA.fields if f.name != "year_from"], F.count(F.lit(1)).alias("records"))
    columns = [F.col("_year").alias("year_from") if f.name == "year_from" else F.col(f.name) for f in CATALOG_SCHEMA.fields]
    return merged.select("work", *columns, "records")
