"""Schemas of the raw listing, the old store's rows and the catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten text fields of a header-less listing file, in file order.
LISTING_FIELDS = [
    "row_no",
    "movies",
    "year",
    "genre",
    "rating",
    "one_line",
    "stars",
    "votes",
    "runtime",
    "gross",
]

LISTING_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LISTING_FIELDS])

# The catalog: one row per title, in this column order.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("movies", T.StringType(), True),
        T.StructField("year_from", T.IntegerType(), True),
        T.StructField("year_to", T.IntegerType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("plot", T.StringType(), True),
        T.StructField("stars", T.ArrayType(T.StringType()), True),
        T.StructField("directors", T.ArrayType(T.StringType()), True),
        T.StructField("votes", T.IntegerType(), True),
        T.StructField("runtime", T.IntegerType(), True),
        T.StructField("gross", T.DoubleType(), True),
    ]
)

CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# The old store's layout: credit lists as JSON text and runtime as text.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("movies", T.StringType(), True),
        T.StructField("year_from", T.IntegerType(), True),
        T.StructField("year_to", T.IntegerType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("plot", T.StringType(), True),
        T.StructField("stars", T.StringType(), True),
        T.StructField("directors", T.StringType(), True),
        T.StructField("votes", T.IntegerType(), True),
        T.StructField("runtime", T.StringType(), True),
        T.StructField("gross", T.DoubleType(), True),
    ]
)
