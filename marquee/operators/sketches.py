"""Approximate answers from mergeable sketches, for catalogs too large to count exactly.

Each sketch is built per task and merged after the shuffle, so one pass over
the data suffices and no task holds more than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; the answers stay within a few
# percent of the exact count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: an estimate of the distinct non-NULL values of a column."""
    return df.agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("bigint").alias(alias))


def approx_distinct_items(df: DataFrame, list_column: str, alias: str) -> DataFrame:
    """One row: an estimate of the distinct non-NULL items of a list column."""
    return approx_distinct(df.select(F.explode_outer(list_column).alias("__item")), "__item", alias)


def approx_quartiles(df: DataFrame, column: str) -> DataFrame:
    """One row: p25, p50 and p75 of a column, each a value present in it; NULLs when empty."""
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return df.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
    )


def top_items(df: DataFrame, list_column: str, name: str, count_name: str, k: int = 10) -> DataFrame:
    """The k most frequent items of a list column with their counts.

    Counts are exact: a two-phase aggregation adds them up per task before
    the shuffle, which is as cheap as a frequency sketch and has no error.
    """
    items = df.select(F.explode_outer(list_column).alias(name)).where(F.col(name).isNotNull())
    counts = items.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(name)).limit(k)
