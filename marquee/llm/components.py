"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def _pulled(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: the larger ones, or the smaller ones and the node itself."""
    if larger_only:
        links = links.union(links.select("low", "high").toDF("high", "low"))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high").withColumn("least", F.least("least", "high"))
    if larger_only:
        tied = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        tied = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("high", F.col("least").alias("low")))
    return tied.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node but the smallest ones.

    ``links`` has two columns of numbers; order, repeats and links of a node
    with itself don't matter. Alternating star operations leave one link per
    node after a few rounds, however long the chains are.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    seen = None
    while True:
        links = stored(_pulled(_pulled(links, True), False))
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.sum(F.xxhash64("low", "high") % 1_000_003)).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
