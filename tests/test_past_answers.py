"""Answers of past searches, compared with answers from a catalog rebuilt for every landing."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.fields import list_to_json
from marquee.operators.search import answer_search_requests
from marquee.plans.load import load_tables
from marquee.plans.past_answers import blocks_of_run, blocks_with


def rebuilt_answers(requests, rows, drops, stored, every):
    """Answers from a catalog rebuilt for every so many stretches between landings, from the last one back."""
    landings = sorted(r[0] for r in drops.select("landed_at").distinct().collect())
    answers = set()
    for start, end in list(zip([None, *landings], [*landings, None]))[::-every]:
        # a request at the instant of a landing still sees the catalog before it
        asked = requests.where((F.lit(True) if start is None else F.col("asked_at") > start) & (F.lit(True) if end is None else F.col("asked_at") <= end))
        if asked.isEmpty():
            continue
        landed = drops.where(F.lit(False) if start is None else F.col("landed_at") <= start)
        catalog = load_tables(rows, landed, stored).withColumns({"directors": list_to_json("directors"), "rating": F.round("rating", 6)})
        answers |= {tuple(r) for r in answer_search_requests(asked, catalog.checkpoint()).collect()}
    return answers


def test_a_number_lies_in_one_block_of_a_run_exactly_if_it_lies_in_the_run(spark):
    runs = spark.range(17).select(F.col("id").alias("start")).join(spark.range(17).select(F.col("id").alias("end")), F.expr("start <= end"))
    numbers = spark.range(16).select(F.col("id").alias("number"), blocks_with(F.col("id"), 4).alias("holding"))
    common = F.size(F.array_intersect(blocks_of_run(F.col("start"), F.col("end"), 4), "holding"))
    wrong = runs.join(numbers, F.lit(True)).where(common != F.col("number").between(F.col("start"), F.col("end") - 1).cast("int"))
    assert wrong.isEmpty()
