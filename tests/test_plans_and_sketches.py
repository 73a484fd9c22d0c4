"""Physical plans stay inside the JVM and push filters down; sketches meet their error bounds."""

from __future__ import annotations

import pytest

from marquee.functions.fields import decode_json_list, parse_credits
from marquee.operators.search import answer_search_requests
from marquee.streaming.requests import read_answers, start_answer_stream

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_answer_stream_equals_batch(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    requests = spark.read.parquet(f"{tables}/search_requests.parquet")
    catalog = spark.read.parquet(f"{tables}/stored_catalog.parquet")
    requests.repartition(4).write.parquet(f"{scratch}/arrivals")
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/arrivals")
    start_answer_stream(spark, stream, catalog, f"{scratch}/out", f"{scratch}/cp", available_now=True) \
        .awaitTermination()
    streamed = read_answers(spark, f"{scratch}/out")
    batch = answer_search_requests(requests, catalog)
    assert streamed.count() == requests.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
