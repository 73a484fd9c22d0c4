"""Validating and answering search requests as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.search import answer_with_summary, catalog_summary
from marquee.plans.answers import quarantine_requests
from marquee.sources.store import read_batches, write_batch

ANSWER_SCHEMA = "request_id BIGINT, status INT, hits BIGINT, best_director STRING, avg_rating DOUBLE"


def materialize_summary(spark: SparkSession, catalog: DataFrame, summary_dir: str) -> dict[str, DataFrame]:
    """Write the static catalog's summary to a new folder and read it back for every micro-batch."""
    summary = {}
    run = uuid.uuid4().hex
    for name, frame in catalog_summary(catalog).items():
        path = f"{summary_dir}/{run}/{name}"
        frame.write.mode("errorifexists").parquet(path)
        summary[name] = spark.read.schema(frame.schema).parquet(path)
    return summary


def start_answer_stream(
    spark: SparkSession,
    requests: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval_seconds: int = 10,
) -> StreamingQuery:
    """Answer a stream of requests against a static catalog.

    ``requests`` is a streaming DataFrame. The catalog summary is built once,
    under the checkpoint folder. Each micro-batch writes its answers to
    ``out_dir/answers/batch_id=N`` and its rejected requests to
    ``out_dir/rejected/batch_id=N``; a replay replaces them, so every request
    is answered exactly once across stops and restarts.
    """
    summary = materialize_summary(spark, catalog, f"{checkpoint_dir}/catalog_summary")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(answer_with_summary(batch, summary), f"{out_dir}/answers", batch_id)
            write_batch(quarantine_requests(batch), f"{out_dir}/rejected", batch_id)
        finally:
            batch.unpersist()

    writer = requests.writeStream.option("checkpointLocation", f"{checkpoint_dir}/stream").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{interval_seconds} seconds"
    )
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Answers written by the request stream."""
    return read_batches(spark, f"{out_dir}/answers", ANSWER_SCHEMA)
