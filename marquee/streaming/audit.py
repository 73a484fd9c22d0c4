"""Per-file record counts of listing files as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.fields import to_int
from marquee.plans.listing import is_header
from marquee.sources.csv import stream_listing_files
from marquee.sources.store import read_batches, write_batch

AUDIT_SCHEMA = "drop_id BIGINT, records BIGINT, kept BIGINT, rejected BIGINT, titles BIGINT"


def drop_audit(records: DataFrame) -> DataFrame:
    """Per drop: records (header records excluded), kept, rejected and distinct kept titles.

    A record is kept when its row number gives an integer id.
    """
    kept = to_int("row_no").isNotNull()
    counts = records.groupBy("drop_id").agg(
        F.count(F.when(~is_header(), 1)).alias("records"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.countDistinct(F.when(kept, F.col("movies"))).alias("titles"),
    )
    return counts.select(
        "drop_id", "records", "kept", (F.col("records") - F.col("kept")).alias("rejected"), "titles"
    )


def start_drop_audit(
    spark: SparkSession,
    landing_dir: str,
    audit_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval_seconds: int = 10,
) -> StreamingQuery:
    """Stream listing files and append each file's counts to ``audit_dir``.

    A file is read whole within one micro-batch, so its counts are final when
    the batch ends. Each batch writes its own partition ``batch_id=N``, which a
    replay replaces, and the checkpoint makes sure a restart neither skips nor
    recounts a file.
    """
    records = stream_listing_files(spark, landing_dir)
    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: write_batch(drop_audit(batch), audit_dir, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{interval_seconds} seconds"
    )
    return writer.start()


def read_drop_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Counts written by the audit stream, one row per file."""
    return read_batches(spark, audit_dir, AUDIT_SCHEMA)
