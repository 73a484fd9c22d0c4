"""Keeping intermediate tables where every executor can read them again."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many ids take some tens of megabytes in memory.
_MOST_BROADCAST = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A session without one gets a folder below its warehouse, which all executors share too."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def stored(table: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to a new place in the shared folder and read back."""
    place = f"{shared_folder(table.sparkSession)}/{uuid4().hex}.parquet"
    table.write.parquet(place)
    return table.sparkSession.read.parquet(place)


def joined_on_ids(texts: DataFrame, ids: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``texts`` joined to a table of ids. Few ids are sent to the texts; beyond a million, both sides are shuffled."""
    ids = stored(ids)
    return texts.join(F.broadcast(ids) if ids.count() <= _MOST_BROADCAST else ids, key, how)
