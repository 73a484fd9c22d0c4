"""JSON lines sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def json_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON objects, one per line, keeping NULL fields as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def json_import(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON lines back with an explicit schema."""
    return spark.read.schema(schema).json(path)
