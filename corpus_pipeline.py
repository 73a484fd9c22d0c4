"""From raw documents to a training mix.

Each stage takes what the one before kept, and is written and read again in
between, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language, mixture, set_join, toxicity
from marquee.llm.storage import joined_on_ids, stored, written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic, judged by a model of the labelled ones."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in one of the languages that the documents are labelled with."""
    return docs.where(~language.language_of(F.col("text"), language.learn_languages(docs))["rejected"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document, by id, of each group that shares most of its word 5-grams.

    Different texts may share an id or have none, so rows are told apart by id and text.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = set_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    counted = stored(rows.groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("times")).join(groups, "_row"))
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = counted.groupBy("component_id").agg(F.min_by("_row", by_id).alias("_row"))
    kept = joined_on_ids(rows, counted.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti")
    # only rows that are there more than once, which is rare, are gathered to keep one of them
    repeated = stored(counted.where("times > 1").select("_row"))
    if not repeated.isEmpty():
        once = joined_on_ids(kept, repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = joined_on_ids(kept, repeated, "_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontamination.contamination(docs, _table(spark, tables_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: the pieces of documents in its slots, each with its text, as often as the mix takes it."""
    return mixture.mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = _table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
