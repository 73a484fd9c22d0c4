"""The operators applied to whole tables: each function takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import collocations, corpus_scores, decontamination, language, main_text, mixture, neighbours, ranked_search, repeated_passages, set_join, toxicity, url_rules

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _part(folds: int):
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 1 of 3 is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    models = language.learn_languages(docs.where(_part(3) != 1))
    return docs.select("doc_id", (_part(3) == 1).alias("held_out"), language.language_of(F.col("text"), models).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_part(5) != 0).select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels)
    return docs.select("doc_id", (_part(5) == 0).alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules above."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mixture.taken_words(_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return set_join.similar_documents(_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    extracted = pages.select("page_id", "url", main_text.main_text_of(F.col("html"), main_text.learn_main_text()).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    checked = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return checked.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected every document is, by a model of all the others."""
    return corpus_scores.corpus_scores(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document an earlier one has too, and a digest of the text that is left."""
    left = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
