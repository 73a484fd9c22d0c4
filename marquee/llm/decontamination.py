"""Finding benchmark passages in documents by winnowing.

Of every few consecutive word n-grams only the smallest hash is kept, so a
passage of at least ``SPAN`` shared words always leaves a common fingerprint.
Documents and benchmark items that share one are then compared window by
window, which extends the hit to every shared word and removes chance matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 10
_GRAM = 5
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once per row."""
    return F.transform(F.array(value), body)[0]


def _lower(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words in order: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return F.transform(F.regexp_extract_all(_lower(text), F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w))


def grams(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, by the run's position."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(length), *[F.get(words, i + k) for k in range(length)]))


def fingerprints(words: Column, short: list[int]) -> Column:
    """The winnowed n-grams of a text, and all runs of the ``short`` lengths."""
    window = SPAN - _GRAM + 1

    def smallest(all_grams: Column) -> Column:
        starts = F.when(F.size(all_grams) >= window, F.sequence(F.lit(0), F.size(all_grams) - window)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.least(*[F.get(all_grams, i + k) for k in range(window)]))

    return F.array_distinct(F.concat(let(grams(words, _GRAM), smallest), *[grams(words, n) for n in short]))


def contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_words``, ``n_hit`` and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. A document word is hit when it
    lies in a run of ``SPAN`` words that an item has too; an item with fewer
    words counts as one run. ``items`` lists the ids of the items found, as
    sorted strings; an item without an id only counts in ``n_hit``. Null and empty texts have no words and are never hit; an
    empty benchmark hits nothing. ``doc_id`` must not be null. Columns of
    ``docs`` named like the added ones are replaced.
    """
    # an item without an id is told from others by its text
    key = F.concat_ws(" ", F.col("item_id").isNull().cast("string"), F.col("item_id").cast("string"), F.sha2("text", 256))
    items = benchmark.select(key.alias("key"), "item_id", word_hashes(F.col("text")).alias("words")).where("size(words) > 0")
    # at most SPAN - 1 numbers
    short = sorted(r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect())
    runs = F.when(F.size("words") >= SPAN, grams(F.col("words"), SPAN))
    for n in short:
        runs = runs.when(F.size("words") == n, grams(F.col("words"), n))
    items = items.select("key", "item_id", F.array_distinct(runs).alias("runs"), F.when(F.size("words") >= SPAN, fingerprints(F.col("words"), [])).otherwise(runs).alias("marks"))

    marked = docs.select("doc_id", F.explode(let(word_hashes(F.col(text)), lambda w: fingerprints(w, short))).alias("mark"))
    shared = marked.join(items.select("key", F.explode("marks").alias("mark")), "mark").select("doc_id", "key").distinct()
    suspects = shared.join(items.select("key", "item_id", "runs"), "key").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("item_id", "runs")).alias("_items"))

    def covered(runs: Column, hit: Column, length: int) -> Column:
        """Ranges of word positions in the runs that are hit."""
        found = F.filter(F.transform(runs, lambda run, at: F.when(F.array_contains(hit, run), at)), lambda at: at.isNotNull())
        return F.transform(found, lambda at: F.sequence(at, at + length - 1))

    def compare(words: Column) -> Column:
        lengths = [SPAN, *short]
        own = F.array(*[grams(words, n) for n in lengths])
        return let(own, lambda all_runs: let(
            F.filter("_items", lambda item: F.arrays_overlap(F.flatten(all_runs), item["runs"])),
            lambda found: let(F.array_distinct(F.flatten(F.transform(found, lambda f: f["runs"]))), lambda hit: F.struct(
                F.size(F.array_distinct(F.flatten(F.concat(*[covered(all_runs[k], hit, n) for k, n in enumerate(lengths)])))).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.array_compact(F.transform(found, lambda f: f["item_id"].cast("string"))))).alias("items"),
            ))))

    kept = [docs[c] for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items")]
    checked = docs.join(suspects, docs["doc_id"] == F.col("_doc"), "left").select(
        *kept,
        F.regexp_count(_lower(docs[text]), F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(F.col("_items").isNotNull(), let(word_hashes(docs[text]), compare)).alias("_found"),
    )
    return checked.select("*", F.coalesce("_found.n_hit", F.lit(0)).cast("long").alias("n_hit"),
                          F.coalesce("_found.items", F.array().cast("array<string>")).alias("items")).drop("_found")
