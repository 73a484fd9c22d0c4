"""Mixing sources to target weights.

The words of every source are packed into blocks of a fixed length. The output
is a row of slots, cut into shards. Each slot is given to a source at random,
so the counts of a shard are a multinomial draw, here conditioned on the
sources' exact totals. The slots of a source walk through a pseudorandom
permutation of its blocks, again and again if it has to repeat, and are joined
with the blocks by index. Nothing is ever sorted or gathered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

_DOCS_PER_BUCKET = 20_000
_SLOTS_PER_TASK = 200_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, *, repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source its ``source_size`` and ``target`` words.

    Sources in code point order, null last, take the ``weights`` in turn and
    share all words by them. A target stops at ``repeats`` times the source's
    size; the rest is shared again among the others until none is above.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # one row per source; ordered by size over weight, the capped sources are the first ones
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    ranked = per_source.withColumn("weight", weight.cast("double")).withColumn("room", F.col("source_size") / F.col("weight"))
    all_ = Window.partitionBy(F.lit(0))
    before = all_.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = all_.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.col("source_size") * repeats
    left = F.sum("source_size").over(all_) - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    # level: words per unit of weight if this source and all with more room share what the others leave
    shared = ranked.withColumn("level", F.when(level * F.col("weight") <= cap, level))
    target = F.least(cap.cast("double"), F.max("level").over(all_) * F.col("weight"))
    return shared.select("source", "docs", "source_size", target.alias("target"))


def shuffled(index: Column, size: Column, seed: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1`` puts ``index``; null in very rare cases.

    A Feistel network over a rectangle that barely holds ``size``: whatever
    lands outside is sent through again, up to five times.
    """
    width = F.greatest(F.ceil(F.sqrt(size.cast("double"))), F.lit(1)).cast("long")
    height = F.ceil(size / width).cast("long")

    def once(value: Column) -> Column:
        start = F.struct((value % width).alias("a"), F.floor(value / width).cast("long").alias("b"))

        def mix(pair: Column, turn: Column) -> Column:
            a = F.pmod(pair["a"] + F.pmod(F.xxhash64(pair["b"], turn, seed), width), width)
            return F.struct(a.alias("a"), pair["b"].alias("b"))

        def stir(pair: Column, turn: Column) -> Column:
            b = F.pmod(pair["b"] + F.pmod(F.xxhash64(pair["a"], -turn, seed), height), height)
            return F.struct(pair["a"].alias("a"), b.alias("b"))

        rounds = F.array(*map(F.lit, (1, 2, 3)))
        return F.aggregate(rounds, start, lambda p, t: F.transform(F.array(mix(p, t)), lambda q: stir(q, t))[0],
                           lambda p: p["b"] * width + p["a"])

    tries = F.array(*map(F.lit, range(6)))
    walked = F.aggregate(tries, index.cast("long"), lambda v, t: F.when((t > 0) & (v < size), v).otherwise(once(v)))
    return F.when(walked < size, walked)


def pack_blocks(sizes: DataFrame, block_words: int, buckets: int) -> DataFrame:
    """Lay the words of each source end to end and cut them into blocks.

    Returns one row per piece of a document in a block: ``key`` of the source,
    ``block``, ``doc_id``, the piece's first word in the document and its
    ``words``. Positions come from sums per bucket of documents, so a source
    of any size is spread over many tasks.
    """
    placed = sizes.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit("bucket")), F.lit(buckets)))
    per_bucket = placed.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_words"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("key", "bucket", F.coalesce(F.sum("bucket_words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("key", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = (
        placed.withColumn("upto", F.sum("size").over(within))
        .join(starts, ["key", "bucket"])
        .select("key", "doc_id", (F.col("start") + F.col("upto") - F.col("size")).alias("begin"), (F.col("start") + F.col("upto")).alias("stop"))
    )
    touched = F.sequence(F.floor(F.col("begin") / block_words).cast("long"), F.floor((F.col("stop") - 1) / block_words).cast("long"))
    pieces = laid.withColumn("block", F.explode(touched)).withColumn("from", F.greatest("begin", F.col("block") * block_words))
    return pieces.select(
        "key", "block", "doc_id",
        (F.col("from") - F.col("begin")).alias("first_word"),
        (F.least("stop", (F.col("block") + 1) * block_words) - F.col("from")).alias("words"),
    )


def draw_slots(plan: DataFrame, block_words: int, shard_slots: int, repeats: int, seed: int) -> DataFrame:
    """One row per output slot: ``shard``, ``slot``, the ``key`` of its source and the ``block`` it takes.

    ``plan`` has one row per source: ``key``, ``source_size``, ``target``.
    """
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    # a source's last block may be short, so slots are counted by its mean block
    wanted = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    quotas = plan.where("source_size > 0").select("key", blocks.alias("blocks"), F.least(wanted, blocks * repeats).alias("slots"))
    upto = F.sum("slots").over(Window.partitionBy(F.lit(0)).orderBy("key"))
    total = quotas.agg(F.sum("slots")).first()[0] or 0
    step = F.lit(_SLOTS_PER_TASK // 10)
    runs = (
        quotas.where("slots > 0").withColumn("begin", upto - F.col("slots"))
        .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, step.cast("long"))))
        .repartition(total // _SLOTS_PER_TASK + 1, "key", "run")
    )
    turns = runs.withColumn("turn", F.explode(F.sequence("run", F.least(F.col("run") + step, F.col("slots")) - 1)))
    slot = shuffled(F.col("begin") + F.col("turn"), F.lit(total), F.lit(seed))
    block = shuffled(F.col("turn") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), F.col("key")))
    return turns.select(slot.alias("slot"), "key", block.alias("block")).where("slot is not null and block is not null").select(
        F.floor(F.col("slot") / shard_slots).cast("long").alias("shard"), "slot", "key", "block")


def mix_sources(docs: DataFrame, *, text: str = "text", block_words: int = 64, shard_slots: int = 4096,
                repeats: int = 3, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``source`` and a text column) to the sources' target weights.

    Returns two tables. The mix has one row per piece of a document in an
    output slot: ``shard``, ``slot``, ``doc_id``, ``first_word`` and
    ``words``. The sizes have one row per document: ``doc_id``, ``source``,
    ``size``, ``source_size`` and ``target``.

    Null or empty texts have no words and are never taken. Documents without a
    source are a source of their own. Rows that repeat a ``doc_id`` are laid
    out one after the other; each stays. An empty table gives empty results.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = stored(docs.select("doc_id", "source", key.alias("key"), word_count(F.col(text)).alias("size")))
    plan = stored(source_targets(sizes, repeats=repeats).withColumn("key", key))
    buckets = (plan.agg(F.sum("docs")).first()[0] or 0) // _DOCS_PER_BUCKET + 1
    pieces = pack_blocks(sizes, block_words, buckets)
    # both sides grow with the corpus, which Spark can't see behind the generated slots
    mix = draw_slots(plan, block_words, shard_slots, repeats, seed).hint("merge").join(pieces, ["key", "block"])
    totals = plan.select("key", "source_size", "target")
    return mix.select("shard", "slot", "doc_id", "first_word", "words"), sizes.join(totals, "key").drop("key")


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` into the mix."""
    mix, sizes = mix_sources(docs, **options)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def mixed_texts(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The mix itself: one row per piece of a document in an output slot, with the piece's text.

    Columns are ``shard``, ``slot``, ``doc_id``, ``source``, ``first_word``,
    ``words`` and ``text``. A piece that the mix repeats comes once for every
    time. Different texts may share a ``doc_id`` or have none.
    """
    # the text's hash tells apart rows with the same id, or without one
    row = F.struct("doc_id", "source", F.xxhash64(text).alias("hash"))
    rows = docs.select(row.alias("doc_id"), "source", F.col(text).alias("text"))
    mix, _ = mix_sources(rows, **options)
    # gathered per document, so that each text is moved and cut into words only once, however many pieces it has
    drawn = mix.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "first_word", "words")).alias("pieces"))
    split = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))

    def cut(words: Column) -> Column:
        return F.transform("pieces", lambda p: F.struct(
            p["shard"].alias("shard"), p["slot"].alias("slot"), p["first_word"].alias("first_word"), p["words"].alias("words"),
            F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))

    # equal rows have their pieces in one list, so one of their texts is enough
    pieces = rows.dropDuplicates(["doc_id"]).join(drawn, "doc_id").select("doc_id.doc_id", "source", F.explode(F.transform(F.array(split), cut)[0]).alias("piece"))
    return pieces.select("piece.shard", "piece.slot", "doc_id", "source", "piece.first_word", "piece.words", "piece.text")
