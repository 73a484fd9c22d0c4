"""Linking documents with similar word 5-grams, by a size-aware join of sets.

Small sets are joined on their subsets: two sets that overlap enough have a
subset of the needed size in common. Large sets are looked up in inverted
lists of their rarest shingles, of which two similar sets must share one. The
size that parts them is where the two ways cost the same.

Within a list nothing is compared pair by pair at first: every set is compared
with one other of its list, and the links found join sets to groups. After a
few rounds only sets that share a list but are in different groups meet. A
list of thousands of near copies thus costs a few comparisons for each.

Every set also has a bitmap in which each element flips one bit. Two bitmaps
differ in at most as many bits as the sets have elements not in common, so most
pairs just below the threshold are ruled out without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.shingles import set_code, shingle_set
from marquee.llm.storage import joined_on_ids, stored, written

_COUNTERS = 1 << 20
_COUNTER_PARTS = 64
_LARGEST_SMALL = 12
_LIST_COST = 8
#: Sets from this size on show so many more elements than one common one needs.
_LARGE = 15
_SPARE = 1
_BITMAP_WORDS = 8


def least_shared(a: int, b: int) -> int:
    """Fewest common elements of sets of these sizes that are similar: intersection at least 0.8 of the union."""
    return -(-4 * (a + b) // 9)


def rare_count(size: int) -> int:
    """How many of its rarest elements a set must show, so that any similar set shows a common one."""
    return size - -(-4 * size // 5) + 1


def partner_sizes(size: int) -> range:
    return range(-(-4 * size // 5), 5 * size // 4 + 1)


def subset_cost(size: int) -> int:
    return sum(comb(size, least_shared(size, other)) for other in partner_sizes(size) if least_shared(size, other) <= size)


def choose_boundary(sizes: dict[int, int]) -> int:
    """The largest size to join on subsets, given how many sets there are of each small size."""

    def cost(boundary: int) -> int:
        return sum(n * (subset_cost(s) * (s <= boundary) + _LIST_COST * rare_count(s) * (5 * s // 4 > boundary)) for s, n in sizes.items())

    return min(range(_LARGEST_SMALL + 1), key=cost)


_known_subsets: dict[tuple[int, int], np.ndarray] = {}


def _subsets(size: int, chosen: int) -> np.ndarray:
    if (size, chosen) not in _known_subsets:
        _known_subsets[size, chosen] = np.array(list(combinations(range(size), chosen)), np.int64)
    return _known_subsets[size, chosen]


def keys_needed(a: Column, b: Column) -> Column:
    """How many keys two sets of these sizes have in common at least, if they are similar."""
    return F.when((a >= _LARGE) & (b >= _LARGE), 1 + _SPARE).otherwise(1)


def join_keys(shingles: np.ndarray, commonness: np.ndarray, boundary: int) -> np.ndarray:
    """Keys of which any two similar sets have at least :func:`keys_needed` in common."""
    size = len(shingles)
    keys = []
    if size <= boundary:
        for other in partner_sizes(size):
            shared = least_shared(size, other)
            if other <= boundary and shared <= size:
                tag = np.uint64(min(size, other) * 64 + max(size, other) + 1)
                picked = shingles[_subsets(size, shared)]
                keys.append(np.bitwise_xor.reduce((picked ^ (picked >> np.uint64(30))) * np.uint64(0x94D049BB133111EB), axis=1) + tag)
    if 5 * size // 4 > boundary:
        # every spare element shown is one more that similar sets have in common
        count = rare_count(size) + _SPARE * (size >= _LARGE)
        rank = (commonness[shingles % np.uint64(_COUNTERS)].astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32))
        keys.append(shingles[np.argpartition(rank, count - 1)[:count]] if count < size else shingles)
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of 512 classes of elements: whether the set has an odd number of them."""
    bits = 64 * _BITMAP_WORDS
    odd = np.bincount((shingles >> np.uint64(20)).view(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(size_a: Column, bits_a: Column, size_b: Column, bits_b: Column) -> Column:
    """False only for sets whose bitmaps differ in more bits than similar sets have elements not in common.

    That is a ninth of both sizes together, if the intersection is at least 0.8 of the union.
    """
    differing = sum((F.bit_count(bits_a[i].bitwiseXOR(bits_b[i])) for i in range(_BITMAP_WORDS)), F.lit(0))
    return 9 * differing <= size_a + size_b


def survey(docs: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Roughly how many documents hold each shingle, and how many small sets there are of each size.

    The counters cover all documents but have a fixed number, and shingles with
    equal hashes share one. They only rank shingles by rarity, so that makes
    the join slower at worst, never wrong.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, sizes = np.zeros(_COUNTERS, np.uint32), np.zeros(_COUNTERS // _COUNTER_PARTS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text)
                counters[(shingles % np.uint64(_COUNTERS)).view(np.int64)] += 1
                sizes[min(len(shingles), 2 * _LARGEST_SMALL)] += 1
        parts = [*counters.reshape(_COUNTER_PARTS, -1), sizes]
        yield pd.DataFrame({"part": range(len(parts)), "counts": [zstandard.compress(p.tobytes(), 1) for p in parts]})

    def add(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_COUNTERS // _COUNTER_PARTS, np.uint64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(zstandard.decompress(counts), np.uint32)
        yield pd.DataFrame({"part": [key[0]], "counts": [np.minimum(total, (1 << 32) - 1).astype(np.uint32).tobytes()]})

    schema = "part int, counts binary"
    merged = docs.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    parts = {r["part"]: np.frombuffer(r["counts"], np.uint32) for r in merged}
    if not parts:
        return np.zeros(_COUNTERS, np.uint32), {}
    sizes = parts.pop(_COUNTER_PARTS)
    return np.concatenate([parts[i] for i in sorted(parts)]), {n: int(sizes[n]) for n in range(1, 2 * _LARGEST_SMALL)}


def squeezed(text: Column) -> Column:
    """Texts in fewer bytes, since each of them travels once for every pair it is in."""

    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zstandard.compress((t or "").encode("utf-8", "replace"), 1))

    return compressed(text)


def unsqueezed(data: bytes) -> str:
    return zstandard.decompress(data).decode("utf-8")


def _similar(pairs: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of sets whose intersection is at least 0.8 of their union, from their whole texts."""
    pairs = stored(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = members.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = stored(joined_on_ids(docs, wanted, "doc_id").select("node", squeezed("text").alias("text")).dropDuplicates(["node"]))

    @F.pandas_udf("boolean")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last: dict[int, np.ndarray] = {}
        for ids, left, right in batches:
            out = []
            for b, x, y in zip(ids, left, right):
                if b not in last:
                    last.clear()
                    last[b] = shingle_set(unsqueezed(y))
                one, other = shingle_set(unsqueezed(x)), last[b]
                both = len(np.intersect1d(one, other, assume_unique=True))
                out.append(100 * both >= 80 * (len(one) + len(other) - both))
            yield pd.Series(out, dtype=bool)

    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return stored(pairs.join(left, "a").join(right, "b").where(alike("b", "text_a", "text_b")).select("a", "b"))


def _placed(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Lists whose sets are not all in one group yet, with each set's group and the smallest group of the list.

    Without ``groups`` every set is a group of its own.
    """
    if groups is None:
        placed = shared.withColumn("group", F.col("node"))
    else:
        placed = shared.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    split = placed.groupBy("key").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one != other")
    return stored(placed.join(split.drop("other"), "key"))


def _counted(pairs: DataFrame) -> DataFrame:
    """Distinct pairs that have enough keys in common to be similar, with their sizes."""
    close = (5 * F.col("size_a") >= 4 * F.col("size_b")) & (5 * F.col("size_b") >= 4 * F.col("size_a"))
    counted = pairs.where(close).groupBy("a", "b", "size_a", "size_b").count()
    return counted.where(F.col("count") >= keys_needed(F.col("size_a"), F.col("size_b"))).drop("count")


def _likely(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The pairs that their bitmaps don't rule out."""
    with_bits = pairs.join(bitmaps.toDF("a", "bits_a"), "a").join(bitmaps.toDF("b", "bits_b"), "b")
    return with_bits.where(may_be_similar(*map(F.col, ("size_a", "bits_a", "size_b", "bits_b")))).select("a", "b")


def similar_documents(docs: DataFrame, *, text: str = "text", rounds: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when the intersection of their sets of word 5-grams is
    at least 0.8 of the union; ``component_id`` is the smallest ``doc_id``
    reachable by links. Null texts and texts without words have an empty set
    and are linked with nothing, shorter texts have one shingle. Equal sets are
    one set to the join, so copies cost nothing. Rows that repeat a ``doc_id``
    stay, with equal results for equal texts. Other columns are ignored.
    ``rounds`` only changes the speed.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"))
    counters, sizes = survey(docs)
    boundary = choose_boundary(sizes)
    commonness = docs.sparkSession.sparkContext.broadcast(counters)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filed_before: set[int] = set()  # copies in one partition are filed once

        def keys_of(node: int, shingles: np.ndarray) -> np.ndarray | list:
            if not len(shingles) or node in filed_before:
                return []
            filed_before.add(node)
            return join_keys(shingles, commonness.value, boundary)

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                sets = [shingle_set(t) for t in part["text"]]
                nodes = [set_code(s) for s in sets]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "size": [len(s) for s in sets], "node": nodes,
                                    "bits": [bitmap(s) for s in sets], "keys": [keys_of(n, s) for n, s in zip(nodes, sets)]})

    described = written(docs.mapInPandas(describe, "doc_id long, size int, node long, bits array<long>, keys array<long>"))
    members = described.select("doc_id", "size", "node")
    filed = described.select(F.explode("keys").alias("key"), "node")
    # most keys are in one list entry only; counting them sends fewer bytes than comparing their sets, and lists of copies alone go later
    lists = filed.groupBy("key").count().where("count > 1").select("key")
    shared = stored(filed.join(lists, "key").distinct().repartition("node"))
    counts = shared.groupBy("node").count()
    sets = stored(described.select("node", "size", "bits").join(counts, "node").groupBy("node").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits"), (1000 * F.first("count") / F.first("size")).cast("int").alias("central")))
    # the more of a set's keys others have too, the nearer it is to the middle of its near copies
    shared = stored(shared.join(sets.drop("bits"), "node"))
    bitmaps = sets.select("node", "bits")

    links, groups = docs.sparkSession.createDataFrame([], "a long, b long"), None
    for turn in range(rounds):
        placed = _placed(shared, groups)
        shared = placed.select(shared.columns)  # groups only grow, so lists within one group stay so
        # in each list all sets meet a central one, not the same one every time
        chance = 1 - 0.05 * turn * F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) / 1000
        leaders = placed.groupBy("key").agg(F.max_by(F.struct("node", "size", "group"), F.struct(F.col("central") * chance, "node")).alias("led"))
        met = placed.join(leaders, "key").where("group != led.group").select(
            F.col("node").alias("a"), F.col("led.node").alias("b"), F.col("size").alias("size_a"), F.col("led.size").alias("size_b"))
        found = _similar(_likely(_counted(met), bitmaps), members, docs)
        if found.isEmpty():
            break
        links = links.union(found)
        groups = components(links)

    placed = _placed(shared, groups).join(bitmaps, "node")
    apart, rest = placed.where("group != one").alias("x"), placed.alias("y")
    met = apart.join(rest, F.expr("x.key = y.key and x.group != y.group and (y.group = y.one or x.node < y.node)"
                                  " and 5 * x.size >= 4 * y.size and 5 * y.size >= 4 * x.size")
                      & may_be_similar(*map(F.col, ("x.size", "x.bits", "y.size", "y.bits"))))
    first = F.col("x.node") < F.col("y.node")
    pick = lambda name, yes, no: F.when(first, F.col(f"{yes}.{name}")).otherwise(F.col(f"{no}.{name}"))
    pairs = met.select(pick("node", "x", "y").alias("a"), pick("node", "y", "x").alias("b"), pick("size", "x", "y").alias("size_a"), pick("size", "y", "x").alias("size_b"))
    links = links.union(_similar(_counted(pairs).select("a", "b"), members, docs))

    joined = members.join(components(links), "node", "left").withColumn(
        "class", F.when(F.col("size") > 0, F.coalesce("component", "node")))
    least = joined.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "class", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
