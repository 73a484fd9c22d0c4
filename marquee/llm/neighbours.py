"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample. Every vector is then filed under its
leaf in each tree. A query walks all trees at once with one priority queue,
nearest side first, until it has enough leaves; what lies there is compared
exactly. Leaves that hold many vectors are spread over several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

_PER_TASK = 4096
_TREE = 1 << 32


@dataclass
class Tree:
    """Inner node ``i`` has a hyperplane ``normals[i]``, ``offsets[i]`` and children; negative children are leaves."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector."""
        at = np.zeros(len(vectors), np.int64) if len(self.normals) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(int)]
        return -at - 1


def grow_tree(sample: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    """Split at the median of a random direction between two sampled vectors until leaves are small."""
    normals, offsets, children = [], [], []
    leaves = 0
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        me = None
        if len(rows) > leaf_size:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = a - b
            along = sample[rows] @ normal
            offset = float(np.median(along))
            right = along > offset
            if right.any() and not right.all():
                me = len(normals)
                normals.append(normal)
                offsets.append(offset)
                children.append([0, 0])
                waiting += [(rows[~right], me, 0), (rows[right], me, 1)]
        if me is None:
            leaves += 1
            me = -leaves
        if parent >= 0:
            children[parent][side] = me
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Tree(np.array(normals, np.float32).reshape(-1, width), np.array(offsets, np.float32), np.array(children, np.int64).reshape(-1, 2))


def nearest_leaves(forest: list[Tree], vector: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """``(tree, leaf)`` of the ``wanted`` most promising leaves, all trees sharing one queue."""
    queue = [(-np.inf, t, 0 if len(tree.normals) else -1) for t, tree in enumerate(forest)]
    heapq.heapify(queue)
    found = []
    while queue and len(found) < wanted:
        worst, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -node - 1))
            continue
        tree = forest[t]
        margin = float(vector @ tree.normals[node] - tree.offsets[node])
        near = int(margin > 0)
        # the queue gives the smallest distance to a crossed hyperplane first
        heapq.heappush(queue, (worst, t, int(tree.children[node, near])))
        heapq.heappush(queue, (max(worst, abs(margin)), t, int(tree.children[node, 1 - near])))
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 5, trees: int = 16, leaves: int = 320,
            leaf_share: float = 0.04, leaf_size: int = 128, sample_rows: int = 60_000, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the cosine in
    double precision. A query looks into ``leaves`` leaves, or ``leaf_share`` of
    the forest if that is more. Ties go to the smaller ``vec_id``, and a row with the
    query's own ``vec_id`` is left out. Null and zero vectors, vectors with
    null or non-finite components, and vectors whose length is not the most
    common one take no part. Up to ``sample_rows`` vectors are used to fit the
    trees; leaves grow once the table is much larger, so raise it with the
    table. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"

    def usable(table: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return table.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0)).select(
            F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"))

    sizes = usable(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    width, total = sizes
    rows = usable(vectors).where(F.size("embedding") == width)
    asked = usable(queries).where(F.size("embedding") == width)

    steps = 1 << 30
    picked = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(steps)) < min(steps, sample_rows * steps // total))
    sample = np.unique(np.array([r[0] for r in picked.select("embedding").collect()], np.float32).reshape(-1, width), axis=0)
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    sample = sample / np.where(norms > 0, norms, 1)
    rng = np.random.default_rng(seed)
    small = max(2, leaf_size * len(sample) // total)
    grown = [grow_tree(sample, small, rng) for _ in range(trees)]
    leaves = max(leaves, int(leaf_share * sum(len(tree.normals) + 1 for tree in grown)))
    arrays = spark.sparkContext.broadcast([(tree.normals, tree.offsets, tree.children) for tree in grown])

    def unit(batch: np.ndarray) -> np.ndarray:
        batch = batch / np.abs(batch).max(axis=1, keepdims=True)
        return (batch / np.linalg.norm(batch, axis=1, keepdims=True)).astype(np.float32)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = [Tree(*tree) for tree in arrays.value]
        for batch in batches:
            if len(batch):
                units = unit(_matrix(batch["embedding"]))
                places = np.stack([tree.leaves(units) for tree in forest], axis=1) + np.arange(trees) * _TREE
                yield batch.assign(places=list(places))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = [Tree(*tree) for tree in arrays.value]
        for batch in batches:
            if len(batch):
                units = unit(_matrix(batch["embedding"]))
                yield batch.assign(places=[[t * _TREE + p for t, p in nearest_leaves(forest, u, leaves)] for u in units])

    placed = "vec_id long, embedding array<double>, places array<long>"
    filed = rows.mapInPandas(file, placed).withColumn("place", F.explode("places")).drop("places")
    walked = asked.mapInPandas(walk, placed).withColumn("place", F.explode("places")).drop("places")
    return _rank(*_spread(filed, walked), k)


def _spread(filed: DataFrame, walked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut leaves with many vectors into parts; a query that visits such a leaf visits every part."""
    crowded = stored(filed.groupBy("place").count().where(F.col("count") > _PER_TASK).select(
        "place", F.ceil(F.col("count") / _PER_TASK).cast("long").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return (
        filed.join(crowded, "place", "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)).drop("parts"),
        walked.join(crowded, "place", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts"),
    )


def _rank(filed: DataFrame, walked: DataFrame, k: int) -> DataFrame:
    """Exact cosines of every query with all vectors of its leaves; the best ``k`` per query."""

    def compare(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(asking):
            ids, matrix = members["vec_id"].to_numpy(), _matrix(members["embedding"])
            lengths = np.sqrt((matrix * matrix).sum(axis=1))
            for query_id, query in zip(asking["vec_id"], _matrix(asking["embedding"])):
                # row by row sums, so that equal vectors get equal scores wherever they lie
                score = (matrix * query).sum(axis=1) / (lengths * np.sqrt((query * query).sum()))
                score[ids == query_id] = -np.inf
                if len(score) > k:
                    able = np.flatnonzero(score >= np.partition(score, -k)[-k])
                else:
                    able = np.arange(len(score))
                best = able[np.lexsort((ids[able], -score[able]))][:k]
                out += [(query_id, ids[i], score[i]) for i in best if score[i] > -np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = filed.groupBy("place", "part").cogroup(walked.groupBy("place", "part")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
