"""Approximate nearest vectors by inner product, through a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgewatch.llm.staging import staged

#: Trees of the forest, and the part of all their leaves that a query looks into. Vectors
#: without any structure need this many for a recall of 0.95; clustered ones need fewer.
TREES, SEARCHED_SHARE = 8, 0.16
#: Leaves of a tree, as long as they hold no more than about this many distinct vectors ...
LEAVES, LEAF_VECTORS = 32, 50_000
#: ... and no fewer than this many times the neighbours asked for.
LEAF_NEIGHBOURS = 8
#: Distinct vectors, at most, from which the forest is grown (chosen by hash).
SAMPLED_VECTORS = 50_000
#: Distinct queries, about, that meet a leaf in one task.
QUERY_BLOCK = 20_000


@dataclass
class Forest:
    """Complete trees: node i of a tree sends x right if ``normals[t, i] @ x >= cuts[t, i]``; its children are 2i + 1 and 2i + 2.

    Vectors get one more component that makes them equally long, with which the largest
    inner product is the smallest angle. Queries have 0 there.
    """

    normals: np.ndarray
    cuts: np.ndarray
    longest: float

    @classmethod
    def grow(cls, sample: np.ndarray, longest: float, leaves: int, trees: int = TREES, seed: int = 7) -> Forest:
        """Cut at the median of the sampled vectors along random directions."""
        draw = np.random.default_rng(seed)
        x = cls._lifted(sample, longest)
        normals = draw.normal(size=(trees, leaves - 1, x.shape[1]))
        normals /= np.linalg.norm(normals, axis=2, keepdims=True)
        cuts = np.zeros((trees, leaves - 1))
        for t in range(trees):
            node = np.zeros(len(x), np.int64)
            for first in (2**d - 1 for d in range(int(np.log2(leaves)))):
                side = np.einsum("ij,ij->i", x, normals[t, node]) if len(x) else np.empty(0)
                for i in range(first, 2 * first + 1):
                    if (node == i).any():
                        cuts[t, i] = np.median(side[node == i])
                node = 2 * node + 1 + (side >= cuts[t, node])
        return cls(normals, cuts, longest)

    @staticmethod
    def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, longest**2 - np.einsum("ij,ij->i", x, x)))
        return np.column_stack([x, rest])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        x, out = self._lifted(vectors, self.longest), []
        trees, inner = self.cuts.shape
        for t in range(trees):
            node = np.zeros(len(x), np.int64)
            while inner and node[0] < inner:
                node = 2 * node + 1 + (np.einsum("ij,ij->i", x, self.normals[t, node]) >= self.cuts[t, node])
            out.append(node - inner + t * (inner + 1))
        return np.stack(out, axis=1)

    def search(self, query: np.ndarray, n_leaves: int) -> list[int]:
        """The most promising leaves of all trees, through one queue ordered by the widest cut crossed on the way."""
        trees, inner = self.cuts.shape
        sides = (self.normals[:, :, :-1] @ query / (np.linalg.norm(query) or 1) - self.cuts / (self.longest or 1)).tolist()
        queue, found = [(0.0, t, 0) for t in range(trees)], []
        heapify(queue)
        while queue and len(found) < n_leaves:
            crossed, t, node = heappop(queue)
            while node < inner:
                side = sides[t][node]
                heappush(queue, (max(crossed, abs(side)), t, 2 * node + 1 + (side < 0)))
                node = 2 * node + 1 + (side >= 0)
            found.append(node - inner + t * (inner + 1))
        return found


def _usable(vector: Column) -> Column:
    """Neither null, empty nor zero, with finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, searched_share: float = SEARCHED_SHARE) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product among those found.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects rows by ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision;
    ties go to the smaller vec_id. Vectors that are null, empty, zero or not finite, rows
    without an id, and vectors of another length than the most common take no part;
    repeated rows count once.

    Equal vectors are one entry of the index with its k + 1 least ids, since no more can
    be among the nearest; so a vector of any frequency costs one. Each entry goes to its
    leaf in every tree, each distinct query to its most promising leaves, and both meet
    leaf by leaf, where all vectors of the leaf are compared. Small tables are one leaf,
    so their result is exact.
    """
    rows = vectors.filter("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")) \
        .filter(_usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    length = common.d if common else 0
    rows = rows.filter(F.size("vector") == length).withColumn("is_query", is_query)
    least = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.withColumn("place", F.dense_rank().over(least)).filter(F.col("place") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_set("vec_id")).alias("ids"))
    entries = staged(ids.withColumn("entry", F.xxhash64("vector")), "vectors")
    asked = staged(rows.filter("is_query").select("vec_id", "vector").distinct().withColumn("entry", F.xxhash64("vector")),
                   "queries")

    n = entries.count()
    wanted = min(max(LEAVES, n / LEAF_VECTORS), n / (LEAF_NEIGHBOURS * (k + 1)))
    leaves = 1 << int(np.log2(max(1, wanted)))
    longest = entries.agg(F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    sample = [r.vector for r in entries.orderBy("entry").select("vector").limit(SAMPLED_VECTORS).collect()]
    forest = Forest.grow(np.array(sample, float).reshape(len(sample), length), longest, leaves)
    queries = asked.select("entry", "vector").distinct()
    blocks = 1 + asked.count() // QUERY_BLOCK
    searched = int(np.ceil(searched_share * TREES * leaves))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                leaf = forest.leaves_of(_matrix(part.column("vector")))
                take = pa.array(np.repeat(np.arange(part.num_rows), TREES * blocks))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(leaf.ravel(), blocks)), pa.array(np.tile(np.arange(blocks), leaf.size)),
                     part.column("entry").take(take), part.column("vector").take(take)], ["leaf", "block", "entry", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [forest.search(v, searched) for v in _matrix(part.column("vector"))]
                take = np.repeat(np.arange(part.num_rows), [len(f) for f in found])
                block = part.column("entry").to_numpy(zero_copy_only=False) % blocks
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).astype(np.int64)), pa.array(block[take]),
                     part.column("entry").take(pa.array(take)), part.column("vector").take(pa.array(take))],
                    ["leaf", "block", "entry", "vector"])

    def compare(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or index.empty:
            return pd.DataFrame({"query": [], "entry": [], "score": []})
        q, x = np.stack(queries["vector"].to_numpy()), np.stack(index["vector"].to_numpy())
        parts = []
        for i in range(0, len(q), 256):
            products = q[i:i + 256] @ x.T
            best = np.argpartition(-products, k, axis=1)[:, :k + 1] if len(x) > k + 1 else np.tile(
                np.arange(len(x)), (len(products), 1))
            who = np.repeat(np.arange(i, i + len(products)), best.shape[1])
            # Summed anew in one fixed order, so a pair scores alike in every leaf.
            parts.append(pd.DataFrame({"query": queries["entry"].to_numpy()[who], "entry": index["entry"].to_numpy()[best.ravel()],
                                       "score": (q[who] * x[best.ravel()]).sum(axis=1)}))
        return pd.concat(parts)

    schema = "leaf long, block long, entry long, vector array<double>"
    pairs = queries.mapInArrow(probe, schema).groupBy("leaf", "block").cogroup(
        entries.select("entry", "vector").mapInArrow(place, schema).groupBy("leaf", "block")).applyInPandas(
        compare, "query long, entry long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"))  # ties stay until their ids are known
    near = pairs.distinct().withColumn("place", F.rank().over(best)).filter(F.col("place") <= k + 1)
    found = near.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1).drop("place")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("entry").alias("query")).join(top, "query")
            .filter("vec_id <> query_id").withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose vec_id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
