"""Nearest vectors: recall and scores against brute force, frequent vectors, odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from forgewatch.llm.nearest_vectors import nearest_embeddings, nearest_vectors


def brute_force(ids: np.ndarray, x: np.ndarray, queries: np.ndarray, k: int = 20) -> dict[int, list[tuple]]:
    scores = x[np.isin(ids, queries)] @ x.T
    return {int(q): [(int(ids[i]), s[i]) for i in np.lexsort((ids, -np.round(s, 12))) if ids[i] != q][:k]
            for q, s in zip(ids[np.isin(ids, queries)], scores)}


def test_recall_on_all_embeddings(spark, sf_small):
    folder = f"{sf_small}/../sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    want = brute_force(ids, x, ids[ids % 20 == 0])
    got: dict[int, dict] = {}
    for r in nearest_embeddings(spark, folder).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert got.keys() == want.keys()
    hits = [len({v for v, _ in got[q].values()} & {v for v, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.93
    at = {i: n for n, i in enumerate(ids)}
    for q, found in got.items():
        assert sorted(found) == list(range(1, 21))
        order = [found[i + 1] for i in range(20)]
        assert order == sorted(order, key=lambda p: (-p[1], p[0]))
        assert all(abs(s - x[at[q]] @ x[at[v]]) < 1e-12 for v, s in order)


def test_frequent_vectors_and_unlike_lengths(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(600, 6)) * draw.uniform(0.2, 3, size=(600, 1))
    x[100:400] = x[7]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    ids = np.arange(600)
    want = brute_force(ids, x.astype(np.float32).astype(float), ids[ids % 20 == 0])
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, searched_share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [v for v, _ in near] for q, near in want.items()}


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [2.0, 1.0]), (20, [0.0, 0.0]), (2, None), (3, []), (4, [1.0, None]),
            (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [1.0, 2.0, 3.0]), (8, [0.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as entry")
    got = [tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 4.0), (0, 2, 8, 4.0)]
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
