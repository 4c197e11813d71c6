"""Quality of documents from their own text and from the sites that they come from."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from forgewatch.llm.learning import SparseRows, fit_logistic, held_out, sigmoid
from forgewatch.llm.quality_rules import line_features, word_rules
from forgewatch.llm.staging import staged

#: Labelled documents, at most, from which is learned (chosen by hash of the id).
TRAINING_DOCUMENTS = 4000
_FEATURES = 11


def text_features(text: str | None) -> list[float]:
    """Line features averaged over words, the share of repeated words, word length and text length."""
    lines, sizes, _ = line_features(text or "")
    if not len(lines):
        return [0.0] * _FEATURES
    found = word_rules(text)
    n = found["n_words"]
    return [*(sizes @ lines / n), found["n_repeat_words"] / n, min(2.0, found["word_chars"] / n / 10), 1 / (1 + n / 20)]


@dataclass
class Classifier:
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(np.dot(text_features(text), self.weights) + self.intercept))


def train_classifier(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Classifier:
    """Learn from ``docs`` (``doc_id``, ``text``) with a ``quality`` of 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_documents`` labelled ids are used. Without any, all texts score 0.5.
    """
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    @F.arrow_udf(ArrayType(DoubleType()))
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", features("text").alias("x")).orderBy("doc_id").collect()
    x = SparseRows.of([range(_FEATURES)] * len(rows), [r.x for r in rows])
    return Classifier(*fit_logistic(x, np.array([r.quality for r in rows], float), _FEATURES, rounds=600))


def _strength(sites: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth: few if sites differ by more than chance, many if they do not."""
    n, gap = F.col("n"), F.col("k") / F.col("n") - prior
    r = sites.agg(F.sum(n * gap * gap).alias("spread"), F.count("*").alias("sites"), F.sum("n").alias("n"),
                  F.sum(n * n).alias("squares"), F.sum(F.col("v")).alias("noise"),
                  F.avg(prior).alias("mean")).first()
    if not r.sites or not r.n:
        return 1.0
    chance = r.noise / r.n * r.sites
    between = max(1e-6, (r.spread - chance) / max(1.0, r.n - r.squares / r.n))
    return max(1.0, r.mean * (1 - r.mean) / between - 1)


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def site_quality(evidence: DataFrame) -> DataFrame:
    """Combine each document's own ``evidence`` (0 to 1) with that of its ``host`` and ``path``.

    Adds ``site``, what the other documents of its path let one expect, and ``score``. A
    path with few documents is drawn toward its host, and a host toward all documents, by
    as much as the spread between them warrants. Null hosts and paths are sites of their own.
    """
    square = F.col("evidence") * (1 - F.col("evidence"))
    sums = [F.count("*").cast("double").alias("n"), F.sum("evidence").alias("k"),
            F.greatest(F.var_pop("evidence") * F.count("*"), F.sum(square) * 1e-3).alias("v")]
    paths = staged(evidence.groupBy("host", "path").agg(*sums), "paths")
    hosts = staged(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum("v").alias("v")), "hosts")
    overall = hosts.agg(F.coalesce(F.sum("k") / F.sum("n"), F.lit(0.5))).first()[0]
    worth = _strength(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("k") + worth * overall) / (F.col("n") + worth)).alias("_prior"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    worth = _strength(paths, F.col("_prior"))
    paths = paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("n").alias("_n"),
                         F.col("k").alias("_k"), "_prior")
    others = (F.col("_k") - F.col("evidence") + worth * F.col("_prior")) / (F.col("_n") - 1 + worth)
    return (evidence.join(paths, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("site", others)
            .withColumn("score", 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("site")) - _logit(F.lit(overall))))))
            .drop("_host", "_path", "_n", "_k", "_prior"))


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: its source is the host, its language within the source the path.

    A document is kept from a score of 0.5. Labels of held-out documents are not used.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    unseen = held_out(5, 0)
    classifier = train_classifier(documents, spark.read.parquet(f"{folder}/labels.parquet").filter(~unseen))

    @F.arrow_udf(DoubleType())
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([classifier.score(t.as_py()) for t in texts], pa.float64())

    scored = staged(documents.select("doc_id", unseen.alias("held_out"), F.col("source").alias("host"),
                                     F.col("lang").alias("path"), evidence("text").alias("evidence")), "evidence")
    return site_quality(scored).select("doc_id", "held_out", "evidence", "site", "score", (F.col("score") >= 0.5).alias("kept"))
