"""Toxicity scores that do not depend on which group a text mentions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from forgewatch.llm.learning import SparseRows, fit_logistic, held_out, sigmoid

#: Names of groups; those on one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "refugees", "natives", "foreigners"), ("disabled", "blind", "deaf", "healthy"), ("old", "young"),
)
#: Labelled documents, at most, from which is learned (chosen by hash of the id).
TRAINING_DOCUMENTS = 12_000
#: Features that the classifier weighs, at most, and how surely each must go with the label.
VOCABULARY, MIN_Z = 3000, 3.5
#: Cost of a squared change in the score's logit when group names are swapped.
SWAP_PENALTY = 1.0
#: Word beginnings count as features too, since insults are inflected and compounded.
PREFIXES = (4, 5)

_WORD = re.compile(r"[^\W\d_]+")


def text_features(words: set[str]) -> set[str]:
    """The distinct words of a text, and their beginnings, marked with a dash."""
    return words.union(*[{f"{w[:n]}-" for w in words if len(w) > n} for n in PREFIXES])


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    features: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        found = self.features.keys() & text_features(words_of(text))
        return float(sigmoid(self.intercept + sum(map(self.features.get, sorted(found)))))


def train_toxicity(docs: DataFrame, labels: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   swap_penalty: float = SWAP_PENALTY, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with a ``toxic`` of 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    For each text that names a group, the same text with the next group of its line is
    made, and the classifier pays for every change of score between the two. At most
    ``max_documents`` labelled ids are used, whole texts each. Without labels of both
    kinds, all texts score as the labels' mean, or 0 without any.
    """
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    swaps = {a: b for line in identity_terms for a, b in zip(line, [*line[1:], line[0]])}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic].update(text_features(words_of(text.as_py())))
                seen[toxic][""] += 1
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *[pa.array([c[x] for x in names], pa.int64()) for c in seen]],
                ["feature", "clean", "toxic"])

    counted = texts.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
    whole = counted.filter("feature = ''").first()
    if whole is None or not whole.clean or not whole.toxic:
        counted.unpersist()
        rate = 0.0 if whole is None else whole.toxic / (whole.toxic + whole.clean)
        return ToxicityModel({}, 30.0 * (2 * rate - 1))
    odds = F.log((F.col("toxic") + 0.5) / (whole.toxic - F.col("toxic") + 0.5)) - F.log(
        (F.col("clean") + 0.5) / (whole.clean - F.col("clean") + 0.5))
    z = F.abs(odds) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    names = [r.feature for r in counted.filter("feature <> ''").withColumn("z", z).filter(F.col("z") >= MIN_Z)
             .orderBy(F.desc("z"), "feature").limit(VOCABULARY).collect()]
    counted.unpersist()
    names = list(dict.fromkeys([*names, *sorted(text_features(set(swaps)))]))
    place = {name: i for i, name in enumerate(names)}

    def places(words: set[str]) -> list[int]:
        return sorted(place[x] for x in place.keys() & text_features(words))

    @F.arrow_udf(StructType([StructField("as_is", ArrayType(IntegerType())), StructField("swapped", ArrayType(IntegerType()))]))
    def both(rows: pa.Array) -> pa.Array:
        found = [words_of(t.as_py()) for t in rows]
        return pa.StructArray.from_arrays(
            [pa.array([places(w) for w in found], pa.list_(pa.int32())),
             pa.array([places({swaps.get(x, x) for x in w}) for w in found], pa.list_(pa.int32()))], ["as_is", "swapped"])

    rows = texts.select("doc_id", "toxic", both("text").alias("x")).select("doc_id", "toxic", "x.*").orderBy("doc_id").collect()
    as_is = SparseRows.of([r.as_is for r in rows])
    weights, intercept = fit_logistic(as_is, np.array([r.toxic for r in rows], float), len(names),
                                      as_is.minus(SparseRows.of([r.swapped for r in rows])), swap_penalty)
    return ToxicityModel(dict(zip(names, weights.tolist())), intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, from 0 to 1 (toxic); a null text scores as an empty one."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = held_out(5, 0)
    model = train_toxicity(documents, labels.filter(~unseen))
    return documents.select("doc_id", unseen.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
