"""Keep documents that consist of content: word rules, and lines labelled by a conditional random field."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A document fails with fewer words, or if repeated passages hold more than this part of its words.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: A document is kept if its content lines hold at least this share of its words.
MIN_CONTENT_SHARE = 0.5
#: Labelled documents, at most, from which the line labeller is trained (chosen by hash of the id).
TRAINING_DOCUMENTS = 2000
#: Lines of a training sequence; longer documents give several.
_SEQUENCE = 40


def word_rules(text: str) -> dict[str, int]:
    """Counts over a whole text whose words end at ASCII white space.

    ``n_dup_lines`` are lines with a word that equal an earlier one; ``n_repeat_words``
    are the words inside any run of three words that the text holds twice or more.
    """
    words = text.encode("utf-8", "replace").split()
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, inside = Counter(runs), bytearray(len(words))
        for i, run in enumerate(runs):
            if times[run] > 1:
                inside[i:i + 3] = b"\1\1\1"
        repeated = sum(inside)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated}


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and word counts of the lines that have words, and their places in the text."""
    rows, sizes, places, seen = [], [], [], set()
    for place, line in enumerate(text.split("\n")):
        words = line.encode("utf-8", "replace").split()
        if not words:
            continue
        n = len(words)
        rows.append((1.0, min(1.0, sum(map(line.count, SYMBOLS)) / n), min(1.0, line.count("!") / n), line.isupper(),
                     1 - len(set(words)) / n, 1 / n, words[-1][-1:] in b".?!", line in seen))
        seen.add(line)
        sizes.append(n)
        places.append(place)
    return np.array(rows, float).reshape(-1, 8), np.array(sizes, np.int64), np.array(places, np.int32)


@dataclass
class LineLabeller:
    """Linear-chain conditional random field over lines: 0 boilerplate, 1 content."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def untrained(cls) -> LineLabeller:
        """Takes every line for content."""
        return cls(np.zeros(8), np.zeros((2, 2)))

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: list[int], rounds: int = 80, penalty: float = 1e-3) -> LineLabeller:
        """Maximise the likelihood of sequences whose lines all bear their document's label."""
        parts = [(x[i:i + _SEQUENCE], y) for x, y in zip(texts, labels) for i in range(0, len(x), _SEQUENCE)]
        if not parts:
            return cls.untrained()
        longest = max(len(x) for x, _ in parts)
        x, there = np.zeros((len(parts), longest, 8)), np.zeros((len(parts), longest), bool)
        y = np.array([y for _, y in parts])
        for i, (rows, _) in enumerate(parts):
            x[i, :len(rows)], there[i, :len(rows)] = rows, True
        lines, pairs = there.sum(), max(1, there[:, 1:].sum())
        truth = np.einsum("stf,st,s->f", x, there, y) / lines
        moved = np.zeros((2, 2))
        np.add.at(moved, (y, y), there[:, 1:].sum(axis=1) / lines)
        theta, speed, size = np.zeros(12), np.zeros(12), np.zeros(12)
        for step in range(1, rounds + 1):
            model = cls(theta[:8], theta[8:].reshape(2, 2))
            content, moves = model._expected(x, there)
            slope = np.concatenate([truth - np.einsum("stf,st->f", x, content) / lines,
                                    (moved - moves / lines).ravel()]) - penalty * theta
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            theta = theta + 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        return cls(theta[:8], theta[8:].reshape(2, 2))

    def _expected(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is content, and expected moves between labels (forward-backward)."""
        n, length = there.shape
        own = np.stack([np.zeros((n, length)), x @ self.weights], axis=2)
        ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = own[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1) + own[:, t]
        for t in range(length - 2, -1, -1):
            after = np.logaddexp.reduce(self.moves + (own[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(there[:, t + 1, None], after, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + back[:, 0], axis=1)[:, None]
        content = np.where(there, np.exp(ahead[:, :, 1] + back[:, :, 1] - total), 0)
        both = np.exp(ahead[:, :-1, :, None] + self.moves + (own + back)[:, 1:, None, :] - total[:, :, None, None])
        return content, np.where(there[:, 1:, None, None], both, 0).sum(axis=(0, 1))

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely sequence of labels (Viterbi); ties go to content."""
        (a, b), (c, d) = self.moves.tolist()
        junk = content = 0.0
        came = []
        for i, own in enumerate((features @ self.weights).tolist()):
            if i:
                came.append((junk + a > content + c, junk + b > content + d))
                junk, content = max(junk + a, content + c), max(junk + b, content + d)
            content += own
        labels = np.empty(len(features), bool)
        state = content >= junk
        for i in range(len(features) - 1, -1, -1):
            labels[i] = state
            if i:
                state = not came[i - 1][state]
        return labels


def train_line_labeller(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineLabeller:
    """Train on ``docs`` (``doc_id``, ``text``) with a ``quality`` of 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_documents`` labelled ids are used, whole texts each. Without any, every
    line counts as content.
    """
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    @F.arrow_udf(ArrayType(DoubleType()))
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([line_features(t.as_py() or "")[0].ravel() for t in texts], pa.list_(pa.float64()))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", features("text").alias("features")).orderBy("doc_id").collect()
    return LineLabeller.fit([np.array(r.features).reshape(-1, 8) for r in rows], [r.quality for r in rows])


VERDICT = StructType([StructField(name, LongType()) for name in
                      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    StructField("base_failed", BooleanType()), StructField("content_share", DoubleType()),
    StructField("boilerplate_lines", ArrayType(IntegerType())), StructField("kept", BooleanType())])


def assess(text: Column, labeller: LineLabeller) -> Column:
    """A struct per text (:data:`VERDICT`): its counts, its boilerplate lines (from 0) and whether to keep it.

    Null and empty texts have no words and fail.
    """
    types = {"base_failed": pa.bool_(), "content_share": pa.float64(), "boilerplate_lines": pa.list_(pa.int32()),
             "kept": pa.bool_()}
    schema = pa.struct([(f.name, types.get(f.name, pa.int64())) for f in VERDICT])

    def one(text: str) -> dict:
        found = word_rules(text)
        failed = found["n_words"] < MIN_WORDS or 100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
        features, sizes, places = line_features(text)
        content = labeller.label(features)
        share = float(sizes[content].sum() / max(1, sizes.sum()))
        return found | {"base_failed": failed, "content_share": share, "boilerplate_lines": places[~content],
                        "kept": not failed and share >= MIN_CONTENT_SHARE}

    @F.arrow_udf(VERDICT)
    def verdict(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py() or "") for t in texts], schema)

    return verdict(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labeller = train_line_labeller(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.select("doc_id", assess(F.col("text"), labeller).alias("found")).select(
        "doc_id", *[f"found.{f.name}" for f in VERDICT if f.name not in ("content_share", "boilerplate_lines")])
