"""Quality rules: counts against plain definitions, the labeller against all label sequences, agreement with labels."""

from __future__ import annotations

import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgewatch.llm.quality_rules import LineLabeller, assess, document_quality, word_rules


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab|#é\n\t \x0b\x85 ", max_size=60))
def test_counts_equal_their_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    assert word_rules(text) == {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(inside)}


def test_labels_and_likelihood_equal_full_enumeration():
    draw = np.random.default_rng(1)
    for length in range(1, 7):
        model = LineLabeller(draw.normal(size=8), draw.normal(size=(2, 2)))
        x = draw.normal(size=(length, 8))
        scores = {y: sum((x[i] @ model.weights) * y[i] for i in range(length))
                  + sum(model.moves[a, b] for a, b in zip(y, y[1:])) for y in itertools.product((0, 1), repeat=length)}
        assert tuple(model.label(x).astype(int)) == max(scores, key=scores.get)
        total = sum(map(np.exp, scores.values()))
        padded, there = np.zeros((1, length + 2, 8)), np.zeros((1, length + 2), bool)
        padded[0, :length], there[0, :length] = x, True
        content, moves = model._expected(padded, there)
        assert np.allclose(content[0, :length],
                           [sum(np.exp(s) for y, s in scores.items() if y[i]) / total for i in range(length)])
        assert np.isclose(moves.sum(), length - 1)


def test_verdicts_agree_with_quality_labels(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").filter("quality is not null")
    found = document_quality(spark, sf_small).join(labels, "doc_id").filter("not base_failed")
    by = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert by[1] >= 0.98 and by[0] <= 0.35


def test_odd_rows(spark, workdir):
    rows = [(1, None), (2, ""), (3, "word " * 60), (4, " ".join(f"w{i}" for i in range(60))), (None, "x" * 300_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept")
    df.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    got = {r.doc_id: (r.n_words, r.base_failed, r.kept) for r in document_quality(spark, workdir).collect()}
    assert got == {1: (0, True, False), 2: (0, True, False), 3: (60, True, False), 4: (60, False, True), None: (1, True, False)}
    assert df.limit(0).select(assess(F.col("text"), LineLabeller.untrained())).count() == 0
