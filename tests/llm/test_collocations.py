"""Phrases against plain counting with Python integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from forgewatch.llm.collocations import collocations, count_phrases, document_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows: list[tuple], min_count: int = 10, longest: int = 3, listed: int = 2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = set()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]:
                        absorbed.add(p[i:j])
        scored = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:listed], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_documents_match_plain_counts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    want = plain_phrases([(r.text, r.lang) for r in docs.select("text", "lang").collect()])
    assert len(want) > 1000
    assert sorted(map(tuple, document_phrases(spark, sf_small).collect())) == want


@pytest.mark.parametrize("partitions", [1, 4, 30])
def test_few_and_many_shards_agree(spark, sf_tiny, partitions):
    """Few shards report at a lowered support first; many report everything at once."""
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text", "lang").repartition(partitions)
    want = plain_phrases([tuple(r) for r in docs.collect()], min_count=12, longest=4)
    assert sorted(map(tuple, collocations(docs, min_count=12, max_words=4).collect())) == want


def test_odd_rows(spark):
    """Texts invented for the test."""
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("New\tYork, new york! NEW  YORK", None), ("É é é \0 x", "fr"),
            ("a a a a", "en"), ("a a a a", "en"), ("tied pair", "xx"), ("pair tied", "xx"), ("word " * 50_000, "long")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as words", "'z' as phrase", "2 as count", "3 as n")
    got = sorted(map(tuple, collocations(docs, min_count=1).collect()))
    assert got == plain_phrases(rows, min_count=1)
    assert ("und", 1, "new york", 3, 3, 3, 6, 1000000) in got
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.filter("text is null")).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    from pyspark.sql import functions as F

    from forgewatch.llm.collocations import _score
    a, left, right = 123_456_789_012, 987_654_321_098, 123_456_789_013
    got = spark.range(1).select(_score(F.lit(a), F.lit(left), F.lit(right))).first()[0]
    assert got == 1000000 * a * a // (left * right)


def test_counts_include_overlaps(spark):
    docs = spark.createDataFrame([("x x x x. x x", "en")], "text string, lang string")
    got = {(r.words, r.phrase): r["count"] for r in count_phrases(docs, (1, 2), 1).collect()}
    assert got == {(0, ""): 6, (1, "x"): 6, (2, "x x"): 4}
