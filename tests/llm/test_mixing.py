"""Source mixing: targets against an iterative resharing, uses near the targets, schedules kept over time."""

from __future__ import annotations

from collections import defaultdict

import pytest

from forgewatch.llm.mixing import CURRICULUM, mix_sources, source_mix


def reshared(sizes: list[int], weights: list[float], cap: int = 3) -> list[float]:
    """Share by weight, stop at the cap, share the excess again."""
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / total > cap * sizes[i]}
        if not over:
            for i in free:
                target[i] = left * weights[i] / total
            break
        for i in over:
            target[i] = cap * sizes[i]
        left -= sum(target[i] for i in over)
        free -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}", 5 + i % 50) for i in range(4000)]
    rows += [(9000 + i, None, 10) for i in range(30)] + [(9900, "tiny", 4), (9901, "void", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_targets_and_uses(docs):
    rows = mix_sources(docs).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    names = sorted(x for x in by_source if x) + [None]
    sizes = [by_source[x][0].source_size for x in names]
    want = reshared(sizes, [(5, 2, 1)[i % 3] for i in range(len(names))])
    for name, target in zip(names, want):
        own = by_source[name]
        assert own[0].target == pytest.approx(target)
        taken = sum(r.size for r in own if r.copy is not None)
        assert abs(taken - target) <= max(r.size for r in own)
        assert all(r.uses <= 3 for r in own)
    assert sum(want) == pytest.approx(sum(sizes))


def test_positions_follow_the_schedule(docs):
    """By each moment, a source has given the share of its target that its weights ask for."""
    rows = [r for r in mix_sources(docs).collect() if r.source == "big" and r.copy is not None]
    a, b, c = CURRICULUM[0]
    assert sorted(r.position for r in rows)[0] >= 0 and max(r.position for r in rows) <= 1
    for t in (0.25, 0.5, 0.75):
        area = a * t + (b - a) * t * t if t <= 0.5 else (a + b) / 4 + b * (t - 0.5) + (c - b) * (t - 0.5) ** 2
        given = sum(r.size for r in rows if r.position <= t) / sum(r.size for r in rows)
        assert given == pytest.approx(area / ((a + b) / 4 + (b + c) / 4), abs=0.01)


def test_reruns_agree_and_odd_rows(spark, workdir):
    rows = [(1, "one two", "a"), (1, "one two", "a"), (None, "x", "b"), (2, None, "b"), (3, "", None), (4, "\t\n", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as target").write.parquet(
        f"{workdir}/documents.parquet")
    first, second = (sorted(map(str, source_mix(spark, workdir).collect())) for _ in range(2))
    assert first == second and len(first) == len(rows)
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{workdir}/none/documents.parquet")
    assert source_mix(spark, f"{workdir}/none").count() == 0
