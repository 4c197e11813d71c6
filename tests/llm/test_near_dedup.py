"""Near-duplicate groups against an exact comparison of all pairs that share a shingle."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from forgewatch.llm import near_dedup
from forgewatch.llm.near_dedup import components, near_duplicate_groups, near_duplicates, shingle_set, signature


def exact_groups(rows: list[tuple], words: int) -> dict:
    """doc_id to the least linked doc_id, from plain sets of word tuples."""
    sets, by_shingle = {}, defaultdict(list)
    for doc_id, text in rows:
        found = (text or "").encode().lower().split()
        width = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()
    for doc_id, s in sets.items():
        for x in s:
            by_shingle[x].append(doc_id)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, s in sets.items():
        common = defaultdict(int)
        for x in s:
            for b in by_shingle[x]:
                if b > a:
                    common[b] += 1
        for b, n in common.items():
            if 100 * n >= 80 * (len(s) + len(sets[b]) - n):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in sets}


def test_all_documents_match_exact_groups(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    want = exact_groups(rows, 4)
    got = near_duplicates(spark, sf_small).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chains_and_large_groups(spark):
    """Texts invented for the test: a chain of small edits, whose ends differ, and many copies of one text."""
    base = [f"w{i}" for i in range(200)]
    chain = [(100 + k, " ".join(base[k * 8:k * 8 + 120])) for k in range(9)]
    copies = [(1000 + i, " ".join(f"c{j}" for j in range(40))) for i in range(300)]
    near = [(2000 + i, " ".join(f"c{j}" for j in range(40)) + f" tail{i}") for i in range(300)]
    rows = chain + copies + near
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: r.component_id for r in got} == exact_groups(rows, 4)


def test_pairs_among_documents_with_a_shared_passage(spark):
    """Texts invented for the test: all share 170 of 200 words (0.74), and each of 200 pairs shares 10 more (0.82)."""
    passage = [f"p{i}" for i in range(170)]
    rows = [(i, " ".join(passage + [f"o{i}.{k}" for k in range(30)])) for i in range(2600)]
    rows += [(3000 + i, " ".join(passage + [f"s{i // 2}.{k}" for k in range(10)] + [f"t{i}.{k}" for k in range(20)]))
             for i in range(400)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 if i >= 3000 else i for i, _ in rows}


def test_texts_that_share_an_id_belong_together(spark):
    """Texts invented for the test: 9 has the texts of 8 and of 10."""
    one, two = "one text about a house by the sea", "another text on rivers and their many boats"
    rows = [(8, one), (9, one), (9, two), (10, two), (11, "a third text that stands all alone here")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(8, 8), (9, 8), (9, 8), (10, 8), (11, 11)]


@pytest.mark.parametrize("size", [500, 1000, 2000])
def test_links_grow_with_the_documents(spark, monkeypatch, size):
    """Invented copies of one text, each with four words changed: about half of all pairs are similar enough."""
    random, joined = np.random.default_rng(size), []
    texts = [[f"w{i}" for i in range(300)] for _ in range(size)]
    for i, text in enumerate(texts):
        for at in random.integers(0, 300, 4):
            text[at] = f"x{i}.{at}"
    monkeypatch.setattr(near_dedup, "components", lambda links: joined.append(links.count()) or components(links))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert near_duplicate_groups(docs, 4).filter("component_id = 0").count() == size
    assert 0 < max(joined) < 2 * size


def test_blocks_of_documents_made_of_common_shingles(spark, monkeypatch):
    """Invented texts from few words, over several blocks and sizes."""
    monkeypatch.setattr(near_dedup, "BLOCK", 40)
    monkeypatch.setattr(near_dedup, "COMMON", 5)
    random = np.random.default_rng(5)
    rows = [(i, " ".join(f"c{k}" for k in random.permutation(60)[:random.integers(20, 56)])) for i in range(400)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()
    want = exact_groups(rows, 1)
    assert len(set(want.values())) > 50 and {r.doc_id: r.component_id for r in got} == want


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "É a"), (7, "é a"), (None, "one two"),
            (8, "x" * 200_000), (9, "x" * 200_000), (9, "x" * 200_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'z' as component", "0 as bucket")
    got = sorted((r.doc_id or 0, r.component_id, r.n_shingles) for r in near_duplicate_groups(df).collect())
    assert got == [(0, None, 1), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 1), (7, 7, 1),
                   (8, 8, 1), (9, 8, 1), (9, 8, 1)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_signatures_agree_as_often_as_sets(size):
    shared = [f"s{i}" for i in range(size * 4)]
    agree = []
    for trial in range(40):
        a = shingle_set(" ".join(f"{x}.{trial}" for x in shared + [f"a{i}" for i in range(size)]), 1)
        b = shingle_set(" ".join(f"{x}.{trial}" for x in shared), 1)
        agree.append(np.mean(signature(a) == signature(b)))
    assert abs(np.mean(agree) - 0.8) < 0.06


def test_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    assert near_duplicates(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_common_shingles_are_counted_in_all_documents(spark):
    """Words invented for the test: some are in exactly as many of 30,000 texts as make a shingle common, others in one less."""
    n = near_dedup.COMMON
    rows = spark.range(30_000).selectExpr("id AS doc_id", f"""CASE
        WHEN id < {40 * n} THEN concat('often', id % 40) WHEN id < {40 * n} + 40 * {n - 1} THEN concat('seldom', id % 40)
        ELSE concat('once', id) END AS text""")
    want = np.sort(np.concatenate([shingle_set(f"often{i}", 4) for i in range(40)]).astype(np.uint32))
    assert near_dedup._common_shingles(rows, 4).tolist() == want.tolist()
