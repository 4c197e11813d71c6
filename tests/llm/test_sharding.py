"""Shards: every row placed, equal bytes, contiguous order, gapless slots."""

from __future__ import annotations

import zlib

from forgewatch.llm.sharding import cut_shards, document_shards


def test_shards_are_contiguous_balanced_and_gapless(spark):
    sizes = [16 + (i * 37) % 500 for i in range(3000)]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "doc_id long, size long").repartition(7)
    got = sorted((r.doc_id, r.shard, r.slot, r.size) for r in cut_shards(rows, 9, ["doc_id"], "size").collect())
    assert [r[0] for r in got] == list(range(3000))
    assert [r[1] for r in got] == sorted(r[1] for r in got)
    for shard in range(9):
        own = [r for r in got if r[1] == shard]
        assert [r[2] for r in own] == list(range(len(own)))
        assert abs(sum(r[3] for r in own) - sum(sizes) / 9) <= max(sizes)


def test_null_and_repeated_ids_and_empty_tables(spark, workdir):
    rows = [(None, "a"), (None, "b"), (1, "é" * 40), (1, "é" * 40), (2, None), (3, "")] * 20
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as shard", "1 as size").write.parquet(
        f"{workdir}/documents.parquet")
    got = document_shards(spark, workdir, shards=4).collect()
    assert len(got) == len(rows)
    for shard in range(4):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].size == 96 and by_id[1].text_crc32 == zlib.crc32(("é" * 40).encode())
    assert by_id[2].size == 16 and by_id[2].text_crc32 == 0
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{workdir}/none/documents.parquet")
    assert document_shards(spark, f"{workdir}/none").count() == 0


def test_equals_a_plain_cut_of_the_sorted_rows(spark):
    sizes = [(None, 40), (None, 40), (3, 9000), *[(i % 50, 16 + i * i % 700) for i in range(400)]]
    got = cut_shards(spark.createDataFrame(sizes, "doc_id long, size long").repartition(5), 7, ["doc_id", "size"], "size")
    total, before, expected, filled = sum(s for _, s in sizes), 0, [], {}
    for doc_id, size in sorted(sizes, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        shard = min(6, (2 * before + size) * 7 // (2 * total))
        expected.append((doc_id, size, shard, filled.setdefault(shard, 0)))
        filled[shard] += 1
        before += size
    assert sorted(((r.doc_id, r.size, r.shard, r.slot) for r in got.collect()), key=repr) == sorted(expected, key=repr)
