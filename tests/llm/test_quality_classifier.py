"""Quality from text and site: held-out accuracy, shrinking of small sites, odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgewatch.llm.quality_classifier import classified_documents, site_quality


def test_held_out_accuracy(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/../sf0.1/labels.parquet").filter("quality is not null")
    found = classified_documents(spark, f"{sf_small}/../sf0.1").join(labels, "doc_id").filter("held_out")
    by = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert by[1] >= 0.97 and by[0] <= 0.25


def test_small_sites_are_drawn_to_their_host(spark):
    """Evidence invented for the test: a good and a bad host, and single documents from new paths."""
    rows = [(i, "good", "a", 0.9) for i in range(300)] + [(1000 + i, "bad", "a", 0.1) for i in range(300)]
    rows += [(2000, "good", "new", 0.5), (2001, "bad", "new", 0.5), (2002, None, None, 0.5), (2003, "rare", "a", 0.5)]
    found = {r.doc_id: r for r in site_quality(
        spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert len(found) == len(rows)
    assert found[2000].score > 0.75 > 0.25 > found[2001].score
    assert found[2002].score == pytest.approx(0.5, abs=0.1) and found[2003].score == pytest.approx(0.5, abs=0.1)


def test_equal_sites_leave_the_evidence_alone(spark):
    rows = [(i, f"h{i % 20}", "a", 0.95 if i // 20 % 10 else 0.05) for i in range(4000)]
    df = site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double"))
    assert df.agg(F.max(F.abs(F.col("score") - F.col("evidence")))).first()[0] < 0.02


def test_odd_rows(spark, workdir):
    rows = [(1, None, None, None), (2, "", "a", "en"), (None, "word " * 100_000, "a", None), (2, "x", "a", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").selectExpr("*", "1 as n")
    df.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    assert classified_documents(spark, workdir).count() == 4
    df.limit(0).write.parquet(f"{workdir}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/none/labels.parquet")
    assert classified_documents(spark, f"{workdir}/none").count() == 0
