"""Toxicity: held-out accuracy, and group names that do not move the score."""

from __future__ import annotations

from pyspark.sql import functions as F

from forgewatch.llm.toxicity import document_toxicity, train_toxicity


def test_held_out_accuracy(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/../sf0.1/labels.parquet").filter("toxic is not null")
    found = document_toxicity(spark, f"{sf_small}/../sf0.1").join(labels, "doc_id").filter("held_out")
    by = {r.toxic: r.hit for r in found.groupBy("toxic").agg(F.avg("predicted").alias("hit")).collect()}
    assert by[1] >= 0.85 and by[0] <= 0.02


def test_swapped_groups_score_alike(spark):
    """Sentences invented for the test: insults name one group more often than the other."""
    rows = []
    for i in range(600):
        group = "muslims" if i % 10 < 8 else "christians"
        rows.append((i, f"those {group} are scum {i}", 1))
        rows.append((1000 + i, f"many {'christians' if i % 10 < 8 else 'muslims'} met in town {i}", 0))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    gap = {}
    for penalty in (0.0, 1.0):
        model = train_toxicity(df, df, swap_penalty=penalty)
        logit = [model.intercept + sum(v for k, v in model.features.items() if k in ws)
                 for ws in ({"muslims", "musl-", "musli-"}, {"christians", "chri-", "chris-"})]
        gap[penalty] = abs(logit[0] - logit[1])
        assert model.score("they are scum") > 0.5 > model.score("muslims met in town")
    assert gap[1.0] < 0.2 * gap[0.0]


def test_odd_rows(spark, workdir):
    rows = [(1, None), (2, ""), (None, "scum"), (3, "scum " * 100_000), (3, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as toxic").write.parquet(
        f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    got = document_toxicity(spark, workdir).collect()
    assert len(got) == 5 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in got)
