"""The corpus pipeline: what each stage keeps, column by column, and the tokens at its end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from forgewatch.llm.staging import staged


def test_stages_keep_clean_documents_and_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    good = spark.read.parquet(f"{sf_small}/labels.parquet").filter("quality = 1").select("doc_id")
    columns, sizes, clean = docs.columns, [docs.count()], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_small), "test")
        assert docs.columns == columns, name
        sizes.append(docs.select("doc_id").distinct().count())
        clean.append(docs.join(good, "doc_id", "left_semi").select("doc_id").distinct().count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3]
    assert clean[1] >= 0.99 * clean[0]
    tokens = corpus_pipeline.tokenize(spark, docs, sf_small)
    assert tokens.count() == docs.count() and tokens.agg(F.min(F.size("ids"))).first()[0] > 0


def test_languages_that_the_corpus_does_not_name_are_dropped(spark, sf_small):
    """Texts invented for the test, in languages that no document of the corpus is in."""
    foreign = [
        "Il mercato apre ogni mattina alle sette e la gente compra frutta, verdura e pane fresco prima di andare al lavoro",
        "Wczoraj wieczorem poszliśmy nad rzekę, ponieważ pogoda była piękna i dzieci chciały jeszcze trochę pobiegać",
        "Talvella järvi jäätyy ja lapset luistelevat siellä joka päivä koulun jälkeen ennen kuin tulee pimeä"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").filter("length(text) > 300 and lang is not null")
    planted = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(planted, allowMissingColumns=True), sf_small)
    assert kept.filter("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * docs.count()


def test_documents_without_an_id_of_their_own_stay(spark, workdir):
    """Texts invented for the test: different ones with a null or repeated doc_id, and near copies of two of them."""
    texts = [" ".join(f"w{i}.{k}" for k in range(60)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[5]),
            (None, texts[4] + " end"), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'web' as source", "'en' as lang")
    kept = staged(corpus_pipeline.drop_near_copies(spark, docs, workdir), "test")
    want = sorted(rows[:6], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == want
    mixed = corpus_pipeline.mix(spark, kept, workdir)
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == want


def test_tokens_keep_the_training_order(spark, sf_tiny, workdir):
    """The mix is written to several files; a document's copies and its neighbours keep their places."""
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").repartition(5).selectExpr(
        "*", "n_chars as position", "1 as copy", "2 as size", "3 as _row", "'z' as ids")
    mixed = corpus_pipeline.mix(spark, docs.filter("text is not null"), workdir)
    assert mixed.columns == docs.columns
    written = f"{workdir}/mixed"
    mixed.write.option("maxRecordsPerFile", 20).parquet(written)
    files = sorted(f for f in os.listdir(written) if f.startswith("part-"))
    want = [r.doc_id for f in files for r in spark.read.parquet(f"{written}/{f}").select("doc_id").collect()]
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(written), workdir)
    got = tokens.select("position", "doc_id").orderBy("position").collect()
    assert len(files) > 1 and [r.doc_id for r in got] == want and len({r.position for r in got}) == len(want)


def test_very_long_texts_pass_every_stage(spark, workdir):
    """Texts invented for the test, one of a million words."""
    texts = [" ".join(f"word{i}.{k % 90_000}" for k in range(n)) for i, n in enumerate([1_000_000, 400, 300])]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = staged(stage(spark, docs, workdir), "test")
        assert {r.doc_id for r in docs.select("doc_id").collect()} >= {1, 2}, name


def test_odd_and_empty_tables(spark, workdir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(folder):
        assert corpus_pipeline.run(spark, folder).count() > 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet").limit(0).write.parquet(
            f"{workdir}/{name}.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
