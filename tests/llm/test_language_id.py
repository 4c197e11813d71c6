"""Language identification: held-out accuracy, false-hit correction, odd rows."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from forgewatch.llm.language_id import MIN_RELATIVE_SHARE, MIN_SHARE, LanguageFilter, document_languages, ngrams


def test_held_out_accuracy(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_small).join(documents, "doc_id").filter("held_out and lang is not null")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right >= 0.97 and 0 <= score <= 1


def test_one_lookup_answers_for_all_languages():
    texts = {f"l{i}": f"word{i} " * 3 + f"common{i % 2} thing{i * 7}" for i in range(70)}
    languages = LanguageFilter.build({k: ngrams(t) for k, t in texts.items()})
    for i, text in enumerate(texts.values()):
        shares = languages.shares(text)
        assert shares[i] > 0.999 and shares.argmax() in {j for j in range(70) if shares[j] > 0.999}
    assert np.allclose(languages.shares("zzzz qqqq"), 0, atol=0.3)


def test_odd_rows(spark, workdir):
    rows = [(1, "the cat and the dog", "en"), (2, None, "en"), (3, "12 34 !!", None), (4, "", "de"), (None, "the", None),
            (5, "der hund und die katze " * 20_000, "de"), (5, "der hund", "de")]
    rows += [(i, "the cat and the house", "en") for i in range(10, 30)] + [
        (i, "der hund und das haus", "de") for i in range(30, 50)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score").write.parquet(
        f"{workdir}/documents.parquet")
    got = document_languages(spark, workdir).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert (by_id[1], by_id[2], by_id[3], by_id[4], by_id[5], by_id[None]) == ("en", "und", "und", "und", "de", "en")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang", F.lit(None).cast("string")) \
        .write.parquet(f"{workdir}/plain/documents.parquet")
    assert {r.lang_pred for r in document_languages(spark, f"{workdir}/plain").collect()} == {"und"}


def test_equals_plain_sets_of_ngrams(spark, sf_tiny):
    rows = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text", "lang").collect()
    holders, sizes = {}, Counter()
    for r in rows:
        if r.lang is not None and r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 4 != 2:
            sizes[r.lang] += 1
            holders.setdefault(r.lang, Counter()).update(set(ngrams(r.text.lower()).tolist()))
    share = {lang: {g: n / sizes[lang] for g, n in grams.items() if n / sizes[lang] >= MIN_SHARE} for lang, grams in holders.items()}
    most = Counter()
    for grams in share.values():
        for g, s in grams.items():
            most[g] = max(most[g], s)
    owned = {lang: {g for g, s in grams.items() if s >= MIN_RELATIVE_SHARE * most[g]} for lang, grams in share.items()}

    found = {r.doc_id: r for r in document_languages(spark, sf_tiny).collect()}
    assert len(found) == len(rows)
    for r in rows:
        grams = ngrams((r.text or "").lower()).tolist()
        hits = {lang: sum(g in own for g in grams) for lang, own in owned.items()}
        if len(grams) >= 100:  # in short texts the filters' false hits may weigh more than the expected ones
            assert found[r.doc_id].lang_pred == max(hits, key=hits.get)
            assert abs(found[r.doc_id].score - max(hits.values()) / sum(hits.values())) < 0.05
