"""Licence phrases against a plain search, and notices in altered texts."""

from __future__ import annotations

import re

from forgewatch.llm.license_scan import NOTICES, PHRASES, document_licenses, find_licenses


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_places(text: str | None) -> dict[str, list[int]]:
    words, out = words_of(text), {}
    for label, phrase in PHRASES.items():
        phrase = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        if found:
            out[label] = found
    return out


def test_documents_match_a_plain_search(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = document_licenses(spark, sf_small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        want = plain_places(texts[r.doc_id])
        starts = sorted(i for found in want.values() for i in found)
        assert (r.n_words, r.n_base) == (len(words_of(texts[r.doc_id])), len(starts))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted(want)) and set(want) <= set(r.labels.split(",")) | {""}
        general = "gnu general public license version 3" in " ".join(words_of(texts[r.doc_id]))
        assert ("gpl-3" in r.labels.split(",")) == general
        assert (r.score > 0) == bool(r.labels) and 0 <= r.score <= 1
    assert any(r.n_base for r in rows) and any("gpl-3" in r.labels for r in rows)


def find(spark, texts: list) -> list[tuple[set, set]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "1 as places", "2 as notices", "3 as _words", "4 as word")
    return [({p.label for p in r.places}, {n.label for n in r.notices}) for r in find_licenses(docs).orderBy("doc_id").collect()]


def test_each_notice_is_found(spark):
    """Notices between invented words, whole and with words put in or left out."""
    filler = "the program may use this and other files of the work " * 30
    texts = [f"{filler} {text} {filler}" for _, text, _ in NOTICES]
    for (label, _, _), (_, found) in zip(NOTICES, find(spark, texts)):
        assert label in found
    mit = NOTICES[0][1].replace("any person", "any real person").replace("associated ", "")
    scattered = " ".join(f"{w} {'x ' * 9}" for w in NOTICES[0][1].split())
    no_key = NOTICES[0][1].replace("to deal in", "to trade with")
    assert [found for _, found in find(spark, [filler + mit, scattered, no_key])] == [{"mit"}, set(), set()]


def test_odd_rows(spark):
    texts = [None, "", "?! \0", "UNDER the MIT-License", "under the mit licenses", "éunder the mit license",
             "cc by nc cc by nc", "Apache License, Version 2.0. " * 2000, "cc by " * 50_000 + "nc"]
    assert [places for places, _ in find(spark, texts)] == [set(plain_places(t)) for t in texts]
    assert find(spark, ["under the mit license"] * 3) == [({"mit"}, set())] * 3
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
