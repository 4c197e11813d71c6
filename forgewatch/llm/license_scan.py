"""Licence notices in documents: fixed phrases, and notices found by their rarest words and where these stand."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Phrases that name a licence wherever they stand.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Notices by which licences are usually granted: label, wording, and phrases without which it is another licence.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction", ["deal in the software"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted", ["with or without fee"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", ["source and binary forms"]),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                 "with the License", ["apache license", "version 2"]),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
              "of the License", ["gnu general public license", "version 2"]),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
              "of the License", ["gnu general public license", "version 3"]),
    ("gpl-2", "licensed under the GNU General Public License, version 2", ["gnu general public license", "version 2"]),
    ("gpl-3", "licensed under the GNU General Public License, version 3", ["gnu general public license", "version 3"]),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     ["gnu lesser general public license"]),
    ("agpl-3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
               "version 3 of the License", ["gnu affero general public license"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("epl-2", "made available under the terms of the Eclipse Public License 2.0", ["eclipse public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", ["waived all copyright"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ["attribution 4"]),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ["attribution sharealike"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["attribution noncommercial 4"]),
]
#: Rare words of a notice that must all be found, and how far each may have moved against the others.
ANCHORS, SLACK = 3, 4

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), F.lit(_WORD), F.lit(0))


def _split(notice: str) -> list[str]:
    return re.findall(_WORD, notice.lower())


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_weights(docs: DataFrame, words: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` over all of ``docs``."""
    counted = docs.select(F.explode(F.concat(F.array_intersect(_strings(words), _words(F.col("text"))), F.array(F.lit("")))).alias(
        "word")).groupBy("word").count().collect()  # a row for each of the words, and one for all documents
    found = {r.word: r["count"] for r in counted}
    return {w: log((1 + found.get("", 0)) / (1 + found.get(w, 0))) for w in words}


def _entry(label: str, words: Sequence[str], anchors: Sequence[int], keys: Sequence[str] = ()) -> Column:
    """An entry of the index: words by which it is found, with their places in the wording."""
    return F.struct(F.lit(label).alias("label"), _strings(words).alias("words"), F.array(
        *[F.struct(F.lit(words[i]).alias("word"), F.lit(i).alias("at")) for i in anchors]).alias("anchors"),
        _strings([f" {' '.join(_split(k))} " for k in keys]).alias("keys"))


def _rarest(words: Sequence[str], weights: Mapping[str, float]) -> list[list[int]]:
    """Places of the rarest different words, dealt into two sets, so that one lost word leaves a whole set."""
    first = {w: words.index(w) for w in words}
    rarest = sorted(first.values(), key=lambda i: (-weights[words[i]], i))[:2 * ANCHORS]
    return [rarest[0::2], rarest[1::2]]


def _starts(hits: Column, entry: Column, slack: int = 0) -> Column:
    """Where the wording would begin so that all its anchors are in place.

    Each occurrence of an anchor says where the wording begins; the beginnings on which all
    anchors agree remain. With slack, beginnings are put in overlapping stretches instead,
    numbered from the text's start, so that those at most ``slack`` words apart share one.
    """
    def begins(anchor: Column) -> Column:
        found = F.transform(F.filter(hits, lambda h: h["word"] == anchor["word"]), lambda h: h["at"] - anchor["at"])
        if not slack:
            return found
        stretch = F.transform(found, lambda s: F.floor(s / slack).cast("int"))
        return F.array_distinct(F.concat(stretch, F.transform(stretch, lambda s: s + 1)))

    anchors = entry["anchors"]
    return F.aggregate(F.slice(anchors, F.lit(2), F.size(anchors)), begins(anchors[0]),
                       lambda agreed, anchor: F.array_intersect(agreed, begins(anchor)))


def _likeness(words: Column, notice: Column, stretch: Column) -> Column:
    """Share of the notice's words found near a place; null if a key phrase is missing there."""
    size = F.size(notice["words"]) + 3 * SLACK
    begin = (stretch - 1) * SLACK
    near = F.slice(words, F.greatest(begin, F.lit(0)) + 1, size + F.least(begin, F.lit(0)))
    spaced = F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" "))
    share = F.size(F.array_intersect(notice["words"], near)) / F.size(F.array_distinct(notice["words"]))
    return F.when(F.forall(notice["keys"], lambda key: F.contains(spaced, key)), share)


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple] = tuple(NOTICES)) -> DataFrame:
    """Licences named in each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out, and every row gives one
    row. ``n_words`` counts all words; ``places`` lists the ``label`` and ``starts`` of the
    ``phrases`` found, counted in words from 0; ``notices`` the ``label`` and ``likeness`` of
    the ``notices`` found, where a label may repeat. Null and empty texts have no words and
    no licences.

    The index holds the words of every notice that are rarest among all documents, in two sets of
    ``ANCHORS``. A document that has all words of a set is a candidate; they must stand as far
    from each other as in the notice, give or take ``SLACK`` words, and the notice's key phrases
    must be there. All of this is done row by row without a shuffle, so long and repeated texts cost no
    more than their length.
    """
    worded = [(label, _split(text), keys) for label, text, keys in notices]
    weights = word_weights(docs, sorted({w for _, words, _ in worded for w in words}))
    index = [_entry(label, words, anchors, keys) for label, words, keys in worded for anchors in _rarest(words, weights)]
    fixed = [_entry(label, _split(text), range(len(_split(text)))) for label, text in phrases.items()]
    looked_up = sorted({words[i] for _, words, _ in worded for anchors in _rarest(words, weights) for i in anchors}
                       | {w for text in phrases.values() for w in _split(text)})

    def possible(entries: list[Column]) -> Column:
        return F.filter(F.array(*entries), lambda e: F.forall(e["anchors"], lambda a: F.array_contains(F.col("_known"), a["word"])))

    read = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    read = read.withColumn("_known", F.array_intersect(_strings(looked_up), F.col("_words")))
    read = read.withColumn("_fixed", possible(fixed)).withColumn("_index", possible(index))
    placed = F.transform("_words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    hits = F.when(F.size("_fixed") + F.size("_index") > 0,
                  F.filter(placed, lambda h: F.array_contains(F.col("_known"), h["word"])))
    read = read.withColumn("_hits", hits)
    places = F.transform("_fixed", lambda e: F.struct(e["label"].alias("label"), _starts(F.col("_hits"), e).alias("starts")))
    near = F.transform("_index", lambda e: F.struct(e["label"].alias("label"), F.array_max(F.transform(
        _starts(F.col("_hits"), e, SLACK), lambda s: _likeness(F.col("_words"), e, s))).alias("likeness")))
    return read.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                       F.filter(places, lambda p: F.size(p["starts"]) > 0).alias("places"),
                       F.filter(near, lambda p: p["likeness"].isNotNull()).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document: by phrase (``base_labels``), and with the notices found (``labels``).

    ``score`` is 1 for a phrase, else the greatest likeness of a notice, and 0 without a licence.
    """
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    starts, base, more = F.flatten("places.starts"), F.col("places.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, more)).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"))
