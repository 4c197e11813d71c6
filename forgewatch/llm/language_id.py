"""Language identification with Bloom filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forgewatch.llm.learning import held_out

#: Documents per language, at most, from which n-grams are learned (chosen by hash of the id).
LEARNED_DOCUMENTS = 3000
#: An n-gram is a language's own if this share of its documents holds it ...
MIN_SHARE = 0.02
#: ... and at least this part of the share that it has in any language.
MIN_RELATIVE_SHARE = 0.3
#: Places of the filter (a power of two), and those that each n-gram sets.
FILTER_BITS, HASHES = 20, 2
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
#: Bytes of lower-cased UTF-8 text; anything of ASCII but letters becomes a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def ngrams(text: str | None) -> np.ndarray:
    """The 4-byte sequences of a text's words, in order, each as one number."""
    raw = f" {text or ''} ".encode("utf-8", "replace")
    b = _LETTERS[np.frombuffer(raw, np.uint8)]
    keep = np.ones(len(b), bool)
    keep[1:] = (b[1:] != 32) | (b[:-1] != 32)  # one space between words, whatever stood there
    b = b[keep].astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24 if len(b) > 3 else np.empty(0, np.uint32)


def _places(grams: np.ndarray, k: int) -> np.ndarray:
    mixed = (grams ^ (grams >> np.uint32(15))) * _FACTORS[k]
    return (mixed ^ (mixed >> np.uint32(13))) * _FACTORS[k] >> np.uint32(32 - FILTER_BITS)


@dataclass
class LanguageFilter:
    """``masks[w, place]`` has bit i set if an n-gram of language 64 w + i falls on the place."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, owned: dict[str, np.ndarray]) -> LanguageFilter:
        languages = list(owned)
        masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << FILTER_BITS), np.uint64)
        for i, grams in enumerate(owned.values()):
            for k in range(HASHES):
                masks[i // 64, _places(grams, k)] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    def __post_init__(self):
        filled = [np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        self.false_rate = np.array(filled) ** HASHES

    def shares(self, text: str | None) -> np.ndarray:
        """For each language, the share of the text's n-grams that it owns, less the expected false hits."""
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return np.zeros(len(self.languages))
        counts = []
        places = [_places(grams, k) for k in range(HASHES)]
        for word in self.masks:
            found = word[places[0]]
            for p in places[1:]:
                found &= word[p]
            kinds, n = np.unique(found, return_counts=True)
            bits = kinds[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
            counts.append(n @ bits.astype(np.int64))
        hits = np.concatenate(counts)[:len(self.languages)] / len(grams)
        return np.clip((hits - self.false_rate) / (1 - self.false_rate), 0, 1)


def learn_languages(docs: DataFrame, max_documents: int = LEARNED_DOCUMENTS) -> LanguageFilter:
    """Learn which n-grams each language owns from ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows with a null language or text teach nothing. Languages with more documents than
    ``max_documents`` are learned from about that many, chosen by hash.
    """
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    if not sizes:
        return LanguageFilter.build({})
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max_documents / n)]),
                         F.col("lang"))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                texts = pc.utf8_lower(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                for start in range(0, len(texts), 500):
                    part = texts.slice(start, 500)
                    grams, n = np.unique(np.concatenate([np.unique(ngrams(t.as_py())) for t in part]), return_counts=True)
                    grams, n = np.append(grams.astype(np.int64), -1), np.append(n, len(part))  # -1: all texts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(n, pa.int64())],
                        ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    learned = {r.lang: r.n for r in counted.filter("gram = -1").collect()}
    least = F.element_at(F.create_map(*[F.lit(x) for lang, n in learned.items() for x in (lang, 1.0 / n)]), F.col("lang"))
    shares: dict[int, dict[str, float]] = {}
    # At most 1 / MIN_SHARE times a document's n-grams are left for each language.
    for r in counted.filter("gram >= 0").withColumn("share", F.col("n") * least).filter(
            F.col("share") >= MIN_SHARE).collect():
        shares.setdefault(r.gram, {})[r.lang] = r.share
    owned = {lang: np.array([g for g, by in shares.items() if by.get(lang, 0) >= MIN_RELATIVE_SHARE * max(by.values())],
                            np.uint32) for lang in sizes if lang in learned}
    return LanguageFilter.build(owned)


VERDICT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                      StructField("share", DoubleType())])


def identify(text: Column, languages: LanguageFilter) -> Column:
    """A struct of the most likely language of each whole text, its score and its share.

    The share is the part of the text's n-grams that the language owns, which is low for
    text in a language that was not learned. The score is that share's part of all
    languages' shares. Null texts and texts without a letter are ``und`` with score and
    share 0; so is all text if no language was learned.
    """
    @F.arrow_udf(VERDICT)
    def verdict(texts: pa.Array) -> pa.Array:
        names, scores, own = [], [], []
        for text in pc.utf8_lower(texts):
            shares = languages.shares(text.as_py())
            total = shares.sum()
            names.append(languages.languages[int(shares.argmax())] if len(shares) else UNKNOWN)
            scores.append(float(shares.max() / total) if total else 0.0)
            own.append(float(shares.max()) if total else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(own, pa.float64())], ["lang_pred", "score", "share"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("share"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), verdict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    unseen = held_out(4, 2)
    languages = learn_languages(documents.filter(~unseen))
    return documents.select("doc_id", unseen.alias("held_out"),
                            identify(F.col("text"), languages).alias("found")).select(
                                "doc_id", "held_out", "found.lang_pred", "found.score")
