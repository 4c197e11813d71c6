"""Phrases whose words stand together more often than chance: local mining in shards, then exact counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgewatch.llm.staging import staged

#: Candidates occur at least this often in their language and have two to MAX_WORDS words.
MIN_COUNT, MAX_WORDS = 10, 3
#: A phrase is dropped for a longer one that makes up this share of its occurrences.
ABSORBED_PERCENT = 50
#: Phrases listed for each language.
LISTED = 2000
#: Text that a task mines as one shard, and text split into words at a time.
SHARD_BYTES, CHUNK_BYTES = 8 << 20, 2 << 20
#: 64-bit cells of a phrase filter: 8 MB, whatever the size of the corpus.
FILTER_CELLS = 1 << 20

_END = b"\n"
#: Characters that end a piece count as newlines, tabs as spaces.
_SEPARATORS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", _END * 9 + b" ")
_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOUND = "lang string, words int, phrase string, count long"


def _hash_words(words: Iterable[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64)


def _hash_phrases(word_hashes: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, given the hashes of all first words, all second words and so on."""
    total = sum(h * m for h, m in zip(word_hashes, _MULTIPLIERS))
    total = (total ^ (total >> np.uint64(31))) * _MULTIPLIERS[-1]
    return total ^ (total >> np.uint64(29))


@dataclass(frozen=True)
class PhraseFilter:
    """Bloom filter of fixed size. It may let other phrases through, which costs time but changes no count."""

    cells: np.ndarray

    @staticmethod
    def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each hash and its two bits there."""
        one = np.uint64(1)
        bits = (one << (hashes & np.uint64(63))) | (one << ((hashes >> np.uint64(6)) & np.uint64(63)))
        return ((hashes >> np.uint64(12)) % np.uint64(FILTER_CELLS)).astype(np.int64), bits

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        """A filter that holds all ``phrases`` (``lang``, ``phrase``)."""
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(FILTER_CELLS, np.uint64)
            for batch in batches:
                hashes = [_hash_phrases(_hash_words(p.encode().split(b" "), lang)[:, None])
                          for lang, p in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())]
                if hashes:
                    where, bits = cls._places(np.concatenate(hashes))
                    np.bitwise_or.at(cells, where, bits)
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used].view(np.int64))], ["cell", "bits"])

        held = phrases.select("lang", "phrase").mapInArrow(fill, "cell long, bits long").groupBy("cell").agg(
            F.bit_or("bits").alias("bits")).toArrow()
        cells = np.zeros(FILTER_CELLS, np.uint64)
        cells[held["cell"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        where, bits = self._places(hashes)
        return self.cells[where] & bits == bits


class Shard:
    """The words of some texts in one language as numbers, with -1 between pieces."""

    def __init__(self, texts: Sequence[bytes], lang: str):
        self.lang, chunks, start, size = lang, [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK_BYTES or end == len(texts):
                data = _END.join(texts[start:end]).lower().translate(_SEPARATORS) + _END
                tokens = data.replace(_END, b" \n ").split(b" ")
                chunks.append(pa.array(tokens, pa.binary()).dictionary_encode())
                start, size = end, 0
        column = pa.chunked_array(chunks).unify_dictionaries()
        self.words = column.chunk(0).dictionary
        codes = np.concatenate([c.indices.to_numpy() for c in column.chunks]).astype(np.int64)
        codes = codes[codes != self.words.index(b"").as_py()]
        self.codes = np.where(codes == self.words.index(_END).as_py(), -1, codes)
        self._hashes: np.ndarray | None = None

    def _same(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Number the different phrases that start ``at`` these places; and one place of each."""
        number = self.codes[at]
        for k in range(1, length):
            number = pd.factorize(number * len(self.words) + self.codes[at + k])[0]
        if length == 1:
            number = pd.factorize(number)[0]
        first = np.zeros(number.max(initial=-1) + 1, np.int64)
        first[number[::-1]] = at[::-1]
        return number, first

    def _held(self, first: np.ndarray, length: int, known: PhraseFilter) -> np.ndarray:
        if self._hashes is None:
            self._hashes = _hash_words(self.words.to_pylist(), self.lang)
        return known.may_hold(_hash_phrases([self._hashes[self.codes[first + k]] for k in range(length)]))

    def count(self, length: int, shorter: PhraseFilter | None = None,
              wanted: PhraseFilter | None = None) -> tuple[np.ndarray, np.ndarray]:
        """A place and the count of each phrase of ``length`` words.

        With ``shorter``, only phrases whose parts of one word less are in it; with ``wanted``, only those in it.
        """
        whole = self.codes >= 0
        for k in range(1, length if shorter is None else length - 1):
            whole = whole[:-1] & (self.codes[k:] >= 0)
        at = np.flatnonzero(whole)
        if shorter is not None and len(at):
            number, first = self._same(at, length - 1)
            frequent = np.zeros(len(self.codes) + 1, bool)
            frequent[at] = self._held(first, length - 1, shorter)[number]
            at = np.flatnonzero(frequent[:-1] & frequent[1:])
        number, first = self._same(at, length)
        counts = np.bincount(number, minlength=len(first))
        if wanted is not None:
            held = self._held(first, length, wanted)
            first, counts = first[held], counts[held]
        return first, counts

    def rows(self, first: np.ndarray, counts: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(first), 200_000):
            at = first[i:i + 200_000]
            parts = [self.words.take(pa.array(self.codes[at + k])) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]
            yield _rows(self.lang, length, phrase.cast(pa.string()), counts[i:i + 200_000])


def _rows(lang: str, length: int, phrases: pa.Array, counts: Sequence[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), length, np.int32)), phrases,
         pa.array(counts, pa.int64())], ["lang", "words", "phrase", "count"])


def _miner(lengths: Sequence[int], support: dict[str, float], shorter: PhraseFilter | None, wanted: PhraseFilter | None):
    """Count phrases in shards. ``support`` is the count asked for, per document of the language in the shard."""
    def mine(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        shard = Shard(texts, lang)
        yield _rows(lang, 0, pa.array([""]), [int((shard.codes >= 0).sum())])
        for length in lengths:
            first, counts = shard.count(length, shorter, wanted)
            enough = counts >= support.get(lang, 0) * len(texts) * (1 - 1e-9)
            yield from shard.rows(first[enough], counts[enough], length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                waiting[lang].append(text.as_py())
                size += len(waiting[lang][-1])
                if size >= SHARD_BYTES:
                    for shard in waiting.items():
                        yield from mine(*shard)
                    waiting, size = defaultdict(list), 0
        for shard in waiting.items():
            yield from mine(*shard)
    return run


def count_phrases(docs: DataFrame, lengths: Sequence[int], min_count: int, shorter: PhraseFilter | None = None) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and exact ``count`` of all phrases found ``min_count`` times or more.

    A phrase that is frequent in a language reaches, in one shard at least, that shard's
    part of ``min_count`` (by documents). So shards first report what is frequent by this
    lower count, and then count everything that any of them reported. With so many
    shards that one occurrence is enough, the first reports hold every occurrence and
    their sums are the counts. Rows with 0 words hold the number of all words.
    """
    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))

    wanted = None
    if min_count / max(1, docs.rdd.getNumPartitions()) >= 2:
        support = {r.lang: min_count / r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
        local = docs.mapInArrow(_miner(lengths, support, shorter, None), _FOUND).filter("words > 0")
        wanted = PhraseFilter.of(local.select("lang", "phrase").distinct())
    found = docs.mapInArrow(_miner(lengths, {}, shorter, wanted), _FOUND)
    return staged(total(found).filter((F.col("count") >= min_count) | (F.col("words") == 0)), "phrases")


def _score(a: Column, left: Column, right: Column) -> Column:
    """How often the phrase occurs against its parts, in millionths. Exact: products have up to 37 digits."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 absorbed_percent: int = ABSORBED_PERCENT, listed: int | None = LISTED) -> DataFrame:
    """The most tightly bound phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``; other columns are left out. A-Z count as lower case.
    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into words at spaces
    and tabs, and phrases stay within a piece. ``a`` is the count of a phrase; ``l`` and ``r``
    are those of its two parts at the weakest cut, where ``a * a / (l * r)`` is least; ``n`` is
    the number of words in the language. A phrase that mostly occurs inside a longer one
    is dropped. Null languages are ``und``; null and empty texts hold no words; repeated
    rows count again. Ties in score go to the more frequent phrase, then to byte order.
    ``listed`` of None returns all phrases.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = count_phrases(docs, (1, 2), min_count)
    totals = counted.filter("words = 0").select("lang", F.col("count").alias("n"))
    frequent = counted.filter("words > 0")
    for length in range(3, max_words + 1):
        shorter = PhraseFilter.of(frequent.filter(F.col("words") == length - 1))
        frequent = frequent.union(count_phrases(docs, (length,), min_count, shorter).filter("words > 0"))

    candidates = frequent.filter("words > 1").withColumn("_words", F.split("phrase", " ", -1))
    part = lambda start, length: F.array_join(F.slice("_words", start, length), " ")
    cuts = candidates.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn(
        "_left", part(F.lit(1), F.col("_k"))).withColumn("_right", part(F.col("_k") + 1, F.col("words") - F.col("_k")))
    for side, count in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.first("count").alias("a"), F.min(F.struct(_score(F.col("count"), F.col("l"), F.col("r")).alias("score"), "_k", "l", "r"))
        .alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")

    inside = candidates.filter("words > 2").withColumn(
        "_length", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "_start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_length") + 1))).groupBy(
        "lang", part(F.col("_start"), F.col("_length")).alias("phrase")).agg(F.max("count").alias("_longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("_longer") * 100 < F.col("a") * absorbed_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long"))
    if listed is not None:
        ranked = ranked.filter(F.col("rank") <= listed)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most tightly bound phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
