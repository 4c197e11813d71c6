"""Byte-level BPE: texts to token ids by a table of ranks, and back."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes from which a word's merges are kept in a queue.
LONG_WORD = 100
#: Distinct words that a worker remembers before it starts anew, and the longest it remembers.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1_000_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank table of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: from single bytes, always merge the neighbours of lowest rank, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    return _fold_long(word, ranks) if len(word) > LONG_WORD else _fold_short(word, ranks)


def _fold_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Looks over all neighbours before each merge, which is fastest for usual words."""
    rank, never = ranks.get, len(ranks)
    cuts = list(range(len(word) + 1))
    joined = [rank(word[i:i + 2], never) for i in range(len(word) - 1)]
    while joined and (best := min(joined)) < never:
        i = joined.index(best)
        del cuts[i + 1], joined[i]
        if i < len(joined):
            joined[i] = rank(word[cuts[i]:cuts[i + 2]], never)
        if i:
            joined[i - 1] = rank(word[cuts[i - 1]:cuts[i + 1]], never)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps possible merges in a queue, so the time stays near the length of the word."""
    end = list(range(1, len(word) + 1)) + [0]  # end[i]: where the piece that starts at i ends; 0: merged away
    before = list(range(-1, len(word)))
    waiting = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, i, stop = heappop(waiting)
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two has been merged since
        end[i], end[middle] = stop, 0
        if stop < len(word):
            before[stop] = i
            joined = ranks.get(word[i:end[stop]])
            if joined is not None:
                heappush(waiting, (joined, i, end[stop]))
        left = before[i]
        if left >= 0:
            joined = ranks.get(word[left:stop])
            if joined is not None:
                heappush(waiting, (joined, left, stop))
    ids, i = [], 0
    while i < len(word):
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


class Encoder:
    """Encodes texts; each worker folds a distinct word once and remembers its ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern, self._split, self._words = ranks, pattern, None, {}

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern, "_split": None, "_words": {}}

    def __call__(self, text: str | None) -> array:
        if self._split is None:
            self._split = regex.compile(self.pattern).findall
        ids, words = array("i"), self._words
        for word in self._split(text or ""):
            known = words.get(word)
            if known is None:
                data = word.encode("utf-8", "replace")
                known = array("i", fold_merges(data, self.ranks))
                if len(data) <= REMEMBERED_BYTES:
                    if len(words) >= REMEMBERED_WORDS:
                        words.clear()
                    words[word] = known
            ids += known
        return ids


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids (array<int>) of a text column, as whole texts without special tokens; a null text has none."""
    encoder = Encoder(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        values, offsets = array("i"), array("i", [0])
        for text in texts:
            values += encoder(text.as_py())
            offsets.append(len(values))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return ids(text)


def _rows(ids: pa.Array) -> Iterator[list[int]]:
    """The lists of an array, without an object for each id on the way; null as empty."""
    values, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return (values[a:b].tolist() for a, b in zip([0, *ends], ends))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that token ids stand for: their pieces, joined; null for null."""
    pieces = {rank: token for token, rank in ranks.items()}

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(pieces.__getitem__, row)) for row in _rows(rows)], pa.binary())

    return F.when(ids.isNotNull(), joined(ids))


DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                      StructField("decoded_sha256", StringType())])


def token_digests(text: Column, ranks: dict[bytes, int]) -> Column:
    """A struct (:data:`DIGESTS`) of each text's token count and of digests of its ids and of what they decode to.

    One function encodes, digests and decodes, so that each text is encoded once.
    """
    encoder, pieces = Encoder(ranks), {rank: token for token, rank in ranks.items()}

    @F.arrow_udf(DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        counts, names, decoded = [], [], []
        for text in texts:
            ids = encoder(text.as_py()).tolist()
            counts.append(len(ids))
            names.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(b"".join(map(pieces.__getitem__, ids))).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(names, pa.string()),
                                           pa.array(decoded, pa.string())], [f.name for f in DIGESTS])

    return digests(text)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file and defaults to the environment's TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select("doc_id", token_digests(F.col("text"), ranks).alias("found")).select("doc_id", "found.*")
