"""Token ids equal those of the tiktoken library, and decode to the same bytes."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgewatch.llm import byte_bpe

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
LIBRARY = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_ids_equal_the_library(text):
    assert byte_bpe.Encoder(RANKS)(text).tolist() == LIBRARY.encode_ordinary(text)


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoin", " \n", "é漢🙂"])
def test_very_long_words(alphabet):
    draw = random.Random(5)
    text = "".join(draw.choice(alphabet) for _ in range(30_000))
    assert byte_bpe.Encoder(RANKS)(text).tolist() == LIBRARY.encode_ordinary(text)


def test_short_and_long_words_fold_alike():
    draw = random.Random(6)
    for _ in range(2000):
        word = bytes(draw.choice(b"thesing\xc3\xa9") for _ in range(draw.randrange(1, 60)))
        assert byte_bpe._fold_short(word, RANKS) == byte_bpe._fold_long(word, RANKS)


def test_document_digests(spark, workdir):
    rows = [(1, "Hello  world\n<|endoftext|>"), (2, None), (3, ""), (3, ""), (None, "é" * 50_000)]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "2 as ids").write.parquet(
        f"{workdir}/documents.parquet")
    got = sorted(map(tuple, byte_bpe.document_tokens(spark, workdir).collect()), key=str)
    want = []
    for doc_id, text in rows:
        ids = LIBRARY.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_decode_keeps_null(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, None), (3, [])], "doc_id long, ids array<int>")
    got = {r.doc_id: r.back for r in df.select("doc_id", byte_bpe.decode(F.col("ids"), RANKS).alias("back")).collect()}
    assert bytes(got[1]) == LIBRARY.decode_bytes([1, 2]) and got[2] is None and bytes(got[3]) == b""
