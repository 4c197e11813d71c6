"""Contiguous shards of nearly equal size, cut from global prefix sums of document sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgewatch.llm.staging import running_totals, staged

#: Bytes that a record costs besides its text.
RECORD_OVERHEAD = 16


def cut_shards(rows: DataFrame, shards: int, order: Sequence[str], size: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows keep the order of the ``order`` columns, nulls first: a shard is one stretch of
    it. A row belongs to the shard in which the middle of its bytes falls, so a shard
    misses the equal share by at most one row at either end. ``size`` must be positive.
    Repeated rows are placed one by one. Pass only the columns that are needed later:
    all of them are shuffled. An empty table gives an empty result.
    """
    total = rows.agg(F.coalesce(F.sum(size), F.lit(1))).first()[0]
    middle = F.col("total_before") * 2 + F.col(size)
    placed = staged(running_totals(rows, order, size).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle / F.lit(2.0 * total / shards))).cast("int")), "shards")
    starts = placed.groupBy("shard").agg(F.min("rows_before").alias("_start"))  # a row per shard
    return (placed.join(F.broadcast(starts), "shard")
            .withColumn("slot", F.col("rows_before") - F.col("_start"))
            .drop("_start", "rows_before", "total_before"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's place in ``shards`` shards of nearly equal bytes, in order of doc_id.

    A document weighs the UTF-8 bytes of its text and :data:`RECORD_OVERHEAD`; a null
    text weighs the overhead alone and has the checksum of no bytes.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return cut_shards(rows, shards, ["doc_id", "size", "text_crc32"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
