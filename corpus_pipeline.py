"""Prepare a text corpus for training: filter, drop near copies, mix sources, encode.

Each stage takes ``(spark, docs, folder)``, where ``docs`` are the documents that the stage
before it kept and ``folder`` holds the other tables. ``run`` writes what each stage
returns to the cluster's shared folder and goes on from there, so a failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgewatch.llm import byte_bpe, language_id, mixing, near_dedup, quality_rules
from forgewatch.llm.staging import staged

#: Share of a text's n-grams that the best language must own.
MIN_LANGUAGE_SHARE = 0.4


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist of boilerplate.

    That includes null and empty texts. All columns are kept as they are.
    """
    labeller = quality_rules.train_line_labeller(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_rules.assess(F.col("text"), labeller)["kept"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages that the corpus names.

    That includes null texts and those without letters, unless no document names a
    language: then all stay. All columns are kept as they are.
    """
    languages = language_id.learn_languages(docs)
    found = language_id.identify(F.col("text"), languages)
    return docs.filter(found["share"] >= MIN_LANGUAGE_SHARE) if languages.languages else docs


def row_key(docs: DataFrame) -> Column:
    """A key that tells rows apart by all they hold, so reruns agree and doc_id may be null or repeated."""
    return F.xxhash64(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the least doc_id (null last).

    Rows that share a doc_id, or have none, are documents of their own.
    """
    keyed = docs.withColumn("_row", row_key(docs))
    groups = near_dedup.near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_without"), "doc_id", "_row")).alias("_first")
    kept = keyed.select("doc_id", "_row").distinct().join(groups, "_row").groupBy("component_id").agg(first).select(
        "_first._row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put documents in training order, as often as their source's weight asks for.

    The order is that of the rows in the files to which the result is written, file after
    file. Null sources are one source; documents without words are left out. All columns are
    kept as they are, whatever their names.
    """
    keyed = docs.select(row_key(docs).alias("_row"), F.struct(*docs.columns).alias("_doc"))
    sized = keyed.select(F.col("_row").alias("doc_id"), "_doc.source", mixing.word_count(F.col("_doc.text")).alias("size"))
    order = mixing.mix_sources(sized).filter("copy is not null").select(F.col("doc_id").alias("_row"), "copy", "position")
    # The order has a row for each of several equal rows.
    return keyed.dropDuplicates(["_row"]).join(order, "_row").repartitionByRange("position", "_row", "copy").sortWithinPartitions(
        "position", "_row", "copy").select("_doc.*")


def written_order(docs: DataFrame) -> DataFrame:
    """Add ``position``, which grows from row to row and from file to file.

    Files rank by the numbers of the task and of the file within the task, as Spark names them.
    Spark reads files in any order, by size for instance. Rows that come from no file keep
    the order of their partitions.
    """
    task, file = (F.regexp_extract("_metadata.file_name", number, 1).cast("long") for number in (r"part-(\d+)", r"-c(\d+)"))
    try:
        return docs.withColumn("position", F.shiftleft(task, 43) + F.shiftleft(file, 30) + F.col("_metadata.row_index"))
    except AnalysisException:
        return docs.withColumn("position", F.monotonically_increasing_id())


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its ``position`` in the order of the mix.

    Null and empty texts have no ids. Other columns than ``doc_id``, ``source`` and ``lang``
    are left out.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    placed = written_order(docs.select("doc_id", "source", "lang", "text"))
    return placed.select("position", "doc_id", "source", "lang", byte_bpe.encode(F.col("text"), ranks).alias("ids"))


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
