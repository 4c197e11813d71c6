"""Versioned tables on plain Parquet: a batch writes only the rows of its own keys.

A job cannot safely overwrite the files it is reading, and plain Parquet has
no ``MERGE``. A table therefore lives under ``base`` as numbered versions plus
a log. Applying a batch merges it with the stored rows of the same keys and
writes the result, and nothing else, to ``base/version=<n>``; only then is a row
appended to ``base/_log``, which is the commit point. A batch id already in the
log is a replay and changes nothing. For readers, the rows of a key in its newest
version replace all older ones.

After :data:`MAX_CHANGES` such versions they are folded into one, so readers never
meet many. The bulk of the table is rewritten only when the changes have grown to
:data:`REWRITE_SHARE` of it, so each stored row is rewritten a few times at most,
however small the batches are. One writer per table is assumed; versions that are no
longer read stay until the owner of the table removes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Versions that may lie over the bulk of a table.
MAX_CHANGES = 8
#: Rows in these versions, as a share of the bulk, from which all is written anew.
REWRITE_SHARE = 0.25

# A version takes the place of all versions from ``since`` on; that of a batch only of itself.
_LOG = "version INT, since INT, batch_id STRING, rows BIGINT, key ARRAY<STRING>, columns STRING"


def _log(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{_LOG}, committed_at TIMESTAMP").parquet(f"{base}/_log")
    except AnalysisException:
        return None


def _live_versions(spark: SparkSession, base: str) -> list[Row]:
    """The log entries of the versions that readers need, oldest first."""
    log, live = _log(spark, base), []
    for entry in [] if log is None else log.orderBy("version").collect():  # a row per batch
        live = [e for e in live if e.version < entry.since] + [entry]
    return live


def _same_key(key: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])


def _read(spark: SparkSession, base: str, live: Sequence[Row]) -> DataFrame:
    """Rows of some versions, without those that a newer one of them replaces."""
    columns, key, oldest = StructType.fromJson(json.loads(live[-1].columns)), live[-1].key, live[0].version
    rows = spark.read.schema(StructType(list(columns.fields)).add("version", "integer")).option("basePath", base).parquet(
        *[f"{base}/version={e.version}" for e in live])
    if len(live) > 1:
        changed = rows.filter(F.col("version") > oldest).groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
            F.max("version").alias("_newest"))
        rows = rows.join(changed, _same_key(key), "left").filter(F.col("version") >= F.coalesce("_newest", F.lit(oldest)))
    return rows.select(*columns.fieldNames())


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The table's current rows; None if nothing was ever written."""
    live = _live_versions(spark, base)
    return _read(spark, base, live) if live else None


def batch_applied(spark: SparkSession, base: str, batch_id: str) -> bool:
    log = _log(spark, base)
    return log is not None and not log.filter(F.col("batch_id") == str(batch_id)).isEmpty()


def _commit(spark: SparkSession, base: str, rows: DataFrame, key: Sequence[str], version: int, since: int,
            batch_id: str | None) -> None:
    path = f"{base}/version={version}"
    rows.hint("rebalance").write.mode("overwrite").parquet(path)
    count = spark.read.schema(rows.schema).parquet(path).count()
    (spark.createDataFrame([(version, since, batch_id, count, list(key), rows.schema.json())], _LOG)
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{base}/_log"))


def compact(spark: SparkSession, base: str) -> None:
    """Fold the versions that lie over the bulk of the table into one, or into the bulk once they are large."""
    live = _live_versions(spark, base)
    if len(live) < 2:
        return
    bulk, changes = live[0], live[1:]
    folded = live if sum(e.rows for e in changes) >= bulk.rows * REWRITE_SHARE else changes
    _commit(spark, base, _read(spark, base, folded), bulk.key, live[-1].version + 1, folded[0].version, None)


def apply_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: str,
                merge: Callable[[DataFrame], DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into the table at ``base`` as a new version; a logged batch id is a no-op.

    ``merge`` receives the union of the batch and the stored rows of its keys, and
    returns the merged rows; it must be idempotent and order-insensitive within the
    batch (for example :func:`forgewatch.operators.landing.merge_issues`). It merges only
    rows that agree in ``key``, nulls included, keeps these columns as they are, and drops no key.
    """
    if batch_applied(spark, base, batch_id):
        return read_current(spark, base)
    live = _live_versions(spark, base)
    if live:
        stored = _read(spark, base, live)
        keys = batch.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct()
        batch = stored.join(keys, _same_key(key), "left_semi").unionByName(batch.select(*stored.columns))
    version = live[-1].version + 1 if live else 0
    _commit(spark, base, merge(batch), key, version, version, str(batch_id))
    if len(live) >= MAX_CHANGES:
        compact(spark, base)
    return read_current(spark, base)
