"""Current rows of landed tables, and keyed deduplication.

Collections land the same entity many times. "Current" means the row with the
greatest ``data_collection_date`` per natural key; for the landed tables,
rows that tie on key and collection time are exact copies, so any of them is
the answer. The ``row_number() = 1`` filter lets Spark insert a partial
group limit before the shuffle, so only one candidate per key and task is
exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgewatch.functions.joins import spread
from forgewatch.sources.tables import Tables


def _desc(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column] = ("data_collection_date",)) -> DataFrame:
    """The row with the greatest ``order`` per key (ties broken by later columns)."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal on the key are copies."""
    return df.dropDuplicates(list(keys))


def current_issues(t: Tables, columns: Sequence[str] | None = None,
                   include_pull_requests: bool = False) -> DataFrame:
    """Latest row per issue_id; by default only true issues (pull_request null)."""
    df = t.issues
    if columns is not None:
        need = list(dict.fromkeys(["issue_id", "pull_request", "data_collection_date", *columns]))
        df = df.select(*need)
    if not t.is_current("issues"):
        df = latest_per_key(df, ["issue_id"])
    if not include_pull_requests:
        df = df.filter(F.col("pull_request").isNull())
    if columns is not None:
        df = df.select(*dict.fromkeys(["issue_id", *columns]))
    return df


def current_pull_requests(t: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    df = t.pull_requests
    if columns is not None:
        need = list(dict.fromkeys(["pull_request_id", "data_collection_date", *columns]))
        df = df.select(*need)
    if not t.is_current("pull_requests"):
        df = latest_per_key(df, ["pull_request_id"])
    if columns is not None:
        df = df.select(*dict.fromkeys(["pull_request_id", *columns]))
    return df


def current_messages(t: Tables, columns: Sequence[str] | None = None, for_texts: bool = False) -> DataFrame:
    """Latest row per msg_id; ``for_texts`` deals them over many tasks, for slow work on their texts."""
    df = t.messages
    if columns is not None:
        need = list(dict.fromkeys(["msg_id", "data_collection_date", *columns]))
        df = df.select(*need)
    if for_texts:
        df = spread(df, "msg_id")
    if not t.is_current("messages"):
        df = latest_per_key(df, ["msg_id"])
    if columns is not None:
        df = df.select(*dict.fromkeys(["msg_id", *columns]))
    return df


def distinct_commits(t: Tables, columns: Sequence[str]) -> DataFrame:
    """Commit file rows distinct by cmt_id, narrowed to ``columns`` first.

    Rows equal in cmt_id are exact copies, so ``distinct`` over the narrowed
    columns (a hash aggregate keyed by the row, deduplicated map-side) keeps
    exactly one row per cmt_id.
    """
    cols = list(dict.fromkeys(["cmt_id", *columns]))
    narrowed = t.commits.select(*cols)
    return narrowed if t.is_current("commits") else narrowed.distinct()


def distinct_events(t: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Event rows distinct by event_id (rows equal in event_id are exact copies)."""
    df = t.issue_events
    if columns is not None:
        df = df.select(*dict.fromkeys(["event_id", *columns]))
    if t.is_current("issue_events"):
        return df
    return df.distinct() if columns is not None else df.dropDuplicates(["event_id"])


def latest_snapshot(repo_info: DataFrame, order: Sequence[str] = ("data_collection_date", "repo_info_id"),
                    where: Column | None = None) -> DataFrame:
    """Each repo's latest repo_info row by (data_collection_date, repo_info_id)."""
    df = repo_info if where is None else repo_info.filter(where)
    return latest_per_key(df, ["repo_id"], order)


def lower_trim(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def dedupe_by_key(df: DataFrame, keys: Sequence[str] | None = None,
                  order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first row per natural key by ``order`` (ascending); with no keys, exact copies dropped."""
    if not keys:
        return df.distinct()
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_last()
                                            for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
