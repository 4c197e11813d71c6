"""Materialise the current tables once, so many metrics can share them.

Every metric reduces the landed tables to current rows (latest collection per
issue, pull request and message; one row per commit file row and per event).
On a large landing that reduction is a shuffle each metric repeats.
``materialize_current`` does it once per refresh, writes the results under
``out_dir`` (clustered by ``repo_id`` so repo-scoped reads prune well) and
returns a ``Tables`` bundle that marks them as current, so metrics read them
without reducing again. Current rows are the latest rows as collected, not the
null-never-overwrites merge, because metrics follow the latest state (a
reopened issue has no close time).
"""

from __future__ import annotations

from forgewatch.functions.current import latest_per_key
from forgewatch.session import scratch_dir
from forgewatch.sources.schemas import TABLE_NAMES
from forgewatch.sources.tables import Tables, as_tables

CURRENT_KEYS = {"issues": ["issue_id"], "pull_requests": ["pull_request_id"], "messages": ["msg_id"]}
DISTINCT_TABLES = {"commits": "cmt_id", "issue_events": "event_id"}


def materialize_current(source, path=None, out_dir: str | None = None) -> Tables:
    """Write the current issues, pull requests, messages, commits and events; return a bundle using them."""
    t = as_tables(source, path)
    spark = t.spark
    out_dir = (out_dir or scratch_dir(spark, "current")).rstrip("/")
    frames = {}
    for name in TABLE_NAMES:
        df = t.read(name)
        if name in CURRENT_KEYS:
            df = latest_per_key(df, CURRENT_KEYS[name])
        elif name in DISTINCT_TABLES:
            df = df.distinct()
        else:
            frames[name] = df
            continue
        # Ranges of (repo, row id): a repo's rows lie together, and those of a very large one fill several tasks.
        row_id = DISTINCT_TABLES.get(name) or CURRENT_KEYS[name][0]
        df.repartitionByRange("repo_id", row_id).sortWithinPartitions("repo_id", row_id).write.mode("overwrite").parquet(
            f"{out_dir}/{name}")
        frames[name] = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
    return Tables.of(spark, **frames).mark_current(*CURRENT_KEYS, *DISTINCT_TABLES)
