"""Land everything that one collection run brought, for all repositories at once.

Issues, pull requests, events and comments are merged into versioned tables
(:mod:`forgewatch.plans.versioned`). An event or comment may land before its issue
or pull request; it is set aside with the reason and taken up by the run that
brings the parent, so runs over batches end in the same rows as one run over all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import dedupe_by_key, latest_per_key
from forgewatch.operators import landing
from forgewatch.plans.landing_writes import upsert_issues_batch, upsert_pull_requests_batch
from forgewatch.plans.versioned import apply_batch, read_current
from forgewatch.session import scratch_dir
from forgewatch.sources.tables import Tables, as_tables

#: Per table of children: its key, and what splits landed rows into those to store and orphans.
CHILDREN = {"issue_events": ("event_id", landing.land_issue_events, "events"),
            "messages": ("msg_id", landing.land_messages, "messages")}


def _land_children(t: Tables, parents: dict[str, DataFrame], base: str, batch_id: str, name: str) -> None:
    """Store the batch's events or comments, and earlier ones that waited for a parent of this batch."""
    key, split, stored = CHILDREN[name]
    aside = f"{base}/set_aside/{name}"
    rows, waiting = t.read(name), read_current(t.spark, aside)
    if waiting is not None:
        waiting = waiting.filter(F.col("reason").isNotNull())
        rows = rows.unionByName(waiting.select(*[c for c in rows.columns if c in waiting.columns]), allowMissingColumns=True)
    parts = split(Tables.of(t.spark, **parents, **{name: rows}))

    def newest(found):
        return latest_per_key(found, [key], [landing.ORDER_COL] if landing.ORDER_COL in found.columns else ["created_at"])
    landed = apply_batch(t.spark, f"{base}/{name}", parts[stored], batch_id, newest, [key])

    reason = (F.when(F.col("issue_id").isNotNull(), "issue is not stored")
              .when(F.col("pull_request_id").isNotNull(), "pull request is not stored").otherwise("names no parent"))
    orphans = parts["orphans"].withColumn("reason", reason)
    if waiting is not None:
        taken_up = waiting.join(landed.select(key), key, "left_semi").withColumn("reason", F.lit(None).cast("string"))
        orphans = orphans.unionByName(taken_up)
    apply_batch(t.spark, aside, orphans, batch_id, lambda found: dedupe_by_key(
        found, [key], [F.col("reason").isNotNull(), -F.unix_micros(landing.ORDER_COL)]), [key])


def set_aside(spark, base: str, name: str) -> DataFrame:
    """The events (``issue_events``) or comments (``messages``) that still wait for their parent, with the reason."""
    return read_current(spark, f"{base.rstrip('/')}/set_aside/{name}").filter(F.col("reason").isNotNull())


def collect_repo_activity(source, path=None, base: str | None = None, batch_id: str = "all") -> DataFrame:
    """Merge landed activity into the tables under ``base`` and report what each repository has there.

    The tables are ``issues``, ``pull_requests``, ``issue_events`` and ``messages``;
    ``last_collected`` keeps each repository's latest collection time for the next run. A
    run that failed is repeated with the same ``batch_id``; a finished one changes nothing.
    Without ``base`` the tables go to a new folder of the session's shared storage.
    """
    t = as_tables(source, path)
    spark, base = t.spark, (base or scratch_dir(t.spark, "repo-activity")).rstrip("/")
    parents = {"issues": upsert_issues_batch(spark, f"{base}/issues", t.issues, batch_id),
               "pull_requests": upsert_pull_requests_batch(spark, f"{base}/pull_requests", t.pull_requests, batch_id)}
    for name in CHILDREN:
        _land_children(t, parents, base, batch_id, name)

    def latest(rows):
        return rows.groupBy("repo_id").agg(F.max("last_collected").alias("last_collected"))
    times = [t.read(name).select("repo_id", F.col(landing.ORDER_COL).alias("last_collected")) for name in (*parents, *CHILDREN)]
    collected = apply_batch(spark, f"{base}/last_collected", reduce(DataFrame.unionByName, times), batch_id, latest, ["repo_id"])

    kinds = {"issues": parents["issues"].filter(F.col("pull_request").isNull()), "pull_requests": parents["pull_requests"],
             "events": read_current(spark, f"{base}/issue_events"), "messages": read_current(spark, f"{base}/messages")}
    rows = [df.select("repo_id", F.lit(kind).alias("kind")) for kind, df in kinds.items()]
    rows += [set_aside(spark, base, name).select("repo_id", F.lit("set_aside").alias("kind")) for name in CHILDREN]
    columns = (*kinds, "set_aside")
    counts = reduce(DataFrame.unionByName, rows).groupBy("repo_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in columns])
    return t.repos.select("repo_id").distinct().join(counts, "repo_id", "left").join(collected, "repo_id", "left").select(
        "repo_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns], "last_collected")


COLLECT_REPO_ACTIVITY_SQL = """
WITH i AS (SELECT issue_id, arg_max(repo_id, data_collection_date) AS repo_id, max(pull_request) AS pull_request
           FROM issues GROUP BY issue_id),
p AS (SELECT pull_request_id, arg_max(repo_id, data_collection_date) AS repo_id FROM pull_requests GROUP BY pull_request_id),
e AS (SELECT DISTINCT ON (event_id) event_id, repo_id, coalesce(issue_id IN (SELECT issue_id FROM i), false)
        OR coalesce(pull_request_id IN (SELECT pull_request_id FROM p), false) AS kept FROM issue_events),
m AS (SELECT msg_id, repo_id, coalesce(issue_id IN (SELECT issue_id FROM i), false)
        OR coalesce(pull_request_id IN (SELECT pull_request_id FROM p), false) AS kept FROM messages
      QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
u AS (SELECT repo_id, 'i' AS k FROM i WHERE pull_request IS NULL UNION ALL SELECT repo_id, 'p' FROM p
      UNION ALL SELECT repo_id, CASE WHEN kept THEN 'e' ELSE 'a' END FROM e
      UNION ALL SELECT repo_id, CASE WHEN kept THEN 'm' ELSE 'a' END FROM m),
l AS (SELECT repo_id, max(data_collection_date) AS last_collected FROM (
        SELECT repo_id, data_collection_date FROM issues UNION ALL SELECT repo_id, data_collection_date FROM pull_requests
        UNION ALL SELECT repo_id, data_collection_date FROM issue_events UNION ALL SELECT repo_id, data_collection_date FROM messages)
      GROUP BY repo_id)
SELECT r.repo_id, count(*) FILTER (WHERE k = 'i') AS issues, count(*) FILTER (WHERE k = 'p') AS pull_requests,
  count(*) FILTER (WHERE k = 'e') AS events, count(*) FILTER (WHERE k = 'm') AS messages,
  count(*) FILTER (WHERE k = 'a') AS set_aside, CAST(any_value(last_collected) AS TIMESTAMP) AS last_collected
FROM (SELECT DISTINCT repo_id FROM repos) r LEFT JOIN u USING (repo_id) LEFT JOIN l USING (repo_id) GROUP BY r.repo_id
"""
