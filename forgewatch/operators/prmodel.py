"""Merge prediction for open pull requests.

Features are per-pull-request aggregates joined to the pull request (commits,
comments, participants, age, author association, repo watchers and the repo's
merged share). A gradient-boosted tree classifier is trained on closed pull
requests (label: merged) and scores the open ones.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import current_messages, current_pull_requests, latest_snapshot, lower_trim
from forgewatch.functions.time import DEFAULT_AS_OF, to_ts_lit, whole_days
from forgewatch.sources.tables import as_tables

# Author association levels used as an ordinal feature.
ASSOCIATION_LEVELS = {"NONE": 0, "CONTRIBUTOR": 1, "COLLABORATOR": 2, "MEMBER": 3}
FEATURES = ["commit_counts", "comment_counts", "usr_counts", "pr_length", "assc_level", "watchers_count",
            "pr_accept_ratio"]


def _features(t, as_of, open_only: bool) -> DataFrame:
    a = to_ts_lit(as_of)
    pr = current_pull_requests(t, ["repo_id", "pr_src_state", "pr_src_author_association", "pr_created_at",
                                   "pr_closed_at", "pr_merged_at", "commit_shas"])
    is_open = lower_trim("pr_src_state").isin("open", "opened")
    if open_only:
        pr = pr.filter(is_open & (F.col("pr_created_at") > a - F.expr("INTERVAL 200 DAYS")))
    else:
        pr = pr.filter(F.col("pr_closed_at").isNotNull() & ~is_open)
    msgs = (current_messages(t, ["pull_request_id", "cntrb_id"]).filter(F.col("pull_request_id").isNotNull())
            .groupBy("pull_request_id").agg(F.count(F.lit(1)).alias("comment_counts"),
                                            F.countDistinct("cntrb_id").alias("usr_counts")))
    snap = latest_snapshot(t.repo_info.select("repo_id", "repo_info_id", "last_updated", "watchers_count",
                                              "pull_requests_merged", "pull_request_count"),
                           order=("last_updated", "repo_info_id"))
    ratio = F.when(F.col("pull_request_count").isNotNull() & (F.col("pull_request_count") != 0)
                   & F.col("pull_requests_merged").isNotNull(),
                   F.col("pull_requests_merged") / F.col("pull_request_count"))
    snap = snap.select("repo_id", "watchers_count", ratio.alias("pr_accept_ratio"))
    level = F.create_map(*[x for k, v in ASSOCIATION_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    end = a if open_only else F.col("pr_closed_at")
    zero = F.lit(0).cast("long")
    j = pr.join(msgs, "pull_request_id", "left").join(snap, "repo_id", "left")
    return j.select(
        "pull_request_id", "repo_id",
        F.size(F.array_distinct(F.filter("commit_shas", lambda s: s.isNotNull()))).cast("long").alias("commit_counts"),
        F.coalesce("comment_counts", zero).alias("comment_counts"), F.coalesce("usr_counts", zero).alias("usr_counts"),
        whole_days(F.col("pr_created_at"), end).alias("pr_length"),
        level[F.col("pr_src_author_association")].cast("int").alias("assc_level"),
        "watchers_count", "pr_accept_ratio",
        F.col("pr_merged_at").isNotNull().cast("double").alias("label"))


def pr_merge_features(source, path=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features of open pull requests under 200 days old."""
    t = as_tables(source, path)
    return _features(t, as_of, open_only=True).drop("label")


PR_MERGE_FEATURES_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
c AS (SELECT pull_request_id, count(*) AS n, count(DISTINCT cntrb_id) AS u FROM m
      WHERE pull_request_id IS NOT NULL GROUP BY 1),
s AS (SELECT * FROM repo_info
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY last_updated DESC, repo_info_id DESC) = 1),
sh AS (SELECT pull_request_id, count(DISTINCT x) AS n FROM (SELECT pull_request_id, unnest(commit_shas) AS x FROM pr)
       GROUP BY 1)
SELECT pr.pull_request_id, pr.repo_id, coalesce(sh.n, 0) AS commit_counts, coalesce(c.n, 0) AS comment_counts,
  coalesce(c.u, 0) AS usr_counts,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(pr_created_at)) / 86400000000) AS BIGINT) AS pr_length,
  CAST(CASE pr_src_author_association WHEN 'NONE' THEN 0 WHEN 'CONTRIBUTOR' THEN 1 WHEN 'COLLABORATOR' THEN 2
       WHEN 'MEMBER' THEN 3 END AS INT) AS assc_level,
  s.watchers_count,
  CASE WHEN s.pull_request_count IS NOT NULL AND s.pull_request_count <> 0 AND s.pull_requests_merged IS NOT NULL
       THEN s.pull_requests_merged / s.pull_request_count END AS pr_accept_ratio
FROM pr LEFT JOIN c USING (pull_request_id) LEFT JOIN s USING (repo_id) LEFT JOIN sh USING (pull_request_id)
WHERE lower(trim(pr_src_state)) IN ('open', 'opened')
  AND pr_created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 200 DAYS
"""


def _assemble(df: DataFrame) -> DataFrame:
    filled = df.fillna({"assc_level": -1, "watchers_count": 0, "pr_accept_ratio": -1.0})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        filled.select(*[F.col(c).cast("double").alias(c) if c in FEATURES else F.col(c) for c in filled.columns]))


def merge_training_set(source, path=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features of closed pull requests (age to close) with label 1.0 when merged."""
    t = as_tables(source, path)
    return _features(t, as_of, open_only=False)


def fit_merge_model(training: DataFrame, seed=7, max_iter=40):
    """Gradient-boosted trees on a feature table with ``label``."""
    return GBTClassifier(maxIter=max_iter, maxDepth=4, seed=seed).fit(_assemble(training))


def score_merge(model, features: DataFrame) -> DataFrame:
    """Merge probability for each row of a feature table."""
    return model.transform(_assemble(features)).select(
        "pull_request_id", "repo_id", vector_to_array("probability")[1].alias("merge_probability"))


def pr_merge_probability(source, path=None, as_of=DEFAULT_AS_OF, seed=7) -> DataFrame:
    """Merge probability of each open pull request under 200 days old, from a model trained on closed ones."""
    t = as_tables(source, path)
    model = fit_merge_model(merge_training_set(t, None, as_of), seed)
    return score_merge(model, _features(t, as_of, open_only=True))
