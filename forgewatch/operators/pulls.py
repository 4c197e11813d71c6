"""Pull request metrics: period counts, durations, response times and per-PR event counts.

Current pull requests are the latest collected row per ``pull_request_id``.
Every child (events, messages, listed commits and files) is aggregated to one
row per pull request *before* it meets the pull request table, so averages
are taken over pull requests and no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import (current_messages, current_pull_requests, distinct_commits,
                                          distinct_events, lower_trim)
from forgewatch.functions.time import (DEFAULT_BEGIN, DEFAULT_END, bucket, check_period, days_between,
                                       hours_between, in_range, to_date_lit, whole_seconds)
from forgewatch.sources.tables import as_tables

# The event kinds counted per pull request, in report order.
PR_EVENT_ACTIONS = ("assigned", "review_requested", "labeled", "unlabeled", "subscribed", "mentioned",
                    "referenced", "closed", "head_ref_force_pushed", "head_ref_deleted", "milestoned",
                    "merged")


def pr_period_counts(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                     end_date=DEFAULT_END) -> DataFrame:
    """Pull requests opened, merged and closed without merge per repo and period."""
    check_period(period)
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "pr_created_at", "pr_closed_at", "pr_merged_at"])
    arms = [
        ("opened", "pr_created_at", F.lit(True)),
        ("merged", "pr_merged_at", F.col("pr_merged_at").isNotNull()),
        ("closed_unmerged", "pr_closed_at", F.col("pr_closed_at").isNotNull() & F.col("pr_merged_at").isNull()),
    ]
    rows = None
    for measure, col, cond in arms:
        part = pr.filter(cond & in_range(col, begin_date, end_date)).select(
            "repo_id", F.lit(measure).alias("measure"), bucket(col, period).alias("period_start"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("repo_id", "measure", "period_start").agg(F.count(F.lit(1)).alias("count"))


PR_PERIOD_COUNTS_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
r AS (
  SELECT repo_id, 'opened' AS measure, date_trunc('day', pr_created_at) AS p FROM pr
   WHERE CAST(pr_created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
  UNION ALL
  SELECT repo_id, 'merged', date_trunc('day', pr_merged_at) FROM pr
   WHERE pr_merged_at IS NOT NULL AND CAST(pr_merged_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
  UNION ALL
  SELECT repo_id, 'closed_unmerged', date_trunc('day', pr_closed_at) FROM pr
   WHERE pr_closed_at IS NOT NULL AND pr_merged_at IS NULL
     AND CAST(pr_closed_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01')
SELECT repo_id, measure, CAST(p AS TIMESTAMP) AS period_start, count(*) AS count FROM r GROUP BY ALL
"""


def review_duration(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Whole seconds from creation to merge per merged pull request created in the range."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "pr_created_at", "pr_merged_at"])
    return (pr.filter(F.col("pr_merged_at").isNotNull() & in_range("pr_created_at", begin_date, end_date))
            .select("pull_request_id", "repo_id", "pr_created_at", "pr_merged_at",
                    whole_seconds("pr_created_at", "pr_merged_at").alias("duration_seconds")))


REVIEW_DURATION_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1)
SELECT pull_request_id, repo_id, CAST(pr_created_at AS TIMESTAMP) AS pr_created_at,
  CAST(pr_merged_at AS TIMESTAMP) AS pr_merged_at,
  CAST(trunc((epoch_us(pr_merged_at) - epoch_us(pr_created_at)) / 1000000) AS BIGINT) AS duration_seconds
FROM pr WHERE pr_merged_at IS NOT NULL
  AND CAST(pr_created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
"""


def _pr_events(t, begin_date=None, end_date=None):
    ev = distinct_events(t, ["pull_request_id", "repo_id", "action", "cntrb_id", "created_at"]).filter(
        F.col("pull_request_id").isNotNull())
    if begin_date is not None:
        ev = ev.filter(in_range("created_at", begin_date, end_date))
    return ev.withColumn("action", lower_trim("action"))


def pull_request_acceptance_rate(source, path=None, group_by="week", begin_date=DEFAULT_BEGIN,
                                 end_date=DEFAULT_END) -> DataFrame:
    """Merged over ready-for-review pull request events per repo and period."""
    check_period(group_by)
    t = as_tables(source, path)
    ev = _pr_events(t, begin_date, end_date)
    agg = ev.groupBy("repo_id", bucket("created_at", group_by).alias("period_start")).agg(
        F.count_if(F.col("action") == "merged").alias("merged"),
        F.count_if(F.col("action") == "ready_for_review").alias("ready"))
    return (agg.filter((F.col("merged") > 0) & (F.col("ready") > 0))
            .withColumn("rate", F.col("merged") / F.col("ready")))


PULL_REQUEST_ACCEPTANCE_RATE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM issue_events
  WHERE pull_request_id IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'),
a AS (SELECT repo_id, CAST(date_trunc('week', created_at) AS TIMESTAMP) AS period_start,
        count(*) FILTER (WHERE lower(trim(action)) = 'merged') AS merged,
        count(*) FILTER (WHERE lower(trim(action)) = 'ready_for_review') AS ready
      FROM ev GROUP BY ALL)
SELECT repo_id, period_start, merged, ready, merged::DOUBLE / ready AS rate FROM a WHERE merged > 0 AND ready > 0
"""

_PART_ORDER = ("year", "month", "week", "day")


def _closed_parts(group_by: str):
    check_period(group_by)
    depth = _PART_ORDER.index(group_by)
    exprs = {"year": F.year("pr_closed_at"), "month": F.month("pr_closed_at"),
             "week": F.weekofyear("pr_closed_at"), "day": F.dayofmonth("pr_closed_at")}
    return [(exprs[p] if i <= depth else F.lit(None)).cast("int").alias(f"closed_{p}")
            for i, p in enumerate(_PART_ORDER)]


_GROUP_COLS = ["repo_id", "merged_status", "closed_year", "closed_month", "closed_week", "closed_day"]


def _closed_prs(t, group_by, begin_date, end_date, extra=()):
    pr = current_pull_requests(t, ["repo_id", "pr_created_at", "pr_closed_at", "pr_merged_at", *extra])
    pr = pr.filter(F.col("pr_closed_at").isNotNull()
                   & (F.to_date("pr_created_at") >= to_date_lit(begin_date))
                   & (F.to_date("pr_closed_at") <= to_date_lit(end_date)))
    return pr.select("*", F.when(F.col("pr_merged_at").isNotNull(), "Merged").otherwise("Rejected")
                     .alias("merged_status"), *_closed_parts(group_by))


def _pr_comment_stats(t):
    """Per pull request: first and last comment time and distinct comment times."""
    m = current_messages(t, ["pull_request_id", "msg_timestamp"]).filter(F.col("pull_request_id").isNotNull())
    return m.groupBy("pull_request_id").agg(
        F.min("msg_timestamp").alias("first_comment"), F.max("msg_timestamp").alias("last_comment"),
        F.countDistinct("msg_timestamp").alias("comment_times"))


def pr_average_response_times(source, path=None, group_by="month", begin_date=DEFAULT_BEGIN,
                              end_date=DEFAULT_END) -> DataFrame:
    """Mean hours to close, to first and last comment, and between comments of commented PRs."""
    t = as_tables(source, path)
    pr = _closed_prs(t, group_by, begin_date, end_date).join(_pr_comment_stats(t), "pull_request_id")
    per = pr.select(
        *_GROUP_COLS,
        hours_between("pr_created_at", "pr_closed_at").alias("h_close"),
        hours_between("pr_created_at", "first_comment").alias("h_first"),
        hours_between("pr_created_at", "last_comment").alias("h_last"),
        (hours_between("first_comment", "last_comment") / F.col("comment_times")).alias("h_between"))
    return per.groupBy(*_GROUP_COLS).agg(
        F.count(F.lit(1)).alias("pull_requests"),
        F.avg("h_close").alias("average_hours_to_close"),
        F.avg("h_first").alias("average_hours_to_first_response"),
        F.avg("h_last").alias("average_hours_to_last_response"),
        F.avg("h_between").alias("average_hours_between_responses"))


PR_AVERAGE_RESPONSE_TIMES_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
c AS (SELECT pull_request_id, min(msg_timestamp) AS f, max(msg_timestamp) AS l,
        count(DISTINCT msg_timestamp) AS n FROM m WHERE pull_request_id IS NOT NULL GROUP BY 1),
p AS (SELECT pr.*, c.*, CASE WHEN pr_merged_at IS NOT NULL THEN 'Merged' ELSE 'Rejected' END AS merged_status
      FROM pr JOIN c USING (pull_request_id)
      WHERE pr_closed_at IS NOT NULL AND CAST(pr_created_at AS DATE) >= DATE '1970-01-01'
        AND CAST(pr_closed_at AS DATE) <= DATE '2026-07-01')
SELECT repo_id, merged_status, CAST(year(pr_closed_at) AS INT) AS closed_year,
  CAST(month(pr_closed_at) AS INT) AS closed_month, CAST(NULL AS INT) AS closed_week,
  CAST(NULL AS INT) AS closed_day, count(*) AS pull_requests,
  avg((epoch_us(pr_closed_at) - epoch_us(pr_created_at)) / 3600e6) AS average_hours_to_close,
  avg((epoch_us(f) - epoch_us(pr_created_at)) / 3600e6) AS average_hours_to_first_response,
  avg((epoch_us(l) - epoch_us(pr_created_at)) / 3600e6) AS average_hours_to_last_response,
  avg((epoch_us(l) - epoch_us(f)) / 3600e6 / n) AS average_hours_between_responses
FROM p GROUP BY ALL
"""


def pr_average_commit_counts(source, path=None, group_by="month", begin_date=DEFAULT_BEGIN,
                             end_date=DEFAULT_END) -> DataFrame:
    """Mean distinct commits per closed pull request, leaving out the merge commit."""
    t = as_tables(source, path)
    pr = _closed_prs(t, group_by, begin_date, end_date,
                     extra=("pr_merge_commit_sha", "commit_shas", "head", "base"))
    pr = pr.filter(F.col("pr_merge_commit_sha").isNotNull())
    # Keep a sha when it is not the merge sha and differs from the head or base sha
    # (SQL comparison semantics: a comparison with a null sha is not a difference).
    kept = F.filter("commit_shas", lambda s: (s != F.col("pr_merge_commit_sha"))
                    & F.coalesce((s != F.col("head.sha")) | (s != F.col("base.sha")), F.lit(False)))
    per = pr.select(*_GROUP_COLS, F.size(F.array_distinct(kept)).alias("n"))
    return per.groupBy(*_GROUP_COLS).agg(
        F.count(F.lit(1)).alias("pull_requests"), F.avg("n").alias("average_commits_per_pull_request"))


PR_AVERAGE_COMMIT_COUNTS_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
p AS (SELECT *, CASE WHEN pr_merged_at IS NOT NULL THEN 'Merged' ELSE 'Rejected' END AS merged_status
      FROM pr WHERE pr_closed_at IS NOT NULL AND pr_merge_commit_sha IS NOT NULL
        AND CAST(pr_created_at AS DATE) >= DATE '1970-01-01' AND CAST(pr_closed_at AS DATE) <= DATE '2026-07-01'),
s AS (SELECT pull_request_id, count(DISTINCT sha) AS n FROM (
        SELECT pull_request_id, unnest(commit_shas) AS sha, pr_merge_commit_sha, head.sha AS hs, base.sha AS bs FROM p)
      WHERE sha <> pr_merge_commit_sha AND coalesce(sha <> hs OR sha <> bs, false) GROUP BY 1)
SELECT repo_id, merged_status, CAST(year(pr_closed_at) AS INT) AS closed_year,
  CAST(month(pr_closed_at) AS INT) AS closed_month, CAST(NULL AS INT) AS closed_week,
  CAST(NULL AS INT) AS closed_day, count(*) AS pull_requests,
  avg(coalesce(n, 0)) AS average_commits_per_pull_request
FROM p LEFT JOIN s USING (pull_request_id) GROUP BY ALL
"""


def _pr_event_counts(t, actions=PR_EVENT_ACTIONS):
    ev = _pr_events(t)
    return ev.groupBy("pull_request_id").agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}_count") for a in actions])


def pr_average_event_counts(source, path=None, group_by="month", begin_date=DEFAULT_BEGIN,
                            end_date=DEFAULT_END) -> DataFrame:
    """Mean per-PR counts of twelve event kinds and of comments, for commented closed PRs."""
    t = as_tables(source, path)
    pr = (_closed_prs(t, group_by, begin_date, end_date)
          .join(_pr_comment_stats(t), "pull_request_id")
          .join(_pr_event_counts(t), "pull_request_id", "left"))
    aggs = [F.avg(F.coalesce(F.col(f"{a}_count"), F.lit(0))).alias(f"average_{a}_count")
            for a in PR_EVENT_ACTIONS]
    return pr.groupBy(*_GROUP_COLS).agg(
        F.count(F.lit(1)).alias("pull_requests"), *aggs,
        F.avg("comment_times").alias("average_comments_count"))


PR_AVERAGE_EVENT_COUNTS_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
c AS (SELECT pull_request_id, count(DISTINCT msg_timestamp) AS n FROM m WHERE pull_request_id IS NOT NULL GROUP BY 1),
ev AS (SELECT pull_request_id, lower(trim(action)) AS a FROM (SELECT DISTINCT ON (event_id) * FROM issue_events)
       WHERE pull_request_id IS NOT NULL),
e AS (SELECT pull_request_id,
   count(*) FILTER (WHERE a = 'assigned') AS assigned, count(*) FILTER (WHERE a = 'review_requested') AS review_requested,
   count(*) FILTER (WHERE a = 'labeled') AS labeled, count(*) FILTER (WHERE a = 'unlabeled') AS unlabeled,
   count(*) FILTER (WHERE a = 'subscribed') AS subscribed, count(*) FILTER (WHERE a = 'mentioned') AS mentioned,
   count(*) FILTER (WHERE a = 'referenced') AS referenced, count(*) FILTER (WHERE a = 'closed') AS closed,
   count(*) FILTER (WHERE a = 'head_ref_force_pushed') AS head_ref_force_pushed,
   count(*) FILTER (WHERE a = 'head_ref_deleted') AS head_ref_deleted,
   count(*) FILTER (WHERE a = 'milestoned') AS milestoned, count(*) FILTER (WHERE a = 'merged') AS merged
   FROM ev GROUP BY 1),
p AS (SELECT pr.*, c.n, e.*, CASE WHEN pr_merged_at IS NOT NULL THEN 'Merged' ELSE 'Rejected' END AS merged_status
      FROM pr JOIN c USING (pull_request_id) LEFT JOIN e USING (pull_request_id)
      WHERE pr_closed_at IS NOT NULL AND CAST(pr_created_at AS DATE) >= DATE '1970-01-01'
        AND CAST(pr_closed_at AS DATE) <= DATE '2026-07-01')
SELECT repo_id, merged_status, CAST(year(pr_closed_at) AS INT) AS closed_year,
  CAST(month(pr_closed_at) AS INT) AS closed_month, CAST(NULL AS INT) AS closed_week,
  CAST(NULL AS INT) AS closed_day, count(*) AS pull_requests,
  avg(coalesce(assigned, 0)) AS average_assigned_count, avg(coalesce(review_requested, 0)) AS average_review_requested_count,
  avg(coalesce(labeled, 0)) AS average_labeled_count, avg(coalesce(unlabeled, 0)) AS average_unlabeled_count,
  avg(coalesce(subscribed, 0)) AS average_subscribed_count, avg(coalesce(mentioned, 0)) AS average_mentioned_count,
  avg(coalesce(referenced, 0)) AS average_referenced_count, avg(coalesce(closed, 0)) AS average_closed_count,
  avg(coalesce(head_ref_force_pushed, 0)) AS average_head_ref_force_pushed_count,
  avg(coalesce(head_ref_deleted, 0)) AS average_head_ref_deleted_count,
  avg(coalesce(milestoned, 0)) AS average_milestoned_count, avg(coalesce(merged, 0)) AS average_merged_count,
  avg(n) AS average_comments_count
FROM p GROUP BY ALL
"""


def pr_merged_status_counts(source, path=None, group_by="month", begin_date=DEFAULT_BEGIN,
                            end_date=DEFAULT_END) -> DataFrame:
    """Closed pull requests per repo, merged status and close period."""
    t = as_tables(source, path)
    pr = _closed_prs(t, group_by, begin_date, end_date)
    return pr.groupBy(*_GROUP_COLS).agg(F.count(F.lit(1)).alias("pull_requests"))


PR_MERGED_STATUS_COUNTS_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1)
SELECT repo_id, CASE WHEN pr_merged_at IS NOT NULL THEN 'Merged' ELSE 'Rejected' END AS merged_status,
  CAST(year(pr_closed_at) AS INT) AS closed_year, CAST(month(pr_closed_at) AS INT) AS closed_month,
  CAST(NULL AS INT) AS closed_week, CAST(NULL AS INT) AS closed_day, count(*) AS pull_requests
FROM pr WHERE pr_closed_at IS NOT NULL AND CAST(pr_created_at AS DATE) >= DATE '1970-01-01'
  AND CAST(pr_closed_at AS DATE) <= DATE '2026-07-01'
GROUP BY ALL
"""


def toss_pr_summary(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Per repo: (merged + ready-for-review) over closed PR events, and mean days to merge (-1 if none)."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "pr_created_at", "pr_merged_at"])
    repos = pr.select("repo_id").distinct()
    ev = _pr_events(t, begin_date, end_date).groupBy("repo_id").agg(
        F.count_if(F.col("action").isin("merged", "ready_for_review")).alias("accepted"),
        F.count_if(F.col("action") == "closed").alias("closed"))
    merge_days = (pr.filter(F.col("pr_merged_at").isNotNull() & in_range("pr_created_at", begin_date, end_date))
                  .groupBy("repo_id").agg(F.avg(days_between("pr_created_at", "pr_merged_at")).alias("d")))
    return (repos.join(ev, "repo_id", "left").join(merge_days, "repo_id", "left")
            .select("repo_id",
                    F.when(F.col("closed") > 0, F.col("accepted") / F.col("closed")).alias("acceptance_rate"),
                    F.coalesce("d", F.lit(-1.0)).alias("average_days_to_merge")))


TOSS_PR_SUMMARY_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
ev AS (SELECT repo_id, lower(trim(action)) AS a FROM (SELECT DISTINCT ON (event_id) * FROM issue_events)
       WHERE pull_request_id IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'),
e AS (SELECT repo_id, count(*) FILTER (WHERE a IN ('merged','ready_for_review')) AS acc,
        count(*) FILTER (WHERE a = 'closed') AS cl FROM ev GROUP BY 1),
d AS (SELECT repo_id, avg((epoch_us(pr_merged_at) - epoch_us(pr_created_at)) / 86400e6) AS d FROM pr
      WHERE pr_merged_at IS NOT NULL AND CAST(pr_created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
      GROUP BY 1)
SELECT r.repo_id, CASE WHEN cl > 0 THEN acc::DOUBLE / cl END AS acceptance_rate,
       coalesce(d.d, -1.0) AS average_days_to_merge
FROM (SELECT DISTINCT repo_id FROM pr) r LEFT JOIN e USING (repo_id) LEFT JOIN d USING (repo_id)
"""


def _responses(t):
    """Distinct (pull request, time, author) of plain and review comments."""
    m = current_messages(t, ["pull_request_id", "msg_timestamp", "cntrb_id"]).filter(
        F.col("pull_request_id").isNotNull())
    return m.select("pull_request_id", "msg_timestamp", "cntrb_id").distinct()


def pr_responses(source, path=None) -> DataFrame:
    """Every current pull request with the distinct times and authors of its comments."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id"])
    return pr.join(_responses(t), "pull_request_id", "left").select(
        "pull_request_id", "repo_id", "msg_timestamp", "cntrb_id")


PR_RESPONSES_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
r AS (SELECT DISTINCT pull_request_id, msg_timestamp, cntrb_id FROM m WHERE pull_request_id IS NOT NULL)
SELECT pr.pull_request_id, pr.repo_id, CAST(r.msg_timestamp AS TIMESTAMP) AS msg_timestamp, r.cntrb_id
FROM pr LEFT JOIN r USING (pull_request_id)
"""


def pr_response_times(source, path=None) -> DataFrame:
    """Wide per pull request table of close and response times, event counts and sizes."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "pr_created_at", "pr_closed_at", "pr_merged_at",
                                   "commit_shas", "files", "base"])
    resp = _responses(t).groupBy("pull_request_id").agg(
        F.min("msg_timestamp").alias("first_response"), F.max("msg_timestamp").alias("last_response"),
        F.count(F.lit(1)).alias("comments"))
    kept = ("assigned", "review_requested", "labeled", "merged", "closed")
    events = _pr_event_counts(t, kept)
    j = pr.join(resp, "pull_request_id", "left").join(events, "pull_request_id", "left")
    fallback = F.coalesce("pr_merged_at", "pr_closed_at")
    nonnull_shas = F.filter("commit_shas", lambda s: s.isNotNull())
    paths = F.filter(F.transform("files", lambda f: f["path"]), lambda p: p.isNotNull())
    return j.select(
        "pull_request_id", "repo_id",
        hours_between("pr_created_at", "pr_closed_at").alias("hours_to_close"),
        hours_between("pr_created_at", F.coalesce("first_response", fallback)).alias("hours_to_first_response"),
        hours_between("pr_created_at", F.coalesce("last_response", fallback)).alias("hours_to_last_response"),
        *[F.coalesce(F.col(f"{a}_count"), F.lit(0)).cast("long").alias(f"{a}_count") for a in kept],
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.size(F.array_distinct(nonnull_shas)).cast("long").alias("commits"),
        F.aggregate("files", F.lit(0).cast("long"),
                    lambda acc, f: acc + F.coalesce(f["additions"], F.lit(0).cast("long"))).alias("lines_added"),
        F.aggregate("files", F.lit(0).cast("long"),
                    lambda acc, f: acc + F.coalesce(f["deletions"], F.lit(0).cast("long"))).alias("lines_removed"),
        F.size(F.array_distinct(paths)).cast("long").alias("files"),
        F.col("base.label").alias("base_label"))


PR_RESPONSE_TIMES_SQL = """
WITH pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
r AS (SELECT pull_request_id, min(msg_timestamp) AS f, max(msg_timestamp) AS l, count(*) AS n FROM
        (SELECT DISTINCT pull_request_id, msg_timestamp, cntrb_id FROM m WHERE pull_request_id IS NOT NULL) GROUP BY 1),
ev AS (SELECT pull_request_id, lower(trim(action)) AS a FROM (SELECT DISTINCT ON (event_id) * FROM issue_events)
       WHERE pull_request_id IS NOT NULL),
e AS (SELECT pull_request_id, count(*) FILTER (WHERE a = 'assigned') AS assigned,
        count(*) FILTER (WHERE a = 'review_requested') AS review_requested,
        count(*) FILTER (WHERE a = 'labeled') AS labeled, count(*) FILTER (WHERE a = 'merged') AS merged,
        count(*) FILTER (WHERE a = 'closed') AS closed FROM ev GROUP BY 1),
fl AS (SELECT pull_request_id, coalesce(sum(coalesce(f.additions, 0)), 0) AS la,
          coalesce(sum(coalesce(f.deletions, 0)), 0) AS lr, count(DISTINCT f.path) AS nf
       FROM (SELECT pull_request_id, unnest(files) AS f FROM pr) GROUP BY 1),
cm AS (SELECT pull_request_id, count(DISTINCT s) AS nc FROM (SELECT pull_request_id, unnest(commit_shas) AS s FROM pr) GROUP BY 1)
SELECT pr.pull_request_id, pr.repo_id,
  (epoch_us(pr_closed_at) - epoch_us(pr_created_at)) / 3600e6 AS hours_to_close,
  (epoch_us(coalesce(r.f, pr_merged_at, pr_closed_at)) - epoch_us(pr_created_at)) / 3600e6 AS hours_to_first_response,
  (epoch_us(coalesce(r.l, pr_merged_at, pr_closed_at)) - epoch_us(pr_created_at)) / 3600e6 AS hours_to_last_response,
  coalesce(assigned, 0) AS assigned_count, coalesce(review_requested, 0) AS review_requested_count,
  coalesce(labeled, 0) AS labeled_count, coalesce(merged, 0) AS merged_count, coalesce(closed, 0) AS closed_count,
  coalesce(r.n, 0) AS comments, coalesce(cm.nc, 0) AS commits, CAST(coalesce(fl.la, 0) AS BIGINT) AS lines_added,
  CAST(coalesce(fl.lr, 0) AS BIGINT) AS lines_removed, coalesce(fl.nf, 0) AS files, pr.base.label AS base_label
FROM pr LEFT JOIN r USING (pull_request_id) LEFT JOIN e USING (pull_request_id)
  LEFT JOIN fl USING (pull_request_id) LEFT JOIN cm USING (pull_request_id)
"""


def pr_merge_contributor_new(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                             end_date=DEFAULT_END) -> DataFrame:
    """Author emails per repo and period of their first commit within the range."""
    check_period(period)
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_author_email", "cmt_author_date"]).filter(
        in_range("cmt_author_date", begin_date, end_date))
    first = c.groupBy("repo_id", "cmt_author_email").agg(F.min("cmt_author_date").alias("first"))
    return (first.groupBy("repo_id", bucket("first", period).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("new_authors")))


PR_MERGE_CONTRIBUTOR_NEW_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits
           WHERE cmt_author_date BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'),
f AS (SELECT repo_id, cmt_author_email, min(cmt_author_date) AS first FROM c GROUP BY ALL)
SELECT repo_id, CAST(date_trunc('day', first) AS TIMESTAMP) AS period_start, count(*) AS new_authors
FROM f GROUP BY ALL
"""


def assignment_events(source, path=None) -> DataFrame:
    """Every current issue and pull request with its assign and unassign events, if any."""
    from forgewatch.functions.current import current_issues
    t = as_tables(source, path)
    ev = distinct_events(t, ["issue_id", "pull_request_id", "action", "cntrb_id", "created_at"]).withColumn(
        "action", lower_trim("action")).filter(F.col("action").isin("assigned", "unassigned"))
    cols = ["event_id", "action", "cntrb_id", "created_at"]
    iss = current_issues(t, ["repo_id"]).select(F.lit("issue").alias("parent_type"),
                                                F.col("issue_id").alias("parent_id"), "repo_id")
    prs = current_pull_requests(t, ["repo_id"]).select(F.lit("pull_request").alias("parent_type"),
                                                       F.col("pull_request_id").alias("parent_id"), "repo_id")
    iev = ev.filter(F.col("issue_id").isNotNull()).select(F.col("issue_id").alias("parent_id"), *cols)
    pev = ev.filter(F.col("pull_request_id").isNotNull()).select(F.col("pull_request_id").alias("parent_id"), *cols)
    return (iss.join(iev, "parent_id", "left").unionByName(prs.join(pev, "parent_id", "left"))
            .select("parent_type", "parent_id", "repo_id", *cols))


ASSIGNMENT_EVENTS_SQL = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
ev AS (SELECT event_id, issue_id, pull_request_id, lower(trim(action)) AS action, cntrb_id, created_at
       FROM (SELECT DISTINCT ON (event_id) * FROM issue_events)
       WHERE lower(trim(action)) IN ('assigned', 'unassigned'))
SELECT 'issue' AS parent_type, iss.issue_id AS parent_id, iss.repo_id, ev.event_id, ev.action, ev.cntrb_id,
       CAST(ev.created_at AS TIMESTAMP) AS created_at
FROM iss LEFT JOIN ev ON ev.issue_id = iss.issue_id WHERE iss.pull_request IS NULL
UNION ALL
SELECT 'pull_request', pr.pull_request_id, pr.repo_id, ev.event_id, ev.action, ev.cntrb_id,
       CAST(ev.created_at AS TIMESTAMP)
FROM pr LEFT JOIN ev ON ev.pull_request_id = pr.pull_request_id
"""
