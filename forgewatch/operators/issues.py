"""Issue metrics: counts per period, durations, participants, backlog and closers.

All metrics start from *current* issues: the latest collected row per
``issue_id``; "issues" are the rows with a null ``pull_request`` unless a
metric says otherwise. Child tables (events, messages) are reduced to the
issue key before they meet the issue table, so no join multiplies rows.
Every aggregation is grouped by repository with partial (map-side)
aggregation, so a repository holding a large share of rows does not end up
in a single task.

The ``*_SQL`` constants state the same results in plain SQL over the landed
tables; the test suite runs them in DuckDB against the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import (current_issues, current_messages, distinct_events,
                                          lower_trim)
from forgewatch.functions.time import (DEFAULT_AS_OF, DEFAULT_BEGIN, DEFAULT_END, bucket, check_period,
                                       in_range, monday, seconds_between, to_ts_lit, whole_days,
                                       whole_seconds)
from forgewatch.sources.tables import as_tables

OPEN_STATES = ("open", "opened")


def _is_open(col="issue_state"):
    return lower_trim(col).isin(*OPEN_STATES)


def issue_period_counts(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                        end_date=DEFAULT_END) -> DataFrame:
    """Issues opened ('new'), closed ('closed') and issue events ('active') per repo and period."""
    check_period(period)
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "created_at", "closed_at"])
    new = iss.filter(in_range("created_at", begin_date, end_date)).select(
        "repo_id", F.lit("new").alias("measure"), bucket("created_at", period).alias("period_start"))
    closed = iss.filter(F.col("closed_at").isNotNull() & in_range("closed_at", begin_date, end_date)).select(
        "repo_id", F.lit("closed").alias("measure"), bucket("closed_at", period).alias("period_start"))
    events = (distinct_events(t, ["issue_id", "created_at"])
              .filter(in_range("created_at", begin_date, end_date))
              .join(iss.select("issue_id", "repo_id"), "issue_id")
              .select("repo_id", F.lit("active").alias("measure"),
                      bucket("created_at", period).alias("period_start")))
    return (new.unionByName(closed).unionByName(events)
            .groupBy("repo_id", "measure", "period_start").agg(F.count(F.lit(1)).alias("count")))


ISSUE_PERIOD_COUNTS_SQL = """
WITH cur AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
iss AS (SELECT * FROM cur WHERE pull_request IS NULL),
ev AS (SELECT DISTINCT ON (event_id) * FROM issue_events),
rows AS (
  SELECT repo_id, 'new' AS measure, date_trunc('day', created_at) AS p FROM iss
   WHERE CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
  UNION ALL
  SELECT repo_id, 'closed', date_trunc('day', closed_at) FROM iss
   WHERE closed_at IS NOT NULL AND CAST(closed_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
  UNION ALL
  SELECT iss.repo_id, 'active', date_trunc('day', ev.created_at) FROM ev JOIN iss USING (issue_id)
   WHERE CAST(ev.created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01')
SELECT repo_id, measure, CAST(p AS TIMESTAMP) AS period_start, count(*) AS count
FROM rows GROUP BY ALL
"""


def issue_duration(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Seconds from creation to close per closed issue created in the range."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "created_at", "closed_at"])
    return (iss.filter(F.col("closed_at").isNotNull() & in_range("created_at", begin_date, end_date))
            .select("issue_id", "repo_id", "created_at", "closed_at",
                    whole_seconds("created_at", "closed_at").alias("duration_seconds")))


ISSUE_DURATION_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT issue_id, repo_id, CAST(created_at AS TIMESTAMP) AS created_at, CAST(closed_at AS TIMESTAMP) AS closed_at,
       CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS duration_seconds
FROM iss WHERE pull_request IS NULL AND closed_at IS NOT NULL
  AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
"""


def issue_participants(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Distinct commenters plus the closer per issue; zero when nobody qualifies."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "cntrb_id", "created_at"]).filter(
        in_range("created_at", begin_date, end_date))
    commenters = current_messages(t, ["issue_id", "cntrb_id"]).filter(F.col("issue_id").isNotNull())
    people = (commenters.select("issue_id", "cntrb_id")
              .unionByName(iss.select("issue_id", "cntrb_id"))
              .filter(F.col("cntrb_id").isNotNull())
              .groupBy("issue_id").agg(F.countDistinct("cntrb_id").alias("participants")))
    return (iss.select("issue_id", "repo_id").join(people, "issue_id", "left")
            .select("issue_id", "repo_id", F.coalesce("participants", F.lit(0)).cast("long").alias("participants")))


ISSUE_PARTICIPANTS_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
i AS (SELECT * FROM iss WHERE pull_request IS NULL
      AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'),
m AS (SELECT * FROM messages
      QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
p AS (SELECT issue_id, cntrb_id FROM m WHERE issue_id IS NOT NULL
      UNION ALL SELECT issue_id, cntrb_id FROM i)
SELECT i.issue_id, i.repo_id,
       CAST((SELECT count(DISTINCT p.cntrb_id) FROM p WHERE p.issue_id = i.issue_id) AS BIGINT) AS participants
FROM i
"""


def issue_backlog_throughput(source, path=None) -> DataFrame:
    """Open, closed and all current issues per repo, and closed over all."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "issue_state"])
    state = lower_trim("issue_state")
    agg = iss.groupBy("repo_id").agg(
        F.count_if(state.isin(*OPEN_STATES)).alias("open_issues"),
        F.count_if(state == "closed").alias("closed_issues"),
        F.count(F.lit(1)).alias("all_issues"))
    return agg.withColumn(
        "throughput",
        F.when(F.col("closed_issues") > 0, F.col("closed_issues") / F.col("all_issues")))


ISSUE_BACKLOG_THROUGHPUT_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT repo_id,
  count(*) FILTER (WHERE lower(trim(issue_state)) IN ('open','opened')) AS open_issues,
  count(*) FILTER (WHERE lower(trim(issue_state)) = 'closed') AS closed_issues,
  count(*) AS all_issues,
  CASE WHEN count(*) FILTER (WHERE lower(trim(issue_state)) = 'closed') > 0
       THEN (count(*) FILTER (WHERE lower(trim(issue_state)) = 'closed'))::DOUBLE / count(*) END AS throughput
FROM iss WHERE pull_request IS NULL GROUP BY repo_id
"""


def issues_open_age(source, path=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole days each open issue has been open as of ``as_of``."""
    t = as_tables(source, path)
    as_of_ts = to_ts_lit(as_of)
    iss = current_issues(t, ["repo_id", "issue_state", "created_at"])
    return (iss.filter(_is_open() & (F.col("created_at") < as_of_ts))
            .select("issue_id", "repo_id", "created_at",
                    whole_days(F.col("created_at"), as_of_ts).alias("open_days")))


ISSUES_OPEN_AGE_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT issue_id, repo_id, CAST(created_at AS TIMESTAMP) AS created_at,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 86400000000) AS BIGINT) AS open_days
FROM iss WHERE pull_request IS NULL AND lower(trim(issue_state)) IN ('open','opened')
  AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""


def issues_closed_resolution_duration(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                                      end_date=DEFAULT_END) -> DataFrame:
    """Whole days to close per closed issue, with bucketed open and close times."""
    check_period(period)
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "created_at", "closed_at"])
    return (iss.filter(F.col("closed_at").isNotNull() & in_range("created_at", begin_date, end_date))
            .select("issue_id", "repo_id",
                    bucket("created_at", period).alias("created_bucket"),
                    bucket("closed_at", period).alias("closed_bucket"),
                    whole_days("created_at", "closed_at").alias("diff_days")))


ISSUES_CLOSED_RESOLUTION_DURATION_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT issue_id, repo_id,
  CAST(date_trunc('day', created_at) AS TIMESTAMP) AS created_bucket,
  CAST(date_trunc('day', closed_at) AS TIMESTAMP) AS closed_bucket,
  CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 86400000000) AS BIGINT) AS diff_days
FROM iss WHERE pull_request IS NULL AND closed_at IS NOT NULL
  AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
"""


def average_issue_resolution_time(source, path=None) -> DataFrame:
    """Mean seconds from creation to close of closed issues, per repo."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "created_at", "closed_at"]).filter(F.col("closed_at").isNotNull())
    return iss.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("closed_issues"),
        F.avg(seconds_between("created_at", "closed_at")).alias("avg_seconds"))


AVERAGE_ISSUE_RESOLUTION_TIME_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT repo_id, count(*) AS closed_issues,
  avg((epoch_us(closed_at) - epoch_us(created_at)) / 1e6) AS avg_seconds
FROM iss WHERE pull_request IS NULL AND closed_at IS NOT NULL GROUP BY repo_id
"""


def issues_maintainer_response_duration(source, path=None, begin_date=DEFAULT_BEGIN,
                                        end_date=DEFAULT_END) -> DataFrame:
    """Mean whole days to an issue's first comment by anyone, per repo."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "created_at"]).filter(in_range("created_at", begin_date, end_date))
    first = (current_messages(t, ["issue_id", "msg_timestamp"])
             .filter(F.col("issue_id").isNotNull())
             .groupBy("issue_id").agg(F.min("msg_timestamp").alias("first_comment")))
    per_issue = iss.join(first, "issue_id").select(
        "repo_id", whole_days("created_at", "first_comment").alias("days"))
    return per_issue.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("issues"), F.avg("days").alias("average_days_comment"))


ISSUES_MAINTAINER_RESPONSE_DURATION_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
      QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
f AS (SELECT issue_id, min(msg_timestamp) AS fc FROM m WHERE issue_id IS NOT NULL GROUP BY issue_id)
SELECT repo_id, count(*) AS issues,
  avg(CAST(trunc((epoch_us(fc) - epoch_us(created_at)) / 86400000000) AS BIGINT)) AS average_days_comment
FROM iss JOIN f USING (issue_id)
WHERE pull_request IS NULL AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
GROUP BY repo_id
"""


def weekly_open_closed_issue_counts(source, path=None) -> DataFrame:
    """Open and closed issues per repo and Monday of the week of creation."""
    t = as_tables(source, path)
    s = lower_trim("issue_state")
    iss = current_issues(t, ["repo_id", "issue_state", "created_at"]).select(
        "repo_id", monday("created_at").alias("week_start"),
        F.when(s.isin(*OPEN_STATES), "open").when(s == "closed", "closed").alias("state"))
    return (iss.filter(F.col("state").isNotNull())
            .groupBy("repo_id", "week_start", "state").agg(F.count(F.lit(1)).alias("issues")))


WEEKLY_OPEN_CLOSED_ISSUE_COUNTS_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
s AS (SELECT repo_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
        CASE WHEN lower(trim(issue_state)) IN ('open','opened') THEN 'open'
             WHEN lower(trim(issue_state)) = 'closed' THEN 'closed' END AS state
      FROM iss WHERE pull_request IS NULL)
SELECT repo_id, week_start, state, count(*) AS issues FROM s WHERE state IS NOT NULL GROUP BY ALL
"""

COMMENT_DIVISORS = {"week": 7, "month": 30, "year": 365}


def _issue_comments(t):
    iss = current_issues(t, ["repo_id"])
    msgs = current_messages(t, ["issue_id", "msg_timestamp"]).filter(F.col("issue_id").isNotNull())
    return msgs.join(iss, "issue_id").select("repo_id", "msg_id", "msg_timestamp")


def issue_comments_mean(source, path=None, group_by="week") -> DataFrame:
    """Issue comments per period divided by a fixed 7, 30 or 365 days, per repo."""
    if group_by not in COMMENT_DIVISORS:
        raise ValueError(f"group_by must be one of {tuple(COMMENT_DIVISORS)}, got {group_by!r}")
    t = as_tables(source, path)
    c = _issue_comments(t)
    return (c.groupBy("repo_id", bucket(F.to_date("msg_timestamp"), group_by).alias("period_start"))
            .agg((F.count(F.lit(1)) / F.lit(float(COMMENT_DIVISORS[group_by]))).alias("mean")))


ISSUE_COMMENTS_MEAN_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
      QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1)
SELECT iss.repo_id, CAST(date_trunc('week', CAST(m.msg_timestamp AS DATE)) AS TIMESTAMP) AS period_start,
       count(*) / 7.0 AS mean
FROM m JOIN iss USING (issue_id) WHERE iss.pull_request IS NULL GROUP BY ALL
"""


def issue_comments_mean_std(source, path=None, group_by="week") -> DataFrame:
    """Mean and sample deviation of daily issue comment counts per repo and period."""
    check_period(group_by, ("week", "month", "year"))
    t = as_tables(source, path)
    daily = (_issue_comments(t).groupBy("repo_id", F.to_date("msg_timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (daily.groupBy("repo_id", bucket("day", group_by).alias("period_start"))
            .agg(F.avg("n").alias("average"), F.stddev_samp("n").alias("standard_deviation")))


ISSUE_COMMENTS_MEAN_STD_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
      QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
d AS (SELECT iss.repo_id, CAST(m.msg_timestamp AS DATE) AS day, count(*) AS n
      FROM m JOIN iss USING (issue_id) WHERE iss.pull_request IS NULL GROUP BY ALL)
SELECT repo_id, CAST(date_trunc('week', day) AS TIMESTAMP) AS period_start,
       avg(n) AS average, stddev_samp(n) AS standard_deviation
FROM d GROUP BY ALL
"""


def abandoned_issues(source, path=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open current rows (pull requests included) last updated in an earlier calendar year."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "issue_state", "updated_at"], include_pull_requests=True)
    as_of_year = F.year(to_ts_lit(as_of))
    return (iss.filter(_is_open() & ((as_of_year - F.year("updated_at")) >= 1))
            .select("issue_id", "repo_id", "updated_at"))


ABANDONED_ISSUES_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT issue_id, repo_id, CAST(updated_at AS TIMESTAMP) AS updated_at FROM iss
WHERE lower(trim(issue_state)) IN ('open','opened') AND 2026 - year(updated_at) >= 1
"""


def issue_activity_listing(source, path=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per issue with events: event count, last event and whole days since creation."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "created_at"], include_pull_requests=True)
    ev = (distinct_events(t, ["issue_id", "created_at"]).filter(F.col("issue_id").isNotNull())
          .groupBy("issue_id").agg(F.count(F.lit(1)).alias("events"),
                                   F.max("created_at").alias("last_event")))
    return iss.join(ev, "issue_id").select(
        "issue_id", "repo_id", "events", "last_event",
        whole_days(F.col("created_at"), to_ts_lit(as_of)).alias("age_days"))


ISSUE_ACTIVITY_LISTING_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
ev AS (SELECT issue_id, count(*) AS events, max(created_at) AS last_event
       FROM (SELECT DISTINCT ON (event_id) * FROM issue_events) WHERE issue_id IS NOT NULL GROUP BY issue_id)
SELECT issue_id, repo_id, events, CAST(last_event AS TIMESTAMP) AS last_event,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 86400000000) AS BIGINT) AS age_days
FROM iss JOIN ev USING (issue_id)
"""


def issues_first_time_opened(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                             end_date=DEFAULT_END) -> DataFrame:
    """People per repo and period of their first issue opened within the range."""
    check_period(period)
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "gh_user_id", "created_at"]).filter(
        in_range("created_at", begin_date, end_date) & F.col("gh_user_id").isNotNull())
    first = iss.groupBy("repo_id", "gh_user_id").agg(F.min("created_at").alias("first"))
    return (first.groupBy("repo_id", bucket("first", period).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("new_issue_openers")))


ISSUES_FIRST_TIME_OPENED_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
f AS (SELECT repo_id, gh_user_id, min(created_at) AS first FROM iss
      WHERE pull_request IS NULL AND gh_user_id IS NOT NULL
        AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01' GROUP BY ALL)
SELECT repo_id, CAST(date_trunc('day', first) AS TIMESTAMP) AS period_start, count(*) AS new_issue_openers
FROM f GROUP BY ALL
"""


def issues_first_time_closed(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                             end_date=DEFAULT_END) -> DataFrame:
    """People per repo and period of their first issue close event within the range."""
    check_period(period)
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id"])
    ev = (distinct_events(t, ["issue_id", "cntrb_id", "action", "created_at"])
          .filter((lower_trim("action") == "closed") & F.col("cntrb_id").isNotNull()
                  & in_range("created_at", begin_date, end_date))
          .join(iss, "issue_id"))
    first = ev.groupBy("repo_id", "cntrb_id").agg(F.min("created_at").alias("first"))
    return (first.groupBy("repo_id", bucket("first", period).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("new_issue_closers")))


ISSUES_FIRST_TIME_CLOSED_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
ev AS (SELECT DISTINCT ON (event_id) * FROM issue_events),
f AS (SELECT iss.repo_id, ev.cntrb_id, min(ev.created_at) AS first
      FROM ev JOIN iss USING (issue_id)
      WHERE iss.pull_request IS NULL AND lower(trim(ev.action)) = 'closed' AND ev.cntrb_id IS NOT NULL
        AND CAST(ev.created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
      GROUP BY ALL)
SELECT repo_id, CAST(date_trunc('day', first) AS TIMESTAMP) AS period_start, count(*) AS new_issue_closers
FROM f GROUP BY ALL
"""


def issue_reporters(source, path=None) -> DataFrame:
    """Issues, issues with a known reporter, and distinct reporters per repo."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "reporter_id"])
    return iss.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("issues"), F.count("reporter_id").alias("with_reporter"),
        F.countDistinct("reporter_id").alias("reporters"))


ISSUE_REPORTERS_SQL = """
WITH iss AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1)
SELECT repo_id, count(*) AS issues, count(reporter_id) AS with_reporter,
       count(DISTINCT reporter_id) AS reporters
FROM iss WHERE pull_request IS NULL GROUP BY repo_id
"""


def issue_closers(source, path=None) -> DataFrame:
    """Each issue's closer: the actor of its latest 'closed' event (ties to the largest event id)."""
    t = as_tables(source, path)
    ev = distinct_events(t, ["issue_id", "cntrb_id", "action", "created_at"]).filter(
        (lower_trim("action") == "closed") & F.col("issue_id").isNotNull())
    order = F.struct("created_at", "event_id")
    return ev.groupBy("issue_id").agg(
        F.max_by("cntrb_id", order).alias("closer"),
        F.max("created_at").alias("closed_at"),
        F.count(F.lit(1)).alias("closed_events"))


ISSUE_CLOSERS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM issue_events
            WHERE lower(trim(action)) = 'closed' AND issue_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY issue_id) AS n FROM ev)
SELECT issue_id, cntrb_id AS closer, CAST(created_at AS TIMESTAMP) AS closed_at, n AS closed_events
FROM r WHERE rn = 1
"""


def approx_issue_resolution_quantiles(source, path=None, accuracy=10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution seconds per repo and close year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    hot repository is summarised in partial aggregates on every task instead
    of being sorted in one.
    """
    t = as_tables(source, path)
    iss = (current_issues(t, ["repo_id", "created_at", "closed_at"])
           .filter(F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("created_at")))
           .select("repo_id", F.year("closed_at").alias("year"),
                   seconds_between("created_at", "closed_at").alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (iss.groupBy("repo_id", "year")
            .agg(F.count(F.lit(1)).alias("closed_issues"), q.alias("q"))
            .select("repo_id", "year", "closed_issues",
                    F.col("q")[0].cast("double").alias("p50_seconds"),
                    F.col("q")[1].cast("double").alias("p90_seconds")))
