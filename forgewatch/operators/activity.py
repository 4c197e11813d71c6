"""Contributor activity: counts, first contributions, action logs and monthly health.

The action log unions one narrow arm per action kind (commit, issue opened and
closed, comments, pull request opened, merged and closed, reviews) into
``(cntrb_id, repo_id, action, ref, created_at)``. Ranks use
:func:`forgewatch.functions.ranking.number_within`, which splits a contributor
with a huge history (a bot active everywhere) across many tasks; the top-k
variant uses a ``row_number() <= k`` window that Spark limits per task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgewatch.functions.current import (current_issues, current_messages, current_pull_requests,
                                          distinct_commits, distinct_events, lower_trim)
from forgewatch.functions.joins import spread
from forgewatch.functions.ranking import number_within
from forgewatch.functions.time import (DEFAULT_AS_OF, DEFAULT_BEGIN, DEFAULT_END, bucket, check_period,
                                       in_range, to_date_lit, to_ts_lit)
from forgewatch.operators.issues import issue_closers
from forgewatch.session import cut_lineage
from forgewatch.sources.tables import as_tables

ACTION_COLUMNS = ["cntrb_id", "repo_id", "action", "ref", "created_at"]
ACTION_ORDER = [("created_at", False), ("action", True), ("ref", True)]


def contributor_activity(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Per contributor and repo: issues opened, commit file rows and issue comments in the range."""
    t = as_tables(source, path)
    iss = (current_issues(t, ["repo_id", "reporter_id", "created_at"])
           .filter(in_range("created_at", begin_date, end_date))
           .select(F.col("reporter_id").alias("cntrb_id"), "repo_id", F.lit("i").alias("k")))
    com = (distinct_commits(t, ["repo_id", "cmt_ght_author_id", "cmt_author_date"])
           .filter(in_range("cmt_author_date", begin_date, end_date))
           .select(F.col("cmt_ght_author_id").alias("cntrb_id"), "repo_id", F.lit("c").alias("k")))
    msg = (current_messages(t, ["repo_id", "cntrb_id", "issue_id", "msg_timestamp"])
           .filter(F.col("issue_id").isNotNull() & in_range("msg_timestamp", begin_date, end_date))
           .select("cntrb_id", "repo_id", F.lit("m").alias("k")))
    rows = iss.unionByName(com).unionByName(msg).filter(F.col("cntrb_id").isNotNull())
    agg = rows.groupBy("cntrb_id", "repo_id").agg(
        F.count_if(F.col("k") == "i").alias("issues"), F.count_if(F.col("k") == "c").alias("commits"),
        F.count_if(F.col("k") == "m").alias("issue_comments"))
    return agg.withColumn("total", F.col("issues") + F.col("commits") + F.col("issue_comments"))


CONTRIBUTOR_ACTIVITY_SQL = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
r AS (SELECT reporter_id AS cntrb_id, repo_id, 'i' AS k FROM iss
      WHERE pull_request IS NULL AND CAST(created_at AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
      UNION ALL
      SELECT cmt_ght_author_id, repo_id, 'c' FROM (SELECT DISTINCT ON (cmt_id) * FROM commits)
      WHERE cmt_author_date BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
      UNION ALL
      SELECT cntrb_id, repo_id, 'm' FROM m WHERE issue_id IS NOT NULL
        AND CAST(msg_timestamp AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01')
SELECT cntrb_id, repo_id, count(*) FILTER (WHERE k = 'i') AS issues, count(*) FILTER (WHERE k = 'c') AS commits,
       count(*) FILTER (WHERE k = 'm') AS issue_comments, count(*) AS total
FROM r WHERE cntrb_id IS NOT NULL GROUP BY ALL
"""


def _first_actions(t, begin_date=None, end_date=None) -> DataFrame:
    """(cntrb_id, repo_id, at) of issue openings, issue closes and linked commits."""
    iss = current_issues(t, ["repo_id", "reporter_id", "cntrb_id", "created_at", "closed_at"])
    opened = iss.select(F.col("reporter_id").alias("cntrb_id"), "repo_id", F.col("created_at").alias("at"))
    closed = iss.select("cntrb_id", "repo_id", F.col("closed_at").alias("at"))
    com = distinct_commits(t, ["repo_id", "cmt_ght_author_id", "cmt_author_timestamp"]).select(
        F.col("cmt_ght_author_id").alias("cntrb_id"), "repo_id", F.col("cmt_author_timestamp").alias("at"))
    rows = opened.unionByName(closed).unionByName(com).filter(
        F.col("cntrb_id").isNotNull() & F.col("at").isNotNull())
    if begin_date is not None:
        rows = rows.filter(in_range("at", begin_date, end_date))
    return rows


def contributors_new(source, path=None, period="month", begin_date=DEFAULT_BEGIN,
                     end_date=DEFAULT_END) -> DataFrame:
    """Contributors per repo and period of their first issue, commit or issue close in the range."""
    check_period(period)
    t = as_tables(source, path)
    first = _first_actions(t, begin_date, end_date).groupBy("cntrb_id", "repo_id").agg(F.min("at").alias("first"))
    return first.groupBy("repo_id", bucket("first", period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("new_contributors"))


CONTRIBUTORS_NEW_SQL = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
a AS (SELECT reporter_id AS c, repo_id, created_at AS ts FROM iss WHERE pull_request IS NULL
      UNION ALL SELECT cntrb_id, repo_id, closed_at FROM iss WHERE pull_request IS NULL
      UNION ALL SELECT cmt_ght_author_id, repo_id, cmt_author_timestamp FROM (SELECT DISTINCT ON (cmt_id) * FROM commits)),
f AS (SELECT c, repo_id, min(ts) AS first FROM a WHERE c IS NOT NULL AND ts IS NOT NULL
        AND CAST(ts AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01' GROUP BY ALL)
SELECT repo_id, CAST(date_trunc('month', first) AS TIMESTAMP) AS period_start, count(*) AS new_contributors
FROM f GROUP BY ALL
"""


def repo_messages(source, path=None, period="day", begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Messages per repo and period."""
    check_period(period)
    t = as_tables(source, path)
    m = current_messages(t, ["repo_id", "msg_timestamp"]).filter(in_range("msg_timestamp", begin_date, end_date))
    return m.groupBy("repo_id", bucket("msg_timestamp", period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("messages"))


REPO_MESSAGES_SQL = """
WITH m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1)
SELECT repo_id, CAST(date_trunc('day', msg_timestamp) AS TIMESTAMP) AS period_start, count(*) AS messages
FROM m WHERE CAST(msg_timestamp AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01' GROUP BY ALL
"""


def _latest_pr_events(t, actions=("merged", "closed")) -> DataFrame:
    """Per pull request, the actor and time of the latest event of each action, in one aggregation."""
    ev = distinct_events(t, ["pull_request_id", "action", "cntrb_id", "created_at"]).filter(
        F.col("pull_request_id").isNotNull()).withColumn("action", lower_trim("action")).filter(
        F.col("action").isin(*actions))
    order = F.struct("created_at", "event_id")
    return ev.groupBy("pull_request_id").agg(*[
        F.max_by(F.struct("cntrb_id", "created_at"), F.when(F.col("action") == a, order)).alias(a)
        for a in actions])


def action_log(t, kinds=None) -> DataFrame:
    """All contributor actions as (cntrb_id, repo_id, action, ref, created_at); null actors or times dropped."""
    arms = {}
    com = t.commits.select("repo_id", "cmt_commit_hash", "cmt_ght_author_id", "cmt_author_timestamp")
    arms["commit"] = (com.filter(F.col("cmt_ght_author_id").isNotNull())
                      .groupBy("cmt_ght_author_id", "repo_id", "cmt_commit_hash")
                      .agg(F.min("cmt_author_timestamp").alias("created_at"))
                      .select(F.col("cmt_ght_author_id").alias("cntrb_id"), "repo_id", F.lit("commit").alias("action"),
                              F.col("cmt_commit_hash").alias("ref"), "created_at"))
    iss = current_issues(t, ["repo_id", "reporter_id", "created_at", "closed_at"])
    arms["issue_opened"] = iss.select(F.col("reporter_id").alias("cntrb_id"), "repo_id",
                                      F.lit("issue_opened").alias("action"),
                                      F.col("issue_id").cast("string").alias("ref"), "created_at")
    closers = issue_closers(t).select("issue_id", "closer", F.col("closed_at").alias("_closed"))
    arms["issue_closed"] = iss.join(closers, "issue_id").select(
        F.col("closer").alias("cntrb_id"), "repo_id", F.lit("issue_closed").alias("action"),
        F.col("issue_id").cast("string").alias("ref"), F.col("_closed").alias("created_at"))
    # Comments of reviews are part of the review; those whose parent was never stored count nowhere.
    msg = current_messages(t, ["repo_id", "cntrb_id", "issue_id", "pull_request_id", "pr_review_id", "msg_timestamp"]).filter(
        F.col("pr_review_id").isNull())
    for action, parent, parents, rows in (
            ("issue_comment", "issue_id", t.issues, msg.filter(F.col("issue_id").isNotNull())),
            ("pull_request_comment", "pull_request_id", t.pull_requests, msg.filter(F.col("issue_id").isNull()))):
        arms[action] = rows.join(parents.select(parent).distinct(), parent, "left_semi").select(
            "cntrb_id", "repo_id", F.lit(action).alias("action"), F.col("msg_id").cast("string").alias("ref"),
            F.col("msg_timestamp").alias("created_at"))
    pr = current_pull_requests(t, ["repo_id", "pr_contributor_id", "pr_created_at", "pr_merged_at", "reviews"])
    ref = F.col("pull_request_id").cast("string").alias("ref")
    arms["pull_request_open"] = pr.select(F.col("pr_contributor_id").alias("cntrb_id"), "repo_id",
                                          F.lit("pull_request_open").alias("action"), ref,
                                          F.col("pr_created_at").alias("created_at"))
    latest = pr.join(_latest_pr_events(t), "pull_request_id")
    arms["pull_request_merged"] = latest.filter(F.col("merged").isNotNull()).select(
        F.col("merged.cntrb_id").alias("cntrb_id"), "repo_id", F.lit("pull_request_merged").alias("action"), ref,
        F.col("merged.created_at").alias("created_at"))
    arms["pull_request_closed"] = latest.filter(F.col("pr_merged_at").isNull() & F.col("closed").isNotNull()).select(
        F.col("closed.cntrb_id").alias("cntrb_id"), "repo_id", F.lit("pull_request_closed").alias("action"), ref,
        F.col("closed.created_at").alias("created_at"))
    rv = (pr.select("pull_request_id", "repo_id", F.explode("reviews").alias("r"))
          .filter(F.col("r.pr_review_id").isNotNull()).dropDuplicates(["pull_request_id", "r"]))
    arms["review"] = rv.select(
        F.col("r.cntrb_id").alias("cntrb_id"), "repo_id",
        F.concat(F.lit("pull_request_review_"), F.upper("r.state")).alias("action"),
        F.col("r.pr_review_id").cast("string").alias("ref"),
        F.col("r.submitted_at").alias("created_at"))
    chosen = [a for k, a in arms.items() if kinds is None or k in kinds]
    out = chosen[0]
    for a in chosen[1:]:
        out = out.unionByName(a)
    return out.filter(F.col("cntrb_id").isNotNull() & F.col("created_at").isNotNull()).select(*ACTION_COLUMNS)


def contributor_actions(source, path=None) -> DataFrame:
    """The action log numbered newest first per contributor and repo."""
    t = as_tables(source, path)
    return number_within(action_log(t), ["cntrb_id", "repo_id"], ACTION_ORDER, null_safe=False)


def contributor_recent_actions(source, path=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The action log of the 13 months before ``as_of``, ranked within that window."""
    t = as_tables(source, path)
    a = to_ts_lit(as_of)
    log = action_log(t).filter((F.col("created_at") >= F.add_months(a, -13).cast("timestamp"))
                               & (F.col("created_at") < a))
    return number_within(log, ["cntrb_id", "repo_id"], ACTION_ORDER, null_safe=False)


def canonical_identity(t) -> DataFrame:
    """cntrb_id -> lower-cased, trimmed latest non-null canonical email."""
    c = t.contributors
    latest = c.groupBy("cntrb_id").agg(F.max_by(
        "cntrb_canonical", F.when(F.col("cntrb_canonical").isNotNull(), F.col("data_collection_date"))).alias("canon"))
    return latest.select("cntrb_id", lower_trim("canon").alias("canon"))


_SEVEN_KINDS = ("commit", "issue_opened", "issue_comment", "pull_request_comment", "pull_request_open",
                "pull_request_merged", "review")


def _identity_log(t, kinds=_SEVEN_KINDS) -> DataFrame:
    log = action_log(t, kinds=kinds)
    ident = canonical_identity(t)
    return (log.join(ident, "cntrb_id", "left")
            .select(F.coalesce("canon", "cntrb_id").alias("identity"), "repo_id", "action", "ref", "created_at"))


def new_contributor_actions(source, path=None, k=7) -> DataFrame:
    """Up to ``k`` newest actions per canonical identity and repo (seven action kinds)."""
    t = as_tables(source, path)
    w = Window.partitionBy("identity", "repo_id").orderBy(
        F.col("created_at").desc(), F.col("action").asc(), F.col("ref").asc())
    return (_identity_log(t).withColumn("rank", F.row_number().over(w).cast("long"))
            .filter(F.col("rank") <= int(k)))


def contributor_first_actions(source, path=None) -> DataFrame:
    """Every canonical identity's actions across repos, competition-ranked oldest first.

    An action that several accounts of one identity share counts once, at its earliest time.
    """
    t = as_tables(source, path)
    actions = _identity_log(t).groupBy("identity", "repo_id", "action", "ref").agg(F.min("created_at").alias("created_at"))
    return number_within(actions, ["identity"], [("created_at", True)], method="rank")


def contributor_retention(source, path=None) -> DataFrame:
    """Of the people who first acted in a repository in one month, how many act there again in later ones.

    The log is reduced to the months in which each person was active, so accounts with a
    huge history weigh no more than others.
    """
    t = as_tables(source, path)
    months = _identity_log(t, kinds=None).select("identity", "repo_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
    people = months.distinct().groupBy("identity", "repo_id").agg(
        F.min("month").alias("cohort_month"), F.collect_list("month").alias("_months"))
    later = people.select("repo_id", "cohort_month", F.explode("_months").alias("_month")).groupBy(
        "repo_id", "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_later")).agg(
        F.count("*").alias("active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("repo_id", "cohort_month"))
    return later.withColumn("cohort_size", size).select(
        "repo_id", "cohort_month", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def shared_contributors(source, path=None) -> DataFrame:
    """Pairs of repositories with people in common, how similar their people are, and where these acted first.

    Bots are left out. The log is reduced to one row per person and repository before any
    pairs are made. Each pair is counted with its smaller repository, where all its people
    meet: a person's other repositories travel there as lists, which take a fraction of the
    room of single pairs, and large repositories are spread over their partners.
    """
    t = as_tables(source, path)
    bots = (t.contributors.filter(F.col("cntrb_type") == "Bot").select("cntrb_id").distinct()
            .join(canonical_identity(t), "cntrb_id").select(F.coalesce("canon", "cntrb_id").alias("identity")))
    people = cut_lineage(_identity_log(t, kinds=None).filter(F.col("repo_id").isNotNull()).groupBy("identity", "repo_id").agg(
        F.min("created_at").alias("since")).join(bots, "identity", "left_anti"))
    size = people.groupBy("repo_id").agg(F.count("*").alias("_size"))
    theirs = people.join(size, "repo_id").groupBy("identity").agg(
        F.sort_array(F.collect_list(F.struct("_size", "repo_id", "since"))).alias("_repos"))
    here = theirs.select("_repos", F.posexplode("_repos").alias("_at", "_here"))

    def larger(when):
        rest = F.slice("_repos", F.col("_at") + 2, F.size("_repos"))
        return F.transform(F.filter(rest, lambda r: when(F.col("_here.since"), r["since"])), lambda r: r["repo_id"])

    lists = spread(here.filter(F.col("_at") < F.size("_repos") - 1).select(
        F.col("_here.repo_id").alias("_one"), larger(lambda a, b: a < b).alias("_before"), larger(lambda a, b: a > b).alias("_after"),
        larger(lambda a, b: a == b).alias("_same")), "_one")
    others = F.concat(*[F.transform(c, lambda r: F.struct(r.alias("_two"), F.lit(n).alias("_order")))
                        for c, n in (("_before", -1), ("_after", 1), ("_same", 0))])
    counted = lists.select("_one", F.explode(others).alias("_other")).select("_one", "_other.*").groupBy("_one", "_two").agg(
        F.count("*").alias("shared"), F.count_if(F.col("_order") < 0).alias("_first"), F.count_if(F.col("_order") > 0).alias("_second"))
    in_order = F.col("_one") < F.col("_two")
    pairs = counted.select(
        F.least("_one", "_two").alias("repo_id"), F.greatest("_one", "_two").alias("other_repo_id"), "shared",
        F.when(in_order, F.col("_first")).otherwise(F.col("_second")).alias("started_here"),
        F.when(in_order, F.col("_second")).otherwise(F.col("_first")).alias("started_there"))
    other = size.select(F.col("repo_id").alias("other_repo_id"), F.col("_size").alias("_other_size"))
    either = F.col("_size") + F.col("_other_size") - F.col("shared")
    return pairs.join(size, "repo_id").join(other, "other_repo_id").select(
        "repo_id", "other_repo_id", "shared", (F.col("shared") / either).alias("similarity"), "started_here", "started_there")


def approx_monthly_active_contributors(source, path=None, lg_k=12) -> DataFrame:
    """Approximate distinct active contributors per repo and month.

    Uses mergeable HLL sketches (exact list mode for small counts), so the
    per-repo state is fixed-size however active the repository is.
    """
    t = as_tables(source, path)
    ids = (t.commits.select("repo_id", F.col("cmt_ght_author_id").alias("id"), F.col("cmt_author_timestamp").alias("at"))
           .unionByName(t.issues.select("repo_id", F.col("reporter_id").alias("id"), F.col("created_at").alias("at")))
           .unionByName(t.issue_events.select("repo_id", F.col("cntrb_id").alias("id"), F.col("created_at").alias("at")))
           .unionByName(t.messages.select("repo_id", F.col("cntrb_id").alias("id"), F.col("msg_timestamp").alias("at")))
           .filter(F.col("id").isNotNull() & F.col("at").isNotNull()))
    return ids.groupBy("repo_id", F.trunc(F.to_date("at"), "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("approx_contributors"))


def repo_monthly_health(source, path=None, begin_date="2012-01-01", end_date=DEFAULT_END) -> DataFrame:
    """One row per repo and month: issues, pull requests, commits, messages and active authors.

    Commits outside the months asked for are never read past the scan; other rows are
    left out once the current one of each entity is known.
    """
    t = as_tables(source, path)
    first, last = (F.trunc(to_date_lit(d), "month") for d in (begin_date, end_date))
    def month(c):
        return F.trunc(F.to_date(c), "month")
    iss = current_issues(t, ["repo_id", "reporter_id", "created_at", "closed_at"])
    pr = current_pull_requests(t, ["repo_id", "pr_contributor_id", "pr_created_at", "pr_merged_at"])
    com = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_added", "cmt_committer_date", "cmt_ght_author_id"]).filter(
        (F.col("cmt_committer_date") >= first) & (F.col("cmt_committer_date") < F.add_months(last, 1)))
    msg = current_messages(t, ["repo_id", "cntrb_id", "msg_timestamp"])
    events = (iss.select("repo_id", month("created_at").alias("m"), F.lit("io").alias("k"))
              .unionByName(iss.filter(F.col("closed_at").isNotNull())
                           .select("repo_id", month("closed_at").alias("m"), F.lit("ic").alias("k")))
              .unionByName(pr.select("repo_id", month("pr_created_at").alias("m"), F.lit("po").alias("k")))
              .unionByName(pr.filter(F.col("pr_merged_at").isNotNull())
                           .select("repo_id", month("pr_merged_at").alias("m"), F.lit("pm").alias("k")))
              .unionByName(msg.select("repo_id", month("msg_timestamp").alias("m"), F.lit("ms").alias("k"))))
    counts = events.filter(F.col("m").between(first, last)).groupBy("repo_id", "m").agg(*[
        F.count_if(F.col("k") == k).alias(n) for k, n in
        (("io", "issues_opened"), ("ic", "issues_closed"), ("po", "prs_opened"), ("pm", "prs_merged"),
         ("ms", "messages"))])
    code = com.groupBy("repo_id", month("cmt_committer_date").alias("m")).agg(
        F.countDistinct("cmt_commit_hash").alias("commits"), F.sum("cmt_added").cast("long").alias("lines_added"))
    who = (com.select("repo_id", month("cmt_committer_date").alias("m"), F.col("cmt_ght_author_id").alias("id"))
           .unionByName(iss.select("repo_id", month("created_at").alias("m"), F.col("reporter_id").alias("id")))
           .unionByName(pr.select("repo_id", month("pr_created_at").alias("m"), F.col("pr_contributor_id").alias("id")))
           .unionByName(msg.select("repo_id", month("msg_timestamp").alias("m"), F.col("cntrb_id").alias("id")))
           .filter(F.col("id").isNotNull() & F.col("m").between(first, last))
           .groupBy("repo_id", "m").agg(F.countDistinct("id").alias("authors")))
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    spine = t.repos.select("repo_id", F.explode(months).alias("m"))
    out = spine.join(counts, ["repo_id", "m"], "left").join(code, ["repo_id", "m"], "left").join(
        who, ["repo_id", "m"], "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("repo_id", F.col("m").alias("month_start"), z("issues_opened"), z("issues_closed"),
                      z("prs_opened"), z("prs_merged"), z("commits"), z("lines_added"), z("messages"), z("authors"))


REPO_MONTHLY_HEALTH_SQL = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
i AS (SELECT * FROM iss WHERE pull_request IS NULL),
pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
c AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
sp AS (SELECT repo_id, CAST(unnest(generate_series(DATE '2012-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM repos),
io AS (SELECT repo_id, CAST(date_trunc('month', created_at) AS DATE) AS m, count(*) AS n FROM i GROUP BY ALL),
ic AS (SELECT repo_id, CAST(date_trunc('month', closed_at) AS DATE) AS m, count(*) AS n FROM i WHERE closed_at IS NOT NULL GROUP BY ALL),
po AS (SELECT repo_id, CAST(date_trunc('month', pr_created_at) AS DATE) AS m, count(*) AS n FROM pr GROUP BY ALL),
pm AS (SELECT repo_id, CAST(date_trunc('month', pr_merged_at) AS DATE) AS m, count(*) AS n FROM pr WHERE pr_merged_at IS NOT NULL GROUP BY ALL),
cc AS (SELECT repo_id, CAST(date_trunc('month', cmt_committer_date) AS DATE) AS m, count(DISTINCT cmt_commit_hash) AS n,
         sum(cmt_added) AS la FROM c GROUP BY ALL),
ms AS (SELECT repo_id, CAST(date_trunc('month', msg_timestamp) AS DATE) AS m, count(*) AS n FROM m GROUP BY ALL),
w AS (SELECT repo_id, m, count(DISTINCT id) AS n FROM (
        SELECT repo_id, CAST(date_trunc('month', cmt_committer_date) AS DATE) AS m, cmt_ght_author_id AS id FROM c
        UNION ALL SELECT repo_id, CAST(date_trunc('month', created_at) AS DATE), reporter_id FROM i
        UNION ALL SELECT repo_id, CAST(date_trunc('month', pr_created_at) AS DATE), pr_contributor_id FROM pr
        UNION ALL SELECT repo_id, CAST(date_trunc('month', msg_timestamp) AS DATE), cntrb_id FROM m)
      WHERE id IS NOT NULL GROUP BY ALL)
SELECT sp.repo_id, sp.m AS month_start, coalesce(io.n, 0) AS issues_opened, coalesce(ic.n, 0) AS issues_closed,
  coalesce(po.n, 0) AS prs_opened, coalesce(pm.n, 0) AS prs_merged, coalesce(cc.n, 0) AS commits,
  CAST(coalesce(cc.la, 0) AS BIGINT) AS lines_added, coalesce(ms.n, 0) AS messages, coalesce(w.n, 0) AS authors
FROM sp LEFT JOIN io USING (repo_id, m) LEFT JOIN ic USING (repo_id, m) LEFT JOIN po USING (repo_id, m)
  LEFT JOIN pm USING (repo_id, m) LEFT JOIN cc USING (repo_id, m) LEFT JOIN ms USING (repo_id, m)
  LEFT JOIN w USING (repo_id, m)
"""


_ACTION_LOG_CTE = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
i AS (SELECT * FROM iss WHERE pull_request IS NULL),
ev AS (SELECT DISTINCT ON (event_id) * FROM issue_events),
closers AS (SELECT issue_id, cntrb_id AS closer, created_at AS closed FROM ev WHERE lower(trim(action)) = 'closed' AND issue_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC, event_id DESC) = 1),
lm0 AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT * FROM lm0 WHERE pr_review_id IS NULL),
pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
pe AS (SELECT pull_request_id, lower(trim(action)) AS a, cntrb_id, created_at, event_id FROM ev
       WHERE pull_request_id IS NOT NULL),
lm AS (SELECT * FROM pe WHERE a = 'merged'
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY created_at DESC, event_id DESC) = 1),
lc AS (SELECT * FROM pe WHERE a = 'closed'
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY created_at DESC, event_id DESC) = 1),
rv AS (SELECT DISTINCT pull_request_id, repo_id, unnest(reviews) AS r FROM pr),
log AS (
  SELECT cmt_ght_author_id AS cntrb_id, repo_id, 'commit' AS action, cmt_commit_hash AS ref,
         min(cmt_author_timestamp) AS created_at FROM commits WHERE cmt_ght_author_id IS NOT NULL GROUP BY 1, 2, 3, 4
  UNION ALL SELECT reporter_id, repo_id, 'issue_opened', CAST(issue_id AS VARCHAR), created_at FROM i
  UNION ALL SELECT closers.closer, i.repo_id, 'issue_closed', CAST(i.issue_id AS VARCHAR), closers.closed
            FROM i JOIN closers USING (issue_id)
  UNION ALL SELECT cntrb_id, repo_id, 'issue_comment', CAST(msg_id AS VARCHAR), msg_timestamp FROM m
            WHERE issue_id IN (SELECT issue_id FROM iss)
  UNION ALL SELECT cntrb_id, repo_id, 'pull_request_comment', CAST(msg_id AS VARCHAR), msg_timestamp FROM m
            WHERE issue_id IS NULL AND pull_request_id IN (SELECT pull_request_id FROM pr)
  UNION ALL SELECT pr_contributor_id, repo_id, 'pull_request_open', CAST(pull_request_id AS VARCHAR), pr_created_at FROM pr
  UNION ALL SELECT lm.cntrb_id, pr.repo_id, 'pull_request_merged', CAST(pr.pull_request_id AS VARCHAR), lm.created_at
            FROM pr JOIN lm USING (pull_request_id)
  UNION ALL SELECT lc.cntrb_id, pr.repo_id, 'pull_request_closed', CAST(pr.pull_request_id AS VARCHAR), lc.created_at
            FROM pr JOIN lc USING (pull_request_id) WHERE pr.pr_merged_at IS NULL
  UNION ALL SELECT r.cntrb_id, repo_id, 'pull_request_review_' || upper(r.state), CAST(r.pr_review_id AS VARCHAR),
            r.submitted_at FROM rv WHERE r.pr_review_id IS NOT NULL),
a AS (SELECT * FROM log WHERE cntrb_id IS NOT NULL AND created_at IS NOT NULL),
ident AS (SELECT cntrb_id, lower(trim(arg_max(cntrb_canonical, data_collection_date))) AS canon
          FROM contributors GROUP BY cntrb_id),
every AS (SELECT coalesce(ident.canon, a.cntrb_id) AS identity, repo_id, action, ref, created_at
          FROM a LEFT JOIN ident USING (cntrb_id)),
ia AS (SELECT * FROM every WHERE action NOT IN ('issue_closed', 'pull_request_closed'))
"""

CONTRIBUTOR_ACTIONS_SQL = _ACTION_LOG_CTE + """
SELECT cntrb_id, repo_id, action, ref, CAST(created_at AS TIMESTAMP) AS created_at,
  row_number() OVER (PARTITION BY cntrb_id, repo_id ORDER BY created_at DESC, action, ref) AS rank
FROM a
"""

CONTRIBUTOR_RECENT_ACTIONS_SQL = _ACTION_LOG_CTE + """
SELECT cntrb_id, repo_id, action, ref, CAST(created_at AS TIMESTAMP) AS created_at,
  row_number() OVER (PARTITION BY cntrb_id, repo_id ORDER BY created_at DESC, action, ref) AS rank
FROM a WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

NEW_CONTRIBUTOR_ACTIONS_SQL = _ACTION_LOG_CTE + """
SELECT identity, repo_id, action, ref, CAST(created_at AS TIMESTAMP) AS created_at, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY identity, repo_id ORDER BY created_at DESC, action, ref) AS rank FROM ia)
WHERE rank <= 7
"""

CONTRIBUTOR_FIRST_ACTIONS_SQL = _ACTION_LOG_CTE + """
SELECT identity, repo_id, action, ref, CAST(min(created_at) AS TIMESTAMP) AS created_at,
  rank() OVER (PARTITION BY identity ORDER BY min(created_at)) AS rank
FROM ia GROUP BY identity, repo_id, action, ref
"""

CONTRIBUTOR_RETENTION_SQL = _ACTION_LOG_CTE + """
, act AS (SELECT DISTINCT identity, repo_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM every),
c AS (SELECT *, min(m) OVER (PARTITION BY identity, repo_id) AS cohort_month FROM act),
n AS (SELECT repo_id, cohort_month, count(DISTINCT identity) AS cohort_size FROM c GROUP BY ALL)
SELECT repo_id, cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_later, any_value(cohort_size) AS cohort_size,
  count(*) AS active, count(*) / any_value(cohort_size) AS retention
FROM c JOIN n USING (repo_id, cohort_month) GROUP BY repo_id, cohort_month, m
"""

SHARED_CONTRIBUTORS_SQL = _ACTION_LOG_CTE + """
, bots AS (SELECT coalesce(canon, cntrb_id) AS identity FROM ident
           WHERE cntrb_id IN (SELECT cntrb_id FROM contributors WHERE cntrb_type = 'Bot')),
p AS (SELECT identity, repo_id, min(created_at) AS since FROM every
      WHERE identity NOT IN (SELECT identity FROM bots) GROUP BY ALL),
n AS (SELECT repo_id, count(*) AS n FROM p GROUP BY ALL)
SELECT x.repo_id, y.repo_id AS other_repo_id, count(*) AS shared,
  count(*) / (any_value(nx.n) + any_value(ny.n) - count(*)) AS similarity,
  count(*) FILTER (WHERE x.since < y.since) AS started_here, count(*) FILTER (WHERE x.since > y.since) AS started_there
FROM p x JOIN p y ON x.identity = y.identity AND x.repo_id < y.repo_id
  JOIN n nx ON nx.repo_id = x.repo_id JOIN n ny ON ny.repo_id = y.repo_id
GROUP BY x.repo_id, y.repo_id
"""
