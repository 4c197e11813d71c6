"""Commit and code-change metrics.

``commits`` has one row per file per commit and lands some rows twice, so every
metric first narrows the table to the columns it needs and keeps one row per
``cmt_id``. ``net`` is ``added - removed - whitespace``; ``patches`` counts
distinct commit hashes. Rankings are computed on per-repository aggregates
(one row per repo), never on file rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgewatch.functions.current import distinct_commits, lower_trim
from forgewatch.functions.ranking import number_within
from forgewatch.functions.time import (DEFAULT_AS_OF, DEFAULT_BEGIN, DEFAULT_END, bucket, check_period,
                                       in_range, monday, to_date_lit, to_ts_lit, year_bounds)
from forgewatch.operators.identity import _AFFILIATION_CTE, affiliation_columns, canonical_email_columns
from forgewatch.sources.tables import as_tables


def _net():
    return F.col("cmt_added") - F.col("cmt_removed") - F.col("cmt_whitespace")


def committers(source, path=None, period="month", begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Distinct (author name, email) pairs per repo and period of author date."""
    check_period(period)
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_author_name", "cmt_author_email", "cmt_author_date"]).filter(
        in_range("cmt_author_date", begin_date, end_date))
    return (c.groupBy("repo_id", bucket("cmt_author_date", period).alias("period_start"))
            .agg(F.countDistinct("cmt_author_name", "cmt_author_email").alias("committers")))


COMMITTERS_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits
           WHERE cmt_author_date BETWEEN DATE '1970-01-01' AND DATE '2026-07-01')
SELECT repo_id, CAST(date_trunc('month', cmt_author_date) AS TIMESTAMP) AS period_start,
       count(DISTINCT (cmt_author_name, cmt_author_email)) AS committers
FROM c GROUP BY ALL
"""


def annual_commit_totals(source, path=None) -> DataFrame:
    """Net lines and distinct commits per repo and committer year."""
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_added", "cmt_removed", "cmt_whitespace",
                             "cmt_committer_date"])
    return c.groupBy("repo_id", F.year("cmt_committer_date").alias("year")).agg(
        F.sum(_net()).cast("long").alias("net"), F.countDistinct("cmt_commit_hash").alias("patches"))


ANNUAL_COMMIT_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits)
SELECT repo_id, CAST(year(cmt_committer_date) AS INT) AS year,
  CAST(sum(cmt_added - cmt_removed - cmt_whitespace) AS BIGINT) AS net, count(DISTINCT cmt_commit_hash) AS patches
FROM c GROUP BY ALL
"""


def _top_by_net(per_repo: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("repo_group_id").orderBy(F.col("net").desc(), F.col("repo_id").asc())
    return per_repo.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_repos_by_net_lines(source, path=None, timeframe="all", as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """Top repos of each group by all-time net lines, optionally among repos added this year or month."""
    if timeframe not in ("all", "year", "month"):
        raise ValueError(f"timeframe must be 'all', 'year' or 'month', got {timeframe!r}")
    t = as_tables(source, path)
    repos = t.repos.select("repo_id", "repo_group_id", "repo_added")
    a = to_ts_lit(as_of)
    if timeframe in ("year", "month"):
        repos = repos.filter(F.date_trunc(timeframe, "repo_added") == F.date_trunc(timeframe, a))
    c = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_added", "cmt_removed", "cmt_whitespace"])
    per = (c.groupBy("repo_id").agg(F.sum(_net()).cast("long").alias("net"),
                                    F.countDistinct("cmt_commit_hash").alias("patches"))
           .join(repos.select("repo_id", "repo_group_id"), "repo_id"))
    return _top_by_net(per, k).select("repo_group_id", "rank", "repo_id", "net", "patches")


TOP_REPOS_BY_NET_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
p AS (SELECT r.repo_group_id, c.repo_id, CAST(sum(cmt_added - cmt_removed - cmt_whitespace) AS BIGINT) AS net,
        count(DISTINCT cmt_commit_hash) AS patches
      FROM c JOIN repos r USING (repo_id) GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo_group_id ORDER BY net DESC, repo_id) AS INT) AS rank FROM p)
SELECT repo_group_id, rank, repo_id, net, patches FROM k WHERE rank <= 10
"""


def top_new_repos_by_net_lines(source, path=None, calendar_year=2025, k=10) -> DataFrame:
    """Top repos of each group by net lines among repos added in ``calendar_year``."""
    t = as_tables(source, path)
    repos = t.repos.filter(F.year("repo_added") == int(calendar_year)).select("repo_id", "repo_group_id")
    c = distinct_commits(t, ["repo_id", "cmt_added", "cmt_removed", "cmt_whitespace"])
    per = c.join(repos, "repo_id").groupBy("repo_group_id", "repo_id").agg(F.sum(_net()).cast("long").alias("net"))
    return _top_by_net(per, k).select("repo_group_id", "rank", "repo_id", "net")


TOP_NEW_REPOS_BY_NET_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
p AS (SELECT r.repo_group_id, c.repo_id, CAST(sum(cmt_added - cmt_removed - cmt_whitespace) AS BIGINT) AS net
      FROM c JOIN repos r USING (repo_id) WHERE year(r.repo_added) = 2025 GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo_group_id ORDER BY net DESC, repo_id) AS INT) AS rank FROM p)
SELECT repo_group_id, rank, repo_id, net FROM k WHERE rank <= 10
"""


def top_committers(source, path=None, year=2025, threshold=0.8) -> DataFrame:
    """Shortest list of author emails reaching ``threshold`` of a repo's commits in a year, plus the rest.

    Emails are ordered by commits descending, then email. Instead of one window
    over every email of a repository, emails are grouped by their commit count:
    a repository has few distinct counts, so running sums over those groups give
    how many emails of each group are kept, and only emails of a partly kept
    group are numbered (by email, in prefix slices).
    """
    if not 0 <= threshold <= 1:
        raise ValueError("threshold must be in [0, 1]")
    t = as_tables(source, path)
    lo, hi = year_bounds(year)
    c = distinct_commits(t, ["repo_id", "cmt_author_email", "cmt_commit_hash", "cmt_committer_date"]).filter(
        F.col("cmt_committer_date").between(to_date_lit(lo), to_date_lit(hi)))
    per = c.groupBy("repo_id", F.col("cmt_author_email").alias("email")).agg(
        F.countDistinct("cmt_commit_hash").alias("commits"))
    values = per.groupBy("repo_id", "commits").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("repo_id").orderBy(F.col("commits").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("repo_id")
    values = values.select(
        "repo_id", "commits", "n",
        F.coalesce(F.sum(F.col("n") * F.col("commits")).over(higher), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("emails_before"),
        F.sum(F.col("n") * F.col("commits")).over(whole).alias("total"))
    target = F.bround(F.lit(float(threshold)) * F.col("total"), 0)
    keep = F.least(F.col("n"), F.greatest(F.lit(0), F.ceil((target - F.col("before")) / F.col("commits"))))
    first_group = F.col("emails_before") == 0
    values = values.withColumn("keep", F.when(first_group, F.greatest(keep, F.lit(1))).otherwise(keep))
    cand = per.join(values.filter(F.col("keep") > 0), ["repo_id", "commits"])
    numbered = number_within(cand, ["repo_id", "commits"], [("email", True)], name="pos",
                             slice_by=F.substring("email", 1, 2))
    top = numbered.filter(F.col("pos") <= F.col("keep")).select(
        "repo_id", (F.col("emails_before") + F.col("pos")).cast("int").alias("rank"), "email", "commits", "total")
    rest = top.groupBy("repo_id").agg((F.first("total") - F.sum("commits")).cast("long").alias("commits")).select(
        "repo_id", F.lit(None).cast("int").alias("rank"), F.lit("other_contributors").alias("email"), "commits")
    return top.drop("total").unionByName(rest)


TOP_COMMITTERS_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits
           WHERE cmt_committer_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
p AS (SELECT repo_id, cmt_author_email AS email, count(DISTINCT cmt_commit_hash) AS commits FROM c GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY commits DESC, email) AS INT) AS rank,
        sum(commits) OVER (PARTITION BY repo_id ORDER BY commits DESC, email ROWS UNBOUNDED PRECEDING) AS running,
        sum(commits) OVER (PARTITION BY repo_id) AS total FROM p),
k AS (SELECT * FROM r WHERE rank = 1 OR running - commits < round_even(0.8 * total, 0))
SELECT repo_id, rank, email, commits FROM k
UNION ALL
SELECT repo_id, CAST(NULL AS INT), 'other_contributors', CAST(max(total) - sum(commits) AS BIGINT) FROM k GROUP BY repo_id
"""


def code_changes(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Distinct commits per repo and ISO week (Monday) of committer date."""
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_committer_date"]).withColumn(
        "week_start", monday("cmt_committer_date"))
    c = c.filter(F.col("week_start").between(to_date_lit(begin_date), to_date_lit(end_date)))
    return c.groupBy("repo_id", "week_start").agg(F.countDistinct("cmt_commit_hash").alias("commit_count"))


CODE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) *, CAST(date_trunc('week', cmt_committer_date) AS DATE) AS week_start FROM commits)
SELECT repo_id, week_start, count(DISTINCT cmt_commit_hash) AS commit_count FROM c
WHERE week_start BETWEEN DATE '1970-01-01' AND DATE '2026-07-01' GROUP BY ALL
"""


def code_changes_lines(source, path=None, period="day", begin_date=DEFAULT_BEGIN,
                       end_date=DEFAULT_END) -> DataFrame:
    """Lines added and removed per repo and period of author date."""
    check_period(period)
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_added", "cmt_removed", "cmt_author_date"]).filter(
        in_range("cmt_author_date", begin_date, end_date))
    return c.groupBy("repo_id", bucket("cmt_author_date", period).alias("period_start")).agg(
        F.sum("cmt_added").cast("long").alias("added"), F.sum("cmt_removed").cast("long").alias("removed"))


CODE_CHANGES_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits
           WHERE cmt_author_date BETWEEN DATE '1970-01-01' AND DATE '2026-07-01')
SELECT repo_id, CAST(date_trunc('day', cmt_author_date) AS TIMESTAMP) AS period_start,
  CAST(sum(cmt_added) AS BIGINT) AS added, CAST(sum(cmt_removed) AS BIGINT) AS removed
FROM c GROUP BY ALL
"""


def commit_calendar_year(source, path=None, calendar_year=2025, interval="month") -> DataFrame:
    """Zero-filled monthly or weekly lines and commits of every repo over one calendar year."""
    if interval not in ("month", "week"):
        raise ValueError("interval must be 'month' or 'week'")
    t = as_tables(source, path)
    lo, hi = year_bounds(calendar_year)
    c = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_added", "cmt_removed", "cmt_whitespace",
                             "cmt_committer_date"]).filter(
        F.col("cmt_committer_date").between(to_date_lit(lo), to_date_lit(hi)))
    period = bucket("cmt_committer_date", interval).cast("date")
    agg = c.groupBy("repo_id", period.alias("period_start")).agg(
        F.sum("cmt_added").cast("long").alias("added"), F.sum("cmt_removed").cast("long").alias("removed"),
        F.sum("cmt_whitespace").cast("long").alias("whitespace"),
        F.countDistinct("cmt_commit_hash").alias("patches"))
    if interval == "month":
        periods = F.sequence(to_date_lit(lo), to_date_lit(f"{int(calendar_year):04d}-12-01"), F.expr("INTERVAL 1 MONTH"))
    else:
        first_monday = F.date_add(to_date_lit(lo), (9 - F.dayofweek(to_date_lit(lo))) % 7)
        periods = F.sequence(first_monday, to_date_lit(hi), F.expr("INTERVAL 7 DAYS"))
    spine = t.repos.select("repo_id", F.explode(periods).alias("period_start"))
    j = spine.join(agg, ["repo_id", "period_start"], "left")
    z = {c_: F.coalesce(F.col(c_), F.lit(0).cast("long")) for c_ in ("added", "removed", "whitespace", "patches")}
    return j.select("repo_id", "period_start", (z["added"] - z["removed"] - z["whitespace"]).alias("net"),
                    z["added"].alias("added"), z["removed"].alias("removed"),
                    z["whitespace"].alias("whitespace"), z["patches"].alias("patches"))


COMMIT_CALENDAR_YEAR_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits
           WHERE cmt_committer_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
a AS (SELECT repo_id, CAST(date_trunc('month', cmt_committer_date) AS DATE) AS period_start,
        sum(cmt_added) AS added, sum(cmt_removed) AS removed, sum(cmt_whitespace) AS whitespace,
        count(DISTINCT cmt_commit_hash) AS patches FROM c GROUP BY ALL),
s AS (SELECT repo_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS period_start
      FROM repos)
SELECT s.repo_id, s.period_start,
  CAST(coalesce(added, 0) - coalesce(removed, 0) - coalesce(whitespace, 0) AS BIGINT) AS net,
  CAST(coalesce(added, 0) AS BIGINT) AS added, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
  CAST(coalesce(whitespace, 0) AS BIGINT) AS whitespace, coalesce(patches, 0) AS patches
FROM s LEFT JOIN a USING (repo_id, period_start)
"""


def average_weekly_commits(source, path=None, calendar_year=2025) -> DataFrame:
    """A year's distinct commits per repo, and that count divided by 52 (integer division)."""
    t = as_tables(source, path)
    lo, hi = year_bounds(calendar_year)
    c = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_committer_date"]).filter(
        F.col("cmt_committer_date").between(to_date_lit(lo), to_date_lit(hi)))
    per = c.groupBy("repo_id").agg(F.countDistinct("cmt_commit_hash").alias("patches"))
    return per.withColumn("average_weekly_commits", (F.col("patches") / F.lit(52)).cast("long"))


AVERAGE_WEEKLY_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits
           WHERE cmt_committer_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT repo_id, count(DISTINCT cmt_commit_hash) AS patches, count(DISTINCT cmt_commit_hash) // 52 AS average_weekly_commits
FROM c GROUP BY ALL
"""


def daily_commit_counts(source, path=None) -> DataFrame:
    """Commit file rows and distinct raw committer emails per repo and committer day."""
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_committer_date", "cmt_committer_raw_email"])
    return c.groupBy("repo_id", F.col("cmt_committer_date").alias("day")).agg(
        F.count(F.lit(1)).alias("commit_rows"), F.countDistinct("cmt_committer_raw_email").alias("committers"))


DAILY_COMMIT_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits)
SELECT repo_id, cmt_committer_date AS day, count(*) AS commit_rows,
       count(DISTINCT cmt_committer_raw_email) AS committers FROM c GROUP BY ALL
"""


def contributors_code_development(source, path=None) -> DataFrame:
    """All-time distinct commits and lines added per author email and repo."""
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_author_email", "cmt_commit_hash", "cmt_added"])
    return c.groupBy("repo_id", F.col("cmt_author_email").alias("email")).agg(
        F.countDistinct("cmt_commit_hash").alias("commits"), F.sum("cmt_added").cast("long").alias("lines_added"))


CONTRIBUTORS_CODE_DEVELOPMENT_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits)
SELECT repo_id, cmt_author_email AS email, count(DISTINCT cmt_commit_hash) AS commits,
       CAST(sum(cmt_added) AS BIGINT) AS lines_added FROM c GROUP BY ALL
"""


def lines_changed_by_author(source, path=None) -> DataFrame:
    """Additions, deletions and whitespace per repo, author email, affiliation and week."""
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_author_email", "cmt_author_date", "cmt_added", "cmt_removed",
                             "cmt_whitespace"])
    c = affiliation_columns(c, t.affiliations, roles=("author",))
    return c.groupBy("repo_id", F.col("cmt_author_email").alias("email"),
                     F.col("cmt_author_affiliation").alias("affiliation"),
                     monday("cmt_author_date").alias("week_start")).agg(
        F.sum("cmt_added").cast("long").alias("additions"), F.sum("cmt_removed").cast("long").alias("deletions"),
        F.sum("cmt_whitespace").cast("long").alias("whitespace"))


LINES_CHANGED_BY_AUTHOR_SQL = _AFFILIATION_CTE + """
SELECT c.repo_id, c.cmt_author_email AS email, aff.author_aff AS affiliation,
  CAST(date_trunc('week', c.cmt_author_date) AS DATE) AS week_start, CAST(sum(cmt_added) AS BIGINT) AS additions,
  CAST(sum(cmt_removed) AS BIGINT) AS deletions, CAST(sum(cmt_whitespace) AS BIGINT) AS whitespace
FROM c JOIN aff USING (cmt_id) GROUP BY ALL
"""


def code_ownership(source, path=None) -> DataFrame:
    """Who wrote each top-level folder of a repository, and on how few people it depends.

    ``main_author`` added the most lines; ``absence_factor`` is the least number of authors who
    added half of them. Files are summed per author before anything is ranked, so a folder's
    group holds a row per author.
    """
    t = as_tables(source, path)
    c = distinct_commits(t, ["repo_id", "cmt_filename", "cmt_added", "cmt_author_email"]).filter(
        ~F.col("cmt_filename").eqNullSafe("(Merge commit)"))
    name = F.regexp_replace("cmt_filename", r"^\(Deleted\) ", "")
    path_ = F.when(name.contains(" => "), F.element_at(F.split(name, " => "), -1)).otherwise(name)
    c = canonical_email_columns(c, t.contributor_aliases, roles=("author",)).select(
        "repo_id", path_.alias("path"), "cmt_added", lower_trim("cmt_author_email").alias("author"))
    folder = F.when(F.col("path").contains("/"), F.substring_index("path", "/", 1)).otherwise("")
    c = c.withColumn("folder", folder)
    files = c.select("repo_id", "folder", "path").distinct().groupBy("repo_id", "folder").agg(F.count("path").alias("files"))
    people = c.groupBy("repo_id", "folder", "author").agg(F.sum("cmt_added").alias("_lines")).filter("_lines > 0")
    of_folder = Window.partitionBy("repo_id", "folder")
    ranked = of_folder.orderBy(F.desc("_lines"), "author")
    placed = people.withColumn("_all", F.sum("_lines").over(of_folder)).withColumn(
        "_before", F.sum("_lines").over(ranked) - F.col("_lines"))
    owners = placed.groupBy("repo_id", "folder").agg(
        F.count("*").alias("authors"), F.first("_all").alias("lines"),
        F.min(F.struct((-F.col("_lines")).alias("_less"), "author")).alias("_main"),
        F.count(F.when(F.col("_before") * 2 < F.col("_all"), 1)).alias("absence_factor"))
    return owners.join(files, ["repo_id", "folder"]).select(
        "repo_id", "folder", "files", "authors", "lines", F.col("_main.author").alias("main_author"),
        (-F.col("_main._less") / F.col("lines")).alias("main_share"), "absence_factor")


CODE_OWNERSHIP_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
a AS (SELECT alias_email, min(canonical_email) AS ce FROM contributor_aliases WHERE cntrb_active = 1 GROUP BY 1),
p AS (SELECT repo_id, cmt_added, lower(trim(coalesce(a.ce, cmt_author_email))) AS author,
        string_split(regexp_replace(cmt_filename, '^\\(Deleted\\) ', ''), ' => ')[-1] AS path
      FROM c LEFT JOIN a ON a.alias_email = c.cmt_author_email WHERE cmt_filename IS DISTINCT FROM '(Merge commit)'),
f AS (SELECT *, CASE WHEN contains(path, '/') THEN string_split(path, '/')[1] ELSE '' END AS folder FROM p),
n AS (SELECT repo_id, folder, count(DISTINCT path) AS files FROM f GROUP BY ALL),
w AS (SELECT repo_id, folder, author, sum(cmt_added) AS own FROM f GROUP BY ALL HAVING sum(cmt_added) > 0),
r AS (SELECT *, sum(own) OVER (PARTITION BY repo_id, folder) AS total,
        sum(own) OVER (PARTITION BY repo_id, folder ORDER BY own DESC, author) - own AS before,
        row_number() OVER (PARTITION BY repo_id, folder ORDER BY own DESC, author) AS place FROM w)
SELECT repo_id, folder, any_value(files) AS files, count(*) AS authors, CAST(any_value(total) AS BIGINT) AS lines,
  max(author) FILTER (WHERE place = 1) AS main_author, CAST(max(own) / any_value(total) AS DOUBLE) AS main_share,
  count(*) FILTER (WHERE before * 2 < total) AS absence_factor
FROM r JOIN n USING (repo_id, folder) GROUP BY repo_id, folder
"""
