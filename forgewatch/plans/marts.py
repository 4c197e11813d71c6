"""Derived reporting tables: commit rollups, repo totals and the marts refresh.

``commit_rollups`` computes the six weekly, monthly and annual tables (per repo
and per repository group) without multiplying commit rows: each row is marked where
its file or commit is the first of a period, marks are summed per day, and only these
days are added up to periods. Distinct counts of a group are exact, not sums over repos.

``refresh_marts`` writes every mart partitioned by ``repo_group_id``; given the
ids of changed repositories it recomputes only their groups and replaces those
partitions with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgewatch.functions.current import current_issues, distinct_commits
from forgewatch.functions.joins import broadcast_if_small
from forgewatch.functions.time import monday, to_date_lit, year_bounds
from forgewatch.operators.identity import _AFFILIATION_CTE, affiliation_columns, canonical_email_columns
from forgewatch.session import scratch_dir
from forgewatch.sources.tables import Tables, as_tables

#: The first day of the period that a date lies in.
GRAINS = {"week": monday, "month": lambda day: F.trunc(day, "month"), "year": lambda day: F.trunc(day, "year")}
#: What identifies an author's work in a repository group and in one of its repositories.
LEVELS = {"group": ["repo_group_id", "email", "affiliation"], "repo": ["repo_group_id", "email", "affiliation", "repo_id"]}


def attributed_commits(t: Tables, exclude: Sequence[str] = (), extra: Sequence[str] = (),
                       group_exclusions: DataFrame | None = None) -> DataFrame:
    """Distinct commits with canonical author email, author affiliation and repo group.

    ``exclude`` lists emails (``bot@example.org``) and domain suffixes (``example.org``)
    whose commits are left out; commits without an email stay. ``group_exclusions`` holds
    such entries for single repository groups, as ``repo_group_id`` and ``entry``.
    """
    cols = ["repo_id", "cmt_commit_hash", "cmt_filename", "cmt_added", "cmt_removed", "cmt_whitespace",
            "cmt_author_email", "cmt_author_date", "cmt_committer_date", *extra]
    c = distinct_commits(t, list(dict.fromkeys(cols)))
    c = affiliation_columns(c, t.affiliations, roles=("author",))
    c = canonical_email_columns(c, t.contributor_aliases, roles=("author",))
    c = c.join(t.repos.select("repo_id", "repo_group_id"), "repo_id")
    email = F.lower(F.trim("cmt_author_email"))
    for entry in exclude:
        name = entry.strip().lower()
        found = email.endswith(name) if name.find("@") <= 0 else email == name
        c = c.filter(email.isNull() | ~found)
    if group_exclusions is not None:
        lists = group_exclusions.groupBy("repo_group_id").agg(F.collect_set(F.lower(F.trim("entry"))).alias("_entries"))
        found = F.exists("_entries", lambda e: F.when(F.instr(e, "@") > 1, email == e).otherwise(email.endswith(e)))
        c = c.join(broadcast_if_small(lists), "repo_group_id", "left").filter(~F.coalesce(found, F.lit(False))).drop("_entries")
    return c


def _first_sightings(rows: DataFrame, item: str, name: str) -> DataFrame:
    """Add ``<name>_<level>_<grain>``: 1 where ``item`` occurs for the first time in its period, else 0.

    Their sums are exact distinct counts. Rows are shuffled once for both levels and all grains.
    """
    for level, keys in LEVELS.items():
        before = F.lag(F.struct("day")).over(Window.partitionBy(*keys, item).orderBy("day"))
        rows = rows.withColumn("_before", before).withColumns({
            f"{name}_{level}_{grain}": (F.col(item).isNotNull() & (
                F.col("_before").isNull() | ~start(F.col("_before.day")).eqNullSafe(start(F.col("day"))))).cast("long")
            for grain, start in GRAINS.items()}).drop("_before")
    return rows


def commit_rollups(source, path=None, exclude: Sequence[str] = (), group_exclusions: DataFrame | None = None) -> DataFrame:
    """Weekly, monthly and annual lines, files and patches per repo and per group, by email and affiliation.

    ``exclude`` lists emails and domain suffixes to leave out, ``group_exclusions`` those of
    single repository groups (see :func:`attributed_commits`).
    """
    t = as_tables(source, path)
    c = attributed_commits(t, exclude, group_exclusions=group_exclusions).withColumnsRenamed({
        "cmt_author_email": "email", "cmt_author_affiliation": "affiliation", "cmt_committer_date": "day"})
    lines = {"added": "cmt_added", "removed": "cmt_removed", "whitespace": "cmt_whitespace"}
    author, columns = LEVELS["repo"], [f"{level}_{grain}" for level in LEVELS for grain in GRAINS]

    commits = _first_sightings(c, "cmt_filename", "files").groupBy(*author, "day", "cmt_commit_hash").agg(
        *[F.sum(F.col(column).cast("long")).alias(name) for name, column in lines.items()],
        *[F.sum(f"files_{x}").alias(f"files_{x}") for x in columns])
    days = _first_sightings(commits, "cmt_commit_hash", "patches").groupBy(*author, "day").agg(
        *[F.sum(name).alias(name) for name in (*lines, *[f"{kind}_{x}" for kind in ("files", "patches") for x in columns])])

    periods = F.array(*[F.struct(
        F.lit(level).alias("level"), F.lit(grain).alias("grain"), start(F.col("day")).alias("period_start"),
        F.when(F.lit(level == "repo"), F.col("repo_id")).alias("_repo"),
        F.col(f"files_{level}_{grain}").alias("files"), F.col(f"patches_{level}_{grain}").alias("patches"))
        for level in LEVELS for grain, start in GRAINS.items()])
    return days.select("repo_group_id", "email", "affiliation", *lines, F.inline(periods)).groupBy(
        "level", "grain", F.col("_repo").alias("repo_id"), "repo_group_id", "email", "affiliation", "period_start").agg(
        *[F.sum(name).alias(name) for name in (*lines, "files", "patches")])


COMMIT_ROLLUPS_SQL = """
WITH c AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
a AS (SELECT alias_email, min(canonical_email) AS ce FROM contributor_aliases WHERE cntrb_active = 1 GROUP BY 1),
r AS (SELECT lower(ca_domain) AS k, ca_start_date AS s, ca_affiliation AS af FROM affiliations
      WHERE ca_active = 1 AND ca_affiliation IS NOT NULL),
k AS (SELECT c.*, lower(trim(cmt_author_email)) AS e,
        CASE WHEN contains(lower(trim(cmt_author_email)), '@') THEN string_split(lower(trim(cmt_author_email)), '@')[-1] END AS dom
      FROM c),
kk AS (SELECT *, array_to_string(string_split(dom, '.')[-2:], '.') AS two FROM k),
t AS (SELECT kk.cmt_id, 1 AS tier, r.s, r.af, kk.cmt_author_date AS d FROM kk JOIN r ON r.k = kk.e
      UNION ALL SELECT kk.cmt_id, 2, r.s, r.af, kk.cmt_author_date FROM kk JOIN r ON r.k = kk.dom
      UNION ALL SELECT kk.cmt_id, 3, r.s, r.af, kk.cmt_author_date FROM kk JOIN r ON r.k = kk.two),
ft AS (SELECT cmt_id, min(tier) AS tier FROM t GROUP BY 1),
pick AS (SELECT t.cmt_id, arg_max(t.af, t.s) FILTER (WHERE t.s <= t.d) AS af FROM t JOIN ft USING (cmt_id, tier) GROUP BY 1),
x AS (SELECT kk.*, coalesce(a.ce, kk.cmt_author_email) AS email, rp.repo_group_id,
        CASE WHEN ft.tier IS NOT NULL THEN coalesce(pick.af, '(Unknown)') WHEN kk.dom LIKE '%.edu' THEN '(Academic)'
             ELSE '(Unknown)' END AS affiliation
      FROM kk LEFT JOIN ft USING (cmt_id) LEFT JOIN pick USING (cmt_id)
      LEFT JOIN a ON a.alias_email = kk.cmt_author_email JOIN repos rp USING (repo_id)),
p AS (SELECT *, 'week' AS grain, CAST(date_trunc('week', cmt_committer_date) AS DATE) AS period_start FROM x
      UNION ALL SELECT *, 'month', CAST(date_trunc('month', cmt_committer_date) AS DATE) FROM x
      UNION ALL SELECT *, 'year', CAST(date_trunc('year', cmt_committer_date) AS DATE) FROM x)
SELECT 'repo' AS level, grain, repo_id, repo_group_id, email, affiliation, period_start,
  CAST(sum(cmt_added) AS BIGINT) AS added, CAST(sum(cmt_removed) AS BIGINT) AS removed,
  CAST(sum(cmt_whitespace) AS BIGINT) AS whitespace, count(DISTINCT cmt_filename) AS files,
  count(DISTINCT cmt_commit_hash) AS patches
FROM p GROUP BY grain, repo_id, repo_group_id, email, affiliation, period_start
UNION ALL
SELECT 'group', grain, CAST(NULL AS BIGINT), repo_group_id, email, affiliation, period_start,
  CAST(sum(cmt_added) AS BIGINT), CAST(sum(cmt_removed) AS BIGINT), CAST(sum(cmt_whitespace) AS BIGINT),
  count(DISTINCT cmt_filename), count(DISTINCT cmt_commit_hash)
FROM p GROUP BY grain, repo_group_id, email, affiliation, period_start
"""


def affiliation_report(source, path=None, year=2025) -> DataFrame:
    """Lines added and distinct contributor emails per affiliation and repo group for one year."""
    t = as_tables(source, path)
    lo, hi = year_bounds(year)
    c = attributed_commits(t).filter(F.col("cmt_committer_date").between(to_date_lit(lo), to_date_lit(hi)))
    return c.groupBy(F.col("cmt_author_affiliation").alias("affiliation"), "repo_group_id").agg(
        F.sum("cmt_added").cast("long").alias("lines_added"),
        F.countDistinct("cmt_author_email").alias("contributors"))


AFFILIATION_REPORT_SQL = _AFFILIATION_CTE + """
, al AS (SELECT alias_email, min(canonical_email) AS ce FROM contributor_aliases WHERE cntrb_active = 1 GROUP BY 1)
SELECT aff.author_aff AS affiliation, rp.repo_group_id, CAST(sum(c.cmt_added) AS BIGINT) AS lines_added,
  count(DISTINCT coalesce(al.ce, c.cmt_author_email)) AS contributors
FROM c JOIN aff USING (cmt_id) JOIN repos rp USING (repo_id) LEFT JOIN al ON al.alias_email = c.cmt_author_email
WHERE c.cmt_committer_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL
"""


def repo_totals(source, path=None) -> DataFrame:
    """All-time pull requests, distinct commit hashes and current issues per repo, with its group."""
    t = as_tables(source, path)
    prs = t.pull_requests.groupBy("repo_id").agg(F.countDistinct("pull_request_id").alias("pull_requests"))
    com = t.commits.groupBy("repo_id").agg(F.countDistinct("cmt_commit_hash").alias("commits"))
    iss = current_issues(t, ["repo_id"]).groupBy("repo_id").agg(F.count(F.lit(1)).alias("issues"))
    zero = F.lit(0).cast("long")
    return (t.repos.select("repo_id", "repo_group_id", "rg_name", "repo_name", "repo_git")
            .join(prs, "repo_id", "left").join(com, "repo_id", "left").join(iss, "repo_id", "left")
            .select("repo_id", "repo_group_id", "rg_name", "repo_name", "repo_git",
                    F.coalesce("pull_requests", zero).alias("pull_requests"),
                    F.coalesce("commits", zero).alias("commits"), F.coalesce("issues", zero).alias("issues")))


REPO_TOTALS_SQL = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
i AS (SELECT repo_id, count(*) AS n FROM iss WHERE pull_request IS NULL GROUP BY 1),
p AS (SELECT repo_id, count(DISTINCT pull_request_id) AS n FROM pull_requests GROUP BY 1),
c AS (SELECT repo_id, count(DISTINCT cmt_commit_hash) AS n FROM commits GROUP BY 1)
SELECT r.repo_id, r.repo_group_id, r.rg_name, r.repo_name, r.repo_git, coalesce(p.n, 0) AS pull_requests,
  coalesce(c.n, 0) AS commits, coalesce(i.n, 0) AS issues
FROM repos r LEFT JOIN p USING (repo_id) LEFT JOIN c USING (repo_id) LEFT JOIN i USING (repo_id)
"""


def repo_group_listing(source, path=None) -> DataFrame:
    """Repository groups with their repo count and all-time commit, issue and pull request totals."""
    totals = repo_totals(source, path)
    return totals.groupBy("repo_group_id", "rg_name").agg(
        F.count(F.lit(1)).alias("repos"), F.sum("commits").cast("long").alias("commits"),
        F.sum("issues").cast("long").alias("issues"), F.sum("pull_requests").cast("long").alias("pull_requests"))


REPO_GROUP_LISTING_SQL = """
WITH t AS (""" + REPO_TOTALS_SQL + """)
SELECT repo_group_id, rg_name, count(*) AS repos, CAST(sum(commits) AS BIGINT) AS commits,
  CAST(sum(issues) AS BIGINT) AS issues, CAST(sum(pull_requests) AS BIGINT) AS pull_requests
FROM t GROUP BY ALL
"""


def _former_groups(spark: SparkSession, out_dir: str, repo_ids) -> list[int]:
    """The groups under which the marts in ``out_dir`` hold ``repo_ids``, at most one for each."""
    try:
        stored = spark.read.parquet(f"{out_dir}/repo_totals")
    except AnalysisException:  # nothing written yet
        return []
    found = stored.filter(F.col("repo_id").isin([int(r) for r in repo_ids]) & F.col("repo_group_id").isNotNull())
    return [r[0] for r in found.select("repo_group_id").distinct().collect()]


def _restrict(t: Tables, repo_ids, former_groups: Sequence[int] = ()) -> Tables:
    """The tables limited to the repositories of ``former_groups`` and of the groups that contain ``repo_ids``."""
    spark = t.spark
    changed = spark.createDataFrame([(int(r),) for r in repo_ids], "repo_id BIGINT")
    groups = t.repos.join(changed, "repo_id", "left_semi").select("repo_group_id").union(
        spark.createDataFrame([(int(g),) for g in former_groups], "repo_group_id BIGINT")).distinct()
    repos = t.repos.join(groups, "repo_group_id", "left_semi")
    keep = repos.select("repo_id")
    frames = {"repos": repos}
    for name in ("commits", "issues", "pull_requests", "issue_events", "messages"):
        frames[name] = t.read(name).join(keep, "repo_id", "left_semi")
    for name in ("contributors", "contributor_aliases", "affiliations"):
        frames[name] = t.read(name)
    return Tables.of(spark, **frames)


def _empty_partitions(df: DataFrame, target: str, groups: Sequence[int]) -> None:
    """Overwrite with no rows the partitions of those ``groups`` that ``df`` has no rows for."""
    filled = {r[0] for r in df.select("repo_group_id").distinct().collect()}
    for group in groups:
        if group not in filled:
            df.filter(F.lit(False)).drop("repo_group_id").write.mode("overwrite").parquet(
                f"{target}/repo_group_id={group}")


def refresh_marts(source, path=None, out_dir: str | None = None, repo_ids=None,
                  group_exclusions: DataFrame | None = None) -> dict[str, str]:
    """Write the derived tables under ``out_dir``, each partitioned by repo group.

    The commit rollups are written as six tables, ``commit_rollups/<level>_<grain>``
    (repo and group level by week, month and year). With ``repo_ids`` only the
    groups holding those repositories, now or at the last refresh, are recomputed and
    their partitions replaced (dynamic partition overwrite); a group that has no rows left gets an
    empty partition, and other partitions are left as they are. ``group_exclusions`` keeps
    authors out of the rollups of single groups (see :func:`attributed_commits`). Returns the folder of each table.
    """
    from forgewatch.operators.activity import contributor_actions
    from forgewatch.operators.commits import daily_commit_counts
    from forgewatch.operators.pulls import assignment_events, pr_response_times
    from forgewatch.session import cut_lineage
    t = as_tables(source, path)
    spark = t.spark
    if out_dir is None:
        out_dir = scratch_dir(spark, "marts")
    out_dir = out_dir.rstrip("/")
    former = [] if repo_ids is None else _former_groups(spark, out_dir, repo_ids)
    scope = t if repo_ids is None else _restrict(t, repo_ids, former)
    groups = scope.repos.select("repo_id", "repo_group_id")
    rollups = cut_lineage(commit_rollups(scope, group_exclusions=group_exclusions))
    marts = {f"commit_rollups/{level}_{grain}": rollups.filter((F.col("level") == level) & (F.col("grain") == grain))
             .drop("level", "grain") for level in ("repo", "group") for grain in GRAINS}
    marts.update({
        "repo_totals": repo_totals(scope),
        "daily_commit_counts": daily_commit_counts(scope).join(groups, "repo_id"),
        "pr_response_times": pr_response_times(scope).join(groups, "repo_id"),
        "assignment_events": assignment_events(scope).join(groups, "repo_id"),
        "contributor_actions": contributor_actions(scope).join(groups, "repo_id"),
    })
    # Two ids per changed repository at most, as named by the caller.
    changed = [] if repo_ids is None else sorted(
        {*former, *[r[0] for r in groups.filter("repo_group_id is not null").select("repo_group_id").distinct().collect()]})
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    written = {}
    try:
        for name, df in marts.items():
            target = f"{out_dir}/{name}"
            if repo_ids is not None:
                df = cut_lineage(df)
            # Rebalancing gives each group as many files as its size asks for.
            df.hint("rebalance", "repo_group_id").write.mode("overwrite").partitionBy("repo_group_id").parquet(target)
            if repo_ids is not None:
                _empty_partitions(df, target, changed)
            written[name] = target
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return written


def refresh_marts_report(source, path=None, out_dir: str | None = None, repo_ids=None) -> DataFrame:
    """Refresh the marts and report the rows written per table (read back from storage)."""
    t = as_tables(source, path)
    written = refresh_marts(t, None, out_dir, repo_ids)
    parts = [t.spark.read.parquet(p).groupBy(F.lit(n).alias("mart")).agg(F.count(F.lit(1)).alias("rows"))
             for n, p in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
