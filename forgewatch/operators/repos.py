"""Repository, snapshot, code-scan, licence and release metrics.

Snapshots (``repo_info``) and code scans (``repo_files``) land once per
collection. "Latest" is decided by an aggregate per repository (one row per
repo) that is joined back, never by a window over all of a repository's file
rows, so a very large repository is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import (current_issues, current_pull_requests, distinct_commits,
                                          latest_snapshot)
from forgewatch.functions.time import DEFAULT_AS_OF, DEFAULT_BEGIN, DEFAULT_END, in_range
from forgewatch.sources.tables import as_tables

SCAN_WINDOW_SECONDS = 300

NO_ASSERTION = "No Assertion"


def latest_scan(repo_files: DataFrame, window_seconds: int = SCAN_WINDOW_SECONDS) -> DataFrame:
    """Rows of each repo's latest code scan: newer than its newest row minus ``window_seconds``."""
    newest = repo_files.groupBy("repo_id").agg(F.max("data_collection_date").alias("_newest"))
    return (repo_files.join(newest, "repo_id")
            .filter(F.unix_micros("data_collection_date")
                    > F.unix_micros("_newest") - F.lit(window_seconds * 1_000_000))
            .drop("_newest"))


def project_languages(source, path=None) -> DataFrame:
    """Code lines and files per repo and language in each repo's latest scan."""
    t = as_tables(source, path)
    s = latest_scan(t.repo_files.select("repo_id", "programming_language", "code_lines", "data_collection_date"))
    return s.groupBy("repo_id", "programming_language").agg(
        F.sum("code_lines").cast("long").alias("code_lines"), F.count(F.lit(1)).alias("files"))


_LATEST_SCAN_CTE = """
WITH n AS (SELECT repo_id, max(data_collection_date) AS newest FROM repo_files GROUP BY 1),
s AS (SELECT f.* FROM repo_files f JOIN n USING (repo_id)
      WHERE epoch_us(f.data_collection_date) > epoch_us(n.newest) - 300000000)
"""

PROJECT_LANGUAGES_SQL = _LATEST_SCAN_CTE + """
SELECT repo_id, programming_language, CAST(sum(code_lines) AS BIGINT) AS code_lines, count(*) AS files
FROM s GROUP BY ALL
"""


def project_files(source, path=None) -> DataFrame:
    """Number of file rows in each repo's latest scan."""
    t = as_tables(source, path)
    s = latest_scan(t.repo_files.select("repo_id", "data_collection_date"))
    return s.groupBy("repo_id").agg(F.count(F.lit(1)).alias("files"))


PROJECT_FILES_SQL = _LATEST_SCAN_CTE + "SELECT repo_id, count(*) AS files FROM s GROUP BY 1"


def project_line_stats(source, path=None) -> DataFrame:
    """Sum and rounded mean of total, comment and blank lines and complexity per repo's latest scan."""
    t = as_tables(source, path)
    cols = ["total_lines", "comment_lines", "blank_lines", "code_complexity"]
    s = latest_scan(t.repo_files.select("repo_id", "data_collection_date", *cols))
    names = {"total_lines": "average_lines", "comment_lines": "average_comment_lines",
             "blank_lines": "average_blank_lines", "code_complexity": "average_code_complexity"}
    aggs = []
    for c in cols:
        aggs += [F.sum(c).cast("long").alias(c), F.round(F.avg(c), 0).cast("long").alias(names[c])]
    return s.groupBy("repo_id").agg(*aggs)


PROJECT_LINE_STATS_SQL = _LATEST_SCAN_CTE + """
SELECT repo_id, CAST(sum(total_lines) AS BIGINT) AS total_lines, CAST(round(avg(total_lines)) AS BIGINT) AS average_lines,
  CAST(sum(comment_lines) AS BIGINT) AS comment_lines, CAST(round(avg(comment_lines)) AS BIGINT) AS average_comment_lines,
  CAST(sum(blank_lines) AS BIGINT) AS blank_lines, CAST(round(avg(blank_lines)) AS BIGINT) AS average_blank_lines,
  CAST(sum(code_complexity) AS BIGINT) AS code_complexity,
  CAST(round(avg(code_complexity)) AS BIGINT) AS average_code_complexity
FROM s GROUP BY 1
"""


def _findings(t):
    s = latest_scan(t.repo_files.select("repo_id", "file_path", "licenses", "data_collection_date"))
    return s.select("repo_id", "file_path", F.explode("licenses").alias("license_id"))


def spdx_license_ids() -> list[str]:
    """Every identifier of the SPDX License List, from the copy that the ``packaging`` library ships."""
    from packaging.licenses._spdx import LICENSES
    return sorted(entry["id"] for entry in LICENSES.values())


def license_declared(source, path=None, spdx_ids=None) -> DataFrame:
    """Distinct files per licence in each repo's latest scan; non-SPDX ids pool as 'No Assertion'.

    ``spdx_ids`` replaces the installed SPDX License List, for example by a newer one.
    """
    t = as_tables(source, path)
    spdx_ids = spdx_license_ids() if spdx_ids is None else spdx_ids
    f = _findings(t).filter(F.col("license_id").isNotNull())
    name = F.when(F.col("license_id").isin(*spdx_ids), F.col("license_id")).otherwise(F.lit(NO_ASSERTION))
    return f.groupBy("repo_id", name.alias("short_name")).agg(F.countDistinct("file_path").alias("files"))


LICENSE_DECLARED_SQL = _LATEST_SCAN_CTE + """
, f AS (SELECT repo_id, file_path, unnest(licenses) AS l FROM s)
SELECT repo_id, CASE WHEN l IN ('ISC','MIT','BSD-3-Clause','Apache-2.0','GPL-2.0-only','MPL-2.0','LGPL-2.1-only',
                                'GPL-3.0-or-later','GPL-3.0-only','BSD-2-Clause') THEN l ELSE 'No Assertion' END AS short_name,
       count(DISTINCT file_path) AS files
FROM f WHERE l IS NOT NULL GROUP BY ALL
"""


def license_coverage(source, path=None) -> DataFrame:
    """Share of distinct files with at least one licence finding per repo's latest scan."""
    t = as_tables(source, path)
    s = latest_scan(t.repo_files.select("repo_id", "file_path", "licenses", "data_collection_date"))
    agg = s.groupBy("repo_id").agg(
        F.countDistinct("file_path").alias("total_files"),
        F.countDistinct(F.when(F.size("licenses") > 0, F.col("file_path"))).alias("license_declared_files"))
    return agg.withColumn("coverage", F.round(F.col("license_declared_files") / F.col("total_files"), 3))


LICENSE_COVERAGE_SQL = _LATEST_SCAN_CTE + """
SELECT repo_id, count(DISTINCT file_path) AS total_files,
  count(DISTINCT CASE WHEN len(licenses) > 0 THEN file_path END) AS license_declared_files,
  round(count(DISTINCT CASE WHEN len(licenses) > 0 THEN file_path END)::DOUBLE / count(DISTINCT file_path), 3) AS coverage
FROM s GROUP BY 1
"""


def license_count(source, path=None) -> DataFrame:
    """Distinct licences per repo's latest scan, and whether some file has none in every row."""
    t = as_tables(source, path)
    s = latest_scan(t.repo_files.select("repo_id", "file_path", "licenses", "data_collection_date"))
    bare = (s.groupBy("repo_id", "file_path").agg(F.max(F.size("licenses")).alias("n"))
            .groupBy("repo_id").agg(F.bool_or(F.col("n") == 0).alias("file_without_licenses")))
    ids = (s.select("repo_id", F.explode("licenses").alias("license_id"))
           .groupBy("repo_id").agg(F.countDistinct("license_id").alias("number_of_license")))
    return bare.join(ids, "repo_id", "left").select(
        "repo_id", F.coalesce("number_of_license", F.lit(0)).cast("long").alias("number_of_license"),
        "file_without_licenses")


LICENSE_COUNT_SQL = _LATEST_SCAN_CTE + """
, pf AS (SELECT repo_id, file_path, max(len(licenses)) AS n FROM s GROUP BY ALL),
ids AS (SELECT repo_id, count(DISTINCT l) AS k FROM (SELECT repo_id, unnest(licenses) AS l FROM s) GROUP BY 1)
SELECT pf.repo_id, coalesce(max(ids.k), 0) AS number_of_license, bool_or(pf.n = 0) AS file_without_licenses
FROM pf LEFT JOIN ids USING (repo_id) GROUP BY 1
"""


def license_files(source, path=None, license_id="MIT") -> DataFrame:
    """Distinct files whose findings in the repo's latest scan include ``license_id``."""
    t = as_tables(source, path)
    s = latest_scan(t.repo_files.select("repo_id", "file_path", "licenses", "data_collection_date"))
    return s.filter(F.array_contains("licenses", license_id)).select("repo_id", "file_path").distinct()


LICENSE_FILES_SQL = _LATEST_SCAN_CTE + """
SELECT DISTINCT repo_id, file_path FROM s WHERE list_contains(licenses, 'MIT')
"""


def repo_counter_history(source, path=None) -> DataFrame:
    """Star, fork and watcher counts of each repo at every snapshot."""
    t = as_tables(source, path)
    return t.repo_info.select("repo_info_id", "repo_id", "last_updated", "data_collection_date",
                              F.col("stars_count").alias("stars"), F.col("fork_count").alias("forks"),
                              F.col("watchers_count").alias("watchers"))


REPO_COUNTER_HISTORY_SQL = """
SELECT repo_info_id, repo_id, CAST(last_updated AS TIMESTAMP) AS last_updated,
  CAST(data_collection_date AS TIMESTAMP) AS data_collection_date, stars_count AS stars, fork_count AS forks,
  watchers_count AS watchers FROM repo_info
"""


def latest_repo_info(source, path=None) -> DataFrame:
    """Each repo's latest snapshot by (data_collection_date, repo_info_id)."""
    t = as_tables(source, path)
    return latest_snapshot(t.repo_info).select(
        "repo_id", "repo_info_id", "data_collection_date", "issues_count", "pull_request_count",
        "pull_requests_merged", "fork_count", "stars_count", "watchers_count", "license", "license_file",
        "code_of_conduct_file", "default_branch")


LATEST_REPO_INFO_SQL = """
SELECT repo_id, repo_info_id, CAST(data_collection_date AS TIMESTAMP) AS data_collection_date, issues_count,
  pull_request_count, pull_requests_merged, fork_count, stars_count, watchers_count, license, license_file,
  code_of_conduct_file, default_branch
FROM repo_info QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY data_collection_date DESC, repo_info_id DESC) = 1
"""


def aggregate_summary(source, path=None, begin_date="2025-07-01", end_date=DEFAULT_AS_OF) -> DataFrame:
    """Per repo change in watchers, stars and forks over the range, merged PRs, committers and commit rows."""
    t = as_tables(source, path)
    order = F.struct("data_collection_date", "repo_info_id")
    snaps = t.repo_info.filter(in_range("data_collection_date", begin_date, end_date)).groupBy("repo_id").agg(
        *[(F.max_by(c, order) - F.min_by(c, order)).cast("long").alias(a) for c, a in
          (("watchers_count", "watcher_count"), ("stars_count", "stars_count"), ("fork_count", "fork_count"))])
    merged = (current_pull_requests(t, ["repo_id", "pr_merged_at"])
              .filter(F.col("pr_merged_at").isNotNull() & in_range("pr_merged_at", begin_date, end_date))
              .groupBy("repo_id").agg(F.count(F.lit(1)).alias("merged_count")))
    com = (distinct_commits(t, ["repo_id", "cmt_author_name", "cmt_committer_date"])
           .filter(in_range("cmt_committer_date", begin_date, end_date))
           .groupBy("repo_id").agg(F.countDistinct("cmt_author_name").alias("committers"),
                                   F.count(F.lit(1)).alias("commit_count")))
    ids = (t.repo_info.select("repo_id").unionByName(t.pull_requests.select("repo_id"))
           .unionByName(t.commits.select("repo_id")).distinct())
    out = ids.join(snaps, "repo_id", "left").join(merged, "repo_id", "left").join(com, "repo_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("repo_id", "watcher_count", "stars_count", "fork_count",
                      F.coalesce("merged_count", zero).alias("merged_count"),
                      F.coalesce("committers", zero).alias("committers"),
                      F.coalesce("commit_count", zero).alias("commit_count"))


AGGREGATE_SUMMARY_SQL = """
WITH s AS (SELECT repo_id,
    CAST(arg_max(watchers_count, (data_collection_date, repo_info_id)) - arg_min(watchers_count, (data_collection_date, repo_info_id)) AS BIGINT) AS watcher_count,
    CAST(arg_max(stars_count, (data_collection_date, repo_info_id)) - arg_min(stars_count, (data_collection_date, repo_info_id)) AS BIGINT) AS stars_count,
    CAST(arg_max(fork_count, (data_collection_date, repo_info_id)) - arg_min(fork_count, (data_collection_date, repo_info_id)) AS BIGINT) AS fork_count
  FROM repo_info WHERE CAST(data_collection_date AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-07-01' GROUP BY 1),
pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT repo_id, count(*) AS merged_count FROM pr WHERE pr_merged_at IS NOT NULL
      AND CAST(pr_merged_at AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-07-01' GROUP BY 1),
c AS (SELECT repo_id, count(DISTINCT cmt_author_name) AS committers, count(*) AS commit_count
      FROM (SELECT DISTINCT ON (cmt_id) * FROM commits)
      WHERE cmt_committer_date BETWEEN DATE '2025-07-01' AND DATE '2026-07-01' GROUP BY 1),
ids AS (SELECT repo_id FROM repo_info UNION SELECT repo_id FROM pull_requests UNION SELECT repo_id FROM commits)
SELECT ids.repo_id, s.watcher_count, s.stars_count, s.fork_count, coalesce(m.merged_count, 0) AS merged_count,
  coalesce(c.committers, 0) AS committers, coalesce(c.commit_count, 0) AS commit_count
FROM ids LEFT JOIN s USING (repo_id) LEFT JOIN m USING (repo_id) LEFT JOIN c USING (repo_id)
"""


def project_labeling_badge(source, path=None) -> DataFrame:
    """Label each repo club, federation, stadium, toy or contribMid from contributors and stars."""
    t = as_tables(source, path)
    c = t.commits.groupBy("repo_id").agg(F.countDistinct("cmt_author_email").alias("contributors"))
    s = latest_snapshot(t.repo_info).select("repo_id", F.col("stars_count").cast("long").alias("stars"))
    j = (t.repos.select("repo_id").join(c, "repo_id", "left").join(s, "repo_id", "left")
         .select("repo_id", F.coalesce("contributors", F.lit(0)).cast("long").alias("contributors"),
                 F.coalesce("stars", F.lit(0)).cast("long").alias("stars")))
    cn, st = F.col("contributors"), F.col("stars")
    ratio = st / cn
    badge = (F.when(cn == 0, "unknown")
             .when((cn > 75) & (ratio < 2), "club")
             .when((cn > 75) & (ratio > 2) & (st > 1000), "federation")
             .when((cn < 6) & (st > 100), "stadium")
             .when((cn < 6) & (st < 100), "toy")
             .otherwise("contribMid"))
    return j.withColumn("badge", badge)


PROJECT_LABELING_BADGE_SQL = """
WITH c AS (SELECT repo_id, count(DISTINCT cmt_author_email) AS n FROM commits GROUP BY 1),
s AS (SELECT repo_id, stars_count FROM repo_info
      QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY data_collection_date DESC, repo_info_id DESC) = 1),
j AS (SELECT r.repo_id, coalesce(c.n, 0) AS contributors, CAST(coalesce(s.stars_count, 0) AS BIGINT) AS stars
      FROM repos r LEFT JOIN c USING (repo_id) LEFT JOIN s USING (repo_id))
SELECT repo_id, contributors, stars,
  CASE WHEN contributors = 0 THEN 'unknown'
       WHEN contributors > 75 AND stars / contributors < 2 THEN 'club'
       WHEN contributors > 75 AND stars / contributors > 2 AND stars > 1000 THEN 'federation'
       WHEN contributors < 6 AND stars > 100 THEN 'stadium'
       WHEN contributors < 6 AND stars < 100 THEN 'toy' ELSE 'contribMid' END AS badge
FROM j
"""

_BADGE_SCHEMA = ("array<struct<name: string, badge_level: string, achieve_passing_status: string, "
                 "achieve_silver_status: string, badge_percentage_0: bigint>>")


def best_practices_badge(source, path=None) -> DataFrame:
    """Badge name, level, passing and silver status and percentage from each repo's latest badge."""
    t = as_tables(source, path)
    snap = latest_snapshot(t.repo_info.select("repo_id", "repo_info_id", "data_collection_date", "badge_json"),
                           where=F.col("badge_json").isNotNull())
    b = F.get(F.from_json("badge_json", _BADGE_SCHEMA), F.lit(0))
    return snap.select("repo_id", b["name"].alias("name"), b["badge_level"].alias("badge_level"),
                       b["achieve_passing_status"].alias("achieve_passing_status"),
                       b["achieve_silver_status"].alias("achieve_silver_status"),
                       b["badge_percentage_0"].alias("badge_percentage_0"))


BEST_PRACTICES_BADGE_SQL = """
WITH s AS (SELECT repo_id, badge_json FROM repo_info WHERE badge_json IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY data_collection_date DESC, repo_info_id DESC) = 1)
SELECT repo_id, json_extract_string(badge_json, '$[0].name') AS name,
  json_extract_string(badge_json, '$[0].badge_level') AS badge_level,
  json_extract_string(badge_json, '$[0].achieve_passing_status') AS achieve_passing_status,
  json_extract_string(badge_json, '$[0].achieve_silver_status') AS achieve_silver_status,
  CAST(json_extract(badge_json, '$[0].badge_percentage_0') AS BIGINT) AS badge_percentage_0
FROM s
"""


def repo_catalog(source, path=None, search="", page=None, page_size=None) -> DataFrame:
    """Repo listing with group, language and all-time commit, issue and PR totals; searchable and paged.

    Totals are computed for the repositories found, or those of the page, alone.
    """
    t = as_tables(source, path)
    repos, order = t.repos, [F.col("repo_name").asc_nulls_last(), F.col("repo_id").asc()]
    if search:
        s = str(search).lower()
        repos = repos.filter(F.lower("repo_name").contains(s) | F.lower("repo_git").contains(s))
    if page_size is not None:
        repos = repos.orderBy(*order).offset(int(page or 0) * int(page_size)).limit(int(page_size))
    if search or page_size is not None:
        t = t.scoped(repos=repos)
    commits = t.commits.groupBy("repo_id").agg(F.countDistinct("cmt_commit_hash").alias("commits"))
    issues = current_issues(t, ["repo_id"]).groupBy("repo_id").agg(F.count(F.lit(1)).alias("issues"))
    prs = t.pull_requests.groupBy("repo_id").agg(F.countDistinct("pull_request_id").alias("pull_requests"))
    zero = F.lit(0).cast("long")
    out = (repos.join(commits, "repo_id", "left").join(issues, "repo_id", "left").join(prs, "repo_id", "left")
           .select("repo_id", "repo_group_id", "rg_name", "repo_name", "repo_git", "primary_language",
                   F.coalesce("commits", zero).alias("commits"), F.coalesce("issues", zero).alias("issues"),
                   F.coalesce("pull_requests", zero).alias("pull_requests"),
                   F.regexp_replace(F.base64(F.encode("repo_git", "UTF-8")), r"[\r\n]", "").alias("url_b64")))
    return out.orderBy(*order)


REPO_CATALOG_SQL = """
WITH c AS (SELECT repo_id, count(DISTINCT cmt_commit_hash) AS n FROM commits GROUP BY 1),
iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
i AS (SELECT repo_id, count(*) AS n FROM iss WHERE pull_request IS NULL GROUP BY 1),
p AS (SELECT repo_id, count(DISTINCT pull_request_id) AS n FROM pull_requests GROUP BY 1)
SELECT r.repo_id, r.repo_group_id, r.rg_name, r.repo_name, r.repo_git, r.primary_language,
  coalesce(c.n, 0) AS commits, coalesce(i.n, 0) AS issues, coalesce(p.n, 0) AS pull_requests,
  to_base64(encode(r.repo_git)) AS url_b64
FROM repos r LEFT JOIN c USING (repo_id) LEFT JOIN i USING (repo_id) LEFT JOIN p USING (repo_id)
"""


def sub_projects(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Repos of each group added in the range."""
    t = as_tables(source, path)
    return (t.repos.filter(in_range("repo_added", begin_date, end_date))
            .groupBy("repo_group_id").agg(F.count(F.lit(1)).alias("sub_project_count")))


SUB_PROJECTS_SQL = """
SELECT repo_group_id, count(*) AS sub_project_count FROM repos
WHERE CAST(repo_added AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01' GROUP BY 1
"""


def release_listing(source, path=None) -> DataFrame:
    """Published releases and bare tags of each repo, numbered newest first."""
    t = as_tables(source, path)
    r = t.releases
    rel = r.filter(~F.col("tag_only") & F.col("release_published_at").isNotNull()).select(
        "repo_id", F.lit("release").alias("kind"), "release_id", "release_name", "release_tag_name",
        F.col("release_published_at").alias("date"))
    tag = r.filter(F.col("tag_only")).select(
        "repo_id", F.lit("tag").alias("kind"), "release_id", "release_name", "release_tag_name",
        F.col("release_created_at").alias("date"))
    from forgewatch.functions.ranking import number_within
    return number_within(rel.unionByName(tag), ["repo_id", "kind"], [("date", False), ("release_id", True)])


RELEASE_LISTING_SQL = """
WITH u AS (
  SELECT repo_id, 'release' AS kind, release_id, release_name, release_tag_name, release_published_at AS date
  FROM releases WHERE NOT tag_only AND release_published_at IS NOT NULL
  UNION ALL
  SELECT repo_id, 'tag', release_id, release_name, release_tag_name, release_created_at FROM releases WHERE tag_only)
SELECT repo_id, kind, release_id, release_name, release_tag_name, CAST(date AS TIMESTAMP) AS date,
  row_number() OVER (PARTITION BY repo_id, kind ORDER BY date DESC, release_id) AS rank
FROM u
"""


def clones(source, path=None, begin_date=DEFAULT_BEGIN, end_date=DEFAULT_END) -> DataFrame:
    """Total and unique clones per repo at each snapshot in the range."""
    t = as_tables(source, path)
    return (t.repo_info.filter(F.col("count_clones").isNotNull()
                               & in_range("data_collection_date", begin_date, end_date))
            .select("repo_info_id", "repo_id", F.col("data_collection_date").alias("clone_data_timestamp"),
                    "count_clones", "unique_clones"))


CLONES_SQL = """
SELECT repo_info_id, repo_id, CAST(data_collection_date AS TIMESTAMP) AS clone_data_timestamp, count_clones, unique_clones
FROM repo_info WHERE count_clones IS NOT NULL
  AND CAST(data_collection_date AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2026-07-01'
"""


def collection_completeness(source, path=None) -> DataFrame:
    """Loaded issues and pull requests against the platform-reported counts of the latest snapshot."""
    t = as_tables(source, path)
    snap = latest_snapshot(t.repo_info.select("repo_id", "repo_info_id", "data_collection_date",
                                              "issues_count", "pull_request_count"))
    iss = t.issues.groupBy("repo_id").agg(F.countDistinct("issue_id").alias("li"))
    prs = t.pull_requests.groupBy("repo_id").agg(F.countDistinct("pull_request_id").alias("lp"))
    j = snap.join(iss, "repo_id", "left").join(prs, "repo_id", "left")
    kinds = F.explode(F.array(
        F.struct(F.lit("issues").alias("kind"), F.coalesce("li", F.lit(0)).cast("long").alias("loaded"),
                 F.col("issues_count").cast("long").alias("reported")),
        F.struct(F.lit("pull_requests").alias("kind"), F.coalesce("lp", F.lit(0)).cast("long").alias("loaded"),
                 F.col("pull_request_count").cast("long").alias("reported"))))
    x = j.select("repo_id", kinds.alias("k")).select("repo_id", "k.*").filter(F.col("reported") != 0)
    return x.select("repo_id", "kind", "loaded", "reported", (F.col("reported") - F.col("loaded")).alias("missing"),
                    ((F.col("loaded") + 1) / (F.col("reported") + 1)).alias("ratio"))


COLLECTION_COMPLETENESS_SQL = """
WITH s AS (SELECT * FROM repo_info
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY data_collection_date DESC, repo_info_id DESC) = 1),
i AS (SELECT repo_id, count(DISTINCT issue_id) AS n FROM issues GROUP BY 1),
p AS (SELECT repo_id, count(DISTINCT pull_request_id) AS n FROM pull_requests GROUP BY 1),
u AS (SELECT s.repo_id, 'issues' AS kind, coalesce(i.n, 0) AS loaded, issues_count AS reported
      FROM s LEFT JOIN i USING (repo_id)
      UNION ALL SELECT s.repo_id, 'pull_requests', coalesce(p.n, 0), pull_request_count FROM s LEFT JOIN p USING (repo_id))
SELECT repo_id, kind, loaded, reported, reported - loaded AS missing, (loaded + 1)::DOUBLE / (reported + 1) AS ratio
FROM u WHERE reported <> 0
"""


def commit_collection_status(source, path=None) -> DataFrame:
    """Repositories whose commits were collected (at least one commit row landed)."""
    t = as_tables(source, path)
    from forgewatch.sources.repo_urls import url_parts
    loaded = t.commits.select("repo_id")
    repos = t.repos.join(loaded, "repo_id", "left_semi")
    parts = url_parts(F.col("repo_git"))
    return repos.select("repo_id", F.concat_ws("/", parts["owner"], parts["name"]).alias("repo_path"),
                        "repo_name", "repo_git")


def sbom_download(sboms: DataFrame, repo_id=None) -> DataFrame:
    """Stored software bill-of-materials documents, for one repository or all."""
    out = sboms.select("repo_id", "sbom_scan", "data_collection_date")
    return out if repo_id is None else out.filter(F.col("repo_id") == F.lit(repo_id))


def normalize_releases(source, path=None) -> DataFrame:
    """Releases and bare tags as one table with a composed author and placeholders.

    A bare tag is kept only when no release of the same repository has the same tag.
    """
    t = as_tables(source, path)
    r = t.releases.withColumn("release_id", F.trim("release_id"))
    name, company, email = (F.col("release_author_name"), F.col("release_author_company"),
                            F.col("release_author_email"))
    rel_author = (F.when(F.col("release_author_login").isNull() & name.isNull() & company.isNull(),
                         F.lit("No Author Available."))
                  .otherwise(F.concat(F.coalesce(name, F.lit("nobody")), F.lit("_"),
                                      F.coalesce(company, F.lit("nocompany")))))
    tag_author = (F.when(name.isNull() & email.isNull(), F.lit("nobody"))
                  .otherwise(F.concat(F.coalesce(name, F.lit("nobody")), F.lit("_"),
                                      F.coalesce(email, F.lit("noemail")))))
    tag = F.col("tag_only")
    out = r.select(
        "release_id", "repo_id",
        F.when(tag, F.lit(None).cast("string")).otherwise(F.col("release_name")).alias("release_name"),
        F.when(tag, F.lit("tag_only")).otherwise(F.coalesce("release_description", F.lit(""))).alias(
            "release_description"),
        F.when(tag, tag_author).otherwise(rel_author).alias("release_author"),
        "release_tag_name", "release_created_at", "release_published_at", "release_is_draft",
        "release_is_prerelease", "tag_only", "data_collection_date")
    released_tags = out.filter(~F.col("tag_only")).select("repo_id", "release_tag_name").distinct()
    tags = out.filter(F.col("tag_only")).join(released_tags, ["repo_id", "release_tag_name"], "left_anti")
    merged = out.filter(~F.col("tag_only")).unionByName(tags)
    from forgewatch.functions.current import latest_per_key
    return latest_per_key(merged, ["release_id"]).drop("data_collection_date")


NORMALIZE_RELEASES_SQL = """
WITH x AS (SELECT trim(release_id) AS release_id, repo_id,
    CASE WHEN tag_only THEN NULL ELSE release_name END AS release_name,
    CASE WHEN tag_only THEN 'tag_only' ELSE coalesce(release_description, '') END AS release_description,
    CASE WHEN tag_only THEN
           CASE WHEN release_author_name IS NULL AND release_author_email IS NULL THEN 'nobody'
                ELSE coalesce(release_author_name, 'nobody') || '_' || coalesce(release_author_email, 'noemail') END
         ELSE
           CASE WHEN release_author_login IS NULL AND release_author_name IS NULL AND release_author_company IS NULL
                THEN 'No Author Available.'
                ELSE coalesce(release_author_name, 'nobody') || '_' || coalesce(release_author_company, 'nocompany') END
    END AS release_author,
    release_tag_name, release_created_at, release_published_at, release_is_draft, release_is_prerelease, tag_only,
    data_collection_date
  FROM releases),
k AS (SELECT * FROM x WHERE NOT tag_only OR NOT EXISTS (
        SELECT 1 FROM x y WHERE NOT y.tag_only AND y.repo_id = x.repo_id AND y.release_tag_name = x.release_tag_name))
SELECT release_id, repo_id, release_name, release_description, release_author, release_tag_name,
  CAST(release_created_at AS TIMESTAMP) AS release_created_at, CAST(release_published_at AS TIMESTAMP) AS release_published_at,
  release_is_draft, release_is_prerelease, tag_only
FROM k QUALIFY row_number() OVER (PARTITION BY release_id ORDER BY data_collection_date DESC) = 1
"""
