"""What each release of a repository brought, from its commits and pull requests.

The releases of a repository are folded into one sorted list. A commit finds its
release by counting the list's earlier ends, so no range join is planned, and a
repository with a long history is spread over tasks until only its totals per
author and release are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgewatch.functions.current import current_pull_requests, distinct_commits, lower_trim
from forgewatch.sources.tables import as_tables


def _placed(rows: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """``rows`` with the number of the first release at or after ``at``; rows after the last release are left out."""
    ends = history.select("repo_id", F.col("releases.release_published_at").alias("_ends"))
    number = F.size(F.filter("_ends", lambda end: end < F.col(at))) + 1
    return (rows.filter(F.col(at).isNotNull()).join(ends, "repo_id").withColumn("number", number)
            .filter(F.col("number") <= F.size("_ends")).drop("_ends"))


def release_changes(source, path=None) -> DataFrame:
    """Commits, lines, authors, newcomers and merged pull requests since each repository's previous release.

    Drafts and bare tags are no releases; pre-releases are. A commit counts at its earliest
    committer time. Of releases published at the same time, the first by id takes the changes.
    """
    t = as_tables(source, path)
    history = t.releases.filter(
        ~F.col("tag_only") & ~F.col("release_is_draft") & F.col("release_published_at").isNotNull()).groupBy("repo_id").agg(
        F.sort_array(F.collect_list(F.struct("release_published_at", "release_id", "release_tag_name"))).alias("releases"))

    commits = distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_added", "cmt_removed", "cmt_author_email",
                                   "cmt_committer_timestamp"]).groupBy("repo_id", "cmt_commit_hash").agg(
        F.min("cmt_committer_timestamp").alias("at"), F.sum("cmt_added").alias("added"), F.sum("cmt_removed").alias("removed"),
        F.collect_set(lower_trim("cmt_author_email")).alias("emails"))
    # The first author of a commit carries its numbers, so that they count once.
    first = F.coalesce(F.col("author"), F.lit(0)) == 0
    by_author = _placed(commits, history, "at").select(
        "repo_id", "number", "added", "removed", F.posexplode_outer("emails").alias("author", "email")).groupBy(
        "repo_id", "email", "number").agg(
        F.count_if(first).alias("commits"), F.sum(F.when(first, F.col("added"))).alias("added"),
        F.sum(F.when(first, F.col("removed"))).alias("removed"))
    joined = F.min("number").over(Window.partitionBy("repo_id", "email"))
    code = by_author.withColumn("_joined", joined).groupBy("repo_id", "number").agg(
        F.sum("commits").alias("commits"), F.sum("added").alias("lines_added"), F.sum("removed").alias("lines_removed"),
        F.count("email").alias("authors"),
        F.count_if(F.col("email").isNotNull() & (F.col("number") == F.col("_joined"))).alias("new_authors"))
    merged = _placed(current_pull_requests(t, ["repo_id", "pr_merged_at"]), history, "pr_merged_at").groupBy(
        "repo_id", "number").agg(F.count("*").alias("merged_prs"))

    releases = history.select("repo_id", "releases", F.posexplode("releases").alias("_before", "r")).select(
        "repo_id", (F.col("_before") + 1).alias("number"), "r.release_id", "r.release_tag_name",
        F.when(F.col("_before") > 0, F.try_element_at("releases", F.col("_before"))["release_tag_name"]).alias("previous_tag"),
        "r.release_published_at")
    counts = ("commits", "lines_added", "lines_removed", "authors", "new_authors", "merged_prs")
    return releases.join(code, ["repo_id", "number"], "left").join(merged, ["repo_id", "number"], "left").select(
        "repo_id", "release_id", "release_tag_name", "previous_tag", "release_published_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


RELEASE_CHANGES_SQL = """
WITH rel AS (
  SELECT *, lag(release_tag_name) OVER w AS previous_tag, lag(release_published_at) OVER w AS since
  FROM releases WHERE NOT tag_only AND NOT release_is_draft AND release_published_at IS NOT NULL
  WINDOW w AS (PARTITION BY repo_id ORDER BY release_published_at, release_id)),
d AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
c AS (SELECT repo_id, cmt_commit_hash, min(cmt_committer_timestamp) AS made, sum(cmt_added) AS added, sum(cmt_removed) AS removed
      FROM d GROUP BY ALL),
s AS (SELECT release_id, since, c.* FROM rel JOIN c
      ON c.repo_id = rel.repo_id AND c.made <= release_published_at AND (since IS NULL OR c.made > since)),
n AS (SELECT release_id, count(*) AS commits, sum(added) AS added, sum(removed) AS removed FROM s GROUP BY ALL),
who AS (SELECT DISTINCT repo_id, cmt_commit_hash, lower(trim(cmt_author_email)) AS email FROM d),
joined AS (SELECT repo_id, email, min(c.made) AS made FROM who JOIN c USING (repo_id, cmt_commit_hash) GROUP BY ALL),
a AS (SELECT release_id, count(DISTINCT email) AS authors,
        count(DISTINCT email) FILTER (WHERE since IS NULL OR joined.made > since) AS new_authors
      FROM s JOIN who USING (repo_id, cmt_commit_hash) JOIN joined USING (repo_id, email) GROUP BY ALL),
pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
m AS (SELECT release_id, count(*) AS merged_prs FROM rel JOIN pr
      ON pr.repo_id = rel.repo_id AND pr_merged_at <= release_published_at AND (since IS NULL OR pr_merged_at > since) GROUP BY ALL)
SELECT repo_id, release_id, release_tag_name, previous_tag, CAST(release_published_at AS TIMESTAMP) AS release_published_at,
  coalesce(commits, 0) AS commits, CAST(coalesce(added, 0) AS BIGINT) AS lines_added,
  CAST(coalesce(removed, 0) AS BIGINT) AS lines_removed, coalesce(authors, 0) AS authors,
  coalesce(new_authors, 0) AS new_authors, coalesce(merged_prs, 0) AS merged_prs
FROM rel LEFT JOIN n USING (release_id) LEFT JOIN a USING (release_id) LEFT JOIN m USING (release_id)
"""
