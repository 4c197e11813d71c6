"""Collection-side jobs over landed platform output: commit reconciliation, contributor
breadth, security scorecards, line-counter output and user repository sets.

Each takes the landed payload as a DataFrame (JSON kept as strings at rest and
parsed with ``from_json`` into declared types) and returns table rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import latest_per_key

AGGREGATE_CHECK = "OSSF_SCORECARD_AGGREGATE_SCORE"


def reconcile_commits(commits: DataFrame, reachable: DataFrame, messages: DataFrame) -> DataFrame:
    """Per repo: hashes to load, stored hashes no longer reachable (force push), stored hashes without a message.

    ``reachable`` is ``(repo_id, hash)`` from the repository's history; ``messages``
    is ``(repo_id, hash)`` of stored commit messages. Returns ``(repo_id, hash, status)``
    with status ``to_load``, ``unreachable`` or ``missing_message``.
    """
    stored = commits.select("repo_id", F.col("cmt_commit_hash").alias("hash")).distinct()
    reach = reachable.select("repo_id", "hash").distinct()
    msgs = messages.select("repo_id", "hash").distinct()
    to_load = reach.join(stored, ["repo_id", "hash"], "left_anti").withColumn("status", F.lit("to_load"))
    gone = stored.join(reach, ["repo_id", "hash"], "left_anti").withColumn("status", F.lit("unreachable"))
    no_msg = stored.join(msgs, ["repo_id", "hash"], "left_anti").withColumn("status", F.lit("missing_message"))
    return to_load.unionByName(gone).unionByName(no_msg)


def contributor_breadth(events: DataFrame, existing: DataFrame) -> DataFrame:
    """New cross-repository events per contributor, back to the newest event already stored.

    ``events`` has ``cntrb_id, event_id, repo_git, event_type, created_at`` (one
    contributor's public activity anywhere); ``existing`` is the stored
    ``contributor_repo`` table. Events without a repository URL are skipped, and
    an event already stored is not landed again.
    """
    newest = existing.groupBy("cntrb_id").agg(F.max("created_at").alias("_newest"))
    fresh = (events.filter(F.col("repo_git").isNotNull())
             .join(newest, "cntrb_id", "left")
             .filter(F.col("_newest").isNull() | (F.col("created_at") > F.col("_newest")))
             .drop("_newest")
             .join(existing.select("event_id"), "event_id", "left_anti"))
    return fresh.dropDuplicates(["event_id"]).select("cntrb_id", "repo_git", F.col("event_type").alias(
        "cntrb_category"), "event_id", "created_at")


def contributor_repo_counts(contributor_repo: DataFrame) -> DataFrame:
    """Stored cross-repository events and distinct contributors per repository URL, most events first."""
    return (contributor_repo.groupBy("repo_git").agg(F.count(F.lit(1)).alias("events"),
                                                     F.countDistinct("cntrb_id").alias("contributors"))
            .orderBy(F.col("events").desc(), F.col("repo_git")))


_SCORECARD = ("struct<date: string, repo: struct<name: string>, score: double, "
              "checks: array<struct<name: string, score: double, reason: string>>>")


def flatten_scorecards(scorecards: DataFrame) -> DataFrame:
    """One row per security check and one aggregate-score row per repo scorecard.

    ``scorecards`` has ``repo_id, body`` (the scorecard JSON) and
    ``data_collection_date``.
    """
    # A malformed document parses to a struct of nulls; keep only documents with a score or checks.
    s = scorecards.select("repo_id", "data_collection_date", F.from_json("body", _SCORECARD).alias("s")).filter(
        F.col("s.score").isNotNull() | F.col("s.checks").isNotNull())
    checks = s.select("repo_id", "data_collection_date", F.inline("s.checks")).select(
        "repo_id", F.col("name").alias("check_name"), "score", "reason", "data_collection_date")
    agg = s.select("repo_id", F.lit(AGGREGATE_CHECK).alias("check_name"), F.col("s.score").alias("score"),
                   F.lit(None).cast("string").alias("reason"), "data_collection_date")
    return checks.unionByName(agg)


_CODE_COUNTS = ("array<struct<Name: string, Files: array<struct<Location: string, Lines: long, Code: long, "
                "Comment: long, Blank: long, Complexity: long>>>>")


def flatten_code_counts(payloads: DataFrame) -> DataFrame:
    """Per-file language, total, code, comment and blank lines and complexity from line-counter JSON.

    ``payloads`` has ``repo_id, body`` (an array of languages, each with its
    files) and ``data_collection_date``.
    """
    langs = payloads.select("repo_id", "data_collection_date",
                            F.explode(F.from_json("body", _CODE_COUNTS)).alias("lang"))
    files = langs.select("repo_id", "data_collection_date", F.col("lang.Name").alias("programming_language"),
                         F.explode("lang.Files").alias("f"))
    return files.select("repo_id", F.col("f.Location").alias("file_path"), "programming_language",
                        F.col("f.Lines").cast("int").alias("total_lines"), F.col("f.Code").cast("int").alias("code_lines"),
                        F.col("f.Comment").cast("int").alias("comment_lines"),
                        F.col("f.Blank").cast("int").alias("blank_lines"),
                        F.col("f.Complexity").cast("int").alias("code_complexity"), "data_collection_date")


def user_repo_sets(users: DataFrame, user_groups: DataFrame, user_repos: DataFrame, repos: DataFrame) -> DataFrame:
    """Membership of repositories in users' groups: usable as the scope of any metric (semi-join on repo_id)."""
    return (user_groups.join(users, "user_id").join(user_repos, "group_id").join(
        repos.select("repo_id", "repo_git", "repo_group_id"), "repo_id")
        .select("user_id", "login_name", "group_id", "group_name", "repo_id", "repo_git", "repo_group_id"))


def latest_scorecards(flat: DataFrame) -> DataFrame:
    """Each repo's latest score per check."""
    return latest_per_key(flat, ["repo_id", "check_name"], ["data_collection_date"])
