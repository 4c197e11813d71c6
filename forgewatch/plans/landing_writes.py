"""Write landed batches into current tables: versioned merges, child tables and set-aside rows.

Each function applies one landed batch with
:func:`forgewatch.plans.versioned.apply_batch`, so every batch becomes a new
version, its id is logged, and a replay changes nothing. Child tables are
rewritten from the new current version; rows that point to missing parents
are written to a ``set_aside`` folder with their count returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgewatch.functions.current import dedupe_by_key, latest_per_key
from forgewatch.functions.joins import broadcast_if_small
from forgewatch.operators import landing
from forgewatch.operators.identity import load_commits, new_accounts, resolved_emails, unresolved_commit_emails
from forgewatch.plans.versioned import apply_batch, read_current
from forgewatch.sources.schemas import schema_of
from forgewatch.sources.tables import Tables, as_tables


def upsert_contributors_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of profile fetches into the contributors table at ``base``."""
    def merge(rows):
        return landing.merge_latest_non_null(rows, ["cntrb_id"], landing.CONTRIBUTOR_COLUMNS).select(
            "cntrb_id", *landing.CONTRIBUTOR_COLUMNS, landing.ORDER_COL)
    return apply_batch(spark, base, batch.select("cntrb_id", *landing.CONTRIBUTOR_COLUMNS, landing.ORDER_COL),
                       batch_id, merge, ["cntrb_id"])


def upsert_issues_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of issue collections into the issues table at ``base``."""
    return apply_batch(spark, base, batch.select(*landing.ISSUE_COLUMNS), batch_id, landing.merge_issues, ["issue_id"])


def upsert_pull_requests_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: str,
                               children_dir: str | None = None) -> DataFrame:
    """Merge a batch of pull request payload rows; optionally rewrite the child tables under ``children_dir``."""
    current = apply_batch(spark, base, batch, batch_id, landing.merge_pull_requests, ["pull_request_id"])
    if children_dir:
        t = Tables.of(spark, pull_requests=current)
        children = {"meta": landing.normalize_pr_meta, "commits": landing.normalize_pr_commits,
                    "files": landing.normalize_pr_files, "reviews": landing.normalize_pr_reviews}
        for name, fn in children.items():
            fn(t).write.mode("overwrite").parquet(f"{children_dir.rstrip('/')}/{name}")
        labels = current.select(F.lit("pull_request").alias("parent_type"), F.col("pull_request_id").alias("parent_id"),
                                "repo_id", F.explode("labels").alias("label")).filter(F.col("label").isNotNull())
        labels.distinct().write.mode("overwrite").parquet(f"{children_dir.rstrip('/')}/labels")
        people = (current.select(F.col("pull_request_id").alias("parent_id"), F.lit("assignee").alias("role"),
                                 F.explode("assignees").alias("cntrb_id"))
                  .unionByName(current.select(F.col("pull_request_id").alias("parent_id"), F.lit("reviewer").alias("role"),
                                              F.explode("requested_reviewers").alias("cntrb_id")))
                  .filter(F.col("cntrb_id").isNotNull()).distinct())
        people.write.mode("overwrite").parquet(f"{children_dir.rstrip('/')}/assignees_reviewers")
    return current


def land_events_batch(spark: SparkSession, base: str, batch_id: str, source, path=None) -> dict:
    """Add landed events to the tables of issue and pull request events; orphans of all batches gather in ``set_aside``."""
    out = landing.land_issue_events(source, path)
    tables = {folder: apply_batch(spark, f"{base.rstrip('/')}/{folder}", out[name], batch_id,
                                  lambda rows: rows.dropDuplicates(["event_id"]), ["event_id"])
              for folder, name in (("issue_events", "issue_events"), ("pull_request_events", "pull_request_events"),
                                   ("set_aside", "orphans"))}
    return {"orphan_count": tables["set_aside"].count()}


def append_commits(spark: SparkSession, base: str, batch_id: str, source, path=None) -> DataFrame:
    """Add the commits of landed patches to the history at ``base``, and their messages to a table of their own.

    A commit that is stored already stays as it is, so patches may land again in any later batch.
    """
    t = as_tables(source, path)
    base, commit = base.rstrip("/"), ["repo_id", "cmt_commit_hash"]

    def first_stored(rows):
        return rows.dropDuplicates([*commit, "cmt_filename"])
    new = load_commits(t)
    stored = read_current(spark, f"{base}/commits")
    if stored is not None:
        new = new.join(stored.select(*commit).distinct(), commit, "left_anti")
    commits = apply_batch(spark, f"{base}/commits", new, batch_id, first_stored, commit)
    messages = t.patches.select(*commit, F.col("commit_message").alias("cmt_msg"))
    apply_batch(spark, f"{base}/commit_messages", messages, batch_id, lambda rows: rows.groupBy(*commit).agg(
        F.min("cmt_msg").alias("cmt_msg")), commit)
    return commits


def land_accounts_batch(spark: SparkSession, base: str, batch_id: str, lookups: DataFrame) -> dict[str, DataFrame]:
    """Store the accounts that profile lookups found for commit emails, and link their commits.

    Works on the tables ``contributors``, ``contributor_aliases`` and ``commits`` under
    ``base``. Every email found becomes an alias of its account, so a later run over the
    same lookups adds nothing. Aliases are written last: a run that failed before them is repeated whole.
    Returns the tables with ``unresolved``, the commit emails that no account is known for.
    """
    base = base.rstrip("/")

    def stored():
        tables = {name: read_current(spark, f"{base}/{name}") for name in ("contributors", "contributor_aliases", "commits")}
        return Tables.of(spark, profile_lookups=lookups, **{
            name: spark.createDataFrame([], schema_of(name)) if df is None else df for name, df in tables.items()})
    t = stored()
    emails = resolved_emails(t)
    commit = ["repo_id", "cmt_commit_hash"]
    linked = t.commits.filter(F.col("cmt_ght_author_id").isNull())
    for column in ("cmt_author_email", "cmt_author_raw_email"):
        found = broadcast_if_small(emails.select(F.col("email").alias(column), F.col("cntrb_id").alias("_found")))
        linked = linked.join(found, column, "left").withColumn(
            "cmt_ght_author_id", F.coalesce("cmt_ght_author_id", "_found")).drop("_found")
    apply_batch(spark, f"{base}/commits", linked.filter(F.col("cmt_ght_author_id").isNotNull()).select(*t.commits.columns),
                batch_id, lambda rows: dedupe_by_key(rows, [*commit, "cmt_filename"], ["cmt_ght_author_id"]), commit)
    contributors = upsert_contributors_batch(spark, f"{base}/contributors", new_accounts(t), batch_id)

    known = contributors.select("cntrb_id", F.col("cntrb_canonical").alias("canonical_email"))
    aliases = emails.join(known, "cntrb_id", "left").select(
        F.col("email").alias("alias_email"), "cntrb_id", F.coalesce("canonical_email", "email").alias("canonical_email"),
        F.lit(1).alias("cntrb_active"), landing.ORDER_COL)
    apply_batch(spark, f"{base}/contributor_aliases", aliases, batch_id,
                lambda rows: dedupe_by_key(rows, ["alias_email"], [landing.ORDER_COL]), ["alias_email"])
    t = stored()
    return {"contributors": t.contributors, "contributor_aliases": t.contributor_aliases, "commits": t.commits,
            "unresolved": unresolved_commit_emails(t)}


def land_messages_batch(spark: SparkSession, base: str, batch_id: str, source, path=None) -> dict:
    """Merge landed messages into the message table and set orphans aside.

    A message (by platform and its id there) keeps its latest edit. The issue, pull
    request and review link tables are derived from the merged table, so links of
    earlier batches stay. Orphans of all batches gather in ``set_aside``.
    """
    out = landing.land_messages(source, path)
    base = base.rstrip("/")

    def merge(rows):
        own = F.when(F.col("platform_msg_id").isNull() | F.col("pltfrm_id").isNull(), F.col("msg_id"))
        return latest_per_key(rows.withColumn("_own", own), ["platform_msg_id", "pltfrm_id", "_own"],
                              [landing.ORDER_COL, "msg_timestamp", "msg_id"]).drop("_own")
    messages = apply_batch(spark, f"{base}/message", out["messages"], batch_id, merge, ["platform_msg_id"])
    for name, links in landing.message_links(messages).items():
        links.write.mode("overwrite").parquet(f"{base}/{name}")
    orphans = apply_batch(spark, f"{base}/set_aside", out["orphans"], batch_id,
                          lambda rows: latest_per_key(rows, ["msg_id"]), ["msg_id"])
    return {"orphan_count": orphans.count()}


def write_commit_affiliations(source, path=None, out_dir: str | None = None) -> str:
    """Write the commits table with author and committer affiliations assigned (every file row)."""
    from forgewatch.operators.identity import assign_affiliations
    from forgewatch.session import scratch_dir
    t = as_tables(source, path)
    out_dir = out_dir or scratch_dir(t.spark, "commits-affiliated")
    aff = assign_affiliations(t)
    commits = t.commits.drop("cmt_author_affiliation", "cmt_committer_affiliation")
    commits.join(aff, "cmt_id", "left").select(*t.commits.columns).write.mode("overwrite").parquet(out_dir)
    return out_dir


def write_registered_repos(source, path=None, out_dir: str | None = None) -> dict[str, str]:
    """Write the registered repos table and quarantine invalid URLs with the reason."""
    from forgewatch.session import scratch_dir
    from forgewatch.sources.repo_urls import invalid_repo_urls, register_repos
    t = as_tables(source, path)
    out_dir = (out_dir or scratch_dir(t.spark, "registered-repos")).rstrip("/")
    register_repos(t).filter(F.col("is_valid")).write.mode("overwrite").parquet(f"{out_dir}/repos")
    invalid_repo_urls(t).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {"repos": f"{out_dir}/repos", "quarantine": f"{out_dir}/quarantine"}


def write_releases(source, path=None, out_dir: str | None = None) -> str:
    """Write the normalised releases table (bare tags only where no release has the tag)."""
    from forgewatch.operators.repos import normalize_releases
    from forgewatch.session import scratch_dir
    t = as_tables(source, path)
    out_dir = out_dir or scratch_dir(t.spark, "releases")
    normalize_releases(t).write.mode("overwrite").parquet(out_dir)
    return out_dir


def run_incremental_issues(spark: SparkSession, landed: DataFrame, target: str, marks: str, run_id: str,
                           run_at, overlap_days: int = 2) -> DataFrame:
    """One incremental run: merge landed issue rows changed since each repo's stored high-water mark
    minus ``overlap_days`` (all rows of a repo without a mark), then advance the marks.

    Marks are a versioned table of ``(repo_id, mark)``; they advance only after the
    merge into ``target`` has been written, so a failed run is simply rerun.
    """
    from forgewatch.functions.time import to_ts_lit
    stored = read_current(spark, marks)
    rows = landed.filter(F.col(landing.ORDER_COL) < to_ts_lit(run_at))
    if stored is not None:
        since = F.col("mark") - F.expr(f"INTERVAL {int(overlap_days)} DAYS")
        rows = (rows.join(stored, "repo_id", "left")
                .filter(F.col("mark").isNull() | (F.col("updated_at") >= since)).drop("mark"))
    current = upsert_issues_batch(spark, target, rows, f"incremental-{run_id}")
    new_marks = rows.groupBy("repo_id").agg(F.max(landing.ORDER_COL).alias("mark"))
    apply_batch(spark, marks, new_marks, f"marks-{run_id}",
                lambda r: r.groupBy("repo_id").agg(F.max("mark").alias("mark")), ["repo_id"])
    return current
