"""Landing jobs: merge repeated collections, split payload lists into child tables,
land events and messages, select incremental work and audit what landed.

Merging follows "null never overwrites": per key, each column takes its value
from the latest row (by ``data_collection_date``) in which it is not null. That
is one grouped aggregation with ``max_by(col, when(col is not null, time))``
per column - partial aggregation keeps the shuffle to one candidate per key
and task - and it is associative in time order, so merging any ordered split
of batches, or replaying one, gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.current import (current_issues, current_messages, current_pull_requests, dedupe_by_key,
                                          lower_trim)
from forgewatch.functions.time import DEFAULT_AS_OF, to_ts_lit
from forgewatch.sources.schemas import TABLE_NAMES
from forgewatch.sources.tables import as_tables

REPLACEMENT_CHAR = "\ufffd"
ORDER_COL = "data_collection_date"


def replace_nul(col: str | Column) -> Column:
    """NUL characters (U+0000) become U+FFFD; nothing else changes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "\u0000", REPLACEMENT_CHAR)


def merge_latest_non_null(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                          latest_only: Sequence[str] = (), order: str = ORDER_COL) -> DataFrame:
    """One row per key: each of ``columns`` from the latest row where it is not null;
    each of ``latest_only`` from the latest row as it is; ``order`` is the latest time."""
    o = F.col(order)
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), o)).alias(c) for c in columns]
    aggs += [F.max_by(c, o).alias(c) for c in latest_only]
    return df.groupBy(*keys).agg(*aggs, F.max(o).alias(order))


CONTRIBUTOR_COLUMNS = ["gh_user_id", "gl_id", "cntrb_login", "cntrb_email", "cntrb_canonical", "cntrb_full_name",
                       "cntrb_company", "cntrb_type", "cntrb_created_at"]


def upsert_contributors(source, path=None) -> DataFrame:
    """One current row per account from repeated profile fetches; a null never overwrites."""
    t = as_tables(source, path)
    return merge_latest_non_null(t.contributors, ["cntrb_id"], CONTRIBUTOR_COLUMNS).select(
        "cntrb_id", *CONTRIBUTOR_COLUMNS, ORDER_COL)


UPSERT_CONTRIBUTORS_SQL = """
SELECT cntrb_id, arg_max(gh_user_id, data_collection_date) AS gh_user_id, arg_max(gl_id, data_collection_date) AS gl_id,
  arg_max(cntrb_login, data_collection_date) AS cntrb_login, arg_max(cntrb_email, data_collection_date) AS cntrb_email,
  arg_max(cntrb_canonical, data_collection_date) AS cntrb_canonical,
  arg_max(cntrb_full_name, data_collection_date) AS cntrb_full_name,
  arg_max(cntrb_company, data_collection_date) AS cntrb_company, arg_max(cntrb_type, data_collection_date) AS cntrb_type,
  CAST(arg_max(cntrb_created_at, data_collection_date) AS TIMESTAMP) AS cntrb_created_at,
  CAST(max(data_collection_date) AS TIMESTAMP) AS data_collection_date
FROM contributors GROUP BY cntrb_id
"""

ISSUE_SCALARS = ["repo_id", "gh_issue_id", "gh_issue_number", "gh_user_id", "pull_request", "reporter_id", "cntrb_id",
                 "issue_title", "issue_body", "issue_state", "issue_url", "created_at", "updated_at", "closed_at"]
ISSUE_COLUMNS = ["issue_id", "repo_id", "gh_issue_id", "gh_issue_number", "gh_user_id", "pull_request", "reporter_id",
                 "cntrb_id", "issue_title", "issue_body", "issue_state", "issue_url", "labels", "assignees",
                 "created_at", "updated_at", "closed_at", ORDER_COL]


def merge_issues(rows: DataFrame) -> DataFrame:
    """Merge issue rows into one current row per issue_id (states mapped, NUL replaced)."""
    m = merge_latest_non_null(rows, ["issue_id"], ISSUE_SCALARS, latest_only=["labels", "assignees"])
    return m.select(
        *[replace_nul(c).alias(c) if c in ("issue_title", "issue_body") else
          (F.when(F.col(c) == "opened", "open").otherwise(F.col(c)).alias(c) if c == "issue_state" else F.col(c))
          for c in ISSUE_COLUMNS])


def upsert_issues(source, path=None) -> DataFrame:
    """One current row per issue (pull-request rows included) from repeated collections."""
    t = as_tables(source, path)
    return merge_issues(t.issues)


UPSERT_ISSUES_SQL = """
SELECT issue_id, arg_max(repo_id, data_collection_date) AS repo_id, arg_max(gh_issue_id, data_collection_date) AS gh_issue_id,
  arg_max(gh_issue_number, data_collection_date) AS gh_issue_number, arg_max(gh_user_id, data_collection_date) AS gh_user_id,
  arg_max(pull_request, data_collection_date) AS pull_request, arg_max(reporter_id, data_collection_date) AS reporter_id,
  arg_max(cntrb_id, data_collection_date) AS cntrb_id,
  replace(arg_max(issue_title, data_collection_date), chr(0), chr(65533)) AS issue_title,
  replace(arg_max(issue_body, data_collection_date), chr(0), chr(65533)) AS issue_body,
  CASE WHEN arg_max(issue_state, data_collection_date) = 'opened' THEN 'open' ELSE arg_max(issue_state, data_collection_date) END AS issue_state,
  arg_max(issue_url, data_collection_date) AS issue_url,
  arg_max(labels, data_collection_date) AS labels, arg_max(assignees, data_collection_date) AS assignees,
  CAST(arg_max(created_at, data_collection_date) AS TIMESTAMP) AS created_at,
  CAST(arg_max(updated_at, data_collection_date) AS TIMESTAMP) AS updated_at,
  CAST(arg_max(closed_at, data_collection_date) AS TIMESTAMP) AS closed_at,
  CAST(max(data_collection_date) AS TIMESTAMP) AS data_collection_date
FROM issues GROUP BY issue_id
"""

PR_SCALARS = ["repo_id", "pr_src_id", "pr_src_number", "pr_contributor_id", "pr_src_state", "pr_src_author_association",
              "pr_src_title", "pr_merge_commit_sha", "pr_created_at", "pr_updated_at", "pr_closed_at", "pr_merged_at"]
PR_STATE_MAP = {"opened": "open", "merged": "closed"}


def merge_pull_requests(rows: DataFrame) -> DataFrame:
    """Merge pull request rows into one current row each: a null never overwrites, GitLab states become
    open/closed, and columns beyond the scalar ones (nested lists) come from the latest row."""
    nested = [c for c in rows.columns if c not in (*PR_SCALARS, "pull_request_id", ORDER_COL)]
    m = merge_latest_non_null(rows, ["pull_request_id"], PR_SCALARS, latest_only=nested)
    state = F.col("pr_src_state")
    for k, v in PR_STATE_MAP.items():
        state = F.when(F.col("pr_src_state") == k, v).otherwise(state)
    return m.withColumn("pr_src_state", state).select(*rows.columns)


def upsert_pull_requests(source, path=None) -> DataFrame:
    """One current row per pull request; GitLab states mapped to open/closed."""
    t = as_tables(source, path)
    return merge_pull_requests(t.pull_requests.select("pull_request_id", *PR_SCALARS, ORDER_COL))


UPSERT_PULL_REQUESTS_SQL = """
SELECT pull_request_id, arg_max(repo_id, data_collection_date) AS repo_id,
  arg_max(pr_src_id, data_collection_date) AS pr_src_id, arg_max(pr_src_number, data_collection_date) AS pr_src_number,
  arg_max(pr_contributor_id, data_collection_date) AS pr_contributor_id,
  CASE arg_max(pr_src_state, data_collection_date) WHEN 'opened' THEN 'open' WHEN 'merged' THEN 'closed'
       ELSE arg_max(pr_src_state, data_collection_date) END AS pr_src_state,
  arg_max(pr_src_author_association, data_collection_date) AS pr_src_author_association,
  arg_max(pr_src_title, data_collection_date) AS pr_src_title,
  arg_max(pr_merge_commit_sha, data_collection_date) AS pr_merge_commit_sha,
  CAST(arg_max(pr_created_at, data_collection_date) AS TIMESTAMP) AS pr_created_at,
  CAST(arg_max(pr_updated_at, data_collection_date) AS TIMESTAMP) AS pr_updated_at,
  CAST(arg_max(pr_closed_at, data_collection_date) AS TIMESTAMP) AS pr_closed_at,
  CAST(arg_max(pr_merged_at, data_collection_date) AS TIMESTAMP) AS pr_merged_at,
  CAST(max(data_collection_date) AS TIMESTAMP) AS data_collection_date
FROM pull_requests GROUP BY pull_request_id
"""

_CUR_ISSUES = """issues QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1"""
_CUR_PRS = ("pull_requests QUALIFY row_number() OVER (PARTITION BY pull_request_id "
            "ORDER BY data_collection_date DESC) = 1")


def explode_labels(source, path=None) -> DataFrame:
    """One row per distinct label of each current issue and pull request."""
    t = as_tables(source, path)
    iss = current_issues(t, ["repo_id", "labels"], include_pull_requests=True).select(
        F.lit("issue").alias("parent_type"), F.col("issue_id").alias("parent_id"), "repo_id",
        F.explode("labels").alias("label"))
    prs = current_pull_requests(t, ["repo_id", "labels"]).select(
        F.lit("pull_request").alias("parent_type"), F.col("pull_request_id").alias("parent_id"), "repo_id",
        F.explode("labels").alias("label"))
    return iss.unionByName(prs).filter(F.col("label").isNotNull()).distinct()


EXPLODE_LABELS_SQL = f"""
WITH i AS (SELECT * FROM {_CUR_ISSUES}), p AS (SELECT * FROM {_CUR_PRS})
SELECT DISTINCT * FROM (
  SELECT 'issue' AS parent_type, issue_id AS parent_id, repo_id, unnest(labels) AS label FROM i
  UNION ALL SELECT 'pull_request', pull_request_id, repo_id, unnest(labels) FROM p) WHERE label IS NOT NULL
"""


def explode_assignees_reviewers(source, path=None) -> DataFrame:
    """One row per assignee of current issues and PRs and per requested reviewer of current PRs."""
    t = as_tables(source, path)
    iss = current_issues(t, ["assignees"], include_pull_requests=True).select(
        F.lit("issue").alias("parent_type"), F.col("issue_id").alias("parent_id"), F.lit("assignee").alias("role"),
        F.explode("assignees").alias("cntrb_id"))
    pr = current_pull_requests(t, ["assignees", "requested_reviewers"])
    pa = pr.select(F.lit("pull_request").alias("parent_type"), F.col("pull_request_id").alias("parent_id"),
                   F.lit("assignee").alias("role"), F.explode("assignees").alias("cntrb_id"))
    pv = pr.select(F.lit("pull_request").alias("parent_type"), F.col("pull_request_id").alias("parent_id"),
                   F.lit("reviewer").alias("role"), F.explode("requested_reviewers").alias("cntrb_id"))
    return iss.unionByName(pa).unionByName(pv).filter(F.col("cntrb_id").isNotNull()).distinct()


EXPLODE_ASSIGNEES_REVIEWERS_SQL = f"""
WITH i AS (SELECT * FROM {_CUR_ISSUES}), p AS (SELECT * FROM {_CUR_PRS})
SELECT DISTINCT * FROM (
  SELECT 'issue' AS parent_type, issue_id AS parent_id, 'assignee' AS role, unnest(assignees) AS cntrb_id FROM i
  UNION ALL SELECT 'pull_request', pull_request_id, 'assignee', unnest(assignees) FROM p
  UNION ALL SELECT 'pull_request', pull_request_id, 'reviewer', unnest(requested_reviewers) FROM p)
WHERE cntrb_id IS NOT NULL
"""


def normalize_pr_meta(source, path=None) -> DataFrame:
    """Head and base branch rows (label, ref, sha) of each current pull request."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["head", "base"])
    rows = F.explode(F.array(
        F.struct(F.lit("head").alias("side"), F.col("head").alias("m")),
        F.struct(F.lit("base").alias("side"), F.col("base").alias("m"))))
    return pr.select("pull_request_id", rows.alias("x")).select(
        "pull_request_id", F.col("x.side").alias("pr_head_or_base"), F.col("x.m.label").alias("pr_src_meta_label"),
        F.col("x.m.ref").alias("pr_src_meta_ref"), F.col("x.m.sha").alias("pr_sha"))


NORMALIZE_PR_META_SQL = f"""
WITH p AS (SELECT * FROM {_CUR_PRS})
SELECT pull_request_id, 'head' AS pr_head_or_base, head.label AS pr_src_meta_label, head.ref AS pr_src_meta_ref,
       head.sha AS pr_sha FROM p
UNION ALL SELECT pull_request_id, 'base', base.label, base.ref, base.sha FROM p
"""


def normalize_pr_commits(source, path=None) -> DataFrame:
    """One row per distinct commit sha listed on each current pull request."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "commit_shas"])
    return (pr.select("pull_request_id", "repo_id", F.explode(F.array_distinct("commit_shas")).alias("pr_cmt_sha"))
            .filter(F.col("pr_cmt_sha").isNotNull()))


NORMALIZE_PR_COMMITS_SQL = f"""
WITH p AS (SELECT * FROM {_CUR_PRS})
SELECT DISTINCT * FROM (SELECT pull_request_id, repo_id, unnest(commit_shas) AS pr_cmt_sha FROM p)
WHERE pr_cmt_sha IS NOT NULL
"""


def normalize_pr_files(source, path=None) -> DataFrame:
    """One row per changed path of each current pull request; repeated paths are summed."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "files"])
    f = pr.select("pull_request_id", "repo_id", F.explode("files").alias("f")).filter(F.col("f.path").isNotNull())
    return f.groupBy("pull_request_id", "repo_id", F.col("f.path").alias("pr_file_path")).agg(
        F.sum(F.coalesce("f.additions", F.lit(0))).cast("long").alias("pr_file_additions"),
        F.sum(F.coalesce("f.deletions", F.lit(0))).cast("long").alias("pr_file_deletions"))


NORMALIZE_PR_FILES_SQL = f"""
WITH p AS (SELECT * FROM {_CUR_PRS}),
f AS (SELECT pull_request_id, repo_id, unnest(files) AS f FROM p)
SELECT pull_request_id, repo_id, f.path AS pr_file_path, CAST(sum(coalesce(f.additions, 0)) AS BIGINT) AS pr_file_additions,
  CAST(sum(coalesce(f.deletions, 0)) AS BIGINT) AS pr_file_deletions
FROM f WHERE f.path IS NOT NULL GROUP BY ALL
"""


def normalize_pr_reviews(source, path=None) -> DataFrame:
    """One row per pull request review with reviewer, state and submission time."""
    t = as_tables(source, path)
    pr = current_pull_requests(t, ["repo_id", "reviews"])
    r = pr.select("pull_request_id", "repo_id", F.explode("reviews").alias("r")).filter(
        F.col("r.pr_review_id").isNotNull())
    return r.select(F.col("r.pr_review_id").alias("pr_review_id"), "pull_request_id", "repo_id",
                    F.col("r.cntrb_id").alias("cntrb_id"), F.col("r.state").alias("pr_review_state"),
                    F.col("r.submitted_at").alias("pr_review_submitted_at")).dropDuplicates(["pr_review_id"])


NORMALIZE_PR_REVIEWS_SQL = f"""
WITH p AS (SELECT * FROM {_CUR_PRS}),
r AS (SELECT pull_request_id, repo_id, unnest(reviews) AS r FROM p)
SELECT DISTINCT ON (r.pr_review_id) r.pr_review_id AS pr_review_id, pull_request_id, repo_id, r.cntrb_id AS cntrb_id,
  r.state AS pr_review_state, CAST(r.submitted_at AS TIMESTAMP) AS pr_review_submitted_at
FROM r WHERE r.pr_review_id IS NOT NULL
"""


def _known_ids(t):
    return (t.issues.select(F.col("issue_id").alias("_iid")).distinct(),
            t.pull_requests.select(F.col("pull_request_id").alias("_pid")).distinct())


def _join_parent(rows: DataFrame, key: str, ids: DataFrame, row_id: str) -> DataFrame:
    """``rows`` with the only column of ``ids``, null where ``key`` is not among them.

    Most rows have just one kind of parent. Null keys take part as the hash of
    ``row_id``, so they spread over all tasks instead of meeting in one.
    """
    spread = F.coalesce(rows[key], F.xxhash64(rows[row_id]))
    return rows.join(ids, rows[key].isNotNull() & (spread == ids[ids.columns[0]]), "left")


def land_issue_events(source, path=None) -> dict[str, DataFrame]:
    """Events split into issue events, pull request events and orphans (parents never stored)."""
    t = as_tables(source, path)
    iids, pids = _known_ids(t)
    ev = t.issue_events.dropDuplicates(["event_id"])
    j = _join_parent(_join_parent(ev, "issue_id", iids, "event_id"), "pull_request_id", pids, "event_id")
    kept_cond = F.col("_iid").isNotNull() | F.col("_pid").isNotNull()
    landed = j.filter(kept_cond).select(
        "event_id", F.when(F.col("_iid").isNotNull(), "issue").otherwise("pull_request").alias("parent_type"),
        "issue_id", "pull_request_id", "repo_id", "cntrb_id", lower_trim("action").alias("action"), "created_at")
    return {"events": landed,
            "issue_events": landed.filter(F.col("parent_type") == "issue"),
            "pull_request_events": landed.filter(F.col("parent_type") == "pull_request"),
            "orphans": j.filter(~kept_cond).drop("_iid", "_pid")}


def load_issue_events(source, path=None) -> DataFrame:
    """Landed issue and pull request events: repeats and orphans dropped, actions lower-cased."""
    return land_issue_events(source, path)["events"]


LOAD_ISSUE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM issue_events),
i AS (SELECT DISTINCT issue_id FROM issues), p AS (SELECT DISTINCT pull_request_id FROM pull_requests)
SELECT event_id, CASE WHEN ev.issue_id IN (SELECT issue_id FROM i) THEN 'issue' ELSE 'pull_request' END AS parent_type,
  issue_id, pull_request_id, repo_id, cntrb_id, lower(trim(action)) AS action, CAST(created_at AS TIMESTAMP) AS created_at
FROM ev WHERE ev.issue_id IN (SELECT issue_id FROM i) OR ev.pull_request_id IN (SELECT pull_request_id FROM p)
"""


def land_messages(source, path=None) -> dict[str, DataFrame]:
    """Messages (latest edit), their issue, pull request and review links, and orphans."""
    t = as_tables(source, path)
    iids, pids = _known_ids(t)
    m = current_messages(t, ["repo_id", "platform_msg_id", "pltfrm_id", "cntrb_id", "msg_text", "msg_timestamp",
                             "issue_id", "pull_request_id", "pr_review_id", ORDER_COL])
    parent = (F.when(F.col("pr_review_id").isNotNull(), "review")
              .when(F.col("pull_request_id").isNotNull(), "pull_request").otherwise("issue"))
    j = _join_parent(_join_parent(m.withColumn("parent_type", parent), "issue_id", iids, "msg_id"),
                     "pull_request_id", pids, "msg_id")
    kept_cond = F.col("_iid").isNotNull() | F.col("_pid").isNotNull()
    landed = j.filter(kept_cond).select(
        "msg_id", "repo_id", "platform_msg_id", "pltfrm_id", "cntrb_id", replace_nul("msg_text").alias("msg_text"),
        "msg_timestamp", "parent_type", "issue_id", "pull_request_id", "pr_review_id", ORDER_COL)
    return {"messages": landed, **message_links(landed), "orphans": j.filter(~kept_cond).drop("_iid", "_pid")}


def message_links(messages: DataFrame) -> dict[str, DataFrame]:
    """The issue, pull request and review link tables of landed messages."""
    def links(parent, *ids):
        return messages.filter(F.col("parent_type") == parent).select("msg_id", "repo_id", *ids)
    return {"issue_message_ref": links("issue", "issue_id"),
            "pull_request_message_ref": links("pull_request", "pull_request_id"),
            "review_message_ref": links("review", "pull_request_id", "pr_review_id")}


def load_messages(source, path=None) -> DataFrame:
    """Landed messages with their parent; orphans dropped and NUL characters replaced."""
    return land_messages(source, path)["messages"].drop(ORDER_COL)


LOAD_MESSAGES_SQL = """
WITH m AS (SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY data_collection_date DESC) = 1)
SELECT msg_id, repo_id, platform_msg_id, pltfrm_id, cntrb_id, replace(msg_text, chr(0), chr(65533)) AS msg_text,
  CAST(msg_timestamp AS TIMESTAMP) AS msg_timestamp,
  CASE WHEN pr_review_id IS NOT NULL THEN 'review' WHEN pull_request_id IS NOT NULL THEN 'pull_request' ELSE 'issue' END AS parent_type,
  issue_id, pull_request_id, pr_review_id
FROM m WHERE issue_id IN (SELECT issue_id FROM issues) OR pull_request_id IN (SELECT pull_request_id FROM pull_requests)
"""


def incremental_changes(source, path=None, run_at=DEFAULT_AS_OF, previous_run="2026-01-01",
                        overlap_days=2) -> DataFrame:
    """Issue rows an incremental run must merge: landed since the previous run and updated
    on or after the repo's high-water mark minus the overlap (everything for a new repo)."""
    t = as_tables(source, path)
    prev, now = to_ts_lit(previous_run), to_ts_lit(run_at)
    rows = t.issues.select("issue_id", "repo_id", "updated_at", ORDER_COL)
    marks = (rows.filter(F.col(ORDER_COL) < prev).groupBy("repo_id").agg(F.max(ORDER_COL).alias("_mark")))
    fresh = rows.filter((F.col(ORDER_COL) >= prev) & (F.col(ORDER_COL) < now)).join(marks, "repo_id", "left")
    since = F.col("_mark") - F.expr(f"INTERVAL {int(overlap_days)} DAYS")
    return (fresh.filter(F.col("_mark").isNull() | (F.col("updated_at") >= since))
            .select("issue_id", "repo_id", "updated_at", ORDER_COL, F.col("_mark").isNull().alias("is_new_repo")))


INCREMENTAL_CHANGES_SQL = """
WITH m AS (SELECT repo_id, max(data_collection_date) AS mark FROM issues
           WHERE data_collection_date < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY 1)
SELECT issue_id, i.repo_id, CAST(updated_at AS TIMESTAMP) AS updated_at,
  CAST(data_collection_date AS TIMESTAMP) AS data_collection_date, m.mark IS NULL AS is_new_repo
FROM issues i LEFT JOIN m USING (repo_id)
WHERE data_collection_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND data_collection_date < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND (m.mark IS NULL OR updated_at >= m.mark - INTERVAL 2 DAYS)
"""

REPO_CHILDREN = ("commits", "issues", "pull_requests", "issue_events", "messages", "repo_info", "repo_files",
                 "releases")


def landing_orphans(t, name: str) -> DataFrame:
    """``name`` with a boolean ``_orphan``: the row points to a missing parent."""
    df = t.read(name)
    flags = []
    if name in REPO_CHILDREN:
        repos = t.repos.select(F.col("repo_id").alias("_rid")).distinct()
        df = df.join(repos, df["repo_id"] == repos["_rid"], "left")
        flags.append(F.col("_rid").isNull())
    if name in ("issue_events", "messages"):
        iids, pids = _known_ids(t)
        row_id = "event_id" if name == "issue_events" else "msg_id"
        df = _join_parent(_join_parent(df, "issue_id", iids, row_id), "pull_request_id", pids, row_id)
        flags.append(F.col("issue_id").isNotNull() & F.col("_iid").isNull())
        flags.append(F.col("pull_request_id").isNotNull() & F.col("_pid").isNull())
    bad = F.lit(False)
    for f in flags:
        bad = bad | f
    return df.withColumn("_orphan", bad).drop("_rid", "_iid", "_pid")


def landing_quality_report(source, path=None, tables: Sequence[str] = TABLE_NAMES,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Per landed table: rows read, exact repeats and rows pointing to a missing parent.

    Each table's file schema is checked against its declared schema first, so a
    file whose columns drift fails here rather than downstream. Rows are first
    grouped as whole rows (copies counted once, with their multiplicity), which
    gives all three numbers in one aggregation per table. With
    ``quarantine_dir`` the orphan rows are also written there, one folder per table.
    """
    t = as_tables(source, path)
    if quarantine_dir is not None:
        quarantine_orphans(t, None, quarantine_dir, tables)
    parts = []
    for name in tables:
        t.check_schema(name)
        flagged = landing_orphans(t, name)
        copies = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
            F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_n"))), F.lit(0)).alias("orphan_rows"))
            .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    (F.coalesce("rows", F.lit(0)) - F.col("_distinct")).cast("long").alias("repeated_rows"),
                    F.col("orphan_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_orphans(source, path=None, out_dir: str | None = None,
                       tables: Sequence[str] = TABLE_NAMES) -> dict[str, str]:
    """Write the rows of each table that point to a missing parent under ``out_dir/<table>``."""
    from forgewatch.session import scratch_dir
    t = as_tables(source, path)
    out_dir = out_dir or scratch_dir(t.spark, "quarantine")
    written = {}
    for name in tables:
        if name not in REPO_CHILDREN:
            continue
        target = f"{out_dir.rstrip('/')}/{name}"
        landing_orphans(t, name).filter(F.col("_orphan")).drop("_orphan").write.mode("overwrite").parquet(target)
        written[name] = target
    return written


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], update: bool = True,
           order: Sequence[str | Column] | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    The batch is first reduced to one row per key: exact copies dropped, then the
    first row per key by ``order`` (an arrival column; any row when not given).
    With ``update`` each column takes the batch value unless it is null, so a null
    never overwrites a known value; without it only keys new to the target are
    inserted.
    """
    from forgewatch.functions.current import dedupe_by_key
    cols = list(dict.fromkeys([*target.columns, *[c for c in (order or []) if isinstance(c, str)]]))
    new = dedupe_by_key(dedupe_by_key(batch.select(*cols)), keys, order).select(*target.columns)
    if not update:
        return target.unionByName(new.join(target.select(*keys), list(keys), "left_anti"))
    old = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in target.columns if c not in keys])
    both = old.join(new, list(keys), "full")
    return both.select(*keys, *[F.coalesce(F.col(c), F.col(f"_old_{c}")).alias(c)
                                for c in target.columns if c not in keys]).select(*target.columns)


def first_landed_messages(source, path=None) -> DataFrame:
    """The first landed row of each message by its id on the platform; later collections and edits change nothing."""
    t = as_tables(source, path)
    return dedupe_by_key(t.messages.select(
        "platform_msg_id", "pltfrm_id", "msg_id", "repo_id", "cntrb_id", "msg_text", "msg_timestamp", ORDER_COL),
        ["platform_msg_id", "pltfrm_id"], [ORDER_COL, "msg_id"])


FIRST_LANDED_MESSAGES_SQL = """
SELECT platform_msg_id, pltfrm_id, msg_id, repo_id, cntrb_id, msg_text, CAST(msg_timestamp AS TIMESTAMP) AS msg_timestamp,
  CAST(data_collection_date AS TIMESTAMP) AS data_collection_date
FROM messages
QUALIFY row_number() OVER (PARTITION BY platform_msg_id, pltfrm_id ORDER BY data_collection_date, msg_id) = 1
"""
