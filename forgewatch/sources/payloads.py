"""Landed platform payloads to table rows, repository list files, and record sanitising.

Payloads land as ``(repo_id, platform, kind, seq, body)`` with the platform's
JSON in ``body`` (``seq`` is arrival order). Normalisers parse it with
``from_json`` into declared types, so one pass turns GitHub and GitLab
payloads into the same schema. Contributor ids are deterministic UUIDs: byte 0
is the platform (1 GitHub, 2 GitLab), bytes 1-4 the platform user id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLATFORM_CODES = {"github": 1, "gitlab": 2}

_USER = ("struct<id: bigint, login: string, username: string, node_id: string, email: string, "
         "public_email: string, name: string, company: string, organization: string, type: string, "
         "bot: boolean, created_at: timestamp>")
_ISSUE = ("struct<id: bigint, number: bigint, iid: bigint, title: string, body: string, description: string, "
          "state: string, html_url: string, web_url: string, user: struct<id: bigint, login: string>, "
          "author: struct<id: bigint, username: string>, labels: array<string>, "
          "assignees: array<struct<id: bigint, login: string>>, "
          "pull_request: struct<url: string>, created_at: timestamp, updated_at: timestamp, closed_at: timestamp>")
_PR = ("struct<id: bigint, number: bigint, iid: bigint, title: string, state: string, "
       "author_association: string, merge_commit_sha: string, user: struct<id: bigint>, "
       "author: struct<id: bigint>, created_at: timestamp, updated_at: timestamp, closed_at: timestamp, "
       "merged_at: timestamp, head: struct<label: string, ref: string, sha: string>, "
       "base: struct<label: string, ref: string, sha: string>, source_branch: string, target_branch: string, "
       "sha: string>")
_REPO = ("struct<id: bigint, full_name: string, forks_count: int, stargazers_count: int, watchers_count: int, "
         "open_issues_count: bigint, default_branch: string, has_issues: boolean, archived: boolean, "
         "license: struct<spdx_id: string>, parent: struct<full_name: string>, updated_at: timestamp, "
         "clones: struct<count: bigint, uniques: bigint>>")


def contributor_uuid(platform: Column, user_id: Column) -> Column:
    """Lower-case UUID text with the platform in byte 0 and the user id in bytes 1-4."""
    code = F.coalesce(F.create_map(*[x for k, v in PLATFORM_CODES.items() for x in (F.lit(k), F.lit(v))])
                      [F.lower(platform)], F.lit(0))
    hexed = F.concat(F.lpad(F.lower(F.hex(code)), 2, "0"), F.lpad(F.lower(F.hex(user_id)), 8, "0"),
                     F.lit("0" * 22))
    return F.when(user_id.isNotNull(), F.concat_ws(
        "-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4), F.substring(hexed, 13, 4),
        F.substring(hexed, 17, 4), F.substring(hexed, 21, 12)))


def _parsed(payloads: DataFrame, kind: str, schema: str) -> DataFrame:
    return (payloads.filter(F.col("kind") == kind)
            .select("repo_id", F.lower("platform").alias("platform"), "seq",
                    F.from_json("body", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}).alias("p"))
            # A malformed payload parses to a struct of nulls; a payload without an id is dropped.
            .filter(F.col("p.id").isNotNull()))


def natural_id(*cols: Column) -> Column:
    """A stable bigint id from a natural key, so reruns agree without a sequence."""
    return F.abs(F.xxhash64(*cols))


def normalize_contributors(payloads: DataFrame) -> DataFrame:
    """GitHub and GitLab user payloads as contributor rows; canonical email starts as the profile email."""
    p = _parsed(payloads, "contributor", _USER)
    gh = F.col("platform") == "github"
    email = F.coalesce("p.email", "p.public_email")
    return p.select(
        contributor_uuid(F.col("platform"), F.col("p.id")).alias("cntrb_id"),
        F.when(gh, F.col("p.id")).alias("gh_user_id"), F.when(~gh, F.col("p.id")).alias("gl_id"),
        F.coalesce("p.login", "p.username").alias("cntrb_login"), email.alias("cntrb_email"),
        email.alias("cntrb_canonical"), F.col("p.name").alias("cntrb_full_name"),
        F.coalesce("p.company", "p.organization").alias("cntrb_company"),
        F.coalesce(F.col("p.type"), F.when(F.col("p.bot"), "Bot").otherwise("User")).alias("cntrb_type"),
        F.col("p.created_at").alias("cntrb_created_at"), F.col("seq"))


def normalize_issues(payloads: DataFrame) -> DataFrame:
    """Issue payloads as issue rows; GitHub entries that are pull requests are dropped and the closer
    starts empty (it is set from close events). GitLab states are mapped to open/closed."""
    p = _parsed(payloads, "issue", _ISSUE).filter(F.col("p.pull_request.url").isNull())
    reporter = F.coalesce("p.user.id", "p.author.id")
    # GitHub sends labels as objects, GitLab as plain names.
    labels = F.transform("p.labels", lambda x: F.when(x.startswith("{"), F.get_json_object(x, "$.name")).otherwise(x))
    state = F.when(F.col("p.state") == "opened", "open").otherwise(F.col("p.state"))
    return p.select(
        natural_id(F.col("repo_id"), F.col("platform"), F.col("p.id")).alias("issue_id"), "repo_id",
        F.col("p.id").alias("gh_issue_id"), F.coalesce("p.number", "p.iid").alias("gh_issue_number"),
        reporter.alias("gh_user_id"), F.lit(None).cast("bigint").alias("pull_request"),
        contributor_uuid(F.col("platform"), reporter).alias("reporter_id"),
        F.lit(None).cast("string").alias("cntrb_id"), F.col("p.title").alias("issue_title"),
        F.coalesce("p.body", "p.description").alias("issue_body"), state.alias("issue_state"),
        F.coalesce("p.html_url", "p.web_url").alias("issue_url"), F.coalesce(labels, F.array()).alias("labels"),
        F.coalesce(F.transform("p.assignees", lambda a: contributor_uuid(F.col("platform"), a["id"])),
                   F.array().cast("array<string>")).alias("assignees"),
        F.col("p.created_at").alias("created_at"), F.col("p.updated_at").alias("updated_at"),
        F.col("p.closed_at").alias("closed_at"), "seq")


def normalize_pull_requests(payloads: DataFrame) -> DataFrame:
    """Pull request and merge request payloads as pull request rows.

    GitLab merge requests: ``closed_at`` falls back to ``merged_at``; head is the
    source branch and base the target branch; 'opened' and 'merged' map to
    'open' and 'closed'.
    """
    p = _parsed(payloads, "pull_request", _PR)
    gl = F.col("platform") == "gitlab"
    state = (F.when(F.col("p.state") == "opened", "open").when(F.col("p.state") == "merged", "closed")
             .otherwise(F.col("p.state")))
    head = F.when(gl, F.struct(F.col("p.source_branch").alias("label"), F.col("p.source_branch").alias("ref"),
                               F.col("p.sha").alias("sha"))).otherwise(F.col("p.head"))
    base = F.when(gl, F.struct(F.col("p.target_branch").alias("label"), F.col("p.target_branch").alias("ref"),
                               F.lit(None).cast("string").alias("sha"))).otherwise(F.col("p.base"))
    author = F.coalesce("p.user.id", "p.author.id")
    return p.select(
        natural_id(F.col("repo_id"), F.col("platform"), F.col("p.id")).alias("pull_request_id"), "repo_id",
        F.col("p.id").alias("pr_src_id"), F.coalesce("p.number", "p.iid").alias("pr_src_number"),
        contributor_uuid(F.col("platform"), author).alias("pr_contributor_id"), state.alias("pr_src_state"),
        F.col("p.author_association").alias("pr_src_author_association"), F.col("p.title").alias("pr_src_title"),
        F.col("p.merge_commit_sha").alias("pr_merge_commit_sha"), F.col("p.created_at").alias("pr_created_at"),
        F.col("p.updated_at").alias("pr_updated_at"),
        F.when(gl, F.coalesce("p.closed_at", "p.merged_at")).otherwise(F.col("p.closed_at")).alias("pr_closed_at"),
        F.col("p.merged_at").alias("pr_merged_at"), head.alias("head"), base.alias("base"), "seq")


def normalize_repo_snapshots(payloads: DataFrame) -> DataFrame:
    """Repository payloads as snapshot rows: counters, licence, fork parent, archive flag and clones."""
    p = _parsed(payloads, "repo", _REPO)
    return p.select(
        "repo_id", F.col("p.updated_at").alias("last_updated"), F.col("p.forks_count").alias("fork_count"),
        F.col("p.stargazers_count").alias("stars_count"), F.col("p.watchers_count").alias("watchers_count"),
        F.col("p.open_issues_count").alias("open_issues_count"), F.col("p.default_branch").alias("default_branch"),
        F.when(F.col("p.has_issues"), "true").when(~F.col("p.has_issues"), "false").alias("issues_enabled"),
        F.col("p.license.spdx_id").alias("license"), F.col("p.parent.full_name").alias("forked_from"),
        F.col("p.archived").cast("int").alias("repo_archived"), F.col("p.clones.count").alias("count_clones"),
        F.col("p.clones.uniques").alias("unique_clones"), "seq")


def sanitize_records(df: DataFrame, text_cols=(), offset_time_cols=(), required=("repo_id",)) -> dict[str, DataFrame]:
    """NUL characters become U+FFFD in ``text_cols``; ``offset_time_cols`` (text such as
    '2024-01-02 03:04:05 +0100') are parsed, an unparseable offset falling back to +0000; rows
    missing a ``required`` value or whose times cannot be parsed at all go to ``rejected``
    with their original text."""
    offset_time_cols = list(offset_time_cols)
    out = df
    for c in text_cols:
        out = out.withColumn(c, F.translate(F.col(c), "\u0000", "\ufffd"))
    fmt = F.lit("yyyy-MM-dd HH:mm:ss Z")
    bad = F.lit(False)
    for i, c in enumerate(offset_time_cols):
        raw = F.trim(F.col(c))
        parsed = F.coalesce(F.try_to_timestamp(raw, fmt),
                            F.try_to_timestamp(F.concat(F.substring(raw, 1, 19), F.lit(" +0000")), fmt))
        # Flag from the original text before the column is replaced by its parsed value.
        out = (out.withColumn(f"_bad{i}", parsed.isNull() & raw.isNotNull()).withColumn(f"_raw{i}", F.col(c))
               .withColumn(c, parsed))
        bad = bad | F.col(f"_bad{i}")
    for c in required:
        bad = bad | F.col(c).isNull()
    flags = [f"_bad{i}" for i in range(len(offset_time_cols))]
    raws = [f"_raw{i}" for i in range(len(offset_time_cols))]
    flagged = out.withColumn("_bad", bad).drop(*flags)
    good = flagged.filter(~F.col("_bad")).drop("_bad", *raws)
    # Rejected rows keep their original time text.
    rejected = flagged.filter(F.col("_bad")).select(
        *[F.col(f"_raw{offset_time_cols.index(c)}").alias(c) if c in offset_time_cols else F.col(c)
          for c in df.columns])
    return {"good": good, "rejected": rejected}


def _valid_url(c: Column) -> Column:
    return F.trim(c).rlike(r"(?i)^https?://[^\s/]+/\S+")


def _valid_int(c: Column) -> Column:
    return F.trim(c).rlike(r"^\d+$") & (F.trim(c).try_cast("long") > 0)


def load_repo_lists(spark: SparkSession, path: str, kind: str = "repos") -> DataFrame:
    """Read a repository list (``repo_url, repo_group_id``) or group list
    (``repo_group_id, repo_group_name``) CSV, with or without a header.

    Without a header a column takes a role when at least 80% of the first ten
    rows validate for it; values are trimmed and rows of the wrong width
    and rows without a numeric group id are skipped. Quoted cells may hold commas.
    """
    roles = {"repos": (("repo_url", _valid_url), ("repo_group_id", _valid_int)),
             "groups": (("repo_group_id", _valid_int), ("repo_group_name", lambda c: F.length(F.trim(c)) > 0))}[kind]
    row = F.from_csv("value", "_0 string, _1 string, _2 string")  # a third cell marks a row of the wrong width
    lines = spark.read.text(path).filter(F.col("value").contains(",")).select(row.alias("c")).filter(F.col("c._2").isNull())
    lines = lines.select(F.array(*[F.coalesce(f"c._{i}", F.lit("")) for i in range(len(roles))]).alias("v")).withColumn(
        "_n", F.monotonically_increasing_id())
    width = len(roles)
    cells = [F.trim(F.col("v")[i]) for i in range(width)]
    first = lines.orderBy("_n").limit(1).collect()
    header = bool(first) and [x.strip().lower() for x in first[0]["v"]] in (
        [r[0] for r in roles], [r[0] for r in reversed(roles)])
    mapping = {}
    if header:
        names = [x.strip().lower() for x in first[0]["v"]]
        mapping = {role: names.index(role) for role, _ in roles}
        data = lines.filter(F.col("_n") != first[0]["_n"])
    else:
        data = lines
        sample = data.orderBy("_n").limit(10)
        used = set()
        for role, valid in roles:
            shares = sample.agg(*[F.avg(valid(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cells)]).first()
            pick = next((i for i in range(width) if i not in used and (shares[f"c{i}"] or 0) >= 0.8), None)
            if pick is None:
                raise ValueError(f"no column of {path} validates as {role}")
            mapping[role] = pick
            used.add(pick)
    out = data.select(*[cells[mapping[role]].alias(role) for role, _ in roles])
    if "repo_group_id" in mapping:
        out = out.withColumn("repo_group_id", F.col("repo_group_id").try_cast("long")).filter("repo_group_id is not null")
    return out
