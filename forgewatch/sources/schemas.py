"""Declared schemas of the landed tables.

Tables are always read with these schemas so that a file whose columns or
types drift fails loudly instead of being silently inferred. Times are UTC
timestamps; contributor ids are lower-case UUID strings.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "repos": """
        repo_id BIGINT, repo_group_id BIGINT, rg_name STRING, repo_git STRING,
        repo_name STRING, repo_src_id BIGINT, description STRING,
        primary_language STRING, forked_from STRING, repo_archived INT,
        repo_added TIMESTAMP, data_collection_date TIMESTAMP""",
    "contributors": """
        cntrb_id STRING, gh_user_id BIGINT, gl_id BIGINT, cntrb_login STRING,
        cntrb_email STRING, cntrb_canonical STRING, cntrb_full_name STRING,
        cntrb_company STRING, cntrb_type STRING, cntrb_created_at TIMESTAMP,
        data_collection_date TIMESTAMP""",
    "contributor_aliases": """
        alias_email STRING, cntrb_id STRING, canonical_email STRING,
        cntrb_active INT, data_collection_date TIMESTAMP""",
    "affiliations": """
        ca_id BIGINT, ca_domain STRING, ca_affiliation STRING, ca_start_date DATE,
        ca_active INT, data_collection_date TIMESTAMP""",
    "commits": """
        cmt_id BIGINT, repo_id BIGINT, cmt_commit_hash STRING, cmt_filename STRING,
        cmt_added INT, cmt_removed INT, cmt_whitespace INT,
        cmt_author_name STRING, cmt_author_raw_email STRING, cmt_author_email STRING,
        cmt_author_date DATE, cmt_author_timestamp TIMESTAMP,
        cmt_author_affiliation STRING,
        cmt_committer_name STRING, cmt_committer_raw_email STRING,
        cmt_committer_email STRING, cmt_committer_date DATE,
        cmt_committer_timestamp TIMESTAMP, cmt_committer_affiliation STRING,
        cmt_ght_author_id STRING, data_collection_date TIMESTAMP""",
    "issues": """
        issue_id BIGINT, repo_id BIGINT, gh_issue_id BIGINT, gh_issue_number BIGINT,
        gh_user_id BIGINT, pull_request BIGINT, reporter_id STRING, cntrb_id STRING,
        issue_title STRING, issue_body STRING, issue_state STRING, issue_url STRING,
        labels ARRAY<STRING>, assignees ARRAY<STRING>, created_at TIMESTAMP,
        updated_at TIMESTAMP, closed_at TIMESTAMP, data_collection_date TIMESTAMP""",
    "pull_requests": """
        pull_request_id BIGINT, repo_id BIGINT, pr_src_id BIGINT, pr_src_number BIGINT,
        pr_contributor_id STRING, pr_src_state STRING, pr_src_author_association STRING,
        pr_src_title STRING, pr_merge_commit_sha STRING, pr_created_at TIMESTAMP,
        pr_updated_at TIMESTAMP, pr_closed_at TIMESTAMP, pr_merged_at TIMESTAMP,
        head STRUCT<label: STRING, ref: STRING, sha: STRING>,
        base STRUCT<label: STRING, ref: STRING, sha: STRING>,
        labels ARRAY<STRING>, assignees ARRAY<STRING>,
        requested_reviewers ARRAY<STRING>, commit_shas ARRAY<STRING>,
        files ARRAY<STRUCT<path: STRING, additions: BIGINT, deletions: BIGINT>>,
        reviews ARRAY<STRUCT<pr_review_id: BIGINT, cntrb_id: STRING, state: STRING,
                             submitted_at: TIMESTAMP>>,
        data_collection_date TIMESTAMP""",
    "issue_events": """
        event_id BIGINT, issue_id BIGINT, pull_request_id BIGINT, repo_id BIGINT,
        issue_event_src_id BIGINT, cntrb_id STRING, action STRING, node_id STRING,
        created_at TIMESTAMP, data_collection_date TIMESTAMP""",
    "messages": """
        msg_id BIGINT, repo_id BIGINT, platform_msg_id BIGINT, pltfrm_id BIGINT,
        cntrb_id STRING, msg_text STRING, msg_timestamp TIMESTAMP, issue_id BIGINT,
        pull_request_id BIGINT, pr_review_id BIGINT, sentiment_label INT,
        discourse_act STRING, data_collection_date TIMESTAMP""",
    "repo_info": """
        repo_info_id BIGINT, repo_id BIGINT, last_updated TIMESTAMP,
        issues_count BIGINT, pull_request_count BIGINT, pull_requests_merged BIGINT,
        fork_count INT, stars_count INT, watchers_count INT, license STRING,
        default_branch STRING, issues_enabled STRING, code_of_conduct_file STRING,
        license_file STRING, count_clones BIGINT, unique_clones BIGINT,
        badge_json STRING, data_collection_date TIMESTAMP""",
    "repo_files": """
        repo_id BIGINT, file_path STRING, programming_language STRING,
        total_lines INT, code_lines INT, comment_lines INT, blank_lines INT,
        code_complexity INT, licenses ARRAY<STRING>, content STRING,
        data_collection_date TIMESTAMP""",
    "releases": """
        release_id STRING, repo_id BIGINT, release_name STRING,
        release_description STRING, release_author_login STRING,
        release_author_name STRING, release_author_email STRING,
        release_author_company STRING, release_tag_name STRING, release_url STRING,
        release_created_at TIMESTAMP, release_published_at TIMESTAMP,
        release_updated_at TIMESTAMP, release_is_draft BOOLEAN,
        release_is_prerelease BOOLEAN, tag_only BOOLEAN,
        data_collection_date TIMESTAMP""",
}

TABLE_NAMES = tuple(_DDL)

# What is looked up elsewhere, or waits for analysis, beside the landed activity.
_DDL |= {
    "patches": """
        cmt_commit_hash STRING, repo_id BIGINT, parents ARRAY<STRING>,
        author_name STRING, author_email STRING, author_date STRING,
        committer_name STRING, committer_email STRING, committer_date STRING,
        commit_message STRING, patch STRING, data_collection_date TIMESTAMP""",
    "package_releases": """
        ecosystem STRING, name STRING, version STRING, released_at TIMESTAMP,
        is_latest BOOLEAN""",
    "profile_lookups": """
        email STRING, commit_name STRING, gh_user_id BIGINT, login STRING,
        profile_email STRING, profile_name STRING, company STRING,
        account_created_at TIMESTAMP, data_collection_date TIMESTAMP""",
}

# DDL strings are accepted by DataFrameReader.schema directly.
SCHEMAS: dict[str, str] = {name: " ".join(ddl.split()) for name, ddl in _DDL.items()}


def schema_of(name: str) -> StructType:
    """The StructType of a landed table (needs an active session to parse)."""
    return StructType.fromDDL(SCHEMAS[name])
