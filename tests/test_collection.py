"""Collection-side jobs on hand-built rows: reconciliation, moves, breadth, scorecards, line counts, lists."""

from __future__ import annotations

import datetime as dt
import json

from forgewatch.operators.collection import (AGGREGATE_CHECK, contributor_breadth, contributor_repo_counts,
                                             flatten_code_counts, flatten_scorecards, reconcile_commits)
from forgewatch.session import scratch_dir
from forgewatch.sources.payloads import load_repo_lists

T = dt.datetime(2024, 1, 1)


def test_reconcile_commits(spark):
    commits = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "repo_id long, cmt_commit_hash string")
    reachable = spark.createDataFrame([(1, "a"), (1, "d"), (2, "c")], "repo_id long, hash string")
    messages = spark.createDataFrame([(1, "a"), (2, "c")], "repo_id long, hash string")
    got = {(r.repo_id, r.hash, r.status) for r in reconcile_commits(commits, reachable, messages).collect()}
    assert got == {(1, "d", "to_load"), (1, "b", "unreachable"), (1, "b", "missing_message")}


def test_contributor_breadth_and_counts(spark):
    events = spark.createDataFrame([
        ("u1", 1, "https://github.com/a/x", "push", T),
        ("u1", 2, "https://github.com/b/y", "issue", T + dt.timedelta(days=2)),
        ("u1", 3, None, "push", T + dt.timedelta(days=3)),                      # no repository URL
        ("u2", 4, "https://github.com/a/x", "push", T),
        ("u2", 4, "https://github.com/a/x", "push", T)], "cntrb_id string, event_id long, repo_git string, "
                                                         "event_type string, created_at timestamp")
    stored = spark.createDataFrame([("u1", "https://github.com/a/x", "push", 1, T)],
                                   "cntrb_id string, repo_git string, cntrb_category string, event_id long, "
                                   "created_at timestamp")
    fresh = contributor_breadth(events, stored)
    assert sorted(r.event_id for r in fresh.collect()) == [2, 4]
    counts = [(r.repo_git, r.events, r.contributors) for r in contributor_repo_counts(stored.unionByName(fresh)).collect()]
    assert counts == [("https://github.com/a/x", 2, 2), ("https://github.com/b/y", 1, 1)]


def test_scorecards_and_code_counts(spark):
    card = {"date": "2024-01-01", "repo": {"name": "x"}, "score": 6.5,
            "checks": [{"name": "Maintained", "score": 10, "reason": "ok"}, {"name": "SAST", "score": 0, "reason": "no"}]}
    sc = spark.createDataFrame([(1, json.dumps(card), T), (2, "{broken", T)],
                               "repo_id long, body string, data_collection_date timestamp")
    got = {(r.repo_id, r.check_name): r.score for r in flatten_scorecards(sc).collect()}
    assert got == {(1, "Maintained"): 10.0, (1, "SAST"): 0.0, (1, AGGREGATE_CHECK): 6.5}
    body = [{"Name": "Python", "Files": [{"Location": "a.py", "Lines": 10, "Code": 7, "Comment": 2, "Blank": 1,
                                          "Complexity": 3}]}]
    cc = spark.createDataFrame([(1, json.dumps(body), T)], "repo_id long, body string, data_collection_date timestamp")
    r = flatten_code_counts(cc).first()
    assert (r.file_path, r.programming_language, r.total_lines, r.code_lines, r.code_complexity) == (
        "a.py", "Python", 10, 7, 3)


def test_group_list_with_header(spark):
    folder = scratch_dir(spark, "groups")
    lines = ["repo_group_id,repo_group_name", " 10 , Infra ", "20,Web", "30,too,wide"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    got = sorted(tuple(r) for r in load_repo_lists(spark, folder, kind="groups").collect())
    assert got == [(10, "Infra"), (20, "Web")]
