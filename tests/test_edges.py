"""Edge cases of scans, badges and top committers on hand-built rows."""

from __future__ import annotations

import datetime as dt

from forgewatch.operators.commits import top_committers
from forgewatch.operators.repos import project_files, project_labeling_badge
from forgewatch.sources.schemas import SCHEMAS
from forgewatch.sources.tables import Tables

T = dt.datetime(2025, 3, 1, 12, 0, 0)


def _file(path, seconds_before):
    return (1, path, "Python", 10, 8, 1, 1, 1, [], None, T - dt.timedelta(seconds=seconds_before))


def test_latest_scan_window_boundary(spark):
    rf = spark.createDataFrame([_file("a", 0), _file("b", 299), _file("c", 300), _file("d", 900)],
                               SCHEMAS["repo_files"])
    assert project_files(Tables.of(spark, repo_files=rf)).first().files == 2


def _commit(cmt_id, repo_id, email, commit_hash, day=dt.date(2025, 5, 1)):
    ts = dt.datetime.combine(day, dt.time(12))
    return (cmt_id, repo_id, commit_hash, "f.py", 1, 0, 0, "N", email, email, day, ts, None, "N", email, email, day,
            ts, None, None, ts)


def test_project_labels_at_thresholds(spark):
    # Made-up repositories with chosen contributor and star counts.
    plan = {1: (5, 101), 2: (6, 500), 3: (75, 10), 4: (76, 100), 5: (76, 200), 6: (5, 100), 7: (0, 5)}
    commits, cid = [], 0
    for repo, (authors, _) in plan.items():
        for a in range(authors):
            cid += 1
            commits.append(_commit(cid, repo, f"a{a}@x.io", f"{cid:040d}"))
    repos = spark.createDataFrame([(r, 1, "g", f"https://github.com/o/r{r}", f"r{r}", None, None, None, None, 0, T, T)
                                   for r in plan], SCHEMAS["repos"])
    info = spark.createDataFrame([(r * 10, r, T, 0, 0, 0, 0, stars, 0, None, "main", "true", None, None, None, None,
                                   None, T) for r, (_, stars) in plan.items() if r != 7], SCHEMAS["repo_info"])
    t = Tables.of(spark, repos=repos, repo_info=info, commits=spark.createDataFrame(commits, SCHEMAS["commits"]))
    got = {r.repo_id: r.badge for r in project_labeling_badge(t).collect()}
    assert got == {1: "stadium", 2: "contribMid", 3: "contribMid", 4: "club", 5: "contribMid", 6: "contribMid",
                   7: "unknown"}


def test_top_committer_thresholds_zero_and_one(spark):
    rows = [_commit(i, 1, e, h) for i, (e, h) in enumerate(
        [("a@x.io", "h1"), ("a@x.io", "h2"), ("a@x.io", "h3"), ("b@x.io", "h4"), ("b@x.io", "h5"), ("c@x.io", "h6")])]
    t = Tables.of(spark, commits=spark.createDataFrame(rows, SCHEMAS["commits"]))
    zero = {(r.rank, r.email): r.commits for r in top_committers(t, year=2025, threshold=0).collect()}
    assert zero == {(1, "a@x.io"): 3, (None, "other_contributors"): 3}
    one = {(r.rank, r.email): r.commits for r in top_committers(t, year=2025, threshold=1).collect()}
    assert one == {(1, "a@x.io"): 3, (2, "b@x.io"): 2, (3, "c@x.io"): 1, (None, "other_contributors"): 0}


def test_unparseable_offset_falls_back_to_utc(spark):
    from forgewatch.sources.payloads import sanitize_records
    df = spark.createDataFrame([(1, 1, "2024-01-02 03:04:05 +1900"), (2, None, "2024-01-02 03:04:05 -0500"),
                                (3, 1, "not a time")], "id long, repo_id long, t string")
    out = sanitize_records(df, offset_time_cols=["t"])
    good = {r.id: r.t for r in out["good"].collect()}
    assert good == {1: dt.datetime(2024, 1, 2, 3, 4, 5)}
    assert sorted((r.id, r.t) for r in out["rejected"].collect()) == [(2, "2024-01-02 03:04:05 -0500"),
                                                                      (3, "not a time")]


def _issue(issue_id, repo_id, state, closed=None, pr=None):
    return (issue_id, repo_id, issue_id, issue_id, 7, pr, "r", None, "t", "b", state, "u", [], [], T, T, closed, T)


def _event(event_id, issue_id, pr_id, action, when, actor="u1"):
    return (event_id, issue_id, pr_id, 1, event_id, actor, action, "n", when, when)


def test_closed_twice_and_repo_with_none_closed(spark):
    from forgewatch.operators.issues import issue_backlog_throughput, issue_closers
    issues = spark.createDataFrame([_issue(1, 1, "closed", T), _issue(2, 2, "open"), _issue(3, 1, "open", pr=9)],
                                   SCHEMAS["issues"])
    events = spark.createDataFrame([_event(1, 1, None, "closed", T, "u1"),
                                    _event(2, 1, None, "Closed", T + dt.timedelta(hours=1), "u2"),
                                    _event(2, 1, None, "Closed", T + dt.timedelta(hours=1), "u2")],
                                   SCHEMAS["issue_events"])
    t = Tables.of(spark, issues=issues, issue_events=events)
    c = issue_closers(t).first()
    assert (c.closer, c.closed_events) == ("u2", 2)
    got = {r.repo_id: (r.open_issues, r.closed_issues, r.throughput) for r in issue_backlog_throughput(t).collect()}
    assert got == {1: (0, 1, 1.0), 2: (1, 0, None)}


def _pr(pr_id, merge_sha, merged=True):
    closed = T + dt.timedelta(days=2)
    return (pr_id, 1, pr_id, pr_id, "c", "closed", "MEMBER", "t", merge_sha, T, closed, closed,
            closed if merged else None, ("l", "h", "hs"), ("l", "main", "bs"), [], [], [], ["s1", "s2", merge_sha],
            [], [], closed)


def test_pull_request_counts_are_not_multiplied(spark):
    from forgewatch.operators.pulls import pr_average_commit_counts, pr_average_event_counts
    prs = spark.createDataFrame([_pr(1, "m1"), _pr(2, None)], SCHEMAS["pull_requests"])
    events = spark.createDataFrame([_event(10, None, 1, "labeled", T), _event(11, None, 1, "merged", T)],
                                   SCHEMAS["issue_events"])
    msgs = spark.createDataFrame([(20 + i, 1, 20 + i, 1, "u", "c", T + dt.timedelta(hours=i), None, 1, None, None,
                                   None, T) for i in range(3)], SCHEMAS["messages"])
    t = Tables.of(spark, pull_requests=prs, issue_events=events, messages=msgs)
    r = pr_average_event_counts(t).first()
    assert (r.pull_requests, r.average_labeled_count, r.average_merged_count, r.average_comments_count) == (1, 1, 1, 3)
    c = pr_average_commit_counts(t).collect()
    assert [(x.pull_requests, x.average_commits_per_pull_request) for x in c] == [(1, 2.0)]
