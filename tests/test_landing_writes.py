"""Landing writes: replayed batches change nothing, child tables and set-aside rows are written."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from forgewatch.plans.landing_writes import (land_events_batch, land_messages_batch, upsert_issues_batch,
                                             upsert_pull_requests_batch)
from forgewatch.plans.versioned import read_current
from forgewatch.session import scratch_dir
from forgewatch.sources.tables import Tables


def test_issue_batches_replay_and_order(spark, sf_small):
    t = Tables(spark, sf_small)
    issues = t.issues
    cut = "2024-01-01"
    base = scratch_dir(spark, "issues")
    upsert_issues_batch(spark, base, issues.filter(F.col("data_collection_date") < cut), "early")
    upsert_issues_batch(spark, base, issues.filter(F.col("data_collection_date") >= cut), "late")
    upsert_issues_batch(spark, base, issues.filter(F.col("data_collection_date") >= cut), "late")  # replay
    from forgewatch.operators.landing import upsert_issues
    want = sorted(map(str, upsert_issues(t).collect()))
    got = sorted(map(str, read_current(spark, base).select(*upsert_issues(t).columns).collect()))
    assert got == want


def test_pull_request_children_and_event_and_message_landing(spark, sf_small):
    t = Tables(spark, sf_small)
    base = scratch_dir(spark, "prs")
    kids = scratch_dir(spark, "pr-children")
    current = upsert_pull_requests_batch(spark, base, t.pull_requests, "all", children_dir=kids)
    assert current.select("pull_request_id").distinct().count() == current.count()
    for name in ("meta", "commits", "files", "reviews", "labels", "assignees_reviewers"):
        assert os.path.isdir(f"{kids}/{name}".removeprefix("file:"))
    late, parts, whole = F.col("created_at") >= "2020-01-01", scratch_dir(spark, "events"), scratch_dir(spark, "events")
    for name, rows in (("early", ~late), ("late", late), ("late", late)):
        ev = land_events_batch(spark, parts, name, t.with_frames(issue_events=t.issue_events.filter(rows)))
    assert ev == land_events_batch(spark, whole, "all", t) and ev["orphan_count"] > 0
    for name in ("issue_events", "pull_request_events"):
        ids = [sorted(r.event_id for r in read_current(spark, f"{base}/{name}").collect()) for base in (parts, whole)]
        assert ids[0] == ids[1] != []
    msg_base = scratch_dir(spark, "messages")
    first = land_messages_batch(spark, msg_base, "b1", t)
    again = land_messages_batch(spark, msg_base, "b1", t)
    assert first == again
    assert read_current(spark, f"{msg_base}/message").select("platform_msg_id", "pltfrm_id").distinct().count() == \
        read_current(spark, f"{msg_base}/message").count()


def test_quality_report_quarantines_orphans(spark, sf_small):
    from forgewatch.operators.landing import landing_quality_report
    q = scratch_dir(spark, "quarantine")
    report = {r.table_name: r for r in landing_quality_report(Tables(spark, sf_small), quarantine_dir=q).collect()}
    assert spark.read.parquet(f"{q}/issue_events").count() == report["issue_events"].orphan_rows
    assert spark.read.parquet(f"{q}/messages").count() == report["messages"].orphan_rows


def test_incremental_runs_advance_marks_and_match_full_merge(spark, sf_small):
    from forgewatch.operators.landing import upsert_issues
    from forgewatch.plans.landing_writes import run_incremental_issues
    t = Tables(spark, sf_small)
    target, marks = scratch_dir(spark, "inc-issues"), scratch_dir(spark, "inc-marks")
    for i, run_at in enumerate(["2020-01-01", "2024-01-01", "2027-01-01"]):
        landed = t.issues.filter(F.col("data_collection_date") < F.lit(run_at).cast("timestamp"))
        run_incremental_issues(spark, landed, target, marks, f"r{i}", run_at, overlap_days=100000)
    want = sorted(map(str, upsert_issues(t).collect()))
    got = sorted(map(str, read_current(spark, target).select(*upsert_issues(t).columns).collect()))
    assert got == want
    assert read_current(spark, marks).count() == t.issues.select("repo_id").distinct().count()


def test_registered_repos_and_affiliation_writes(spark, sf_small):
    from forgewatch.plans.landing_writes import write_commit_affiliations, write_registered_repos
    t = Tables(spark, sf_small)
    out = write_registered_repos(t, None, scratch_dir(spark, "reg"))
    n_ok = spark.read.parquet(out["repos"]).count()
    n_bad = spark.read.parquet(out["quarantine"]).count()
    assert n_ok + n_bad == t.repos.count() and n_bad >= 1
    c = spark.read.parquet(write_commit_affiliations(t, None, scratch_dir(spark, "aff")))
    assert c.count() == t.commits.count() and c.filter(F.col("cmt_author_affiliation").isNull()).count() == 0
