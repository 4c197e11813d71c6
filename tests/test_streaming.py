"""Streams over landed files: restart from the checkpoint, replay, and agreement with batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forgewatch.operators.landing import merge_issues
from forgewatch.plans.versioned import read_current
from forgewatch.session import scratch_dir
from forgewatch.sources.schemas import SCHEMAS
from forgewatch.streaming.jobs import (STREAM_ISSUE_COLUMNS, refresh_activity_counts, run_activity_stream,
                                       run_issue_upsert_stream)


def _issue(issue_id, title, state, day, closed=None):
    d = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (issue_id, 10, issue_id, issue_id, 7, None, "r", None, title, "b", state, "u", [], [],
            dt.datetime(2024, 1, 1), d, closed, d)


def test_issue_stream_restarts_and_replays(spark):
    landing = scratch_dir(spark, "landing")
    target = scratch_dir(spark, "current")
    ckpt = scratch_dir(spark, "ckpt")
    batches = [[_issue(1, "a", "opened", 1), _issue(2, "b", "open", 1)],
               [_issue(1, None, "closed", 2, closed=dt.datetime(2024, 1, 3))],
               [_issue(2, "b2", "open", 3), _issue(3, "c\u0000", "open", 3)]]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, SCHEMAS["issues"]).coalesce(1).write.parquet(f"{landing}/part-{i}")
    run_issue_upsert_stream(spark, f"{landing}/*", target, ckpt, max_files_per_trigger=1)
    # Stop, land more, restart from the same checkpoint.
    spark.createDataFrame(batches[2], SCHEMAS["issues"]).coalesce(1).write.parquet(f"{landing}/part-2")
    run_issue_upsert_stream(spark, f"{landing}/*", target, ckpt, max_files_per_trigger=1)
    run_issue_upsert_stream(spark, f"{landing}/*", target, ckpt, max_files_per_trigger=1)  # nothing new
    everything = spark.createDataFrame([r for b in batches for r in b], SCHEMAS["issues"])
    want = sorted(map(tuple, merge_issues(everything).select(*STREAM_ISSUE_COLUMNS).collect()))
    got = sorted(map(tuple, read_current(spark, target).select(*STREAM_ISSUE_COLUMNS).collect()))
    assert got == want
    assert dict((r.issue_id, r.issue_state) for r in read_current(spark, target).collect())[1] == "closed"


def test_activity_stream_equals_batch_with_late_and_repeated_rows(spark):
    landing = scratch_dir(spark, "events")
    target = scratch_dir(spark, "counts")
    ckpt = scratch_dir(spark, "ckpt")

    def ev(eid, day, action="closed"):
        t = dt.datetime(2024, 3, 1) + dt.timedelta(days=day)
        return (eid, 1, None, 10, eid, "u", action, "n", t, t)
    first = [ev(1, 0), ev(2, 5), ev(3, 10, "Labeled"), ev(4, 10)]
    late = [ev(5, 1), ev(1, 0), ev(6, 10)]                 # a late row, a late repeat, an on-time row
    spark.createDataFrame(first, SCHEMAS["issue_events"]).coalesce(1).write.parquet(f"{landing}/a")
    run_activity_stream(spark, f"{landing}/*", target, ckpt)
    spark.createDataFrame(late, SCHEMAS["issue_events"]).coalesce(1).write.parquet(f"{landing}/b")
    run_activity_stream(spark, f"{landing}/*", target, ckpt)
    landed = spark.read.schema(SCHEMAS["issue_events"]).parquet(f"{landing}/*")
    got = sorted(map(tuple, refresh_activity_counts(spark, landed, target).collect()))
    want = sorted(map(tuple, landed.dropDuplicates(["event_id"]).groupBy(
        "repo_id", F.lower(F.trim("action")).alias("action"), F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("events")).collect()))
    assert got == want
    # Another late row: only its day is counted anew.
    spark.createDataFrame([ev(7, 1)], SCHEMAS["issue_events"]).coalesce(1).write.parquet(f"{landing}/c")
    run_activity_stream(spark, f"{landing}/*", target, ckpt)
    landed = spark.read.schema(SCHEMAS["issue_events"]).parquet(f"{landing}/*")
    again = {r.day.day: r.events for r in refresh_activity_counts(spark, landed, target).collect() if r.action == "closed"}
    assert again[2] == 2 and len(again) == len({r[2] for r in want})
    versions = read_current(spark, f"{target}/landed_rows").count()
    assert versions == 3  # 1, 2 and 6 March
