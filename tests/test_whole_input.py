"""Nothing is lost: rare licences, repeated manifest names, any script, small repositories, later batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from forgewatch.operators import insights, landing
from forgewatch.operators.repos import license_declared
from forgewatch.plans.landing_writes import land_messages_batch, upsert_pull_requests_batch
from forgewatch.plans.marts import refresh_marts
from forgewatch.plans.versioned import read_current
from forgewatch.session import scratch_dir
from forgewatch.sources.schemas import SCHEMAS
from forgewatch.sources.tables import Tables

T = datetime(2026, 1, 1)


def _rows(df):
    return sorted(map(str, df.collect()))


def _table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    names = spark.createDataFrame([], SCHEMAS[name]).columns
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def _messages(spark, texts):
    """Made-up messages: (repo_id, text) each."""
    return Tables.of(spark, messages=_table(spark, "messages", [
        {"msg_id": i, "repo_id": repo, "issue_id": i, "msg_text": body, "msg_timestamp": T, "data_collection_date": T}
        for i, (repo, body) in enumerate(texts)]))


def test_official_licences_keep_their_name(spark):
    ids = ["BSD-2-Clause-Patent", "MIT", "LicenseRef-ours"]
    files = _table(spark, "repo_files", [{"repo_id": 1, "file_path": "a", "licenses": ids, "data_collection_date": T}])
    got = {r.short_name for r in license_declared(Tables.of(spark, repo_files=files)).collect()}
    assert got == {"BSD-2-Clause-Patent", "MIT", "No Assertion"}


def test_recent_stored_insights_survive_the_next_run(spark, sf_small):
    t = Tables(spark, sf_small)
    merged = insights.insight_refresh(t, keep_metrics=len(insights.METRICS))
    stored = insights.as_insights(insights.metric_anomalies(t, None, "2026-06-24"))
    recent = stored.filter("day >= '2026-06-17'").select("repo_id", "metric", "day")
    assert 0 < recent.count() < stored.count()
    assert recent.join(merged, ["repo_id", "metric", "day"], "left_anti").isEmpty()
    assert merged.groupBy("repo_id", "metric", "field", "day").count().filter("count > 1").isEmpty()


def test_pull_request_batches_equal_one_load(spark, sf_small):
    t, base = Tables(spark, sf_small), scratch_dir(spark, "prs")
    late = F.col("data_collection_date") >= "2025-01-01"
    for rows, name in ((t.pull_requests.filter(~late), "early"), (t.pull_requests.filter(late), "late"),
                       (t.pull_requests.filter(late), "late")):
        upsert_pull_requests_batch(spark, base, rows, name)
    want = landing.upsert_pull_requests(t)
    assert _rows(read_current(spark, base).select(want.columns)) == _rows(want)


def test_message_batches_equal_one_load(spark, sf_small):
    t, parts, whole = Tables(spark, sf_small), scratch_dir(spark, "parts"), scratch_dir(spark, "whole")
    late = F.col("data_collection_date") >= "2025-01-01"
    for rows, name in ((t.messages.filter(~late), "early"), (t.messages.filter(late), "late"),
                       (t.messages.filter(late), "late")):
        count = land_messages_batch(spark, parts, name, t.with_frames(messages=rows))
    assert count == land_messages_batch(spark, whole, "all", t)
    for name in ("message", "set_aside"):
        assert _rows(read_current(spark, f"{parts}/{name}")) == _rows(read_current(spark, f"{whole}/{name}"))
    for name in ("issue_message_ref", "pull_request_message_ref", "review_message_ref"):
        assert _rows(spark.read.parquet(f"{parts}/{name}")) == _rows(spark.read.parquet(f"{whole}/{name}")) != []


def test_a_group_without_rows_leaves_no_rows_in_the_marts(spark, sf_tiny):
    t, out = Tables(spark, sf_tiny), scratch_dir(spark, "marts")
    group = t.repos.join(t.commits, "repo_id").first().repo_group_id
    repos = [r.repo_id for r in t.repos.filter(F.col("repo_group_id") == group).collect()]
    written = refresh_marts(t, None, out)
    before = [r.repo_group_id for r in spark.read.parquet(written["daily_commit_counts"]).collect()]
    assert group in before
    refresh_marts(t.with_frames(commits=t.commits.filter(~F.col("repo_id").isin(repos))), None, out, repo_ids=repos)
    after = spark.read.parquet(written["daily_commit_counts"])
    assert sorted(r.repo_group_id for r in after.collect()) == sorted(g for g in before if g != group)


def test_a_repo_that_moves_leaves_its_former_group(spark, sf_tiny):
    t, out = Tables(spark, sf_tiny), scratch_dir(spark, "marts")
    written = refresh_marts(t, None, out)
    repo = t.repos.filter("repo_group_id is not null").orderBy("repo_id").first()
    group = F.when(F.col("repo_id") == repo.repo_id, repo.repo_group_id + 1000).otherwise(F.col("repo_group_id"))
    refresh_marts(t.with_frames(repos=t.repos.withColumn("repo_group_id", group)), None, out, repo_ids=[repo.repo_id])
    totals = spark.read.parquet(written["repo_totals"])
    assert [r.repo_group_id for r in totals.filter(F.col("repo_id") == repo.repo_id).collect()] == [repo.repo_group_id + 1000]
    assert totals.count() == t.repos.count()
