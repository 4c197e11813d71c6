"""Marts refresh: six rollup tables, and an incremental refresh that replaces only changed groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from forgewatch.plans.marts import refresh_marts
from forgewatch.session import scratch_dir
from forgewatch.sources.tables import Tables


def _rows(spark, path):
    df = spark.read.parquet(path)
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_incremental_refresh_replaces_only_changed_groups(spark, sf_small):
    t = Tables(spark, sf_small)
    out = scratch_dir(spark, "marts")
    written = refresh_marts(t, None, out)
    assert {n for n in written if n.startswith("commit_rollups/")} == {
        f"commit_rollups/{lv}_{g}" for lv in ("repo", "group") for g in ("week", "month", "year")}
    repos = t.repos.select("repo_id", "repo_group_id").orderBy("repo_id").collect()
    changed_repo, changed_group = repos[0]["repo_id"], repos[0]["repo_group_id"]
    other = next(r["repo_group_id"] for r in repos if r["repo_group_id"] != changed_group)
    daily = written["daily_commit_counts"]
    before_other = [r for r in _rows(spark, daily) if r[-1] == other]
    # New landing: the changed repo lost half its commit rows (e.g. after a force push).
    commits = t.commits.filter((F.col("repo_id") != changed_repo) | (F.col("cmt_id") % 2 == 0))
    refresh_marts(t.with_frames(commits=commits), None, out, repo_ids=[changed_repo])
    after = spark.read.parquet(daily)
    assert [r for r in _rows(spark, daily) if r[-1] == other] == before_other
    fresh = (commits.filter(F.col("repo_id") == changed_repo).dropDuplicates(["cmt_id"]).count())
    got = after.filter(F.col("repo_id") == changed_repo).agg(F.sum("commit_rows")).first()[0]
    assert got == fresh


def test_metrics_on_materialized_current_tables_match(spark, sf_small):
    from forgewatch.operators import activity, issues, pulls
    from forgewatch.plans.current import materialize_current
    t = Tables(spark, sf_small)
    cur = materialize_current(t, None, scratch_dir(spark, "current"))
    for fn in (issues.issue_period_counts, pulls.pr_response_times, activity.contributor_actions,
               issues.issue_participants):
        assert _sorted(fn(cur)) == _sorted(fn(t))
    plan = issues.issue_duration(cur)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
