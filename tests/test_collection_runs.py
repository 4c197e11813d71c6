"""Runs over batches end in the same tables as one run over everything, and repeated runs add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from forgewatch.operators.releases import release_changes
from forgewatch.plans.collection import CHILDREN, collect_repo_activity, set_aside
from forgewatch.plans.versioned import read_current
from forgewatch.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_set_aside_are_taken_up_once_their_parent_lands(spark, sf_tiny, workdir):
    t = Tables(spark, sf_tiny)
    whole = collect_repo_activity(t, base=f"{workdir}/whole")

    # Every parent of the later half of the issues and pull requests lands after its events and comments.
    late = {"issues": F.col("issue_id") % 2 == 0, "pull_requests": F.col("pull_request_id") % 2 == 0}
    first = t.with_frames(**{name: t.read(name).filter(~rule) for name, rule in late.items()})
    second = t.with_frames(**{name: t.read(name).filter(late.get(name, F.lit(False))) for name in (*late, *CHILDREN)})
    waiting = collect_repo_activity(first, base=f"{workdir}/parts", batch_id="1").agg(F.sum("set_aside")).first()[0]
    parts = collect_repo_activity(second, base=f"{workdir}/parts", batch_id="2")
    assert waiting > whole.agg(F.sum("set_aside")).first()[0]
    assert _rows(parts) == _rows(whole)
    for name, (key, _, _) in CHILDREN.items():
        one, other = (read_current(spark, f"{workdir}/{run}/{name}") for run in ("whole", "parts"))
        assert _rows(one) == _rows(other.select(*one.columns))
        assert _rows(set_aside(spark, f"{workdir}/whole", name).select(key, "reason")) == _rows(
            set_aside(spark, f"{workdir}/parts", name).select(key, "reason"))
    assert _rows(collect_repo_activity(second, base=f"{workdir}/parts", batch_id="2")) == _rows(whole)


def test_commits_up_to_the_last_release_count_in_exactly_one(spark, sf_small):
    t = Tables(spark, sf_small)
    got = {r.repo_id: r.n for r in release_changes(t).groupBy("repo_id").agg(F.sum("commits").alias("n")).collect()}
    last = t.releases.filter("NOT tag_only AND NOT release_is_draft").groupBy("repo_id").agg(
        F.max("release_published_at").alias("last")).filter("last IS NOT NULL")
    commits = t.commits.groupBy("repo_id", "cmt_commit_hash").agg(F.min("cmt_committer_timestamp").alias("made"))
    want = last.join(commits, "repo_id", "left").groupBy("repo_id").agg(F.count_if(F.col("made") <= F.col("last")).alias("n"))
    assert got == {r.repo_id: r.n for r in want.collect()}
