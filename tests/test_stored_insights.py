"""Insights outlive the run that found them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from forgewatch.operators import insights
from forgewatch.sources.tables import Tables


def test_a_run_merges_into_what_the_last_one_stored(spark, workdir, monkeypatch):
    base, found = f"{workdir}/insights", {}
    t = Tables.of(spark, repos=spark.createDataFrame([(1, 7), (2, 7)], "repo_id long, repo_group_id long"))
    monkeypatch.setattr(insights, "metric_anomalies", lambda t, path, as_of, *a, **k: spark.createDataFrame(
        found[as_of], "repo_id long, metric string, day date, value long, score double"))
    found["2026-01-10"] = [(1, "commits", date(2026, 1, 9), 50, 0.9), (1, "issues", date(2025, 12, 30), 40, 0.8)]
    found["2026-01-17"] = [(1, "commits", date(2026, 1, 9), 50, 0.7), (2, "issues", date(2026, 1, 16), 30, 0.6)]

    assert insights.stored_insights(spark, base) is None
    insights.refresh_insights(t, base=base, as_of="2026-01-10")
    for _ in range(2):  # a repeated run ends in the same insights
        second = insights.refresh_insights(t, base=base, as_of="2026-01-17")
        # The old issue peak has expired; the known commit peak keeps the score of its first run.
        assert sorted((r.repo_id, r.metric, r.score) for r in second.collect()) == [(1, "commits", 0.9), (2, "issues", 0.6)]
    assert insights.stored_insights(spark, base, before="2026-01-17").count() == 2

    found.clear()  # reading stored insights looks for no new ones
    top = insights.top_insights(t, base=base, num_repos=1)
    assert [(r.repo_group_id, r.repo_id) for r in top.collect()] == [(7, 2)]


def test_catalogue_pages_hold_the_totals_of_the_whole_listing(spark, sf_tiny):
    from forgewatch.operators.repos import repo_catalog
    t = Tables(spark, sf_tiny)
    whole = repo_catalog(t).collect()
    assert repo_catalog(t, page=1, page_size=7).collect() == whole[7:14]
    word = next(r.repo_name for r in whole if r.repo_name)[:3].upper()
    hits = [r for r in whole if word.lower() in f"{r.repo_name}\n{r.repo_git}".lower()]
    assert repo_catalog(t, search=word).collect() == hits
    assert repo_catalog(t, search=word).agg(F.sum("commits")).first()[0] == sum(r.commits for r in hits)
