"""Properties: group rollups equal sums of repo rollups, and results ignore partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from forgewatch.operators.activity import contributor_actions, repo_monthly_health
from forgewatch.operators.issues import issue_period_counts
from forgewatch.plans.marts import commit_rollups
from forgewatch.sources.schemas import TABLE_NAMES
from forgewatch.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_group_rollups_equal_sums_of_repo_rollups(spark, sf_small):
    r = commit_rollups(Tables(spark, sf_small)).cache()
    dims = ["grain", "repo_group_id", "email", "affiliation", "period_start"]
    sums = [F.sum(c).cast("long").alias(c) for c in ("added", "removed", "whitespace")]
    from_repos = r.filter(F.col("level") == "repo").groupBy(*dims).agg(*sums)
    groups = r.filter(F.col("level") == "group").select(*dims, "added", "removed", "whitespace")
    assert _rows(from_repos) == _rows(groups)


def test_results_ignore_partitioning(spark, sf_small):
    t = Tables(spark, sf_small)
    shuffled = Tables.of(spark, **{n: t.read(n).repartition(13, F.rand(7)) for n in TABLE_NAMES})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        want_counts, want_actions = _rows(issue_period_counts(t)), _rows(contributor_actions(t))
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(issue_period_counts(shuffled)) == want_counts
        assert _rows(contributor_actions(shuffled)) == want_actions
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_months_asked_for_alone_equal_those_of_the_whole_history(spark, sf_small):
    whole = repo_monthly_health(spark, sf_small).filter("month_start between '2024-03-01' and '2024-05-01'")
    some = repo_monthly_health(spark, sf_small, begin_date="2024-03-15", end_date="2024-05-02")
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, whole.collect()))
    assert some.filter("commits > 0 and messages > 0").count() > 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(cmt_committer_date,2024-03-01)" in plan
