"""Shared helpers: elapsed times, buckets, ranges, current rows and skew-safe ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from forgewatch.functions.current import latest_per_key
from forgewatch.functions.ranking import number_within
from forgewatch.functions.time import bucket, in_range, monday, whole_days, whole_seconds


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_whole_days_truncate_toward_zero(spark):
    rows = [(ts("2024-01-01 23:00:00"), ts("2024-01-02 01:00:00")),   # 2 hours across midnight
            (ts("2024-01-02 01:00:00"), ts("2024-01-01 00:30:00")),   # negative, just over a day
            (ts("2024-01-01 00:00:00"), ts("2024-01-03 23:59:59")),
            (ts("2024-01-05 00:00:00"), ts("2024-01-01 00:00:01"))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [tuple(r) for r in df.select(whole_days("a", "b"), whole_seconds("a", "b")).collect()]
    assert got == [(0, 7200), (-1, -88200), (2, 259199), (-3, -345599)]


def test_week_bucket_is_monday_and_iso_week_53(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),)], "d date")
    got = [r[0] for r in df.select(monday("d")).collect()]
    assert got == [dt.date(2020, 12, 28), dt.date(2021, 1, 4)]
    m = df.select(bucket("d", "month")).collect()[0][0]
    assert m == dt.datetime(2021, 1, 1)


def test_range_is_inclusive_at_both_ends(spark):
    df = spark.createDataFrame([(ts("2020-01-01 00:00:00"),), (ts("2020-01-31 23:59:59"),),
                                (ts("2020-02-01 00:00:00"),), (None,)], "t timestamp")
    assert df.filter(in_range("t", "2020-01-01", "2020-01-31")).count() == 2


def test_latest_per_key_keeps_newest(spark):
    df = spark.createDataFrame([(1, "old", ts("2020-01-01 00:00:00")), (1, "new", ts("2020-01-02 00:00:00")),
                                (2, "only", ts("2020-01-01 00:00:00")), (2, "only", ts("2020-01-01 00:00:00"))],
                               "k long, v string, data_collection_date timestamp")
    got = sorted((r.k, r.v) for r in latest_per_key(df, ["k"]).collect())
    assert got == [(1, "new"), (2, "only")]


def _rows(df):
    """Collected rows in a stable order that tolerates nulls."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _hot_key_rows(spark):
    # One key with most rows over many days, ties in time, plus small keys.
    rows = []
    for i in range(600):
        rows.append(("hot", ts("2020-01-01 00:00:00") + dt.timedelta(hours=i % 97), f"a{i % 3}", f"r{i:04d}"))
    for i in range(20):
        rows.append((f"k{i % 4}", ts("2020-03-01 00:00:00") + dt.timedelta(days=i % 5), "a0", f"r{i:04d}"))
    rows.append(("solo", ts("2020-05-05 05:05:05"), "a1", "r9999"))
    rows.append((None, ts("2020-05-05 05:05:05"), "a1", "r9998"))   # a null key is a group of its own
    return spark.createDataFrame(rows, "k string, t timestamp, a string, r string")


def test_number_within_matches_row_number(spark):
    df = _hot_key_rows(spark)
    order = [("t", False), ("a", True), ("r", True)]
    got = number_within(df, ["k"], order, name="n")
    w = Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("a"), F.col("r"))
    want = df.withColumn("n", F.row_number().over(w).cast("long"))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_number_within_matches_rank_with_ties(spark):
    df = _hot_key_rows(spark)
    got = number_within(df, ["k"], [("t", True)], name="n", method="rank")
    want = df.withColumn("n", F.rank().over(Window.partitionBy("k").orderBy("t")).cast("long"))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_scoped_tables_match_filtered_results(spark, sf_small):
    from forgewatch.operators.issues import issue_duration
    from forgewatch.sources.tables import Tables
    t = Tables(spark, sf_small)
    repo = t.repos.orderBy("repo_id").first()
    whole = issue_duration(t)
    by_repo = issue_duration(t.scoped(repo_id=repo.repo_id))
    assert _rows(by_repo) == _rows(whole.filter(F.col("repo_id") == repo.repo_id))
    group_repos = t.repos.filter(F.col("repo_group_id") == repo.repo_group_id).select("repo_id")
    by_group = issue_duration(t.scoped(repo_group_id=repo.repo_group_id))
    assert _rows(by_group) == _rows(whole.join(group_repos, "repo_id", "left_semi").select(*whole.columns))
    plan = by_repo._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(repo_id), EqualTo(repo_id" in plan
