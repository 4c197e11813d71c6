"""JSON export: gap-filled resample (sum by default), regroup and ISO times."""

from __future__ import annotations

import datetime as dt
import json

from forgewatch.plans.export import export_metric_json, regroup, resample, to_json_records


def test_resample_fills_gaps_and_sums(spark):
    rows = [(1, "a", dt.datetime(2024, 1, 3), 2), (1, "a", dt.datetime(2024, 1, 20), 3),
            (1, "a", dt.datetime(2024, 3, 5), 4), (2, "a", dt.datetime(2024, 2, 1), 1)]
    df = spark.createDataFrame(rows, "repo_id long, k string, t timestamp, n long")
    out = {(r.repo_id, r.t.month): r.n for r in resample(df, "t", "month", ["repo_id"], ["n"]).collect()}
    assert out == {(1, 1): 5, (1, 2): 0, (1, 3): 4, (2, 2): 1}
    assert {r.k: r.n for r in regroup(df, ["k"], ["n"]).collect()} == {"a": 10}


def test_records_are_json_with_iso_times(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 3, 4, 5, 6))], "repo_id long, t timestamp")
    rec = json.loads(to_json_records(df).first().record)
    assert rec == {"repo_id": 1, "t": "2024-01-03T04:05:06.000Z"}


def test_periods_without_rows_have_no_mean_and_any_metric_can_be_exported(spark):
    rows = [(1, dt.datetime(2024, 1, 3), 2), (1, dt.datetime(2024, 1, 4), 4), (1, dt.datetime(2024, 3, 5), 4)]
    df = spark.createDataFrame(rows, "repo_id long, t timestamp, n long")
    records = export_metric_json(spark, None, "month", lambda source, path: df, "t", ["repo_id"], ["n"], "mean")
    assert [json.loads(r.record).get("n") for r in records.collect()] == [3.0, None, 4.0]
