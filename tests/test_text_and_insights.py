"""Text cleaning, insight retention and profile merges on hand-built rows."""

from __future__ import annotations

import datetime as dt
from forgewatch.operators.insights import retain_insights

T = dt.datetime(2024, 1, 1)


def _msg(i, text):
    return (i, 1, i, 1, "u", text, T, 9, None, None, None, None, T)


def test_retain_insights_expires_skips_known_and_keeps_two_metrics(spark):
    cols = "repo_id long, metric string, field string, day date, value double, score double"
    d = dt.date
    old = spark.createDataFrame([
        (1, "issues", "value", d(2026, 5, 1), 5.0, 0.9),      # expired (older than 14 days)
        (1, "commits", "value", d(2026, 6, 25), 7.0, 0.6),
    ], cols)
    new = spark.createDataFrame([
        (1, "commits", "value", d(2026, 6, 25), 8.0, 0.99),   # already known: skipped
        (1, "pull_requests", "value", d(2026, 6, 28), 3.0, 0.8),
        (1, "lines_added", "value", d(2026, 6, 29), 300.0, 0.7),
        (1, "issues", "value", d(2026, 6, 30), 4.0, 0.5),
    ], cols)
    got = retain_insights(old, new, "2026-07-01")
    rows = {(r.metric, r.day, r.value) for r in got.collect()}
    assert rows == {("pull_requests", d(2026, 6, 28), 3.0), ("lines_added", d(2026, 6, 29), 300.0)}
