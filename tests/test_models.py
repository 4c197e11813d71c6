"""Models and approximations: held-out quality, error bounds and planted outliers."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from forgewatch.operators.activity import approx_monthly_active_contributors
from forgewatch.operators.insights import _forest_group, student_t_quantile
from forgewatch.operators.issues import approx_issue_resolution_quantiles
from forgewatch.operators.prmodel import fit_merge_model, merge_training_set, score_merge
from forgewatch.sources.tables import Tables



def held_out():
    """A fixed quarter of messages, chosen by hash of msg_id."""
    return F.abs(F.xxhash64("msg_id")) % 4 == 0


def test_student_t_quantiles():
    assert math.isclose(student_t_quantile(0.975, 10), 2.228139, abs_tol=1e-5)
    assert math.isclose(student_t_quantile(0.975, 999), 1.962341, abs_tol=1e-5)
    assert math.isclose(student_t_quantile(0.025, 5), -2.570582, abs_tol=1e-5)


def test_forest_flags_planted_spike_only_in_recent_days():
    days = pd.date_range("2024-01-01", periods=300).date
    values = np.zeros(300, dtype=int)
    values[::7] = 1
    values[295] = 40          # planted: >= 2 and >= 10x every other value, inside the last 14 days
    values[100] = 39          # large but outside the recent window: never reported
    pdf = pd.DataFrame({"repo_id": 1, "metric": "issues", "day": days, "value": values})
    out = _forest_group(0.1, 14, 100)(pdf)
    assert 40 in set(out["value"])
    assert set(out["day"]) <= set(days[-14:])
    assert not set(out["value"]) & {0, 1}


def _held_out(spark, folder, label):
    t = Tables(spark, folder)
    hidden = t.messages.withColumn(label, F.when(held_out(), F.lit(None)).otherwise(F.col(label)))
    truth = t.messages.filter(held_out() & F.col(label).isNotNull()).select("msg_id", label).distinct()
    return t.with_frames(messages=hidden), truth


def test_merge_model_held_out_auc(spark, sf_small):
    data = merge_training_set(Tables(spark, sf_small)).cache()
    test_rows = F.abs(F.xxhash64("pull_request_id")) % 4 == 0
    model = fit_merge_model(data.filter(~test_rows))
    scored = score_merge(model, data.filter(test_rows)).join(data.select("pull_request_id", "label"),
                                                              "pull_request_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="merge_probability").evaluate(scored)
    assert auc >= 0.65


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_contributor_sketch_error(spark, folder):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    approx = approx_monthly_active_contributors(t)
    ids = (t.commits.select("repo_id", F.col("cmt_ght_author_id").alias("id"), F.col("cmt_author_timestamp").alias("at"))
           .unionByName(t.issues.select("repo_id", F.col("reporter_id").alias("id"), F.col("created_at").alias("at")))
           .unionByName(t.issue_events.select("repo_id", F.col("cntrb_id").alias("id"), F.col("created_at").alias("at")))
           .unionByName(t.messages.select("repo_id", F.col("cntrb_id").alias("id"), F.col("msg_timestamp").alias("at")))
           .filter(F.col("id").isNotNull() & F.col("at").isNotNull()))
    exact = ids.groupBy("repo_id", F.trunc(F.to_date("at"), "month").alias("month_start")).agg(
        F.countDistinct("id").alias("n"))
    j = exact.join(approx, ["repo_id", "month_start"], "full").toPandas()
    assert j["n"].notna().all() and j["approx_contributors"].notna().all()
    small = j[j["n"] <= 100]
    assert (small["n"] == small["approx_contributors"]).all()
    rel = (j["approx_contributors"] - j["n"]).abs() / j["n"]
    assert (rel <= 0.05).mean() >= 0.95


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolution_quantiles_within_rank_error(spark, folder):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    got = approx_issue_resolution_quantiles(t).toPandas()
    iss = t.issues.toPandas().sort_values("data_collection_date").groupby("issue_id").tail(1)
    iss = iss[iss["pull_request"].isna() & iss["closed_at"].notna() & (iss["closed_at"] >= iss["created_at"])]
    iss["v"] = (iss["closed_at"] - iss["created_at"]).dt.total_seconds()
    iss["year"] = iss["closed_at"].dt.year
    for rec in got.itertuples():
        vals = np.sort(iss[(iss.repo_id == rec.repo_id) & (iss.year == rec.year)]["v"].to_numpy())
        n = len(vals)
        assert n == rec.closed_issues
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, rec.p50_seconds), (0.9, rec.p90_seconds)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - tol <= target <= hi + tol


def test_merge_probability_rises_with_author_association(spark, sf_small):
    from forgewatch.operators.prmodel import pr_merge_features, pr_merge_probability
    t = Tables(spark, sf_small)
    p = pr_merge_probability(t).join(pr_merge_features(t).select("pull_request_id", "assc_level"), "pull_request_id")
    means = {r.assc_level: r.m for r in p.groupBy("assc_level").agg(F.avg("merge_probability").alias("m")).collect()}
    assert means[3] > means[0]
    assert p.filter((F.col("merge_probability") < 0) | (F.col("merge_probability") > 1)).count() == 0
