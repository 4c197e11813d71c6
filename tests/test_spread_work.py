"""Slow work on few bytes runs in many tasks, steps are computed once, and only what is needed is shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from forgewatch.operators import activity, insights


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_anomalies_are_computed_once_per_run(spark, sf_tiny, monkeypatch):
    plans, retain = [], insights.retain_insights
    monkeypatch.setattr(insights, "retain_insights", lambda old, new, *a: plans.append(_plan(new)) or retain(old, new, *a))
    insights.refresh_insights(spark, sf_tiny, training_days=60)
    assert len(plans) == 1 and "InPandas" not in plans[0]


def test_forests_of_a_repository_equal_those_of_its_series():
    days = pd.date_range("2024-01-01", periods=300).date
    random = np.random.default_rng(3)
    matrix = pd.DataFrame({"repo_id": 7, "day": days} | {m: random.poisson(k, 300) for k, m in enumerate(insights.METRICS)})
    fit = insights._forest_group(0.1, 14, 20)
    single = pd.concat([fit(matrix[["repo_id", "day", m]].rename(columns={m: "value"}).assign(metric=m)) for m in insights.METRICS])
    assert len(single) and fit(matrix).equals(single)


def test_a_tree_draws_its_numbers_at_once():
    class Generator:
        calls = 0

        def __init__(self):
            self.bit_generator = np.random.PCG64(5)
            self.numbers = np.random.Generator(self.bit_generator)

        def random(self, size):
            self.calls += 1
            return self.numbers.random(size)

    rng, single = Generator(), np.random.default_rng(5)
    splits, leaves = insights._grow(np.arange(256.0), 8, rng)
    assert rng.calls == 2 and len(leaves) == len(splits) + 1 > 50 and splits == sorted(splits)
    assert single.uniform(0, 255) in splits
    single.random(len(splits) - 1)
    assert rng.numbers.random() == single.random()


def test_pairs_of_repositories_are_not_shuffled_one_by_one(spark, sf_tiny):
    plan = _plan(activity.shared_contributors(spark, sf_tiny))
    assert "hashpartitioning(_one" in plan and "hashpartitioning(repo_id#" not in plan.split("explode")[0].split("_two")[-1]
