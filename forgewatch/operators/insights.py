"""Metric insights: daily series per repo, isolation-forest anomalies, confidence-band
breaches, and the retention of stored insights.

Every series is one repository's metric over a fixed window of ``training_days``
days, so a per-series model sees a bounded number of points however large the
repository is: the forest runs in ``applyInPandas`` over groups of exactly
``training_days`` rows. Confidence bands are plain Spark aggregates; the
Student t quantile is computed once per distinct series length on the driver
(a scalar, not data).
"""

from __future__ import annotations

import functools
import math
import zlib
from bisect import bisect_left
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgewatch.functions.current import current_issues, current_pull_requests, distinct_commits
from forgewatch.functions.joins import spread
from forgewatch.functions.time import DEFAULT_AS_OF, to_date_lit
from forgewatch.operators.activity import _first_actions
from forgewatch.session import cut_lineage, scratch_dir
from forgewatch.sources.tables import as_tables

METRICS = ("issues", "commits", "lines_added", "pull_requests", "new_contributors")


def daily_metric_matrix(source, path=None, as_of=DEFAULT_AS_OF, training_days=1000) -> DataFrame:
    """Zero-filled daily series per repo over the ``training_days`` days before ``as_of``."""
    t = as_tables(source, path)
    end = F.date_sub(to_date_lit(as_of), 1)
    start = F.date_sub(to_date_lit(as_of), int(training_days))
    in_window = F.col("day").between(start, end)
    zero = F.lit(0).cast("long")

    def part(df, **vals):
        cols = {m: zero for m in METRICS}
        cols.update(vals)
        return df.select("repo_id", "day", *[cols[m].alias(m) for m in METRICS])

    iss = (current_issues(t, ["repo_id", "created_at"]).select("repo_id", F.to_date("created_at").alias("day"))
           .filter(in_window).groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("n")))
    com = (distinct_commits(t, ["repo_id", "cmt_commit_hash", "cmt_added", "cmt_committer_date"])
           .withColumnRenamed("cmt_committer_date", "day").filter(in_window)
           .groupBy("repo_id", "day").agg(F.countDistinct("cmt_commit_hash").alias("c"),
                                          F.sum("cmt_added").cast("long").alias("l")))
    prs = (current_pull_requests(t, ["repo_id", "pr_created_at"])
           .select("repo_id", F.to_date("pr_created_at").alias("day")).filter(in_window)
           .groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("n")))
    new = (_first_actions(t).groupBy("cntrb_id", "repo_id").agg(F.min("at").alias("first"))
           .select("repo_id", F.to_date("first").alias("day")).filter(in_window)
           .groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("n")))
    values = (part(iss, issues=F.col("n")).unionByName(part(com, commits=F.col("c"), lines_added=F.col("l")))
              .unionByName(part(prs, pull_requests=F.col("n"))).unionByName(part(new, new_contributors=F.col("n")))
              .groupBy("repo_id", "day").agg(*[F.sum(m).cast("long").alias(m) for m in METRICS]))
    spine = t.repos.select("repo_id", F.explode(F.sequence(start, end)).alias("day"))
    return spine.join(values, ["repo_id", "day"], "left").select(
        "repo_id", "day", *[F.coalesce(F.col(m), zero).alias(m) for m in METRICS])


DAILY_METRIC_MATRIX_SQL = """
WITH iss AS (SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY data_collection_date DESC) = 1),
i AS (SELECT * FROM iss WHERE pull_request IS NULL),
c AS (SELECT DISTINCT ON (cmt_id) * FROM commits),
pr AS (SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY data_collection_date DESC) = 1),
fa AS (SELECT x, repo_id, min(ts) AS first FROM (
         SELECT reporter_id AS x, repo_id, created_at AS ts FROM i
         UNION ALL SELECT cntrb_id, repo_id, closed_at FROM i
         UNION ALL SELECT cmt_ght_author_id, repo_id, cmt_author_timestamp FROM c)
       WHERE x IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
sp AS (SELECT repo_id, CAST(unnest(generate_series(DATE '2026-07-01' - INTERVAL 1000 DAY,
                                                   DATE '2026-07-01' - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
       FROM repos),
ni AS (SELECT repo_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM i GROUP BY ALL),
nc AS (SELECT repo_id, cmt_committer_date AS day, count(DISTINCT cmt_commit_hash) AS n, sum(cmt_added) AS l
       FROM c GROUP BY ALL),
np AS (SELECT repo_id, CAST(pr_created_at AS DATE) AS day, count(*) AS n FROM pr GROUP BY ALL),
nn AS (SELECT repo_id, CAST(first AS DATE) AS day, count(*) AS n FROM fa GROUP BY ALL)
SELECT sp.repo_id, sp.day, coalesce(ni.n, 0) AS issues, coalesce(nc.n, 0) AS commits,
  CAST(coalesce(nc.l, 0) AS BIGINT) AS lines_added, coalesce(np.n, 0) AS pull_requests,
  coalesce(nn.n, 0) AS new_contributors
FROM sp LEFT JOIN ni USING (repo_id, day) LEFT JOIN nc USING (repo_id, day) LEFT JOIN np USING (repo_id, day)
  LEFT JOIN nn USING (repo_id, day)
"""


def metric_series(matrix: DataFrame) -> DataFrame:
    """Long form (repo_id, metric, day, value) of the daily matrix."""
    stack = ", ".join(f"'{m}', {m}" for m in METRICS)
    return matrix.selectExpr("repo_id", "day", f"stack({len(METRICS)}, {stack}) AS (metric, value)")


# --- isolation forest (small, seeded, NumPy) ---------------------------------------------------

@functools.lru_cache(maxsize=100_000)
def _avg_path(n: int) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def isolation_scores(values: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 0) -> np.ndarray:
    """Anomaly scores in (0, 1] of one-dimensional ``values``; larger is more anomalous.

    In one dimension a tree is a sorted list of split points with a depth per
    leaf interval, so each tree is grown on its sample only and every distinct value is
    placed with one ``searchsorted``.
    """
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n == 0:
        return np.zeros(0)
    rng = np.random.default_rng(seed)
    psi = min(sample, n)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    distinct, place = np.unique(x, return_inverse=True)
    depth = np.zeros(len(distinct))
    for _ in range(trees):
        splits, leaves = _grow(np.sort(x[rng.choice(n, psi, replace=False)]), limit, rng)
        depth += np.asarray(leaves)[np.searchsorted(np.asarray(splits), distinct, side="right")]
    return np.power(2.0, -(depth / trees) / _avg_path(psi))[place]


def _grow(sample: np.ndarray, limit: int, rng) -> tuple[list[float], list[float]]:
    """Split points and leaf depths of a tree over a sorted sample, both from left to right.

    Single draws are slow, so a tree draws as many numbers as it can need at once. The
    generator then goes back and past those that were used.
    """
    if sample[0] == sample[-1]:
        return [], [_avg_path(len(sample))]
    before = rng.bit_generator.state
    draws = rng.random(len(sample)).tolist()
    pts, splits, leaves = sample.tolist(), [], []
    waiting: list[tuple[float, int, int, int]] = []  # right-hand sides: split before them, start, end, depth
    start, end, depth, used = 0, len(pts), 0, 0
    while True:
        while depth < limit and end - start > 1 and pts[start] != pts[end - 1]:
            split = pts[start] + (pts[end - 1] - pts[start]) * draws[used]
            middle = bisect_left(pts, split, start, end)
            used, depth = used + 1, depth + 1
            waiting.append((split, middle, end, depth))
            end = middle
        leaves.append(depth + _avg_path(end - start))
        if not waiting:
            break
        split, start, end, depth = waiting.pop()
        splits.append(split)
    rng.bit_generator.state = before
    rng.random(used)
    return splits, leaves


def _forest_group(contamination: float, anomaly_days: int, trees: int):
    """Flag the outlying recent days of one series, or of every metric of a repository's rows of the daily matrix.

    Days without activity, or with a single item, are never flagged, so a series whose recent
    days are all of that kind needs no forest.
    """
    nothing = pd.DataFrame({"repo_id": [0], "metric": "", "day": date.min, "value": 0, "score": 0.0}).iloc[:0]

    def flagged(repo_id: int, metric: str, days: pd.Series, v: np.ndarray) -> pd.DataFrame | None:
        recent = np.zeros(len(v), dtype=bool)
        recent[-anomaly_days:] = True
        recent &= (v != 0) & (v != 1)
        if not recent.any():
            return None
        scores = isolation_scores(v, trees=trees, seed=zlib.crc32(f"{repo_id}/{metric}".encode()))
        recent &= scores > np.percentile(scores, 100.0 * (1.0 - contamination))
        return pd.DataFrame({"repo_id": repo_id, "metric": metric, "day": days[recent], "value": v[recent], "score": scores[recent]})

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.iloc[np.argsort(pdf["day"].to_numpy().astype("datetime64[D]"), kind="stable")]
        series = {pdf["metric"].iloc[0]: "value"} if "metric" in pdf else {m: m for m in METRICS}
        found = [flagged(int(pdf["repo_id"].iloc[0]), metric, pdf["day"], pdf[column].to_numpy()) for metric, column in series.items()]
        found = [days for days in found if days is not None]
        return pd.concat(found) if found else nothing
    return fit


def metric_anomalies(source, path=None, as_of=DEFAULT_AS_OF, training_days=1000, contamination=0.1,
                     anomaly_days=14, trees=100) -> DataFrame:
    """Outlying recent days of each repo's daily metrics, from an isolation forest per series."""
    return spread(daily_metric_matrix(source, path, as_of, training_days), "repo_id").groupBy("repo_id").applyInPandas(
        _forest_group(contamination, anomaly_days, trees),
        "repo_id long, metric string, day date, value long, score double")


# --- confidence bands -----------------------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _reg_inc_beta(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(ln) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln) * _betacf(b, a, 1 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    tail = 0.5 * _reg_inc_beta(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def student_t_quantile(p: float, df: float) -> float:
    """Inverse CDF of Student's t with ``df`` degrees of freedom (bisection)."""
    if not 0 < p < 1:
        raise ValueError("p must be in (0, 1)")
    if p < 0.5:
        return -student_t_quantile(1 - p, df)
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < p:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def confidence_band_insights(source, path=None, as_of=DEFAULT_AS_OF, training_days=1000, confidence=0.95,
                             anomaly_days=14) -> DataFrame:
    """Per repo and metric, the largest recent breach of the mean ± t × standard-error band."""
    series = metric_series(daily_metric_matrix(source, path, as_of, training_days)).cache()
    stats = series.groupBy("repo_id", "metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.stddev_samp("value").alias("sd"))
    sizes = [r["n"] for r in stats.select("n").distinct().collect()]
    tq = {int(n): student_t_quantile((1 + confidence) / 2, n - 1) for n in sizes if n and n > 1}
    tmap = F.create_map(*[x for n, q in tq.items() for x in (F.lit(n), F.lit(q))]) if tq else None
    h = F.col("sd") / F.sqrt(F.col("n")) * (F.element_at(tmap, F.col("n")) if tmap is not None else F.lit(None))
    last = F.date_sub(to_date_lit(as_of), int(anomaly_days))
    recent = series.filter(F.col("day") >= last).join(stats.withColumn("h", h), ["repo_id", "metric"])
    upper, lower = F.col("m") + F.col("h"), F.col("m") - F.col("h")
    dist = (F.when(F.col("value") > upper, F.col("value") - upper)
            .when(F.col("value") < lower, lower - F.col("value")).otherwise(F.lit(0.0)))
    breaches = recent.withColumn("distance", dist).filter(F.col("distance") > 0)
    w = Window.partitionBy("repo_id", "metric").orderBy(F.col("distance").desc(), F.col("day").asc())
    best = breaches.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return best.select("repo_id", "metric", "day", "value", "distance",
                       F.when(F.col("m") != 0, F.abs(F.col("value") - F.col("m")) / F.col("m") * 100)
                       .alias("score"))


# --- stored insights ----------------------------------------------------------------------------

INSIGHT_COLUMNS = ["repo_id", "metric", "field", "day", "value", "score"]
_STORED = "repo_id BIGINT, metric STRING, field STRING, day DATE, value DOUBLE, score DOUBLE"


def as_insights(anomalies: DataFrame, field: str = "value") -> DataFrame:
    return anomalies.select("repo_id", "metric", F.lit(field).alias("field"), "day",
                            F.col("value").cast("double").alias("value"), "score")


def retain_insights(old: DataFrame, new: DataFrame, as_of=DEFAULT_AS_OF, anomaly_days=14,
                    keep_metrics=2) -> DataFrame:
    """Stored insights after merging ``new``: expired ones dropped, known (day, metric, field)
    skipped, and only each repo's ``keep_metrics`` best-scoring metrics kept."""
    horizon = F.date_sub(to_date_lit(as_of), int(anomaly_days))
    kept_old = old.filter(F.col("day") >= horizon)
    fresh = new.join(kept_old.select("repo_id", "day", "metric", "field"),
                     ["repo_id", "day", "metric", "field"], "left_anti")
    both = kept_old.select(*INSIGHT_COLUMNS).unionByName(fresh.select(*INSIGHT_COLUMNS))
    best = both.groupBy("repo_id", "metric").agg(F.max("score").alias("_best"))
    w = Window.partitionBy("repo_id").orderBy(F.col("_best").desc_nulls_last(), F.col("metric"))
    top = best.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= keep_metrics).select(
        "repo_id", "metric")
    return both.join(top, ["repo_id", "metric"], "left_semi")


def stored_insights(spark: SparkSession, base: str, before=None) -> DataFrame | None:
    """What the last run stored under ``base`` (the last one before a date, if given); None without such a run."""
    try:
        runs = spark.read.schema(f"{_STORED}, as_of DATE").parquet(base)
    except AnalysisException:
        return None
    if before is not None:
        runs = runs.filter(F.col("as_of") < to_date_lit(before))
    last = runs.agg(F.max("as_of")).first()[0]
    return None if last is None else runs.filter(F.col("as_of") == F.lit(last)).drop("as_of")


def refresh_insights(source, path=None, base: str | None = None, as_of=DEFAULT_AS_OF, training_days=1000,
                     anomaly_days=14, keep_metrics=2) -> DataFrame:
    """One insight run: merge the anomalies as of a day into the insights that the run before it stored.

    Each run writes a folder of its own under ``base``, ``as_of=<day>``, so a run can be
    repeated and earlier ones stay readable.
    """
    t = as_tables(source, path)
    base = (base or scratch_dir(t.spark, "insights")).rstrip("/")
    new = cut_lineage(as_insights(metric_anomalies(t, None, as_of, training_days, anomaly_days=anomaly_days)))
    old = stored_insights(t.spark, base, before=as_of)
    if old is None:
        old = t.spark.createDataFrame([], _STORED)
    target = f"{base}/as_of={date.fromisoformat(str(as_of)[:10])}"
    retain_insights(old, new, as_of, anomaly_days, keep_metrics).select(*INSIGHT_COLUMNS).write.mode("overwrite").parquet(target)
    return t.spark.read.schema(_STORED).parquet(target)


def insight_refresh(source, path=None, as_of=DEFAULT_AS_OF, every_days=7, training_days=1000,
                    anomaly_days=14, keep_metrics=2, base: str | None = None) -> DataFrame:
    """Insights after the runs of two dates that lie ``every_days`` apart, the second as of ``as_of``.

    Runs that are less than ``anomaly_days`` apart overlap, so the recent part of the
    insights that the first run stored survives.
    """
    t = as_tables(source, path)
    base = base or scratch_dir(t.spark, "insights")
    previous = datetime.fromisoformat(str(as_of)) - timedelta(days=every_days)
    for day in (previous.date(), as_of):
        insights = refresh_insights(t, None, base, str(day), training_days, anomaly_days, keep_metrics)
    return insights


def top_insights(source, path=None, repo_group_id=None, num_repos=6, as_of=DEFAULT_AS_OF,
                 base: str | None = None) -> DataFrame:
    """Stored insight points of up to ``num_repos`` repositories per group, newest insights first.

    Reads what :func:`refresh_insights` stored under ``base``; where nothing is stored, it runs once first.
    """
    t = as_tables(source, path)
    stored = stored_insights(t.spark, base) if base else None
    ins = (refresh_insights(t, None, base, as_of) if stored is None else stored).join(t.repos.select("repo_id", "repo_group_id"), "repo_id")
    if repo_group_id is not None:
        ins = ins.filter(F.col("repo_group_id") == F.lit(repo_group_id))
    newest = ins.groupBy("repo_group_id", "repo_id").agg(F.max("day").alias("_newest"))
    w = Window.partitionBy("repo_group_id").orderBy(F.col("_newest").desc(), F.col("repo_id"))
    chosen = newest.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= num_repos).select(
        "repo_group_id", "repo_id")
    return ins.join(chosen, ["repo_group_id", "repo_id"], "left_semi").select("repo_group_id", *INSIGHT_COLUMNS)
