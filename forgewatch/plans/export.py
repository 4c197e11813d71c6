"""Serialise metric rows as JSON records, after an optional regroup or gap-filled resample.

Resampling builds each series' calendar with ``sequence`` + ``explode`` from
the series' own first to last period (no cross join), left-joins the metric and
aggregates (sum by default). Empty periods appear with zero for sums and counts
and with null for means and extremes. Timestamps are written in ISO 8601.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgewatch.functions.time import check_period
from forgewatch.operators.issues import issue_period_counts

AGGREGATES = {"sum": F.sum, "mean": F.avg, "max": F.max, "min": F.min, "count": F.count}
ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def resample(df: DataFrame, time_col: str, period: str, keys: Sequence[str], values: Sequence[str],
             aggregate: str = "sum") -> DataFrame:
    """Values per series (``keys``) and period, with every period between the series' first and last."""
    check_period(period)
    agg = AGGREGATES[aggregate]
    b = F.date_trunc(period, F.col(time_col))
    per = df.groupBy(*keys, b.alias(time_col)).agg(*[agg(v).alias(v) for v in values])
    bounds = per.groupBy(*keys).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    step = F.expr(f"INTERVAL 1 {period.upper()}") if period != "week" else F.expr("INTERVAL 7 DAYS")
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias(time_col))
    filled = spine.join(per, [*keys, time_col], "left")
    return filled.fillna(0, list(values)) if aggregate in ("sum", "count") else filled


def regroup(df: DataFrame, keys: Sequence[str], values: Sequence[str], aggregate: str = "sum") -> DataFrame:
    """Values aggregated over ``keys`` only (sum by default), dropping the other dimensions."""
    agg = AGGREGATES[aggregate]
    return df.groupBy(*keys).agg(*[agg(v).alias(v) for v in values])


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON record per row, times in ISO 8601."""
    return df.select(F.to_json(F.struct(*df.columns), {"timestampFormat": ISO}).alias("record"))


def export_metric_json(source, path=None, period="month", metric: Callable[..., DataFrame] | None = None,
                       time_col="period_start", keys: Sequence[str] = ("repo_id", "measure"),
                       values: Sequence[str] = ("count",), aggregate="sum") -> DataFrame:
    """A metric resampled to ``period`` with gaps filled, as JSON records; by default daily issue activity.

    ``metric`` takes (source, path); ``time_col``, ``keys`` and ``values`` name its columns.
    """
    rows = metric(source, path) if metric else issue_period_counts(source, path, period="day")
    series = resample(rows, time_col, period, keys, values, aggregate)
    return to_json_records(series.select(*keys, time_col, *values).orderBy(*keys, time_col))


def write_json(df: DataFrame, out_dir: str) -> str:
    """Write ``df`` as JSON lines with ISO times."""
    df.write.mode("overwrite").option("timestampFormat", ISO).json(out_dir)
    return out_dir
