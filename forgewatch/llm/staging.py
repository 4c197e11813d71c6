"""Intermediate tables in the cluster's shared folder, and running totals that no single task computes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgewatch.session import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    What follows no longer depends on the tasks that made it, so a lost executor
    costs only the unfinished tasks, and values that are not deterministic (such as
    partition ids) are fixed from here on.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(rows: DataFrame, order: Sequence[str], value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rows_before`` and ``total_before``: how many rows, and how much of ``value``, precede a row.

    Rows are dealt into contiguous ranges of (``by``, ``order``), each range is summed,
    the sums of the earlier ranges become its offset, and each range is numbered on its
    own. A ``by`` group of any size spreads over many ranges, and only one row per range
    and group meets in one task. ``by`` columns must not be null; rows that agree in all
    of ``order`` take any order among themselves.
    """
    by = list(by)
    keys = [*by, "_range"]
    tie = F.monotonically_increasing_id()
    dealt = staged(rows.withColumn("_tie", tie).repartitionByRange(*by, *order, "_tie")
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.count("*").alias("_n"), F.sum(value).alias("_sum")).select(
        *keys, _or_zero(F.sum("_n").over(earlier)).alias("_rows_offset"),
        _or_zero(F.sum("_sum").over(earlier)).alias("_total_offset"))
    within = Window.partitionBy(*keys).orderBy(*order, "_tie")
    return (dealt
            .withColumn("_index", F.row_number().over(within) - 1)
            .withColumn("_sum", _or_zero(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1))))
            .join(offsets, keys)
            .withColumn("rows_before", F.col("_rows_offset") + F.col("_index"))
            .withColumn("total_before", F.col("_total_offset") + F.col("_sum"))
            .drop("_tie", "_range", "_index", "_sum", "_rows_offset", "_total_offset"))


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("long")
