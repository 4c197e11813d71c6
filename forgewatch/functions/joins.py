"""Join helpers: broadcast a dimension only when its size is checked to be small.

A broadcast copies the whole side to every executor, so it is only safe for a
side with a proven bound. ``broadcast_if_small`` counts at most ``max_rows + 1``
rows of the side (a cheap, bounded job on a dimension table) and hints a
broadcast only below the bound; above it the join stays a shuffle join and
adaptive execution may still pick a broadcast from measured sizes.

``spread`` is for the opposite case: few bytes that take long to work on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows by ``keys`` over as many tasks as the session's shuffles have.

    Adaptive execution merges partitions by their bytes, so it would give rows that are
    small but slow to work on (texts to parse, versions to compare) to a few tasks. It
    leaves a stated number of partitions as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
