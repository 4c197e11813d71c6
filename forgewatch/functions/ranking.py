"""Row numbers and ranks within groups that may be very large.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; one
account holding a third of all rows would then be sorted by a single task.
``number_within`` orders by a leading timestamp column and splits each key
deterministically into day slices:

1. number rows within (key, day), a group bounded by one day of activity, and write
   them with these numbers to the shared scratch folder: the only shuffle of all rows;
2. count the written rows per (key, day) and sum, per key, the counts of the days ordered
   before each day (a window over one row per active day of the key, not over its rows);
3. add to each number the offset of its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgewatch.session import scratch_dir

Order = Sequence[tuple[str, bool]]  # (column, ascending)


def _sort(order: Order):
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def number_within(df: DataFrame, keys: Sequence[str], order: Order, name: str = "rank",
                  method: str = "row_number", slice_unit: str = "day", slice_by: Column | None = None,
                  null_safe: bool = True) -> DataFrame:
    """Add ``name``: the ``row_number`` or ``rank`` of each row within ``keys`` by ``order``.

    Rows are sliced by ``slice_by``, which must never decrease along the first
    order column (for a string, a prefix of it); by default the first order
    column is a timestamp or date truncated to ``slice_unit``. ``rank`` may
    only order by the first order column. The rows are computed and shuffled once, on
    (keys, slice), when this function is called. Callers whose keys and slices are never
    null pass ``null_safe=False`` for a plain equi-join with the offsets.
    """
    if method not in ("row_number", "rank"):
        raise ValueError("method must be 'row_number' or 'rank'")
    lead, lead_asc = order[0]
    if method == "rank" and len(order) != 1:
        raise ValueError("rank orders by the slicing column only")
    keys = list(keys)
    slice_col = slice_by if slice_by is not None else F.date_trunc(slice_unit, F.col(lead).cast("timestamp"))
    local_w = Window.partitionBy(*keys, "_slice").orderBy(*_sort(order))
    local = F.row_number().over(local_w) if method == "row_number" else F.rank().over(local_w)
    written = scratch_dir(df.sparkSession, "numbered")
    placed = df.withColumn("_slice", slice_col).withColumn("_local", local)
    placed.write.parquet(written)
    numbered = df.sparkSession.read.schema(placed.schema).parquet(written)
    counts = numbered.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    slice_order = F.col("_slice").asc_nulls_first() if lead_asc else F.col("_slice").desc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("long"))).drop("_n")
    if not null_safe:
        return (numbered.join(offsets, [*keys, "_slice"])
                .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
                .drop("_slice", "_offset", "_local"))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in [*keys, "_slice"]], "_offset")
    cond = None
    for c in [*keys, "_slice"]:
        eq = numbered[c].eqNullSafe(offsets[f"_o_{c}"])
        cond = eq if cond is None else cond & eq
    return (numbered.join(offsets, cond)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_slice", "_offset", "_local", *[f"_o_{c}" for c in [*keys, "_slice"]]))
