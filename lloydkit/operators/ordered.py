"""Order-dependent steps within groups without putting a whole group in one task.

A group (a run's log, a results file, a dataset) may hold a large share of all rows, so a
``Window.partitionBy(group)`` over raw rows could send it to a single task. These helpers cut
every group into slices by the value of its order column instead. A row's slice depends on the
row alone, so it is the same wherever it is computed again; windows run within slices, and a
small table with one row per slice carries what crosses their borders (counts before the slice,
the last row of the slice before).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
# Order values per slice: positions, line numbers and append numbers rise by one with few gaps,
# so this is about the number of rows that one window holds.
SLICE_WIDTH = 1 << 16


def _order_list(order) -> list:
    return list(order) if isinstance(order, (list, tuple)) else [order]


def with_slices(df: DataFrame, order) -> DataFrame:
    """Rows with the number of their slice, from the first order column, a whole number."""
    return df.withColumn(SLICE, F.floor(F.col(_order_list(order)[0]) / SLICE_WIDTH))


def running_count(df: DataFrame, group: str, order, flag: str, out: str) -> DataFrame:
    """Adds ``out`` = number of rows with a true ``flag`` in the same group up to and including
    this row (by ``order``). Group and order values are never null."""
    s = with_slices(df, order)
    f = F.when(F.col(flag), 1).otherwise(0)
    per = s.groupBy(group, SLICE).agg(F.sum(f).alias("_c"))
    earlier = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = per.select(group, SLICE, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(group, SLICE).orderBy(*_order_list(order)).rowsBetween(Window.unboundedPreceding, 0)
    counted = s.withColumn(out, F.sum(f).over(so_far))
    return (counted.join(before, [group, SLICE])
            .withColumn(out, (F.col(out) + F.col("_before")).cast("bigint")).drop(SLICE, "_before"))


def previous_value(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out`` = ``value`` of the row with the next smaller ``order`` in the same group
    (NULL for the first row of a group). ``order`` must be unique within a group, and neither is
    ever null."""
    s = with_slices(df, order)
    tails = s.groupBy(group, SLICE).agg(F.max_by(value, order).alias("_tail"))
    carried = tails.select(group, SLICE, F.lag("_tail").over(Window.partitionBy(group).orderBy(SLICE)).alias("_carry"))
    w = Window.partitionBy(group, SLICE).orderBy(order)
    local = s.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    return (local.join(carried, [group, SLICE])
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
            .drop(SLICE, "_first", "_carry"))


def exact_rank_values(df: DataFrame, group: str, value: str, ranks: DataFrame) -> DataFrame:
    """For each group, the value at a given 1-based rank in ascending order, as ``threshold``.

    ``value`` is a number from 0 up. Slices are ranges of its logarithm, a thousand for each
    doubling; counts per slice tell in which one a rank lies, and only that slice is sorted.
    ``ranks`` holds distinct (group, r); a group with several ranks has a row for each.
    """
    spot = F.when(F.col(value) > 0, F.floor(F.log2(value) * 1024)).otherwise(F.lit(-(1 << 40)))
    s = df.select(group, value, spot.alias(SLICE))
    counts = s.groupBy(group, SLICE).agg(F.count(F.lit(1)).alias("c"))
    earlier = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("c").over(earlier), F.lit(0)))
    wanted = offsets.join(ranks, group).filter((F.col("r") > F.col("before")) & (F.col("r") <= F.col("before") + F.col("c")))
    near = s.join(wanted.select(group, SLICE, "before", "r"), [group, SLICE]).groupBy(group, "r", "before", value).agg(F.count(F.lit(1)).alias("same"))
    so_far = Window.partitionBy(group, "r").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = near.withColumn("upto", F.sum("same").over(so_far) + F.col("before"))
    return upto.filter("r <= upto and r > upto - same").select(group, F.col(value).alias("threshold"))
