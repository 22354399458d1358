"""Joins, overlaps and sessions in time order, without a group's whole history in one task.

One machine, dataset or user may have a third of all rows. Time is therefore cut into slices that
hold about equally many rows each, at borders taken from the rows themselves. Windows run within
(group, slice), and a small table with one row per group and slice carries what crosses the
borders: the newest value, running sums or the session that is still open. Where the borders lie
changes nothing in the results.

Times are whole microseconds (``functions.times``) and never null.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def slice_borders(rows: DataFrame, value: Column | str, slices: int | None = None) -> list[float]:
    """Values that divide the rows into about ``slices`` equal parts, by default four for each shuffle partition."""
    n = slices or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx(value, [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else None
    return sorted({float(x) for x in found or []})


def in_slices(rows: DataFrame, value: str, borders: list[float]) -> DataFrame:
    """``rows`` with the number of the slice that ``value`` lies in."""
    edges = [-float("inf"), *borders, float("inf")]
    number = "_slice_value"
    cut = Bucketizer(splits=edges, inputCol=number, outputCol=SLICE) if borders else None
    if cut is None:
        return rows.withColumn(SLICE, F.lit(0))
    return cut.transform(rows.withColumn(number, F.col(value).cast("double"))).withColumn(SLICE, F.col(SLICE).cast("int")).drop(number)


def _earlier(group: str) -> Window:
    return Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)


def as_of_join(left: DataFrame, right: DataFrame, group: str, at: str, found: str, borders: list[float] | None = None) -> DataFrame:
    """``left`` with the newest row of ``right`` in the same group that is strictly earlier, or null.

    ``right`` has the columns ``group``, ``at`` and ``found``, a struct that tells rows of the same
    time apart: the greatest wins. Rows of ``left`` without a group find nothing. Both sides are
    sorted once, together, so neither has to fit in memory.
    """
    borders = slice_borders(left, at) if borders is None else borders
    both = left.withColumn("_left", F.lit(True)).unionByName(right.select(group, at, found), allowMissingColumns=True)
    both = in_slices(both, at, borders)
    newest = F.max(F.when(F.col(found).isNotNull(), F.struct(at, found)))
    carried = both.groupBy(group, SLICE).agg(newest.alias("_newest")).select(
        F.col(group).alias("_group"), F.col(SLICE).alias("_of"), F.max("_newest").over(_earlier(group))[found].alias("_carried"))
    before = Window.partitionBy(group, SLICE).orderBy(F.col(at), F.col(found)).rowsBetween(Window.unboundedPreceding, -1)
    here = both.withColumn(found, F.last(found, ignorenulls=True).over(before)).where("_left")
    joined = here.join(carried, (F.col(group) == F.col("_group")) & (F.col(SLICE) == F.col("_of")), "left")
    best = F.when(F.col(group).isNotNull(), F.coalesce(found, "_carried"))
    return joined.withColumn(found, best).select(*left.columns, found)


def overlaps(spans: DataFrame, key: str, group: str, start: str, end: str, borders: list[float] | None = None) -> DataFrame:
    """How many other spans of its group each span overlaps, and for how long in all.

    Returns ``key, others, shared``. Spans with ``start < end`` overlap if they share more than one
    instant; time shared with two others counts twice. No pairs are formed: at any time ``t``, the
    spans opened and closed so far give the time that all of them have covered by ``t``, and a
    span's overlaps are the difference between its end and its start, without itself.
    """
    borders = slice_borders(spans, end) if borders is None else borders
    sides = F.explode(F.array(F.struct(F.col(start).alias("t"), F.lit(1).alias("opens")),
                              F.struct(F.col(end).alias("t"), F.lit(0).alias("opens")))).alias("side")
    points = in_slices(spans.select(key, group, sides).select(key, group, "side.*"), "t", borders)
    sign = F.when(F.col("opens") == 1, -1).otherwise(1)
    sums = {"_opened": F.col("opens").cast("long"), "_closed": (1 - F.col("opens")).cast("long"),
            "_offset": (sign * F.col("t")).cast("decimal(20,0)")}
    per_slice = points.groupBy(group, SLICE).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    carried = per_slice.select(group, SLICE, *[F.sum(name).over(_earlier(group)).alias(f"{name}_before") for name in sums])
    # Ends come before starts of the same time: touching spans don't overlap.
    so_far = Window.partitionBy(group, SLICE).orderBy("t", "opens").rowsBetween(Window.unboundedPreceding, 0)
    totals = points.select("*", *[F.sum(c).over(so_far).alias(name) for name, c in sums.items()]).join(carried, [group, SLICE])
    opened, closed, offset = (F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in sums)
    covered = (opened - closed).cast("decimal(18,0)") * F.col("t").cast("decimal(19,0)") + offset
    is_end = F.col("opens") == 0
    own = totals.select(key, F.when(is_end, opened).otherwise(-closed).alias("n"),
                        F.when(is_end, covered - F.col("t")).otherwise(F.col("t") - covered).alias("time"))
    return own.groupBy(key).agg((F.sum("n") - 1).cast("long").alias("others"), F.sum("time").cast("long").alias("shared"))


def sessions(events: DataFrame, group: str, at: str, gap: int, value: str, borders: list[float] | None = None) -> DataFrame:
    """Each group's events split where ``gap`` microseconds or more pass without one.

    Returns ``group, first, last, events, value``: the times of a session's first and last event,
    their number and the sum of ``value``. Sessions within a slice are summed there. Only the first
    one of a slice can go on from an earlier slice, and it then takes the start of the session that
    was open.
    """
    borders = slice_borders(events, at) if borders is None else borders
    rows = in_slices(events.select(group, at, value), at, borders)
    order = Window.partitionBy(group, SLICE).orderBy(at)
    opens = F.coalesce(F.col(at) - F.lag(at).over(order) >= gap, F.lit(True))
    numbered = rows.withColumn("_new", opens.cast("int")).withColumn("_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = numbered.groupBy(group, SLICE, "_no").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events"), F.sum(value).alias("value"))
    edges = parts.groupBy(group, SLICE).agg(
        F.min("first").alias("_head"), F.max("last").alias("_tail"), F.max(F.when(F.col("_no") > 1, F.col("first"))).alias("_later"))
    opened = edges.withColumn("_fresh", F.coalesce(F.col("_head") - F.max("_tail").over(_earlier(group)) >= gap, F.lit(True)))
    opened = opened.withColumn("_start", F.greatest(F.when(F.col("_fresh"), F.col("_head")), F.col("_later")))
    opened = opened.select(group, SLICE, "_fresh", F.max("_start").over(_earlier(group)).alias("_open"))
    start = F.when((F.col("_no") > 1) | F.col("_fresh"), F.col("first")).otherwise(F.col("_open"))
    return parts.join(opened, [group, SLICE]).withColumn("first", start).groupBy(group, "first").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("value").alias("value"))


def greatest_before(rows: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``, the greatest ``value`` among all rows with a smaller ``order``; null if there are none."""
    sliced = in_slices(rows, order, slice_borders(rows, order))
    per_slice = sliced.groupBy(SLICE).agg(F.max(value).alias("_top"))
    earlier = per_slice.select(SLICE, F.max("_top").over(Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    here = F.max(value).over(Window.partitionBy(SLICE).orderBy(order).rangeBetween(Window.unboundedPreceding, -1))
    return sliced.withColumn(out, here).join(F.broadcast(earlier), SLICE).withColumn(out, F.greatest(out, "_before")).drop(SLICE, "_before")
