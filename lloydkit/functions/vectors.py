"""Column expressions over numeric vectors stored as ``ARRAY<DOUBLE>`` or ``ARRAY<FLOAT>``.

These stay inside the JVM. Sums run left to right in dimension order, which is the order
the Arrow kernel uses too, so both give bit-identical distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def as_double_vector(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("array<double>")


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite (-0.0 counts as finite)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def all_finite(vec: Column) -> Column:
    return F.forall(vec, is_finite)


def squared_distance(a: Column, b: Column) -> Column:
    """Sum over dimensions of (a_i - b_i)^2, in float64 and dimension order.

    Vectors of different lengths give NULL, so validate lengths first.
    """
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def distances_to(vec: Column, centroids: Column) -> Column:
    """Array of squared distances from ``vec`` to each vector of ``centroids`` (array of arrays)."""
    return F.transform(centroids, lambda c: squared_distance(vec, c))


def nearest_index(dists: Column) -> Column:
    """0-based index of the smallest distance; the first one on an exact tie."""
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def l_inf_shift(a: Column, b: Column) -> Column:
    """Largest absolute coordinate difference between two vectors."""
    return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y)))
