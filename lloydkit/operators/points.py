"""Point tables: validation against the dataset catalog, profiles and k inference.

A stored point table has one row per CSV data line: ``point_id``, ``dataset``, ``row_no``
(file order), ``features`` (a float vector) and a nullable ``label``. Rows with the same
``point_id`` are exact copies; a point counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lloydkit.functions.vectors import all_finite, as_double_vector

DEFAULT_K = 5  # k used when no point carries a label


POINT_COLUMNS = ["point_id", "dataset", "row_no", "features", "label"]


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point_id. Rows sharing a point_id are exact copies, so a distinct over the
    point columns removes them with hash aggregation (combined map-side before the shuffle)."""
    return points.select(*POINT_COLUMNS).distinct()


def classify_points(points: DataFrame, catalog: DataFrame, distinct: bool = False) -> DataFrame:
    """Every distinct point with ``d`` from the catalog, ``valid`` and the first failing ``reason``.

    ``distinct`` says that ``points`` has no repeated rows left.

    Reasons, first that applies: unknown_dataset, null_features, wrong_length, not_finite.
    The catalog is a small dimension table, joined by dataset name.
    """
    cat = catalog.select(F.col("file_name").alias("dataset"), F.col("dimensions").alias("d"))
    f = as_double_vector("features")
    reason = (
        F.when(F.col("d").isNull(), F.lit("unknown_dataset"))
        .when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") != F.col("d"), F.lit("wrong_length"))
        .when(~all_finite(f), F.lit("not_finite"))
    )
    return (
        (points.select(*POINT_COLUMNS) if distinct else distinct_points(points))
        .join(cat, "dataset", "left")
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def valid_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid distinct points with features widened to float64.

    Columns: dataset, point_id, row_no, label, d, features ARRAY<DOUBLE>.
    """
    return (
        classify_points(points, catalog)
        .filter(F.col("valid"))
        .select("dataset", "point_id", "row_no", "label", "d", as_double_vector("features").alias("features"))
    )


def infer_k(n_labels: Column | int, requested_k: int | None = None):
    """k = requested k when positive, else the distinct label count when positive, else 5."""
    if requested_k is not None and requested_k > 0:
        return F.lit(int(requested_k)) if not isinstance(n_labels, int) else int(requested_k)
    if isinstance(n_labels, int):
        return n_labels if n_labels > 0 else DEFAULT_K
    return F.when(n_labels > 0, n_labels.cast("int")).otherwise(F.lit(DEFAULT_K))


def dataset_profile(points: DataFrame, catalog: DataFrame, requested_k: int | None = None) -> DataFrame:
    """Per dataset in the point table: valid count n, dimension d, invalid count, label count, k, k_ok."""
    classified = classify_points(points, catalog)
    agg = classified.groupBy("dataset").agg(
        F.count(F.when(F.col("valid"), 1)).alias("n"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
        F.count_distinct(F.when(F.col("valid"), F.col("label"))).alias("n_labels"),
    )
    cat = catalog.select(F.col("file_name").alias("dataset"), F.col("dimensions").alias("d"))
    k = infer_k(F.col("n_labels"), requested_k)
    return (
        agg.join(cat, "dataset", "left")
        .withColumn("k", k)
        .withColumn("k_ok", (F.col("k") >= 1) & (F.col("k") <= F.col("n")))
        .select("dataset", "n", "d", "n_invalid", "n_labels", "k", "k_ok")
    )


@dataclass(frozen=True)
class DatasetInfo:
    """What a fit needs to know about one dataset, collected to the driver (one row per dataset)."""

    index: int
    name: str
    n: int
    d: int
    k: int
    n_labels: int
    max_abs: float
    f32_exact: bool = False  # every coordinate is a float32 value widened to float64


def collect_dataset_info(valid: DataFrame, requested_k: int | None = None) -> list[DatasetInfo]:
    """Small per-dataset summary of valid points: n, d, label count, k and the largest |coordinate|."""
    rows = (
        valid.groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.size("features")).alias("d"),
            F.count_distinct("label").alias("n_labels"),
            F.max(F.array_max(F.transform("features", lambda x: F.abs(x)))).alias("max_abs"),
            F.min(F.forall("features", lambda x: x.cast("float").cast("double") == x).cast("int")).alias("f32"),
        )
        .orderBy("dataset")
        .collect()
    )
    out = []
    for i, r in enumerate(rows):
        k = infer_k(int(r["n_labels"]), requested_k)
        out.append(DatasetInfo(i, r["dataset"], int(r["n"]), int(r["d"]), int(k), int(r["n_labels"]),
                               float(r["max_abs"] or 0.0), bool(r["f32"])))
    return out
