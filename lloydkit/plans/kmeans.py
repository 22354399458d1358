"""Estimator interface: ``KMeans(...).fit(points)`` returns a model with centroids, per-pass
history, iterations, convergence and ``transform``.

``points`` is any DataFrame with a vector column; an optional ``group_col`` fits one model per
group (all groups share each pass), and ``order_col`` fixes which rows seed a first-k start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.vectors import all_finite
from lloydkit.operators import lloyd
from lloydkit.operators.lloyd import FitOptions
from lloydkit.plans.clustering import fit_table, history_table, run_fit
from lloydkit.sources.points_csv import load_points, read_lines

DEFAULT_GROUP = "all"


def to_points(df: DataFrame, feature_cols: list[str], id_col: str | None = None, label_col: str | None = None,
              dtype: str = "double") -> DataFrame:
    """Pack numeric columns into one vector column ``features`` (float64 by default), with an
    id (``point_id``, generated when not given) and a nullable integer ``label``."""
    vec = F.array(*[F.col(c).cast(dtype) for c in feature_cols])
    pid = F.col(id_col).cast("bigint") if id_col else F.monotonically_increasing_id()
    label = F.col(label_col).cast("int") if label_col else F.lit(None).cast("int")
    return df.select(pid.alias("point_id"), vec.alias("features"), label.alias("label"))


def validate_points(points: DataFrame, d: int | Column, on_error: str = "raise", features: str = "features") -> DataFrame:
    """Check that vectors are non-null, ``d`` long and finite.

    ``on_error``: ``"raise"`` fails the job on the first bad row, ``"drop"`` removes bad rows,
    ``"flag"`` adds a ``reason`` column (NULL for good rows).
    """
    f = F.col(features)
    dim = F.lit(d) if isinstance(d, int) else d
    reason = (F.when(f.isNull(), F.lit("null_features"))
              .when(F.size(f) != dim, F.lit("wrong_length"))
              .when(~all_finite(f.cast("array<double>")), F.lit("not_finite")))
    if on_error == "flag":
        return points.withColumn("reason", reason)
    if on_error == "drop":
        return points.filter(reason.isNull())
    if on_error == "raise":
        failure = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("invalid point: "), reason)))
        return points.filter(failure.isNull())
    raise ValueError(f"unknown on_error {on_error!r}")


@dataclass
class KMeansModel:
    """A fitted model: one set of centroids per group."""

    spark: SparkSession
    run: object
    group_col: str | None
    features_col: str

    @property
    def fits(self):
        return {f.info.name: f for f in self.run.fits.values()}

    @property
    def iterations(self) -> dict[str, int]:
        return {name: f.iterations for name, f in self.fits.items()}

    @property
    def converged(self) -> dict[str, bool]:
        return {name: f.converged for name, f in self.fits.items()}

    def centroids(self) -> DataFrame:
        """(group, cluster, centroid, size, iterations, converged)."""
        return fit_table(self.spark, self.run).withColumnRenamed("dataset", self.group_col or "group")

    def history(self) -> DataFrame:
        """One row per group and pass: reassigned points, largest shift, sizes, empty clusters, SSE."""
        return history_table(self.spark, self.run).withColumnRenamed("dataset", self.group_col or "group")

    def transform(self, points: DataFrame, id_col: str = "point_id", on_error: str = "raise") -> DataFrame:
        """Nearest final centroid (ties to the lowest index) and squared distance of every point.

        A vector unlike those of the fit fails the job, or with ``on_error="drop"`` has no row.
        """
        by_name = {i.name: i.index for i in self.run.infos}
        grp = F.col(self.group_col) if self.group_col else F.lit(DEFAULT_GROUP)
        index = self.spark.createDataFrame([(i.name, i.index, i.d) for i in self.run.infos], "g STRING, ds INT, d INT")
        prepared = points.select(grp.cast("string").alias("g"), F.col(id_col).alias("point_id"),
                                 F.col(self.features_col).cast("array<double>").alias("features"))
        prepared = validate_points(prepared.join(F.broadcast(index), "g"), F.col("d"), on_error).select("ds", "point_id", "features")
        cents = {g: f.centroids for g, f in self.run.fits.items()}
        out = lloyd.transform(self.spark, lloyd.PreparedPoints(prepared, self.run.infos), cents)
        names = self.spark.createDataFrame([(v, k) for k, v in by_name.items()], f"ds INT, {self.group_col or 'group'} STRING")
        return out.join(F.broadcast(names), "ds").drop("ds")


class KMeans:
    """Lloyd's algorithm with explicit seeding, stop and empty-cluster rules.

    ``init``: ``"first"`` (first k rows by ``order_col``), ``"random"`` or ``"k-means++"``;
    ``stop``: ``"shift"``, ``"stable"`` or ``"variance"``; ``empty``: ``"keep"`` or ``"relocate"``;
    ``k``: fixed k, or None to use the distinct label count (5 when no labels);
    ``on_error``: what to do with vectors that are null, not finite or shorter than the longest
    of their group: ``"raise"`` or ``"drop"``.
    """

    def __init__(self, k: int | None = None, init: str = "first", stop: str = "shift", empty: str = "keep",
                 tol: float | None = None, max_iter: int = lloyd.DEFAULT_MAX_ITER, seed: int = 42,
                 features_col: str = "features", id_col: str = "point_id", label_col: str | None = "label",
                 order_col: str | None = None, group_col: str | None = None, parallelism: int | None = None,
                 on_error: str = "raise"):
        if on_error not in ("raise", "drop"):
            raise ValueError(f"unknown on_error {on_error!r}")
        self.on_error = on_error
        self.k, self.init, self.seed, self.parallelism = k, init, seed, parallelism
        self.options = FitOptions(stop=stop, tol=tol, empty=empty, max_iter=max_iter, track_reassigned=True)
        self.features_col, self.id_col, self.label_col = features_col, id_col, label_col
        self.order_col, self.group_col = order_col, group_col

    def fit(self, points: DataFrame) -> KMeansModel:
        spark = points.sparkSession
        grp = F.col(self.group_col).cast("string") if self.group_col else F.lit(DEFAULT_GROUP)
        order = F.col(self.order_col) if self.order_col else F.col(self.id_col)
        label = F.col(self.label_col).cast("int") if self.label_col and self.label_col in points.columns else F.lit(None).cast("int")
        valid = points.select(
            grp.alias("dataset"), F.col(self.id_col).cast("bigint").alias("point_id"), order.cast("bigint").alias("row_no"),
            label.alias("label"), F.size(self.features_col).alias("d"),
            F.col(self.features_col).cast("array<double>").alias("features"))
        lengths = valid.groupBy("dataset").agg(F.max("d").alias("most"))
        valid = validate_points(valid.join(lengths, "dataset"), F.col("most"), self.on_error).drop("most")
        init = "kmeans++" if self.init in ("k-means++", "kmeans++") else self.init
        run = run_fit(spark, valid, init, self.options, requested_k=self.k, parallelism=self.parallelism, seed=self.seed)
        return KMeansModel(spark, run, self.group_col, self.features_col)


def fit_csv(spark: SparkSession, path: str, k: int | None = None, max_iter: int = lloyd.DEFAULT_MAX_ITER, **options) -> KMeansModel:
    """Fit the points of a CSV file, seeded with its first k rows.

    Line 1 is the header and its last field the label column. Lines that are no points are left
    out. ``options`` go to ``KMeans``. A folder or pattern gives one model per file.
    """
    points = load_points(read_lines(spark, path)).withColumn("point_id", F.xxhash64("file_name", "line_no"))
    return KMeans(k=k, max_iter=max_iter, order_col="line_no", group_col="file_name", **options).fit(points)


def centroid_matrix(model: KMeansModel, group: str = DEFAULT_GROUP) -> np.ndarray:
    """The final centroids of one group as a k x d array."""
    return model.fits[group].centroids
