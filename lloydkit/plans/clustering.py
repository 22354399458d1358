"""Clustering jobs over the stored point sets, the embeddings and line items.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the Parquet tables, and returns
a DataFrame. Fits keep their points persisted and send only cluster statistics to the driver;
the small model tables they return are built from those statistics.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.vectors import all_finite, as_double_vector
from lloydkit.operators import kernel as K
from lloydkit.operators import lloyd
from lloydkit.operators import seeding
from lloydkit.operators.lloyd import FitOptions, PreparedPoints
from lloydkit.operators.ordered import exact_rank_values
from lloydkit.operators.points import DatasetInfo, collect_dataset_info, valid_points
from lloydkit.operators.usage import UsageMeter
from lloydkit.plans.sql_fragments import FIRST_K_SEEDS_SQL, SEED_DISTANCES_SQL, VALID_POINTS_SQL
from lloydkit.session import scratch_path
from lloydkit.sources.tables import read_table

FIT_SCHEMA = "dataset STRING, cluster INT, centroid ARRAY<DOUBLE>, size BIGINT, iterations INT, converged BOOLEAN"

VARIANTS = {
    # name: (seeding, options)
    "first_shift": ("first", FitOptions(stop="shift")),
    "first_stable": ("first", FitOptions(stop="stable")),
    "random_stable": ("random", FitOptions(stop="stable")),
    "kmeanspp": ("kmeans++", FitOptions(stop="variance", empty="relocate")),
}


def blob_valid_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid distinct stored points (catalog dimension, finite values) with float64 features."""
    return valid_points(read_table(spark, base_dir, "blob_points"), read_table(spark, base_dir, "dataset_catalog"))


def embedding_points(spark: SparkSession, base_dir: str, dataset: str = "embeddings") -> DataFrame:
    """The embeddings as one point set ordered by vec_id (non-null, finite vectors only)."""
    e = read_table(spark, base_dir, "embeddings")
    f = as_double_vector("embedding")
    return (
        e.filter(F.col("embedding").isNotNull() & all_finite(f))
        .select(F.lit(dataset).alias("dataset"), F.col("vec_id").alias("point_id"), F.col("vec_id").alias("row_no"),
                "label", F.size("embedding").alias("d"), f.alias("features"))
    )


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
LINEITEM_ORDER = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"] + LINEITEM_MEASURES


def lineitem_points(spark: SparkSession, base_dir: str, dataset: str = "lineitem") -> DataFrame:
    """Line items with all four measures finite as float64 points; repeated rows stay separate.

    The seeding order is kept as columns (no global sort): ``point_id`` is a unique id and
    seeds are taken by :data:`LINEITEM_ORDER`.
    """
    li = read_table(spark, base_dir, "lineitem")
    vec = F.array(*[F.col(c).cast("double") for c in LINEITEM_MEASURES])
    ok = F.lit(True)
    for c in LINEITEM_MEASURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.abs(F.col(c)) != F.lit(float("inf")))
    return li.filter(ok).select(
        F.lit(dataset).alias("dataset"), F.monotonically_increasing_id().alias("point_id"),
        F.lit(None).cast("bigint").alias("row_no"), F.lit(None).cast("int").alias("label"), F.lit(4).alias("d"),
        vec.alias("features"), *LINEITEM_ORDER)


@dataclass
class FitRun:
    prepared: PreparedPoints
    infos: list[DatasetInfo]
    seeds: dict[int, np.ndarray]
    seed_ids: dict[int, list[int]]
    fits: dict[int, lloyd.DatasetFit]
    seconds: float

    def name(self, g: int) -> str:
        return self.prepared.by_index()[g].name


def seed_arrays(spark: SparkSession, valid: DataFrame, prepared: PreparedPoints, init: str, seed: int = 42,
                order: list[str] | None = None):
    """Seeds per dataset index: first k rows (by ``order``, default row_no then point_id),
    k random rows, or k-means++."""
    infos = prepared.infos
    if init == "first":
        if order:
            seeding.check_k(infos)
            rows = seeding.top_k_per_dataset(spark, valid, infos, order + ["point_id"]).collect()
        else:
            rows = seeding.first_k_seeds(spark, valid, infos).collect()
        return seeding.seeds_to_arrays(rows, infos)
    if init == "random":
        rows = seeding.random_seeds(spark, valid, infos, seed).collect()
        return seeding.seeds_to_arrays(rows, infos)
    if init == "kmeans++":
        return seeding.kmeanspp_seeds(spark, prepared, seed)
    raise ValueError(f"unknown seeding {init!r}")


def run_fit(spark: SparkSession, valid: DataFrame, init: str = "first", options: FitOptions | None = None,
            requested_k: int | None = None, parallelism: int | None = None, seed: int = 42,
            state_dir: str | None = None, resume: bool = False, stop_after: int | None = None,
            infos: list[DatasetInfo] | None = None, prepared: PreparedPoints | None = None,
            order: list[str] | None = None) -> FitRun:
    """Seed and fit every dataset of ``valid``; the fit time excludes loading and seeding.

    ``valid`` is persisted while the profile, the fit's own narrow copy and the seeds are
    taken from it, so the scan and deduplication run once.
    """
    options = options or FitOptions()
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if infos is None:
            infos = collect_dataset_info(valid, requested_k)
        seeding.check_k(infos)
        if prepared is None:
            extra = ("h",) if init == "kmeans++" else ()
            source = seeding.with_seed_hash(valid, seed) if init == "kmeans++" else valid
            prepared = lloyd.prepare_points(spark, source, infos, parallelism, extra)
        seeds, ids = seed_arrays(spark, valid, prepared, init, seed, order)
    finally:
        valid.unpersist()
    t0 = time.perf_counter()
    fits = lloyd.fit(spark, prepared, seeds, options, state_dir=state_dir, resume=resume, stop_after=stop_after)
    return FitRun(prepared, infos, seeds, ids, fits, time.perf_counter() - t0)


def packed_points(spark: SparkSession, valid: DataFrame, infos: list[DatasetInfo]) -> PreparedPoints:
    """The points of all datasets in packed blocks, from which each dataset is loaded for fits of any seeding."""
    return lloyd.prepare_points(spark, seeding.with_seed_hash(valid, 42), infos, None, ("h",), packed=True)


def fit_each_alone(spark: SparkSession, valid: DataFrame, init: str, options: FitOptions, tasks: Iterable[int] = (0,),
                   infos: list[DatasetInfo] | None = None, meter: UsageMeter | None = None,
                   together: PreparedPoints | None = None) -> Iterator[tuple[int, lloyd.DatasetFit, float]]:
    """Fits one dataset after the other, each with every number of ``tasks`` at once (0: as many as can run).

    Yields the number of tasks, the fit and its wall seconds. A dataset is stored by itself first,
    so the clock runs while Spark works on its passes and on nothing else. Results are those of a
    fit of all datasets together. A ``meter`` holds the CPU time and memory of the fit just yielded.
    Points that the caller has persisted stay so; others are persisted for the time of the fits. The same
    goes for ``together``, what ``packed_points`` returns for them.
    """
    kept = valid.is_cached
    valid = valid if kept else valid.persist(StorageLevel.MEMORY_AND_DISK)
    infos = collect_dataset_info(valid) if infos is None else infos
    seeding.check_k(infos)
    packed = packed_points(spark, valid, infos) if together is None else together
    seeds, _ = seed_arrays(spark, valid, packed, init)
    options = replace(options, track_sse=False)
    for info in infos:
        if meter:
            meter.loading()
        stored = packed.only(info, spark, max(tasks))
        for n in tasks:
            own = stored.limited(n) if n else stored
            if meter:
                meter.started()
            began = time.perf_counter()
            fitted = lloyd.fit(spark, own, {info.index: seeds[info.index]}, options)[info.index]
            seconds = time.perf_counter() - began
            if meter:
                meter.stopped()
            yield n or own.workers(spark), fitted, seconds
        stored.release()
    if together is None:
        packed.release()
    if not kept:
        valid.unpersist()


def fit_table(spark: SparkSession, run: FitRun) -> DataFrame:
    """One row per dataset and cluster: final centroid, last-pass size, iterations, convergence."""
    rows = []
    for g, f in sorted(run.fits.items(), key=lambda t: t[1].info.name):
        for j in range(f.centroids.shape[0]):
            size = f.sizes[j] if f.sizes else 0
            rows.append((f.info.name, j, [float(x) for x in f.centroids[j]], int(size), int(f.iterations), bool(f.converged)))
    return spark.createDataFrame(rows, FIT_SCHEMA)


def final_assignment(spark: SparkSession, run: FitRun) -> DataFrame:
    """(point_id, dataset, cluster, sq_dist): every valid point against the final centroids.

    The fit's stored points are released; what is returned reads its source when it is used.
    """
    cents = {g: f.centroids for g, f in run.fits.items()}
    assigned = lloyd.transform(spark, run.prepared, cents)
    run.prepared.release()
    index = spark.createDataFrame([(i.name, i.index) for i in run.infos], "dataset STRING, ds INT")
    return assigned.join(F.broadcast(index), "ds").select("point_id", "dataset", "cluster", "sq_dist")


# ---------------------------------------------------------------- flagship and fits


def embeddings_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the embeddings (float64, first-k seeds, shift stop) and report each cluster's size."""
    run = run_fit(spark, embedding_points(spark, base_dir), "first", FitOptions(stop="shift"))
    (f,) = run.fits.values()
    run.prepared.release()
    rows = [(j, int(f.sizes[j])) for j in range(len(f.sizes))]
    return spark.createDataFrame(rows, "cluster INT, size BIGINT")


def fit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pass reassignments, largest shift and sizes of the embeddings fit."""
    run = run_fit(spark, embedding_points(spark, base_dir), "first", FitOptions(stop="shift", track_reassigned=True))
    (f,) = run.fits.values()
    run.prepared.release()
    rows = [(h["pass"], int(h["reassigned"]), float(h["max_shift"]), [int(s) for s in h["sizes"]], int(h["empty"])) for h in f.history]
    return spark.createDataFrame(rows, "pass INT, reassigned BIGINT, max_shift DOUBLE, sizes ARRAY<BIGINT>, empty INT")


HISTORY_SCHEMA = ("dataset STRING, pass INT, reassigned BIGINT, max_shift DOUBLE, sizes ARRAY<BIGINT>, empty INT, "
                  "sse DOUBLE")


def history_table(spark: SparkSession, run: FitRun) -> DataFrame:
    """One row per dataset and pass: reassigned points, largest shift, sizes, empty clusters, SSE."""
    rows = [(f.info.name, h["pass"], h["reassigned"], float(h["max_shift"]), [int(x) for x in h["sizes"]], int(h["empty"]),
             float(h["sse"])) for f in run.fits.values() for h in f.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def save_fit(spark: SparkSession, run: FitRun, out_dir: str) -> None:
    """Write the centroid table and the per-pass history of a fit under ``out_dir``."""
    fit_table(spark, run).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/centroids")
    history_table(spark, run).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/history")


def _variant_fit(spark, base_dir, variant: str, out_dir: str | None = None) -> DataFrame:
    init, options = VARIANTS[variant]
    if out_dir:
        options = FitOptions(options.stop, options.tol, options.empty, options.max_iter, track_reassigned=True)
    valid = blob_valid_points(spark, base_dir)
    run = run_fit(spark, valid, init, options)
    out = fit_table(spark, run)
    if out_dir:
        save_fit(spark, run, out_dir)
    run.prepared.release()
    return out


def fit_shift_stop(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset: float64 Lloyd from first-k seeds until no coordinate moves more than 1e-12.

    With ``out_dir``, the centroid table and the per-pass history are written there.
    """
    return _variant_fit(spark, base_dir, "first_shift", out_dir)


def fit_stable_stop(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset: first-k Lloyd until no point changes cluster and shift <= 1e-6.

    With ``out_dir``, the centroid table and the per-pass history are written there.
    """
    return _variant_fit(spark, base_dir, "first_stable", out_dir)


def fit_random_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: Lloyd from k random distinct points (seed 42), assignment-settled stop."""
    return _variant_fit(spark, base_dir, "random_stable")


def fit_kmeanspp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: Lloyd from k-means++ seeds, empty clusters relocated, variance-scaled stop."""
    return _variant_fit(spark, base_dir, "kmeanspp")


def lineitem_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items clustered on quantity, price, discount and tax (float64, first-k, k = 5)."""
    run = run_fit(spark, lineitem_points(spark, base_dir), "first", FitOptions(stop="shift"), requested_k=5,
                  order=LINEITEM_ORDER)
    (f,) = run.fits.values()
    rows = [(j, [float(x) for x in f.centroids[j]], int(f.sizes[j]), int(f.iterations), bool(f.converged)) for j in range(len(f.sizes))]
    run.prepared.release()
    return spark.createDataFrame(rows, "cluster INT, centroid ARRAY<DOUBLE>, size BIGINT, iterations INT, converged BOOLEAN")


def fit_and_transform(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the shift-stop model per dataset, then label every valid point with its final centroid.

    With ``out_dir``, the assignments are written there partitioned by dataset.
    """
    run = run_fit(spark, blob_valid_points(spark, base_dir), "first", FitOptions(stop="shift"))
    assigned = final_assignment(spark, run)
    if out_dir:
        assigned.write.mode("overwrite").partitionBy("dataset").parquet(out_dir)
        return spark.read.schema(assigned.schema).parquet(out_dir).select(*assigned.columns)
    return assigned


def fit_assignment_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the shift-stop fit's final assignment partitioned by dataset, and count what the table holds.

    Returns rows, distinct points and cluster sizes per dataset, from the written table. Without
    ``out_dir`` it lies in a new folder under the checkpoint folder.
    """
    run = run_fit(spark, blob_valid_points(spark, base_dir), "first", FitOptions(stop="shift"))
    path = out_dir or scratch_path(spark, "assignments")
    assigned = final_assignment(spark, run)
    assigned.write.mode("overwrite").partitionBy("dataset").parquet(path)
    table = spark.read.schema(assigned.schema).parquet(path)
    k = spark.createDataFrame([(i.name, i.k) for i in run.infos], "dataset STRING, k INT")
    sizes = table.groupBy("dataset", "cluster").agg(F.count(F.lit(1)).alias("c")).groupBy("dataset").agg(
        F.sum("c").alias("row_count"), F.map_from_entries(F.collect_list(F.struct("cluster", "c"))).alias("by_cluster"))
    ids = table.groupBy("dataset").agg(F.count_distinct("point_id").alias("distinct_points"))
    each = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda j: F.coalesce(F.col("by_cluster")[j], F.lit(0).cast("bigint")))
    return sizes.join(ids, "dataset").join(F.broadcast(k), "dataset").select("dataset", "row_count", "distinct_points", each.alias("sizes"))


def fit_pass_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds, reassigned points and centroid shift of every pass of the shift-stop fit, per dataset.

    Every dataset is fitted by itself, so a pass takes what it takes for that dataset alone.
    Shifts within the fit's tolerance are 0.
    """
    options = FitOptions(stop="shift", track_reassigned=True)
    fits = [f for _, f, _ in fit_each_alone(spark, blob_valid_points(spark, base_dir), "first", options)]
    rows = [(f.info.name, h["pass"], float(h["seconds"]), h["reassigned"], h["max_shift"] if h["max_shift"] > options.tolerance() else 0.0)
            for f in fits for h in f.history]
    return spark.createDataFrame(rows, "dataset STRING, pass INT, seconds DOUBLE, reassigned BIGINT, max_shift DOUBLE")


def cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of every cluster of the shift-stop fit: every point against every other.

    It is near 1 where a cluster lies apart and below 0 where its points are closer to another
    one. Null for a dataset with a single cluster in use.
    """
    run = run_fit(spark, blob_valid_points(spark, base_dir), "first", FitOptions(stop="shift"))
    scored = lloyd.silhouettes(spark, run.prepared, {g: f.centroids for g, f in run.fits.items()})
    means = scored.groupBy("ds", "cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("sq_dist").alias("silhouette")).collect()
    run.prepared.release()
    return spark.createDataFrame([(run.name(r["ds"]), r["cluster"], r["size"], r["silhouette"]) for r in means],
                                 "dataset STRING, cluster INT, size BIGINT, silhouette DOUBLE")


def within_cluster_sse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of squared distances of points to their nearest final centroid, per dataset."""
    run = run_fit(spark, blob_valid_points(spark, base_dir), "first", FitOptions(stop="shift"))
    ev = lloyd.evaluate(spark, run.prepared, {g: f.centroids for g, f in run.fits.items()})
    rows = []
    for g, st in ev.items():
        i = run.prepared.by_index()[g]
        n = int(st.counts.sum())
        rows.append((i.name, n, i.k, float(st.sse), float(st.sse) / n if n else None, int((st.counts == 0).sum())))
    run.prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, n BIGINT, k INT, sse DOUBLE, mean_sq_dist DOUBLE, empty_clusters INT")


def first_rows(spark: SparkSession, valid: DataFrame, infos: list[DatasetInfo], k_max: int) -> dict[int, np.ndarray]:
    """The first min(k_max, n) valid points of each dataset by row_no, as matrices by dataset index."""
    capped = [DatasetInfo(i.index, i.name, i.n, i.d, min(k_max, i.n), i.n_labels, i.max_abs) for i in infos]
    rows = seeding.top_k_per_dataset(spark, valid, capped, ["row_no", "point_id"]).collect()
    return seeding.seeds_to_arrays(rows, capped)[0]


def k_sweep_elbow(spark: SparkSession, base_dir: str, k_values=range(1, 13)) -> DataFrame:
    """For each dataset and k in 1..12: shift-stop fit from the first k points, then the SSE
    against the final centroids. All (dataset, k) models share each pass over the points."""
    valid = blob_valid_points(spark, base_dir)
    infos = collect_dataset_info(valid)
    prepared = lloyd.prepare_points(spark, valid, infos)
    ks = sorted(k_values)
    heads = first_rows(spark, valid, infos, max(ks))
    n_ds = len(infos)
    seeds, model_ds, model_k = {}, {}, {}
    for i in infos:
        for t, k in enumerate(ks):
            if k <= i.n:
                m = i.index + n_ds * t
                seeds[m], model_ds[m], model_k[m] = heads[i.index][:k], i.index, k
    fits = lloyd.fit(spark, prepared, seeds, FitOptions(stop="shift"), model_ds=model_ds)
    ev = lloyd.evaluate(spark, prepared, {m: f.centroids for m, f in fits.items()}, model_ds=model_ds)
    base = {model_ds[m]: ev[m].sse for m in fits if model_k[m] == 1}
    rows = []
    for m, f in fits.items():
        sse = float(ev[m].sse)
        b = base.get(model_ds[m])
        rows.append((f.info.name, model_k[m], int(f.iterations), bool(f.converged), sse, sse / b if b else None))
    prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, k INT, iterations INT, converged BOOLEAN, sse DOUBLE, sse_ratio DOUBLE")


def label_cluster_contingency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generating labels cross-counted against final clusters of the shift-stop fit."""
    valid = blob_valid_points(spark, base_dir)
    run = run_fit(spark, valid, "first", FitOptions(stop="shift"))
    assigned = final_assignment(spark, run)
    return (
        assigned.join(valid.select("point_id", "label"), "point_id")
        .groupBy("dataset", "label", "cluster").agg(F.count(F.lit(1)).alias("n"))
    )


def cluster_purity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of labelled points whose cluster's majority label (ties to the smallest) is their own."""
    cont = label_cluster_contingency(spark, base_dir).filter(F.col("label").isNotNull())
    majority = cont.groupBy("dataset", "cluster").agg(
        F.min_by("label", F.struct((-F.col("n")).alias("neg_n"), F.col("label"))).alias("major"))
    return (
        cont.join(majority, ["dataset", "cluster"])
        .groupBy("dataset")
        .agg(F.sum("n").alias("labelled"), F.sum(F.when(F.col("label") == F.col("major"), F.col("n")).otherwise(0)).alias("matched"))
        .withColumn("purity", F.col("matched") / F.col("labelled"))
        .select("dataset", F.col("labelled").cast("bigint"), F.col("matched").cast("bigint"), "purity")
    )


def cluster_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points farther from their final centroid than the exact 99th percentile of their dataset.

    The threshold is the value at rank ceil(0.99 n), found from counts over ranges of distances,
    so no dataset has to fit in one task.
    """
    run = run_fit(spark, blob_valid_points(spark, base_dir), "first", FitOptions(stop="shift"))
    assigned = final_assignment(spark, run)
    counts = {i.name: i.n for i in run.infos}
    ranks = spark.createDataFrame([(name, int(-(-99 * n // 100))) for name, n in counts.items()], "dataset STRING, r BIGINT")
    thresholds = exact_rank_values(assigned, "dataset", "sq_dist", ranks)
    return (
        assigned.join(F.broadcast(thresholds), "dataset")
        .filter(F.col("sq_dist") > F.col("threshold"))
        .select("point_id", "dataset", "cluster", "sq_dist", "threshold")
    )


# ---------------------------------------------------------------- seeds and one pass


def _seed_frame(spark: SparkSession, infos: list[DatasetInfo], seeds: dict[int, np.ndarray], ids: dict[int, list[int]]) -> DataFrame:
    by_index = {i.index: i for i in infos}
    rows = [(by_index[g].name, j, int(ids[g][j]), [float(x) for x in c[j]]) for g, c in seeds.items() for j in range(c.shape[0])]
    return spark.createDataFrame(rows, "dataset STRING, cluster INT, point_id BIGINT, centroid ARRAY<DOUBLE>")


def first_k_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid i of each dataset = the valid point with the (i+1)-th smallest row_no."""
    valid = blob_valid_points(spark, base_dir)
    return seeding.first_k_seeds(spark, valid, collect_dataset_info(valid))


def random_seeds(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """k distinct valid points per dataset drawn uniformly with a fixed seed."""
    valid = blob_valid_points(spark, base_dir)
    return seeding.random_seeds(spark, valid, collect_dataset_info(valid), seed)


def kmeanspp_seeds(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """k-means++ seeds per dataset (squared-distance weighted draws, best of several candidates)."""
    valid = blob_valid_points(spark, base_dir)
    infos = collect_dataset_info(valid)
    prepared = lloyd.prepare_points(spark, seeding.with_seed_hash(valid, seed), infos, extra_cols=("h",))
    seeds, ids = seeding.kmeanspp_seeds(spark, prepared, seed)
    out = _seed_frame(spark, infos, seeds, ids)
    prepared.release()
    return out


def _against_first_rows(spark: SparkSession, valid: DataFrame, make_kernel, k: int | None = None, order: list[str] | None = None) -> DataFrame:
    """``make_kernel``'s rows for every point against the first k points of its dataset."""
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        infos = [replace(i, k=min(i.k, i.n)) if k else i for i in collect_dataset_info(valid, k)]
        rows = seeding.top_k_per_dataset(spark, valid, infos, order) if order else seeding.first_k_seeds(spark, valid, infos)
        seeds, _ = seeding.seeds_to_arrays(rows.collect(), infos)
    finally:
        valid.unpersist()
    points = PreparedPoints(lloyd.indexed_points(spark, valid, infos), infos)
    names = spark.createDataFrame([(i.name, i.index) for i in infos], "dataset STRING, ds INT")
    return lloyd.transform(spark, points, seeds, make_kernel).join(F.broadcast(names), "ds").select("point_id", "dataset", "cluster", "sq_dist")


def nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid point's nearest first-k seed (ties to the lowest index) and its squared distance."""
    return _against_first_rows(spark, blob_valid_points(spark, base_dir), K.assign_kernel)


def squared_distance_to_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared distance from every valid point to every first-k seed of its dataset."""
    return _against_first_rows(spark, blob_valid_points(spark, base_dir), K.distance_kernel)


def centroid_distances(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Euclidean distance from every embedding to each of the k embeddings with the smallest vec_id."""
    found = _against_first_rows(spark, embedding_points(spark, base_dir), K.distance_kernel, k, ["point_id"])
    return found.select(F.col("point_id").alias("vec_id"), "cluster", F.sqrt("sq_dist").alias("dist"))


def _one_pass(spark, base_dir):
    """First-k seeds, then one assignment pass with exact per-cluster statistics."""
    valid = blob_valid_points(spark, base_dir)
    infos = collect_dataset_info(valid)
    prepared = lloyd.prepare_points(spark, valid, infos)
    seeds, ids = seed_arrays(spark, valid, prepared, "first")
    stats = lloyd.evaluate(spark, prepared, seeds)
    return prepared, infos, seeds, stats


def cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and non-empty cluster: points assigned to the nearest seed and their exact float64 sums."""
    prepared, infos, seeds, stats = _one_pass(spark, base_dir)
    rows = []
    for g, st in stats.items():
        i = prepared.by_index()[g]
        e = K.value_exponent(i.max_abs)
        for j, n in enumerate(st.counts):
            if n > 0:
                sums = [lloyd.exact_to_float(s, e) for s in st.sums[j]]
                rows.append((i.name, j, int(n), sums))
    prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, cluster INT, n BIGINT, sums ARRAY<DOUBLE>")


def _updated(prepared, seeds, stats):
    out = {}
    for g, st in stats.items():
        e = K.value_exponent(prepared.by_index()[g].max_abs)
        out[g] = lloyd.means(st, seeds[g], e)
    return out


def centroid_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after one pass: mean of assigned points; an empty cluster keeps its seed."""
    prepared, infos, seeds, stats = _one_pass(spark, base_dir)
    new = _updated(prepared, seeds, stats)
    rows = [(prepared.by_index()[g].name, j, int(stats[g].counts[j]), [float(x) for x in c[j]])
            for g, c in new.items() for j in range(c.shape[0])]
    prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, cluster INT, n BIGINT, centroid ARRAY<DOUBLE>")


def centroid_shift(spark: SparkSession, base_dir: str, tol: float = 1e-12) -> DataFrame:
    """Largest absolute coordinate change between seeds and once-updated centroids, per dataset."""
    prepared, infos, seeds, stats = _one_pass(spark, base_dir)
    new = _updated(prepared, seeds, stats)
    rows = []
    for g, c in new.items():
        shift = float(np.abs(c - seeds[g]).max()) if c.size else 0.0
        rows.append((prepared.by_index()[g].name, shift, shift > tol))
    prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, max_shift DOUBLE, moved BOOLEAN")


def reassignment_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose nearest centroid differs between the seeds and the once-updated centroids."""
    prepared, infos, seeds, stats = _one_pass(spark, base_dir)
    new = _updated(prepared, seeds, stats)
    moved = lloyd.evaluate(spark, prepared, new, previous=seeds)
    rows = [(prepared.by_index()[g].name, int(st.counts.sum()), int(st.moved.sum())) for g, st in moved.items()]
    prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, n BIGINT, reassigned BIGINT")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some of the jobs above return, used by the tests.

FIRST_K_SEEDS_QUERY_SQL = FIRST_K_SEEDS_SQL

SQUARED_DISTANCE_TO_SEEDS_SQL = SEED_DISTANCES_SQL

NEAREST_CENTROID_SQL = f"""
SELECT point_id, dataset, cluster, sq_dist FROM ({SEED_DISTANCES_SQL})
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, cluster) = 1
"""

CENTROID_DISTANCES_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f FROM embeddings WHERE embedding IS NOT NULL),
c AS (SELECT CAST(row_number() OVER (ORDER BY vec_id) - 1 AS INTEGER) AS cluster, f AS centroid FROM e
      QUALIFY row_number() OVER (ORDER BY vec_id) <= 10)
SELECT e.vec_id, c.cluster,
       sqrt(list_reduce(list_transform(range(1, len(e.f) + 1), lambda i: (e.f[i] - c.centroid[i]) * (e.f[i] - c.centroid[i])),
                        lambda a, b: a + b)) AS dist
FROM e CROSS JOIN c
"""


def _unrolled_lloyd_ctes(passes: int = 20) -> str:
    """DuckDB CTEs for the first-k shift-stop fit of the embeddings, one block per pass.

    a<t>: assignment in pass t (squared distance summed in dimension order, ties to the lowest
    cluster); c<t>: centroids after pass t (empty clusters keep theirs); s<t>: largest
    coordinate change; z<t>: cluster sizes.
    """
    sq = ("list_reduce(list_transform(range(1, len(e.f) + 1), lambda i: (e.f[i] - c.c[i]) * (e.f[i] - c.c[i])), "
          "lambda x, y: x + y)")
    parts = ["""e AS MATERIALIZED (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f FROM embeddings
      WHERE embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))),
k AS (SELECT CASE WHEN count(DISTINCT label) > 0 THEN count(DISTINCT label) ELSE 5 END AS k
      FROM embeddings WHERE embedding IS NOT NULL),
c0 AS MATERIALIZED (SELECT CAST(row_number() OVER (ORDER BY vec_id) - 1 AS INTEGER) AS cluster, f AS c FROM e
      QUALIFY row_number() OVER (ORDER BY vec_id) <= (SELECT k FROM k))"""]
    for t in range(1, passes + 1):
        p = t - 1
        parts.append(f"""a{t} AS MATERIALIZED (SELECT vec_id, cluster FROM (
      SELECT e.vec_id, c.cluster, {sq} AS sq FROM e CROSS JOIN c{p} c)
      QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sq, cluster) = 1),
m{t} AS MATERIALIZED (SELECT cluster, list(x ORDER BY i) AS c FROM (
      SELECT cluster, i, fsum(x) / count(*) AS x FROM (
        SELECT a.cluster, unnest(range(1, len(e.f) + 1)) AS i, unnest(e.f) AS x FROM a{t} a JOIN e USING (vec_id))
      GROUP BY cluster, i) GROUP BY cluster),
c{t} AS MATERIALIZED (SELECT o.cluster, coalesce(m.c, o.c) AS c FROM c{p} o LEFT JOIN m{t} m USING (cluster)),
s{t} AS (SELECT {t} AS pass, max(list_reduce(list_transform(range(1, len(o.c) + 1), lambda i: abs(n.c[i] - o.c[i])),
      lambda x, y: greatest(x, y))) AS shift FROM c{p} o JOIN c{t} n USING (cluster)),
z{t} AS (SELECT {t} AS pass, c.cluster, count(a.vec_id) AS size FROM c0 c LEFT JOIN a{t} a USING (cluster) GROUP BY c.cluster),
r{t} AS (SELECT {t} AS pass, count(*) FILTER (WHERE {'TRUE' if t == 1 else f'b.cluster <> a.cluster'}) AS reassigned
      FROM a{t} a {'' if t == 1 else f'JOIN a{p} b USING (vec_id)'})""")
    union = lambda name: " UNION ALL ".join(f"SELECT * FROM {name}{t}" for t in range(1, passes + 1))
    parts.append(f"""shifts AS ({union('s')}),
sizes AS ({union('z')}),
moves AS ({union('r')}),
stop AS (SELECT coalesce(min(pass) FILTER (WHERE shift <= 1e-12), {passes}) AS t FROM shifts)""")
    return "WITH " + ",\n".join(parts)


# The flagship fit stated as 20 unrolled passes over the embeddings.
EMBEDDINGS_CLUSTER_SIZES_SQL = _unrolled_lloyd_ctes() + """
SELECT cluster, size FROM sizes WHERE pass = (SELECT t FROM stop)
"""

FIT_HISTORY_SQL = _unrolled_lloyd_ctes() + """
SELECT CAST(s.pass AS INTEGER) AS pass, r.reassigned, s.shift AS max_shift,
       (SELECT list(size ORDER BY cluster) FROM sizes z WHERE z.pass = s.pass) AS sizes,
       CAST((SELECT count(*) FILTER (WHERE size = 0) FROM sizes z WHERE z.pass = s.pass) AS INTEGER) AS empty
FROM shifts s JOIN moves r USING (pass) WHERE s.pass <= (SELECT t FROM stop)
"""


def unrolled_lloyd_ctes(passes: int = 20, valid_sql: str | None = None, seeds_sql: str | None = None) -> str:
    """DuckDB CTEs for per-dataset first-k Lloyd passes over the valid stored points.

    a<t>: assignment in pass t with its squared distance; c<t>: centroids after pass t (empty
    clusters keep theirs); s<t>: largest coordinate change per dataset; z<t>: sizes;
    r<t>: points whose cluster differs from pass t-1 (t >= 2). ``cents``, ``shifts``,
    ``sizes`` and ``moves`` collect every pass.
    """
    sq = ("list_reduce(list_transform(range(1, len(v.f) + 1), lambda i: (v.f[i] - c.c[i]) * (v.f[i] - c.c[i])), "
          "lambda x, y: x + y)")
    parts = [f"""valid AS MATERIALIZED ({valid_sql or VALID_POINTS_SQL}),
c0 AS MATERIALIZED (SELECT dataset, cluster, centroid AS c FROM ({seeds_sql or FIRST_K_SEEDS_SQL}))"""]
    for t in range(1, passes + 1):
        p = t - 1
        parts.append(f"""a{t} AS MATERIALIZED (SELECT point_id, dataset, cluster, sq FROM (
      SELECT v.point_id, v.dataset, c.cluster, {sq} AS sq FROM valid v JOIN c{p} c ON v.dataset = c.dataset)
      QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster) = 1),
m{t} AS MATERIALIZED (SELECT dataset, cluster, list(x ORDER BY i) AS c FROM (
      SELECT dataset, cluster, i, fsum(x) / count(*) AS x FROM (
        SELECT a.dataset, a.cluster, unnest(range(1, len(v.f) + 1)) AS i, unnest(v.f) AS x
        FROM a{t} a JOIN valid v ON v.point_id = a.point_id)
      GROUP BY dataset, cluster, i) GROUP BY dataset, cluster),
c{t} AS MATERIALIZED (SELECT o.dataset, o.cluster, coalesce(m.c, o.c) AS c
      FROM c{p} o LEFT JOIN m{t} m ON m.dataset = o.dataset AND m.cluster = o.cluster),
s{t} AS (SELECT {t} AS pass, o.dataset, max(list_reduce(list_transform(range(1, len(o.c) + 1),
      lambda i: abs(n.c[i] - o.c[i])), lambda x, y: greatest(x, y))) AS shift
      FROM c{p} o JOIN c{t} n ON n.dataset = o.dataset AND n.cluster = o.cluster GROUP BY o.dataset),
z{t} AS (SELECT {t} AS pass, c.dataset, c.cluster, count(a.point_id) AS size
      FROM c0 c LEFT JOIN a{t} a ON a.dataset = c.dataset AND a.cluster = c.cluster GROUP BY c.dataset, c.cluster),
w{t} AS (SELECT {t} AS pass, dataset, cluster, c FROM c{t})""" + ("" if t == 1 else f""",
r{t} AS (SELECT {t} AS pass, a.dataset, count(*) FILTER (WHERE b.cluster <> a.cluster) AS reassigned
      FROM a{t} a JOIN a{p} b ON a.point_id = b.point_id GROUP BY a.dataset)"""))
    union = lambda name, first=1: " UNION ALL ".join(f"SELECT * FROM {name}{t}" for t in range(first, passes + 1))
    parts.append(f"""cents AS ({union('w')}),
shifts AS ({union('s')}),
sizes AS ({union('z')})""" + ("" if passes < 2 else f""",
moves AS ({union('r', 2)})"""))
    return "WITH " + ",\n".join(parts)


SHIFT_STOP_CTES = """,
stop AS (SELECT dataset, coalesce(min(pass) FILTER (WHERE shift <= 1e-12), {passes}) AS t FROM shifts GROUP BY dataset),
final AS (SELECT c.dataset, c.cluster, c.c FROM stop st JOIN cents c ON c.dataset = st.dataset AND c.pass = st.t),
labelled AS (SELECT point_id, dataset, cluster, sq FROM (
      SELECT v.point_id, v.dataset, c.cluster, list_reduce(list_transform(range(1, len(v.f) + 1),
             lambda i: (v.f[i] - c.c[i]) * (v.f[i] - c.c[i])), lambda x, y: x + y) AS sq
      FROM valid v JOIN final c ON v.dataset = c.dataset)
      QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster) = 1)
"""

_FIT_ROWS = """
SELECT c.dataset, c.cluster, c.c AS centroid, z.size, CAST(st.t AS INTEGER) AS iterations, {converged} AS converged
FROM stop st JOIN cents c ON c.dataset = st.dataset AND c.pass = st.t
JOIN sizes z ON z.dataset = c.dataset AND z.cluster = c.cluster AND z.pass = st.t
JOIN shifts sh ON sh.dataset = st.dataset AND sh.pass = st.t
LEFT JOIN moves mv ON mv.dataset = st.dataset AND mv.pass = st.t
"""

FIT_SHIFT_STOP_SQL = (unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20)
                      + _FIT_ROWS.format(converged="sh.shift <= 1e-12"))

FIT_STABLE_STOP_SQL = unrolled_lloyd_ctes() + """,
stop AS (SELECT s.dataset, coalesce(min(s.pass) FILTER (WHERE s.pass >= 2 AND m.reassigned = 0 AND s.shift <= 1e-6), 20) AS t
         FROM shifts s LEFT JOIN moves m ON m.dataset = s.dataset AND m.pass = s.pass GROUP BY s.dataset)
""" + _FIT_ROWS.format(converged="(st.t >= 2 AND mv.reassigned = 0 AND sh.shift <= 1e-6)")

FIT_AND_TRANSFORM_SQL = unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20) + """
SELECT point_id, dataset, cluster, sq AS sq_dist FROM labelled
"""

FIT_ASSIGNMENT_TABLE_SQL = unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20) + """
SELECT dataset, CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n) AS BIGINT) AS distinct_points, list(n ORDER BY cluster) AS sizes
FROM (SELECT f.dataset, f.cluster, count(l.point_id) AS n
      FROM final f LEFT JOIN labelled l ON l.dataset = f.dataset AND l.cluster = f.cluster GROUP BY f.dataset, f.cluster)
GROUP BY dataset
"""

WITHIN_CLUSTER_SSE_SQL = unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20) + """
SELECT l.dataset, count(*) AS n, any_value(k.k) AS k, sum(l.sq) AS sse, sum(l.sq) / count(*) AS mean_sq_dist,
       CAST(any_value(k.k) - count(DISTINCT l.cluster) AS INTEGER) AS empty_clusters
FROM labelled l JOIN (SELECT dataset, CAST(count(*) AS INTEGER) AS k FROM final GROUP BY dataset) k ON k.dataset = l.dataset
GROUP BY l.dataset
"""

LABEL_CLUSTER_CONTINGENCY_SQL = unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20) + """
SELECT l.dataset, v.label, l.cluster, count(*) AS n FROM labelled l JOIN valid v ON v.point_id = l.point_id
GROUP BY l.dataset, v.label, l.cluster
"""

CLUSTER_PURITY_SQL = unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20) + """,
cont AS (SELECT l.dataset, v.label, l.cluster, count(*) AS n FROM labelled l JOIN valid v ON v.point_id = l.point_id
         WHERE v.label IS NOT NULL GROUP BY l.dataset, v.label, l.cluster),
major AS (SELECT dataset, cluster, label AS major FROM cont
          QUALIFY row_number() OVER (PARTITION BY dataset, cluster ORDER BY n DESC, label) = 1)
SELECT c.dataset, sum(c.n) AS labelled, sum(CASE WHEN c.label = m.major THEN c.n ELSE 0 END) AS matched,
       sum(CASE WHEN c.label = m.major THEN c.n ELSE 0 END) / sum(c.n) AS purity
FROM cont c JOIN major m ON m.dataset = c.dataset AND m.cluster = c.cluster GROUP BY c.dataset
"""

CLUSTER_OUTLIERS_SQL = unrolled_lloyd_ctes() + SHIFT_STOP_CTES.format(passes=20) + """,
ranked AS (SELECT dataset, sq, row_number() OVER (PARTITION BY dataset ORDER BY sq) AS rn,
                  count(*) OVER (PARTITION BY dataset) AS n FROM labelled),
thr AS (SELECT dataset, sq AS threshold FROM ranked WHERE rn = CAST(ceil(0.99 * n) AS BIGINT))
SELECT l.point_id, l.dataset, l.cluster, l.sq AS sq_dist, t.threshold FROM labelled l JOIN thr t ON t.dataset = l.dataset
WHERE l.sq > t.threshold
"""

CLUSTER_STATS_SQL = unrolled_lloyd_ctes(1) + """
SELECT dataset, cluster, any_value(c.n) AS n, list(s ORDER BY i) AS sums FROM (
  SELECT a.dataset, a.cluster, i, fsum(x) AS s FROM (
    SELECT a.dataset, a.cluster, a.point_id, unnest(range(1, len(v.f) + 1)) AS i, unnest(v.f) AS x
    FROM a1 a JOIN valid v ON v.point_id = a.point_id) a
  GROUP BY a.dataset, a.cluster, i) s
JOIN (SELECT dataset, cluster, count(*) AS n FROM a1 GROUP BY dataset, cluster) c USING (dataset, cluster)
GROUP BY dataset, cluster
"""

CENTROID_UPDATE_SQL = unrolled_lloyd_ctes(1) + """
SELECT c.dataset, c.cluster, z.size AS n, c.c AS centroid
FROM c1 c JOIN z1 z ON z.dataset = c.dataset AND z.cluster = c.cluster
"""

CENTROID_SHIFT_SQL = unrolled_lloyd_ctes(1) + """
SELECT dataset, shift AS max_shift, shift > 1e-12 AS moved FROM s1
"""

REASSIGNMENT_COUNT_SQL = unrolled_lloyd_ctes(2) + """
SELECT r.dataset, n.n, r.reassigned FROM r2 r JOIN (SELECT dataset, count(*) AS n FROM valid GROUP BY dataset) n
ON n.dataset = r.dataset
"""

_LINEITEM_POINTS_SQL = """
SELECT 'lineitem' AS dataset, row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity,
       l_extendedprice, l_discount, l_tax) AS point_id, 0 AS row_no, CAST(NULL AS INTEGER) AS label, 4 AS d,
       [CAST(l_quantity AS DOUBLE), CAST(l_extendedprice AS DOUBLE), CAST(l_discount AS DOUBLE), CAST(l_tax AS DOUBLE)] AS f
FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
"""
_LINEITEM_SEEDS_SQL = f"""
SELECT dataset, CAST(point_id - 1 AS INTEGER) AS cluster, point_id, f AS centroid FROM ({_LINEITEM_POINTS_SQL})
WHERE point_id <= 5
"""

LINEITEM_KMEANS_SQL = unrolled_lloyd_ctes(20, _LINEITEM_POINTS_SQL, _LINEITEM_SEEDS_SQL) + """,
stop AS (SELECT dataset, coalesce(min(pass) FILTER (WHERE shift <= 1e-12), 20) AS t FROM shifts GROUP BY dataset)
SELECT c.cluster, c.c AS centroid, z.size, CAST(st.t AS INTEGER) AS iterations, sh.shift <= 1e-12 AS converged
FROM stop st JOIN cents c ON c.dataset = st.dataset AND c.pass = st.t
JOIN sizes z ON z.dataset = c.dataset AND z.cluster = c.cluster AND z.pass = st.t
JOIN shifts sh ON sh.dataset = st.dataset AND sh.pass = st.t
"""

# The k sweep: every (dataset, k) pair is its own point set; keys join the name and k with a
# unit-separator character.
_SWEEP_POINTS_SQL = f"""
SELECT v.dataset || chr(31) || CAST(k.k AS VARCHAR) AS dataset, v.point_id * 16 + k.k AS point_id, v.row_no, v.label, v.d, v.f
FROM ({VALID_POINTS_SQL}) v JOIN (SELECT dataset, count(*) AS n FROM ({VALID_POINTS_SQL}) GROUP BY dataset) c
  ON c.dataset = v.dataset
CROSS JOIN range(1, 13) k(k) WHERE k.k <= c.n
"""
_SWEEP_SEEDS_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_no, point_id) AS rn FROM v),
c AS (SELECT dataset, count(*) AS n FROM v GROUP BY dataset)
SELECT r.dataset || chr(31) || CAST(k.k AS VARCHAR) AS dataset, CAST(r.rn - 1 AS INTEGER) AS cluster, r.point_id, r.f AS centroid
FROM r JOIN c ON c.dataset = r.dataset CROSS JOIN range(1, 13) k(k) WHERE r.rn <= k.k AND k.k <= c.n
"""

K_SWEEP_ELBOW_SQL = unrolled_lloyd_ctes(20, _SWEEP_POINTS_SQL, _SWEEP_SEEDS_SQL) + SHIFT_STOP_CTES.format(passes=20) + """,
per AS (SELECT l.dataset AS key, sum(l.sq) AS sse FROM labelled l GROUP BY l.dataset),
runs AS (SELECT st.dataset AS key, st.t, sh.shift FROM stop st JOIN shifts sh ON sh.dataset = st.dataset AND sh.pass = st.t)
SELECT split_part(p.key, chr(31), 1) AS dataset, CAST(split_part(p.key, chr(31), 2) AS INTEGER) AS k,
       CAST(r.t AS INTEGER) AS iterations, r.shift <= 1e-12 AS converged, p.sse,
       p.sse / (SELECT b.sse FROM per b WHERE b.key = split_part(p.key, chr(31), 1) || chr(31) || '1') AS sse_ratio
FROM per p JOIN runs r ON r.key = p.key
"""
