"""Benchmark jobs: fit every dataset with one variant and report run rows like the results CSV.

A run row gives the algorithm, dataset, tier, points, dimensions, k, parallelism, fit seconds
(excluding loading and seeding), speedup against the latest serial baseline, throughput
(points / seconds) and iterations. Datasets are fitted one after the other, so that the seconds are
the wall time of each fit by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.tiers import NO_TIER, tier_of
from lloydkit.operators import lloyd
from lloydkit.operators import runs as R
from lloydkit.operators import seeding
from lloydkit.operators.lloyd import FitOptions, PreparedPoints
from lloydkit.operators.points import DatasetInfo, collect_dataset_info
from lloydkit.operators.usage import UsageMeter
from lloydkit.plans.clustering import (
    VARIANTS, blob_valid_points, embedding_points, fit_each_alone, fit_table, packed_points, run_fit)
from lloydkit.session import scratch_path
from lloydkit.sources.results_csv import MISSING, export_columns, read_results_csv, write_results_csv
from lloydkit.sources.tables import read_table

RUN_SCHEMA = (
    "algorithm_version STRING, dataset_file_name STRING, number_of_points BIGINT, dimensions INT, "
    "number_of_clusters INT, threads_used INT, execution_time_seconds DOUBLE, convergence_iterations INT"
)
RUN_COLUMNS = [
    "algorithm_version", "dataset_file_name", "dataset_tier", "number_of_points", "dimensions", "number_of_clusters",
    "threads_used", "execution_time_seconds", "speedup", "throughput_points_per_second", "convergence_iterations", "status",
]
ALGORITHM_OF = {
    "first_shift": "Serial Baseline",
    "threaded": "Naive Parallelism",
    "first_stable": "Optimized Parallelism",
    "random_stable": "PyTorch K-Means",
    "kmeanspp": "Scikit-Learn K-Means",
}
THREAD_COUNTS = (1, 2, 4, 8)


def _run_rows(spark, valid: DataFrame, variant: str, algorithm: str, threads=(0,), infos=None, together=None) -> list[tuple]:
    """One row for each dataset and number of tasks at once (0: as many as can run)."""
    init, options = VARIANTS[variant]
    return [(algorithm, f.info.name, f.info.n, f.info.d, f.info.k, n, round(seconds, 6), int(f.iterations))
            for n, f, seconds in fit_each_alone(spark, valid, init, options, threads, infos, together=together)]


def _finish(spark: SparkSession, rows: list[tuple], baselines: DataFrame | None, measured: tuple[str, ...] = ()) -> DataFrame:
    """Run rows with tier, speedup, throughput and status. ``measured`` names further numbers at their end."""
    df = spark.createDataFrame(rows, RUN_SCHEMA + "".join(f", {c} DOUBLE" for c in measured)).withColumn("seconds", F.col("execution_time_seconds"))
    if baselines is None:
        df = df.withColumn("speedup", F.lit(None).cast("double"))
    else:
        df = R.with_speedup(df, baselines)
    return df.select(
        "algorithm_version", "dataset_file_name", tier_of(F.col("dataset_file_name")).alias("dataset_tier"),
        "number_of_points", "dimensions", "number_of_clusters", "threads_used", "execution_time_seconds", "speedup",
        R.throughput(F.col("number_of_points"), F.col("seconds")).alias("throughput_points_per_second"),
        "convergence_iterations", F.lit(R.SUCCESS).alias("status"), *measured)


def _catalog_points(spark, base_dir):
    """Valid points of datasets listed in the catalog (the validation already drops the rest)."""
    return blob_valid_points(spark, base_dir)


def _baselines(spark, base_dir, baselines_dir: str | None = None) -> DataFrame:
    """Latest serial times from the results table and, as later rows, from a results folder."""
    columns = ["algorithm_version", "dataset_file_name", "execution_time_seconds", "status", "run_seq"]
    results = read_table(spark, base_dir, "run_results")
    if baselines_dir:
        written = read_results_csv(spark, baselines_dir).withColumn("run_seq", F.lit(2**62))
        results = results.select(*columns).unionByName(written.select(*columns))
    return R.baseline_times(results, "last")


def _record(rows: DataFrame, results_dir: str | None, replace: bool = False) -> DataFrame:
    """Append (or replace) run rows in a results folder when one is given."""
    if results_dir:
        rows = rows.persist()
        (replace_results if replace else append_results)(rows, results_dir)
    return rows


def serial_benchmark(spark: SparkSession, base_dir: str, results_dir: str | None = None, valid: DataFrame | None = None,
                     infos: list[DatasetInfo] | None = None, together: PreparedPoints | None = None) -> DataFrame:
    """float64 first-k Lloyd (shift stop) on every catalog dataset: one 'Serial Baseline' row each.
    With ``results_dir`` the rows are appended to that results folder. ``valid``, ``infos`` and
    ``together`` are the catalog's valid points, their summary and packed copy where these are at hand."""
    valid = _catalog_points(spark, base_dir) if valid is None else valid
    rows = _run_rows(spark, valid, "first_shift", ALGORITHM_OF["first_shift"], (1,), infos, together)
    return _record(_finish(spark, rows, None), results_dir)


def _sweep(spark, base_dir, variant: str, algorithm: str, threads=THREAD_COUNTS, results_dir: str | None = None,
           baselines_dir: str | None = None, baselines: DataFrame | None = None, valid: DataFrame | None = None,
           infos: list[DatasetInfo] | None = None, together: PreparedPoints | None = None) -> DataFrame:
    """Fits with each number of tasks at once."""
    rows = _run_rows(spark, _catalog_points(spark, base_dir) if valid is None else valid, variant, algorithm, threads, infos, together)
    if baselines is None:
        baselines = _baselines(spark, base_dir, baselines_dir)
    return _record(_finish(spark, rows, baselines), results_dir)


def threaded_benchmark_sweep(spark: SparkSession, base_dir: str, results_dir: str | None = None,
                             baselines_dir: str | None = None) -> DataFrame:
    """float64 first-k shift-stop fit at 1, 2, 4 and 8 way parallelism, with speedup.
    ``baselines_dir`` names a results folder whose serial rows are the latest baselines."""
    return _sweep(spark, base_dir, "first_shift", ALGORITHM_OF["threaded"], results_dir=results_dir,
                  baselines_dir=baselines_dir)


def optimized_benchmark_sweep(spark: SparkSession, base_dir: str, results_dir: str | None = None,
                              baselines_dir: str | None = None) -> DataFrame:
    """First-k fit with the assignment-settled stop at 1, 2, 4 and 8 way parallelism, with speedup.
    ``baselines_dir`` names a results folder whose serial rows are the latest baselines."""
    return _sweep(spark, base_dir, "first_stable", ALGORITHM_OF["first_stable"], results_dir=results_dir,
                  baselines_dir=baselines_dir)


def random_start_benchmark(spark: SparkSession, base_dir: str, results_dir: str | None = None,
                           baselines_dir: str | None = None) -> DataFrame:
    """Lloyd from k random distinct points (seed 42), assignment-settled stop, with speedup.
    ``baselines_dir`` names a results folder whose serial rows are the latest baselines."""
    return _sweep(spark, base_dir, "random_stable", ALGORITHM_OF["random_stable"], threads=(1,), results_dir=results_dir,
                  baselines_dir=baselines_dir)


def kmeanspp_benchmark(spark: SparkSession, base_dir: str, results_dir: str | None = None,
                       baselines_dir: str | None = None) -> DataFrame:
    """Lloyd from k-means++ seeds, empty clusters relocated, variance-scaled stop, with speedup.
    ``baselines_dir`` names a results folder whose serial rows are the latest baselines."""
    return _sweep(spark, base_dir, "kmeanspp", ALGORITHM_OF["kmeanspp"], threads=(1,), results_dir=results_dir,
                  baselines_dir=baselines_dir)


def framework_benchmark_suite(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """Fresh random-start and k-means++ rows for the tier 1, 2 and 3 datasets (two rows each).

    Baseline times are loaded once. With ``results_dir`` (the framework results folder) its
    previous contents are replaced by these rows; other results folders are not touched.
    """
    valid = _catalog_points(spark, base_dir).filter(tier_of(F.col("dataset")) != NO_TIER).persist()
    infos = collect_dataset_info(valid)
    together = packed_points(spark, valid, infos)
    baselines = _baselines(spark, base_dir).persist()
    rows = []
    for variant in ("random_stable", "kmeanspp"):
        rows.extend(_run_rows(spark, valid, variant, ALGORITHM_OF[variant], (1,), infos, together))
    together.release()
    valid.unpersist()
    return _record(_finish(spark, rows, baselines), results_dir, replace=True)


def benchmark_campaign(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """The whole benchmark from empty results: every variant, with speedups over the serial run just made.

    Each variant writes its own results folder under ``results_dir`` (by default a new folder under
    the checkpoint folder). Baselines are read from the serial one; what is returned is read back
    from all of them. The points are loaded once for all variants.
    """
    valid = _catalog_points(spark, base_dir).persist()
    infos = collect_dataset_info(valid)
    together = packed_points(spark, valid, infos)
    root = (results_dir or scratch_path(spark, "campaign")).rstrip("/")
    serial_benchmark(spark, base_dir, f"{root}/serial", valid, infos, together)
    baselines = R.baseline_times(read_results_csv(spark, f"{root}/serial").withColumn("run_seq", F.lit(0)), "last").persist()
    for variant, name, threads in (("first_shift", "threaded", THREAD_COUNTS), ("first_stable", "first_stable", THREAD_COUNTS),
                                   ("kmeanspp", "kmeanspp", (1,)), ("random_stable", "random_stable", (1,))):
        _sweep(spark, base_dir, variant, ALGORITHM_OF[name], threads, results_dir=f"{root}/{name}", baselines=baselines,
               valid=valid, infos=infos, together=together)
    together.release()
    valid.unpersist()
    written = read_results_csv(spark, f"{root}/*")
    whole = {"number_of_points": "bigint", "number_of_clusters": "int", "threads_used": "int", "convergence_iterations": "int"}
    typed = written.select(
        "algorithm_version", "dataset_file_name", "dataset_tier", R.shape_dimensions(F.col("dataset_dimensions")).alias("dimensions"),
        *[F.col(c).try_cast(t).alias(c) for c, t in whole.items()], R.seconds().alias("execution_time_seconds"),
        R.seconds("speedup").alias("speedup"), "status")
    return typed.join(F.broadcast(baselines.drop("baseline_run_seq")), "dataset_file_name", "left").select(
        "algorithm_version", "dataset_file_name", "dataset_tier", "number_of_points", "dimensions", "number_of_clusters",
        "threads_used", "execution_time_seconds", "baseline_seconds", "speedup", "convergence_iterations", "status")


def _as_typed(rows: DataFrame) -> DataFrame:
    """Run rows widened to the typed results columns (fields that were not measured are NULL)."""
    typed = rows
    for c in ["power_metrics_status", "dataset_dimensions"]:
        typed = typed.withColumn(c, F.lit(None).cast("string"))
    typed = typed.withColumn("hardware_info", F.lit(MISSING))
    for c in ["memory_usage_mb", "cpu_power_w", "package_power_w", "package_energy_j", "cpu_utilization_percent",
              "instructions_per_cycle"]:
        if c not in rows.columns:
            typed = typed.withColumn(c, F.lit(None).cast("double"))
    return typed


def append_results(rows: DataFrame, results_dir: str) -> None:
    """Append run rows to a results folder (each part file with its header, N/A for missing)."""
    write_results_csv(export_columns(_as_typed(rows)), results_dir, mode="append")


def replace_results(rows: DataFrame, results_dir: str) -> None:
    """Replace the contents of a results folder with these run rows."""
    write_results_csv(export_columns(_as_typed(rows)), results_dir, mode="overwrite")


def fit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run row per dataset and fit variant: points, dimensions, k, parallelism, seconds, iterations."""
    valid = _catalog_points(spark, base_dir).persist()
    infos = collect_dataset_info(valid)
    together = packed_points(spark, valid, infos)
    rows = []
    for variant in ("first_shift", "first_stable", "random_stable", "kmeanspp"):
        rows.extend(_run_rows(spark, valid, variant, ALGORITHM_OF[variant], infos=infos, together=together))
    together.release()
    valid.unpersist()
    df = spark.createDataFrame(rows, RUN_SCHEMA)
    return df.select(
        "algorithm_version", F.col("dataset_file_name"), "number_of_points", "dimensions", "number_of_clusters",
        "threads_used", "execution_time_seconds", "convergence_iterations", F.lit(R.SUCCESS).alias("status"))


def benchmark_resource_usage(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """What every fit of every variant cost: wall time, CPU time of all processes, CPU share and peak memory.

    The rows are appended to the results folder ``results_dir``, by default a new one under the
    checkpoint folder.
    """
    valid = _catalog_points(spark, base_dir).persist()
    infos = collect_dataset_info(valid)
    together = packed_points(spark, valid, infos)
    meter = UsageMeter(spark)
    rows = []
    for variant in ("first_shift", "first_stable", "random_stable", "kmeanspp"):
        init, options = VARIANTS[variant]
        for n, f, seconds in fit_each_alone(spark, valid, init, options, infos=infos, meter=meter, together=together):
            rows.append((ALGORITHM_OF[variant], f.info.name, f.info.n, f.info.d, f.info.k, n, seconds, int(f.iterations),
                         meter.cpu_seconds, 100 * meter.cpu_seconds / seconds, meter.memory_mb))
    together.release()
    valid.unpersist()
    runs = _finish(spark, rows, None, ("cpu_seconds", "cpu_utilization_percent", "memory_usage_mb"))
    append_results(runs, results_dir or scratch_path(spark, "usage"))
    return runs.select("algorithm_version", "dataset_file_name", "number_of_points", "convergence_iterations",
                       "execution_time_seconds", "cpu_seconds", "cpu_utilization_percent", "memory_usage_mb")


def partition_sweep_fit(spark: SparkSession, base_dir: str, parallelism=THREAD_COUNTS) -> DataFrame:
    """The largest catalog dataset fitted at 1, 2, 4 and 8 way parallelism: time per pass."""
    valid = _catalog_points(spark, base_dir)
    infos = collect_dataset_info(valid)
    top = sorted(infos, key=lambda i: (-i.n, i.name))[0]
    one = valid.filter(F.col("dataset") == top.name)
    rows = [(p, int(f.iterations), [int(s) for s in f.sizes], seconds, seconds / f.iterations)
            for p, f, seconds in fit_each_alone(spark, one, "first", FitOptions(stop="shift"), parallelism, [top])]
    return spark.createDataFrame(rows, "parallelism INT, iterations INT, sizes ARRAY<BIGINT>, seconds DOUBLE, seconds_per_pass DOUBLE")


def embeddings_fit_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings fitted with all four seeding and stop-rule variants: iterations, convergence, SSE, sizes."""
    pts = embedding_points(spark, base_dir)
    infos = collect_dataset_info(pts, requested_k=10)
    rows = []
    for variant in ("first_shift", "first_stable", "random_stable", "kmeanspp"):
        init, options = VARIANTS[variant]
        run = run_fit(spark, pts, init, options, infos=infos)
        ev = lloyd.evaluate(spark, run.prepared, {g: f.centroids for g, f in run.fits.items()})
        (g, f), = run.fits.items()
        rows.append((variant, int(f.iterations), bool(f.converged), float(ev[g].sse), [int(s) for s in f.sizes]))
        run.prepared.release()
    return spark.createDataFrame(rows, "variant STRING, iterations INT, converged BOOLEAN, sse DOUBLE, sizes ARRAY<BIGINT>")


def best_of_random_starts(spark: SparkSession, base_dir: str, starts: int = 10, first_seed: int = 42) -> DataFrame:
    """Random-start fits from seeds 42, 43, ... per dataset; keep the start with the lowest SSE.

    All (dataset, start) models share each pass over the points.
    """
    valid = _catalog_points(spark, base_dir).persist()
    infos = collect_dataset_info(valid)
    prepared = lloyd.prepare_points(spark, valid, infos, packed=True)
    n_ds = len(infos)
    seeds, model_ds, model_seed = {}, {}, {}
    for s in range(starts):
        rows = seeding.random_seeds(spark, valid, infos, first_seed + s).collect()
        arrays, _ = seeding.seeds_to_arrays(rows, infos)
        for g, c in arrays.items():
            m = g + n_ds * s
            seeds[m], model_ds[m], model_seed[m] = c, g, first_seed + s
    valid.unpersist()
    _, options = VARIANTS["random_stable"]
    fits = lloyd.fit(spark, prepared, seeds, options, model_ds=model_ds)
    ev = lloyd.evaluate(spark, prepared, {m: f.centroids for m, f in fits.items()}, model_ds=model_ds)
    by_ds: dict[int, list] = {}
    for m in fits:
        by_ds.setdefault(model_ds[m], []).append((float(ev[m].sse), model_seed[m]))
    out = []
    for g, results in by_ds.items():
        best_sse, best_seed = min(results)
        out.append((prepared.by_index()[g].name, len(results), best_seed, best_sse, max(r[0] for r in results)))
    prepared.release()
    return spark.createDataFrame(out, "dataset STRING, starts INT, best_seed INT, best_sse DOUBLE, worst_sse DOUBLE")


def fit_resume(spark: SparkSession, base_dir: str, state_dir: str | None = None, stop_after: int = 2) -> DataFrame:
    """Shift-stop fit per dataset that saves its state after every pass, is interrupted after
    ``stop_after`` passes, and is resumed from the saved state to the end.

    Datasets that had finished before the interruption are not refitted.
    """
    path = state_dir or scratch_path(spark, "fit-state")
    valid = _catalog_points(spark, base_dir)
    infos = collect_dataset_info(valid)
    first = run_fit(spark, valid, "first", FitOptions(stop="shift"), state_dir=path, stop_after=stop_after, infos=infos)
    resumed = run_fit(spark, valid, "first", FitOptions(stop="shift"), state_dir=path, resume=True,
                      infos=infos, prepared=first.prepared)
    out = fit_table(spark, resumed)
    first.prepared.release()
    return out
