"""Laws of jobs whose rows cannot be stated exactly: times, random starts, samples and quantiles."""

import os
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lloydkit.operators import kernel as K
from lloydkit.operators import lloyd
from lloydkit.plans import benchmarks, clustering, estimates, points
from lloydkit.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def sizes(spark, small):
    """Valid points of every dataset."""
    return {r["dataset"]: r["count"] for r in clustering.blob_valid_points(spark, small).groupBy("dataset").count().collect()}


@pytest.mark.parametrize("job, threads", [
    (benchmarks.threaded_benchmark_sweep, {1, 2, 4, 8}), (benchmarks.optimized_benchmark_sweep, {1, 2, 4, 8}),
    (benchmarks.random_start_benchmark, {1}), (benchmarks.kmeanspp_benchmark, {1}), (benchmarks.serial_benchmark, {1}),
])
def test_benchmark_rows(spark, small, sizes, job, threads):
    rows = job(spark, small).collect()
    assert {(r["dataset_file_name"], r["threads_used"]) for r in rows} == {(d, t) for d in sizes for t in threads}
    assert len(rows) == len(sizes) * len(threads)
    for r in rows:
        assert r["number_of_points"] == sizes[r["dataset_file_name"]]
        assert r["execution_time_seconds"] > 0 and 1 <= r["convergence_iterations"] <= 20
        assert r["throughput_points_per_second"] == pytest.approx(r["number_of_points"] / r["execution_time_seconds"])


def test_fit_summary_rows(spark, small, sizes):
    rows = benchmarks.fit_summary(spark, small).collect()
    assert {(r["algorithm_version"], r["dataset_file_name"]) for r in rows} == {
        (benchmarks.ALGORITHM_OF[v], d) for v in ("first_shift", "first_stable", "random_stable", "kmeanspp") for d in sizes}
    assert all(1 <= r["threads_used"] <= spark.sparkContext.defaultParallelism for r in rows)


def test_partition_sweep_gives_the_same_fit(spark, small):
    rows = benchmarks.partition_sweep_fit(spark, small).collect()
    assert [r["parallelism"] for r in rows] == [1, 2, 4, 8]
    assert len({(r["iterations"], tuple(r["sizes"])) for r in rows}) == 1


@pytest.mark.parametrize("job", [clustering.fit_random_start, clustering.fit_kmeanspp, estimates.sampled_kmeans_fit])
def test_fits_count_every_point(spark, small, sizes, job):
    rows = job(spark, small).collect()
    total = {}
    for r in rows:
        total[r["dataset"]] = total.get(r["dataset"], 0) + r["size"]
        assert np.isfinite(r["centroid"]).all() and r["iterations"] >= 1
    assert total == sizes


def test_best_start_is_no_worse_than_one_start(spark, small, sizes):
    several = {r["dataset"]: r for r in benchmarks.best_of_random_starts(spark, small, starts=3).collect()}
    one = {r["dataset"]: r for r in benchmarks.best_of_random_starts(spark, small, starts=1).collect()}
    sse = next(c for c in several[next(iter(sizes))].asDict() if "sse" in c)
    assert set(several) == set(sizes) and all(several[d][sse] <= one[d][sse] for d in sizes)


def test_embedding_variants(spark, small):
    rows = benchmarks.embeddings_fit_variants(spark, small).collect()
    assert len({r["variant"] for r in rows}) == 4
    assert len({sum(r["sizes"]) for r in rows}) == 1 and all(r["sse"] > 0 for r in rows)


def test_kmeanspp_seeds_are_distinct_points(spark, small):
    seeds = clustering.kmeanspp_seeds(spark, small)
    assert seeds.count() == seeds.select("point_id").distinct().count() == seeds.select("dataset", "cluster").distinct().count()
    valid = clustering.blob_valid_points(spark, small).select("point_id")
    assert seeds.join(valid, "point_id", "left_anti").count() == 0


def test_kmeanspp_draws_follow_squared_distances():
    x = np.array([0.0, 1.0, 2.0, 3.0, 5.0])
    trials = 4000
    model = {0: {"chosen": np.zeros((1, 1)), "chosen_ids": np.array([0]), "trials": trials, "stream": 7}}
    batch = pa.RecordBatch.from_arrays(
        [pa.array([0] * 5, pa.int32()), pa.array(range(5), pa.int64()), pa.array([[v] for v in x], pa.list_(pa.float64())),
         pa.array(K.mix64(np.arange(5, dtype=np.uint64)).view(np.int64), pa.int64())], names=["ds", "point_id", "features", "h"])
    (out,) = K.kmeanspp_draw_kernel(SimpleNamespace(value=model))([batch])
    drawn = [i for i, t in zip(out.column("point_id").to_pylist(), out.column("grp").to_pylist()) if t >= 0]
    expected = trials * x[1:] ** 2 / (x ** 2).sum()
    chi2 = ((np.bincount(drawn, minlength=5)[1:] - expected) ** 2 / expected).sum()
    assert len(drawn) == trials and chi2 < 16.3  # 99.9% point of chi-square with 3 degrees of freedom


def test_approximate_quantiles_lie_near_exact_ranks(spark, small):
    valid = clustering.blob_valid_points(spark, small).select("dataset", F.posexplode("features").alias("dim", "x"))
    exact = {(r["dataset"], r["dim"]): r["q"] for r in valid.groupBy("dataset", "dim").agg(F.percentile("x", [0.2, 0.3, 0.7, 0.8]).alias("q")).collect()}
    rows = estimates.approx_feature_quantiles(spark, small).collect()
    assert len(rows) == len(exact)
    for r in rows:
        low = exact[r["dataset"], r["dim"]]
        assert low[0] <= r["q25"] <= low[1] or r["n"] < 40
        assert r["q25"] <= r["q50"] <= r["q75"]


def test_runtime_quantiles_are_ordered(spark, small):
    df = estimates.approx_runtime_quantiles(spark, small)
    numbers = [f.name for f in df.schema if f.dataType.typeName() == "double"]
    rows = df.collect()
    assert rows and all([r[c] for c in numbers] == sorted(r[c] for c in numbers) for r in rows)


def test_feature_assembly_keeps_finite_line_items(spark, small):
    got = points.feature_assembly_lineitem(spark, small)
    vector = next(f.name for f in got.schema if f.dataType.typeName() == "array")
    items = read_table(spark, small, "lineitem")
    assert 0 < got.count() <= items.count()
    assert got.where(F.exists(vector, lambda v: F.isnan(v.cast("double")))).count() == 0


def test_silhouettes_cover_all_pairs(spark, small):
    """Against distances between all pairs of points."""
    points_of = {r["point_id"]: np.array(r["features"]) for r in clustering.blob_valid_points(spark, small).collect()}
    members: dict = {}
    for r in clustering.fit_and_transform(spark, small).collect():
        members.setdefault(r["dataset"], {}).setdefault(r["cluster"], []).append(points_of[r["point_id"]])
    got = {(r["dataset"], r["cluster"]): (r["size"], r["silhouette"]) for r in clustering.cluster_silhouette(spark, small).collect()}
    assert len(got) == sum(map(len, members.values()))
    for dataset, clusters in members.items():
        for c, mine in clusters.items():
            size, score = got[dataset, c]
            assert size == len(mine)
            if len(clusters) == 1:
                assert score is None
                continue
            mean = {o: np.mean([((np.array(mine) - y) ** 2).sum(axis=1) for y in ys], axis=0) for o, ys in clusters.items()}
            own = mean.pop(c) * size / max(size - 1, 1)
            other = np.min(list(mean.values()), axis=0)
            expected = np.mean((other - own) / np.maximum(own, other)) if size > 1 else 0.0
            assert score == pytest.approx(expected, abs=1e-9)


def test_pass_timings_follow_the_fit(spark, small, sizes):
    passes: dict = {}
    for r in clustering.fit_pass_timings(spark, small).collect():
        passes.setdefault(r["dataset"], {})[r["pass"]] = r
    fits = {r["dataset"]: r for r in clustering.fit_shift_stop(spark, small).collect()}
    assert passes.keys() == fits.keys()
    for dataset, rows in passes.items():
        assert sorted(rows) == list(range(1, fits[dataset]["iterations"] + 1))
        assert rows[1]["reassigned"] == sizes[dataset] and all(r["seconds"] > 0 for r in rows.values())
        assert [p for p, r in rows.items() if r["max_shift"] == 0] == ([len(rows)] if fits[dataset]["converged"] else [])


def test_a_slow_fit_changes_no_other_fits_time(spark, small, monkeypatch):
    fit, slow = lloyd.fit, "single_blob.csv"

    def delayed(session, prepared, *args, **kwargs):
        time.sleep(5 if prepared.infos[0].name == slow else 0)
        return fit(session, prepared, *args, **kwargs)

    monkeypatch.setattr(lloyd, "fit", delayed)
    began = time.perf_counter()
    seconds = {r["dataset_file_name"]: r["execution_time_seconds"] for r in benchmarks.serial_benchmark(spark, small).collect()}
    assert seconds.pop(slow) > 5 > max(seconds.values()) > min(seconds.values()) > 0.01
    assert sum(seconds.values()) + 5 < time.perf_counter() - began


def test_campaign_measures_its_own_baseline(spark, small, sizes):
    rows = benchmarks.benchmark_campaign(spark, small).collect()
    assert len({(r["algorithm_version"], r["dataset_file_name"], r["threads_used"]) for r in rows}) == len(rows) == 11 * len(sizes)
    serial = {r["dataset_file_name"]: r for r in rows if r["algorithm_version"] == "Serial Baseline"}
    for r in rows:
        base = serial[r["dataset_file_name"]]
        assert r["baseline_seconds"] == base["execution_time_seconds"] > 0 and r["dimensions"] == base["dimensions"] > 0
        if r is base:
            assert r["speedup"] is None
        else:
            assert r["speedup"] == pytest.approx(r["baseline_seconds"] / r["execution_time_seconds"], rel=1e-3, abs=1e-4)


def test_generated_blobs_are_as_catalogued(spark, scratch):
    catalog = [("a/one.csv", 3, 4, 0.5, 40_001, 7), ("Two.csv", 12, 1, 2.0, 500, 8)]
    spark.createDataFrame(catalog, "file_name string, dimensions int, clusters int, cluster_std double, nominal_points long, gen_seed int"
                          ).write.parquet(f"{scratch}/dataset_catalog.parquet")
    rows = points.blob_dataset_generation(spark, scratch).orderBy("file_name", "label").collect()
    assert [(r["file_name"], r["label"], r["n_points"]) for r in rows] == [
        ("Two.csv", 0, 500), ("a/one.csv", 0, 10_001), ("a/one.csv", 1, 10_000), ("a/one.csv", 2, 10_000), ("a/one.csv", 3, 10_000)]
    stds = {name: std for name, _, _, std, _, _ in catalog}
    for r in rows:
        assert r["spread"] == pytest.approx(stds[r["file_name"]], rel=0.1) and 0.45 < r["mean_position"] < 0.55
        assert len(r["centre"]) == {"a/one.csv": 3, "Two.csv": 12}[r["file_name"]] and max(map(abs, r["centre"])) < 10.5
    again = points.blob_dataset_generation(spark, scratch, f"{scratch}/again").orderBy("file_name", "label").collect()
    assert [r["centre"] for r in again] == [pytest.approx(r["centre"]) for r in rows]
