"""Jobs on the sample tables checked against brute-force NumPy versions and stated laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F


from lloydkit.operators import lloyd, seeding
from lloydkit.operators.lloyd import FitOptions
from lloydkit.operators.points import collect_dataset_info
from lloydkit.plans import clustering, estimates, points


def numpy_lloyd(X, k, max_iter=20, tol=1e-12):
    """Plain float64 Lloyd from the first k rows, stopping when no coordinate moves more than tol."""
    C = X[:k].copy()
    sizes, it = None, 0
    for it in range(1, max_iter + 1):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = C.copy()
        for j in range(k):
            if (a == j).any():
                new[j] = X[a == j].mean(axis=0)
        shift = np.abs(new - C).max()
        C, sizes = new, np.bincount(a, minlength=k)
        if shift <= tol:
            return C, sizes.tolist(), it, True
    return C, sizes.tolist(), it, False


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return clustering.blob_valid_points(spark, sf001)


def test_shift_stop_fit_matches_numpy(spark, valid):
    run = clustering.run_fit(spark, valid, "first", FitOptions(stop="shift"))
    rows = valid.select("dataset", "row_no", "point_id", "features", "label").collect()
    for f in run.fits.values():
        mine = sorted((r["row_no"], r["point_id"], r["features"]) for r in rows if r["dataset"] == f.info.name)
        X = np.array([m[2] for m in mine])
        C, sizes, it, conv = numpy_lloyd(X, f.info.k)
        assert f.sizes == sizes, f.info.name
        assert (f.iterations, f.converged) == (it, conv), f.info.name
        assert np.allclose(f.centroids, C, rtol=1e-12, atol=1e-12), f.info.name
    run.prepared.release()


@pytest.mark.parametrize("init,stop", [("first", "stable"), ("random", "stable"), ("kmeans++", "variance")])
def test_fits_do_not_depend_on_partitioning(spark, valid, init, stop):
    infos = collect_dataset_info(valid)
    options = FitOptions(stop=stop, empty="relocate" if init == "kmeans++" else "keep")
    a = clustering.run_fit(spark, valid, init, options, parallelism=1, infos=infos)
    b = clustering.run_fit(spark, valid.repartition(7), init, options, parallelism=5, infos=infos)
    for g, fa in a.fits.items():
        fb = b.fits[g]
        assert np.array_equal(fa.centroids, fb.centroids), fa.info.name
        assert (fa.sizes, fa.iterations, fa.converged) == (fb.sizes, fb.iterations, fb.converged)
    assert a.seed_ids == b.seed_ids
    a.prepared.release()
    b.prepared.release()


def test_random_and_kmeanspp_fit_laws(spark, valid):
    for init, options in [("random", FitOptions(stop="stable")), ("kmeans++", FitOptions(stop="variance", empty="relocate"))]:
        run = clustering.run_fit(spark, valid, init, options)
        ev = lloyd.evaluate(spark, run.prepared, {g: f.centroids for g, f in run.fits.items()})
        for g, f in run.fits.items():
            assert sum(f.sizes) == f.info.n
            assert len(set(run.seed_ids[g])) == f.info.k
            if f.converged and init == "random":
                assert ev[g].counts.tolist() == f.sizes
            if init == "kmeans++":
                assert min(f.sizes) > 0
                sse = [h["sse"] for h in f.history]
                assert all(later <= earlier * (1 + 1e-9) for earlier, later in zip(sse, sse[1:]))
        run.prepared.release()


def test_random_seeds_are_distinct_and_change_with_the_seed(spark, valid):
    infos = collect_dataset_info(valid)
    a = {(r["dataset"], r["cluster"]): r["point_id"] for r in seeding.random_seeds(spark, valid, infos, 42).collect()}
    b = {(r["dataset"], r["cluster"]): r["point_id"] for r in seeding.random_seeds(spark, valid.repartition(3), infos, 42).collect()}
    c = {(r["dataset"], r["cluster"]): r["point_id"] for r in seeding.random_seeds(spark, valid, infos, 43).collect()}
    assert a == b and a != c
    for i in infos:
        ids = [v for (ds, _), v in a.items() if ds == i.name]
        assert len(ids) == len(set(ids)) == i.k


def test_k_sweep_at_one_is_total_squared_deviation(spark, sf001, valid):
    sweep = {(r["dataset"], r["k"]): r for r in clustering.k_sweep_elbow(spark, sf001, k_values=[1, 2]).collect()}
    rows = valid.select("dataset", "features").collect()
    for (ds, k), r in sweep.items():
        if k != 1:
            continue
        X = np.array([x["features"] for x in rows if x["dataset"] == ds])
        assert r["sse"] == pytest.approx(((X - X.mean(axis=0)) ** 2).sum(), rel=1e-9)
        assert sweep[(ds, 2)]["sse"] <= r["sse"] * (1 + 1e-12)


def test_outlier_threshold_is_the_exact_rank_value(spark, sf001):
    assigned = clustering.fit_and_transform(spark, sf001).collect()
    out = clustering.cluster_outliers(spark, sf001).collect()
    by_ds = {}
    for r in assigned:
        by_ds.setdefault(r["dataset"], []).append(r["sq_dist"])
    for ds, d in by_ds.items():
        d = sorted(d)
        thr = d[int(np.ceil(0.99 * len(d))) - 1]
        mine = [r for r in out if r["dataset"] == ds]
        assert all(r["threshold"] == thr for r in mine)
        assert len(mine) == sum(1 for x in d if x > thr)


def test_estimates_within_their_stated_error(spark, sf001):
    exact = {r["dataset"]: r["distinct_vectors"] for r in points.duplicate_point_counts(spark, sf001).collect()}
    approx = {r["dataset"]: r["approx_distinct"] for r in estimates.approx_distinct_vectors(spark, sf001).collect()}
    for ds, a in approx.items():
        assert abs(a - exact[ds]) <= 0.1 * exact[ds] + 1
    sizes = {(r["dataset"], r["cluster"]): r["est_size"] for r in estimates.approx_cluster_sizes(spark, sf001).collect()}
    true = {}
    for r in clustering.fit_and_transform(spark, sf001).collect():
        true[(r["dataset"], r["cluster"])] = true.get((r["dataset"], r["cluster"]), 0) + 1
    for key, est in sizes.items():
        n = true.get(key, 0)
        assert abs(est - n) <= 4 * np.sqrt(0.9 * 10 * n) + 10


def test_dedup_table_positions_are_dense_in_file_order(spark, sf001):
    rows = points.point_table_dedup(spark, sf001).join(
        clustering.blob_valid_points(spark, sf001).select("point_id", "row_no"), "point_id").collect()
    by_ds = {}
    for r in rows:
        by_ds.setdefault(r["dataset"], []).append((r["row_no"], r["point_id"], r["ord"]))
    for ds, items in by_ds.items():
        assert [o for _, _, o in sorted(items)] == list(range(len(items)))


def test_resumed_fit_equals_uninterrupted_fit(spark, sf001, scratch):
    from lloydkit.plans import benchmarks

    resumed = {(r["dataset"], r["cluster"]): r for r in benchmarks.fit_resume(spark, sf001, state_dir=scratch + "/s").collect()}
    straight = {(r["dataset"], r["cluster"]): r for r in clustering.fit_shift_stop(spark, sf001).collect()}
    assert resumed.keys() == straight.keys()
    for key, r in straight.items():
        assert resumed[key].asDict() == r.asDict()


def test_random_seed_subsets_are_uniform(spark):
    from itertools import combinations

    from pyspark.sql import Window

    n, k, seeds = 5, 2, 2000
    grid = spark.range(seeds).withColumnRenamed("id", "seed").crossJoin(spark.range(n).withColumnRenamed("id", "point_id"))
    ranked = grid.withColumn("r", F.row_number().over(
        Window.partitionBy("seed").orderBy(seeding.random_key(F.col("seed"), F.col("point_id")), "point_id")))
    picks = ranked.filter(F.col("r") <= k).groupBy("seed").agg(F.sort_array(F.collect_list("point_id")).alias("s"))
    counts = {tuple(r["s"]): r["c"] for r in picks.groupBy("s").agg(F.count(F.lit(1)).alias("c")).collect()}
    subsets = list(combinations(range(n), k))
    assert set(counts) == set(subsets)
    expected = seeds / len(subsets)
    chi2 = sum((counts[s] - expected) ** 2 / expected for s in subsets)
    assert chi2 < 27.9  # 99.9% point of chi-square with 9 degrees of freedom
