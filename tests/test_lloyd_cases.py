"""Small clustering cases with known answers, worked by hand and with a NumPy Lloyd loop.

All cases run together as separate datasets of one fit, which also checks that datasets
sharing passes do not disturb each other. Labels only set k (the number of distinct labels).
"""

import numpy as np
import pytest

from lloydkit.operators import lloyd
from lloydkit.operators.lloyd import FitOptions
from lloydkit.plans.clustering import final_assignment, run_fit

# name: (points, k, final centroids, last-pass sizes, passes with shift stop, passes with stable stop)
CASES = {
    "basic": ([[0], [1], [10], [11]], 2, [[0.5], [10.5]], [2, 2], 3, 3),
    "tie_low_index": ([[0], [2], [1]], 2, [[0.5], [2]], [2, 1], 2, 2),
    "empty_then_refilled": ([[1], [1], [5]], 2, [[5], [1]], [1, 2], 3, 3),
    "stays_empty": ([[3], [3], [3]], 2, [[3], [3]], [3, 0], 1, 2),
    "k_equals_n": ([[0], [5], [9]], 3, [[0], [5], [9]], [1, 1, 1], 1, 2),
    "poor_local_optimum": ([[0, 0], [0, 2], [10, 0], [10, 2]], 2, [[5, 0], [5, 2]], [2, 2], 2, 2),
}


def case_points(spark, cases):
    rows = []
    pid = 0
    for name, (pts, k, *_rest) in cases.items():
        for i, p in enumerate(pts):
            rows.append((name, pid, i, i % k if i < k else 0, len(p), [float(x) for x in p]))
            pid += 1
    return spark.createDataFrame(rows, "dataset STRING, point_id BIGINT, row_no BIGINT, label INT, d INT, features ARRAY<DOUBLE>")


def fits_by_name(run):
    return {f.info.name: f for f in run.fits.values()}


@pytest.mark.parametrize("stop,col", [("shift", 4), ("stable", 5)])
def test_small_cases(spark, stop, col):
    run = run_fit(spark, case_points(spark, CASES), "first", FitOptions(stop=stop))
    fits = fits_by_name(run)
    for name, case in CASES.items():
        f = fits[name]
        assert np.allclose(f.centroids, np.array(case[2], dtype=float)), name
        assert f.sizes == case[3], name
        assert f.iterations == case[col], name
        assert f.converged, name
    run.prepared.release()


def test_cap_of_one_reports_last_pass_and_transform_uses_final_centroids(spark):
    cases = {"cap": ([[0], [1], [10], [11]], 2, None, None, None, None)}
    run = run_fit(spark, case_points(spark, cases), "first", FitOptions(stop="shift", max_iter=1))
    (f,) = run.fits.values()
    assert f.iterations == 1 and not f.converged
    assert np.allclose(f.centroids.ravel(), [0.0, 22.0 / 3.0])
    assert f.sizes == [1, 3]
    labels = {r["point_id"]: r["cluster"] for r in final_assignment(spark, run).collect()}
    assert [labels[i] for i in range(4)] == [0, 0, 1, 1]
    run.prepared.release()


def test_zero_cap_runs_no_pass(spark):
    cases = {"zero": ([[0], [1], [10], [11]], 2, None, None, None, None)}
    run = run_fit(spark, case_points(spark, cases), "first", FitOptions(stop="shift", max_iter=0))
    (f,) = run.fits.values()
    assert f.iterations == 0 and f.history == []
    assert np.allclose(f.centroids.ravel(), [0.0, 1.0])
    run.prepared.release()


def test_k_larger_than_n_is_an_error(spark):
    cases = {"small": ([[0], [1]], 3, None, None, None, None)}
    pts = case_points(spark, cases)
    with pytest.raises(ValueError):
        run_fit(spark, pts, "first", FitOptions(), requested_k=3)


def test_relocation_moves_an_empty_cluster_onto_the_farthest_point(spark):
    # Duplicated seeds leave cluster 1 empty after the first assignment; relocation takes the
    # point farthest from its centroid (10), so no cluster stays empty.
    cases = {"reloc": ([[0], [0], [1], [10]], 2, None, None, None, None)}
    pts = case_points(spark, cases)
    run = run_fit(spark, pts, "first", FitOptions(stop="variance", empty="relocate"))
    (f,) = run.fits.values()
    assert sorted(f.sizes) == [1, 3]
    assert sorted(f.centroids.ravel().tolist()) == [pytest.approx(1.0 / 3.0), 10.0]
    run.prepared.release()


def test_history_counts_reassignments_and_empty_clusters(spark):
    cases = {"hist": ([[1], [1], [5]], 2, None, None, None, None)}
    run = run_fit(spark, case_points(spark, cases), "first", FitOptions(stop="shift", track_reassigned=True))
    (f,) = run.fits.values()
    assert [h["reassigned"] for h in f.history] == [3, 2, 0]
    assert [h["empty"] for h in f.history] == [1, 0, 0]
    assert f.history[-1]["max_shift"] == 0.0
    ev = lloyd.evaluate(spark, run.prepared, {g: x.centroids for g, x in run.fits.items()})
    assert ev[next(iter(ev))].sse == 0.0
    run.prepared.release()
