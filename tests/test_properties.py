"""Property checks of the fit on small random point sets (coarse grids, so ties and duplicates occur)."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lloydkit.operators.lloyd import FitOptions
from lloydkit.plans.clustering import run_fit

point_sets = st.integers(min_value=1, max_value=3).flatmap(lambda d: st.tuples(
    st.just(d),
    st.lists(st.lists(st.integers(-4, 4), min_size=d, max_size=d), min_size=4, max_size=40),
    st.integers(min_value=1, max_value=4)))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(point_sets)
def test_fit_laws(spark, case):
    d, pts, k = case
    rows = [("p", i, i, None, d, [x / 2.0 for x in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "dataset STRING, point_id BIGINT, row_no BIGINT, label INT, d INT, features ARRAY<DOUBLE>")
    k = min(k, len(pts))
    a = run_fit(spark, df, "first", FitOptions(stop="shift", track_reassigned=True), requested_k=k, parallelism=1)
    b = run_fit(spark, df.repartition(3), "first", FitOptions(stop="shift", track_reassigned=True), requested_k=k, parallelism=3)
    (fa,), (fb,) = a.fits.values(), b.fits.values()
    assert np.array_equal(fa.centroids, fb.centroids) and fa.sizes == fb.sizes and fa.iterations == fb.iterations
    assert sum(fa.sizes) == len(pts)
    sse = [h["sse"] for h in fa.history]
    assert all(later <= earlier * (1 + 1e-12) + 1e-12 for earlier, later in zip(sse, sse[1:]))
    a.prepared.release()
    b.prepared.release()
