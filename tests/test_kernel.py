"""Numeric building blocks of the Arrow kernel, checked against plain Python arithmetic."""

import math
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from lloydkit.operators import kernel as K


def test_limbs_reconstruct_values_exactly_on_the_grid():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(0, 100, 1000), [0.0, -0.0, 1e-30, -123.456, 2.0**-40]])
    e = K.value_exponent(float(np.abs(x).max()))
    limbs = K.exact_limbs(x, e)
    for i, v in enumerate(x):
        back = K.limbs_to_fraction([l[i] for l in limbs], e)
        assert abs(back - Fraction(v)) <= Fraction(2) ** (e - 92)
    assert all(np.abs(l).max() < 2**27 for l in limbs)


def test_exact_sums_do_not_depend_on_order():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1e5, 5000)
    e = K.value_exponent(float(np.abs(x).max()))

    def total(values):
        return sum(int(l.sum()) << w for l, w in zip(K.exact_limbs(values, e), K.LIMB_WEIGHTS))

    a = total(x)
    b = total(x[::-1])
    c = sum(total(part) for part in np.array_split(rng.permutation(x), 7))
    assert a == b == c
    assert math.isclose(math.ldexp(a / len(x), e - 92), math.fsum(x) / len(x), rel_tol=1e-15)


def test_nearest_ties_go_to_the_lowest_index_and_sum_in_dimension_order():
    X = np.array([[1.0, 0.0], [0.5, 0.0], [3.0, 4.0]])
    C = np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]])
    idx, best = K.nearest(X, C)
    assert idx.tolist() == [1, 0, 1]  # (0.5, 0) is equally far from clusters 0 and 1
    assert best.tolist() == [0.0, 0.25, 4.0 + 16.0]
    rng = np.random.default_rng(3)
    X = rng.normal(size=(50, 9))
    C = rng.normal(size=(4, 9))
    d = K.distances_to_each(X, C)
    for i in range(50):
        for j in range(4):
            acc = 0.0
            for t in range(9):
                acc += (X[i, t] - C[j, t]) * (X[i, t] - C[j, t])
            assert d[i, j] == acc


def test_uniform_hash_stream_is_in_open_unit_interval():
    h = np.arange(-1000, 1000, dtype=np.int64)
    u = K.uniform_from_hash(h, 5)
    assert (u > 0).all() and (u < 1).all()
    assert abs(u.mean() - 0.5) < 0.05
    assert not np.array_equal(u, K.uniform_from_hash(h, 6))


def test_fast_nearest_equals_dimension_order_loop_with_ties():
    rng = np.random.default_rng(11)
    for trial in range(150):
        m, d, k = int(rng.integers(1, 200)), int(rng.integers(1, 12)), int(rng.integers(1, 7))
        X = np.round(rng.normal(size=(m, d)) * 4) / 4
        C = np.round(rng.normal(size=(k, d)) * 4) / 4
        if k > 1:
            C[-1] = C[0]
        X[: min(m, k)] = C[: min(m, k)]
        full = K.distances_to_each(X, C)
        want = np.argmin(full, axis=1)
        idx, best = K.nearest(X, C)
        assert (idx == want).all() and (best == full[np.arange(m), want]).all(), trial


def test_cluster_sums_equal_plain_limb_sums_for_small_and_large_k():
    rng = np.random.default_rng(5)
    for k in (3, 100):
        X = rng.normal(size=(3000, 7))
        C = rng.normal(size=(k, 7))
        idx, best = K.nearest(X, C)
        acc = K.PassAccumulator(k, 7)
        acc.add(X, idx, best, None, 3, 12)
        ref = np.zeros_like(acc.stats)
        for j in range(k):
            sel = idx == j
            ref[j, 0] = ref[j, 1] = sel.sum()
            for i, limb in enumerate(K.exact_limbs(best[sel], 12)):
                ref[j, K.SLOT_SSE0 + i] = limb.sum()
            for i, limb in enumerate(K.exact_limbs(X[sel], 3)):
                ref[j, K.COORD_SLOT0 + i * 7: K.COORD_SLOT0 + (i + 1) * 7] = limb.sum(axis=0)
        assert (ref == acc.stats).all()


def test_packed_points_give_the_same_statistics():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(700, 3)).astype(np.float32)
    ds = rng.integers(0, 2, 700).astype(np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array(ds), pa.array(np.arange(700)), pa.array(X.tolist(), pa.list_(pa.float32()))],
                                       names=["ds", "point_id", "features"])
    models = SimpleNamespace(value={g: {"C": X[:4].astype(np.float64), "E": 3, "Ep": 12} for g in (0, 1)})
    packed = list(K.pack([batch]))
    assert [b.column("ds").to_pylist() for b in packed] == [[0, 1]]
    (plain,), (same,) = K.pass_kernel(models)([batch]), K.unpacked(K.pass_kernel(models))(packed)
    key = lambda b: sorted(map(tuple, zip(*b.to_pydict().values())))
    assert key(plain) == key(same)


def test_passes_without_distances_count_and_sum_the_same():
    rng = np.random.default_rng(8)
    for trial in range(40):
        m, d, k = int(rng.integers(20, 6000)), int(rng.integers(1, 40)), int(rng.integers(1, 12))
        X = rng.normal(size=(m, d)) * 10 ** rng.uniform(-3, 3)
        if trial % 3:
            X = X.astype(np.float32).astype(np.float64)
        if trial % 4 == 0:
            X = np.round(X)
        X[rng.random(X.shape) < 0.1] *= 1e-9
        e = K.value_exponent(np.abs(X).max())
        batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(m, np.int32)), pa.array(list(X), pa.list_(pa.float64()))], names=["ds", "features"])
        model = {"C": X[:k].copy(), "E": e} | ({"P": X[-k:].copy()} if trial % 2 else {})

        def totals(more):
            out = {}
            for rows in K.pass_kernel(SimpleNamespace(value={0: model | more}))([batch]):
                for _, grp, slot, v in zip(*rows.to_pydict().values()):
                    limb, dim = divmod(slot - K.COORD_SLOT0, d)
                    if slot >= K.COORD_SLOT0:
                        out[grp, dim] = out.get((grp, dim), 0) + (v << K.LIMB_WEIGHTS[limb])
                    elif slot < K.SLOT_SSE0:
                        out[grp, "count", slot] = v
            return {key: v for key, v in out.items() if v}

        assert totals({}) == totals({"Ep": K.squared_exponent(e, d)}), trial


def test_points_of_small_batches_share_blocks():
    batches = [pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([i, -i])], names=["ds", "point_id"]) for i in range(50)]
    (packed,) = K.pack(batches)
    assert packed.column("ds").to_pylist() == [0, 1]
    ids = [pa.ipc.open_stream(b.as_buffer()).read_all().column("point_id").to_pylist() for b in packed.column("block")]
    assert ids == [list(range(50)), [-i for i in range(50)]]
