"""Arrow kernels that run inside Spark tasks for the iterative fits.

Each Lloyd pass is one ``mapInArrow`` over the persisted points followed by a ``groupBy``
that merges the per-partition partial statistics. Centroids travel to the tasks in a
broadcast variable whose size is checked by the caller.

Two numeric rules make the results independent of how rows are partitioned:

* Squared distances are summed over dimensions in order, exactly as the column expression
  ``aggregate(zip_with(...))`` does, and the nearest centroid is the first one reaching the
  minimum (ties go to the lowest index).
* Sums of coordinates are exact. Every float64 value ``v`` with ``|v| < 2**E`` is written as
  four small integers (limbs) whose weighted sum is ``v`` rounded to a multiple of
  ``2**(E-92)``, far below float64 resolution. Integer sums are associative, so the total does
  not depend on the order in which partitions are merged; the mean is then rounded once.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

N_LIMBS = 4
LIMB_WEIGHTS = (66, 40, 20, 0)  # powers of two of the four limbs, in units of 2**(E-92)
FRACTION_BITS = 92

# Slots of a pass statistic row: per (dataset, cluster) the point count, the number of points
# that changed cluster, the four limbs of the sum of squared distances, then the limbs of the
# coordinate sums (limb-major: slot = COORD_SLOT0 + limb * d + dim).
SLOT_COUNT = 0
SLOT_MOVED = 1
SLOT_SSE0 = 2
COORD_SLOT0 = SLOT_SSE0 + N_LIMBS

STAT_SCHEMA = "ds INT, grp INT, slot INT, ival BIGINT"
ASSIGN_SCHEMA = "point_id BIGINT, ds INT, cluster INT, sq_dist DOUBLE"
CANDIDATE_SCHEMA = "ds INT, grp INT, key DOUBLE, point_id BIGINT, sq_dist DOUBLE, features ARRAY<DOUBLE>"


def value_exponent(max_abs: float) -> int:
    """Smallest E with |v| < 2**E for every value up to ``max_abs``."""
    if not max_abs or not math.isfinite(max_abs):
        return 0
    return math.frexp(max_abs)[1]


def squared_exponent(e: int, d: int) -> int:
    """Exponent bounding squared distances between vectors whose coordinates are below 2**e."""
    return 2 * e + 2 + max(1, math.ceil(math.log2(max(d, 1)))) + 1


def exact_limbs(values: np.ndarray, exponent: int, as_float: bool = False) -> list[np.ndarray]:
    """Four arrays of integers whose weighted sum is ``values`` on a grid of ``2**(exponent-92)``.

    Every limb is below 2**27 in absolute value, so int64 sums of up to 2**36 values are exact,
    and so are float64 sums of up to 2**26 values in any order. ``as_float`` returns the limbs
    as integer-valued float64 arrays for such sums, without the lower two where these are all
    zero, as they mostly are for widened float32 values.
    """
    # Scaling by powers of two is exact, so plain products replace ldexp.
    a = np.asarray(values, dtype=np.float64) * math.ldexp(1.0, 52 - exponent)
    hi = np.trunc(a)
    a -= hi
    h1 = np.floor(hi * 2.0**-26)
    h0 = hi - h1 * 2.0**26
    if as_float and not a.any():
        return [h1, h0]
    lo = np.rint(a * 2.0**40)
    l1 = np.floor(lo * 2.0**-20)
    l0 = lo - l1 * 2.0**20
    limbs = [h1, h0, l1, l0]
    return limbs if as_float else [x.astype(np.int64) for x in limbs]


def limbs_to_fraction(limb_sums, exponent: int) -> Fraction:
    total = 0
    for s, w in zip(limb_sums, LIMB_WEIGHTS):
        total += int(s) << w
    return Fraction(total) * (Fraction(2) ** (exponent - FRACTION_BITS))


def distances_to_each(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """(m, k) squared distances: (x - c)^2 added over dimensions in order, for all centroids at
    once (the same operations per element as a dimension loop, so the sums are bit-identical)."""
    m = X.shape[0]
    k, d = C.shape
    out = np.zeros((m, k))
    tmp = np.empty((m, k))
    for i in range(d):
        np.subtract(X[:, i:i + 1], C[None, :, i], out=tmp)
        np.multiply(tmp, tmp, out=tmp)
        np.add(out, tmp, out=out)
    return out


EPS = np.finfo(np.float64).eps


# Numbers in a matrix that a kernel works on at a time: few enough to stay in a core's cache, where
# the same operations take a fraction of the time that they take in memory.
CACHED_CELLS = 32_000


def blocks(m: int, width: int) -> list[slice]:
    """Slices that cut ``m`` rows of ``width`` numbers into blocks of about ``CACHED_CELLS``."""
    size = min(4000, max(250, CACHED_CELLS // max(1, width)))
    return [slice(start, start + size) for start in range(0, m, size)]


def exact_distance_to(X: np.ndarray, C: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """Squared distance of each row of X to its chosen centroid, added in dimension order."""
    return _summed_in_order(np.ascontiguousarray((X - C[idx]).T))


def _summed_in_order(diff: np.ndarray) -> np.ndarray:
    """The squares of every column of ``diff``, which is overwritten, added from the first row to the last."""
    diff *= diff
    acc = np.zeros(diff.shape[1])
    for row in diff:
        acc += row
    return acc


def one_hot(idx: np.ndarray, k: int) -> np.ndarray:
    """A (k, m) matrix with a 1 in row ``idx[i]`` of column i."""
    out = np.zeros((k, len(idx)))
    out[idx, np.arange(len(idx))] = 1.0
    return out


# Above this many clusters a one-hot product wastes work; centroids are looked up and sums are
# taken over sorted segments instead.
ONEHOT_MAX_K = 64


def nearest(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest row of C for every row of X.

    The result is that of comparing distances summed in dimension order, the first minimum
    winning (ties go to the lowest index). A matrix-product estimate picks the winner wherever
    its error bound proves the choice; rows whose runner-up is within that bound are decided
    with the exact dimension-order distances. The returned distance is always the exact one.
    """
    m = X.shape[0]
    k, d = C.shape
    idx, dist = np.zeros(m, dtype=np.int32), np.zeros(m)
    Ct = np.ascontiguousarray(C.T)
    cc = np.einsum("ij,ij->i", C, C)
    for part in blocks(m, max(k, d)):
        T = np.ascontiguousarray(X[part].T)
        if k > 1:
            # The squared distance without |x|^2, which is the same for all centroids.
            est = C @ T
            est *= -2.0
            est += cc[:, None]
            # Both the estimate and the dimension-order sum are within gamma*(|x|^2+|c|^2) of the true
            # value (gamma well above (d+2) eps), so two estimates further apart than this are in order.
            bound = 8.0 * (d + 4) * EPS * (np.einsum("ij,ij->j", T, T) + cc.max()) + 2e-300
            close = est <= est.min(axis=0) + bound
            found = close.argmax(axis=0)
            unclear = np.flatnonzero(np.add.reduce(close.view(np.uint8), axis=0, dtype=np.int32) != 1)
            if unclear.size:
                found[unclear] = np.argmin(distances_to_each(X[part][unclear], C), axis=1)
            idx[part] = found
        own = Ct @ one_hot(idx[part], k) if k <= ONEHOT_MAX_K else Ct.take(idx[part], axis=1)
        dist[part] = _summed_in_order(np.subtract(T, own, out=own))
    return idx, dist


def members(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """A (k, m) matrix that is true where a row of C is the nearest to a row of X: what ``nearest`` finds, without distances."""
    m, d = X.shape
    if len(C) == 1:
        return np.ones((1, m), dtype=bool)
    cc = np.einsum("ij,ij->i", C, C)
    est = (-2.0 * C) @ X.T
    est += cc[:, None]
    close = est <= est.min(axis=0) + (8.0 * (d + 4) * EPS * (np.einsum("ij,ij->i", X, X) + cc.max()) + 2e-300)
    if np.count_nonzero(close) != m:
        unclear = np.flatnonzero(np.add.reduce(close.view(np.uint8), axis=0, dtype=np.int32) != 1)
        found = np.argmin(distances_to_each(X[unclear], C), axis=1)
        close[:, unclear] = False
        close[found, unclear] = True
    return close


def _group_sums(keys: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sums of the rows of integer-valued ``values`` (m, w) per key in [0, n_groups), as int64."""
    out = np.zeros((n_groups, values.shape[1]), dtype=np.int64)
    if len(keys) == 0:
        return out
    order = np.argsort(keys, kind="stable")
    sk = keys[order]
    starts = np.flatnonzero(np.r_[True, sk[1:] != sk[:-1]])
    out[sk[starts]] = np.add.reduceat(values[order], starts, axis=0).astype(np.int64)
    return out


def iter_groups(batch: pa.RecordBatch, ds_name: str, feat_name: str, dims: dict):
    """Split a batch into per-dataset (ds, row indices, X) with X as an (m, d) float64 matrix."""
    ds = batch.column(ds_name).to_numpy(zero_copy_only=False).astype(np.int64)
    if len(ds) == 0:
        return
    arr = batch.column(feat_name)
    vals = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    lens = arr.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.zeros(len(lens), dtype=np.int64)
    if len(lens) > 1:
        np.cumsum(lens[:-1], out=starts[1:])
    first = int(ds[0])
    if first in dims and (ds == first).all() and len(vals) == len(ds) * dims[first]:
        yield first, np.arange(len(ds)), vals.reshape(len(ds), dims[first])
        return
    order = np.argsort(ds, kind="stable")
    sds = ds[order]
    cuts = np.flatnonzero(sds[1:] != sds[:-1]) + 1
    for rows in np.split(order, cuts):
        g = int(ds[rows[0]])
        if g not in dims:
            continue
        d = dims[g]
        X = vals[starts[rows][:, None] + np.arange(d)[None, :]]
        yield g, rows, X


PACKED_SCHEMA = "ds INT, block BINARY"


# Size from which a dataset's points make a block, and of all points that wait for more of their dataset.
BLOCK_BYTES = 1 << 20
WAITING_BYTES = 32 << 20


def pack(batches):
    """mapInArrow function: the points of a dataset in blocks of about ``BLOCK_BYTES``, each one value in Arrow's stream format.

    Spark then hands them to a kernel as they are, where it converts plain rows number by number in every pass.
    """
    waiting: dict[int, list[pa.RecordBatch]] = {}

    def size(g: int) -> int:
        return sum(b.nbytes for b in waiting[g])

    def block(g: int) -> bytes:
        sink = pa.BufferOutputStream()
        points = pa.Table.from_batches(waiting.pop(g)).combine_chunks()
        with pa.ipc.new_stream(sink, points.schema) as stream:
            stream.write_table(points)
        return sink.getvalue().to_pybytes()

    def packed(found: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array([block(g) for g in found], pa.binary())], names=["ds", "block"])

    for batch in batches:
        ds = batch.column("ds").to_numpy(zero_copy_only=False)
        found = np.unique(ds).tolist()
        for g in found:
            waiting.setdefault(g, []).append(batch if len(found) == 1 else batch.take(pa.array(np.flatnonzero(ds == g))))
        full = [g for g in found if size(g) >= BLOCK_BYTES]
        if full:
            yield packed(full)
        if sum(map(size, waiting)) >= WAITING_BYTES:
            yield packed(sorted(waiting))
    if waiting:
        yield packed(sorted(waiting))


def unpacked(kernel):
    """The kernel for points that are stored as ``pack`` returns them."""

    def run(batches):
        return kernel(points for batch in batches for block in batch.column("block") for points in pa.ipc.open_stream(block.as_buffer()))

    return run


class PassAccumulator:
    """Partial statistics of one partition for one dataset."""

    def __init__(self, k: int, d: int):
        self.k, self.d = k, d
        self.stats = np.zeros((k, COORD_SLOT0 + N_LIMBS * d), dtype=np.int64)

    def add(self, X, idx, best, prev_idx, e_coord: int, e_sq: int | None):
        k, d = self.k, self.d
        self.stats[:, SLOT_COUNT] += np.bincount(idx, minlength=k)
        if prev_idx is None:
            self.stats[:, SLOT_MOVED] += np.bincount(idx, minlength=k)
        else:
            self.stats[:, SLOT_MOVED] += np.bincount(idx[idx != prev_idx], minlength=k)
        for part in blocks(len(idx), d):
            rows = idx[part]
            if k <= ONEHOT_MAX_K:
                onehot = one_hot(rows, k)

                def per_cluster(values):
                    return (onehot @ values).astype(np.int64)
            else:
                def per_cluster(values):
                    return _group_sums(rows, values.reshape(len(rows), -1), k).reshape((k,) + values.shape[1:])
            for i, limb in enumerate([] if e_sq is None else exact_limbs(best[part], e_sq, as_float=True)):
                self.stats[:, SLOT_SSE0 + i] += per_cluster(limb)
            for i, limb in enumerate(exact_limbs(X[part], e_coord, as_float=True)):
                self.stats[:, COORD_SLOT0 + i * d: COORD_SLOT0 + (i + 1) * d] += per_cluster(limb)

    def add_members(self, X, own, before, e_coord: int):
        """The same without distances, for the rows of one block: ``own`` and ``before`` are (k, m) matrices of ``members``.

        Coordinates are rounded to a grid on which the block's sums are exact. Few float32 values
        are not on it already; what is left of these is added in limbs.
        """
        m = len(X)
        self.stats[:, SLOT_COUNT] += np.count_nonzero(own, axis=1)
        self.stats[:, SLOT_MOVED] += np.count_nonzero(own if before is None else own & ~before, axis=1)
        weights, bits = own.astype(np.float64), 52 - m.bit_length()
        rounder = math.ldexp(1.5, e_coord + 52 - bits)
        on_grid = X + rounder
        on_grid -= rounder
        self._carry((weights @ on_grid) * math.ldexp(1.0, bits - e_coord), FRACTION_BITS - bits, 0)
        left = np.subtract(X, on_grid, out=on_grid)
        rows = np.flatnonzero(np.bitwise_or.reduce(left.view(np.int64), axis=1))
        if rows.size:
            units = np.rint(left[rows] * math.ldexp(1.0, FRACTION_BITS - e_coord))
            high = np.floor(units * 2.0**-26)
            self._carry(weights[:, rows] @ high, 26, 1)
            self._carry(weights[:, rows] @ (units - high * 2.0**26), 0, 2)

    def _carry(self, sums, shift: int, limb: int):
        """Adds coordinate sums in units of ``2**shift`` to a limb and the next lower one."""
        d, sums = self.d, sums.astype(np.int64)
        up = LIMB_WEIGHTS[limb] - shift
        at = COORD_SLOT0 + limb * d
        self.stats[:, at: at + d] += sums >> up
        self.stats[:, at + d: at + 2 * d] += (sums & ((1 << up) - 1)) << (shift - LIMB_WEIGHTS[limb + 1])

    def rows(self, g: int):
        k, w = self.stats.shape
        nz = self.stats != 0
        grp, slot = np.nonzero(nz)
        return np.full(len(grp), g, np.int32), grp.astype(np.int32), slot.astype(np.int32), self.stats[nz]


def models_by_dataset(payload: dict, key: str = "C") -> tuple[dict[int, list], dict[int, int]]:
    """Group model ids by the dataset index they read (``ds``, default the model id itself)."""
    by_ds: dict[int, list] = {}
    for m, p in payload.items():
        by_ds.setdefault(int(p.get("ds", m)), []).append(m)
    dims = {g: payload[ms[0]][key].shape[1] for g, ms in by_ds.items()}
    return by_ds, dims


def pass_kernel(bc, ds_col: str = "ds", feat_col: str = "features"):
    """mapInArrow function: assign points to the nearest centroid and emit partial statistics.

    ``bc.value`` maps a model id to a dict with ``C`` (k x d centroids used for this pass),
    ``ds`` (the dataset index whose points the model reads; several models may share one),
    optional ``P`` (centroids of the previous pass, to count reassigned points), and ``E`` and
    ``Ep`` (exponents for coordinate and squared-distance sums). Without ``Ep``, squared distances
    are not summed, which takes a fraction of the time. Output rows carry the model id in the
    ``ds`` column.
    """

    def run(batches):
        payload = bc.value
        by_ds, dims = models_by_dataset(payload)
        accs: dict[int, PassAccumulator] = {}
        for batch in batches:
            for g, _rows, X in iter_groups(batch, ds_col, feat_col, dims):
                for m in by_ds[g]:
                    p = payload[m]
                    k, d = p["C"].shape
                    acc = accs.get(m)
                    if acc is None:
                        acc = accs[m] = PassAccumulator(k, d)
                    if p.get("Ep") is None and k <= ONEHOT_MAX_K:
                        for part in blocks(len(X), max(k, d)):
                            before = members(X[part], p["P"]) if p.get("P") is not None else None
                            acc.add_members(X[part], members(X[part], p["C"]), before, p["E"])
                        continue
                    idx, best = nearest(X, p["C"])
                    prev = nearest(X, p["P"])[0] if p.get("P") is not None else None
                    acc.add(X, idx, best, prev, p["E"], p.get("Ep"))
        cols = [[], [], [], []]
        for g, acc in accs.items():
            for c, v in zip(cols, acc.rows(g)):
                c.append(v)
        if cols[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cols[0]), pa.int32()), pa.array(np.concatenate(cols[1]), pa.int32()),
                 pa.array(np.concatenate(cols[2]), pa.int32()), pa.array(np.concatenate(cols[3]), pa.int64())],
                names=["ds", "grp", "slot", "ival"],
            )

    return run


def assign_kernel(bc, ds_col: str = "ds", feat_col: str = "features", id_col: str = "point_id"):
    """mapInArrow function: one output row per point with its nearest centroid and distance."""

    def run(batches):
        payload = bc.value
        dims = {g: p["C"].shape[1] for g, p in payload.items()}
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            for g, rows, X in iter_groups(batch, ds_col, feat_col, dims):
                idx, best = nearest(X, payload[g]["C"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows], pa.int64()), pa.array(np.full(len(rows), g, np.int32), pa.int32()),
                     pa.array(idx, pa.int32()), pa.array(best, pa.float64())],
                    names=["point_id", "ds", "cluster", "sq_dist"],
                )

    return run


def distance_kernel(bc, ds_col: str = "ds", feat_col: str = "features", id_col: str = "point_id"):
    """mapInArrow function: one output row per point and centroid of its dataset with their distance."""

    def run(batches):
        payload = bc.value
        dims = {g: p["C"].shape[1] for g, p in payload.items()}
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            for g, rows, X in iter_groups(batch, ds_col, feat_col, dims):
                found = distances_to_each(X, payload[g]["C"])
                m, k = found.shape
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[rows], k), pa.int64()), pa.array(np.full(m * k, g, np.int32), pa.int32()),
                     pa.array(np.tile(np.arange(k, dtype=np.int32), m), pa.int32()), pa.array(found.ravel(), pa.float64())],
                    names=["point_id", "ds", "cluster", "sq_dist"],
                )

    return run


def silhouette_kernel(bc, ds_col: str = "ds", feat_col: str = "features", id_col: str = "point_id"):
    """mapInArrow function: one output row per point with its cluster and, as ``sq_dist``, its silhouette.

    ``bc.value[g]`` holds the centroids ``C`` that assign the points, and the ``means``,
    ``variance`` and ``counts`` of the clusters' points.
    """

    def run(batches):
        payload = bc.value
        dims = {g: p["C"].shape[1] for g, p in payload.items()}
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            for g, rows, X in iter_groups(batch, ds_col, feat_col, dims):
                p = payload[g]
                idx, at = nearest(X, p["C"])[0], np.arange(len(rows))
                apart = np.where(p["counts"] > 0, distances_to_each(X, p["means"]) + p["variance"], np.inf)
                n = p["counts"][idx]
                own = apart[at, idx] * n / np.maximum(n - 1, 1)
                apart[at, idx] = np.inf
                other = apart.min(axis=1)
                alone = np.isinf(other)
                other[alone] = 0.0
                most = np.maximum(own, other)
                score = np.where((n > 1) & (most > 0), (other - own) / np.where(most > 0, most, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows], pa.int64()), pa.array(np.full(len(rows), g, np.int32), pa.int32()),
                     pa.array(idx, pa.int32()), pa.array(score, pa.float64(), mask=alone)],
                    names=["point_id", "ds", "cluster", "sq_dist"],
                )

    return run


def farthest_kernel(bc, ds_col: str = "ds", feat_col: str = "features", id_col: str = "point_id"):
    """mapInArrow function: per partition and model, the ``m`` points farthest from their own
    nearest centroid (ties by smaller point_id), with their features. ``bc.value[model]`` holds
    ``C``, ``m`` and ``ds``."""

    def run(batches):
        payload = bc.value
        by_ds, dims = models_by_dataset(payload)
        best_rows: dict[int, list] = {}
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            for g, rows, X in iter_groups(batch, ds_col, feat_col, dims):
                for model in by_ds[g]:
                    m = payload[model]["m"]
                    idx, dist = nearest(X, payload[model]["C"])
                    order = np.lexsort((ids[rows], -dist))[:m]
                    kept = best_rows.setdefault(model, [])
                    kept.extend((float(dist[o]), int(ids[rows][o]), int(idx[o]), X[o].tolist()) for o in order)
                    kept.sort(key=lambda t: (-t[0], t[1]))
                    del kept[m:]
        out = [(g, -1, 0.0, pid, dist, feats) for g, kept in best_rows.items() for dist, pid, _c, feats in kept]
        if out:
            yield _candidate_batch(out)

    return run


def _candidate_batch(rows):
    ds, grp, key, pid, dist, feats = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ds, pa.int32()), pa.array(grp, pa.int32()), pa.array(key, pa.float64()), pa.array(pid, pa.int64()),
         pa.array(dist, pa.float64()), pa.array(feats, pa.list_(pa.float64()))],
        names=["ds", "grp", "key", "point_id", "sq_dist", "features"],
    )


_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = x.astype(np.uint64) + _M1
        z = (z ^ (z >> np.uint64(30))) * _M2
        z = (z ^ (z >> np.uint64(27))) * _M3
        return z ^ (z >> np.uint64(31))


def uniform_from_hash(h: np.ndarray, stream: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from a per-point 64-bit hash and a stream number."""
    with np.errstate(over="ignore"):
        s = mix64(np.array([stream], dtype=np.uint64))[0]
        z = mix64(h.astype(np.int64).view(np.uint64) ^ s)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def kmeanspp_draw_kernel(bc, ds_col="ds", feat_col="features", id_col="point_id", hash_col="h"):
    """mapInArrow function for one k-means++ round.

    ``bc.value[g]`` holds ``chosen`` (centres picked so far), ``chosen_ids``, ``trials`` and
    ``stream``. For every trial t a point wins with probability proportional to its squared
    distance to the nearest chosen centre: its key is -ln(u)/d2 and the smallest key wins
    (exponential race). Points at distance 0 take no part. Group -1 carries the smallest
    unused point_id, taken when every point is at distance 0.
    """

    def run(batches):
        payload = bc.value
        dims = {g: p["chosen"].shape[1] for g, p in payload.items()}
        best: dict[tuple[int, int], tuple] = {}

        def offer(g, t, key, pid, dist, feats):
            cur = best.get((g, t))
            if cur is None or (key, pid) < (cur[2], cur[3]):
                best[(g, t)] = (g, t, key, pid, dist, feats)

        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            hs = batch.column(hash_col).to_numpy(zero_copy_only=False)
            for g, rows, X in iter_groups(batch, ds_col, feat_col, dims):
                p = payload[g]
                _, d2 = nearest(X, p["chosen"])
                gid = ids[rows]
                unused = ~np.isin(gid, p["chosen_ids"])
                if unused.any():
                    j = int(np.argmin(np.where(unused, gid, np.iinfo(np.int64).max)))
                    offer(g, -1, 0.0, int(gid[j]), float(d2[j]), X[j].tolist())
                pos = d2 > 0
                if not pos.any():
                    continue
                for t in range(p["trials"]):
                    u = uniform_from_hash(hs[rows], p["stream"] * 1000 + t)
                    key = np.where(pos, -np.log(u) / np.where(pos, d2, 1.0), np.inf)
                    kmin = key.min()
                    cand = np.flatnonzero(key == kmin)
                    j = int(cand[np.argmin(gid[cand])])
                    offer(g, t, float(kmin), int(gid[j]), float(d2[j]), X[j].tolist())
        if best:
            yield _candidate_batch(list(best.values()))

    return run


ROUND_SCHEMA = "ds INT, grp INT, slot INT, ival BIGINT, key DOUBLE, point_id BIGINT, sq_dist DOUBLE, features ARRAY<DOUBLE>"
# In a round's output, the draws of the next round as if candidate c had won have the groups
# c * DRAWS + trial, with the last one for the smallest unused point_id; their slot is DRAW_SLOT.
DRAWS = 1000
DRAW_SLOT = -1


def kmeanspp_round_kernel(bc, ds_col="ds", feat_col="features", id_col="point_id", hash_col="h"):
    """mapInArrow function: scores a round's candidates and draws the next round's in one pass.

    ``bc.value[g]`` holds ``chosen`` and ``chosen_ids``, ``candidates`` (t x d) and
    ``candidate_ids``, ``Ep``, and ``trials`` and ``stream`` of the next round. For each
    candidate there are the exact partial sums of squared distances to the nearest centre with
    it, in the squared-distance limb slots, and draws by these distances as in
    ``kmeanspp_draw_kernel``.
    """

    def run(batches):
        payload = bc.value
        dims = {g: p["chosen"].shape[1] for g, p in payload.items()}
        sums: dict[tuple[int, int], np.ndarray] = {}
        best: dict[tuple[int, int], tuple] = {}

        def offer(g, grp, key, pid, dist, feats):
            cur = best.get((g, grp))
            if cur is None or (key, pid) < cur[:2]:
                best[(g, grp)] = (key, pid, dist, feats)

        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            hs = batch.column(hash_col).to_numpy(zero_copy_only=False)
            for g, rows, X in iter_groups(batch, ds_col, feat_col, dims):
                p = payload[g]
                gid, d2 = ids[rows], nearest(X, p["chosen"])[1]
                races = [-np.log(uniform_from_hash(hs[rows], p["stream"] * 1000 + t)) for t in range(p["trials"])]
                for c, dist in enumerate(np.minimum(distances_to_each(X, p["candidates"]), d2[:, None]).T):
                    acc = sums.setdefault((g, c), np.zeros(N_LIMBS, dtype=np.int64))
                    acc += [int(x.sum()) for x in exact_limbs(dist, p["Ep"])]
                    unused = ~np.isin(gid, np.append(p["chosen_ids"], p["candidate_ids"][c]))
                    if unused.any():
                        j = int(np.argmin(np.where(unused, gid, np.iinfo(np.int64).max)))
                        offer(g, (c + 1) * DRAWS - 1, 0.0, int(gid[j]), float(dist[j]), X[j].tolist())
                    pos = dist > 0
                    if not pos.any():
                        continue
                    for t, race in enumerate(races):
                        key = np.where(pos, race / np.where(pos, dist, 1.0), np.inf)
                        cand = np.flatnonzero(key == key.min())
                        j = int(cand[np.argmin(gid[cand])])
                        offer(g, c * DRAWS + t, float(key[j]), int(gid[j]), float(dist[j]), X[j].tolist())
        out = [(g, c, SLOT_SSE0 + i, int(acc[i]), None, None, None, None) for (g, c), acc in sums.items() for i in range(N_LIMBS)]
        out += [(g, grp, DRAW_SLOT, 0, *row) for (g, grp), row in best.items()]
        if out:
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(col, kind) for col, kind in zip(zip(*out), types)],
                                             names=[c.split()[0] for c in ROUND_SCHEMA.split(", ")])

    return run
