"""Lloyd's algorithm over many point sets at once.

Points are persisted once and never shuffled by a pass. Every pass is one Spark job: the
Arrow kernel assigns each point to its nearest centroid and accumulates exact partial sums
per partition, a ``groupBy`` merges the partials (or the driver, when partitions x model
size is provably small), and only per-cluster statistics (k x d numbers per dataset) reach
the driver, which updates the centroids and applies the stop rule. All datasets that are
still running share each pass.

Variants (one function, three switches):

* ``stop="shift"``: stop after the first pass whose largest absolute centroid coordinate
  change is <= tol (default 1e-12).
* ``stop="stable"``: stop after the first pass in which no point changed cluster and the
  shift is <= tol (default 1e-6). Before pass 1 no point has a cluster.
* ``stop="variance"``: stop when no point changed cluster, or when the sum of squared
  centroid shifts is <= tol x the mean per-dimension population variance (default 1e-4).
* ``empty="keep"`` keeps an empty cluster's centroid; ``empty="relocate"`` moves it onto
  the point farthest from its own centroid.

Whether points changed cluster is only counted where the rule depends on it: sums are exact, so
while the shift is above the tolerance some point has moved, and if none has, the shift is 0,
unless a centroid was relocated in the pass before.

A pass assigns, then updates, so on a capped run the reported sizes are one update behind
the final centroids. The iteration count includes the pass that detected convergence.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lloydkit.operators import kernel as K
from lloydkit.operators.points import DatasetInfo
from lloydkit.session import ship_package
from lloydkit.sources.tables import read_if_present

DEFAULT_MAX_ITER = 20
# Upper bound on the centroid bytes shipped to the tasks in one broadcast. Datasets whose
# models do not fit together are run in several groups, each a separate job per pass.
MAX_BROADCAST_BYTES = 256 << 20


@dataclass
class FitOptions:
    stop: str = "shift"
    tol: float | None = None
    empty: str = "keep"
    max_iter: int = DEFAULT_MAX_ITER
    track_reassigned: bool = False
    track_sse: bool = True  # whether the history has each pass's squared error, which takes more time than the fit itself

    def tolerance(self) -> float:
        if self.tol is not None:
            return self.tol
        return {"shift": 1e-12, "stable": 1e-6, "variance": 1e-4}[self.stop]


@dataclass
class DatasetFit:
    info: DatasetInfo
    centroids: np.ndarray
    sizes: list[int] = field(default_factory=list)
    iterations: int = 0
    converged: bool = False
    done: bool = False
    used: np.ndarray | None = None  # centroids used for the assignment of the last pass
    relocated: bool = True  # whether the last pass moved a centroid other than to a mean, or may have
    history: list[dict] = field(default_factory=list)
    seconds: float = 0.0  # wall time of its passes; models fitted together share them


# Size of one partition of the persisted points: each pass runs one task per partition, so
# many tiny partitions cost scheduling and worker time while huge ones limit parallelism.
TARGET_PARTITION_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 48
# Fewer rows than this per task are not worth a task of their own; above it, points are spread
# over at least the default parallelism so compute-heavy passes use every core.
ROWS_PER_TASK = 10_000

# Partial statistic rows (partitions x clusters x slots) up to this count are merged on the
# driver in one stage; above it Spark merges them with a groupBy first.
DRIVER_MERGE_ROWS = 2_000_000


@dataclass
class PreparedPoints:
    """Valid points keyed by a small dataset index, persisted for repeated passes."""

    df: DataFrame
    infos: list[DatasetInfo]
    partitions: int | None = None
    stored: DataFrame | None = None
    rows: DataFrame | None = None  # the same points as plain rows, where ``df`` has them packed

    def workers(self, spark: SparkSession) -> int:
        """Tasks of a pass that can run at the same time."""
        return max(1, min(self.partitions or 1, spark.sparkContext.defaultParallelism))

    def limited(self, tasks: int) -> PreparedPoints:
        """The same stored points, read by at most ``tasks`` tasks in a pass."""
        stored = self.df if self.stored is None else self.stored
        return PreparedPoints(stored.coalesce(tasks), self.infos, min(tasks, self.partitions or tasks), stored)

    def only(self, info: DatasetInfo, spark: SparkSession, parallelism: int | None = None) -> PreparedPoints:
        """A stored copy of one dataset's points."""
        df = self.df.filter(F.col("ds") == info.index).coalesce(partitions_for(spark, [info], parallelism))
        return _stored(df, [info])

    def by_index(self) -> dict[int, DatasetInfo]:
        return {i.index: i for i in self.infos}

    def release(self):
        (self.df if self.stored is None else self.stored).unpersist()


def indexed_points(spark: SparkSession, valid: DataFrame, infos: list[DatasetInfo], extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Valid points with their dataset's index in place of its name, and only what the kernels read."""
    index = spark.createDataFrame([(i.name, i.index) for i in infos], "dataset STRING, ds INT")
    features = F.col("features")
    if infos and all(i.f32_exact for i in infos):
        features = features.cast("array<float>")
    return valid.join(F.broadcast(index), "dataset").select("ds", "point_id", features.alias("features"), *extra_cols)


def partitions_for(spark: SparkSession, infos: list[DatasetInfo], parallelism: int | None = None) -> int:
    """Partitions of about ``TARGET_PARTITION_BYTES``, but at least one for each core and ``ROWS_PER_TASK`` rows."""
    width = 4 if infos and all(i.f32_exact for i in infos) else 8
    size = sum(i.n * (i.d * width + ROW_OVERHEAD_BYTES) for i in infos)
    spread = min(spark.sparkContext.defaultParallelism, math.ceil(sum(i.n for i in infos) / ROWS_PER_TASK))
    return max(parallelism or 1, math.ceil(size / TARGET_PARTITION_BYTES), spread)


def _stored(df: DataFrame, infos: list[DatasetInfo], rows: DataFrame | None = None) -> PreparedPoints:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return PreparedPoints(df, infos, df.rdd.getNumPartitions(), rows=rows)


def prepare_points(spark: SparkSession, valid: DataFrame, infos: list[DatasetInfo], parallelism: int | None = None,
                   extra_cols: tuple[str, ...] = (), packed: bool = False) -> PreparedPoints:
    """Attach the dataset index, keep only what the kernels read, and persist.

    The index table has one row per dataset, already collected to the driver, so its size is
    known before it is broadcast. ``parallelism`` limits the tasks of a pass, not how the copy is
    stored: it is cut into partitions of about ``TARGET_PARTITION_BYTES`` (estimated from the profile), but over at
    least the default parallelism once there are ``ROWS_PER_TASK`` rows per task; partitions
    are merged without a shuffle when there are too many. When every coordinate is a widened float32 value (known from
    the profile), the copy is stored as float32, which halves its memory and the bytes sent to
    the kernels each pass; the kernels widen to float64 exactly. ``packed`` points are stored in blocks
    that only ``run_kernel`` can read, which makes a pass several times as fast.
    """
    target = partitions_for(spark, infos, parallelism)
    current = valid.rdd.getNumPartitions()
    # Merged before the join: after it, a task would hold the joined table once for each partition that it reads.
    rows = df = indexed_points(spark, valid.coalesce(target) if current > target else valid, infos, extra_cols)
    if current < target:
        df = df.repartition(target)
    if packed:
        ship_package(spark)
        df = df.mapInArrow(K.pack, K.PACKED_SCHEMA)
    prepared = _stored(df, infos, rows if packed else None)
    return prepared.limited(parallelism) if parallelism else prepared


def _bounds(prepared: PreparedPoints) -> dict:
    return {"partitions": prepared.partitions, "max_points": max((i.n for i in prepared.infos), default=0)}


def _broadcast_groups(payload_bytes: dict[int, int], limit: int = MAX_BROADCAST_BYTES) -> list[list[int]]:
    groups, cur, size = [], [], 0
    for g, b in sorted(payload_bytes.items()):
        if cur and size + b > limit:
            groups.append(cur)
            cur, size = [], 0
        cur.append(g)
        size += b
    if cur:
        groups.append(cur)
    return groups


def _merge_on_driver(df: DataFrame) -> list:
    """Sum partial statistic rows by (ds, grp, slot) on the driver (bounded row count)."""
    table = df.toArrow()
    if table.num_rows == 0:
        return []
    merged = table.group_by(["ds", "grp", "slot"]).aggregate([("ival", "sum")])
    return [{"ds": d, "grp": g, "slot": s, "v": v} for d, g, s, v in zip(
        merged.column("ds").to_pylist(), merged.column("grp").to_pylist(), merged.column("slot").to_pylist(),
        merged.column("ival_sum").to_pylist())]


# Packed blocks that Spark hands to a Python worker at once: by default it would be 64 MB of them.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within keep the Python workers' memory small, however many points a partition has."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def run_kernel(spark: SparkSession, points: DataFrame, payload: dict, make_kernel, schema: str,
               reduce: str = "sum", partitions: int | None = None, max_points: int | None = None) -> list:
    """Run one kernel job over the points of the datasets in ``payload``.

    The payload is split into broadcast groups of bounded size; each group is one job. The
    per-partition rows are reduced on Spark before they are collected: ``"sum"`` adds
    statistic rows by (ds, grp, slot), ``"min_key"`` keeps the smallest key per (ds, grp),
    ``"round"`` does both per (ds, grp, slot), and
    ``"farthest"`` keeps the largest distances per dataset.

    With ``"sum"``, when the number of partitions and the model sizes bound the partial rows
    below ``DRIVER_MERGE_ROWS`` (and int64 sums cannot overflow, ``max_points`` < 2**35), the
    partials are merged on the driver, which saves a shuffle stage per pass on small inputs.
    """
    with small_batches(spark):
        return _run_kernel(spark, points, payload, make_kernel, schema, reduce, partitions, max_points)


def _run_kernel(spark, points, payload, make_kernel, schema, reduce, partitions, max_points) -> list:
    ship_package(spark)
    sizes = {g: sum(v.nbytes for v in p.values() if isinstance(v, np.ndarray)) + 1024 for g, p in payload.items()}
    out = []
    for group in _broadcast_groups(sizes):
        part = {g: payload[g] for g in group}
        bc = spark.sparkContext.broadcast(part)
        try:
            datasets = sorted({int(p.get("ds", m)) for m, p in part.items()})
            kernel = K.unpacked(make_kernel(bc)) if "block" in points.columns else make_kernel(bc)
            df = points.filter(F.col("ds").isin(datasets)).mapInArrow(kernel, schema)
            if reduce == "sum":
                slots = sum(p["C"].shape[0] * (K.COORD_SLOT0 + K.N_LIMBS * p["C"].shape[1]) if "C" in p
                            else len(p.get("candidates", [])) * K.N_LIMBS for p in part.values())
                small = partitions is not None and partitions * slots <= DRIVER_MERGE_ROWS
                if small and max_points is not None and max_points < (1 << 35):
                    out.extend(_merge_on_driver(df))
                    continue
                df = df.groupBy("ds", "grp", "slot").agg(F.sum(F.col("ival").cast("decimal(38,0)")).alias("v"))
            elif reduce == "min_key":
                best = F.min_by(F.struct("key", "point_id", "sq_dist", "features"), F.struct("key", "point_id"))
                df = df.groupBy("ds", "grp").agg(best.alias("b")).select("ds", "grp", "b.*")
            elif reduce == "round":
                best = F.min_by(F.struct("key", "point_id", "sq_dist", "features"), F.struct("key", "point_id"))
                df = df.groupBy("ds", "grp", "slot").agg(F.sum(F.col("ival").cast("decimal(38,0)")).alias("v"), best.alias("b")).select(
                    "ds", "grp", "slot", "v", "b.*")
            elif reduce == "farthest":
                mmax = max(int(p.get("m", 1)) for p in part.values())
                w = Window.partitionBy("ds").orderBy(F.desc("sq_dist"), "point_id")
                df = df.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= mmax)
            out.extend(df.toArrow().to_pylist())
        finally:
            bc.destroy()
    return out


@dataclass
class PassStats:
    counts: np.ndarray
    moved: np.ndarray
    sse: float
    sums: list  # k x d exact sums as Python ints (units of 2**(E-92))
    sse_by_cluster: list[float] = field(default_factory=list)


def _stats_from_rows(rows: list, fits: dict[int, DatasetFit], e_coord: dict, e_sq: dict) -> dict[int, PassStats]:
    acc: dict[int, dict] = {}
    for r in rows:
        acc.setdefault(r["ds"], {})[(r["grp"], r["slot"])] = int(r["v"])
    out = {}
    for g, fit in fits.items():
        k, d = fit.centroids.shape
        vals = acc.get(g, {})
        counts = np.array([vals.get((j, K.SLOT_COUNT), 0) for j in range(k)], dtype=np.int64)
        moved = np.array([vals.get((j, K.SLOT_MOVED), 0) for j in range(k)], dtype=np.int64)
        sse = [sum(vals.get((j, K.SLOT_SSE0 + i), 0) << w for i, w in enumerate(K.LIMB_WEIGHTS)) for j in range(k)]
        unit = e_sq[g] - K.FRACTION_BITS
        sums = []
        for j in range(k):
            row = []
            for dim in range(d):
                t = 0
                for i, w in enumerate(K.LIMB_WEIGHTS):
                    t += vals.get((j, K.COORD_SLOT0 + i * d + dim), 0) << w
                row.append(t)
            sums.append(row)
        out[g] = PassStats(counts, moved, math.ldexp(float(sum(sse)), unit), sums, [math.ldexp(float(x), unit) for x in sse])
    return out


def exact_to_float(total: int, e: int, n: int = 1) -> float:
    """``total * 2**(e-92) / n`` rounded once to float64 (Python int division is correctly rounded)."""
    return math.ldexp(total / n, e - K.FRACTION_BITS)


def means(stats: PassStats, old: np.ndarray, e: int) -> np.ndarray:
    """New centroids: exact sums over counts; a cluster without points keeps its old centroid."""
    new = old.copy()
    for j, n in enumerate(stats.counts):
        if n > 0:
            new[j] = [exact_to_float(s, e, int(n)) for s in stats.sums[j]]
    return new


def _relocate(spark, points, fits, stats, e_coord):
    """Move each empty cluster's centroid onto a distinct point farthest from its own centroid."""
    need = {g: int((st.counts == 0).sum()) for g, st in stats.items() if (st.counts == 0).any()}
    if not need:
        return
    payload = {g: {"C": fits[g].used, "m": m, "ds": fits[g].info.index} for g, m in need.items()}
    rows = run_kernel(spark, points, payload, K.farthest_kernel, K.CANDIDATE_SCHEMA, reduce="farthest")
    by_ds: dict[int, list] = {}
    for r in rows:
        by_ds.setdefault(r["ds"], []).append(r)
    for g, m in need.items():
        cands = sorted(by_ds.get(g, []), key=lambda r: (-r["sq_dist"], r["point_id"]))[:m]
        st = stats[g]
        empties = [j for j in range(len(st.counts)) if st.counts[j] == 0]
        C = fits[g].used
        for j, r in zip(empties, cands):
            x = np.array(r["features"], dtype=np.float64)
            old = int(K.nearest(x[None, :], C)[0][0])
            xl = K.exact_limbs(x, e_coord[g])
            point_sum = [sum(int(xl[i][dim]) << w for i, w in enumerate(K.LIMB_WEIGHTS)) for dim in range(len(x))]
            st.counts[old] -= 1
            st.sums[old] = [a - b for a, b in zip(st.sums[old], point_sum)]
            st.counts[j] = 1
            st.sums[j] = point_sum


def mean_variance(spark: SparkSession, prepared: PreparedPoints) -> dict[int, float]:
    """Mean over dimensions of the population variance of each dataset's points (two passes)."""
    infos = prepared.by_index()
    e = {g: K.value_exponent(i.max_abs) for g, i in infos.items()}
    zero = {g: DatasetFit(i, np.zeros((1, i.d))) for g, i in infos.items()}
    payload = {g: {"C": f.centroids, "E": e[g], "Ep": K.squared_exponent(e[g], f.centroids.shape[1])} for g, f in zero.items()}
    rows = run_kernel(spark, prepared.df, payload, K.pass_kernel, K.STAT_SCHEMA, **_bounds(prepared))
    st = _stats_from_rows(rows, zero, e, {g: p["Ep"] for g, p in payload.items()})
    centred = {g: DatasetFit(infos[g], means(st[g], zero[g].centroids, e[g])) for g in infos}
    payload = {g: {"C": f.centroids, "E": e[g], "Ep": K.squared_exponent(e[g], f.centroids.shape[1])} for g, f in centred.items()}
    rows = run_kernel(spark, prepared.df, payload, K.pass_kernel, K.STAT_SCHEMA, **_bounds(prepared))
    st = _stats_from_rows(rows, centred, e, {g: p["Ep"] for g, p in payload.items()})
    return {g: st[g].sse / (infos[g].n * infos[g].d) if infos[g].n and infos[g].d else 0.0 for g in infos}


def evaluate(spark: SparkSession, prepared: PreparedPoints, centroids: dict[int, np.ndarray],
             previous: dict[int, np.ndarray] | None = None, model_ds: dict[int, int] | None = None,
             sse: bool = True) -> dict[int, PassStats]:
    """Assign every point to the given centroids: counts, exact sums and SSE per model.

    Models are keyed by id; ``model_ds`` names the dataset index each model reads (default:
    the id itself), so several models of one dataset are evaluated in the same pass. With
    ``previous``, ``moved`` counts the points whose nearest centroid differs between the
    previous and the given centroids. ``sse`` may be left out to save time.
    """
    infos = prepared.by_index()
    model_ds = model_ds or {m: m for m in centroids}
    e = {m: K.value_exponent(infos[model_ds[m]].max_abs) for m in centroids}
    ep = {m: K.squared_exponent(e[m], infos[model_ds[m]].d) for m in centroids}
    fits = {m: DatasetFit(infos[model_ds[m]], np.asarray(c, dtype=np.float64)) for m, c in centroids.items()}
    payload = {m: {"C": fits[m].centroids, "E": e[m], "Ep": ep[m] if sse else None, "ds": model_ds[m]} for m in fits}
    if previous is not None:
        for g in payload:
            payload[g]["P"] = np.asarray(previous[g], dtype=np.float64)
    rows = run_kernel(spark, prepared.df, payload, K.pass_kernel, K.STAT_SCHEMA, **_bounds(prepared))
    return _stats_from_rows(rows, fits, e, ep)


def fit(spark: SparkSession, prepared: PreparedPoints, seeds: dict[int, np.ndarray], options: FitOptions,
        state_dir: str | None = None, resume: bool = False, stop_after: int | None = None,
        model_ds: dict[int, int] | None = None) -> dict[int, DatasetFit]:
    """Run Lloyd passes on every dataset in ``seeds`` until each one stops.

    ``state_dir`` (a folder on shared storage) receives the state of every dataset after
    every pass; with ``resume`` the fit starts from the last saved pass and skips datasets
    that had finished. ``stop_after`` ends the run early after that many passes of this call
    (to simulate an interruption). Models are keyed by id and ``model_ds`` names the dataset
    index each one reads (default: the id itself); models of the same dataset share passes.
    """
    infos = prepared.by_index()
    model_ds = model_ds or {m: m for m in seeds}
    tol = options.tolerance()
    e = {g: K.value_exponent(infos[model_ds[g]].max_abs) for g in seeds}
    ep = {g: K.squared_exponent(e[g], infos[model_ds[g]].d) for g in seeds}
    fits = {g: DatasetFit(infos[model_ds[g]], np.asarray(c, dtype=np.float64).copy()) for g, c in seeds.items()}
    step = _load_state(spark, state_dir, fits if resume else {}) if state_dir else 0
    var_tol = {}
    if options.stop == "variance":
        mv = mean_variance(spark, PreparedPoints(prepared.df, [infos[i] for i in sorted(set(model_ds.values()))]))
        var_tol = {g: tol * mv[model_ds[g]] for g in seeds}
    passes_run = 0
    while True:
        active = {g: f for g, f in fits.items() if not f.done and f.iterations < options.max_iter}
        for g, f in fits.items():
            if not f.done and f.iterations >= options.max_iter:
                f.done = True
        if not active:
            break
        if stop_after is not None and passes_run >= stop_after:
            break
        began = time.perf_counter()
        payload = {}
        for g, f in active.items():
            p = {"C": f.centroids, "E": e[g], "Ep": ep[g] if options.track_sse else None, "ds": model_ds[g]}
            if (options.track_reassigned or f.relocated) and f.used is not None:
                p["P"] = f.used
            payload[g] = p
        rows = run_kernel(spark, prepared.df, payload, K.pass_kernel, K.STAT_SCHEMA, **_bounds(prepared))
        stats = _stats_from_rows(rows, active, e, ep)
        before = {g: f.used for g, f in active.items()}
        for g, f in active.items():
            f.used = f.centroids.copy()
            f.relocated = options.empty == "relocate" and bool((stats[g].counts == 0).any())
        if options.empty == "relocate":
            _relocate(spark, prepared.df, active, stats, e)
        updated = {g: means(stats[g], f.centroids, e[g]) for g, f in active.items()}
        settled = {g for g, f in active.items() if options.stop == "stable" and before[g] is not None and "P" not in payload[g]
                   and np.abs(updated[g] - f.centroids).max(initial=0.0) <= tol}
        if settled:
            counted = evaluate(spark, prepared, {g: active[g].used for g in settled}, {g: before[g] for g in settled},
                               {g: model_ds[g] for g in settled}, sse=False)
        seconds = time.perf_counter() - began
        for g, f in active.items():
            st, new = stats[g], updated[g]
            diff = np.abs(new - f.centroids)
            shift = float(diff.max()) if diff.size else 0.0
            shift_sq = float((diff ** 2).sum())
            first = f.iterations == 0
            moved = counted[g].moved if g in settled else st.moved if first or "P" in payload[g] else None
            reassigned = None if moved is None else int(moved.sum())
            f.iterations += 1
            f.centroids = new
            f.sizes = [int(x) for x in st.counts]
            f.seconds += seconds
            if options.stop == "shift":
                stop = shift <= tol
            elif options.stop == "stable":
                stop = (not first) and reassigned == 0 and shift <= tol
            else:
                stop = ((not first) and reassigned == 0) or shift_sq <= var_tol[g]
            f.history.append({
                "pass": f.iterations, "reassigned": reassigned, "max_shift": shift,
                "sizes": list(f.sizes), "empty": int(sum(1 for s in f.sizes if s == 0)), "sse": st.sse if options.track_sse else None,
                "seconds": seconds,
            })
            if stop:
                f.done, f.converged = True, True
            elif f.iterations >= options.max_iter:
                f.done, f.converged = True, False
        passes_run += 1
        if state_dir:
            _save_state(spark, state_dir, fits, step + passes_run)
    return fits


STATE_SCHEMA = "model INT, dataset STRING, iterations INT, state STRING"


def _save_state(spark, state_dir: str, fits: dict[int, DatasetFit], step: int):
    rows = []
    for g, f in fits.items():
        state = {
            "centroids": f.centroids.tolist(), "used": None if f.used is None else f.used.tolist(),
            "sizes": f.sizes, "iterations": f.iterations, "converged": f.converged, "done": f.done,
            "history": f.history, "seconds": f.seconds,
        }
        rows.append((int(g), f.info.name, f.iterations, json.dumps(state)))
    (spark.createDataFrame(rows, STATE_SCHEMA)
     .coalesce(1).write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/step={step:05d}"))


def _load_state(spark, state_dir: str, fits: dict[int, DatasetFit]) -> int:
    """Put each fit where its furthest saved pass left it; returns the number of the last saved step.

    A missing folder is a fresh start. Any other failure to read is raised, so a fit never
    starts over by accident.
    """
    saved = read_if_present(spark, state_dir, f"{STATE_SCHEMA}, step INT")
    latest = saved.groupBy("model", "dataset").agg(
        F.max_by("state", F.struct("iterations", "step")).alias("state"), F.max("step").alias("step")).collect()
    for r in latest:
        f = fits.get(r["model"])
        if f is None or f.info.name != r["dataset"]:
            continue
        s = json.loads(r["state"])
        f.centroids = np.array(s["centroids"], dtype=np.float64)
        f.used = None if s["used"] is None else np.array(s["used"], dtype=np.float64)
        f.sizes, f.iterations, f.converged, f.done = s["sizes"], s["iterations"], s["converged"], s["done"]
        f.history, f.seconds = s["history"], s["seconds"]
    return max((r["step"] for r in latest), default=0)


def transform(spark: SparkSession, prepared: PreparedPoints, centroids: dict[int, np.ndarray],
              make_kernel=K.assign_kernel, more: dict[int, dict] | None = None) -> DataFrame:
    """Label every point with its nearest centroid: (point_id, ds, cluster, sq_dist).

    With ``K.distance_kernel`` there is such a row for each centroid of the point's dataset.
    ``more`` has what else a kernel needs for each model.

    Like the passes of a fit, models that do not fit one broadcast together are applied in groups.
    """
    payload = {g: {"C": np.asarray(c, dtype=np.float64), **(more or {}).get(g, {})} for g, c in centroids.items()}
    ship_package(spark)
    labelled = None
    for group in _broadcast_groups({g: p["C"].nbytes for g, p in payload.items()}, MAX_BROADCAST_BYTES) or [[]]:
        bc = spark.sparkContext.broadcast({g: payload[g] for g in group})
        part = prepared.df.filter(F.col("ds").isin(group)).mapInArrow(make_kernel(bc), K.ASSIGN_SCHEMA)
        labelled = part if labelled is None else labelled.unionByName(part)
    return labelled


def silhouettes(spark: SparkSession, prepared: PreparedPoints, centroids: dict[int, np.ndarray]) -> DataFrame:
    """Every point's silhouette by squared distances, in ``sq_dist``: (point_id, ds, cluster, sq_dist).

    A point's mean squared distance to a cluster's points is its squared distance to their mean
    plus their variance. So one pass for the means and variances and one for the points cover all
    pairs. A dataset with a single cluster in use has null silhouettes.
    """
    infos = prepared.by_index()
    more = {}
    for g, st in evaluate(spark, prepared, centroids).items():
        mean = means(st, centroids[g], K.value_exponent(infos[g].max_abs))
        variance = np.array(st.sse_by_cluster) / np.maximum(st.counts, 1) - ((mean - centroids[g]) ** 2).sum(axis=1)
        more[g] = {"means": mean, "variance": np.maximum(variance, 0), "counts": st.counts}
    return transform(spark, prepared, centroids, K.silhouette_kernel, more)
