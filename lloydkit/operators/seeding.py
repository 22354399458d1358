"""Choosing initial centroids per dataset: first k rows, k random rows, or k-means++.

All three give a ``(dataset, cluster, point_id, centroid)`` table with clusters 0..k-1.
Randomness comes from hashes of (seed, point_id), so a seed gives the same choice on any
partitioning and any row order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lloydkit.operators import kernel as K
from lloydkit.operators.lloyd import PreparedPoints, run_kernel
from lloydkit.operators.points import DatasetInfo


def _k_table(spark: SparkSession, infos: list[DatasetInfo]) -> DataFrame:
    return spark.createDataFrame([(i.name, i.k) for i in infos], "dataset STRING, k INT")


def check_k(infos: list[DatasetInfo]):
    bad = [i.name for i in infos if i.k > i.n or i.k < 1]
    if bad:
        raise ValueError(f"k must lie between 1 and the number of valid points; not so for {bad}")


def top_k_per_dataset(spark: SparkSession, points: DataFrame, infos: list[DatasetInfo], order_cols: list) -> DataFrame:
    """The first k rows of each dataset by ``order_cols`` as clusters 0..k-1.

    The rank filter uses the largest k as a literal, which lets Spark cut each group to that
    many rows on the map side before the shuffle; the per-dataset k is applied afterwards.
    """
    kmax = max(i.k for i in infos)
    w = Window.partitionBy("dataset").orderBy(*order_cols)
    ranked = points.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= kmax)
    return (
        ranked.join(F.broadcast(_k_table(spark, infos)), "dataset")
        .filter(F.col("rn") <= F.col("k"))
        .select("dataset", (F.col("rn") - 1).cast("int").alias("cluster"), "point_id", F.col("features").alias("centroid"))
    )


def first_k_seeds(spark: SparkSession, valid: DataFrame, infos: list[DatasetInfo]) -> DataFrame:
    """Centroid i = the valid point with the (i+1)-th smallest row_no; equal coordinates each count."""
    check_k(infos)
    return top_k_per_dataset(spark, valid, infos, ["row_no", "point_id"])


def random_key(seed, point_id: Column) -> Column:
    """The sort key of random seeding: a 64-bit hash of (seed, point_id). The k smallest keys
    form a uniformly drawn k-subset."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.xxhash64(seed_col, F.lit("random-seeds"), point_id)


def random_seeds(spark: SparkSession, valid: DataFrame, infos: list[DatasetInfo], seed: int = 42) -> DataFrame:
    """k distinct valid points per dataset, uniformly at random: the k smallest hash keys."""
    check_k(infos)
    keyed = valid.withColumn("rkey", random_key(seed, F.col("point_id")))
    return top_k_per_dataset(spark, keyed, infos, ["rkey", "point_id"])


def seeds_to_arrays(seed_rows: list, infos: list[DatasetInfo]) -> tuple[dict[int, np.ndarray], dict[int, list[int]]]:
    """Collected seed rows to per-dataset-index centroid matrices and point ids."""
    by_name = {i.name: i for i in infos}
    cents: dict[int, list] = {}
    ids: dict[int, list] = {}
    for r in sorted(seed_rows, key=lambda r: (r["dataset"], r["cluster"])):
        g = by_name[r["dataset"]].index
        cents.setdefault(g, []).append(r["centroid"])
        ids.setdefault(g, []).append(int(r["point_id"]))
    return {g: np.array(v, dtype=np.float64) for g, v in cents.items()}, ids


def _smallest(rows) -> dict[tuple[int, int], dict]:
    """The row with the smallest (key, point_id) of every (ds, grp)."""
    best: dict[tuple[int, int], dict] = {}
    for r in rows:
        cur = best.get((r["ds"], r["grp"]))
        if cur is None or (r["key"], r["point_id"]) < (cur["key"], cur["point_id"]):
            best[(r["ds"], r["grp"])] = r
    return best


def kmeanspp_seeds(spark: SparkSession, prepared: PreparedPoints, seed: int = 42, trials: int | None = None) -> tuple[dict[int, np.ndarray], dict[int, list[int]]]:
    """k-means++ seeding for every dataset of ``prepared`` (which must carry a hash column ``h``).

    Round 1 takes the point with the smallest hash key. Each later round draws ``trials``
    candidates (default 2 + floor(ln k)) with probability proportional to the squared
    distance to the nearest chosen centre, then keeps the candidate with the smallest total
    of squared distances to the nearest centre (exact sums; ties to the lower candidate). When
    every point sits on a chosen centre the unused point with the smallest point_id is taken.
    Each round costs one pass over the points: while it scores the candidates, it draws the next
    round's as if each of them had won. Only these few rows per dataset reach the driver.
    """
    infos = {i.index: i for i in prepared.infos}
    check_k(list(infos.values()))
    df = prepared.df
    # Smallest (hash, id) per dataset: a fixed-width hash aggregate; the chosen rows (one per
    # dataset) are then looked up with a broadcast join.
    plain = df if prepared.rows is None else prepared.rows
    picks = plain.groupBy("ds").agg(F.min(F.struct("h", "point_id")).alias("m")).select("ds", F.col("m.point_id").alias("point_id"))
    first = plain.join(F.broadcast(picks), ["ds", "point_id"]).select("ds", "point_id", "features").collect()
    chosen = {r["ds"]: [np.array(r["features"], dtype=np.float64)] for r in first}
    chosen_ids = {r["ds"]: [int(r["point_id"])] for r in first}
    e = {g: K.value_exponent(i.max_abs) for g, i in infos.items()}
    trial_count = {g: trials if trials else 2 + int(math.log(i.k)) for g, i in infos.items()}

    def drawn(best: dict, g: int, first: int, fallback: int) -> list[dict]:
        found = [best[(g, first + t)] for t in range(trial_count[g]) if (g, first + t) in best]
        if not found and (g, fallback) not in best:
            raise ValueError(f"no unused point left for dataset {infos[g].name}")
        return found or [best[(g, fallback)]]

    todo = [g for g, i in infos.items() if i.k > 1]
    payload = {g: {"chosen": np.array(chosen[g]), "chosen_ids": np.array(chosen_ids[g], dtype=np.int64),
                   "trials": trial_count[g], "stream": seed * 100003 + 1} for g in todo}
    rows = _smallest(run_kernel(spark, df, payload, K.kmeanspp_draw_kernel, K.CANDIDATE_SCHEMA, reduce="min_key")) if todo else {}
    cands = {g: drawn(rows, g, 0, -1) for g in todo}
    for rnd in range(1, max(i.k for i in infos.values())):
        todo = [g for g in todo if len(chosen[g]) < infos[g].k]
        payload = {g: {"chosen": np.array(chosen[g]), "chosen_ids": np.array(chosen_ids[g], dtype=np.int64),
                       "candidates": np.array([c["features"] for c in cands[g]], dtype=np.float64),
                       "candidate_ids": np.array([c["point_id"] for c in cands[g]], dtype=np.int64),
                       "Ep": K.squared_exponent(e[g], infos[g].d), "stream": seed * 100003 + rnd + 1,
                       "trials": trial_count[g] if len(chosen[g]) + 1 < infos[g].k else 0} for g in todo}
        rows = run_kernel(spark, df, payload, K.kmeanspp_round_kernel, K.ROUND_SCHEMA, reduce="round")
        pots: dict[tuple[int, int], int] = {}
        for r in rows:
            if r["slot"] != K.DRAW_SLOT:
                key = (r["ds"], r["grp"])
                pots[key] = pots.get(key, 0) + (int(r["v"]) << K.LIMB_WEIGHTS[r["slot"] - K.SLOT_SSE0])
        draws = _smallest(r for r in rows if r["slot"] == K.DRAW_SLOT)
        for g in todo:
            pick = min(range(len(cands[g])), key=lambda t: (pots.get((g, t), 0), t))
            chosen[g].append(np.array(cands[g][pick]["features"], dtype=np.float64))
            chosen_ids[g].append(int(cands[g][pick]["point_id"]))
            if len(chosen[g]) < infos[g].k:
                cands[g] = drawn(draws, g, pick * K.DRAWS, (pick + 1) * K.DRAWS - 1)
    return {g: np.array(v) for g, v in chosen.items()}, chosen_ids


def with_seed_hash(valid: DataFrame, seed: int) -> DataFrame:
    """Adds the per-point hash ``h`` that drives k-means++ draws."""
    return valid.withColumn("h", F.xxhash64(F.lit(int(seed)), F.lit("kmeans++"), F.col("point_id")))
