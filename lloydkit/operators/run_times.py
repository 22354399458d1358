"""Run times summarised: exact medians with every subtotal, and stored sketches for any period."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.functions.tiers import tier_of
from lloydkit.operators import runs as R
from lloydkit.operators.ordered import exact_rank_values

#: Size of a sketch: ranks are off by about 0.3 % at most, in up to 40 kB whatever the number of runs.
SKETCH_K = 2048
QUANTILES = (0.5, 0.9, 0.99)


def results_subtotals(results: DataFrame) -> DataFrame:
    """Runs, success rate and exact median seconds by algorithm, tier and threads, with all subtotals.

    Each run goes into all eight groupings in one pass. A column that a row sums over is null and
    flagged, which tells it from runs whose own value is null. The grand total's median is found in
    slices of the times, so no task sorts all runs.
    """
    columns = {"algorithm": F.trim("algorithm_version"), "tier": tier_of(F.col("dataset_file_name")), "threads": F.col("threads_used")}
    ok = F.coalesce(F.col("status") == R.SUCCESS, F.lit(False))
    runs = results.select("run_id", *[c.alias(name) for name, c in columns.items()], ok.alias("ok"), R.seconds().alias("s")).distinct()
    groupings = [F.struct(*[F.lit(total).alias(f"all_{name}") for name, total in zip(columns, totals)],
                          *[F.when(F.lit(not total), F.col(name)).alias(name) for name, total in zip(columns, totals)])
                 for totals in itertools.product((False, True), repeat=3)]
    rows = runs.select(F.explode(F.array(*groupings)).alias("g"), "ok", F.when(F.col("ok") & (F.col("s") > 0), F.col("s")).alias("s"))
    rows = rows.withColumn("key", F.to_json("g"))
    counts = rows.groupBy("key", "g").agg(F.count(F.lit(1)).alias("runs"), F.avg(F.col("ok").cast("int")).alias("success_rate"), F.count("s").alias("n"))
    middle = F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    medians = exact_rank_values(rows.where("s IS NOT NULL"), "key", "s", counts.where("n > 0").select("key", F.explode(middle).alias("r")))
    medians = medians.groupBy("key").agg(F.avg("threshold").alias("median_seconds"))
    return counts.join(medians, "key", "left").select(
        "g.algorithm", "g.tier", F.col("g.threads").alias("threads_used"), F.col("g.all_algorithm").alias("all_algorithms"),
        F.col("g.all_tier").alias("all_tiers"), "g.all_threads", "runs", "success_rate", "median_seconds")


def summarise_days(results: DataFrame) -> DataFrame:
    """One sketch of the seconds of all successful runs per UTC day and algorithm."""
    runs = results.where(F.col("status") == R.SUCCESS).select(
        "run_id", F.to_date("logged_at").alias("day"), F.trim("algorithm_version").alias("algorithm"), R.seconds().alias("s"))
    return runs.where("s > 0").distinct().groupBy("day", "algorithm").agg(
        F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_double("s", SKETCH_K).alias("sketch"))


def store_days(summaries: DataFrame, path: str) -> None:
    """Writes summaries, one folder per day. A day that is there already is replaced, others stay."""
    (summaries.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))


def period_quantiles(summaries: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Quantiles of run times per period and algorithm, merged from stored daily summaries.

    ``periods`` has ``first_day`` and ``last_day``; by default every calendar month is one.
    """
    if periods is None:
        dated = summaries.withColumn("period_start", F.trunc("day", "month"))
    else:
        dated = summaries.join(F.broadcast(periods), F.col("day").between(F.col("first_day"), F.col("last_day"))).withColumnRenamed("first_day", "period_start")
        dated = dated.withColumn("_last", F.col("last_day"))
    keys = ["period_start", "algorithm"] + ([] if periods is None else ["_last"])
    merged = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.sum("runs").alias("runs"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("period_start", "algorithm", "days", "runs", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(q * 100)}") for q in QUANTILES])
