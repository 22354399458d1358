"""Benchmark run records: typing, baselines, rates, speedups and report summaries.

The results table holds one row per appended CSV line; numbers written by the tool arrive
as text. Rows with the same run_id are exact copies of one appended line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.functions.parsing import parse_decimal
from lloydkit.functions.tiers import tier_of
from lloydkit.operators.ordered import exact_rank_values, previous_value

SERIAL = "Serial Baseline"
SUCCESS = "SUCCESS"
ITERATION_CAP = 20
# The algorithm names the benchmark tools write.
KNOWN_ALGORITHMS = [
    "Serial Baseline",
    "Naive Parallelism",
    "Optimized Parallelism",
    "Scikit-Learn K-Means",
    "PyTorch K-Means",
]
THREADED_ALGORITHMS = ["Naive Parallelism", "Optimized Parallelism"]
CAPTURED = "Captured via powermetrics"
NOT_CAPTURED = "Available via powermetrics (requires sudo)"

NUMERIC_TEXT_COLUMNS = [
    "execution_time_seconds", "speedup", "throughput_points_per_second", "memory_usage_mb", "cpu_power_w",
    "package_power_w", "package_energy_j", "cpu_utilization_percent", "instructions_per_cycle",
]

TYPED_COLUMNS = [
    "run_id", "run_seq", "algorithm_version", "dataset_file_name", "dataset_tier", "dimensions", "number_of_points",
    "number_of_clusters", "threads_used", "execution_time_seconds", "speedup", "throughput_points_per_second",
    "convergence_iterations", "memory_usage_mb", "power_metrics_status", "cpu_power_w", "package_power_w",
    "package_energy_j", "cpu_utilization_percent", "instructions_per_cycle", "hardware_info", "status",
]


def seconds(col: str = "execution_time_seconds") -> Column:
    return parse_decimal(F.col(col))


def shape_dimensions(label: Column) -> Column:
    """The integer after ' x ' in a shape label such as '100,000 x 16'."""
    return F.regexp_extract(label, r" x ([0-9]+)", 1).try_cast("int")


def typed_runs(results: DataFrame) -> DataFrame:
    """Results rows with numeric texts parsed (N/A and bad values NULL); one row per input row."""
    cols = {c: parse_decimal(F.col(c)).alias(c) for c in NUMERIC_TEXT_COLUMNS}
    cols["dimensions"] = shape_dimensions(F.col("dataset_dimensions")).alias("dimensions")
    return results.select(*[cols.get(c, F.col(c)) for c in TYPED_COLUMNS], "dataset_dimensions", "logged_at",
                          "results_file", "cpu_seconds")


def distinct_runs(results: DataFrame) -> DataFrame:
    """One row per run_id; copies are identical so any copy may be kept."""
    return results.dropDuplicates(["run_id"])


def baseline_times(results: DataFrame, pick: str = "last") -> DataFrame:
    """Serial baseline seconds per dataset from the last (largest run_seq) or first valid serial row."""
    serial = results.filter((F.col("algorithm_version") == SERIAL) & seconds().isNotNull())
    order = F.col("run_seq") if pick == "last" else -F.col("run_seq")
    chosen = F.max_by(F.struct(seconds().alias("s"), F.col("run_seq").alias("q")), order)
    return (
        serial.groupBy("dataset_file_name").agg(chosen.alias("b"))
        .select("dataset_file_name", F.col("b.s").alias("baseline_seconds"), F.col("b.q").alias("baseline_run_seq"))
    )


def throughput(points: Column, secs: Column) -> Column:
    """points / seconds when seconds > 0, 0 when seconds <= 0, NULL when either is NULL."""
    return F.when(points.isNull() | secs.isNull(), F.lit(None).cast("double")).when(
        secs > 0, points.cast("double") / secs).otherwise(F.lit(0.0))


def cpu_percent(cpu_secs: Column, secs: Column) -> Column:
    return F.when(cpu_secs.isNull() | secs.isNull(), F.lit(None).cast("double")).when(
        secs > 0, cpu_secs / secs * 100.0).otherwise(F.lit(0.0))


def run_rates(results: DataFrame) -> DataFrame:
    runs = results.dropDuplicates(["run_seq"]).withColumn("seconds", seconds())
    return runs.select(
        "run_seq", "run_id", "seconds",
        throughput(F.col("number_of_points"), F.col("seconds")).alias("throughput"),
        cpu_percent(F.col("cpu_seconds"), F.col("seconds")).alias("cpu_percent"),
    )


def with_speedup(runs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Adds baseline_seconds and speedup = baseline / seconds when both are > 0 and the row
    is not itself a serial baseline. The baseline table has one row per dataset."""
    b = baselines.select("dataset_file_name", "baseline_seconds")
    s = F.col("seconds")
    bs = F.col("baseline_seconds")
    ok = (s > 0) & (bs > 0) & (F.col("algorithm_version") != SERIAL)
    return runs.join(b, "dataset_file_name", "left").withColumn(
        "speedup", F.when(ok, bs / F.when(s > 0, s)).otherwise(F.lit(None).cast("double")))


def run_speedup(results: DataFrame) -> DataFrame:
    runs = results.dropDuplicates(["run_seq"]).withColumn("seconds", seconds())
    return with_speedup(runs, baseline_times(results)).select(
        "run_seq", "algorithm_version", "dataset_file_name", "threads_used", "seconds", "baseline_seconds", "speedup")


def speedup_matrix(results: DataFrame) -> DataFrame:
    sp = run_speedup(results).join(results.dropDuplicates(["run_seq"]).select("run_seq", "status"), "run_seq")
    return (
        sp.filter((F.col("status") == SUCCESS) & F.col("speedup").isNotNull())
        .withColumn("algorithm", F.trim("algorithm_version"))
        .groupBy("dataset_file_name", "algorithm", "threads_used")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("speedup").alias("mean_speedup"), F.max("speedup").alias("best_speedup"))
    )


def scaling_efficiency(results: DataFrame) -> DataFrame:
    m = speedup_matrix(results).filter(F.col("algorithm").isin(THREADED_ALGORITHMS))
    t = F.col("threads_used")
    return m.select(
        "dataset_file_name", "algorithm", "threads_used", "mean_speedup",
        F.when(t > 0, F.col("mean_speedup") / F.when(t > 0, t)).alias("efficiency"),
    )


def algorithm_leaderboard(results: DataFrame) -> DataFrame:
    runs = results.dropDuplicates(["run_seq"]).withColumn("seconds", seconds())
    good = runs.withColumn("throughput", throughput(F.col("number_of_points"), F.col("seconds"))).filter(
        (F.col("status") == SUCCESS) & (F.col("throughput") > 0))
    per = (
        good.withColumn("tier", tier_of(F.col("dataset_file_name")))
        .withColumn("algorithm", F.trim("algorithm_version"))
        .groupBy("tier", "algorithm")
        .agg(F.count(F.lit(1)).alias("runs"), F.max("throughput").alias("best_throughput"))
    )
    w = Window.partitionBy("tier").orderBy(F.desc("best_throughput"), "algorithm")
    return per.withColumn("rank", F.row_number().over(w).cast("int")).select("tier", "algorithm", "runs", "best_throughput", "rank")


def run_dedup(results: DataFrame) -> DataFrame:
    copies = results.groupBy("run_id").agg(F.count(F.lit(1)).alias("copies"))
    return distinct_runs(results).join(copies, "run_id").select(
        "run_id", "run_seq", "algorithm_version", "dataset_file_name", "execution_time_seconds", "logged_at", "copies")


UPSERT_COLUMNS = ["run_id", "run_seq", "algorithm_version", "dataset_file_name", "execution_time_seconds", "status", "logged_at"]


def upsert_runs(target: DataFrame | None, batch: DataFrame, key: str = "run_id", version: str = "run_seq") -> DataFrame:
    """Merge a batch into a table keyed by ``key``: the row with the larger ``version`` wins.

    A new key is inserted, an existing one replaced only by a larger version, so replaying a
    batch changes nothing.
    """
    cols = batch.columns
    both = batch if target is None else target.select(*cols).unionByName(batch)
    best = F.max_by(F.struct(*cols), F.col(version))
    return both.groupBy(key).agg(best.alias("r")).select("r.*")


def runs_upsert(results: DataFrame) -> DataFrame:
    return upsert_runs(None, results.select(*UPSERT_COLUMNS))


def iteration_profile(results: DataFrame) -> DataFrame:
    runs = results.dropDuplicates(["run_seq"]).filter(
        (F.col("status") == SUCCESS) & F.col("convergence_iterations").isNotNull())
    return (
        runs.withColumn("algorithm", F.trim("algorithm_version"))
        .withColumn("tier", tier_of(F.col("dataset_file_name")))
        .groupBy("algorithm", "tier")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("convergence_iterations").alias("mean_iterations"),
            F.max("convergence_iterations").alias("max_iterations"),
            F.count(F.when(F.col("convergence_iterations") >= ITERATION_CAP, 1)).alias("capped"),
        )
    )


def results_quality_report(results: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = results.groupBy("results_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("distinct_runs"))
    runs = distinct_runs(results)
    runs = previous_value(runs, "results_file", "run_seq", "logged_at", "prev_at")
    known = catalog.select(F.col("file_name").alias("dataset_file_name"), F.lit(True).alias("known"))
    runs = runs.join(known, "dataset_file_name", "left")
    s = seconds()
    algo = F.col("algorithm_version")
    flags = runs.groupBy("results_file").agg(
        F.count(F.when(s.isNull(), 1)).alias("bad_time"),
        F.count(F.when(s <= 0, 1)).alias("nonpositive_time"),
        F.count(F.when(F.coalesce(F.col("status"), F.lit("")) != SUCCESS, 1)).alias("failed"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_dataset"),
        F.count(F.when(F.col("logged_at") < F.col("prev_at"), 1)).alias("late"),
        F.count(F.when((algo != F.trim(algo)) | ~algo.isin(KNOWN_ALGORITHMS), 1)).alias("odd_algorithm"),
    )
    return rows.join(flags, "results_file").select(
        "results_file", "rows", (F.col("rows") - F.col("distinct_runs")).alias("repeated"), "bad_time",
        "nonpositive_time", "failed", "unknown_dataset", "late", "odd_algorithm")


CONFIGURATION = ["algorithm_version", "dataset_file_name", "threads_used", "hardware_info"]


def run_time_regressions(results: DataFrame) -> DataFrame:
    """Per configuration, its latest successful run's seconds over the median of the earlier ones.

    The latest run has the largest run_seq. The median is exact: the values at its one or two
    ranks are found in slices, so a configuration with very many runs is not sorted in one task.
    """
    key = F.sha2(F.to_json(F.struct(*CONFIGURATION)), 256)
    runs = (results.filter(F.col("status") == SUCCESS).select("run_id", "run_seq", *CONFIGURATION, seconds().alias("s"))
            .filter(F.col("s") > 0).distinct().withColumn("config", key))
    latest = runs.groupBy("config").agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.struct("run_seq", "run_id", "s", *CONFIGURATION)).alias("last"))
    earlier = runs.join(latest.select("config", F.col("last.run_id").alias("last_id")), "config").filter("run_id <> last_id")
    ranks = latest.filter("runs > 1").select("config", F.explode(F.array(F.floor(F.col("runs") / 2), F.floor((F.col("runs") + 1) / 2))).alias("r"))
    middle = exact_rank_values(earlier, "config", "s", ranks.distinct()).groupBy("config").agg(F.avg("threshold").alias("median"))
    return latest.join(middle, "config", "left").select(
        *[F.col("last")[c].alias(c) for c in CONFIGURATION], "runs", F.col("last.run_id").alias("latest_run_id"),
        F.col("last.s").alias("latest_seconds"), F.col("median").alias("earlier_median_seconds"), (F.col("last.s") / F.col("median")).alias("slowdown"))
