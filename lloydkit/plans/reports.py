"""Jobs over benchmark results and sampler logs: typing, speedups, power and report rows.

Each job takes ``(spark, base_dir)`` with the Parquet tables in ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.tiers import tier_of
from lloydkit.operators import run_times
from lloydkit.operators import runs as R
from lloydkit.operators import telemetry as T
from lloydkit.operators.points import classify_points
from lloydkit.sources import sampler_logs
from lloydkit.sources.results_csv import export_columns, shape_label, write_results_csv
from lloydkit.plans.sql_fragments import (
    CLASSIFIED_POINTS_SQL, PARSED_NUMBER_SQL, RUN_SPEEDUP_SQL, SERIAL_BASELINE_SQL, TIER_SQL,
)
from lloydkit.session import scratch_path
from lloydkit.sources.tables import read_if_present, read_table, table_path


def _results(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "run_results")


def _lines(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "telemetry_lines")


def _catalog(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "dataset_catalog")


RESULTS_SCHEMA = (
    "run_id STRING, run_seq BIGINT, logged_at TIMESTAMP_NTZ, results_file STRING, algorithm_version STRING, "
    "dataset_file_name STRING, dataset_tier STRING, dataset_dimensions STRING, number_of_points BIGINT, "
    "number_of_clusters INT, threads_used INT, execution_time_seconds STRING, speedup STRING, "
    "throughput_points_per_second STRING, convergence_iterations INT, memory_usage_mb STRING, "
    "power_metrics_status STRING, cpu_power_w STRING, package_power_w STRING, package_energy_j STRING, "
    "cpu_utilization_percent STRING, instructions_per_cycle STRING, hardware_info STRING, status STRING, cpu_seconds DOUBLE"
)


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None) -> DataFrame:
    """Write ``df`` to ``out_dir`` when given and return what was written."""
    if not out_dir:
        return df
    df.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*df.columns)


def benchmark_results_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed runs table: numbers parsed, N/A and bad values NULL; a missing source gives no rows.
    With ``out_dir`` the typed table is written there."""
    results = read_if_present(spark, table_path(base_dir, "run_results"), RESULTS_SCHEMA)
    return _written(spark, R.typed_runs(results).select(*R.TYPED_COLUMNS), out_dir)


def benchmark_results_export(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """Typed runs formatted back into the 20 text columns of the results CSV.
    With ``results_dir`` the rows are appended to that results folder."""
    rows = export_columns(R.typed_runs(_results(spark, base_dir)))
    if results_dir:
        write_results_csv(rows, results_dir, mode="append")
    return rows


def baseline_times(spark: SparkSession, base_dir: str, pick: str = "last") -> DataFrame:
    """Serial baseline seconds per dataset file from the last (or first) valid serial row."""
    return R.baseline_times(_results(spark, base_dir), pick)


def run_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: parsed seconds, throughput (points / seconds, 0 when not positive) and CPU percent."""
    return R.run_rates(_results(spark, base_dir))


def dataset_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier label of every dataset file name seen in runs or in the catalog."""
    names = _results(spark, base_dir).select("dataset_file_name").unionByName(
        _catalog(spark, base_dir).select(F.col("file_name").alias("dataset_file_name"))).distinct()
    return names.select("dataset_file_name", tier_of(F.col("dataset_file_name")).alias("tier"))


def run_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: speedup against its dataset's latest serial baseline, NULL unless both times are positive."""
    return R.run_speedup(_results(spark, base_dir))


def speedup_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and best speedup per dataset, algorithm and thread count over successful runs."""
    return R.speedup_matrix(_results(spark, base_dir))


def scaling_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parallel efficiency (mean speedup / threads) of the threaded variants."""
    return R.scaling_efficiency(_results(spark, base_dir))


def algorithm_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tier, algorithms ranked by their best throughput over successful runs."""
    return R.algorithm_leaderboard(_results(spark, base_dir))


def run_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per run_id with its copy count; with ``out_dir`` the table is written there."""
    return _written(spark, R.run_dedup(_results(spark, base_dir)), out_dir)


def runs_upsert(spark: SparkSession, base_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Results rows merged by run_id, the largest run_seq winning; replaying a batch changes nothing.

    With ``runs_dir`` they are merged into the runs table kept there: every merge writes a new
    version beside the old ones, and the next merge starts from the latest.
    """
    batch = _results(spark, base_dir).select(*R.UPSERT_COLUMNS)
    if not runs_dir:
        return R.upsert_runs(None, batch)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in R.upsert_runs(None, batch).schema)
    versions = read_if_present(spark, runs_dir, f"{columns}, version INT")
    latest = versions.agg(F.max("version")).first()[0] or 0
    out = f"{runs_dir.rstrip('/')}/version={latest + 1}"
    R.upsert_runs(versions.where(F.col("version") == latest).drop("version"), batch).write.parquet(out)
    return spark.read.parquet(out)


def iteration_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, mean and largest iterations and capped runs per algorithm and tier."""
    return R.iteration_profile(_results(spark, base_dir))


def run_time_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per benchmark configuration, the latest run's time against the exact median of the earlier ones."""
    return R.run_time_regressions(_results(spark, base_dir))


def results_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median run time and success rate by algorithm, tier and thread count, with every subtotal."""
    return run_times.results_subtotals(_results(spark, base_dir))


def runtime_quantile_store(spark: SparkSession, base_dir: str, store_dir: str | None = None, periods: DataFrame | None = None) -> DataFrame:
    """Run-time quantiles per month (or given period) and algorithm, from stored daily summaries alone.

    The summaries of the days in ``run_results`` are written to ``store_dir``, by default a new
    folder, where they replace those of the same days.
    """
    path = store_dir or scratch_path(spark, "run-times")
    run_times.store_days(run_times.summarise_days(_results(spark, base_dir)), path)
    return run_times.period_quantiles(read_if_present(spark, path, "algorithm STRING, runs BIGINT, sketch BINARY, day DATE"), periods)


def results_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per results file: repeated, late, unparsable, non-positive, failed, unknown and odd rows."""
    return R.results_quality_report(_results(spark, base_dir), _catalog(spark, base_dir))


# ---------------------------------------------------------------- sampler logs


def power_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CPU, GPU and package power reading of the sampler logs, in watts."""
    return T.power_samples(_lines(spark, base_dir))


def ipc_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instructions-per-cycle samples from text lines and benchmark process rows."""
    return T.ipc_samples(_lines(spark, base_dir))


def last_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last CPU or GPU die temperature of each log, as text with ' C'."""
    return T.last_temperature(_lines(spark, base_dir))


def power_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log: mean CPU, GPU and package watts, mean IPC, sample count and capture status."""
    return T.power_summary(_lines(spark, base_dir))


def log_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Power, instructions per cycle and temperature of every sampler log in a folder of text files.

    Each log lies in a folder ``run_id=<run>``, which tells its run.
    """
    sampler_logs.register(spark)
    return T.summarise_logs(spark.read.format("log_lines").load(path))


def sample_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log: sampler intervals, mean and largest elapsed ms, first and last sample times."""
    return T.sample_intervals(_lines(spark, base_dir))


def process_cpu_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and process: task-table rows, mean CPU ms/s and instructions per cycle."""
    return T.process_cpu_share(_lines(spark, base_dir))


def power_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and sampler interval: start time and mean CPU, GPU and package watts."""
    return T.power_trace(_lines(spark, base_dir))


def power_capture(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Per distinct run in the results: power, energy, IPC, temperature and capture status
    from its sampler log (runs without a log keep NULL power and 'N/A' thermals)."""
    runs = R.distinct_runs(results).select("run_id", R.seconds().alias("seconds"))
    summary = T.power_summary(lines)
    temps = T.last_temperature(lines)
    pkg = F.col("package_w")
    return (
        runs.join(summary, "run_id", "left").join(temps, "run_id", "left")
        .select(
            "run_id", F.col("cpu_w").alias("cpu_power_w"), F.col("gpu_w").alias("gpu_power_w"),
            pkg.alias("package_power_w"), (pkg * F.col("seconds")).alias("package_energy_j"),
            F.col("ipc").alias("instructions_per_cycle"), F.coalesce("thermals", F.lit("N/A")).alias("thermals"),
            F.when(pkg.isNotNull(), F.lit(R.CAPTURED)).otherwise(F.lit(R.NOT_CAPTURED)).alias("power_metrics_status"),
        )
    )


def run_power_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: power, energy, IPC, temperature and capture status taken from its sampler log."""
    return power_capture(_results(spark, base_dir), _lines(spark, base_dir))


def _energy(results: DataFrame, lines: DataFrame) -> DataFrame:
    runs = R.distinct_runs(results).filter(F.col("status") == R.SUCCESS).withColumn("seconds", R.seconds())
    summary = T.power_summary(lines).select("run_id", "package_w", "ipc")
    return (
        runs.join(summary, "run_id")
        .filter(F.col("package_w").isNotNull() & (F.col("seconds") > 0) & (F.col("number_of_points") > 0))
        .withColumn("energy_j", F.col("package_w") * F.col("seconds"))
    )


def energy_per_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy, joules per point and points per joule of successful runs with a captured log."""
    e = _energy(_results(spark, base_dir), _lines(spark, base_dir))
    n = F.col("number_of_points").cast("double")
    return e.select(
        "run_id", "algorithm_version", "dataset_file_name", "energy_j",
        (F.col("energy_j") / n).alias("joules_per_point"),
        F.when(F.col("energy_j") != 0, n / F.when(F.col("energy_j") != 0, F.col("energy_j"))).alias("points_per_joule"),
    )


def power_by_algorithm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean package watts, energy and IPC per algorithm and tier over captured successful runs."""
    e = _energy(_results(spark, base_dir), _lines(spark, base_dir))
    return (
        e.withColumn("algorithm", F.trim("algorithm_version")).withColumn("tier", tier_of(F.col("dataset_file_name")))
        .groupBy("algorithm", "tier")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("package_w").alias("mean_package_w"),
             F.avg("energy_j").alias("mean_energy_j"), F.avg("ipc").alias("mean_ipc"))
    )


def log_run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs matched to logs: runs without a log, logs without a run, and lines per log."""
    results = R.distinct_runs(_results(spark, base_dir)).select("run_id", "power_metrics_status", F.lit(True).alias("has_result"))
    logs = _lines(spark, base_dir).groupBy("run_id").agg(F.count_distinct("line_no").alias("log_lines"))
    return results.join(logs, "run_id", "full").select(
        "run_id", F.coalesce("has_result", F.lit(False)).alias("has_result"), F.col("log_lines").isNotNull().alias("has_log"),
        F.coalesce("log_lines", F.lit(0)).cast("bigint").alias("log_lines"), "power_metrics_status")


def run_report_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete run rows rebuilt from the results and the logs (stored power texts ignored).
    With ``out_dir`` the enriched table is written there."""
    results = _results(spark, base_dir)
    runs = R.distinct_runs(results).select(
        "run_id", "algorithm_version", "dataset_file_name", "number_of_points", R.seconds().alias("seconds"))
    runs = R.with_speedup(runs, R.baseline_times(results))
    power = power_capture(results, _lines(spark, base_dir)).drop("gpu_power_w")
    enriched = runs.join(power, "run_id", "left").select(
        "run_id", "algorithm_version", "dataset_file_name", tier_of(F.col("dataset_file_name")).alias("tier"), "seconds",
        R.throughput(F.col("number_of_points"), F.col("seconds")).alias("throughput"), "speedup",
        "cpu_power_w", "package_power_w", "package_energy_j", "instructions_per_cycle", "thermals", "power_metrics_status")
    return _written(spark, enriched, out_dir)


def dataset_size_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and valid point counts per catalog dataset against what runs reported."""
    cat = _catalog(spark, base_dir)
    pts = classify_points(read_table(spark, base_dir, "blob_points"), cat).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("stored_points"), F.count(F.when(F.col("valid"), 1)).alias("valid_points"))
    runs = R.distinct_runs(_results(spark, base_dir)).select("dataset_file_name", "number_of_points", "dataset_dimensions")
    c = cat.select("file_name", "nominal_points", "dimensions")
    expected = shape_label(F.col("nominal_points"), F.col("dimensions"))
    bad = (F.col("number_of_points") != F.col("nominal_points")) | F.col("number_of_points").isNull() | \
        (F.coalesce(F.col("dataset_dimensions"), F.lit("")) != expected)
    per_run = c.join(runs, c.file_name == runs.dataset_file_name).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("run_rows"), F.count(F.when(bad, 1)).alias("mismatched_runs"))
    return (
        c.join(pts, c.file_name == pts.dataset, "left").join(per_run, "file_name", "left")
        .select("file_name", F.coalesce("stored_points", F.lit(0)).cast("bigint").alias("stored_points"),
                F.coalesce("valid_points", F.lit(0)).cast("bigint").alias("valid_points"), "nominal_points", "dimensions",
                F.coalesce("run_rows", F.lit(0)).cast("bigint").alias("run_rows"),
                F.coalesce("mismatched_runs", F.lit(0)).cast("bigint").alias("mismatched_runs"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some of the jobs above return, used by the tests.

SECONDS_SQL = PARSED_NUMBER_SQL.format(col="execution_time_seconds")

BASELINE_TIMES_SQL = SERIAL_BASELINE_SQL

RUN_RATES_SQL = f"""
SELECT run_seq, run_id, seconds,
       CASE WHEN number_of_points IS NULL OR seconds IS NULL THEN NULL
            WHEN seconds > 0 THEN number_of_points / seconds ELSE 0.0 END AS throughput,
       CASE WHEN cpu_seconds IS NULL OR seconds IS NULL THEN NULL
            WHEN seconds > 0 THEN cpu_seconds / seconds * 100.0 ELSE 0.0 END AS cpu_percent
FROM (SELECT DISTINCT ON (run_seq) run_seq, run_id, number_of_points, cpu_seconds, {SECONDS_SQL} AS seconds FROM run_results)
"""

DATASET_TIER_SQL = f"""
SELECT n AS dataset_file_name, {TIER_SQL.format(col='n')} AS tier
FROM (SELECT dataset_file_name AS n FROM run_results UNION SELECT file_name FROM dataset_catalog)
"""

RUN_SPEEDUP_QUERY_SQL = RUN_SPEEDUP_SQL

SPEEDUP_MATRIX_SQL = f"""
SELECT dataset_file_name, trim(algorithm_version) AS algorithm, threads_used, count(*) AS runs,
       avg(speedup) AS mean_speedup, max(speedup) AS best_speedup
FROM ({RUN_SPEEDUP_SQL}) sp JOIN (SELECT DISTINCT ON (run_seq) run_seq, status FROM run_results) st USING (run_seq)
WHERE status = 'SUCCESS' AND speedup IS NOT NULL
GROUP BY ALL
"""

SCALING_EFFICIENCY_SQL = f"""
SELECT dataset_file_name, algorithm, threads_used, mean_speedup,
       CASE WHEN threads_used > 0 THEN mean_speedup / threads_used END AS efficiency
FROM ({SPEEDUP_MATRIX_SQL}) WHERE algorithm IN ('Naive Parallelism', 'Optimized Parallelism')
"""

ITERATION_PROFILE_SQL = f"""
SELECT trim(algorithm_version) AS algorithm, {TIER_SQL.format(col='dataset_file_name')} AS tier, count(*) AS runs,
       avg(convergence_iterations) AS mean_iterations, max(convergence_iterations) AS max_iterations,
       count(*) FILTER (WHERE convergence_iterations >= 20) AS capped
FROM (SELECT DISTINCT ON (run_seq) * FROM run_results)
WHERE status = 'SUCCESS' AND convergence_iterations IS NOT NULL
GROUP BY ALL
"""

RUN_DEDUP_SQL = """
SELECT run_id, any_value(run_seq) AS run_seq, any_value(algorithm_version) AS algorithm_version,
       any_value(dataset_file_name) AS dataset_file_name, any_value(execution_time_seconds) AS execution_time_seconds,
       any_value(logged_at) AS logged_at, count(*) AS copies
FROM run_results GROUP BY run_id
"""

RUNS_UPSERT_SQL = """
SELECT DISTINCT ON (run_id) run_id, run_seq, algorithm_version, dataset_file_name, execution_time_seconds, status, logged_at
FROM run_results ORDER BY run_id, run_seq DESC
"""

LOG_RUN_COVERAGE_SQL = """
WITH r AS (SELECT run_id, any_value(power_metrics_status) AS power_metrics_status FROM run_results GROUP BY run_id),
l AS (SELECT run_id, count(DISTINCT line_no) AS log_lines FROM telemetry_lines GROUP BY run_id)
SELECT coalesce(r.run_id, l.run_id) AS run_id, r.run_id IS NOT NULL AS has_result, l.run_id IS NOT NULL AS has_log,
       coalesce(l.log_lines, 0) AS log_lines, r.power_metrics_status
FROM r FULL OUTER JOIN l ON r.run_id = l.run_id
"""

LAST_TEMPERATURE_SQL = """
SELECT run_id, arg_max(v, line_no) || ' C' AS thermals
FROM (SELECT DISTINCT ON (run_id, line_no) run_id, line_no,
             regexp_extract_all(line, '(?i)(?:CPU|GPU).*temperature:\\s*([0-9.]+)\\s*C', 1)[-1] AS v
      FROM telemetry_lines
      WHERE regexp_matches(line, '(?i)(?:CPU|GPU).*temperature:\\s*([0-9.]+)\\s*C'))
GROUP BY run_id
"""

POWER_SAMPLES_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, line_no) run_id, line_no, line FROM telemetry_lines),
k AS (
  SELECT run_id, line_no, 'cpu' AS kind, regexp_extract(line, '(?i)CPU Power:\\s*([0-9.]+)\\s*(mW|W)', ['n', 'u']) AS m
  FROM l WHERE regexp_matches(line, '(?i)CPU Power:\\s*([0-9.]+)\\s*(mW|W)')
  UNION ALL
  SELECT run_id, line_no, 'gpu', regexp_extract(line, '(?i)GPU Power:\\s*([0-9.]+)\\s*(mW|W)', ['n', 'u'])
  FROM l WHERE regexp_matches(line, '(?i)GPU Power:\\s*([0-9.]+)\\s*(mW|W)')
  UNION ALL
  SELECT run_id, line_no, 'package', regexp_extract(line, '(?i)(?:Combined|Package).*Power.*:\\s*([0-9.]+)\\s*(mW|W)', ['n', 'u'])
  FROM l WHERE regexp_matches(line, '(?i)(?:Combined|Package).*Power.*:\\s*([0-9.]+)\\s*(mW|W)')
)
SELECT run_id, line_no, kind,
       CASE WHEN lower(m.u) = 'mw' THEN TRY_CAST(m.n AS DOUBLE) / 1000.0 ELSE TRY_CAST(m.n AS DOUBLE) END AS watts
FROM k WHERE TRY_CAST(m.n AS DOUBLE) IS NOT NULL
"""

RESULTS_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (run_id) * FROM run_results),
l AS (SELECT *, lag(logged_at) OVER (PARTITION BY results_file ORDER BY run_seq) AS prev_at FROM d),
r AS (SELECT results_file, count(*) AS n_rows, count(DISTINCT run_id) AS ids FROM run_results GROUP BY results_file)
SELECT r.results_file, any_value(r.n_rows) AS rows, any_value(r.n_rows - r.ids) AS repeated,
       count(*) FILTER (WHERE {SECONDS_SQL} IS NULL) AS bad_time,
       count(*) FILTER (WHERE {SECONDS_SQL} <= 0) AS nonpositive_time,
       count(*) FILTER (WHERE coalesce(status, '') <> 'SUCCESS') AS failed,
       count(*) FILTER (WHERE dataset_file_name NOT IN (SELECT file_name FROM dataset_catalog)) AS unknown_dataset,
       count(*) FILTER (WHERE logged_at < prev_at) AS late,
       count(*) FILTER (WHERE algorithm_version <> trim(algorithm_version) OR algorithm_version NOT IN
             ('Serial Baseline', 'Naive Parallelism', 'Optimized Parallelism', 'Scikit-Learn K-Means', 'PyTorch K-Means'))
             AS odd_algorithm
FROM r JOIN l ON r.results_file = l.results_file GROUP BY r.results_file
"""

DATASET_SIZE_CHECK_SQL = f"""
WITH c AS (SELECT file_name, nominal_points, dimensions FROM dataset_catalog),
p AS (SELECT dataset, count(*) AS stored_points, count(*) FILTER (WHERE reason IS NULL) AS valid_points
      FROM ({CLASSIFIED_POINTS_SQL}) GROUP BY dataset),
r AS (SELECT DISTINCT ON (run_id) dataset_file_name, number_of_points, dataset_dimensions FROM run_results),
m AS (SELECT c.file_name, count(*) AS run_rows,
             count(*) FILTER (WHERE r.number_of_points IS NULL OR r.number_of_points <> c.nominal_points
                              OR coalesce(r.dataset_dimensions, '') <> format('{{:,}} x {{}}', c.nominal_points, c.dimensions))
               AS mismatched_runs
      FROM c JOIN r ON r.dataset_file_name = c.file_name GROUP BY c.file_name)
SELECT c.file_name, coalesce(p.stored_points, 0) AS stored_points, coalesce(p.valid_points, 0) AS valid_points,
       c.nominal_points, c.dimensions, coalesce(m.run_rows, 0) AS run_rows, coalesce(m.mismatched_runs, 0) AS mismatched_runs
FROM c LEFT JOIN p ON p.dataset = c.file_name LEFT JOIN m ON m.file_name = c.file_name
"""

_TOKEN_NUMBER = PARSED_NUMBER_SQL

IPC_SAMPLES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (run_id, line_no) run_id, line_no, line FROM telemetry_lines),
t AS (
  SELECT run_id, line_no,
         list_concat(regexp_extract_all(line, '(?i)([0-9]+(?:\\.[0-9]+)?)\\s*(?:insn|instructions) per cycle', 1),
                     regexp_extract_all(line, '(?i)IPC\\s*[:=]\\s*([0-9]+(?:\\.[0-9]+)?)', 1),
                     regexp_extract_all(line, '(?i)instructions/cycle\\s*[:=]\\s*([0-9]+(?:\\.[0-9]+)?)', 1)) AS texts,
         string_split_regex(trim(line), '\\s+') AS tok
  FROM l),
p AS (
  SELECT run_id, line_no, len(texts) AS ord, {_TOKEN_NUMBER.format(col='tok[-4]')} AS instr,
         {_TOKEN_NUMBER.format(col='tok[-3]')} AS cycles
  FROM t
  WHERE len(tok) >= 6 AND (contains(tok[1], 'serial_kmeans') OR contains(tok[1], 'naive_parallel_kmeans')
        OR contains(tok[1], 'python') OR contains(tok[1], 'Python')))
SELECT run_id, line_no, CAST(ord AS INTEGER) AS ord, 'text' AS source, CAST(v AS DOUBLE) AS ipc
FROM (SELECT run_id, line_no, unnest(texts) AS v, unnest(range(len(texts))) AS ord FROM t)
UNION ALL
SELECT run_id, line_no, CAST(ord AS INTEGER), 'process', instr / cycles FROM p WHERE instr IS NOT NULL AND cycles > 0
"""

POWER_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT ON (run_id, line_no) run_id, line_no, line FROM telemetry_lines),
p AS ({POWER_SAMPLES_SQL}),
means AS (SELECT run_id, avg(watts) FILTER (WHERE kind = 'cpu') AS cpu_w, avg(watts) FILTER (WHERE kind = 'gpu') AS gpu_w,
                 avg(watts) FILTER (WHERE kind = 'package') AS pkg_w FROM p GROUP BY run_id),
i AS (SELECT run_id, avg(ipc) AS ipc FROM ({IPC_SAMPLES_SQL}) GROUP BY run_id),
h AS (SELECT run_id, count(*) FILTER (WHERE starts_with(line, '*** Sampled system activity')) AS n_samples FROM l GROUP BY run_id)
SELECT h.run_id, m.cpu_w, m.gpu_w,
       coalesce(m.pkg_w, CASE WHEN m.cpu_w IS NOT NULL THEN m.cpu_w + coalesce(m.gpu_w, 0.0) END) AS package_w,
       i.ipc, h.n_samples, package_w IS NOT NULL AS captured
FROM h LEFT JOIN means m ON m.run_id = h.run_id LEFT JOIN i ON i.run_id = h.run_id
"""

RUN_POWER_CAPTURE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (run_id) run_id, {SECONDS_SQL} AS seconds FROM run_results),
ps AS ({POWER_SUMMARY_SQL}), t AS ({LAST_TEMPERATURE_SQL})
SELECT r.run_id, ps.cpu_w AS cpu_power_w, ps.gpu_w AS gpu_power_w, ps.package_w AS package_power_w,
       ps.package_w * r.seconds AS package_energy_j, ps.ipc AS instructions_per_cycle, coalesce(t.thermals, 'N/A') AS thermals,
       CASE WHEN ps.package_w IS NOT NULL THEN 'Captured via powermetrics'
            ELSE 'Available via powermetrics (requires sudo)' END AS power_metrics_status
FROM r LEFT JOIN ps ON ps.run_id = r.run_id LEFT JOIN t ON t.run_id = r.run_id
"""

_ENERGY_SQL = f"""
SELECT r.run_id, r.algorithm_version, r.dataset_file_name, r.number_of_points, ps.package_w, ps.ipc,
       ps.package_w * r.seconds AS energy_j
FROM (SELECT DISTINCT ON (run_id) run_id, algorithm_version, dataset_file_name, number_of_points, status,
             {SECONDS_SQL} AS seconds FROM run_results) r
JOIN ({POWER_SUMMARY_SQL}) ps ON ps.run_id = r.run_id
WHERE r.status = 'SUCCESS' AND ps.package_w IS NOT NULL AND r.seconds > 0 AND r.number_of_points > 0
"""

ENERGY_PER_POINT_SQL = f"""
SELECT run_id, algorithm_version, dataset_file_name, energy_j, energy_j / number_of_points AS joules_per_point,
       CASE WHEN energy_j <> 0 THEN number_of_points / energy_j END AS points_per_joule
FROM ({_ENERGY_SQL})
"""

POWER_BY_ALGORITHM_SQL = f"""
SELECT trim(algorithm_version) AS algorithm, {TIER_SQL.format(col='dataset_file_name')} AS tier, count(*) AS runs,
       avg(package_w) AS mean_package_w, avg(energy_j) AS mean_energy_j, avg(ipc) AS mean_ipc
FROM ({_ENERGY_SQL}) GROUP BY ALL
"""

SAMPLE_INTERVALS_SQL = """
WITH h AS (
  SELECT run_id, line_no,
         regexp_extract(line, '^\\*\\*\\* Sampled system activity \\(([A-Za-z]{3}) ([A-Za-z]{3}) +([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([0-9]{4}) \\+0000\\) \\(([0-9]+(?:\\.[0-9]+)?)ms elapsed\\) \\*\\*\\*',
                        ['dow', 'mon', 'day', 'hms', 'year', 'ms']) AS m
  FROM (SELECT DISTINCT ON (run_id, line_no) run_id, line_no, line FROM telemetry_lines)
  WHERE starts_with(line, '*** Sampled system activity')),
p AS (
  SELECT run_id, line_no,
         CASE WHEN m.year <> '' THEN TRY_CAST(m.ms AS DOUBLE) END AS ms,
         CASE WHEN m.year <> '' THEN TRY_CAST(m.year || '-' ||
              lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m.mon) AS VARCHAR), 2, '0')
              || '-' || lpad(m.day, 2, '0') || ' ' || m.hms || '+00' AS TIMESTAMPTZ) END AS ts
  FROM h)
SELECT run_id, count(*) AS samples, avg(ms) AS mean_ms, max(ms) AS max_ms,
       arg_min(ts, line_no) AS first_at, arg_max(ts, line_no) AS last_at
FROM p GROUP BY run_id
"""

PROCESS_CPU_SHARE_SQL = f"""
WITH t AS (SELECT run_id, string_split_regex(trim(line), '\\s+') AS tok
           FROM (SELECT DISTINCT ON (run_id, line_no) run_id, line_no, line FROM telemetry_lines)),
p AS (SELECT run_id, tok[1] AS name, {_TOKEN_NUMBER.format(col='tok[3]')} AS cpu, {_TOKEN_NUMBER.format(col='tok[4]')} AS instr,
             {_TOKEN_NUMBER.format(col='tok[5]')} AS cycles, {_TOKEN_NUMBER.format(col='tok[6]')} AS a,
             {_TOKEN_NUMBER.format(col='tok[7]')} AS b
      FROM t WHERE len(tok) = 7 AND regexp_full_match(tok[2], '[+-]?[0-9]+'))
SELECT run_id, name, count(*) AS rows, avg(cpu) AS mean_cpu_ms,
       sum(instr) FILTER (WHERE cycles > 0) / sum(cycles) FILTER (WHERE cycles > 0) AS instr_per_cycle
FROM p WHERE cpu IS NOT NULL AND instr IS NOT NULL AND cycles IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
GROUP BY run_id, name
"""

BENCHMARK_RESULTS_INGEST_SQL = "SELECT run_id, run_seq, algorithm_version, dataset_file_name, dataset_tier, " + \
    "TRY_CAST(regexp_extract(dataset_dimensions, ' x ([0-9]+)', 1) AS INTEGER) AS dimensions, number_of_points, " + \
    "number_of_clusters, threads_used, " + ", ".join(
        f"{PARSED_NUMBER_SQL.format(col=c)} AS {c}" if c not in ("convergence_iterations",) else c
        for c in ["execution_time_seconds", "speedup", "throughput_points_per_second", "convergence_iterations",
                  "memory_usage_mb"]) + ", power_metrics_status, " + ", ".join(
        f"{PARSED_NUMBER_SQL.format(col=c)} AS {c}"
        for c in ["cpu_power_w", "package_power_w", "package_energy_j", "cpu_utilization_percent",
                  "instructions_per_cycle"]) + ", hardware_info, status FROM run_results"

ALGORITHM_LEADERBOARD_SQL = f"""
WITH r AS (SELECT DISTINCT ON (run_seq) * FROM run_results),
t AS (SELECT {TIER_SQL.format(col='dataset_file_name')} AS tier, trim(algorithm_version) AS algorithm,
             CASE WHEN number_of_points IS NULL OR secs IS NULL THEN NULL WHEN secs > 0 THEN number_of_points / secs
                  ELSE 0.0 END AS throughput
      FROM (SELECT *, {SECONDS_SQL} AS secs FROM r) WHERE status = 'SUCCESS'),
g AS (SELECT tier, algorithm, count(*) AS runs, max(throughput) AS best_throughput FROM t WHERE throughput > 0
      GROUP BY tier, algorithm)
SELECT tier, algorithm, runs, best_throughput,
       CAST(row_number() OVER (PARTITION BY tier ORDER BY best_throughput DESC, algorithm) AS INTEGER) AS rank
FROM g
"""


def _fixed_sql(col: str, decimals: int) -> str:
    return f"CASE WHEN {col} IS NULL THEN 'N/A' ELSE printf('%.{decimals}f', round({col}, {decimals})) END"


def _int_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN 'N/A' ELSE CAST({col} AS VARCHAR) END"


_TYPED_RUNS_SQL = BENCHMARK_RESULTS_INGEST_SQL.replace(" FROM run_results", ", dataset_dimensions AS shape_text FROM run_results")

BENCHMARK_RESULTS_EXPORT_SQL = f"""
SELECT algorithm_version, dataset_file_name, dataset_tier,
       CASE WHEN dimensions IS NOT NULL AND number_of_points IS NOT NULL
            THEN format('{{:,}} x {{}}', number_of_points, dimensions) ELSE shape_text END AS dataset_dimensions,
       {_int_sql('number_of_points')} AS number_of_points, {_int_sql('number_of_clusters')} AS number_of_clusters,
       {_int_sql('threads_used')} AS threads_used, {_fixed_sql('execution_time_seconds', 6)} AS execution_time_seconds,
       {_fixed_sql('speedup', 4)} AS speedup, {_fixed_sql('throughput_points_per_second', 2)} AS throughput_points_per_second,
       {_int_sql('convergence_iterations')} AS convergence_iterations, {_fixed_sql('memory_usage_mb', 2)} AS memory_usage_mb,
       coalesce(power_metrics_status, 'Available via powermetrics (requires sudo)') AS power_metrics_status,
       {_fixed_sql('cpu_power_w', 4)} AS cpu_power_w, {_fixed_sql('package_power_w', 4)} AS package_power_w,
       {_fixed_sql('package_energy_j', 4)} AS package_energy_j,
       {_fixed_sql('cpu_utilization_percent', 2)} AS cpu_utilization_percent,
       {_fixed_sql('instructions_per_cycle', 4)} AS instructions_per_cycle, hardware_info, status
FROM ({_TYPED_RUNS_SQL})
"""

RUN_TIME_REGRESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, run_seq, algorithm_version, dataset_file_name, threads_used, hardware_info, {SECONDS_SQL} AS s
           FROM run_results WHERE status = 'SUCCESS'),
n AS (SELECT *, row_number() OVER (PARTITION BY algorithm_version, dataset_file_name, threads_used, hardware_info
                                   ORDER BY run_seq DESC, run_id DESC) AS age FROM r WHERE s > 0)
SELECT algorithm_version, dataset_file_name, threads_used, hardware_info, count(*) AS runs,
       max(run_id) FILTER (WHERE age = 1) AS latest_run_id, max(s) FILTER (WHERE age = 1) AS latest_seconds,
       median(s) FILTER (WHERE age > 1) AS earlier_median_seconds, latest_seconds / earlier_median_seconds AS slowdown
FROM n GROUP BY algorithm_version, dataset_file_name, threads_used, hardware_info
"""


RESULTS_SUBTOTALS_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, trim(algorithm_version) AS algorithm, {TIER_SQL.format(col="dataset_file_name")} AS tier, threads_used,
                     coalesce(status = 'SUCCESS', false) AS ok, {PARSED_NUMBER_SQL.format(col="execution_time_seconds")} AS s FROM run_results)
SELECT algorithm, tier, threads_used, grouping(algorithm) = 1 AS all_algorithms, grouping(tier) = 1 AS all_tiers, grouping(threads_used) = 1 AS all_threads,
       count(*) AS runs, avg(CAST(ok AS INT)) AS success_rate, median(s) FILTER (WHERE ok AND s > 0) AS median_seconds
FROM runs GROUP BY CUBE (algorithm, tier, threads_used) HAVING count(*) > 0
"""
