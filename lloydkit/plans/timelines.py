"""Jobs that relate rows by time: baselines of the day, runs that disturbed each other, user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.times import from_micros, micros
from lloydkit.operators import runs as R
from lloydkit.operators.timelines import as_of_join, overlaps, sessions, slice_borders
from lloydkit.plans.sql_fragments import PARSED_NUMBER_SQL
from lloydkit.sources.tables import read_table

#: The latest time that can be stored, in microseconds; runs of longer than this have no start.
LONGEST_US = 9e15


def speedup_at_the_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speedup of every run against the newest serial baseline logged strictly before it.

    Only ``logged_at`` decides what was earlier, so a row appended late counts at its own time and
    later runs never change earlier rows. Baselines of the same time: the larger run_seq, then run_id.
    """
    results = read_table(spark, base_dir, "run_results")
    runs = results.select("run_id", "run_seq", "dataset_file_name", "logged_at", "algorithm_version",
                          R.seconds().alias("seconds"), micros("logged_at").alias("at")).distinct()
    serial = runs.where((F.col("algorithm_version") == R.SERIAL) & F.col("seconds").isNotNull())
    baselines = serial.select("dataset_file_name", "at", F.struct("run_seq", "run_id", "seconds", F.col("at").alias("then")).alias("b"))
    joined = as_of_join(runs, baselines, "dataset_file_name", "at", "b", slice_borders(results, micros("logged_at")))
    base, own = F.col("b.seconds"), F.col("seconds")
    fair = (own > 0) & (base > 0) & (F.col("algorithm_version") != R.SERIAL)
    return joined.select(
        "run_id", "dataset_file_name", "logged_at", "seconds", F.col("b.run_id").alias("baseline_run_id"), base.alias("baseline_seconds"),
        ((F.col("at") - F.col("b.then")) / 1e6).alias("baseline_age_seconds"), F.when(fair, base / F.when(own > 0, own)).alias("speedup"))


def run_interference(spark: SparkSession, base_dir: str, cooling: float = 3600) -> DataFrame:
    """For each run, how many others held the same machine meanwhile, and for how long in all.

    A run holds its machine while it lasts and for ``cooling`` seconds after, since a warm machine
    runs slower. Runs without a machine or a positive time don't count.
    """
    results = read_table(spark, base_dir, "run_results")
    length = F.round(R.seconds() * 1e6)
    end = micros("logged_at") + int(cooling * 1e6)
    runs = results.where(F.col("hardware_info").isNotNull() & (R.seconds() > 0) & (length < LONGEST_US)).select(
        "run_id", "hardware_info", (micros("logged_at") - length.try_cast("long")).alias("start"), end.alias("end")).distinct()
    met = overlaps(runs, "run_id", "hardware_info", "start", "end", slice_borders(results, end))
    return runs.join(met, "run_id").select(
        "run_id", "hardware_info", from_micros("start").alias("started_at"), "others", (F.col("shared") / 1e6).alias("shared_seconds"))


def user_sessions(spark: SparkSession, base_dir: str, pause_minutes: float = 30) -> DataFrame:
    """Each user's events split at pauses, with length, number of events and value of every session.

    Exact repeated rows count once. Events without a user or a time don't count; missing and
    non-finite values add nothing.
    """
    events = read_table(spark, base_dir, "events").where("user_id IS NOT NULL AND ts IS NOT NULL")
    value = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    rows = events.distinct().select("user_id", micros("ts").alias("at"), F.coalesce(value, F.lit(0.0)).alias("value"))
    found = sessions(rows, "user_id", "at", int(pause_minutes * 60e6), "value", slice_borders(events, micros("ts")))
    return found.select("user_id", from_micros("first").alias("session_start"), from_micros("last").alias("session_end"),
                        ((F.col("last") - F.col("first")) / 1e6).alias("duration_seconds"), "events", "value")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SECONDS = PARSED_NUMBER_SQL.format(col="execution_time_seconds")

SPEEDUP_AT_THE_TIME_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, run_seq, dataset_file_name, logged_at, algorithm_version, {_SECONDS} AS seconds FROM run_results),
ranked AS (
  SELECT r.*, b.run_id AS baseline_run_id, b.seconds AS baseline_seconds, b.logged_at AS baseline_at,
         row_number() OVER (PARTITION BY r.run_id ORDER BY b.logged_at DESC NULLS LAST, b.run_seq DESC, b.run_id DESC) AS n
  FROM runs r LEFT JOIN runs b ON b.algorithm_version = 'Serial Baseline' AND b.seconds IS NOT NULL
       AND b.dataset_file_name = r.dataset_file_name AND b.logged_at < r.logged_at)
SELECT run_id, dataset_file_name, logged_at, seconds, baseline_run_id, baseline_seconds,
       (epoch_us(logged_at) - epoch_us(baseline_at)) / 1e6 AS baseline_age_seconds,
       CASE WHEN seconds > 0 AND baseline_seconds > 0 AND algorithm_version <> 'Serial Baseline' THEN baseline_seconds / seconds END AS speedup
FROM ranked WHERE n = 1
"""

RUN_INTERFERENCE_SQL = f"""
WITH timed AS (SELECT DISTINCT run_id, hardware_info, logged_at, {_SECONDS} AS seconds FROM run_results WHERE hardware_info IS NOT NULL),
runs AS (SELECT run_id, hardware_info, epoch_us(logged_at) - CAST(round(seconds * 1e6) AS BIGINT) AS s, epoch_us(logged_at) + 3600000000 AS e
         FROM timed WHERE seconds > 0)
SELECT a.run_id, a.hardware_info, make_timestamp(a.s) AS started_at, count(b.run_id) AS others,
       CAST(coalesce(sum(least(a.e, b.e) - greatest(a.s, b.s)) FILTER (WHERE b.run_id IS NOT NULL), 0) AS DOUBLE) / 1e6 AS shared_seconds
FROM runs a LEFT JOIN runs b ON a.hardware_info = b.hardware_info AND a.run_id <> b.run_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL
"""

USER_SESSIONS_SQL = """
WITH moments AS (SELECT user_id, ts, count(*) AS n, coalesce(sum(value) FILTER (WHERE isfinite(value)), 0) AS v
                 FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) GROUP BY ALL),
gaps AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS opens FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       CAST(sum(n) AS BIGINT) AS events, sum(v) AS value
FROM numbered GROUP BY user_id, session
"""
