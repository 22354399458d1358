"""Run records: baselines, speedups, rates and tiers on a small results table built here."""

import glob

import pytest
from pyspark.sql import functions as F

from lloydkit.functions.tiers import tier_of
from lloydkit.operators import runs as R

COLUMNS = ("run_id STRING, run_seq BIGINT, algorithm_version STRING, dataset_file_name STRING, number_of_points BIGINT, "
           "execution_time_seconds STRING, status STRING, threads_used INT, cpu_seconds DOUBLE")


def runs_df(spark):
    rows = [
        ("r1", 1, "Serial Baseline", "tier1_small.csv", 10000, "2.000000", "SUCCESS", 1, 1.0),
        ("r2", 2, "Serial Baseline", "tier1_small.csv", 10000, "4.000000", "SUCCESS", 1, None),
        ("r3", 3, "Optimized Parallelism", "tier1_small.csv", 10000, "0.500000", "SUCCESS", 8, 2.0),
        ("r4", 4, "Optimized Parallelism", "tier1_small.csv", 10000, "0.000000", "SUCCESS", 8, 1.0),
        ("r5", 5, "Optimized Parallelism", "other.csv", 100, "1.000000", "SUCCESS", 8, None),
        ("r6", 6, "Serial Baseline", "tier1_small.csv", 10000, "N/A", "SUCCESS", 1, None),
        ("r6", 6, "Serial Baseline", "tier1_small.csv", 10000, "N/A", "SUCCESS", 1, None),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.mark.parametrize("pick,expected", [("last", {3: 8.0}), ("first", {3: 4.0})])
def test_speedup_against_last_or_first_baseline(spark, pick, expected):
    results = runs_df(spark)
    runs = results.dropDuplicates(["run_seq"]).withColumn("seconds", R.seconds())
    sp = {r["run_seq"]: r["speedup"] for r in R.with_speedup(runs, R.baseline_times(results, pick)).collect()}
    assert {k: v for k, v in sp.items() if v is not None} == expected
    assert sp[1] is None and sp[4] is None and sp[5] is None


def test_baseline_skips_unparsable_times_and_matches_names_exactly(spark):
    b = R.baseline_times(runs_df(spark), "last").collect()
    assert [(r["dataset_file_name"], r["baseline_seconds"], r["baseline_run_seq"]) for r in b] == [("tier1_small.csv", 4.0, 2)]


def test_rates(spark):
    rates = {r["run_seq"]: (r["throughput"], r["cpu_percent"]) for r in R.run_rates(runs_df(spark)).collect()}
    assert rates[1] == (5000.0, 50.0)
    assert rates[2] == (2500.0, None)
    assert rates[3] == (20000.0, 400.0)
    assert rates[4] == (0.0, 0.0)
    assert rates[6] == (None, None)
    assert len(rates) == 6


def test_tiers(spark):
    names = ["tier1_small.csv", "dir/tier2_x.csv", "Tier1_legacy.csv", "warehouse_tier12_mix.csv",
             "tier3/none.csv", "tier2tier1.csv", "other.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name STRING").select("name", tier_of(F.col("name")).alias("t"))
    got = {r["name"]: r["t"] for r in df.collect()}
    assert got == {"tier1_small.csv": "Tier 1 (Small)", "dir/tier2_x.csv": "Tier 2 (Medium)", "Tier1_legacy.csv": "N/A",
                   "warehouse_tier12_mix.csv": "Tier 1 (Small)", "tier3/none.csv": "N/A",
                   "tier2tier1.csv": "Tier 1 (Small)", "other.csv": "N/A"}


def test_parse_decimal_rules(spark):
    from lloydkit.functions.parsing import parse_decimal

    texts = [" 1.500000 ", "N/A", "", "abc", "1e309", "-1.000000", "0.000000", "1e3", "inf", "nan", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t STRING").select(parse_decimal(F.col("t"))).collect()]
    assert got == [1.5, None, None, None, None, -1.0, 0.0, 1000.0, None, None, None]
