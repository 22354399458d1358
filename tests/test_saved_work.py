"""Fits that are interrupted, written results that later jobs read, and models applied in groups."""

import pytest
from pyspark.sql import functions as F

from lloydkit.operators import lloyd
from lloydkit.operators.lloyd import FitOptions
from lloydkit.plans import benchmarks, points, reports
from lloydkit.plans.clustering import blob_valid_points, fit_table, run_fit
from lloydkit.plans.kmeans import KMeans, fit_csv
from lloydkit.sources.points_csv import file_headers


def test_fit_interrupted_twice_loses_no_pass(spark, sf001, scratch):
    valid = blob_valid_points(spark, sf001).where("dataset like '%tier2%'")
    options = FitOptions(stop="shift")
    state = f"{scratch}/state"
    run_fit(spark, valid, "first", options, state_dir=state, stop_after=3)
    second = run_fit(spark, valid, "first", options, state_dir=state, resume=True, stop_after=1)
    assert max(f.iterations for f in second.fits.values()) == 4
    third = run_fit(spark, valid, "first", options, state_dir=state, resume=True, stop_after=0)
    assert {g: f.iterations for g, f in third.fits.items()} == {g: f.iterations for g, f in second.fits.items()}
    done = run_fit(spark, valid, "first", options, state_dir=state, resume=True)
    whole = run_fit(spark, valid, "first", options)
    assert fit_table(spark, done).collect() == fit_table(spark, whole).collect()


def test_models_beyond_one_broadcast_are_applied_in_groups(spark, monkeypatch):
    df = spark.range(400).select(F.col("id").alias("point_id"), (F.col("id") % 4).cast("string").alias("g"),
                                 F.array((F.col("id") % 40).cast("double"), (F.col("id") % 7).cast("double")).alias("features"))
    model = KMeans(k=3, group_col="g").fit(df)
    whole = sorted(map(tuple, model.transform(df).collect()))
    monkeypatch.setattr(lloyd, "MAX_BROADCAST_BYTES", 60)
    assert sorted(map(tuple, model.transform(df).collect())) == whole and len(whole) == 400


def test_unequal_vectors_fail_or_are_dropped(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)] + [(90, [1.0]), (91, None), (92, [float("nan"), 1.0])],
                               "point_id long, features array<double>")
    with pytest.raises(Exception, match="invalid point"):
        KMeans(k=2).fit(df)
    model = KMeans(k=2, on_error="drop").fit(df)
    assert sum(r["size"] for r in model.centroids().collect()) == 20
    assert model.transform(df, on_error="drop").count() == 20


def test_fit_of_a_csv_file(spark, scratch):
    path = f"{scratch}/points.csv"
    with open(path, "w") as out:
        out.write("x1,x2,label\n0,0,0\n10,10,1\n0,1,0\nbad,1,0\n10,11,1\n")
    rows = fit_csv(spark, path, k=2, max_iter=5).centroids().orderBy("cluster").collect()
    assert [(r["centroid"], r["size"]) for r in rows] == [([0.0, 0.5], 2), ([10.0, 10.5], 2)]


def test_point_files_fitted_with_given_k_and_passes(spark, scratch):
    with open(f"{scratch}/points.csv", "w") as out:
        out.write("x1,x2,label\n0,0,0\n10,10,1\n0,1,0\n0,1,0\n10,11,1\n")
    seeds = points.fit_point_files(spark, f"{scratch}/points.csv", k=3, max_iter=0).orderBy("cluster").collect()
    assert [(r["centroid"], r["size"], r["iterations"], r["converged"]) for r in seeds] == [
        ([0.0, 0.0], 0, 0, False), ([10.0, 10.0], 0, 0, False), ([0.0, 1.0], 0, 0, False)]
    fitted = points.fit_point_files(spark, f"{scratch}/points.csv").orderBy("cluster").collect()
    assert [r["size"] for r in fitted] == [3, 2] and fitted[0]["converged"]
    assert points.fit_point_files(spark, f"{scratch}/points.csv", k=6).count() == 0


def test_a_blank_first_line_is_a_header_without_features(spark):
    rows = [("a", 1, " "), ("a", 2, "x,label"), ("a", 3, "1,2"), ("b", 1, ""), ("c", 1, "x,label"), ("c", 2, ""), ("d", 1, "x,label"), ("d", 2, "1,1")]
    got = {r["file_name"]: r["file_reason"] for r in file_headers(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()}
    assert got == {"a": "no_features", "b": "empty_file", "c": "header_only", "d": None}


def test_sweep_takes_its_baseline_from_the_serial_results(spark, sf001, scratch):
    results = f"{scratch}/results"
    serial = {r["dataset_file_name"]: r["execution_time_seconds"] for r in benchmarks.serial_benchmark(spark, sf001, results).collect()}
    lines = spark.read.text(results).where("value like 'Serial%'").collect()
    assert len(lines) == len(serial) and all("N/A" in r["value"].rsplit(",", 2)[1] for r in lines)
    rows = benchmarks.random_start_benchmark(spark, sf001, baselines_dir=results).collect()
    assert {r["dataset_file_name"] for r in rows} == set(serial)
    for r in rows:
        if r["speedup"] is not None:
            assert r["speedup"] == pytest.approx(round(serial[r["dataset_file_name"]], 6) / r["execution_time_seconds"])
    assert any(r["speedup"] for r in rows)


def test_runs_merge_into_a_kept_table(spark, sf001, scratch):
    once = reports.runs_upsert(spark, sf001, f"{scratch}/runs")
    again = reports.runs_upsert(spark, sf001, f"{scratch}/runs")
    assert once.count() == again.count() == reports.runs_upsert(spark, sf001).count()
    assert once.exceptAll(again).count() == 0
    assert reports.benchmark_results_ingest(spark, f"{scratch}/nowhere").count() == 0


def test_fit_report_writes_its_rows_and_what_it_rejects(spark, sf001, scratch):
    report = points.csv_to_fit_report(spark, sf001, f"{scratch}/rejected", f"{scratch}/runs")
    assert spark.read.parquet(f"{scratch}/runs").count() == report.count() > 0
    assert spark.read.parquet(f"{scratch}/rejected").count() == points.point_file_quarantine(spark, sf001).count()
