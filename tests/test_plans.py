"""Physical plans keep the properties that matter at scale."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lloydkit.operators import kernel as K
from lloydkit.operators import layout
from lloydkit.operators import lloyd
from lloydkit.operators.points import collect_dataset_info
from lloydkit.plans import clustering, points, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    clustering.nearest_centroid, clustering.squared_distance_to_seeds, clustering.first_k_seeds,
    points.point_table_dedup, points.point_validation, points.point_file_load, reports.power_summary,
    reports.run_report_enrichment, reports.results_quality_report, reports.power_trace,
])
def test_no_job_funnels_all_rows_into_one_partition(spark, sf001, job):
    assert "SinglePartition" not in plan(job(spark, sf001))


def test_seed_rank_limit_runs_before_the_shuffle(spark, sf001):
    text = plan(clustering.first_k_seeds(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    text = plan(reports.baseline_times(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("hardware_info" not in line and "telemetry" not in line for line in schemas)
    assert "EqualTo(algorithm_version,Serial Baseline)" in text


def test_a_fit_pass_does_not_shuffle_points(spark, sf001):
    valid = clustering.blob_valid_points(spark, sf001)
    infos = collect_dataset_info(valid)
    prepared = lloyd.prepare_points(spark, valid, infos)
    payload = {i.index: {"C": np.zeros((1, i.d)), "E": 1, "Ep": 8} for i in infos}
    bc = spark.sparkContext.broadcast(payload)
    text = plan(prepared.df.mapInArrow(K.pass_kernel(bc), K.STAT_SCHEMA))
    assert "InMemoryTableScan" in text and "Exchange" not in text.split("InMemoryTableScan")[0]
    prepared.release()


def test_points_kept_by_the_caller_stay_for_the_next_fit(spark, sf001):
    valid = clustering.blob_valid_points(spark, sf001).where("dataset = 'single_blob.csv'").persist()
    list(clustering.fit_each_alone(spark, valid, "first", lloyd.FitOptions()))
    assert valid.storageLevel.useMemory
    valid.unpersist()


def test_workers_get_few_packed_blocks_at_once(spark):
    blocks = spark.range(0, 40, 1, 1).select(F.lit(0).alias("ds"), F.repeat(F.lit("x"), 1 << 20).cast("binary").alias("values"))

    def sizes(_):
        def run(batches):
            for b in batches:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([0], pa.int32())] * 3 + [pa.array([b.nbytes], pa.int64())], names=["ds", "grp", "slot", "ival"])
        return run

    before = spark.conf.get(lloyd.BATCH_SETTING)
    found = [r["ival"] for r in lloyd.run_kernel(spark, blocks, {0: {}}, sizes, K.STAT_SCHEMA, reduce="none")]
    assert sum(found) >= 40 << 20 and max(found) < 10 << 20
    assert spark.conf.get(lloyd.BATCH_SETTING) == before


def test_partitions_are_merged_before_points_are_joined(spark, sf001):
    valid = clustering.blob_valid_points(spark, sf001).where("dataset = 'single_blob.csv'").repartition(9).persist()
    prepared = lloyd.prepare_points(spark, valid, collect_dataset_info(valid))
    steps = plan(prepared.df)
    assert prepared.partitions < 9 and steps.index("BroadcastHashJoin") < steps.index("Coalesce")
    prepared.release()
    valid.unpersist()


def test_points_get_their_tile_without_a_shuffle(spark):
    values = [(("a", "b")[i % 2], i, [float(i * 7 % 5), float(i * 3 % 4)]) for i in range(60)]
    rows = spark.createDataFrame(values, "dataset string, ord long, features array<double>")
    sides = rows.select("dataset", "ord", layout.coordinate(0).alias("_x"), layout.coordinate(1).alias("_y"))
    strips = layout.shares(sides, ["dataset"], "_x", "ord", F.lit(3), "_strip")
    tiled = layout.shares(strips, ["dataset", "_strip"], "_y", "ord", F.lit(2), "_tile").withColumn("tile", F.col("_strip") * 2 + F.col("_tile"))
    found = layout.tile_of(rows, tiled)
    assert "Exchange" not in plan(found).split("BroadcastExchange")[0]
    key = lambda df: {(r["dataset"], r["ord"]): r["tile"] for r in df.collect()}
    assert key(found) == key(tiled) and len(set(key(found).values())) == 6
