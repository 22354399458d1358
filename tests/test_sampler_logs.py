"""The sampler log source on made-up log files: pieces of any size, odd lines, and reading as a stream."""

import datetime
import os

import pytest
from lloydkit.plans import reports
from lloydkit.sources import sampler_logs

HEAD = "*** Sampled system activity (Tue Mar  3 10:00:{:02d} 2026 +0000) (500.50ms elapsed) ***"
# Made-up log: lines before the first sample, tabs and carriage returns, a header that is no time, a long note.
LOG = "\n".join([
    "Machine model: test", HEAD.format(1), "python 77 12.5 4e3 2000 1 2\r", "\tserial_kmeans 78 1 6 2 3 1", "CPU Power: 1500 mW", "CPU Power: 2.5 W",
    "GPU Power: 1.2.3 mW", "é" * 5000, "*** Sampled system activity (sometime) ***", "Combined Power (CPU + GPU + ANE): 3000 mW", HEAD.format(9)]) + "\n"


@pytest.fixture
def folder(scratch):
    for run, text in (("a b", LOG), ("c%3Ad", LOG * 3), ("none", "no samples\n"), ("empty", "")):
        os.makedirs(f"{scratch}/logs/run_id={run}")
        with open(f"{scratch}/logs/run_id={run}/part-0.txt", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return scratch + "/logs"


def test_pieces_of_any_size_give_the_same_samples(spark, folder):
    sampler_logs.register(spark)
    read = lambda size: sorted(spark.read.format("sampler_logs").option("piece_bytes", size).load(folder).collect(), key=lambda r: r[:2])
    rows = read(1 << 20)
    assert [r["run_id"] for r in rows] == ["a b"] * 3 + ["c:d"] * 9
    first, second, third = rows[:3]
    data = LOG.encode()
    assert [r["byte_offset"] for r in rows[:3]] == [i for i in range(len(data)) if data.startswith(b"***", i) and data[i - 1:i] == b"\n"]
    assert (first["cpu_w"], first["gpu_w"], first["package_w"], first["elapsed_ms"]) == (2.0, None, None, 500.5)
    assert [tuple(t) for t in first["tasks"]] == [("python", 77, 12.5, 4000.0, 2000.0), ("serial_kmeans", 78, 1.0, 6.0, 2.0)]
    assert (second["sampled_at"], second["package_w"], second["tasks"]) == (None, 3.0, [])
    assert third["sampled_at"] - first["sampled_at"] == datetime.timedelta(seconds=8)
    for size in (1000, 97):
        assert read(size) == rows


def test_stream_reads_each_file_once(spark, folder, scratch):
    sampler_logs.register(spark)

    def catch_up():
        query = (spark.readStream.format("sampler_logs").load(folder).writeStream.format("parquet").option("path", scratch + "/out")
                 .option("checkpointLocation", scratch + "/c").trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(scratch + "/out").count()

    assert catch_up() == 12
    os.makedirs(folder + "/run_id=new")
    with open(folder + "/run_id=new/part-0.txt", "w", encoding="utf-8") as f:
        f.write(LOG)
    assert catch_up() == 15


def test_small_files_are_read_together(spark, scratch):
    for run in range(300):
        os.makedirs(f"{scratch}/logs/run_id={run}")
        with open(f"{scratch}/logs/run_id={run}/part-0.txt", "w", encoding="utf-8") as f:
            f.write(LOG)
    sampler_logs.register(spark)
    logs = spark.read.format("sampler_logs").load(scratch + "/logs")
    assert logs.count() == 900 and logs.select("run_id").distinct().count() == 300
    assert logs.rdd.getNumPartitions() == 1


def test_lines_of_logs_are_read_once_whatever_the_pieces(spark, folder):
    sampler_logs.register(spark)
    read = lambda size: sorted(spark.read.format("log_lines").option("piece_bytes", size).load(folder).collect())
    rows = read(1 << 20)
    assert [r["line"] for r in rows if r["run_id"] == "a b"] == LOG.split("\n")[:-1]
    assert all(read(size) == rows for size in (1000, 97))
    summary = reports.log_file_summary(spark, folder)
    assert {r["run_id"]: (r["n_lines"], r["n_samples"], r["thermals"]) for r in summary.collect()} == {
        "a b": (11, 3, "N/A"), "c:d": (33, 9, "N/A"), "none": (1, 0, "N/A")}
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("log_lines") == 1
