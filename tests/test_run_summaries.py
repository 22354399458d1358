"""Stored quantile sketches, JSON profiles and point tiles on made-up rows."""

import datetime
import math
import random

import pytest

from lloydkit.operators import layout, properties, run_times

RUNS = "run_id string, logged_at timestamp_ntz, algorithm_version string, status string, execution_time_seconds string"


def test_quantiles_of_any_period_come_from_stored_days(spark, scratch):
    rng = random.Random(2)
    start = datetime.datetime(2026, 1, 30)
    runs = [(f"r{i}", start + datetime.timedelta(minutes=i), "A" if i % 5 else " B ", "SUCCESS" if i % 11 else "ERROR", f"{rng.expovariate(1):.6f}")
            for i in range(12_000)] + [("r0x", start, "A", "SUCCESS", "N/A"), ("r0y", start, "A", "SUCCESS", "-1")]
    table = spark.createDataFrame(runs + runs[:500], RUNS)
    run_times.store_days(run_times.summarise_days(table), scratch + "/s")
    run_times.store_days(run_times.summarise_days(table.where("logged_at < '2026-02-01'")), scratch + "/s")
    periods = spark.createDataFrame([(datetime.date(2026, 1, 31), datetime.date(2026, 2, 4))], "first_day date, last_day date")
    stored = spark.read.parquet(scratch + "/s")
    for rows, inside in ((run_times.period_quantiles(stored), lambda d: d.replace(day=1)),
                         (run_times.period_quantiles(stored, periods), lambda d: datetime.date(2026, 1, 31) if datetime.date(2026, 1, 31) <= d <= datetime.date(2026, 2, 4) else None)):
        want = {}
        for _, at, algorithm, status, seconds in runs[:12_000]:
            if status == "SUCCESS" and float(seconds) > 0 and inside(at.date()):
                want.setdefault((inside(at.date()), algorithm.strip()), []).append(float(seconds))
        got = {(r["period_start"], r["algorithm"]): r for r in rows.collect()}
        assert got.keys() == want.keys()
        for key, times in want.items():
            times.sort()
            assert got[key]["runs"] == len(times)
            for q in (0.5, 0.9, 0.99):
                value = got[key][f"p{round(q * 100)}"]
                assert abs(times.index(value) + 1 - math.ceil(q * len(times))) <= max(1, 0.01 * len(times))


def test_profile_of_odd_json(spark):
    # Made up for the test: texts that JSON readers often disagree on.
    texts = ['{"a": 1, "b": "x"}', '{"a": 1.0, "b": null}', '{"a": 10e-1, "a": "1"}', '{"a": {"x": 1, "y": [2]}}', '{"a":{"y":[2.0],"x":1e0}}',
             '{"a": [true, 1]}', '{"a": true, "A": -0.0}', '{"A": 0}', "[1]", "3", '"s"', "null", "", " ", "{", "{'a': 1}", '{"a": NaN}', '{"a": 1} x',
             '{"a": 01}', None, None, '{"": 123456789012345678901234567890}', "{}", '{"a": ' + "9" * 5000 + "}"]
    rows = spark.createDataFrame([(t,) for t in texts], "props string").repartition(3)
    got = {(r["kind"], r["property"]): (r["events"], r["types"], r["distinct_values"]) for r in properties.property_profile(rows, "props").collect()}
    assert got == {
        ("property", "a"): (8, ["array", "boolean", "number", "object", "string"], 6), ("property", "b"): (2, ["null", "string"], 1),
        ("property", "A"): (2, ["number"], 1), ("property", ""): (1, ["number"], 1),
        ("missing", None): (2, None, None), ("other", None): (4, None, None), ("broken", None): (7, None, None)}
    assert properties.property_profile(rows.limit(0), "props").count() == 0


@pytest.mark.parametrize("dims", [1, 2, 5])
def test_box_search_reads_few_tiles_and_finds_all(spark, scratch, dims):
    rng = random.Random(dims)
    rows = [("big", i, [rng.gauss(0, 9) if i % 3 else 4.0 for _ in range(dims)]) for i in range(4000)] + [("small", 0, [1.0] * dims)]
    points = spark.createDataFrame(rows, "dataset string, ord long, features array<double>")
    tiles = layout.write_tiles(points, scratch + "/t")
    assert {r["dataset"]: r["count"] for r in tiles.groupBy("dataset").count().collect()} == {"big": 16, "small": 1}
    written = layout.read_tiles(spark, scratch + "/t", points)
    assert len(written.inputFiles()) == 17
    low, high = -3.0, -1.0
    boxes = spark.createDataFrame([("big", low, high, low if dims > 1 else 0.0, high if dims > 1 else 0.0)], "dataset string, low_x double, high_x double, low_y double, high_y double")
    possible = tiles.join(boxes, "dataset").where(layout.MAY_HOLD)
    wanted = {f"dataset=big/tile={r['tile']}/" for r in possible.collect()}
    assert 0 < len(wanted) <= 8
    for file in map(lambda f: f.removeprefix("file://"), written.inputFiles()):
        if not any(w in file for w in wanted):
            with open(file, "wb") as f:
                f.write(b"a search that opens this file fails")
    found = layout.search_boxes(written, tiles, boxes).collect()
    assert {r["ord"] for r in found} == {i for name, i, f in rows if name == "big" and all(low <= x <= high for x in f[:2])}
