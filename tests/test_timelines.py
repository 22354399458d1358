"""Time-ordered operators against plain loops, with one group that has most rows and many slice borders."""

import random

import pytest
from pyspark.sql import functions as F

from lloydkit.operators.timelines import as_of_join, greatest_before, overlaps, sessions

BORDERS = [[], [float(t) for t in range(0, 1000, 7)]]


@pytest.fixture(scope="module")
def rng():
    return random.Random(4)


@pytest.mark.parametrize("borders", [None, *BORDERS])
def test_as_of_join_finds_the_newest_earlier_row(spark, rng, borders):
    group = lambda: rng.choice(["busy"] * 6 + ["quiet", None])
    left = [(i, group(), rng.randrange(1000)) for i in range(600)]
    right = [(group(), rng.randrange(1000), rng.randrange(5)) for _ in range(150)]
    found = spark.createDataFrame(right, "g string, t long, v long").select("g", "t", F.struct("v", F.col("t").alias("then")).alias("f"))
    rows = as_of_join(spark.createDataFrame(left, "i long, g string, t long"), found, "g", "t", "f", borders).collect()
    got = {r["i"]: r["f"] and (r["f"]["then"], r["f"]["v"]) for r in rows}
    assert got == {i: max(((u, v) for h, u, v in right if h == g and g is not None and u < t), default=None) for i, g, t in left}


@pytest.mark.parametrize("borders", [None, *BORDERS])
def test_overlaps_match_all_pairs(spark, rng, borders):
    spans = []
    for i in range(300):
        start = rng.randrange(0, 900, 5)
        spans.append((i, rng.choice(["busy"] * 5 + ["quiet"]), start, start + rng.randrange(5, 200, 5)))
    rows = overlaps(spark.createDataFrame(spans, "i long, g string, s long, e long"), "i", "g", "s", "e", borders).collect()
    want = {}
    for i, g, s, e in spans:
        shared = [min(e, y) - max(s, x) for j, h, x, y in spans if j != i and h == g and x < e and s < y]
        want[i] = (len(shared), sum(shared))
    assert {r["i"]: (r["others"], r["shared"]) for r in rows} == want


@pytest.mark.parametrize("borders", [None, *BORDERS])
def test_sessions_match_a_loop(spark, rng, borders):
    events = [(rng.choice(["busy"] * 5 + ["quiet", "rare"]), rng.randrange(1000), float(rng.randrange(9))) for _ in range(260)] + [("once", 5, 1.0)]
    rows = sessions(spark.createDataFrame(events, "g string, t long, v double"), "g", "t", 10, "v", borders).collect()
    want = []
    for g in {e[0] for e in events}:
        for _, t, v in sorted(e for e in events if e[0] == g):
            if want and want[-1][0] == g and t - want[-1][2] < 10:
                want[-1] = (g, want[-1][1], t, want[-1][3] + 1, want[-1][4] + v)
            else:
                want.append((g, t, t, 1, v))
    assert sorted(map(tuple, rows)) == sorted(want)


def test_greatest_before_counts_smaller_orders_only(spark, rng):
    rows = [(i, rng.randrange(60), rng.randrange(1000)) for i in range(200)]
    got = greatest_before(spark.createDataFrame(rows, "i long, o long, v long"), "o", "v", "top").collect()
    assert {r["i"]: r["top"] for r in got} == {i: max((w for _, p, w in rows if p < o), default=None) for i, o, _ in rows}


def test_no_rows_give_none(spark):
    none = spark.createDataFrame([], "i long, g string, s long, e long, v double")
    assert overlaps(none, "i", "g", "s", "e").count() == 0
    assert sessions(none, "g", "s", 10, "v").count() == 0
    assert as_of_join(none, none.select("g", "s", F.struct("v").alias("f")), "g", "s", "f").count() == 0
