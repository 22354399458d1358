"""Ordered helpers on one large group with a wide column, against arithmetic."""

import pytest
from pyspark.sql import functions as F

from lloydkit.operators.ordered import exact_rank_values, previous_value, running_count

ROWS = 1_000_000


@pytest.fixture(params=[3, 40])
def large(spark, request):
    """A million rows of one group in mixed order, every third one flagged, order values with gaps."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    n = (F.col("id") * 7919) % ROWS
    yield spark.range(0, ROWS, 1, 8).select(
        F.lit("g").alias("grp"), (n * 2 + 5).alias("ord"), (n % 3 == 0).alias("flag"), n.alias("n"), F.repeat(F.lit("wide "), 20).alias("wide"))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_running_count_keeps_every_row(large):
    got = running_count(large, "grp", ["ord", "n"], "flag", "c")
    wrong = F.sum((F.col("c") != F.floor(F.col("n") / 3) + 1).cast("int"))
    assert tuple(got.agg(F.count("wide"), wrong).first()) == (ROWS, 0)


def test_previous_value_keeps_every_row(large):
    got = previous_value(large, "grp", "ord", "n", "p")
    wrong = F.sum((~F.col("p").eqNullSafe(F.when(F.col("n") > 0, F.col("n") - 1))).cast("int"))
    assert tuple(got.agg(F.count("wide"), wrong).first()) == (ROWS, 0)


def test_exact_rank_value_of_a_large_group(large, spark):
    ranks = spark.createDataFrame([("g", 990_000)], "grp string, r bigint")
    values = large.withColumn("v", F.sqrt(F.col("n").cast("double")))
    assert exact_rank_values(values, "grp", "v", ranks).first()["threshold"] == 989_999 ** 0.5
