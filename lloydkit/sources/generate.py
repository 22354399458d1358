"""Gaussian blob point tables generated on Spark, for benchmarking fits at chosen sizes.

``n`` points around ``k`` centres in ``d`` dimensions: centres uniform in (-10, 10), cluster
sizes as even as possible, coordinates centre + std x N(0, 1), stored as float32. Every number
comes from a hash of (seed, stream, id, dimension), so a table is the same on any partitioning;
it has the distribution of the usual blob generators, not their exact values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CENTRE_RANGE = 10.0

# The three benchmark workloads: name, points, dimensions, clusters.
TIERS = [
    ("tier1_small.csv", 10_000, 8, 5),
    ("tier2_medium.csv", 100_000, 16, 8),
    ("tier3_large.csv", 2_000_000, 64, 10),
]


def _uniform(seed: int, stream: str, *keys: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the seed, a stream name and keys."""
    bits = F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits.cast("double") + 0.5) / float(1 << 52)


def generate_blobs(spark: SparkSession, n: int, d: int, k: int, std: float = 1.5, seed: int = 42,
                   dataset: str = "blobs", partitions: int | None = None) -> DataFrame:
    """``(point_id, dataset, row_no, features ARRAY<FLOAT>, label)`` with ``n`` blob points.

    Point i belongs to cluster i mod k; row order is a hash shuffle of the ids.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    label = (F.col("id") % k).cast("int")
    dims = F.sequence(F.lit(0), F.lit(d - 1))

    def coord(j: Column) -> Column:
        centre = (_uniform(seed, "centre", label, j) * 2.0 - 1.0) * CENTRE_RANGE
        u1 = _uniform(seed, "u1", F.col("id"), j)
        u2 = _uniform(seed, "u2", F.col("id"), j)
        normal = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
        return (centre + F.lit(std) * normal).cast("float")

    return ids.select(
        F.col("id").alias("point_id"), F.lit(dataset).alias("dataset"),
        F.xxhash64(F.lit(int(seed)), F.lit("order"), F.col("id")).alias("row_no"),
        F.transform(dims, coord).alias("features"), label.alias("label"))


#: Points that are drawn together; the same whatever the partitioning.
BLOCK = 1 << 14


def write_blob_file(spark: SparkSession, path: str, n: int, d: int, k: int, std: float, seed: int) -> None:
    """Writes ``n`` labelled blob points as a CSV point file ``x1..xd,label``, in parts.

    Every block of points has its own random stream, and its labels in random order. Labels share
    the points evenly, the lowest taking one more each where ``k`` does not divide ``n``.
    """
    names = [f"x{i + 1}" for i in range(d)]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = np.random.default_rng([seed, 0]).uniform(-CENTRE_RANGE, CENTRE_RANGE, (k, d))
        for batch in batches:
            for block in batch["id"].tolist():
                random = np.random.default_rng([seed, 1, block])
                labels = random.permutation(np.arange(block * BLOCK, min(n, (block + 1) * BLOCK)) % k)
                points = centres[labels] + std * random.standard_normal((len(labels), d))
                yield pd.DataFrame(points.astype(np.float32), columns=names).assign(label=labels.astype(np.int32))

    blocks = -(-n // BLOCK)
    tasks = min(blocks, max(spark.sparkContext.defaultParallelism, n * d // 10_000_000))
    schema = ", ".join([f"{x} FLOAT" for x in names] + ["label INT"])
    spark.range(0, blocks, numPartitions=max(1, tasks)).mapInPandas(draw, schema).write.option("header", "true").csv(path)


def profile_blob_files(spark: SparkSession, root: str) -> DataFrame:
    """Per file and label of the point files in ``root/file=<number>``: what the blob looks like.

    Returns ``file, label, n_points, centre, spread, mean_position``. Tasks add up the points of
    each split; sums for every split and label are all that moves.
    """
    lines = spark.read.schema("value STRING, file INT").option("lineSep", "\n").text(root).select(
        "file", F.col("_metadata.file_path").alias("part"), F.col("_metadata.file_block_start").alias("block"), "value")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, int] = {}
        for batch in batches:
            for split, texts in batch.groupby(["file", "part", "block"], sort=False)["value"]:
                rows = [t for t in texts if not t.startswith("x1,")]
                if not rows:
                    continue
                values = np.fromstring(",".join(rows), sep=",").reshape(len(rows), -1)
                points, labels = values[:, :-1], values[:, -1].astype(int)
                places = seen.get(split, 0) + np.arange(1, len(rows) + 1)
                seen[split] = int(places[-1])
                for label in np.unique(labels):
                    mine = points[labels == label]
                    yield pd.DataFrame([(*split, int(label), len(mine), float(places[labels == label].sum()),
                                         float((mine ** 2).sum()), mine.sum(axis=0).tolist())], columns=columns)

    schema = "file INT, part STRING, block BIGINT, label INT, n BIGINT, places DOUBLE, squares DOUBLE, sums ARRAY<DOUBLE>"
    columns = [c.split()[0] for c in schema.split(", ")]
    sums = lines.mapInPandas(add_up, schema).persist()
    earlier = Window.partitionBy("file").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.groupBy("file", "part", "block").agg(F.sum("n").alias("here")).select(
        "file", "part", "block", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"),
        F.sum("here").over(Window.partitionBy("file")).alias("whole"))
    blobs = sums.join(before, ["file", "part", "block"]).groupBy("file", "label").agg(
        F.sum("n").alias("n_points"), F.sum("squares").alias("squares"),
        (F.sum(F.col("places") + F.col("before") * F.col("n")) / F.sum("n") / F.max("whole")).alias("mean_position"))
    centres = (sums.select("file", "label", "n", F.posexplode("sums").alias("i", "x")).groupBy("file", "label", "i")
               .agg((F.sum("x") / F.sum("n")).alias("x")).groupBy("file", "label")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "x"))), lambda s: s["x"]).alias("centre")))
    off = F.col("squares") / F.col("n_points") - F.aggregate("centre", F.lit(0.0), lambda a, x: a + x * x)
    return blobs.join(centres, ["file", "label"]).select(
        "file", "label", "n_points", "centre", F.sqrt(F.greatest(off, F.lit(0.0)) / F.size("centre")).alias("spread"), "mean_position")
