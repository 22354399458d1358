"""The nearest other vectors of every vector, exactly.

Vectors that lie together are stored in blocks with their centre and radius. Blocks too far apart
to hold neighbours of each other are passed over; for the others, a matrix product finds the few
pairs whose distance has to be computed. The queries go to the tasks in lots of bounded size, and
each lot reads the blocks once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.operators import kernel as K
from lloydkit.session import scratch_path, ship_package

#: Vectors drawn to say which others lie together. They have no influence on results.
PIVOTS = 256
#: Most vectors in a block, and about how many coordinates of queries every task gets at once.
BLOCK, LOT_VALUES = 512, 1 << 22
#: Copies of a vector beyond the first few are spread over this many parts.
SALTS = 32
BLOCK_SCHEMA = "ids array<long>, vectors array<double>, centre array<double>, radius double, reach array<double>"


def estimates(X: np.ndarray, Y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between all rows by a matrix product, and how far these may be off."""
    size = np.einsum("ij,ij->i", X, X)[:, None] + np.einsum("ij,ij->i", Y, Y)
    return size - 2 * (X @ Y.T), 4 * (X.shape[1] + 4) * K.EPS * size + 1e-300


@dataclass
class Block:
    """Some queries and their nearest vectors so far; ``reach`` is a distance that the n-th is known to be within."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray
    found: tuple = field(default_factory=lambda: (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)))

    def offer(self, ids: np.ndarray, vectors: np.ndarray, n: int) -> None:
        about, error = estimates(self.vectors, vectors)
        row, other = np.nonzero((about - error <= (self.reach**2 * (1 + 1e-12))[:, None]) & (self.ids[:, None] != ids))
        dist = np.sqrt(K.exact_distance_to(self.vectors[row], vectors, other))
        row, dist, near = (np.concatenate(pair) for pair in zip(self.found, (row, dist, ids[other])))
        order = np.lexsort((near, dist, row))
        row, dist, near = row[order], dist[order], near[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == n - 1
        self.reach[row[last]] = np.minimum(self.reach[row[last]], dist[last])
        self.found = row[rank < n], dist[rank < n], near[rank < n]


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.float64()))


def _place(pivots: np.ndarray):
    """mapInArrow function: adds each vector's nearest pivot and the squared distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, away = K.nearest(batch["vector"].flatten().to_numpy().reshape(len(batch), pivots.shape[1]), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(away)], names=["id", "vector", "pivot", "away"])

    return run


def _to_blocks(dims: int, n: int):
    """mapInArrow function: one row for every ``BLOCK`` vectors that follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = part["vector"].flatten().to_numpy().reshape(len(part), dims)
                centre = vectors.mean(axis=0)
                reach = np.full(len(part), np.inf)
                if len(part) > n:  # the vector itself is one of the n + 1 nearest in the block
                    about, error = estimates(vectors, vectors)
                    reach = np.sqrt(np.maximum(np.partition(about + error, n, axis=1)[:, n], 0)) * (1 + 1e-12)
                radius = float(np.sqrt(((vectors - centre) ** 2).sum(axis=1)).max())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_numpy()]), _lists([vectors.ravel()]), _lists([centre]), pa.array([radius]), _lists([reach])],
                    names=["ids", "vectors", "centre", "radius", "reach"])

    return run


def _search(lot, dims: int, n: int):
    """mapInArrow function: the nearest vectors in a task's blocks for every query of the lot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lot.value
        queries = [Block(*(part.values.to_numpy() for part in parts)) for parts in zip(table["ids"], table["vectors"], table["reach"])]
        for block in queries:
            block.vectors, block.reach = block.vectors.reshape(-1, dims), block.reach.copy()
        centres, radii = np.stack([c.values.to_numpy() for c in table["centre"]]), table["radius"].to_numpy()
        for batch in batches:
            for i in range(len(batch)):
                ids, vectors, centre = (batch[c][i].values.to_numpy() for c in ("ids", "vectors", "centre"))
                apart = np.sqrt(((centres - centre) ** 2).sum(axis=1))
                gaps = apart * (1 - 1e-9) - (radii + batch["radius"][i].as_py()) * (1 + 1e-9)
                for q in np.argsort(gaps):
                    if gaps[q] <= queries[q].reach.max():
                        queries[q].offer(ids, vectors.reshape(-1, dims), n)
        for block in queries:
            row, dist, near = block.found
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[row]), pa.array(near), pa.array(dist)], names=["id", "neighbour_id", "dist"])

    return run


def nearest_neighbours(points: DataFrame, n: int = 10, id_col: str = "point_id", vector_col: str = "features") -> DataFrame:
    """The ``n`` nearest other vectors of each (all, if fewer): ``id, rank, neighbour_id, dist``.

    Vectors are finite, of one length and have unique ids. Distances are Euclidean; equal ones go by
    ascending id. Of vectors with many exact copies, only the first ``n + 1`` are searched: they
    hold the neighbours of all further copies, at distance 0.
    """
    spark = points.sparkSession
    ship_package(spark)
    root = scratch_path(spark, "neighbours")
    # -0.0 equals 0.0, so vectors that differ only there are copies too
    each = points.select(F.col(id_col).cast("long").alias("id"), F.transform(
        F.col(vector_col).cast("array<double>"), lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x)).alias("vector"))
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    each.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= n + 1).write.parquet(f"{root}/firsts")
    firsts = spark.read.parquet(f"{root}/firsts")
    pivots = [r["vector"] for r in firsts.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()]
    if not pivots:
        return spark.createDataFrame([], "id long, rank int, neighbour_id long, dist double")
    dims = len(pivots[0])
    placed = firsts.select("id", "vector").mapInArrow(_place(np.array(pivots)), "id long, vector array<double>, pivot int, away double")
    together = placed.repartitionByRange("pivot", "away", "id").sortWithinPartitions("pivot", "away", "id")
    together.select("id", "vector").mapInArrow(_to_blocks(dims, n), BLOCK_SCHEMA).write.parquet(f"{root}/blocks")
    blocks = spark.read.parquet(f"{root}/blocks")
    lots = -(-firsts.count() * dims // LOT_VALUES)
    for i in range(lots):
        chosen = blocks.where(F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(lots)) == i).toArrow()
        if len(chosen):
            lot = spark.sparkContext.broadcast(chosen)
            found = blocks.mapInArrow(_search(lot, dims, n), "id long, neighbour_id long, dist double")
            nearest = Window.partitionBy("id").orderBy("dist", "neighbour_id")
            found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n).write.parquet(f"{root}/found/lot={i}")
            lot.destroy()
    columns = ["id", "rank", "neighbour_id", "dist"]
    searched = spark.read.parquet(f"{root}/found").select(columns)
    heads = firsts.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("near")).where(
        F.col("copies") > n).select("vector", F.slice("near", 1, n).alias("near"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    further = each.join(firsts.select("id"), "id", "left_anti").withColumn("salt", F.pmod("id", F.lit(SALTS)).cast("int"))
    copied = further.join(heads, ["vector", "salt"]).select("id", F.posexplode("near").alias("place", "neighbour_id"))
    return searched.unionByName(copied.select("id", (F.col("place") + 1).alias("rank"), "neighbour_id", F.lit(0.0).alias("dist")))
