"""Vectors stored as a few small codes: each part of a vector is replaced by the nearest of its codewords."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.operators import kernel as K
from lloydkit.session import ship_package


def vector_parts(points: DataFrame, parts: int, width: int) -> DataFrame:
    """Every vector cut into ``parts`` points of ``width`` coordinates; each part is a point set of its own."""
    cut = F.array(*[F.slice("features", i * width + 1, width) for i in range(parts)])
    each = points.select("point_id", "row_no", F.posexplode(cut).alias("part", "features"))
    return each.select(F.col("part").cast("string").alias("dataset"), "point_id", "row_no", F.lit(None).cast("int").alias("label"),
                       F.lit(width).alias("d"), "features")


def encode(points: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``point_id, codes, sq_error``: the codes of each vector and its squared distance to what they stand for.

    ``codebooks`` has the codewords of each part (parts x codewords x width); equally near ones go to
    the lowest code. They are as large as a few hundred vectors, whatever the number of points.
    """
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        parts, _, width = books.shape
        for batch in batches:
            vectors = batch["features"].flatten().to_numpy().reshape(len(batch), parts * width)
            codes = [K.nearest(vectors[:, i * width:(i + 1) * width], book)[0] for i, book in enumerate(books)]
            joined = np.concatenate([book[code] for book, code in zip(books, codes)], axis=1)
            error = K.exact_distance_to(vectors, joined, np.arange(len(vectors)))
            yield pa.RecordBatch.from_arrays(
                [batch["point_id"], pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int32())), pa.array(error)],
                names=["point_id", "codes", "sq_error"])

    return points.select("point_id", "features").mapInArrow(run, "point_id long, codes array<int>, sq_error double")
