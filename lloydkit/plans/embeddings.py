"""Embeddings made smaller, and searched for similar ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.operators.codebooks import encode, vector_parts
from lloydkit.operators.lloyd import FitOptions
from lloydkit.operators.neighbours import nearest_neighbours
from lloydkit.plans.clustering import embedding_points, run_fit
from lloydkit.session import scratch_path

DIMENSIONS = 64


def whole_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings with all coordinates present and finite."""
    return embedding_points(spark, base_dir).where(F.col("d") == DIMENSIONS)


def embedding_compression(spark: SparkSession, base_dir: str, out_dir: str | None = None, parts: int = 8, codewords: int = 256) -> DataFrame:
    """Every embedding as one small code for each of its ``parts``, and the squared error of that.

    The codewords of a part are the centroids of a k-means fit of that part of all embeddings; all
    parts are fitted in the same passes. ``out_dir``, by default a new folder under the checkpoint
    folder, gets the tables ``codebooks`` (part, code, codeword) and ``codes``.
    """
    points = whole_embeddings(spark, base_dir)
    k = min(codewords, points.count())
    if not k:
        return spark.createDataFrame([], "vec_id long, codes array<int>, sq_error double")
    run = run_fit(spark, vector_parts(points, parts, DIMENSIONS // parts), "first", FitOptions(stop="shift"), requested_k=k)
    run.prepared.release()
    books = {int(f.info.name): f.centroids for f in run.fits.values()}
    path = (out_dir or scratch_path(spark, "compressed")).rstrip("/")
    rows = [(part, code, word.tolist()) for part, book in books.items() for code, word in enumerate(book)]
    spark.createDataFrame(rows, "part int, code int, codeword array<double>").write.mode("overwrite").parquet(f"{path}/codebooks")
    codes = encode(points, np.stack([books[part] for part in range(parts)])).withColumnRenamed("point_id", "vec_id")
    codes.write.mode("overwrite").parquet(f"{path}/codes")
    return spark.read.parquet(f"{path}/codes")


def embedding_neighbours(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most similar other embeddings of each by Euclidean distance, none missed."""
    return nearest_neighbours(whole_embeddings(spark, base_dir), n).withColumnRenamed("id", "vec_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

EMBEDDING_NEIGHBOURS_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f FROM embeddings
           WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)
SELECT vec_id, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY dist, neighbour_id) AS INTEGER) AS rank, neighbour_id, dist FROM (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         sqrt(list_reduce(list_transform(range(1, 65), lambda i: (a.f[i] - b.f[i]) * (a.f[i] - b.f[i])), lambda x, y: x + y)) AS dist
  FROM e a JOIN e b ON a.vec_id <> b.vec_id)
QUALIFY rank <= 10
"""
