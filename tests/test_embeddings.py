"""Compressed embeddings and exact neighbours, against plain NumPy."""

import numpy as np
import pytest

from lloydkit.operators import neighbours
from lloydkit.plans.embeddings import embedding_compression, embedding_neighbours


def brute_force(ids, vectors, n):
    found = {}
    for i, x in zip(ids, vectors):
        sq = np.zeros(len(ids))
        for column, value in zip(vectors.T, x):
            sq += (value - column) ** 2
        near = sorted((float(d), int(j)) for d, j in zip(np.sqrt(sq), ids) if j != i)[:n]
        found.update({(int(i), rank): (j, d) for rank, (d, j) in enumerate(near, 1)})
    return found


@pytest.mark.parametrize("lot_values", [1 << 22, 400])
def test_neighbours_equal_brute_force(spark, monkeypatch, lot_values):
    """Clusters, ties on a grid, a vector with 40 copies and signed zeros, in one lot and in several."""
    monkeypatch.setattr(neighbours, "LOT_VALUES", lot_values)
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(100, 4)) + 50, rng.integers(0, 3, (100, 4)), np.zeros((20, 4)), -np.zeros((20, 4))]).astype(float)
    ids = rng.permutation(len(vectors)) * 3
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "point_id long, features array<double>")
    got = neighbours.nearest_neighbours(rows, 5).collect()
    assert len(got) == 5 * len(ids)
    assert {(r["id"], r["rank"]): (r["neighbour_id"], r["dist"]) for r in got} == brute_force(ids, vectors, 5)


def write_embeddings(spark, folder, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")


def test_few_and_unusable_embeddings(spark, scratch):
    ones = np.ones(64)
    write_embeddings(spark, scratch, [ones, ones * 2, None, ones[:63], [None, *ones[1:]], [np.nan, *ones[1:]], ones])
    got = {tuple(r) for r in embedding_neighbours(spark, scratch).collect()}
    assert got == {(0, 1, 6, 0.0), (0, 2, 1, 8.0), (1, 1, 0, 8.0), (1, 2, 6, 8.0), (6, 1, 0, 0.0), (6, 2, 1, 8.0)}
    assert {r["vec_id"]: r["sq_error"] for r in embedding_compression(spark, scratch).collect()} == {0: 0.0, 1: 0.0, 6: 0.0}


def test_no_embeddings(spark, scratch):
    write_embeddings(spark, scratch, [None])
    assert embedding_neighbours(spark, scratch).collect() == embedding_compression(spark, scratch).collect() == []


def test_written_codebooks_explain_codes_and_errors(spark, sf001, scratch):
    rows = embedding_compression(spark, sf001, scratch).collect()
    books = {(r["part"], r["code"]): np.array(r["codeword"]) for r in spark.read.parquet(f"{scratch}/codebooks").collect()}
    source = {r["vec_id"]: np.array(r["embedding"], float) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    assert len(books) == 8 * 256 and len(rows) == len(source)
    table = np.array([[books[part, code] for code in range(256)] for part in range(8)])
    for r in rows:
        away = ((source[r["vec_id"]].reshape(8, 1, 8) - table) ** 2).sum(axis=2)
        assert away[range(8), r["codes"]] == pytest.approx(away.min(axis=1), abs=1e-12)
        assert r["sq_error"] == pytest.approx(away.min(axis=1).sum(), abs=1e-12)
