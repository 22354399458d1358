"""The estimator interface and the generic point helpers on small tables built here."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lloydkit.plans.kmeans import KMeans, centroid_matrix, to_points, validate_points


def test_fit_history_and_transform(spark):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate([(0, 0), (0, 1), (10, 0), (10, 1), (0, 0.5)])]
    df = to_points(spark.createDataFrame(rows, "id LONG, x DOUBLE, y DOUBLE"), ["x", "y"], id_col="id")
    model = KMeans(k=2, stop="stable").fit(df)
    cents = centroid_matrix(model)
    assert sorted(map(tuple, cents.tolist())) == [(0.0, 0.5), (10.0, 0.5)]
    assert model.converged["all"] and model.iterations["all"] >= 2
    hist = model.history().orderBy("pass").collect()
    assert hist[0]["reassigned"] == 5 and hist[-1]["reassigned"] == 0
    labels = {r["point_id"]: r["cluster"] for r in model.transform(df).collect()}
    assert labels[0] == labels[1] == labels[4] != labels[2] == labels[3]
    assert model.centroids().count() == 2


def test_groups_fit_separately(spark):
    rows = [("a", i, [float(i)]) for i in range(6)] + [("b", 100 + i, [float(10 * i)]) for i in range(4)]
    df = spark.createDataFrame(rows, "g STRING, point_id LONG, features ARRAY<DOUBLE>")
    model = KMeans(k=2, group_col="g", label_col=None).fit(df)
    assert set(model.fits) == {"a", "b"}
    out = model.transform(df)
    assert out.count() == 10 and set(out.columns) == {"point_id", "cluster", "sq_dist", "g"}


def test_validate_points_modes(spark):
    # Vectors made up for the test, with one too short, one with NaN and one null.
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, [float("nan"), 1.0]), (4, None)]
    df = spark.createDataFrame(rows, "point_id LONG, features ARRAY<DOUBLE>")
    flagged = {r["point_id"]: r["reason"] for r in validate_points(df, 2, "flag").collect()}
    assert flagged == {1: None, 2: "wrong_length", 3: "not_finite", 4: "null_features"}
    assert [r["point_id"] for r in validate_points(df, 2, "drop").collect()] == [1]
    with pytest.raises(PySparkException):
        validate_points(df, 2, "raise").collect()
    assert validate_points(df.filter(F.col("point_id") == 1), 2, "raise").count() == 1
