"""Approximate summaries, sampled fits and label classifiers over the stored point sets.

Sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx``) merge per-partition states, so their memory does not grow with the
data. Sampling keeps a point when a hash of (seed, point_id) falls below the fraction, which
is reproducible on any partitioning.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.tiers import tier_of
from lloydkit.functions.vectors import distances_to, nearest_index
from lloydkit.operators import lloyd
from lloydkit.operators import runs as R
from lloydkit.operators.lloyd import FitOptions, PreparedPoints
from lloydkit.plans.clustering import blob_valid_points, final_assignment, fit_table, run_fit, unrolled_lloyd_ctes
from lloydkit.plans.sql_fragments import VALID_POINTS_SQL
from lloydkit.sources.tables import read_table

HELD_OUT_MODULUS = 5  # points whose id is a multiple of this are held out for testing


def keep_sample(point_id: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of ids, chosen by a hash of (seed, id)."""
    bits = F.xxhash64(F.lit(int(seed)), F.lit("sample"), point_id).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def _zero_normalised(vec: Column) -> Column:
    """-0.0 becomes 0.0 so equal coordinates compare equal."""
    return F.transform(vec, lambda x: x + F.lit(0.0))


def approx_distinct_vectors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct coordinate vectors per dataset (HyperLogLog++ on a 64-bit
    hash of the vector), with the exact valid point count."""
    valid = blob_valid_points(spark, base_dir)
    h = F.xxhash64(_zero_normalised(F.col("features")))
    return valid.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(h, rsd).alias("approx_distinct"))


def approx_runtime_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of run seconds per algorithm and tier over successful runs."""
    runs = R.distinct_runs(read_table(spark, base_dir, "run_results")).withColumn("seconds", R.seconds())
    ok = runs.filter((F.col("status") == R.SUCCESS) & (F.col("seconds") > 0))
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        ok.withColumn("algorithm", F.trim("algorithm_version")).withColumn("tier", tier_of(F.col("dataset_file_name")))
        .groupBy("algorithm", "tier").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select("algorithm", "tier", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_feature_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each coordinate per dataset over valid points."""
    valid = blob_valid_points(spark, base_dir)
    coords = valid.select("dataset", F.posexplode(_zero_normalised(F.col("features"))).alias("dim", "x"))
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    return coords.groupBy("dataset", "dim").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dataset", F.col("dim").cast("int").alias("dim"), "n",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_cluster_sizes(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Cluster sizes of the shift-stop fit estimated from a uniform 10% sample of points.

    The centroids come from the exact fit; only the final counting pass reads the sample.
    """
    run = run_fit(spark, blob_valid_points(spark, base_dir), "first", FitOptions(stop="shift"))
    sample = PreparedPoints(run.prepared.df.filter(keep_sample(F.col("point_id"), fraction, seed)), run.infos)
    ev = lloyd.evaluate(spark, sample, {g: f.centroids for g, f in run.fits.items()})
    scale = 1.0 / fraction
    rows = [(run.fits[g].info.name, j, int(round(int(n) * scale))) for g, st in ev.items() for j, n in enumerate(st.counts)]
    run.prepared.release()
    return spark.createDataFrame(rows, "dataset STRING, cluster INT, est_size BIGINT")


def sampled_kmeans_fit(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Fit each dataset on a uniform sample of its points, then assign every point.

    The seeds are the first k points of the whole dataset; the passes of the shift-stop fit read
    the sample only, so a dataset of any size is treated alike.
    Reports, per dataset and cluster, the centroid, the points assigned in the sample's last
    pass, the points of the whole dataset nearest to it, and the fit's iterations.
    """
    valid = blob_valid_points(spark, base_dir)
    seeded = run_fit(spark, valid, "first", FitOptions(stop="shift", max_iter=0))
    everything = seeded.prepared
    sample = PreparedPoints(everything.df.filter(keep_sample(F.col("point_id"), fraction, seed)), everything.infos, everything.partitions)
    fits = lloyd.fit(spark, sample, seeded.seeds, FitOptions(stop="shift"))
    ev = lloyd.evaluate(spark, everything, {g: f.centroids for g, f in fits.items()})
    rows = [(f.info.name, j, [float(x) for x in f.centroids[j]], int(f.sizes[j]), int(ev[g].counts[j]), int(f.iterations), bool(f.converged))
            for g, f in fits.items() for j in range(f.centroids.shape[0])]
    everything.release()
    return spark.createDataFrame(rows, "dataset STRING, cluster INT, centroid ARRAY<DOUBLE>, sample_size BIGINT, "
                                       "size BIGINT, iterations INT, converged BOOLEAN")


def _held_out(col: Column) -> Column:
    return (col % HELD_OUT_MODULUS) == 0


def vector_means(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key group, the float64 mean vector of ``features`` (equal lengths within a group)."""
    coords = df.select(*keys, F.posexplode("features").alias("dim", "x"))
    per_dim = coords.groupBy(*keys, "dim").agg(F.avg("x").alias("m"))
    return per_dim.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("dim", "m"))), lambda s: s["m"]).alias("centroid"))


def label_centroid_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest label-centroid classifier: train on points whose id is not a multiple of 5,
    predict the others by the nearest label mean (ties to the smallest label)."""
    valid = blob_valid_points(spark, base_dir).filter(F.col("label").isNotNull())
    train = valid.filter(~_held_out(F.col("point_id")))
    test = valid.filter(_held_out(F.col("point_id")))
    cents = vector_means(train, ["dataset", "label"])
    model = cents.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("label", "centroid"))).alias("cs"))
    model = model.select("dataset", F.transform("cs", lambda s: s["label"]).alias("labels"),
                         F.transform("cs", lambda s: s["centroid"]).alias("cents"))
    d = distances_to(F.col("features"), F.col("cents"))
    pred = test.join(model, "dataset").withColumn("pred", F.element_at("labels", nearest_index(d) + 1))
    n_train = train.groupBy("dataset").agg(F.count(F.lit(1)).alias("train"))
    scored = pred.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("test"), F.count(F.when(F.col("pred") == F.col("label"), 1)).alias("correct"))
    all_test = test.groupBy("dataset").agg(F.count(F.lit(1)).alias("test_all"))
    return (
        all_test.join(scored, "dataset", "left").join(n_train, "dataset", "left")
        .select("dataset", F.coalesce("train", F.lit(0)).cast("bigint").alias("train"), F.col("test_all").alias("test"),
                F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
                (F.coalesce("correct", F.lit(0)) / F.col("test_all")).alias("accuracy"))
    )


def cluster_then_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit k-means on training points, name clusters by their majority training label, and
    score held-out labelled points by the name of their nearest final centroid."""
    valid = blob_valid_points(spark, base_dir)
    train = valid.filter(~_held_out(F.col("point_id")))
    test = valid.filter(_held_out(F.col("point_id")) & F.col("label").isNotNull())
    run = run_fit(spark, train, "first", FitOptions(stop="shift"))
    assigned = final_assignment(spark, run).join(train.select("point_id", "label"), "point_id")
    counts = assigned.filter(F.col("label").isNotNull()).groupBy("dataset", "cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    names = counts.groupBy("dataset", "cluster").agg(
        F.min_by("label", F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("name"))
    model = fit_table(spark, run).select("dataset", "cluster", "centroid").join(names, ["dataset", "cluster"], "left")
    per = model.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("cluster", "centroid", "name"))).alias("cs"))
    per = per.select("dataset", F.transform("cs", lambda s: s["centroid"]).alias("cents"),
                     F.transform("cs", lambda s: s["name"]).alias("names"))
    d = distances_to(F.col("features"), F.col("cents"))
    pred = test.join(per, "dataset").withColumn("pred", F.element_at("names", nearest_index(d) + 1))
    k_rows = spark.createDataFrame([(i.name, i.k) for i in run.infos], "dataset STRING, k INT")
    return (
        pred.groupBy("dataset").agg(F.count(F.lit(1)).alias("test"),
                                    F.count(F.when(F.col("pred") == F.col("label"), 1)).alias("correct"))
        .join(k_rows, "dataset")
        .select("dataset", "k", "test", "correct", (F.col("correct") / F.col("test")).alias("accuracy"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABEL_CENTROID_CLASSIFIER_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_POINTS_SQL}) WHERE label IS NOT NULL),
train AS (SELECT * FROM v WHERE point_id % 5 <> 0),
test AS (SELECT * FROM v WHERE point_id % 5 = 0),
means AS (SELECT dataset, label, list(m ORDER BY i) AS c FROM (
            SELECT dataset, label, i, avg(x) AS m FROM (
              SELECT dataset, label, unnest(range(1, len(f) + 1)) AS i, unnest(f) AS x FROM train)
            GROUP BY dataset, label, i) GROUP BY dataset, label),
pred AS (SELECT point_id, dataset, tl, label FROM (
           SELECT t.point_id, t.dataset, t.label AS tl, m.label,
                  list_reduce(list_transform(range(1, len(t.f) + 1), lambda i: (t.f[i] - m.c[i]) * (t.f[i] - m.c[i])),
                              lambda a, b: a + b) AS sq
           FROM test t JOIN means m ON m.dataset = t.dataset)
         QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq, label) = 1),
n_test AS (SELECT dataset, count(*) AS test FROM test GROUP BY dataset),
n_train AS (SELECT dataset, count(*) AS train FROM train GROUP BY dataset),
correct AS (SELECT dataset, count(*) FILTER (WHERE tl = label) AS correct FROM pred GROUP BY dataset)
SELECT t.dataset, coalesce(r.train, 0) AS train, t.test, coalesce(c.correct, 0) AS correct,
       coalesce(c.correct, 0) / t.test AS accuracy
FROM n_test t LEFT JOIN n_train r ON r.dataset = t.dataset LEFT JOIN correct c ON c.dataset = t.dataset
"""

_TRAIN_SQL = f"SELECT * FROM ({VALID_POINTS_SQL}) WHERE point_id % 5 <> 0"
_TRAIN_SEEDS_SQL = f"""
WITH t AS ({_TRAIN_SQL}),
k AS (SELECT dataset, CASE WHEN count(DISTINCT label) > 0 THEN count(DISTINCT label) ELSE 5 END AS k FROM t GROUP BY dataset),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_no, point_id) - 1 AS cluster FROM t)
SELECT r.dataset, CAST(r.cluster AS INTEGER) AS cluster, r.point_id, r.f AS centroid FROM r JOIN k USING (dataset) WHERE r.cluster < k.k
"""

CLUSTER_THEN_LABEL_SQL = unrolled_lloyd_ctes(20, _TRAIN_SQL, _TRAIN_SEEDS_SQL) + """,
stop AS (SELECT dataset, coalesce(min(pass) FILTER (WHERE shift <= 1e-12), 20) AS t FROM shifts GROUP BY dataset),
final AS (SELECT c.dataset, c.cluster, c.c FROM stop st JOIN cents c ON c.dataset = st.dataset AND c.pass = st.t),
labelled AS (SELECT point_id, dataset, cluster FROM (
      SELECT v.point_id, v.dataset, c.cluster, list_reduce(list_transform(range(1, len(v.f) + 1),
             lambda i: (v.f[i] - c.c[i]) * (v.f[i] - c.c[i])), lambda x, y: x + y) AS sq
      FROM valid v JOIN final c ON v.dataset = c.dataset)
      QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster) = 1),
names AS (SELECT dataset, cluster, label AS name FROM (
      SELECT l.dataset, l.cluster, v.label, count(*) AS n FROM labelled l JOIN valid v ON v.point_id = l.point_id
      WHERE v.label IS NOT NULL GROUP BY l.dataset, l.cluster, v.label)
      QUALIFY row_number() OVER (PARTITION BY dataset, cluster ORDER BY n DESC, label) = 1),
held AS (SELECT * FROM (""" + VALID_POINTS_SQL + """) WHERE point_id % 5 = 0 AND label IS NOT NULL),
pred AS (SELECT point_id, dataset, label, cluster FROM (
      SELECT h.point_id, h.dataset, h.label, c.cluster, list_reduce(list_transform(range(1, len(h.f) + 1),
             lambda i: (h.f[i] - c.c[i]) * (h.f[i] - c.c[i])), lambda x, y: x + y) AS sq
      FROM held h JOIN final c ON h.dataset = c.dataset)
      QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster) = 1)
SELECT p.dataset, CAST(any_value(k.k) AS INTEGER) AS k, count(*) AS test,
       count(*) FILTER (WHERE n.name = p.label) AS correct, count(*) FILTER (WHERE n.name = p.label) / count(*) AS accuracy
FROM pred p LEFT JOIN names n ON n.dataset = p.dataset AND n.cluster = p.cluster
JOIN (SELECT dataset, count(*) AS k FROM final GROUP BY dataset) k ON k.dataset = p.dataset
GROUP BY p.dataset
"""
