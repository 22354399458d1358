"""Jobs over stored point tables, raw point files and line items.

Each job takes ``(spark, base_dir)`` with the Parquet tables in ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.tiers import tier_of
from lloydkit.operators import points as P
from lloydkit.operators.layout import MAY_HOLD, coordinate, read_tiles, search_boxes, write_tiles
from lloydkit.operators.lloyd import DEFAULT_MAX_ITER, FitOptions
from lloydkit.operators.ordered import running_count
from lloydkit.plans.clustering import (
    FIT_SCHEMA, LINEITEM_MEASURES, FitRun, blob_valid_points, fit_table, run_fit, unrolled_lloyd_ctes)
from lloydkit.plans.sql_fragments import CLASSIFIED_POINTS_SQL, TIER_SQL
from lloydkit.session import scratch_path
from lloydkit.sources import points_csv as C
from lloydkit.sources.generate import profile_blob_files, write_blob_file
from lloydkit.sources.tables import read_table


def _blob(spark, base_dir):
    return read_table(spark, base_dir, "blob_points"), read_table(spark, base_dir, "dataset_catalog")


def point_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct stored point, valid or with the first failing reason.

    With ``out_dir``, valid points (features as float64) and the quarantine of invalid ones
    are written there as two tables.
    """
    pts, cat = _blob(spark, base_dir)
    classified = P.classify_points(pts, cat)
    if out_dir:
        classified = classified.persist()
        (classified.filter("valid").select("point_id", "dataset", "row_no", F.col("features").cast("array<double>").alias("features"), "label")
         .write.mode("overwrite").partitionBy("dataset").parquet(f"{out_dir.rstrip('/')}/valid"))
        (classified.filter(~F.col("valid")).select("point_id", "dataset", "row_no", "features", "label", "reason")
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine"))
    return classified.select("point_id", "dataset", "valid", "reason")


def dataset_profile(spark: SparkSession, base_dir: str, requested_k: int | None = None) -> DataFrame:
    """Per dataset: valid points, dimension, invalid points, labels and the k a fit would use."""
    pts, cat = _blob(spark, base_dir)
    return P.dataset_profile(pts, cat, requested_k)


def duplicate_point_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated rows and points sharing coordinates, per dataset.

    Vectors are grouped as arrays: Spark normalises -0.0 to 0.0 and NaN to one NaN in grouping
    keys, and partial aggregation keeps a very common vector from landing in one task.
    """
    pts = read_table(spark, base_dir, "blob_points")
    rows = pts.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("point_id").alias("ids"))
    same = F.transform("features", lambda x: F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + F.lit(0.0)))
    vecs = (P.distinct_points(pts).filter(F.col("features").isNotNull()).withColumn("features", same)
            .groupBy("dataset", "features").agg(F.count(F.lit(1)).alias("c"))
            .groupBy("dataset").agg(F.count(F.lit(1)).alias("distinct_vectors"), F.sum("c").alias("points"),
                                    F.max("c").alias("largest_group")))
    return rows.join(vecs, "dataset", "left").select(
        "dataset", "rows", (F.col("rows") - F.col("ids")).alias("repeated_rows"),
        F.coalesce("distinct_vectors", F.lit(0)).cast("bigint").alias("distinct_vectors"),
        (F.coalesce("points", F.lit(0)) - F.coalesce("distinct_vectors", F.lit(0))).cast("bigint").alias("duplicate_points"),
        F.coalesce("largest_group", F.lit(0)).cast("bigint").alias("largest_group"))


def clean_points(valid: DataFrame) -> DataFrame:
    """Valid distinct points with ``ord``, their dense 0-based position by row_no in the dataset."""
    flagged = valid.withColumn("_one", F.lit(True))
    ranked = running_count(flagged, "dataset", ["row_no", "point_id"], "_one", "_pos")
    return ranked.select("point_id", "dataset", (F.col("_pos") - 1).alias("ord"), "features", "label")


def point_table_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean point table: one row per valid point_id, features as float64, file order kept in ``ord``.

    With ``out_dir``, the table is written there partitioned by dataset and read back.
    """
    clean = clean_points(blob_valid_points(spark, base_dir))
    if out_dir:
        write_clean_points(clean, out_dir)
        return spark.read.parquet(out_dir).select("point_id", "dataset", "ord", "features", "label")
    return clean


def write_clean_points(points: DataFrame, path: str) -> None:
    """Store a clean point table partitioned by dataset."""
    points.write.mode("overwrite").partitionBy("dataset").parquet(path)


def point_box_search(spark: SparkSession, base_dir: str, reach: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Store the clean points so that near ones share files, then count those around each dataset's first point.

    A box reaches ``reach`` from that point in the first two coordinates. ``files_read`` counts the
    files that the box's bounds don't rule out. The table is written to ``out_dir``, by default a new folder.
    """
    path = out_dir or scratch_path(spark, "tiles")
    clean = scratch_path(spark, "clean-points")
    point_table_dedup(spark, base_dir).write.parquet(clean)
    points = spark.read.parquet(clean)
    tiles = write_tiles(points, path)
    x, y = coordinate(0), coordinate(1)
    boxes = points.where("ord = 0").select(
        "dataset", (x - reach).alias("low_x"), (x + reach).alias("high_x"), (y - reach).alias("low_y"), (y + reach).alias("high_y"))
    found = search_boxes(read_tiles(spark, path, points), tiles, boxes).groupBy("dataset").agg(F.count(F.lit(1)).alias("points"))
    files = tiles.join(boxes, "dataset").groupBy("dataset").agg(F.count(F.lit(1)).alias("files_total"), F.count_if(F.expr(MAY_HOLD)).alias("files_read"))
    return files.join(found, "dataset").select("dataset", "points", "files_total", "files_read")


def feature_assembly_lineitem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items as a tall point table: [quantity, price, discount, tax] in float64, with validity."""
    li = read_table(spark, base_dir, "lineitem")
    vec = F.array(*[F.col(c).cast("double") for c in LINEITEM_MEASURES])
    valid = F.lit(True)
    for c in LINEITEM_MEASURES:
        valid = valid & F.coalesce(~F.isnan(F.col(c)) & (F.abs(F.col(c)) != F.lit(float("inf"))), F.lit(False))
    return li.select(
        F.monotonically_increasing_id().alias("point_id"), "l_orderkey", "l_linenumber", vec.alias("features"),
        F.lit(None).cast("int").alias("label"), valid.alias("valid"))


# ---------------------------------------------------------------- raw point files


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "csv_lines")


def point_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid points of every acceptable raw point file, numbered by line."""
    return C.load_points(_lines(spark, base_dir))


def point_file_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected data line and every file rejected as a whole, with the reason.

    With ``out_dir``, the quarantine table is written there.
    """
    q = C.quarantine(_lines(spark, base_dir))
    if out_dir:
        q.write.mode("overwrite").parquet(out_dir)
        return spark.read.parquet(out_dir)
    return q


def point_file_quarantine_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine written as a table of its own under the checkpoint folder, and read back."""
    return point_file_quarantine(spark, base_dir, scratch_path(spark, "quarantine"))


def point_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw point file: valid points, dimension, rejected lines, labels, k and whether it can be fitted."""
    return C.profile_files(_lines(spark, base_dir))


def largest_dataset(valid: DataFrame) -> str:
    """The dataset with the most valid points (ties by name)."""
    row = valid.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dataset").first()
    return row["dataset"]


def point_file_export_roundtrip(spark: SparkSession, base_dir: str, dataset: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Write one dataset's valid points as a wide CSV point file and read it back with the loader.

    The file is a folder of parts with one header in all; lines are numbered across parts, the
    header being line 1. ``dataset`` defaults to the dataset with the most valid points.
    """
    valid = blob_valid_points(spark, base_dir)
    name = dataset or largest_dataset(valid)
    one = valid.filter(F.col("dataset") == name)
    d = one.select(F.max("d")).first()[0]
    path = out_dir or scratch_path(spark, "point-file")
    C.write_points_csv(one, path, d)
    return C.load_points(C.read_parts(spark, path)).select("line_no", "features", "label")


def blob_dataset_generation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate every catalogued dataset at its nominal size as a CSV point file, and profile its blobs.

    The files lie in ``out_dir`` (by default a new folder under the checkpoint folder), one folder
    for each dataset in the order of their names.
    """
    root = (out_dir or scratch_path(spark, "blobs")).rstrip("/")
    datasets = read_table(spark, base_dir, "dataset_catalog").orderBy("file_name").collect()
    for i, r in enumerate(datasets):
        write_blob_file(spark, f"{root}/file={i}", r["nominal_points"], r["dimensions"], r["clusters"], r["cluster_std"], r["gen_seed"])
    names = spark.createDataFrame([(i, r["file_name"]) for i, r in enumerate(datasets)], "file INT, file_name STRING")
    return profile_blob_files(spark, root).join(F.broadcast(names), "file").select(
        "file_name", "label", "n_points", "centre", "spread", "mean_position")


def fit_files(spark: SparkSession, lines: DataFrame, k: int = 0, max_iter: int = DEFAULT_MAX_ITER) -> FitRun | None:
    """Fit the points of every acceptable file of ``lines`` by itself (first-k seeds, shift stop).

    A ``k`` of 0 takes the number of labels, or 5. Files with fewer than k points are left out;
    None if that leaves no file.
    """
    prof = C.profile_files(lines, requested_k=k).filter("ok").persist()
    try:
        if not prof.take(1):
            return None
        valid = C.load_points(lines).join(prof.select("file_name"), "file_name").select(
            F.col("file_name").alias("dataset"), F.monotonically_increasing_id().alias("point_id"),
            F.col("line_no").alias("row_no"), "label", F.size("features").alias("d"), "features")
        return run_fit(spark, valid, "first", FitOptions(stop="shift", max_iter=max_iter), requested_k=k)
    finally:
        prof.unpersist()


def fit_point_files(spark: SparkSession, path: str, k: int = 0, max_iter: int = DEFAULT_MAX_ITER, name: str | None = None) -> DataFrame:
    """Fit CSV point files by path: the centroids of each file, with sizes and iterations.

    ``path`` is a file, a folder or a pattern; ``name`` as in ``read_lines``. Without passes
    (``max_iter`` of 0 or less) the seeds are returned.
    """
    run = fit_files(spark, C.read_lines(spark, path, name).withColumnRenamed(name or "file_name", "file_name"), k, max_iter)
    if run is None:
        return spark.createDataFrame([], FIT_SCHEMA).withColumnRenamed("dataset", "file_name")
    run.prepared.release()
    return fit_table(spark, run).withColumnRenamed("dataset", "file_name")


def csv_to_fit_report(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None,
                      runs_dir: str | None = None) -> DataFrame:
    """Load every acceptable raw point file, fit it (first-k seeds, shift stop) and report one run row per file.

    With ``quarantine_dir`` the rejected lines and files are appended there, and with ``runs_dir``
    the run rows, both as Parquet.
    """
    lines = _lines(spark, base_dir)
    if quarantine_dir:
        C.quarantine(lines).write.mode("append").parquet(quarantine_dir)
    run = fit_files(spark, lines)
    if run is None:
        return spark.createDataFrame([], "dataset_file_name STRING, dataset_tier STRING, number_of_points BIGINT, "
                                         "dimensions INT, number_of_clusters INT, convergence_iterations INT, "
                                         "converged BOOLEAN, status STRING")
    rows = [(f.info.name, f.info.n, f.info.d, f.info.k, f.iterations, f.converged) for f in run.fits.values()]
    run.prepared.release()
    fits = spark.createDataFrame(rows, "dataset_file_name STRING, number_of_points BIGINT, dimensions INT, "
                                       "number_of_clusters INT, convergence_iterations INT, converged BOOLEAN")
    report = fits.select(
        "dataset_file_name", tier_of(F.col("dataset_file_name")).alias("dataset_tier"), "number_of_points", "dimensions",
        "number_of_clusters", "convergence_iterations", "converged", F.lit("SUCCESS").alias("status"))
    if runs_dir:
        report.write.mode("append").parquet(runs_dir)
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some of the jobs above return, used by the tests.

POINT_VALIDATION_SQL = f"""
SELECT point_id, dataset, reason IS NULL AS valid, reason FROM ({CLASSIFIED_POINTS_SQL})
"""

DATASET_PROFILE_SQL = f"""
SELECT p.dataset, count(*) FILTER (WHERE reason IS NULL) AS n, any_value(p.d) AS d,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(DISTINCT label) FILTER (WHERE reason IS NULL) AS n_labels,
       CAST(CASE WHEN n_labels > 0 THEN n_labels ELSE 5 END AS INTEGER) AS k,
       k >= 1 AND k <= n AS k_ok
FROM ({CLASSIFIED_POINTS_SQL}) p GROUP BY p.dataset
"""

POINT_TABLE_DEDUP_SQL = f"""
SELECT point_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY row_no, point_id) - 1 AS ord,
       CAST(features AS DOUBLE[]) AS features, label
FROM ({CLASSIFIED_POINTS_SQL}) WHERE reason IS NULL
"""

# Raw point files: header = first line, d = header fields - 1, fields trimmed.
_PARSED_LINES_SQL = """
WITH nb AS (SELECT * FROM csv_lines WHERE NOT regexp_full_match(line, '\\s*')),
h AS (SELECT file_name, min(line_no) AS hline, arg_min(line, line_no) AS header,
             count(*) FILTER (WHERE NOT regexp_full_match(line, '\\s*')) AS non_blank
      FROM csv_lines GROUP BY file_name),
files AS (SELECT file_name, hline,
                 CASE WHEN NOT regexp_full_match(header, '\\s*') THEN CAST(len(string_split(header, ',')) - 1 AS INTEGER) END AS d, non_blank AS nb,
                 CASE WHEN non_blank = 0 THEN 'empty_file'
                      WHEN non_blank = CASE WHEN regexp_full_match(header, '\\s*') THEN 0 ELSE 1 END THEN 'header_only'
                      WHEN len(string_split(header, ',')) - 1 <= 0 THEN 'no_features' END AS file_reason
          FROM h),
lines AS (
  SELECT nb.file_name, nb.line_no, nb.line, files.d,
         list_transform(string_split(nb.line, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS fields
  FROM nb JOIN files ON files.file_name = nb.file_name
  WHERE files.file_reason IS NULL AND nb.line_no > files.hline),
judged AS (
  SELECT *, fields[1:d] AS feat, CASE WHEN len(fields) > d THEN fields[d + 1] END AS lab FROM lines),
reasons AS (
  SELECT *,
    CASE WHEN len(fields) < d THEN 'too_few_features'
         WHEN NOT list_bool_and(list_transform(feat, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                          OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)'))) THEN 'not_numeric'
         WHEN NOT list_bool_and(list_transform(feat, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), FALSE)
                                                          AND NOT regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)'))) THEN 'not_finite'
         WHEN NOT (lab IS NULL OR lab = '' OR (regexp_full_match(lab, '[+-]?[0-9]+') AND TRY_CAST(lab AS INTEGER) IS NOT NULL))
              THEN 'bad_label'
    END AS reason
  FROM judged)
"""

POINT_FILE_LOAD_SQL = _PARSED_LINES_SQL + """
SELECT file_name, line_no, list_transform(feat, lambda x: CAST(x AS DOUBLE)) AS features,
       CASE WHEN lab IS NULL OR lab = '' THEN NULL ELSE CAST(lab AS INTEGER) END AS label
FROM reasons WHERE reason IS NULL
"""

POINT_FILE_QUARANTINE_SQL = _PARSED_LINES_SQL + """
SELECT file_name, line_no, reason, line FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, CAST(0 AS BIGINT), file_reason, CAST(NULL AS VARCHAR) FROM files WHERE file_reason IS NOT NULL
"""

POINT_FILE_PROFILE_SQL = _PARSED_LINES_SQL + """,
per AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS n_points, count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
               count(DISTINCT CASE WHEN reason IS NULL AND lab <> '' THEN CAST(lab AS INTEGER) END) AS n_labels
        FROM reasons GROUP BY file_name)
SELECT f.file_name, coalesce(p.n_points, 0) AS n_points, CASE WHEN f.hline IS NOT NULL THEN f.d END AS dimensions,
       coalesce(p.n_invalid, 0) AS n_invalid, coalesce(p.n_labels, 0) AS n_labels,
       CAST(CASE WHEN coalesce(p.n_labels, 0) > 0 THEN p.n_labels ELSE 5 END AS INTEGER) AS k,
       f.file_reason IS NULL AND coalesce(p.n_points, 0) >= 1
         AND CASE WHEN coalesce(p.n_labels, 0) > 0 THEN p.n_labels ELSE 5 END <= coalesce(p.n_points, 0) AS ok
FROM files f LEFT JOIN per p ON p.file_name = f.file_name
"""

# Accepted files' valid points as a point set per file (line order), seeds = first k lines.
_FILE_POINTS_SQL = f"""
SELECT p.file_name AS dataset, hash(p.file_name, p.line_no) AS point_id, p.line_no AS row_no, p.label, len(p.features) AS d,
       p.features AS f
FROM ({POINT_FILE_LOAD_SQL}) p JOIN ({POINT_FILE_PROFILE_SQL}) q ON q.file_name = p.file_name WHERE q.ok
"""
_FILE_SEEDS_SQL = f"""
SELECT v.dataset, CAST(v.rn - 1 AS INTEGER) AS cluster, v.f AS centroid FROM (
  SELECT dataset, f, row_number() OVER (PARTITION BY dataset ORDER BY row_no) AS rn FROM ({_FILE_POINTS_SQL})) v
JOIN ({POINT_FILE_PROFILE_SQL}) q ON q.file_name = v.dataset WHERE v.rn <= q.k
"""

CSV_TO_FIT_REPORT_SQL = unrolled_lloyd_ctes(20, _FILE_POINTS_SQL, _FILE_SEEDS_SQL) + f""",
stop AS (SELECT dataset, coalesce(min(pass) FILTER (WHERE shift <= 1e-12), 20) AS t FROM shifts GROUP BY dataset)
SELECT q.file_name AS dataset_file_name, {TIER_SQL.format(col='q.file_name')} AS dataset_tier, q.n_points AS number_of_points,
       q.dimensions, q.k AS number_of_clusters, CAST(st.t AS INTEGER) AS convergence_iterations, sh.shift <= 1e-12 AS converged,
       'SUCCESS' AS status
FROM stop st JOIN shifts sh ON sh.dataset = st.dataset AND sh.pass = st.t
JOIN ({POINT_FILE_PROFILE_SQL}) q ON q.file_name = st.dataset
"""

DUPLICATE_POINT_COUNTS_SQL = """
WITH r AS (SELECT dataset, count(*) AS n_rows, count(DISTINCT point_id) AS ids FROM blob_points GROUP BY dataset),
p AS (SELECT dataset, list_transform(features, lambda x: CASE WHEN isnan(x) THEN CAST('NaN' AS DOUBLE)
                                                          ELSE CAST(x AS DOUBLE) + 0.0 END) AS v
      FROM (SELECT DISTINCT ON (point_id) * FROM blob_points) WHERE features IS NOT NULL),
g AS (SELECT dataset, v, count(*) AS c FROM p GROUP BY dataset, v),
s AS (SELECT dataset, count(*) AS distinct_vectors, sum(c) AS n_points, max(c) AS largest_group FROM g GROUP BY dataset)
SELECT r.dataset, r.n_rows AS rows, r.n_rows - r.ids AS repeated_rows, coalesce(s.distinct_vectors, 0) AS distinct_vectors,
       coalesce(s.n_points, 0) - coalesce(s.distinct_vectors, 0) AS duplicate_points, coalesce(s.largest_group, 0) AS largest_group
FROM r LEFT JOIN s ON s.dataset = r.dataset
"""

POINT_FILE_EXPORT_ROUNDTRIP_SQL = f"""
WITH v AS ({CLASSIFIED_POINTS_SQL}),
top AS (SELECT dataset FROM v WHERE reason IS NULL GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1)
SELECT row_number() OVER (ORDER BY row_no, point_id) + 1 AS line_no, CAST(features AS DOUBLE[]) AS features, label
FROM v WHERE reason IS NULL AND dataset = (SELECT dataset FROM top)
"""
