"""Shared pieces of the reference SQL (DuckDB dialect) that state what some jobs return.

The jobs themselves run on Spark; these statements are an independent second statement of
the same rules, used by the tests to check the Spark results on the sample tables.
"""

# A finite decimal number in the trimmed text of {col}, else NULL.
PARSED_NUMBER_SQL = (
    "(CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim({col}) AS DOUBLE)) THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
)

# Tier label of the base name of {col}.
TIER_SQL = (
    "(CASE WHEN contains(regexp_replace({col}, '^.*/', ''), 'tier1') THEN 'Tier 1 (Small)' "
    "WHEN contains(regexp_replace({col}, '^.*/', ''), 'tier2') THEN 'Tier 2 (Medium)' "
    "WHEN contains(regexp_replace({col}, '^.*/', ''), 'tier3') THEN 'Tier 3 (Large)' ELSE 'N/A' END)"
)

# Every distinct stored point with its validation reason (NULL when valid).
CLASSIFIED_POINTS_SQL = """
SELECT p.point_id, p.dataset, p.row_no, p.label, c.dimensions AS d, p.features,
       CASE WHEN c.dimensions IS NULL THEN 'unknown_dataset'
            WHEN p.features IS NULL THEN 'null_features'
            WHEN len(p.features) <> c.dimensions THEN 'wrong_length'
            WHEN NOT list_bool_and(list_transform(p.features, lambda x: isfinite(x))) THEN 'not_finite'
       END AS reason
FROM (SELECT DISTINCT ON (point_id) * FROM blob_points) p
LEFT JOIN dataset_catalog c ON p.dataset = c.file_name
"""

# Valid points with float64 features.
VALID_POINTS_SQL = f"""
SELECT point_id, dataset, row_no, label, d, CAST(features AS DOUBLE[]) AS f
FROM ({CLASSIFIED_POINTS_SQL}) WHERE reason IS NULL
"""

# First-k seeds: k = distinct labels of the valid points (5 when none), first k by row_no.
FIRST_K_SEEDS_SQL = f"""
WITH valid AS ({VALID_POINTS_SQL}),
k AS (SELECT dataset, CASE WHEN count(DISTINCT label) > 0 THEN count(DISTINCT label) ELSE 5 END AS k
      FROM valid GROUP BY dataset),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_no, point_id) - 1 AS cluster FROM valid)
SELECT r.dataset, CAST(r.cluster AS INTEGER) AS cluster, r.point_id, r.f AS centroid
FROM ranked r JOIN k USING (dataset) WHERE r.cluster < k.k
"""

# Squared distance of every valid point to every first-k seed, summed in dimension order.
SEED_DISTANCES_SQL = f"""
WITH valid AS ({VALID_POINTS_SQL}), seeds AS ({FIRST_K_SEEDS_SQL})
SELECT v.point_id, v.dataset, s.cluster,
       list_reduce(list_transform(range(1, len(v.f) + 1), lambda i: (v.f[i] - s.centroid[i]) * (v.f[i] - s.centroid[i])),
                   lambda a, b: a + b) AS sq_dist
FROM valid v JOIN seeds s ON v.dataset = s.dataset
"""

SERIAL_BASELINE_SQL = f"""
SELECT dataset_file_name, arg_max(secs, run_seq) AS baseline_seconds, max(run_seq) AS baseline_run_seq
FROM (SELECT dataset_file_name, run_seq, {PARSED_NUMBER_SQL.format(col='execution_time_seconds')} AS secs
      FROM run_results WHERE algorithm_version = 'Serial Baseline')
WHERE secs IS NOT NULL GROUP BY dataset_file_name
"""

RUN_SPEEDUP_SQL = f"""
WITH r AS (SELECT DISTINCT ON (run_seq) run_seq, algorithm_version, dataset_file_name, threads_used,
                  {PARSED_NUMBER_SQL.format(col='execution_time_seconds')} AS seconds FROM run_results),
b AS ({SERIAL_BASELINE_SQL})
SELECT r.run_seq, r.algorithm_version, r.dataset_file_name, r.threads_used, r.seconds, b.baseline_seconds,
       CASE WHEN r.seconds > 0 AND b.baseline_seconds > 0 AND r.algorithm_version <> 'Serial Baseline'
            THEN b.baseline_seconds / r.seconds END AS speedup
FROM r LEFT JOIN b ON r.dataset_file_name = b.dataset_file_name
"""
