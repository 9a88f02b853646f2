"""Reference SQL (DuckDB dialect) stating what the search jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare them with the Spark jobs.
"""

# Valid, current points and valid logged query vectors, shared by the statements below.
VALID_POINTS_CTE = """
valid_rows AS (
    SELECT p.*, c.dim, c.metric
    FROM points p JOIN collections c USING (collection)
    WHERE p.vector IS NOT NULL AND len(p.vector) = c.dim
      AND list_bool_and(list_transform(p.vector, lambda x: isfinite(x)))
),
vp AS (
    SELECT * EXCLUDE (rn, category), lower(trim(category)) AS category FROM (
        SELECT *, row_number() OVER (
            PARTITION BY point_id
            ORDER BY updated_at DESC, category DESC NULLS LAST, status DESC NULLS LAST,
                     tenant DESC, collection DESC, vector DESC
        ) AS rn FROM valid_rows
    ) WHERE rn = 1
),
lq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY ts) AS rn FROM search_log
    ) WHERE rn = 1
),
vq AS (
    SELECT lq.*, c.dim, c.metric FROM lq JOIN collections c USING (collection)
    WHERE lq.query_vector IS NOT NULL AND len(lq.query_vector) = c.dim
      AND list_bool_and(list_transform(lq.query_vector, lambda x: isfinite(x)))
)
"""

# Distance of a query vector q and a point vector p under the collection metric.
METRIC_DISTANCE = """
CASE metric
    WHEN 'cosine' THEN CASE WHEN list_dot_product(q::DOUBLE[], q::DOUBLE[]) = 0
                             OR list_dot_product(p::DOUBLE[], p::DOUBLE[]) = 0 THEN 1.0
                       ELSE 1.0 - list_dot_product(q::DOUBLE[], p::DOUBLE[])
                            / (sqrt(list_dot_product(q::DOUBLE[], q::DOUBLE[])) * sqrt(list_dot_product(p::DOUBLE[], p::DOUBLE[]))) END
    WHEN 'euclidean' THEN list_distance(q::DOUBLE[], p::DOUBLE[])
    WHEN 'dot' THEN -list_dot_product(q::DOUBLE[], p::DOUBLE[])
    WHEN 'manhattan' THEN list_sum(list_transform(list_zip(q::DOUBLE[], p::DOUBLE[]), lambda t: abs(t[1] - t[2])))
END
"""

# Exact k nearest valid points of each logged search, ties by smaller point_id.
EXACT_KNN_SEARCH_LOG_SQL = f"""
WITH {VALID_POINTS_CTE},
pairs AS (
    SELECT vq.query_id, vq.k, vp.point_id,
           {METRIC_DISTANCE.replace('q::', 'vq.query_vector::').replace('p::', 'vp.vector::').replace('CASE metric', 'CASE vq.metric')} AS distance
    FROM vq JOIN vp ON vq.collection = vp.collection
),
ranked AS (
    SELECT query_id, point_id, distance, k,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, point_id) AS rank
    FROM pairs
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, point_id, distance FROM ranked WHERE rank <= k
"""
