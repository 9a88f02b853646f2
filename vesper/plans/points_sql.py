"""Reference SQL (DuckDB dialect) stating what the point-table jobs return.

Tests run these over the same Parquet tables, registered as views under their table
names, and compare them with the Spark jobs.
"""

# Landed points checked against their collection: known collection, non-null vector of
# the declared length with only finite elements. Of rows tied on (point_id, updated_at),
# the greatest by category, status, tenant, collection, vector is kept, non-null first.
VALID_ROWS_CTE = """
checked AS (
    SELECT p.*, c.dim,
           CASE WHEN c.collection IS NULL THEN 'unknown_collection'
                WHEN p.vector IS NULL THEN 'null_vector'
                WHEN len(p.vector) <> c.dim THEN 'wrong_dim'
                WHEN NOT list_bool_and(list_transform(p.vector, lambda x: isfinite(x))) THEN 'non_finite'
           END AS reason
    FROM points p LEFT JOIN collections c USING (collection)
),
clean AS (
    SELECT point_id, collection, tenant, vector, lower(trim(category)) AS category, status, updated_at, geo, body
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY point_id
            ORDER BY updated_at DESC, category DESC NULLS LAST, status DESC NULLS LAST,
                     tenant DESC, collection DESC, vector DESC
        ) AS rn
        FROM checked WHERE reason IS NULL
    ) WHERE rn = 1
)
"""

# One current, valid row per point.
INGEST_POINTS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT point_id, collection, tenant, vector, category, status, updated_at FROM clean
"""

# Valid points minus every point id named by a delete in the change feed.
DELETE_POINTS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT point_id, collection, vector, updated_at FROM clean
WHERE point_id NOT IN (
    SELECT point_id FROM point_changes WHERE lower(trim(op)) = 'delete' AND point_id IS NOT NULL
)
"""

# Per declared collection: valid points, rejected landed rows and raw vector bytes.
COLLECTION_STATS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT c.collection, c.dim, c.metric, c.alias,
       coalesce(v.n, 0) AS points,
       coalesce(r.n, 0) AS rejected,
       coalesce(v.n, 0) * c.dim * 4 AS vector_bytes
FROM collections c
LEFT JOIN (SELECT collection, count(*) AS n FROM clean GROUP BY collection) v USING (collection)
LEFT JOIN (SELECT collection, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY collection) r USING (collection)
"""

# One row per change sequence number with a known operation.
DEDUPE_INGEST_SQL = """
SELECT seq, ts, received_at, op, point_id FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn FROM point_changes
) WHERE rn = 1 AND lower(trim(op)) IN ('insert', 'update', 'delete')
"""


# The change feed once per seq, valid changes only (deletes need no vector), and each
# point's highest-seq change applied over the valid points.
def _replay_sql(change_filter: str) -> str:
    return f"""
WITH {VALID_ROWS_CTE},
ch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn FROM point_changes
    ) WHERE rn = 1 {change_filter}
),
good AS (
    SELECT ch.seq, ch.point_id, ch.collection, ch.vector, ch.ts, lower(trim(ch.op)) AS op
    FROM ch LEFT JOIN collections c USING (collection)
    WHERE lower(trim(ch.op)) = 'delete'
       OR (c.dim IS NOT NULL AND ch.vector IS NOT NULL AND len(ch.vector) = c.dim
           AND list_bool_and(list_transform(ch.vector, lambda x: isfinite(x))))
),
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY seq DESC) AS r FROM good) WHERE r = 1
),
final AS (
    SELECT coalesce(l.point_id, s.point_id) AS point_id,
           CASE WHEN l.point_id IS NOT NULL THEN l.collection ELSE s.collection END AS collection,
           CASE WHEN l.point_id IS NOT NULL THEN l.vector ELSE s.vector END AS vector,
           l.seq AS last_seq,
           CASE WHEN l.point_id IS NOT NULL THEN l.ts ELSE s.updated_at END AS updated_at,
           l.op
    FROM clean s FULL OUTER JOIN last l ON s.point_id = l.point_id
),
after AS (
    SELECT point_id, collection, vector, last_seq, updated_at FROM final WHERE op IS NULL OR op <> 'delete'
)
"""


# State after the whole change feed.
APPLY_POINT_CHANGES_SQL = _replay_sql("") + "SELECT * FROM after"

# State as of 2025-02-15 00:00 UTC: only changes with ts up to then.
POINTS_AS_OF_SQL = _replay_sql("AND ts <= TIMESTAMPTZ '2025-02-15 00:00:00+00'") + "SELECT * FROM after"

# Points added, removed or modified (collection or vector, null-safe) by the change feed.
DIFF_POINT_VERSIONS_SQL = _replay_sql("") + """
SELECT coalesce(a.point_id, b.point_id) AS point_id,
       CASE WHEN b.point_id IS NULL THEN 'removed' WHEN a.point_id IS NULL THEN 'added' ELSE 'modified' END AS change,
       a.vector AS old_vector, b.vector AS new_vector
FROM clean a FULL OUTER JOIN after b ON a.point_id = b.point_id
WHERE a.point_id IS NULL OR b.point_id IS NULL
   OR a.collection IS DISTINCT FROM b.collection OR a.vector IS DISTINCT FROM b.vector
"""

# Valid points with a position, counted in 10-by-10-degree boxes (lat -60..70, lon -180..180).
GEO_BOX_FILTER_SQL = f"""
WITH {VALID_ROWS_CTE},
b AS (
    SELECT CAST(floor(geo.lat / 10) * 10 AS INTEGER) AS lat_lo, CAST(floor(geo.lon / 10) * 10 AS INTEGER) AS lon_lo
    FROM clean WHERE geo IS NOT NULL AND geo.lat IS NOT NULL AND geo.lon IS NOT NULL
)
SELECT lat_lo, lon_lo, count(*) AS points FROM b
WHERE lat_lo BETWEEN -60 AND 60 AND lon_lo BETWEEN -180 AND 170
GROUP BY lat_lo, lon_lo
"""

# Valid points within 500 km (haversine, R = 6371 km) of each station's first position.
GEO_RADIUS_FILTER_SQL = f"""
WITH {VALID_ROWS_CTE},
st AS (
    SELECT station_id, arg_min(lat, ts) FILTER (WHERE lat IS NOT NULL) AS lat,
           arg_min(lon, ts) FILTER (WHERE lon IS NOT NULL) AS lon
    FROM readings GROUP BY station_id
),
pairs AS (
    SELECT st.station_id, p.point_id,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin(radians(p.geo.lat - st.lat) / 2), 2)
               + cos(radians(st.lat)) * cos(radians(p.geo.lat)) * pow(sin(radians(p.geo.lon - st.lon) / 2), 2)
           ))) AS distance_km
    FROM st, clean p
    WHERE st.lat IS NOT NULL AND st.lon IS NOT NULL AND p.geo IS NOT NULL
      AND p.geo.lat IS NOT NULL AND p.geo.lon IS NOT NULL
)
SELECT * FROM pairs WHERE distance_km <= 500.0
"""

# Step size of each point's vector between consecutive valid changes, ordered by (ts, seq):
# L2 distance over the seconds between them, when lengths agree and time moved forward.
VECTOR_DRIFT_SQL = """
WITH ch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn FROM point_changes
    ) WHERE rn = 1 AND lower(trim(op)) <> 'delete' AND vector IS NOT NULL
      AND list_bool_and(list_transform(vector, lambda x: isfinite(x)))
),
o AS (
    SELECT point_id, seq, ts, vector,
           lag(vector) OVER w AS pv, lag(ts) OVER w AS pts
    FROM ch WINDOW w AS (PARTITION BY point_id ORDER BY ts, seq)
)
SELECT point_id, seq,
       list_distance(vector::DOUBLE[], pv::DOUBLE[]) / ((epoch_us(ts) - epoch_us(pts)) / 1e6) AS drift
FROM o WHERE pv IS NOT NULL AND len(pv) = len(vector) AND ts > pts
"""

# Per collection: mean over dimensions with population std > 0 of |recent mean - mean| / std,
# recent meaning updated in March 2025.
EMBEDDING_SHIFT_SQL = f"""
WITH {VALID_ROWS_CTE},
e AS (
    SELECT collection, updated_at, i, vector[i]::DOUBLE AS x
    FROM (SELECT collection, updated_at, vector, generate_subscripts(vector, 1) AS i FROM clean)
),
d AS (
    SELECT collection, i, avg(x) AS m, stddev_pop(x) AS s,
           avg(x) FILTER (WHERE updated_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
                            AND updated_at < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS r
    FROM e GROUP BY collection, i
)
SELECT collection, avg(abs(r - m) / s) FILTER (WHERE s > 0) AS shift FROM d GROUP BY collection
"""

# Bigrams of adjacent words (lower-cased, split on white space) both over 3 bytes, the
# first not a stop word, over valid point bodies; seen 3+ times, top 50 by count then phrase.
KEY_PHRASES_SQL = f"""
WITH {VALID_ROWS_CTE},
w AS (SELECT point_id, string_split_regex(lower(body), '\\s+') AS ws FROM clean),
b AS (
    SELECT ws[i] AS a, ws[i + 1] AS b
    FROM (SELECT ws, generate_subscripts(ws, 1) AS i FROM w) WHERE i < len(ws)
),
c AS (
    SELECT a || ' ' || b AS phrase, count(*) AS count FROM b
    WHERE strlen(a) > 3 AND strlen(b) > 3 AND a NOT IN ('the', 'and', 'for', 'with', 'that', 'this', 'from')
    GROUP BY 1 HAVING count(*) >= 3
)
SELECT phrase, count FROM c ORDER BY count DESC, phrase LIMIT 50
"""
