"""Reference SQL (DuckDB dialect) stating what the graph, hypergraph and RDF jobs return.

Tests run these over the same Parquet tables, registered as views under their table
names, and compare them with the Spark jobs.
"""

# In and out degree of every node; edges to missing nodes are ignored.
GRAPH_DEGREES_SQL = """
SELECT n.node_id,
       (SELECT count(*) FROM graph_edges e WHERE e.src = n.node_id AND e.dst IN (SELECT node_id FROM graph_nodes)) AS out_degree,
       (SELECT count(*) FROM graph_edges e WHERE e.dst = n.node_id AND e.src IN (SELECT node_id FROM graph_nodes)) AS in_degree
FROM graph_nodes n
"""

# Edges whose src, dst or both are not nodes.
DANGLING_EDGES_SQL = """
SELECT edge_id,
       CASE WHEN s.node_id IS NULL AND d.node_id IS NULL THEN 'both'
            WHEN s.node_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM graph_edges e
LEFT JOIN graph_nodes s ON e.src = s.node_id
LEFT JOIN graph_nodes d ON e.dst = d.node_id
WHERE s.node_id IS NULL OR d.node_id IS NULL
"""

# Edges left after deleting every node labelled Place with its incident edges.
DETACH_DELETE_NODES_SQL = """
WITH gone AS (SELECT node_id FROM graph_nodes WHERE list_contains(labels, 'Place'))
SELECT edge_id, src, dst FROM graph_edges
WHERE src NOT IN (SELECT node_id FROM gone) AND dst NOT IN (SELECT node_id FROM gone)
"""

# Person -KNOWS-> Person -WORKS_AT-> Company, two different edges, a <> b.
GRAPH_TWO_HOP_SQL = """
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c, e1.edge_id AS e1, e2.edge_id AS e2
FROM graph_edges e1
JOIN graph_edges e2 ON e1.dst = e2.src AND e1.edge_id <> e2.edge_id
JOIN graph_nodes na ON na.node_id = e1.src AND list_contains(na.labels, 'Person')
JOIN graph_nodes nb ON nb.node_id = e1.dst AND list_contains(nb.labels, 'Person')
JOIN graph_nodes nc ON nc.node_id = e2.dst AND list_contains(nc.labels, 'Company')
WHERE upper(e1.type) = 'KNOWS' AND upper(e2.type) = 'WORKS_AT' AND e1.src <> e1.dst
"""

# Weakly connected components labelled by their smallest node id.
CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE ids AS (
    SELECT node_id FROM graph_nodes UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges
),
adj AS (SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),
reach(node_id, r) AS (
    SELECT node_id, node_id FROM ids
    UNION
    SELECT reach.node_id, adj.b FROM reach JOIN adj ON reach.r = adj.a
)
SELECT node_id, min(r) AS component FROM reach GROUP BY node_id
"""

# Statement counts per named graph and predicate over distinct statements.
TRIPLE_STATS_SQL = """
WITH d AS (SELECT DISTINCT s, p, o, o_kind, datatype, lang, graph FROM triples)
SELECT graph, p, count(*) AS statements, count(DISTINCT s) AS subjects,
       count(DISTINCT lower(lang)) AS literal_langs
FROM d GROUP BY graph, p
"""

# Arity and degree statistics of the hypergraph per type.
HYPEREDGE_STATS_SQL = """
WITH arity AS (
    SELECT type, hid, len(list_distinct(nodes)) AS arity FROM hyperedges
),
member AS (
    SELECT DISTINCT type, hid, unnest(nodes) AS node FROM hyperedges
),
deg AS (
    SELECT type, node, count(*) AS d FROM member WHERE node IS NOT NULL GROUP BY type, node
)
SELECT a.type, a.hyperedges, a.mean_arity, coalesce(g.nodes, 0) AS nodes, g.mean_degree
FROM (SELECT type, count(*) AS hyperedges, avg(arity) AS mean_arity FROM arity GROUP BY type) a
LEFT JOIN (SELECT type, count(*) AS nodes, avg(d) AS mean_degree FROM deg GROUP BY type) g USING (type)
"""

# Hyperedges whose time bucket lies in February 2025 (bounds mapped to buckets) and
# that have not expired at the range end.
HYPEREDGES_BETWEEN_SQL = """
WITH b AS (
    SELECT hid, ts, expires_at,
           CASE lower(granularity) WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400
                WHEN 'month' THEN 2592000 WHEN 'year' THEN 31536000 END AS width
    FROM hyperedges
)
SELECT hid, CAST(floor(epoch(ts) / width) AS BIGINT) AS bucket FROM b
WHERE width IS NOT NULL
  AND floor(epoch(ts) / width) BETWEEN floor(epoch(TIMESTAMPTZ '2025-02-01 00:00:00+00') / width)
                                   AND floor(epoch(TIMESTAMPTZ '2025-02-28 23:59:59+00') / width)
  AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-02-28 23:59:59+00')
"""

# ?x type Person . ?x name ?n . ?x worksFor ?o OPTIONAL { ?o label ?l } over distinct statements.
MATCH_TRIPLES_SQL = """
WITH t AS (SELECT DISTINCT s, p, o FROM triples),
m AS (
    SELECT DISTINCT a.s AS x, b.o AS n, c.o AS o
    FROM t a JOIN t b ON b.s = a.s JOIN t c ON c.s = a.s
    WHERE a.p = 'http://kb.invalid/ns/type' AND a.o = 'http://kb.invalid/ns/Person'
      AND b.p = 'http://kb.invalid/ns/name' AND c.p = 'http://kb.invalid/ns/worksFor'
)
SELECT m.x, m.n, m.o, l.o AS l
FROM m LEFT JOIN (SELECT DISTINCT s, o FROM t WHERE p = 'http://kb.invalid/ns/label') l ON l.s = m.o
"""

# knows+ over distinct statements of all graphs.
PROPERTY_PATH_KNOWS_SQL = """
WITH RECURSIVE k AS (SELECT DISTINCT s, o FROM triples WHERE p = 'http://kb.invalid/ns/knows'),
r(s, o) AS (
    SELECT s, o FROM k
    UNION
    SELECT r.s, k.o FROM r JOIN k ON r.o = k.s
)
SELECT s, o FROM r
"""

# Fewest hops (at most 6) from the 20 smallest non-hub node ids (hubs are 1..8).
SHORTEST_PATHS_HOPS_SQL = """
WITH RECURSIVE seeds AS (
    SELECT node_id AS seed FROM graph_nodes WHERE node_id NOT BETWEEN 1 AND 8 ORDER BY node_id LIMIT 20
),
adj AS (SELECT DISTINCT src, dst FROM graph_edges),
walk(seed, node_id, hops) AS (
    SELECT seed, seed, 0 FROM seeds
    UNION
    SELECT w.seed, a.dst, w.hops + 1 FROM walk w JOIN adj a ON a.src = w.node_id WHERE w.hops < 6
)
SELECT seed, node_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY seed, node_id
"""

# Nodes reachable by one or more forward edges from hubs 1..8.
REACHABLE_FROM_HUBS_SQL = """
WITH RECURSIVE adj AS (SELECT DISTINCT src, dst FROM graph_edges),
r(start, node_id) AS (
    SELECT src, dst FROM adj WHERE src BETWEEN 1 AND 8
    UNION
    SELECT r.start, a.dst FROM r JOIN adj a ON a.src = r.node_id
)
SELECT start, node_id FROM r
"""

# Undirected simple graph: links among each node's neighbours over d(d-1)/2, degree >= 2.
CLUSTERING_COEFFICIENT_SQL = """
WITH und AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM graph_edges WHERE src <> dst
),
adj AS (SELECT u AS a, v AS b FROM und UNION ALL SELECT v, u FROM und),
deg AS (SELECT a AS node_id, count(*) AS degree FROM adj GROUP BY a),
links AS (
    SELECT x.a AS node_id, count(*) AS t
    FROM adj x JOIN adj y ON x.a = y.a AND x.b < y.b
    JOIN und e ON e.u = x.b AND e.v = y.b
    GROUP BY x.a
)
SELECT d.node_id, d.degree, coalesce(l.t, 0) / (d.degree * (d.degree - 1) / 2.0) AS coefficient
FROM deg d LEFT JOIN links l USING (node_id) WHERE d.degree >= 2
"""

# Modularity and cut of the labelling "first label or none" over the undirected weighted
# graph (null weight 1, parallel edges summed, self loops dropped).
MODULARITY_BY_BLOCK_SQL = """
WITH ids AS (
    SELECT node_id FROM graph_nodes UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges
),
lab AS (
    SELECT i.node_id, coalesce(n.labels[1], 'none') AS label
    FROM ids i LEFT JOIN graph_nodes n USING (node_id)
),
w AS (
    SELECT least(src, dst) AS u, greatest(src, dst) AS v, sum(coalesce(weight, 1.0)) AS w
    FROM graph_edges WHERE src <> dst GROUP BY 1, 2
),
e AS (
    SELECT w.w, lu.label AS lu, lv.label AS lv FROM w JOIN lab lu ON lu.node_id = w.u JOIN lab lv ON lv.node_id = w.v
),
m AS (SELECT sum(w) AS m FROM e),
per AS (
    SELECT label, sum(inw) AS inw, sum(deg) AS deg FROM (
        SELECT lu AS label, CASE WHEN lu = lv THEN w ELSE 0 END AS inw, w AS deg FROM e
        UNION ALL
        SELECT lv, 0, w FROM e
    ) GROUP BY label
)
SELECT (SELECT sum(inw / m.m - pow(deg / (2 * m.m), 2)) FROM per, m) AS modularity,
       coalesce((SELECT sum(w) FROM e WHERE lu <> lv), 0.0) AS cut_weight,
       (SELECT count(*) FROM e WHERE lu <> lv) AS cut_edges
"""

# Element-wise mean of in-neighbours' embeddings (repeats count), else the node's own.
PROPAGATE_MEAN_SQL = """
WITH n AS (SELECT node_id, embedding FROM graph_nodes WHERE embedding IS NOT NULL),
inc AS (
    SELECT e.dst AS node_id, s.embedding, generate_subscripts(s.embedding, 1) AS i
    FROM graph_edges e JOIN n s ON s.node_id = e.src
),
elems AS (
    SELECT node_id, i, avg(embedding[i]::DOUBLE) AS x FROM inc GROUP BY node_id, i
),
mean AS (SELECT node_id, list(x ORDER BY i) AS embedding FROM elems GROUP BY node_id)
SELECT n.node_id, coalesce(mean.embedding, n.embedding::DOUBLE[]) AS embedding
FROM n LEFT JOIN mean USING (node_id)
"""

# Nodes within 2 hyperedge hops of the 20 smallest node ids that appear in hyperedges.
HYPEREDGE_K_HOP_SQL = """
WITH RECURSIVE inc AS (SELECT DISTINCT hid, unnest(nodes) AS node_id FROM hyperedges),
inc2 AS (SELECT * FROM inc WHERE node_id IS NOT NULL),
starts AS (SELECT DISTINCT node_id AS start FROM inc2 ORDER BY start LIMIT 20),
nb AS (SELECT DISTINCT a.node_id AS x, b.node_id AS y FROM inc2 a JOIN inc2 b ON a.hid = b.hid),
walk(start, node_id, hops) AS (
    SELECT start, start, 0 FROM starts
    UNION
    SELECT w.start, nb.y, w.hops + 1 FROM walk w JOIN nb ON nb.x = w.node_id WHERE w.hops < 2
)
SELECT start, node_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY start, node_id
"""
