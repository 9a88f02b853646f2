"""Property-graph, hypergraph and RDF jobs over the landed graph tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.operators import graph as G
from vesper.operators import hypergraph as H
from vesper.operators import rdf as R
from vesper.operators import partition, rdf_paths, routes, spectrum
from vesper.operators.attention import linear_attention
from vesper.operators.order import dependence_order
from vesper.session import materialize, new_table_path
from vesper.sources.tables import read_table

HUBS = tuple(range(1, 9))


def _nodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graph_nodes")


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graph_edges")


def graph_two_hop(spark: SparkSession, base: str) -> DataFrame:
    """Person -KNOWS-> Person -WORKS_AT-> Company matches, one row per edge pair."""
    return G.two_hop(_nodes(spark, base), _edges(spark, base), "Person", "KNOWS", "Person", "WORKS_AT", "Company")


def graph_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Out and in degree of every node."""
    return G.degrees(_nodes(spark, base), _edges(spark, base))


def graph_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size and density of the graph, with nodes by label and edges by type, as (measure, name, value)."""
    return G.graph_stats(_nodes(spark, base), _edges(spark, base))


def dangling_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges whose endpoint is not a node, quarantined; valid edges are written too."""
    valid, bad = G.dangling_edges(_nodes(spark, base), _edges(spark, base))
    valid.write.mode("overwrite").parquet(new_table_path(spark, "graph_edges_valid"))
    qpath = new_table_path(spark, "graph_edges_quarantine")
    bad.write.mode("overwrite").parquet(qpath)
    return spark.read.parquet(qpath).select("edge_id", "missing")


def detach_delete_nodes(spark: SparkSession, base: str, label: str = "Place") -> DataFrame:
    """Edges left after deleting every node labelled ``label`` with its incident edges."""
    _, e = G.detach_delete(_nodes(spark, base), _edges(spark, base), label)
    return e.select("edge_id", "src", "dst")


def _seeds(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return (
        _nodes(spark, base)
        .filter(~F.col("node_id").isin(*HUBS))
        .select(F.col("node_id").alias("start"))
        .orderBy("start")
        .limit(n)
    )


def simple_paths(spark: SparkSession, base: str, max_edges: int = 4) -> DataFrame:
    """All paths of up to ``max_edges`` edges from the seed nodes that visit no node twice."""
    r = G.simple_paths(_seeds(spark, base), G.real_edges(_nodes(spark, base), _edges(spark, base)), max_edges)
    return r.select(F.col("start").alias("seed"), "node_id", "hops", "path")


#: Patterns by name: the first node's label, and the steps from there.
PATTERNS = {
    "cited_topic": ("Paper", [G.Step("CITES", "Paper"), G.Step("ABOUT", "Topic", optional=True)]),
    "buyer_place": ("Product", [G.Step("BOUGHT", "Person", "in"), G.Step("LOCATED_IN", "Place", optional=True)]),
    "friends": ("Person", [G.Step("KNOWS", "Person", "any", optional=True)]),
}


def match_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Matches of all ``PATTERNS`` as (pattern, a, b, c, e1, e2); what a pattern lacks is null."""
    found = []
    for name, (label, steps) in PATTERNS.items():
        m = G.match_pattern(_nodes(spark, base), _edges(spark, base), label, steps)
        columns = {"a": "n0", "b": "n1", "c": "n2", "e1": "e1", "e2": "e2"}
        found.append(m.select(F.lit(name).alias("pattern"), *((F.col(c) if c in m.columns else F.lit(None)).cast("bigint").alias(k) for k, c in columns.items())))
    return reduce(DataFrame.union, found)


def merge_edge_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with one for every edge end, and employers labelled Company, as a written table."""
    return materialize(G.merge_endpoints(_nodes(spark, base), _edges(spark, base), "WORKS_AT", "Company"), "graph-nodes-merged")


def export_graph(spark: SparkSession, base: str) -> DataFrame:
    """Write nodes and edges as JSON Lines records and return them as read back.

    Edges to missing nodes would dangle elsewhere; they go to a table of rejects.
    """
    nodes, (edges, bad) = _nodes(spark, base), G.dangling_edges(_nodes(spark, base), _edges(spark, base))
    bad.write.parquet(new_table_path(spark, "graph_export_rejects"))
    schema = "kind string, id bigint, source bigint, target bigint, labels array<string>, name string, weight double, props string, created_at timestamp"
    none = F.lit(None)
    records = nodes.select(F.lit("node").alias("kind"), F.col("node_id").alias("id"), none.cast("bigint").alias("source"), none.cast("bigint").alias("target"), "labels", "name", none.cast("double").alias("weight"), "props", "created_at").union(
        edges.select(F.lit("edge"), "edge_id", "src", "dst", F.array("type"), none.cast("string"), "weight", "props", "created_at")
    )
    path, time = new_table_path(spark, "graph_export"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    records.write.option("timestampFormat", time).json(path)
    return spark.read.schema(schema).option("timestampFormat", time).option("mode", "FAILFAST").json(path)


def citation_levels(spark: SparkSession, base: str) -> DataFrame:
    """Nodes in order of what they cite, cycles merged, with the costliest chain of citations."""
    n, e = _nodes(spark, base), _edges(spark, base)
    return dependence_order(n, G.real_edges(n, e.filter(F.upper("type") == "CITES")))


def shortest_paths_hops(spark: SparkSession, base: str, max_hops: int = 6) -> DataFrame:
    """Fewest-hop distances from 20 seed nodes, at most 6 hops."""
    r = G.bfs_hops(_seeds(spark, base), _edges(spark, base), max_hops=max_hops)
    return r.select(F.col("start").alias("seed"), "node_id", "hops")


def shortest_routes(spark: SparkSession, base: str) -> DataFrame:
    """Nodes and edges of a route with the fewest edges, and of a lightest one, from the seeds to all they reach."""
    seeds = _seeds(spark, base).toDF("seed")
    weight = F.coalesce("weight", F.lit(1.0))
    edges = G.real_edges(_nodes(spark, base), _edges(spark, base)).filter(weight >= 0)
    found = [routes.shortest_routes(seeds, edges, by).withColumn("measure", F.lit(name)) for name, by in (("hops", None), ("weight", weight))]
    return found[0].union(found[1]).select("seed", "node_id", "measure", "length", "path", "edges")


def weighted_shortest_paths(spark: SparkSession, base: str) -> DataFrame:
    """Least total weight from the seed nodes (missing weight counts 1)."""
    r = G.weighted_paths(_seeds(spark, base), _edges(spark, base))
    return r.select(F.col("start").alias("seed"), "node_id", "cost")


def reachable_from_hubs(spark: SparkSession, base: str) -> DataFrame:
    """Every node reachable from hubs 1..8 by one or more forward edges."""
    starts = spark.createDataFrame([(h,) for h in HUBS], "start bigint")
    r = G.bfs_hops(starts, _edges(spark, base), max_hops=None, include_start=False)
    return r.select("start", "node_id")


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Weakly connected components labelled by their smallest node id."""
    n, e = _nodes(spark, base), _edges(spark, base)
    ids = G.all_node_ids(n, e)
    return G.connected_components(ids, G.simple_undirected(e)).select("node_id", F.col("comp").alias("component"))


def clustering_coefficient(spark: SparkSession, base: str) -> DataFrame:
    """Local clustering coefficient of nodes with degree >= 2."""
    return G.clustering_coefficients(G.simple_undirected(_edges(spark, base)))


def pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank after 20 rounds, damping 0.85."""
    n, e = _nodes(spark, base), _edges(spark, base)
    return G.pagerank(G.all_node_ids(n, e), e)


def algebraic_connectivity(spark: SparkSession, base: str) -> DataFrame:
    """How well each connected part of the graph holds together."""
    return spectrum.algebraic_connectivity(G.weighted_undirected(_edges(spark, base)).filter("w > 0"))


def partition_graph(spark: SparkSession, base: str) -> DataFrame:
    """Eight equal parts of the graph with little edge weight between them, to spread it over machines."""
    n, e = _nodes(spark, base), _edges(spark, base)
    return partition.equal_parts(G.all_node_ids(n, e), G.weighted_undirected(e).filter("w > 0"))


def local_cuts(spark: SparkSession, base: str) -> DataFrame:
    """A tight group of nodes around each seed that is only loosely tied to the rest."""
    return partition.local_cuts(_seeds(spark, base).withColumnRenamed("start", "seed"), G.weighted_undirected(_edges(spark, base)).filter("w > 0"))


def modularity_by_block(spark: SparkSession, base: str) -> DataFrame:
    """Modularity and cut of the labelling 'first label or none'."""
    n, e = _nodes(spark, base), _edges(spark, base)
    ids = G.all_node_ids(n, e)
    first = n.select("node_id", F.coalesce(F.try_element_at("labels", F.lit(1)), F.lit("none")).alias("label"))
    labels = ids.join(first, "node_id", "left").select("node_id", F.coalesce("label", F.lit("none")).alias("label"))
    return G.modularity(labels, G.weighted_undirected(e))


def louvain_communities(spark: SparkSession, base: str) -> DataFrame:
    """Community labels from local modularity-gain moves."""
    n, e = _nodes(spark, base), _edges(spark, base)
    return G.louvain(G.all_node_ids(n, e), G.weighted_undirected(e))


def bridges(spark: SparkSession, base: str) -> DataFrame:
    """Bridges of the undirected simple graph."""
    n, e = _nodes(spark, base), _edges(spark, base)
    und = G.simple_undirected(e)
    ids = und.select(F.col("u").alias("node_id")).unionByName(und.select(F.col("v").alias("node_id"))).distinct()
    return G.bridges(ids, und)


def min_cut_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Exact weighted minimum cut of each (upper-cased) edge type's subgraph."""
    e = G.upper_type(_edges(spark, base))
    wund = (
        e.filter(F.col("src") != F.col("dst"))
        .select(
            "type",
            F.least("src", "dst").alias("u"),
            F.greatest("src", "dst").alias("v"),
            F.coalesce(F.col("weight"), F.lit(1.0)).alias("w"),
        )
        .groupBy("type", "u", "v")
        .agg(F.sum("w").alias("w"))
    )
    return G.min_cut_by_group(wund, "type")


def propagate_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean of incoming neighbours' embeddings; nodes without any keep their own."""
    return G.propagate_mean(_nodes(spark, base), _edges(spark, base))


def attention_pool(spark: SparkSession, base: str) -> DataFrame:
    """Incoming neighbours' embeddings, averaged by how similar they are to the node's own."""
    return G.attention_pool(_nodes(spark, base), _edges(spark, base))


def global_attention(spark: SparkSession, base: str) -> DataFrame:
    """Mean of all nodes' embeddings for every node, weighted by likeness to its own."""
    return linear_attention(_nodes(spark, base), "node_id", "embedding")


def graphsage_layer(spark: SparkSession, base: str, dim: int = 16) -> DataFrame:
    """One layer over up to ten sampled neighbours, with W[i][j] = (((16i + j) mod 100) / 100 - 0.5) / 4."""
    w = [[((16 * i + j) % 100 / 100 - 0.5) / 4 for j in range(dim)] for i in range(dim)]
    return G.sampled_layer(_nodes(spark, base), _edges(spark, base), w)


# --- hypergraph ---------------------------------------------------------------------


def hyperedge_k_hop(spark: SparkSession, base: str, k: int = 2, n_starts: int = 20) -> DataFrame:
    """Nodes within k hyperedges of the 20 smallest node ids appearing in hyperedges."""
    h = read_table(spark, base, "hyperedges")
    inc = H.incidence(h)
    starts = inc.select(F.col("node_id").alias("start")).distinct().orderBy("start").limit(n_starts)
    return H.k_hop(inc, starts, k)


def hyperedges_between(spark: SparkSession, base: str) -> DataFrame:
    """Hyperedges whose time bucket lies in February 2025 and that are unexpired at its end."""
    h = read_table(spark, base, "hyperedges")
    return H.between(h, "2025-02-01 00:00:00", "2025-02-28 23:59:59")


def hyperedge_stats(spark: SparkSession, base: str) -> DataFrame:
    """Arity and degree statistics per hyperedge type."""
    return H.stats_by_type(read_table(spark, base, "hyperedges"))


# --- RDF ------------------------------------------------------------------------------

NS = "http://kb.invalid/ns/"


def match_triples(spark: SparkSession, base: str) -> DataFrame:
    """People with their names and employers, and the employer's labels when present."""
    t = R.statements(read_table(spark, base, "triples"))
    return R.people_employers(t, NS)


def property_path_knows(spark: SparkSession, base: str) -> DataFrame:
    """Transitive closure of ns:knows (one or more steps)."""
    t = R.statements(read_table(spark, base, "triples"))
    return R.closure(t, NS + "knows")


def _knowledge_paths() -> dict[str, rdf_paths.Path]:
    works, knows, cites, name, label = (NS + x for x in ("worksFor", "knows", "cites", "name", "label"))
    return {
        "colleague": ("then", works, ("back", works)),
        "called": ("or", name, label),
        "home": ("then", NS + "address", NS + "city"),
        "basis": ("then", ("many", cites), NS + "published"),
        "contact": ("then", ("maybe", knows), works),
        "related": ("or", ("then", ("back", cites), cites), cites),
        "other": ("not", NS + "type", name, label, NS + "age"),
    }


def property_paths(spark: SparkSession, base: str) -> DataFrame:
    """How people, works and places are related over more than one statement."""
    return rdf_paths.property_paths(read_table(spark, base, "triples"), _knowledge_paths())


def triple_stats(spark: SparkSession, base: str) -> DataFrame:
    """Statement, subject and language counts per (graph, predicate)."""
    return R.stats(read_table(spark, base, "triples"))


def gcn_weights(dim: int, out: int) -> tuple[list[list[float]], list[float]]:
    """Fixed layer weights: W[i][j] = ((3i + 5j) mod 11 - 5) / 20, bias 0.01."""
    w = [[((3 * i + 5 * j) % 11 - 5) / 20.0 for j in range(out)] for i in range(dim)]
    return w, [0.01] * out


def gcn_layer(spark: SparkSession, base: str, dim: int = 16, out: int = 16) -> DataFrame:
    """relu((sum over incoming edges of w * x_src) / sqrt(in-degree) W + b) per node with
    an embedding; edge weight null counts 1; a node without incoming messages uses its
    own embedding as the aggregate."""
    n, e = _nodes(spark, base), _edges(spark, base)
    w, b = gcn_weights(dim, out)
    return G.gcn(n, e, w, b)


def export_triples(spark: SparkSession, base: str) -> DataFrame:
    """Write all RDF statements as N-Triples text files and return their lines as read back."""
    path = new_table_path(spark, "triples_nt")
    R.n_triples(read_table(spark, base, "triples")).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")
