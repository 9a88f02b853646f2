"""What each agent should recall: hyperedges of cause and effect, and parts of the property graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesper.functions.vectors import cosine_similarity
from vesper.operators import graph as G
from vesper.session import broadcast_if_small, materialize
from vesper.sources.tables import read_table


def _similarity(a: str, b: str) -> Column:
    """Cosine similarity in double; 0 for a zero norm, unequal lengths or a missing vector."""
    return F.when(F.size(a) == F.size(b), F.coalesce(cosine_similarity(a, b), F.lit(0.0))).otherwise(0.0)


def _agents(spark: SparkSession, base: str) -> DataFrame:
    """The few agents, as a query set that is compared with all rows of another table."""
    return broadcast_if_small(read_table(spark, base, "agents").select("agent_id", F.col("embedding").alias("_agent")))


def _best(rows: DataFrame, score: str, id_col: str, n: int) -> DataFrame:
    w = Window.partitionBy("agent_id").orderBy(F.col(score).desc(), id_col)
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def causal_uplift(h: DataFrame) -> DataFrame:
    """(hid, uplift): how often the ordered node pairs of a hyperedge occur as cause and effect.

    The mean of ln(1 + count) over its pairs that occur at all; hyperedges without such a pair are absent.
    """
    counts = h.filter(F.size("nodes") > 1).groupBy(F.col("nodes")[0].alias("x"), F.col("nodes")[1].alias("y")).agg(F.count("*").alias("n"))
    first = h.select("hid", "nodes", F.posexplode("nodes").alias("i", "x"))
    pairs = first.select("hid", "x", F.explode(F.slice("nodes", F.col("i") + 2, F.size("nodes"))).alias("y"))
    return pairs.join(counts, ["x", "y"]).groupBy("hid").agg(F.avg(F.log1p("n")).alias("uplift"))


def cause_latency(h: DataFrame) -> DataFrame:
    """(cause, latency) after each hyperedge in order of (ts, hid) has moved it half-way to its own.

    The last one weighs a half, the one before a quarter, and so on, so a sum does it.
    """
    newest = Window.partitionBy("cause").orderBy(F.col("ts").desc(), F.col("hid").desc())
    known = h.filter(F.col("latency_ms").isNotNull()).withColumn("cause", F.col("nodes")[0]).withColumn("age", F.row_number().over(newest))
    return known.groupBy("cause").agg(F.sum(F.col("latency_ms") * F.pow(F.lit(0.5), F.col("age"))).alias("latency"))


def causal_search(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The causal hyperedges of highest utility for each agent: similar to it, often repeated, quick."""
    h = read_table(spark, base, "hyperedges").filter((F.col("type") == "causal") & (F.size("nodes") > 0))
    memory = h.select("hid", "embedding", F.col("nodes")[0].alias("cause")).join(causal_uplift(h), "hid", "left").join(cause_latency(h), "cause", "left")
    scored = memory.join(_agents(spark, base), F.lit(True)).select("agent_id", "hid", _similarity("_agent", "embedding").alias("similarity"), "uplift", "latency")
    utility = 0.7 * F.col("similarity") + 0.2 * F.coalesce("uplift", F.lit(0.0)) - 0.1 * F.coalesce("latency", F.lit(0.0)) / 1000
    return _best(scored.withColumn("utility", utility), "utility", "hid", top).select("agent_id", "rank", "hid", "similarity", "utility")


def semantic_graph_search(spark: SparkSession, base: str, starts: int = 10, least: float = 0.7, max_hops: int = 3, top: int = 10) -> DataFrame:
    """Nodes that are like an agent or a few edges from nodes that are, the best for each agent.

    The search starts at the ``starts`` most similar nodes of similarity ``least`` or more, follows
    edges forward, and weighs a node's own similarity against its distance from a start.
    """
    nodes = read_table(spark, base, "graph_nodes")
    edges = G.real_edges(nodes, read_table(spark, base, "graph_edges"))
    known = nodes.filter(F.col("embedding").isNotNull()).select("node_id", "embedding")
    near = known.join(_agents(spark, base), F.lit(True)).select("agent_id", "node_id", _similarity("_agent", "embedding").alias("similarity"))
    seeds = materialize(_best(near, "similarity", "node_id", starts).filter(F.col("similarity") >= least).select("agent_id", F.col("node_id").alias("start")), "agent-starts")
    hops = seeds.join(G.bfs_hops(seeds, edges, max_hops), "start").groupBy("agent_id", "node_id").agg(F.min("hops").alias("hops"))
    reached = hops.join(known, "node_id").join(_agents(spark, base), "agent_id").withColumn("similarity", _similarity("_agent", "embedding"))
    score = 0.6 * F.col("similarity") + 0.4 / (F.col("hops") + 1)
    return _best(reached.withColumn("score", score), "score", "node_id", top).select("agent_id", "rank", "node_id", "hops", "similarity", "score")
