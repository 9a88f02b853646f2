"""Hypergraph queries through an incidence table (hid, node_id).

Hops go node -> hyperedge -> node as two incidence joins, never through a clique
expansion, so a large hyperedge costs its size rather than its size squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.operators.graph import checkpoint

# Bucket widths in seconds by granularity: hour, day, 30-day month, 365-day year.
BUCKET_SECONDS = {"hour": 3600, "day": 86400, "month": 30 * 86400, "year": 365 * 86400}


def incidence(h: DataFrame) -> DataFrame:
    """One row per (hid, node) with repeated nodes of a hyperedge counted once."""
    return h.select("hid", "type", F.explode(F.array_distinct("nodes")).alias("node_id"))


def k_hop(inc: DataFrame, starts: DataFrame, k: int) -> DataFrame:
    """(start, node_id, hops) for nodes within k hyperedges; the start at 0."""
    pairs = inc.select("hid", "node_id")
    visited = checkpoint(starts.select("start", F.col("start").alias("node_id"), F.lit(0).alias("hops")))
    frontier = visited.select("start", "node_id")
    for h in range(1, k + 1):
        edges = frontier.join(pairs, "node_id").select("start", "hid").distinct()
        nxt = (
            edges.join(pairs, "hid")
            .select("start", "node_id")
            .distinct()
            .join(visited.select("start", "node_id"), ["start", "node_id"], "left_anti")
        )
        nxt = checkpoint(nxt)
        visited = checkpoint(visited.unionByName(nxt.withColumn("hops", F.lit(h))))
        frontier = nxt
    return visited.withColumn("hops", F.col("hops").cast("int"))


def _width(gran) -> F.Column:
    out = None
    for name, sec in BUCKET_SECONDS.items():
        out = (F.when(gran == name, F.lit(sec)) if out is None else out.when(gran == name, F.lit(sec)))
    return out


def bucket(ts, width) -> F.Column:
    return F.floor(F.unix_timestamp(ts) / width).cast("bigint")


def between(h: DataFrame, lo: str, hi: str) -> DataFrame:
    """(hid, bucket) of hyperedges whose bucket lies within [bucket(lo), bucket(hi)] at
    their own granularity and that are unexpired (null or later than ``hi``)."""
    w = _width(F.lower(F.col("granularity")))
    lo_ts = F.lit(lo).cast("timestamp")
    hi_ts = F.lit(hi).cast("timestamp")
    b = bucket(F.col("ts"), w)
    keep = b.between(bucket(lo_ts, w), bucket(hi_ts, w)) & (F.col("expires_at").isNull() | (F.col("expires_at") > hi_ts))
    return h.filter(w.isNotNull() & keep).select("hid", b.alias("bucket"))


def stats_by_type(h: DataFrame) -> DataFrame:
    """Per type: hyperedges, mean arity (distinct nodes), distinct nodes, mean degree."""
    per_edge = h.groupBy("type").agg(
        F.count("*").alias("hyperedges"), F.avg(F.size(F.array_distinct("nodes"))).alias("mean_arity")
    )
    inc = incidence(h)
    per_node = inc.groupBy("type", "node_id").agg(F.count("*").alias("_deg")).groupBy("type").agg(
        F.count("*").alias("nodes"), F.avg("_deg").alias("mean_degree")
    )
    return per_edge.join(per_node, "type", "left").select(
        "type",
        F.col("hyperedges").cast("bigint"),
        "mean_arity",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        "mean_degree",
    )
