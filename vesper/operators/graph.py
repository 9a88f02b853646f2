"""Property-graph queries and graph algorithms as joins over node and edge tables.

Iterative algorithms (traversals, components, PageRank, Louvain, spanning forests) run
one DataFrame join per round from the driver and cut lineage with ``checkpoint()``
into the session's checkpoint folder every round, so a lost executor recomputes at
most one round. Searches run until a round finds nothing new, however deep the graph is.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesper.session import materialize


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise one round's table in the shared work folder and cut its lineage."""
    return materialize(df, "graph-round")


def upper_type(edges: DataFrame) -> DataFrame:
    return edges.withColumn("type", F.upper(F.col("type")))


# --- pattern matching -------------------------------------------------------------


def two_hop(nodes: DataFrame, edges: DataFrame, a_label: str, e1_type: str, b_label: str, e2_type: str, c_label: str) -> DataFrame:
    """Rows (a, b, c, e1, e2): a -e1-> b -e2-> c with the given labels and types, a <> b,
    e1 <> e2. Each edge is a separate match, so repeated edges give repeated rows."""
    e = upper_type(edges)

    def labelled(lbl, name):
        return nodes.filter(F.array_contains("labels", lbl)).select(F.col("node_id").alias(name))

    e1 = e.filter(F.col("type") == e1_type.upper()).select(F.col("edge_id").alias("e1"), F.col("src").alias("a"), F.col("dst").alias("b"))
    e2 = e.filter(F.col("type") == e2_type.upper()).select(F.col("edge_id").alias("e2"), F.col("src").alias("b"), F.col("dst").alias("c"))
    m = (
        e1.join(labelled(a_label, "a"), "a")
        .join(labelled(b_label, "b"), "b")
        .join(e2, "b")
        .join(labelled(c_label, "c"), "c")
        .filter((F.col("a") != F.col("b")) & (F.col("e1") != F.col("e2")))
    )
    return m.select("a", "b", "c", "e1", "e2")


def real_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose both ends are nodes."""
    ids = nodes.select("node_id")
    return edges.join(ids, edges["src"] == ids["node_id"], "left_semi").join(ids, F.col("dst") == ids["node_id"], "left_semi")


@dataclass(frozen=True)
class Step:
    """One edge of a pattern and the node it leads to. ``direction`` is out, in or any."""

    type: str
    label: str
    direction: str = "out"
    optional: bool = False


def match_pattern(nodes: DataFrame, edges: DataFrame, label: str, steps: list[Step]) -> DataFrame:
    """(n0, e1, n1, e2, n2, ...): every way to follow ``steps`` from a node with ``label``.

    Types are compared in upper case. A match uses no edge twice but may return to a node. An
    optional step without a match keeps its row, with nulls. Edges to missing nodes do not match.
    """

    def labelled(name: str, column: str) -> DataFrame:
        return nodes.filter(F.array_contains("labels", name)).select(F.col("node_id").alias(column))

    rows = labelled(label, "n0")
    for i, step in enumerate(steps, 1):
        typed = edges.filter(F.upper("type") == step.type.upper())
        out, into = (typed.select(F.col(a).alias("_from"), F.col(b).alias(f"n{i}"), F.col("edge_id").alias(f"e{i}")) for a, b in (("src", "dst"), ("dst", "src")))
        # a self loop is the same step both ways
        hops = {"out": out, "in": into, "any": out.union(into.filter(F.col("_from") != F.col(f"n{i}")))}[step.direction]
        on = F.col(f"n{i - 1}") == F.col("_from")
        for j in range(1, i):
            on &= F.col(f"e{j}").isNull() | (F.col(f"e{j}") != F.col(f"e{i}"))
        rows = rows.join(hops.join(labelled(step.label, f"n{i}"), f"n{i}"), on, "left" if step.optional else "inner").drop("_from")
    return rows


def simple_paths(starts: DataFrame, edges: DataFrame, max_edges: int) -> DataFrame:
    """(start, node_id, hops, path) of every path of 1 to ``max_edges`` edges from each ``start`` that
    visits no node twice. Parallel edges give one path."""
    step = edges.filter("src <> dst").select(F.col("src").alias("node_id"), F.col("dst").alias("_next")).distinct()
    last, found = starts.select("start", F.col("start").alias("node_id"), F.array("start").alias("path")).distinct(), []
    for _ in range(max_edges):
        longer = last.join(step, "node_id").filter(~F.array_contains("path", F.col("_next")))
        last = checkpoint(longer.select("start", F.col("_next").alias("node_id"), F.array_append("path", F.col("_next")).alias("path")))
        found.append(last)
    return reduce(DataFrame.union, found).select("start", "node_id", (F.size("path") - 1).alias("hops"), "path")


def merge_endpoints(nodes: DataFrame, edges: DataFrame, type_: str, label: str) -> DataFrame:
    """(node_id, labels, name, created_at, created): ``nodes`` with a new node for each edge end that is
    none yet, as old as the first edge that names it. Targets of edges of ``type_`` get ``label``."""
    target = F.upper("type") == type_.upper()
    ends = edges.select(F.col("src").alias("node_id"), F.col("created_at").alias("_at"), F.lit(False).alias("_target")).union(edges.select("dst", "created_at", target))
    ends = ends.groupBy("node_id").agg(F.min("_at").alias("_at"), F.max("_target").alias("_target"))
    old = nodes.select("node_id", "labels", "name", "created_at", F.lit(True).alias("_old"))
    labels = F.coalesce("labels", F.array().cast("array<string>"))
    missing = F.coalesce("_target", F.lit(False)) & ~F.array_contains(labels, label)
    created = F.col("_old").isNull()
    return old.join(ends, "node_id", "full_outer").select(
        "node_id", F.when(missing, F.array_append(labels, F.lit(label))).otherwise(labels).alias("labels"), "name", F.when(created, F.col("_at")).otherwise(F.col("created_at")).alias("created_at"), created.alias("created")
    )


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Out and in degree of every node; repeated edges count each, self loops in both.
    Edges to or from a missing node do not count."""
    ids = nodes.select("node_id")
    edges = edges.join(ids, edges["src"] == ids["node_id"], "left_semi").join(ids, F.col("dst") == ids["node_id"], "left_semi")
    out = edges.groupBy(F.col("src").alias("node_id")).agg(F.count("*").alias("out_degree"))
    inn = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count("*").alias("in_degree"))
    return (
        nodes.select("node_id")
        .join(out, "node_id", "left")
        .join(inn, "node_id", "left")
        .select(
            "node_id",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
    )


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid edges, quarantine rows (edge columns + missing = src, dst or both))."""
    ids = nodes.select("node_id")
    s = ids.select(F.col("node_id").alias("src"), F.lit(True).alias("_s"))
    d = ids.select(F.col("node_id").alias("dst"), F.lit(True).alias("_d"))
    j = edges.join(s, "src", "left").join(d, "dst", "left")
    missing = (
        F.when(F.col("_s").isNull() & F.col("_d").isNull(), F.lit("both"))
        .when(F.col("_s").isNull(), F.lit("src"))
        .when(F.col("_d").isNull(), F.lit("dst"))
    )
    j = j.withColumn("missing", missing)
    valid = j.filter(F.col("missing").isNull()).select(*edges.columns)
    bad = j.filter(F.col("missing").isNotNull()).select(*edges.columns, "missing")
    return valid, bad


def detach_delete(nodes: DataFrame, edges: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """(remaining nodes, remaining edges) after deleting nodes with ``label`` and every
    edge touching them. Edges to nodes that never existed stay."""
    gone = nodes.filter(F.array_contains("labels", label)).select("node_id")
    keep_nodes = nodes.join(gone, "node_id", "left_anti")
    e = edges.join(gone.select(F.col("node_id").alias("src")), "src", "left_anti").join(
        gone.select(F.col("node_id").alias("dst")), "dst", "left_anti"
    )
    return keep_nodes, e


def graph_stats(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(measure, name, value): number of nodes and edges, nodes of each label, edges of each type,
    and density, the share of node pairs with an edge in either direction. Edges to or from a missing
    node do not count; a label counts once a node."""
    ids = nodes.select("node_id")
    real = edges.join(ids, edges["src"] == ids["node_id"], "left_semi").join(ids, F.col("dst") == ids["node_id"], "left_semi")

    def rows(df: DataFrame, measure: str, name: F.Column) -> DataFrame:
        return df.select(F.lit(measure).alias("measure"), name.alias("name"), F.col("n").cast("double").alias("value"))

    total = nodes.agg(F.count("*").alias("n"))
    labels = nodes.select(F.explode(F.array_distinct("labels")).alias("label")).filter("label is not null").groupBy("label").agg(F.count("*").alias("n"))
    types = upper_type(real).groupBy("type").agg(F.count("*").alias("n"))
    pairs = simple_undirected(real).agg(F.count("*").alias("pairs"))
    share = F.when(F.col("n") < 2, 0.0).otherwise(F.col("pairs") / (F.col("n") * (F.col("n") - 1) / 2))
    density = total.withColumn("_one", F.lit(0)).join(pairs.withColumn("_one", F.lit(0)), "_one").select(share.alias("n"))
    everything = F.lit("all")
    return (
        rows(total, "nodes", everything)
        .union(rows(real.agg(F.count("*").alias("n")), "edges", everything))
        .union(rows(labels, "label", F.col("label")))
        .union(rows(types, "type", F.col("type")))
        .union(rows(density, "density", everything))
    )


# --- traversals -------------------------------------------------------------------


def bfs_hops(starts: DataFrame, edges: DataFrame, max_hops: int | None = None, include_start: bool = True) -> DataFrame:
    """Fewest-hop directed distances (start, node_id, hops) from each start.

    ``starts`` has a ``start`` column. With ``include_start`` the start is at hop 0;
    otherwise it appears only when a cycle returns to it. No hop limit when
    ``max_hops`` is None (runs to a fixed point).
    """
    adj = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("_next")).distinct()
    s = starts.select("start").distinct()
    if include_start:
        visited = s.select("start", F.col("start").alias("node_id"), F.lit(0).alias("hops"))
        frontier = visited.select("start", "node_id")
    else:
        visited = s.select("start", F.col("start").alias("node_id"), F.lit(0).alias("hops")).limit(0)
        frontier = s.select("start", F.col("start").alias("node_id"))
    visited = checkpoint(visited)
    for h in count(1) if max_hops is None else range(1, max_hops + 1):
        nxt = (
            frontier.join(adj, "node_id")
            .select("start", F.col("_next").alias("node_id"))
            .distinct()
            .join(visited.select("start", "node_id"), ["start", "node_id"], "left_anti")
        )
        nxt = checkpoint(nxt)
        if nxt.isEmpty():
            break
        visited = checkpoint(visited.unionByName(nxt.withColumn("hops", F.lit(h))))
        frontier = nxt
    return visited.withColumn("hops", F.col("hops").cast("int"))


def weighted_paths(starts: DataFrame, edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Least total weight (start, node_id, cost) from each start over directed edges.

    A missing weight counts 1; weights must be >= 0. Rounds relax only the rows that
    improved in the previous round (Bellman-Ford with a frontier).
    """
    w = edges.select(
        F.col("src").alias("node_id"), F.col("dst").alias("_next"), F.coalesce(F.col(weight), F.lit(1.0)).alias("_w")
    ).groupBy("node_id", "_next").agg(F.min("_w").alias("_w"))
    dist = checkpoint(starts.select("start", F.col("start").alias("node_id"), F.lit(0.0).alias("cost")).distinct())
    frontier = dist
    while True:
        cand = (
            frontier.join(w, "node_id")
            .select("start", F.col("_next").alias("node_id"), (F.col("cost") + F.col("_w")).alias("cost"))
            .groupBy("start", "node_id")
            .agg(F.min("cost").alias("cost"))
        )
        better = cand.join(dist.withColumnRenamed("cost", "_old"), ["start", "node_id"], "left").filter(
            F.col("_old").isNull() | (F.col("cost") < F.col("_old"))
        ).select("start", "node_id", "cost")
        better = checkpoint(better)
        if better.isEmpty():
            return dist
        dist = checkpoint(
            dist.join(better.select("start", "node_id"), ["start", "node_id"], "left_anti").unionByName(better)
        )
        frontier = better


# --- undirected views -------------------------------------------------------------


def all_node_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        nodes.select("node_id")
        .unionByName(edges.select(F.col("src").alias("node_id")))
        .unionByName(edges.select(F.col("dst").alias("node_id")))
        .distinct()
    )


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Undirected simple graph (u < v): no direction, no self loops, repeats merged."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def weighted_undirected(edges: DataFrame) -> DataFrame:
    """Undirected weighted graph (u < v, w): null weight counts 1, parallel edges summed,
    self loops dropped."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("u"),
            F.greatest("src", "dst").alias("v"),
            F.coalesce(F.col("weight"), F.lit(1.0)).alias("w"),
        )
        .groupBy("u", "v")
        .agg(F.sum("w").alias("w"))
    )


def both_directions(und: DataFrame, cols=("u", "v")) -> DataFrame:
    u, v = cols
    return und.select(F.col(u).alias("a"), F.col(v).alias("b")).unionByName(und.select(F.col(v).alias("a"), F.col(u).alias("b")))


def connected_components(node_ids: DataFrame, und: DataFrame) -> DataFrame:
    """Component of each node = smallest node id in it (min-label propagation with
    pointer jumping; rounds grow with the log of the diameter in practice)."""
    adj = both_directions(und)
    labels = checkpoint(node_ids.select("node_id", F.col("node_id").alias("comp")))
    while True:
        nb = adj.join(labels.select(F.col("node_id").alias("b"), F.col("comp").alias("_c")), "b").groupBy(
            F.col("a").alias("node_id")
        ).agg(F.min("_c").alias("_n"))
        step = labels.join(nb, "node_id", "left").select(
            "node_id", F.least("comp", F.coalesce("_n", "comp")).alias("comp")
        )
        # pointer jumping: adopt the label of your label
        jump = step.join(step.select(F.col("node_id").alias("comp"), F.col("comp").alias("_cc")), "comp", "left").select(
            "node_id", F.least("comp", F.coalesce("_cc", "comp")).alias("comp")
        )
        jump = checkpoint(jump)
        changed = jump.join(labels.withColumnRenamed("comp", "_old"), "node_id").filter(F.col("comp") != F.col("_old"))
        labels = jump
        if changed.isEmpty():
            return labels


def clustering_coefficients(und: DataFrame) -> DataFrame:
    """Local clustering coefficient of nodes with degree >= 2 (node_id, degree, coefficient).

    Triangles are found once each by orienting edges from lower to higher (degree, id)
    and closing oriented two-paths, so a hub's neighbour list is never paired with
    itself: the work is bounded by m^1.5.
    """
    adj = both_directions(und)
    deg = adj.groupBy(F.col("a").alias("node_id")).agg(F.count("*").alias("degree"))
    du = deg.select(F.col("node_id").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("node_id").alias("v"), F.col("degree").alias("dv"))
    o = und.join(du, "u").join(dv, "v")
    fwd = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = o.select(
        F.when(fwd, F.col("u")).otherwise(F.col("v")).alias("x"), F.when(fwd, F.col("v")).otherwise(F.col("u")).alias("y")
    )
    e1 = oriented.select(F.col("x").alias("p"), F.col("y").alias("q"))
    e2 = oriented.select(F.col("x").alias("q"), F.col("y").alias("r"))
    e3 = oriented.select(F.col("x").alias("p"), F.col("y").alias("r"))
    tri = e1.join(e2, "q").join(e3, ["p", "r"], "left_semi")
    per = tri.select(F.explode(F.array("p", "q", "r")).alias("node_id")).groupBy("node_id").agg(F.count("*").alias("t"))
    out = deg.filter(F.col("degree") >= 2).join(per, "node_id", "left")
    return out.select(
        "node_id",
        F.col("degree").cast("bigint").alias("degree"),
        (F.coalesce("t", F.lit(0)) / (F.col("degree") * (F.col("degree") - 1) / 2.0)).alias("coefficient"),
    )


def pagerank(node_ids: DataFrame, edges: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """rank'(v) = (1-d)/N + d * sum over edges u->v of rank(u)/out_degree(u); nodes with
    no out edge pass nothing on. Repeated edges count each."""
    n = node_ids.count()
    out = edges.groupBy(F.col("src")).agg(F.count("*").alias("_od"))
    mult = edges.groupBy("src", "dst").agg(F.count("*").alias("_m")).join(out, "src").select(
        F.col("src").alias("node_id"), "dst", (F.col("_m") / F.col("_od")).alias("_share")
    )
    mult = checkpoint(mult)
    ranks = checkpoint(node_ids.select("node_id", F.lit(1.0 / n).alias("rank")))
    for _ in range(rounds):
        contrib = ranks.join(mult, "node_id").groupBy(F.col("dst").alias("node_id")).agg(
            F.sum(F.col("rank") * F.col("_share")).alias("_in")
        )
        ranks = checkpoint(
            node_ids.join(contrib, "node_id", "left").select(
                "node_id", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
            )
        )
    return ranks


def modularity(labels: DataFrame, wund: DataFrame) -> DataFrame:
    """One row: modularity Q, cut weight and cut edge count of a labelling
    (node_id, label) over an undirected weighted graph (u, v, w)."""
    lu = labels.select(F.col("node_id").alias("u"), F.col("label").alias("lu"))
    lv = labels.select(F.col("node_id").alias("v"), F.col("label").alias("lv"))
    e = wund.join(lu, "u", "left").join(lv, "v", "left")
    tot = e.agg(F.sum("w").alias("m"))
    inside = e.filter(F.col("lu") == F.col("lv")).groupBy(F.col("lu").alias("label")).agg(F.sum("w").alias("inw"))
    ends = e.select(F.col("lu").alias("label"), "w").unionByName(e.select(F.col("lv").alias("label"), "w"))
    degs = ends.groupBy("label").agg(F.sum("w").alias("deg"))
    per = degs.join(inside, "label", "left").withColumn("_one", F.lit(0)).join(F.broadcast(tot.withColumn("_one", F.lit(0))), "_one")
    q = per.agg(F.sum(F.coalesce("inw", F.lit(0.0)) / F.col("m") - F.pow(F.col("deg") / (2.0 * F.col("m")), 2)).alias("modularity"))
    cut = e.filter(~F.col("lu").eqNullSafe(F.col("lv"))).agg(
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("cut_weight"), F.count("*").cast("bigint").alias("cut_edges")
    )
    return q.withColumn("_one", F.lit(0)).join(cut.withColumn("_one", F.lit(0)), "_one").drop("_one")


def louvain(node_ids: DataFrame, wund: DataFrame, tol: float = 1e-9, fast_rounds: int = 40) -> DataFrame:
    """Community labels from modularity-gain moves of single nodes (one Louvain level).

    Each round computes, for every node, the gain of moving to each neighbouring
    community; of the nodes with a positive best gain, a hashed half moves, plus those
    with no such neighbour, so neighbours do not swap back and forth. After ``fast_rounds`` only
    moves that share no community with a better one take place. Their gains add up, so
    modularity grows in every such round, and the loop ends when no node can gain more than ``tol``.
    """
    wadj = wund.select(F.col("u").alias("a"), F.col("v").alias("b"), "w").unionByName(
        wund.select(F.col("v").alias("a"), F.col("u").alias("b"), "w")
    )
    wadj = checkpoint(wadj)
    m = wund.agg(F.sum("w")).first()[0] or 0.0
    if m == 0:
        return node_ids.select("node_id", F.col("node_id").alias("community"))
    k = wadj.groupBy(F.col("a").alias("node_id")).agg(F.sum("w").alias("k"))
    nodes = checkpoint(node_ids.join(k, "node_id", "left").select("node_id", F.coalesce("k", F.lit(0.0)).alias("k")))
    comm = checkpoint(nodes.select("node_id", F.col("node_id").alias("community"), "k"))
    two_m = 2.0 * m
    for rnd in count():
        tot = comm.groupBy("community").agg(F.sum("k").alias("tot"))
        # weight from each node to each neighbouring community
        nc = comm.select(F.col("node_id").alias("b"), F.col("community").alias("cb"))
        links = wadj.join(nc, "b").groupBy(F.col("a").alias("node_id"), F.col("cb").alias("target")).agg(F.sum("w").alias("k_in"))
        me = comm.select("node_id", F.col("community").alias("own"), "k").join(
            tot.select(F.col("community").alias("own"), F.col("tot").alias("tot_own")), "own"
        )
        cand = links.join(me, "node_id").join(tot.select(F.col("community").alias("target"), "tot"), "target")
        own_links = cand.filter(F.col("target") == F.col("own")).select("node_id", F.col("k_in").alias("k_own"))
        g = cand.filter(F.col("target") != F.col("own")).join(own_links, "node_id", "left")
        k_own = F.coalesce("k_own", F.lit(0.0))
        tot_own = F.col("tot_own")
        gain = (F.col("k_in") - k_own) / F.lit(m) - F.col("k") * (F.col("tot") - (tot_own - F.col("k"))) / F.lit(two_m * m)
        g = g.withColumn("gain", gain)
        best = g.groupBy("node_id").agg(F.max(F.struct("gain", (-F.col("target")).alias("nt"), "own")).alias("b"))
        best = best.select("node_id", F.col("b.gain").alias("gain"), (-F.col("b.nt")).alias("target"), "b.own").filter(F.col("gain") > tol)
        best = checkpoint(best)
        if best.isEmpty():
            return comm.select("node_id", F.col("community").cast("bigint").alias("community"))
        # a hashed half of the candidates moves, plus every candidate with no candidate
        # neighbour: neighbours moving together could swap back and forth, loners cannot
        ids = best.select("node_id")
        crowded = (
            wadj.join(ids.withColumnRenamed("node_id", "a"), "a")
            .join(ids.withColumnRenamed("node_id", "b"), "b")
            .select(F.col("a").alias("node_id"))
            .distinct()
        )
        coin = F.pmod(F.xxhash64("node_id", F.lit(rnd)), F.lit(2)) == 0
        movers = best.join(crowded.withColumn("_crowded", F.lit(True)), "node_id", "left").filter(
            coin | F.col("_crowded").isNull()
        )
        if rnd >= fast_rounds:
            move = F.struct("gain", "node_id")
            first = best.select(F.explode(F.array("own", "target")).alias("touched"), move.alias("move")).groupBy("touched").agg(F.max("move").alias("first"))
            movers = best.withColumn("move", move)
            for end in ("own", "target"):
                movers = movers.join(first.toDF(end, f"first_{end}"), end).filter(F.col("move") == F.col(f"first_{end}"))
        elif movers.isEmpty():
            movers = best.orderBy(F.col("gain").desc(), "node_id").limit(1)
        comm = checkpoint(
            comm.join(movers.select("node_id", "target"), "node_id", "left").select(
                "node_id", F.coalesce("target", "community").alias("community"), "k"
            )
        )


def bfs_forest(node_ids: DataFrame, und: DataFrame, roots: DataFrame) -> DataFrame:
    """Breadth-first spanning forest: (node_id, parent, path) from each root, where
    ``path`` lists the node's ancestors from the root (itself last); the smallest
    parent id wins among equals."""
    adj = both_directions(und)
    visited = checkpoint(roots.select("node_id", F.lit(None).cast("bigint").alias("parent"), F.array("node_id").alias("path")))
    frontier = visited
    while True:
        cand = (
            frontier.select(F.col("node_id").alias("a"), "path")
            .join(adj, "a")
            .select(F.col("b").alias("node_id"), F.col("a").alias("parent"), "path")
            .join(visited.select("node_id"), "node_id", "left_anti")
        )
        nxt = cand.groupBy("node_id").agg(F.min_by(F.struct("parent", "path"), F.col("parent")).alias("p")).select(
            "node_id", F.col("p.parent").alias("parent"), F.concat(F.col("p.path"), F.array("node_id")).alias("path")
        )
        nxt = checkpoint(nxt)
        if nxt.isEmpty():
            return visited
        visited = checkpoint(visited.unionByName(nxt))
        frontier = nxt


def bridges(node_ids: DataFrame, und: DataFrame) -> DataFrame:
    """Bridges (u < v) of an undirected simple graph.

    A spanning forest is grown by BFS from each component's smallest node. Every
    non-tree edge gets two 64-bit hash labels, XORed into both endpoints; a tree edge
    (parent, child) is a bridge exactly when the XOR of its child's subtree is zero, i.e.
    no non-tree edge leaves the subtree (false positives need a 128-bit collision).
    """
    comps = connected_components(node_ids, und)
    roots = comps.filter(F.col("node_id") == F.col("comp")).select("node_id")
    forest = bfs_forest(node_ids, und, roots)
    tree = forest.filter(F.col("parent").isNotNull()).select(
        F.least("node_id", "parent").alias("u"), F.greatest("node_id", "parent").alias("v")
    )
    non_tree = und.join(tree, ["u", "v"], "left_anti")
    h = non_tree.select(
        "u", "v", F.xxhash64("u", "v", F.lit(17)).alias("h1"), F.xxhash64("u", "v", F.lit(91)).alias("h2")
    )
    ends = h.select(F.col("u").alias("node_id"), "h1", "h2").unionByName(h.select(F.col("v").alias("node_id"), "h1", "h2"))
    x = ends.groupBy("node_id").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    anc = forest.join(x, "node_id").select(F.explode("path").alias("anc"), "x1", "x2")
    sub = anc.groupBy(F.col("anc").alias("node_id")).agg(F.bit_xor("x1").alias("s1"), F.bit_xor("x2").alias("s2"))
    child = forest.filter(F.col("parent").isNotNull()).join(sub, "node_id", "left")
    br = child.filter(F.coalesce("s1", F.lit(0)) == 0).filter(F.coalesce("s2", F.lit(0)) == 0)
    return br.select(F.least("node_id", "parent").alias("u"), F.greatest("node_id", "parent").alias("v"))


# --- exact minimum cut per group ----------------------------------------------------


def _grown(n: int, u: np.ndarray, v: np.ndarray, w: np.ndarray, degree: np.ndarray, best: float) -> tuple[list[int], float]:
    """Merge ends that no cut below ``best`` can part, found by growing a set of nodes.

    The set always takes the node it is tied to most. A node's tie, when an edge is added to it,
    is a lower bound of any cut between that edge's ends; the last two nodes taken may always be
    merged. Each set on the way is a cut itself. Returns each node's group and the best cut so far.
    """
    ends = np.r_[u, v]
    order = np.argsort(ends, kind="stable")
    to, weight = np.r_[v, u][order].tolist(), np.r_[w, w][order].tolist()
    first = np.searchsorted(ends[order], np.arange(n + 1)).tolist()
    group, tie, taken = list(range(n)), [0.0] * n, [False] * n

    def find(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    heap, before, last, cut, left, least = [(0.0, 0)], 0, 0, 0.0, n, best
    while heap:
        _, x = heapq.heappop(heap)
        if taken[x]:
            continue
        taken[x], before, last, left = True, last, x, left - 1
        cut += degree[x] - 2 * tie[x]
        if left:
            least = min(least, cut)
        for i in range(first[x], first[x + 1]):
            y = to[i]
            if not taken[y]:
                tie[y] += weight[i]
                heapq.heappush(heap, (-tie[y], y))
                if tie[y] >= best:
                    group[find(y)] = find(x)
    group[find(last)] = find(before)
    return [find(x) for x in range(n)], max(least, 0.0)


def _paired(n: int, u: np.ndarray, v: np.ndarray, w: np.ndarray, degree: np.ndarray) -> list[int]:
    """Merge separate pairs where one node has half its weight or more on their edge: any cut
    between them is no better than one that keeps them together, or than that node alone."""
    group, free = list(range(n)), [True] * n
    half = 2 * w >= np.minimum(degree[u], degree[v])
    for a, b in zip(u[half].tolist(), v[half].tolist()):
        if free[a] and free[b]:
            free[a] = free[b] = False
            group[b] = a
    return group


def least_cut(u: np.ndarray, v: np.ndarray, w: np.ndarray, best: float = np.inf) -> float:
    """Weight of the minimum cut of a connected undirected graph, or ``best`` if that is less.

    Memory and the time of each pass follow the number of edges, not of node pairs.
    """
    names, ends = np.unique(np.r_[u, v], return_inverse=True)
    n, u, v, w = len(names), ends[: len(u)], ends[len(u) :], np.asarray(w, float)
    grow = True
    while n > 1 and best > 0:
        degree = np.bincount(np.r_[u, v], np.r_[w, w], n)
        best = min(best, float(degree.min()))
        if grow:
            group, best = _grown(n, u, v, w, degree, best)
        else:
            group = _paired(n, u, v, w, degree)
        names, node = np.unique(group, return_inverse=True)
        n, grow = len(names), not grow
        a, b = np.minimum(node[u], node[v]), np.maximum(node[u], node[v])
        pairs, at = np.unique((a * n + b)[a != b], return_inverse=True)
        u, v, w = pairs // n, pairs % n, np.bincount(at, w[a != b], len(pairs))
    return float(best)


def min_cut_by_group(wund: DataFrame, key: str) -> DataFrame:
    """Exact weighted minimum cut of each group's undirected graph (key, nodes, min_cut).

    ``wund`` has (key, u, v, w), one row an edge. Groups whose graph is disconnected or has fewer
    than 2 nodes cut at 0. For the others the least weighted degree is an upper bound, and the ends
    of an edge at least that heavy are on the same side of any better cut, so all such ends are merged
    at once. Merged nodes have new degrees, and rounds go on until no edge is that heavy. What
    remains of a group, often nothing, is cut by ``least_cut`` in one task.
    """
    ends = wund.select(key, F.col("u").alias("node_id")).unionByName(wund.select(key, F.col("v").alias("node_id"))).distinct()
    comps = _keyed_components(wund, key)
    stats = ends.join(comps, [key, "node_id"]).groupBy(key).agg(F.count("*").alias("nodes"), F.countDistinct("comp").alias("_parts"))
    stats = checkpoint(stats)
    edges = checkpoint(wund.join(stats.filter("_parts = 1"), key, "left_semi").select(key, "u", "v", "w"))
    bounds = None
    while True:
        sides = edges.select(key, "u", "w").unionByName(edges.select(key, F.col("v").alias("u"), "w"))
        least = sides.groupBy(key, "u").agg(F.sum("w").alias("d")).groupBy(key).agg(F.min("d").alias("bound"))
        if bounds is not None:
            least = bounds.unionByName(least).groupBy(key).agg(F.min("bound").alias("bound"))
        bounds = checkpoint(least)
        heavy = checkpoint(edges.join(bounds, key).filter("w >= bound").select(key, "u", "v"))
        if heavy.isEmpty():
            break
        merged = checkpoint(_keyed_components(heavy, key))
        a, b = (merged.select(key, F.col("node_id").alias(c), F.col("comp").alias(f"_{c}")) for c in ("u", "v"))
        moved = edges.join(a, [key, "u"], "left").join(b, [key, "v"], "left").select(key, F.coalesce("_u", "u").alias("u"), F.coalesce("_v", "v").alias("v"), "w")
        moved = moved.filter("u <> v").groupBy(key, F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).agg(F.sum("w").alias("w"))
        edges = checkpoint(moved.select(key, F.col("a").alias("u"), F.col("b").alias("v"), "w"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cut = least_cut(pdf["u"].to_numpy(), pdf["v"].to_numpy(), pdf["w"].to_numpy(), float(pdf["bound"].iloc[0]))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "cut": [cut]})

    cuts = edges.join(bounds, key).groupBy(key).applyInPandas(run, f"{key} string, cut double")
    return stats.join(bounds, key, "left").join(cuts, key, "left").select(
        key, F.col("nodes").cast("bigint").alias("nodes"), F.coalesce("cut", "bound", F.lit(0.0)).alias("min_cut")
    )


def _keyed_components(edges: DataFrame, key: str) -> DataFrame:
    """(key, node_id, comp) of the nodes of ``edges`` (key, u, v), by group."""
    u, v = (F.struct(key, F.col(c).alias("node_id")) for c in ("u", "v"))
    und = edges.select(u.alias("u"), v.alias("v"))
    ids = und.select(F.col("u").alias("node_id")).union(und.select("v")).distinct()
    return connected_components(ids, und).select(F.col("node_id")[key].alias(key), F.col("node_id.node_id").alias("node_id"), F.col("comp.node_id").alias("comp"))


def propagate_mean(nodes: DataFrame, edges: DataFrame, vec: str = "embedding") -> DataFrame:
    """Element-wise mean of in-neighbours' vectors (repeats count, sources without a
    vector skipped); a node with none keeps its own. Only nodes with a vector."""
    src = nodes.filter(F.col(vec).isNotNull()).select(F.col("node_id").alias("src"), F.col(vec).alias("_v"))
    msgs = edges.select("src", "dst").join(src, "src")
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    agg = msgs.groupBy(F.col("dst").alias("node_id")).agg(Summarizer.mean(array_to_vector("_v")).alias("_m"))
    agg = agg.select("node_id", vector_to_array("_m").alias("_mean"))
    own = nodes.filter(F.col(vec).isNotNull()).select("node_id", F.col(vec).alias("_own"))
    return own.join(agg, "node_id", "left").select(
        "node_id", F.coalesce("_mean", F.transform("_own", lambda x: x.cast("double"))).alias("embedding")
    )


def attention_pool(nodes: DataFrame, edges: DataFrame, vec: str = "embedding") -> DataFrame:
    """(node_id, neighbours, embedding): mean of the in-neighbours' vectors v, weighted by exp(q.v / sqrt(d))
    for the node's own vector q of length d. Repeated edges count each; neighbours without a vector
    of that length are skipped; a node with none keeps its own."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    own = nodes.filter(F.col(vec).isNotNull()).select("node_id", F.transform(vec, lambda x: x.cast("double")).alias("_q"))
    pairs = edges.select("src", F.col("dst").alias("node_id")).join(own, "node_id").join(own.select(F.col("node_id").alias("src"), F.col("_q").alias("_v")), "src")
    dot = F.aggregate(F.zip_with("_q", "_v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.filter(F.size("_q") == F.size("_v")).select("node_id", "_v", (dot / F.sqrt(F.size("_q"))).alias("_s"))
    # weights are relative to the largest, so that none overflows
    scored = scored.join(scored.groupBy("node_id").agg(F.max("_s").alias("_top")), "node_id")
    weighed = scored.select("node_id", array_to_vector("_v").alias("_v"), F.exp(F.col("_s") - F.col("_top")).alias("_w"))
    pooled = weighed.groupBy("node_id").agg(F.count("*").alias("neighbours"), Summarizer.mean(F.col("_v"), F.col("_w")).alias("_m"))
    pooled = pooled.select("node_id", "neighbours", vector_to_array("_m").alias("_m"))
    return own.join(pooled, "node_id", "left").select("node_id", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), F.coalesce("_m", "_q").alias("embedding"))


def sampled_layer(nodes: DataFrame, edges: DataFrame, w: list[list[float]], sample: int = 10, vec: str = "embedding") -> DataFrame:
    """(node_id, sampled, embedding): normalised relu((mean of sampled in-neighbours + own vector) W).

    The ``sample`` incoming edges with the smallest hashed ids are taken, so reruns agree and a hub's
    edges are cut down before they are shuffled. Vectors whose length is not that of W count as none.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    own = nodes.filter(F.size(vec) == len(w)).select("node_id", F.transform(vec, lambda x: x.cast("double")).alias("_x"))
    ids = own.select("node_id")
    usable = edges.select("edge_id", "src", "dst").join(ids, F.col("src") == ids["node_id"], "left_semi")
    order = Window.partitionBy("dst").orderBy(F.xxhash64("edge_id"), "edge_id")
    drawn = usable.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= sample)
    mean = drawn.join(own.withColumnRenamed("node_id", "src"), "src").groupBy(F.col("dst").alias("node_id")).agg(
        F.sort_array(F.collect_list("edge_id")).alias("sampled"), Summarizer.mean(array_to_vector("_x")).alias("_m")
    ).select("node_id", "sampled", vector_to_array("_m").alias("_m"))
    both = F.when(F.col("_m").isNull(), F.col("_x")).otherwise(F.zip_with("_m", "_x", lambda a, b: a + b))
    h = own.join(mean, "node_id", "left").select("node_id", F.coalesce("sampled", F.array().cast("array<bigint>")).alias("sampled"), both.alias("_s"))
    out = [F.greatest(F.lit(0.0), F.aggregate(F.zip_with("_s", F.array(*(F.lit(row[j]) for row in w)), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)) for j in range(len(w[0]))]
    h = h.select("node_id", "sampled", F.array(*out).alias("_h"))
    norm = F.sqrt(F.aggregate("_h", F.lit(0.0), lambda s, x: s + x * x))
    return h.withColumn("_n", norm).select("node_id", "sampled", F.transform("_h", lambda x: F.when(F.col("_n") > 0, x / F.col("_n")).otherwise(0.0)).alias("embedding"))


def gcn(nodes: DataFrame, edges: DataFrame, w: list[list[float]], b: list[float], vec: str = "embedding") -> DataFrame:
    """One graph-convolution layer: messages summed per destination (a hash aggregate
    with map-side partials), scaled by 1/sqrt(in-degree), multiplied by the broadcast
    literal matrix ``w`` (dim x out) plus ``b``, then ReLU. Vectors whose length is not that of
    ``w`` count as none."""
    nodes = nodes.filter(F.size(vec) == len(w))
    src = nodes.select(F.col("node_id").alias("src"), F.col(vec).alias("_x"))
    msgs = edges.select("src", "dst", F.coalesce("weight", F.lit(1.0)).alias("_w")).join(src, "src")
    dim = len(w)
    sums = msgs.groupBy(F.col("dst").alias("node_id")).agg(
        *[F.sum(F.col("_w") * F.element_at("_x", i + 1)).alias(f"_s{i}") for i in range(dim)],
        F.count("*").alias("_deg"),
    )
    agg = sums.select(
        "node_id", F.array(*[F.col(f"_s{i}") / F.sqrt("_deg") for i in range(dim)]).alias("_agg")
    )
    own = nodes.select("node_id", F.transform(vec, lambda x: x.cast("double")).alias("_own"))
    h = own.join(agg, "node_id", "left").select("node_id", F.coalesce("_agg", "_own").alias("_h"))
    cols = []
    for j in range(len(b)):
        col_j = F.array(*[F.lit(float(w[i][j])) for i in range(dim)])
        dotj = F.aggregate(F.zip_with("_h", col_j, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        cols.append(F.greatest(F.lit(0.0), dotj + F.lit(float(b[j]))))
    return h.select("node_id", F.array(*cols).alias("embedding"))
