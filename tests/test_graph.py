"""Graph algorithms against brute-force versions on small built graphs."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from vesper.operators import graph as G

# two 5-cliques joined by one edge, a tail, a repeated edge, a self loop and an isolated node
CLIQUE_A = [(a, b) for a, b in itertools.combinations(range(1, 6), 2)]
CLIQUE_B = [(a, b) for a, b in itertools.combinations(range(11, 16), 2)]
EDGES = CLIQUE_A + CLIQUE_B + [(5, 11), (15, 20), (20, 21), (20, 21), (21, 21)]
NODES = sorted({x for e in EDGES for x in e} | {99})


def edges_df(spark, edges=EDGES, weights=None):
    rows = [(i, s, d, None if weights is None else weights[i]) for i, (s, d) in enumerate(edges)]
    return spark.createDataFrame(rows, "edge_id bigint, src bigint, dst bigint, weight double")


def ids_df(spark):
    return spark.createDataFrame([(n,) for n in NODES], "node_id bigint")


def simple_adj():
    adj = {n: set() for n in NODES}
    for s, d in EDGES:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    return adj


def test_connected_components(spark):
    e = edges_df(spark)
    got = {r.node_id: r.comp for r in G.connected_components(ids_df(spark), G.simple_undirected(e)).collect()}
    adj = simple_adj()
    seen, want = set(), {}
    for n in NODES:
        if n in seen:
            continue
        comp, stack = set(), [n]
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(adj[x])
        seen |= comp
        want.update({x: min(comp) for x in comp})
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    e = edges_df(spark)
    got = {r.node_id: r.rank for r in G.pagerank(ids_df(spark), e).collect()}
    idx = {n: i for i, n in enumerate(NODES)}
    n = len(NODES)
    out = np.zeros(n)
    for s, _ in EDGES:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        nxt = np.full(n, 0.15 / n)
        for s, d in EDGES:
            nxt[idx[d]] += 0.85 * r[idx[s]] / out[idx[s]]
        r = nxt
    assert all(abs(got[x] - r[idx[x]]) < 1e-12 for x in NODES)


def test_clustering_coefficient(spark):
    got = {r.node_id: (r.degree, r.coefficient) for r in G.clustering_coefficients(G.simple_undirected(edges_df(spark))).collect()}
    adj = simple_adj()
    want = {}
    for n, nb in adj.items():
        d = len(nb)
        if d >= 2:
            links = sum(1 for a, b in itertools.combinations(sorted(nb), 2) if b in adj[a])
            want[n] = (d, links / (d * (d - 1) / 2))
    assert got.keys() == want.keys()
    assert all(got[n][0] == want[n][0] and abs(got[n][1] - want[n][1]) < 1e-12 for n in want)


def test_bridges(spark):
    und = G.simple_undirected(edges_df(spark))
    ids = und.select(F.col("u").alias("node_id")).unionByName(und.select(F.col("v").alias("node_id"))).distinct()
    got = {(r.u, r.v) for r in G.bridges(ids, und).collect()}
    simple = {(min(s, d), max(s, d)) for s, d in EDGES if s != d}

    def n_components(es):
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for a, b in es:
            parent[find(a)] = find(b)
        nodes = {x for e in simple for x in e}
        return len({find(x) for x in nodes})

    base = n_components(simple)
    want = {e for e in simple if n_components(simple - {e}) > base}
    assert got == want == {(5, 11), (15, 20), (20, 21)}


def test_min_cut_by_group(spark):
    rows = []
    # group x: two triangles joined by edges of weight 0.5 and 0.25; group y: disconnected
    for u, v, w in [(1, 2, 3.0), (2, 3, 3.0), (1, 3, 3.0), (4, 5, 2.0), (5, 6, 2.0), (4, 6, 2.0), (3, 4, 0.5), (1, 6, 0.25)]:
        rows.append(("x", u, v, w))
    rows += [("y", 1, 2, 1.0), ("y", 3, 4, 1.0)]
    wund = spark.createDataFrame(rows, "type string, u bigint, v bigint, w double")
    got = {r.type: (r.nodes, r.min_cut) for r in G.min_cut_by_group(wund, "type").collect()}
    assert got == {"x": (6, 0.75), "y": (4, 0.0)}


def test_least_cut_against_all_cuts():
    rng = np.random.default_rng(5)
    for n in (2, 3, 5, 8) * 8:
        pairs = [(i, i + 1) for i in range(n - 1)] + [p for p in itertools.combinations(range(n), 2) if rng.random() < 0.4]
        u, v = np.array(pairs).T * 7
        w = rng.integers(0, 9, len(u)) / 4
        sides = [np.isin(u, s) != np.isin(v, s) for r in range(1, n) for s in map(lambda c: np.array(c) * 7, itertools.combinations(range(n), r))]
        assert G.least_cut(u, v, w) == min(w[s].sum() for s in sides)


def test_min_cut_of_large_groups(spark):
    """Two rings of 5,000 nodes, tied by two light edges; and a ring alone, where no edge outweighs a node."""
    ring = spark.range(5000).select(F.col("id").alias("u"), ((F.col("id") + 1) % 5000).alias("v"))
    rings = ring.union(ring.select(F.col("u") + 5000, F.col("v") + 5000)).selectExpr("'two' as type", "least(u, v) as u", "greatest(u, v) as v", "2.0D as w")
    ties = spark.createDataFrame([("two", 0, 5000, 0.5), ("two", 2500, 9000, 0.75)], "type string, u bigint, v bigint, w double")
    alone = ring.selectExpr("'one' as type", "least(u, v) as u", "greatest(u, v) as v", "2.0D as w")
    got = {r.type: (r.nodes, r.min_cut) for r in G.min_cut_by_group(rings.union(ties).union(alone), "type").collect()}
    assert got == {"two": (10_000, 1.25), "one": (5000, 4.0)}


@pytest.mark.parametrize("fast_rounds", [40, 1])
def test_louvain_quality_laws(spark, fast_rounds):
    e = edges_df(spark)
    wund = G.weighted_undirected(e)
    labels = G.louvain(ids_df(spark), wund, fast_rounds=fast_rounds)
    lab = {r.node_id: r.community for r in labels.collect()}
    assert set(lab) == set(NODES)
    w = {(r.u, r.v): r.w for r in wund.collect()}
    m = sum(w.values())
    k = {n: 0.0 for n in NODES}
    for (u, v), x in w.items():
        k[u] += x
        k[v] += x

    def q(lb):
        inside = sum(x for (u, v), x in w.items() if lb[u] == lb[v])
        tot = {}
        for n in NODES:
            tot[lb[n]] = tot.get(lb[n], 0.0) + k[n]
        return inside / m - sum((t / (2 * m)) ** 2 for t in tot.values())

    q0 = q(lab)
    assert q0 >= 0.3
    nbrs = {n: set() for n in NODES}
    for u, v in w:
        nbrs[u].add(v)
        nbrs[v].add(u)
    for n in NODES:
        for c in {lab[x] for x in nbrs[n]} - {lab[n]}:
            assert q({**lab, n: c}) - q0 <= 1e-9
    # the isolated node is alone
    assert sum(1 for n in NODES if lab[n] == lab[99]) == 1
    # the two cliques end up in different communities
    assert lab[1] != lab[11]


def test_bfs_hops_and_weighted_paths(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (1, 3), (3, 4)], weights=[1.0, 1.0, 5.0, None])
    starts = spark.createDataFrame([(1,)], "start bigint")
    hops = {r.node_id: r.hops for r in G.bfs_hops(starts, e).collect()}
    assert hops == {1: 0, 2: 1, 3: 1, 4: 2}
    cost = {r.node_id: r.cost for r in G.weighted_paths(starts, e).collect()}
    assert cost == {1: 0.0, 2: 1.0, 3: 2.0, 4: 3.0}


def test_layers_take_vectors_of_any_size(spark):
    """Large vectors do not overflow; those of another length than the weights count as none."""
    nodes = spark.createDataFrame([(1, [1.0, 0.0]), (2, [900.0, 0.0]), (3, [1000.0, 3.0]), (4, [1.0])], "node_id long, embedding array<double>")
    edges = spark.createDataFrame([(2, 3, 1.0), (1, 3, 1.0), (4, 3, 1.0), (3, 1, 2.0)], "src long, dst long, weight double")
    pooled = {r.node_id: r.embedding for r in G.attention_pool(nodes, edges).collect()}
    assert pooled[3] == [900.0, 0.0]
    layer = {r.node_id: r.embedding for r in G.gcn(nodes, edges, [[1.0], [1.0]], [0.5]).collect()}
    assert layer == {1: [2006.5], 2: [900.5], 3: [901 / 2**0.5 + 0.5]}
