"""Equal parts and local cuts against every possible single step in plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from vesper.plans import graph

EDGES = "u long, v long, w double"


def _graph(rng, n, degree):
    """Clusters of 12 nodes, some random edges between them, and a hub."""
    w = defaultdict(float)
    for _ in range(n * degree // 2):
        a = rng.randrange(n)
        b = a // 12 * 12 + rng.randrange(12) if rng.random() < 0.8 else rng.randrange(n)
        if a != b and b < n:
            w[min(a, b), max(a, b)] += rng.choice([0.5, 1.0, 2.25])
    for b in range(1, n, 3):
        w[0, b] += 1.0
    return dict(w)


def _around(weights):
    near = defaultdict(dict)
    for (a, b), w in weights.items():
        near[a][b] = near[b][a] = w
    return near


def _check_parts(rows, ids, weights, parts, slack=0.01):
    part = {r.node_id: r.part for r in rows}
    assert len(rows) == len(part) and part.keys() == set(ids)
    sizes = Counter(part.values())
    assert set(sizes) <= set(range(parts)) and max(sizes.values()) - min(sizes[p] for p in range(parts)) <= 1
    cut = Counter()
    for (a, b), w in weights.items():
        if part[a] != part[b]:
            cut[part[a]] += w
            cut[part[b]] += w
    assert all(r.part_cut == pytest.approx(cut[r.part]) for r in rows)
    near = _around(weights)
    to = {a: Counter() for a in ids}
    for a in near:
        for b, w in near[a].items():
            to[a][part[b]] += w
    better = set()
    for a in ids:
        for b in ids:
            if part[a] != part[b]:
                gain = to[a][part[b]] - to[a][part[a]] + to[b][part[a]] - to[b][part[b]] - 2 * near[a].get(b, 0) if a in near else to[b][part[a]] - to[b][part[b]]
                if gain > 1e-9:
                    better |= {a, b}
    assert len(better) <= slack * len(ids)
    return sum(cut.values()) / 2


def _check_cuts(rows, seeds, weights):
    near = _around(weights)
    d = {a: sum(near[a].values()) for a in near}
    half = sum(d.values()) / 2
    assert sorted(r.seed for r in rows) == sorted(s for s in seeds if s in near)

    def measure(s):
        volume = sum(d[a] for a in s)
        cut = sum(w for a in s for b, w in near[a].items() if b not in s)
        return volume, cut

    for r in rows:
        s = set(r.members)
        assert r.seed in s and r.members == sorted(s)
        volume, cut = measure(s)
        assert (r.cut, r.conductance) == (pytest.approx(cut), pytest.approx(cut / volume))
        assert volume <= half or s == {r.seed}
        for a in s - {r.seed}:
            v, c = measure(s - {a})
            assert c / v >= r.conductance - 1e-9
        for a in {b for a in s for b in near[a]} - s:
            v, c = measure(s | {a})
            assert v > half or c / v >= r.conductance - 1e-9


def test_jobs_over_landed_tables(spark, sf0001):
    n, e = graph._nodes(spark, sf0001), graph._edges(spark, sf0001)
    weights = {(r.u, r.v): r.w for r in graph.G.weighted_undirected(e).filter("w > 0").collect()}
    _check_parts(graph.partition_graph(spark, sf0001).collect(), [r.node_id for r in graph.G.all_node_ids(n, e).collect()], weights, 8)
    seeds = [r.start for r in graph._seeds(spark, sf0001).collect()]
    _check_cuts(graph.local_cuts(spark, sf0001).collect(), seeds, weights)
