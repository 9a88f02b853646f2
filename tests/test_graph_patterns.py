"""Paths, patterns, merged nodes, exports and neighbour layers on a small graph, by hand or plain Python."""

import datetime as dt
import math

import numpy as np
import pytest

from vesper.operators import graph as G
from vesper.plans import graph
from vesper.sources.tables import SCHEMAS

AT = dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
LABELS = {11: ["Person"], 12: ["Person", "Paper"], 13: ["Paper"], 14: ["Topic"], 15: [], 2**60: ["Person"]}
# (edge_id, src, dst, type); node 99 does not exist
EDGES = [(1, 11, 12, "KNOWS"), (2, 12, 11, "knows"), (3, 11, 11, "KNOWS"), (4, 12, 13, "CITES"), (5, 12, 13, "CITES"), (6, 13, 14, "ABOUT"), (7, 13, 12, "CITES"), (8, 14, 11, "ABOUT"), (9, 11, 99, "WORKS_AT"), (10, 12, 15, "works_at")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("graph"))
    rng = np.random.default_rng(2)
    nodes = [{"node_id": i, "labels": l, "name": " Ünal\n\"x\" " if i == 11 else None, "props": "{broken", "created_at": AT, "embedding": None if i == 14 else rng.normal(size=16).tolist()} for i, l in LABELS.items()]
    edges = [{"edge_id": e, "src": s, "dst": d, "type": t, "weight": 0.1 * e, "created_at": AT + dt.timedelta(days=e)} for e, s, d, t in EDGES]
    # a node with more incoming edges than a layer samples
    edges += [{"edge_id": 100 + i, "src": 11 + i % 3, "dst": 2**60, "type": "LIKES", "created_at": AT} for i in range(25)]
    for name, rows in (("graph_nodes", nodes), ("graph_edges", edges)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_simple_paths(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (3, 4), (4, 5)], "src long, dst long")
    got = [(r.start, r.hops, r.path) for r in G.simple_paths(spark.createDataFrame([(1,), (3,)], "start long"), edges, 3).collect()]
    want = [(1, 1, [1, 2]), (1, 2, [1, 2, 3]), (1, 3, [1, 2, 3, 4]), (3, 1, [3, 1]), (3, 1, [3, 4]), (3, 2, [3, 1, 2]), (3, 2, [3, 4, 5])]
    assert sorted(got) == want


def test_patterns_with_optional_parts(spark, folder):
    got = sorted(((r.pattern, r.a, r.b, r.c, r.e1, r.e2) for r in graph.match_patterns(spark, folder).collect()), key=str)
    want = [("cited_topic", 12, 13, 14, 4, 6), ("cited_topic", 12, 13, 14, 5, 6), ("cited_topic", 13, 12, None, 7, None), ("friends", 2**60, None, None, None, None), ("friends", 11, 11, None, 3, None)]
    want += [("friends", a, b, None, e, None) for a, b in ((11, 12), (12, 11)) for e in (1, 2)]
    assert got == sorted(want, key=str)


def test_a_match_uses_no_edge_twice(spark, folder):
    steps = [G.Step("KNOWS", "Person", "any"), G.Step("KNOWS", "Person", "any")]
    rows = G.match_pattern(spark.read.parquet(f"{folder}/graph_nodes.parquet"), spark.read.parquet(f"{folder}/graph_edges.parquet"), "Person", steps)
    both = [(e, a, b) for e, s, d, t in EDGES if t.upper() == "KNOWS" for a, b in {(s, d), (d, s)}]
    want = sorted((a, e, b, f, d) for e, a, b in both for f, c, d in both if b == c and e != f)
    assert sorted((r.n0, r.e1, r.n1, r.e2, r.n2) for r in rows.collect()) == want


def test_merged_endpoints(spark, folder):
    got = {r.node_id: r for r in graph.merge_edge_endpoints(spark, folder).collect()}
    assert got.keys() == LABELS.keys() | {99}
    assert (got[99].labels, got[99].name, got[99].created_at, got[99].created) == (["Company"], None, AT + dt.timedelta(days=9), True)
    assert got[15].labels == ["Company"] and not got[15].created and got[12].labels == ["Person", "Paper"] and got[11].created_at == AT


def test_export_reads_back_unchanged(spark, folder):
    back = graph.export_graph(spark, folder)
    nodes, edges = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("graph_nodes", "graph_edges"))
    assert back.filter("kind = 'node'").select("id", "labels", "name", "props", "created_at").exceptAll(nodes.select("node_id", "labels", "name", "props", "created_at")).isEmpty()
    kept = back.filter("kind = 'edge'").selectExpr("id", "source", "target", "labels[0]", "weight", "props", "created_at")
    assert back.filter("kind = 'node'").count() == nodes.count() and kept.count() == edges.count() - 1
    assert kept.exceptAll(edges.select("edge_id", "src", "dst", "type", "weight", "props", "created_at")).isEmpty()


def test_neighbour_layers(spark, folder):
    x = {r.node_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/graph_nodes.parquet").collect() if r.embedding}
    edges = {r.edge_id: (r.src, r.dst) for r in spark.read.parquet(f"{folder}/graph_edges.parquet").collect()}
    pooled = {r.node_id: r for r in graph.attention_pool(spark, folder).collect()}
    layer = {r.node_id: r for r in graph.graphsage_layer(spark, folder).collect()}
    w = np.array([[((16 * i + j) % 100 / 100 - 0.5) / 4 for j in range(16)] for i in range(16)])
    assert pooled.keys() == layer.keys() == x.keys()
    for n, q in x.items():
        into = {e: x[s] for e, (s, d) in edges.items() if d == n and s in x}
        weights = [math.exp(q @ v / 4) for v in into.values()]
        want = sum(a * v for a, v in zip(weights, into.values())) / sum(weights) if into else q
        assert pooled[n].neighbours == len(into) and np.allclose(pooled[n].embedding, want, atol=1e-12)
        drawn = layer[n].sampled
        assert len(set(drawn)) == min(10, len(into)) and set(drawn) <= into.keys() and drawn == sorted(drawn)
        h = np.maximum((np.mean([into[e] for e in drawn], axis=0) if drawn else 0) @ w + q @ w if drawn else q @ w, 0)
        assert np.allclose(layer[n].embedding, h / (np.linalg.norm(h) or 1), atol=1e-12)
