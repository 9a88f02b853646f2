"""Merging, vector quality and timed search, against plain Python over small invented points."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from vesper.operators import knn
from vesper.plans import agents, logs, search
from vesper.sources.tables import SCHEMAS

DIM = 6
START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def cosine(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    size = math.sqrt((a @ a) * (b @ b))
    return a @ b / size if size else 0.0


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """(folder, points by collection, searches): two collections with near copies, copies and zero vectors."""
    rng, base = np.random.default_rng(5), str(tmp_path_factory.mktemp("alike"))
    rows = []
    for i in range(120):
        v = rng.normal(size=DIM)
        if i % 3 == 1:
            v = np.asarray(rows[i // 2]["vector"]) + rng.normal(size=DIM) * 0.25
        v = np.asarray(rows[i - 7]["vector"]) if i % 20 == 13 else np.zeros(DIM) if i % 50 == 49 else v
        v[-1] = 0.5 if i % 50 != 49 else 0.0
        rows.append({"point_id": i * 10, "collection": ["main", "other"][i % 4 == 0], "vector": v.astype(np.float32).tolist(), "updated_at": START + dt.timedelta(seconds=1000 * (i * 37 % 120))})
    log = [
        {"query_id": i, "collection": ["main", "other"][i % 2], "query_vector": None if i == 3 else rng.normal(size=DIM).tolist(), "k": i % 5, "ef_search": 10 * (1 + i % 2), "latency_ms": 2.0,
         "ts": START + dt.timedelta(seconds=1300 * i, milliseconds=700 * (i % 2))}
        for i in range(96)
    ]
    tables = {"points": rows + rows[:3], "search_log": log, "collections": [{"collection": c, "dim": DIM, "metric": "euclidean"} for c in ("main", "other", "empty")]}
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    by = defaultdict(list)
    for r in rows:
        by[r["collection"]].append(r)
    return base, by, log


def test_search_before_and_after_a_time(spark, store):
    base, by, log = store
    want = {}
    for q in log:
        for way, sign in (("past", 1), ("future", -1)):
            if q["query_vector"]:
                v = np.asarray(q["query_vector"], np.float32)
                seen = [(-cosine(v, p["vector"]), p["point_id"], abs(q["ts"] - p["updated_at"]) // dt.timedelta(seconds=1)) for p in by[q["collection"]] if sign * (q["ts"] - p["updated_at"]).total_seconds() >= 0]
                found = sorted((0.5 * s - 0.25 / (1 + t), i) for s, i, t in sorted(seen)[: q["k"]])
                want |= {(q["query_id"], way, n): (i, -s) for n, (s, i) in enumerate(found, 1)}
    got = {(r.query_id, r.direction, r["rank"]): (r.point_id, r.score) for r in search.temporal_search(spark, base).collect()}
    assert got.keys() == want.keys() and len({k[1] for k in got}) == 2
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_range_and_filter_hold_together(spark):
    q = spark.createDataFrame([(1, [0.0], 7, 2, 5), (2, [0.0], None, 2, 5)], "query_id long, query_vector array<double>, f long, lo long, hi long")
    c = spark.createDataFrame([(i, [float(i)], [7] if i % 2 else [], i) for i in range(9)], "point_id long, vector array<double>, passes array<long>, at long")
    found = knn.knn_join(q, c, k=3, metric="euclidean", query_filter="f", corpus_passes="passes", query_range=(q["lo"], q["hi"]), corpus_at=c["at"]).collect()
    assert {(r.query_id, r.point_id) for r in found} == {(1, 3), (1, 5), (2, 2), (2, 3), (2, 4)}


def test_recommended_effort_was_used_and_holds_k(spark, store):
    base, _, log = store
    got = {r.query_id: r for r in logs.recommend_search_params(spark, base).collect()}
    assert got.keys() == {q["query_id"] for q in log if q["query_vector"]}
    given = [r for r in got.values() if r.pattern is not None]
    assert given and all(r.ef_search in (10, 20) and r.expected_latency_ms == 2.0 and r.support > 0 for r in given)


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory):
    rng, base = np.random.default_rng(8), str(tmp_path_factory.mktemp("recall"))
    vec = lambda i: (np.eye(4)[i % 4] + 0.3 * rng.normal(size=4)).tolist()
    t = {
        "agents": [{"agent_id": f"a{i}", "embedding": vec(i)} for i in range(3)],
        "hyperedges": [
            {"hid": i, "type": "causal" if i % 5 else "meeting", "nodes": rng.integers(0, 4, i % 4).tolist(), "embedding": [0.0] * 4 if i == 7 else vec(i), "latency_ms": None if i % 6 == 1 else float(50 * i), "ts": START + dt.timedelta(hours=i * 7 % 11)}
            for i in range(60)
        ],
        "graph_nodes": [{"node_id": i, "embedding": None if i % 7 == 0 else vec(i)} for i in range(60)],
        "graph_edges": [{"edge_id": i, "src": int(a), "dst": int(b)} for i, (a, b) in enumerate(rng.integers(0, 64, (90, 2)))],
    }
    for name, rows in t.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base, {n: spark.read.parquet(f"{base}/{n}.parquet").collect() for n in t}


def check_best(df, id_col, value, want):
    got = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        got[r.agent_id].append((r[id_col], r[value]))
    want = {a: sorted(s.items(), key=lambda x: (-x[1], x[0]))[:10] for a, s in want.items() if s}
    assert {a: [i for i, _ in r] for a, r in got.items()} == {a: [i for i, _ in r] for a, r in want.items()}
    assert all(abs(x[1] - y[1]) < 1e-9 for a in want for x, y in zip(got[a], want[a], strict=True))


def test_causal_search(spark, graph):
    base, t = graph
    memory = sorted((h for h in t["hyperedges"] if h.type == "causal" and h.nodes), key=lambda h: (h.ts, h.hid))
    count, late = defaultdict(int), defaultdict(float)
    for h in memory:
        if len(h.nodes) > 1:
            count[h.nodes[0], h.nodes[1]] += 1
        if h.latency_ms is not None:
            late[h.nodes[0]] = (late[h.nodes[0]] + h.latency_ms) / 2
    want = defaultdict(dict)
    for a in t["agents"]:
        for h in memory:
            seen = [math.log(1 + count[p]) for p in combinations(h.nodes, 2) if count.get(p)]
            want[a.agent_id][h.hid] = 0.7 * cosine(a.embedding, h.embedding) + 0.2 * (np.mean(seen) if seen else 0) - 0.1 * late[h.nodes[0]] / 1000
    check_best(agents.causal_search(spark, base), "hid", "utility", want)


def test_semantic_graph_search(spark, graph):
    base, t = graph
    vec, ids = {n.node_id: n.embedding for n in t["graph_nodes"] if n.embedding}, {n.node_id for n in t["graph_nodes"]}
    want = defaultdict(dict)
    for a in t["agents"]:
        near = sorted((-cosine(a.embedding, v), i) for i, v in vec.items())[:10]
        hops = {i: 0 for s, i in near if -s >= 0.7}
        for h in range(1, 4):
            for e in t["graph_edges"]:
                if hops.get(e.src) == h - 1 and e.dst in ids:
                    hops.setdefault(e.dst, h)
        want[a.agent_id] = {i: 0.6 * cosine(a.embedding, vec[i]) + 0.4 / (h + 1) for i, h in hops.items() if i in vec}
    check_best(agents.semantic_graph_search(spark, base), "node_id", "score", want)
