"""Search jobs over a small invented store, against plain Python that compares all pairs."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from vesper.plans import logs, search
from vesper.sources.tables import SCHEMAS

METRICS = {"docs_main": "cosine", "img_small": "euclidean", "legacy_dot": "dot"}
DIM = 16
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon".split()
FILTERS = {
    None: lambda m: True,
    '{"status": "active"}': lambda m: m.get("status") == "active",
    '{"age": {"gte": 30}}': lambda m: isinstance(m.get("age"), int) and m["age"] >= 30,
    '{"or": [{"status": {"ne": "active"}}, {"age": {"in": [20, 40]}}]}': lambda m: m.get("status") != "active" or m.get("age") in (20, 40),
}


def _vectors(rng, n):
    """Unit vectors around four directions, so that some are near each other."""
    centres = np.random.default_rng(0).normal(size=(4, DIM))
    v = centres[rng.integers(0, 4, n)] + 0.4 * rng.normal(size=(n, DIM))
    return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """(folder, points by id, queries): invented tables in the landed form."""
    rng = np.random.default_rng(11)
    base = str(tmp_path_factory.mktemp("store"))
    points, vecs = {}, _vectors(rng, 150)
    for i, v in enumerate(vecs):
        meta = {"status": ["active", "archived"][i % 2], "age": [20, 30, 40, "30"][i % 4]}
        points[i] = {
            "point_id": i, "collection": list(METRICS)[i % 3], "tenant": "ab"[i % 5 == 0], "vector": v.tolist(), "category": ["red", "green", "blue", None][i // 3 % 4],
            "body": " ".join(rng.choice(WORDS, rng.integers(1, 12))), "metadata": "{broken" if i == 9 else json.dumps({} if i == 12 else meta),
        }
    points[6]["vector"] = points[3]["vector"]
    points[3]["body"] = " ".join(WORDS * 250)
    queries = []
    for i, v in enumerate(_vectors(rng, 36)):
        coll = list(METRICS)[i % 3]
        own = [p for p in points if points[p]["collection"] == coll]
        queries.append({
            "query_id": i, "collection": coll, "tenant": "ab"[i % 4 == 0], "query_vector": None if i == 7 else v.tolist(), "query_text": None if i % 5 == 4 else " ".join(rng.choice(WORDS, 2)),
            "k": i % 7, "filter": list(FILTERS)[i % 4], "agent_id": f"a{i % 2}", "latency_ms": 5.0, "result_ids": own[:6], "clicked_ids": rng.choice(own, i % 3, replace=False).tolist(), "quality": None if i == 5 else i / 36,
        })
    bad = {"point_id": 900, "collection": "docs_main", "vector": [float("nan")] * DIM}
    tables = {
        "points": [*points.values(), bad], "search_log": [*queries, queries[0]], "collections": [{"collection": c, "dim": DIM, "metric": m} for c, m in METRICS.items()],
        "agents": [{"agent_id": "a0", "cost_per_call": 1.0, "active": True}, {"agent_id": "a1", "cost_per_call": 3.0, "active": True}, {"agent_id": "a2", "cost_per_call": 0.1, "active": True}],
    }
    # every third point near a query is relevant; grades of 0 and null say nothing
    graded = [(q["query_id"], i, [1, 0, None][n % 3]) for q in queries if q["query_vector"] and q["query_id"] % 2 for n, (i, _) in enumerate(nearest(q, points, 9))]
    tables["judgments"] = [{"judgment_id": n, "query_id": q, "point_id": i, "grade": g} for n, (q, i, g) in enumerate([*graded, *graded[:4]])]
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base, points, queries


def distance(metric, a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    if metric == "cosine":
        return 0.0 if (a == b).all() else 1 - a @ b / math.sqrt((a @ a) * (b @ b))
    return {"euclidean": math.sqrt(((a - b) ** 2).sum()), "dot": -(a @ b)}[metric]


def nearest(q, points, k, metric=None, keep=lambda p: True):
    """[(point_id, distance)] of the k nearest points of the query's collection."""
    found = [(distance(metric or METRICS[q["collection"]], q["query_vector"], p["vector"]), i) for i, p in points.items() if p["collection"] == q["collection"] and keep(p)]
    return [(i, d) for d, i in sorted(found)[:k]]


def same(df, want, value="distance"):
    """Rows of ``df`` hold the wanted ids in order of rank, with their values."""
    got = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got[r.query_id].append((r.point_id, r[value]))
    want = {q: rows for q, rows in want.items() if rows}
    assert {q: [i for i, _ in rows] for q, rows in got.items()} == {q: [i for i, _ in rows] for q, rows in want.items()}
    assert all(abs(a - b) < 1e-6 for q in want for (_, a), (_, b) in zip(got[q], want[q], strict=True))


def with_vector(queries, coll=None):
    return [q for q in queries if q["query_vector"] and coll in (None, q["collection"])]


def passes(text, p):
    try:
        return FILTERS[text](json.loads(p["metadata"]))
    except ValueError:
        return FILTERS[text]({})


def test_filtered_search_ranks_only_passing_points(spark, store):
    base, points, queries = store
    want = {q["query_id"]: nearest(q, points, q["k"], keep=lambda p, q=q: p["tenant"] == q["tenant"] and passes(q["filter"], p)) for q in with_vector(queries)}
    same(search.tenant_filtered_knn(spark, base), want)


def test_payload_filter(spark, store):
    base, points, _ = store
    got = {(r["filter"], r.point_id) for r in search.payload_filter(spark, base).collect()}
    assert got == {(f, i) for f in FILTERS if f for i, p in points.items() if passes(f, p)}


def branches(points, queries):
    """Per query with k > 0: nearest points, and best word scores, ten times k of each."""
    n, length = len(points), {i: len(p["body"].split()) for i, p in points.items()}
    mean, counts = sum(length.values()) / n, {i: Counter(p["body"].split()) for i, p in points.items()}
    df = Counter(w for c in counts.values() for w in c)
    out = {}
    for q in queries:
        if not q["k"]:
            continue
        scores = []
        for i, c in counts.items():
            if q["query_text"] and points[i]["collection"] == q["collection"]:
                norm = 1.2 * (0.25 + 0.75 * length[i] / mean)
                terms = sorted(Counter(q["query_text"].split()).items())
                scores.append((-sum(m * (math.log((n - df[w] + 0.5) / (df[w] + 0.5) + 1) * c[w] * 2.2 / (c[w] + norm)) for w, m in terms if c[w]), i))
        words = [(i, -s) for s, i in sorted(scores) if s < 0][: 10 * q["k"]]
        out[q["query_id"]] = q["k"], nearest(q, points, 10 * q["k"]) if q["query_vector"] else [], words
    return out


def best(scores, k):
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_rank_fusion(spark, store):
    base, points, queries = store
    want = {}
    for q, (k, near, words) in branches(points, queries).items():
        s = Counter()
        for found in (near, words):
            for rank, (i, _) in enumerate(found, 1):
                s[i] += 1 / (60 + rank)
        want[q] = best(s, k)
    same(search.hybrid_search_rrf(spark, base), want, "rrf_score")


def test_linear_fusion(spark, store):
    base, points, queries = store
    want = {}
    for q, (k, near, words) in branches(points, queries).items():
        s = Counter()
        for found, sign in ((near, -1), (words, 1)):
            values = [sign * x for _, x in found]
            for (i, _), x in zip(found, values, strict=True):
                part = (x - min(values)) / max(max(values) - min(values), 1e-6)
                s[i] += 0.5 * (part if sign > 0 or max(values) > min(values) else 1.0)
        want[q] = best(s, k)
    same(search.linear_fuse(spark, base), want, "score")


def test_conformal_threshold(spark, store):
    base, points, queries = store
    scores = defaultdict(list)
    for q in with_vector(queries):
        scores[q["collection"]] += [distance(METRICS[q["collection"]], q["query_vector"], points[i]["vector"]) for i in q["clicked_ids"]]
    got = {r.collection: (r.n, round(r.threshold, 5)) for r in search.conformal_threshold(spark, base).collect()}
    assert got == {c: (len(s), round(sorted(s)[min(math.ceil(0.9 * (len(s) + 1)), len(s) - 1)], 5)) for c, s in scores.items() if s}


def judged(points, queries):
    return {q["query_id"]: {i for i, _ in nearest(q, points, 9)[::3]} for q in with_vector(queries) if q["query_id"] % 2}


def test_search_within_a_calibrated_distance(spark, store):
    base, points, queries = store
    relevant, scores, want = judged(points, queries), defaultdict(list), {}
    for q in with_vector(queries):
        scores[q["collection"]] += [d for i, d in nearest(q, points, 999) if i in relevant.get(q["query_id"], ())]
    for q in with_vector(queries):
        s = sorted(scores[q["collection"]])
        want[q["query_id"]] = [(i, d) for i, d in nearest(q, points, 999) if d <= s[min(math.ceil(0.9 * (len(s) + 1)), len(s) - 1)] + 1e-9]
    assert len({len(rows) for rows in want.values()}) > 3
    same(search.conformal_search(spark, base), want)


def test_judged_quality(spark, store):
    base, points, queries = store
    relevant, want = judged(points, queries), defaultdict(list)
    for q in with_vector(queries):
        good = relevant.get(q["query_id"])
        if good and q["k"]:
            for source, found in (("logged", q["result_ids"][: q["k"]]), ("exact", [i for i, _ in nearest(q, points, q["k"])])):
                want[q["collection"], source].append((len(good & set(found)) / len(found), len(good & set(found)) / len(good)))
    got = {(r.collection, r.source): (r.queries, round(r.precision, 9), round(r.recall, 9)) for r in search.judged_quality(spark, base).collect()}
    assert got == {k: (len(v), *(round(float(x), 9) for x in np.mean(v, axis=0))) for k, v in want.items()}


def test_repeated_words_count_once_in_sparse_bm25(spark, store, tmp_path):
    base, points, queries = store
    from pyspark.sql import functions as F

    for name in ("points", "collections"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{base}/search_log.parquet")
    first = F.split("query_text", " ")[0]
    log.withColumn("query_text", F.concat_ws(" ", first, first, F.upper(first))).write.parquet(f"{tmp_path}/search_log.parquet")
    once, many = (df.select("query_id", "rank", "point_id", F.round("score", 9).alias("s")) for df in (search.sparse_bm25(spark, str(tmp_path)), search.bm25_search(spark, str(tmp_path))))
    assert once.count() > 50 and {(r[0], r[1], r[2], round(3 * r.s, 6)) for r in once.collect()} == {(r[0], r[1], r[2], round(r.s, 6)) for r in many.collect()}


def test_hard_negatives(spark, store):
    base, points, queries = store
    want = {q["query_id"]: nearest(q, points, 5, keep=lambda p, q=q: p["point_id"] not in q["clicked_ids"]) for q in with_vector(queries) if q["clicked_ids"]}
    same(search.mine_hard_negatives(spark, base), want)


def test_soft_search(spark, store):
    base, points, queries = store
    want = {}
    for q in with_vector(queries, "docs_main"):
        e = [(i, math.exp((1 - d) / 0.1)) for i, d in nearest(q, points, len(points))]
        want[q["query_id"]] = [(i, x / sum(x for _, x in e)) for i, x in e[:10]]
    same(search.soft_search(spark, base), want, "weight")


def test_context_stops_at_its_budget(spark, store):
    base, points, queries = store
    want = {}
    for q in with_vector(queries, "docs_main"):
        total, lines = 0, []
        for i, d in nearest(q, points, min(5, q["k"])):
            total += len(points[i]["body"]) // 4
            if 1 - d >= 0.7 and total <= 4096:
                lines.append(f"[{len(lines) + 1}] {points[i]['body']}")
        if lines:
            want[q["query_id"]] = "\n".join(lines)
    assert want and {r.query_id: r.context for r in search.rag_context(spark, base).collect()} == want


def test_mmr_takes_the_best_candidate_each_time(spark, store):
    base, points, queries = store
    want = {}
    for q in with_vector(queries, "docs_main"):
        near, taken = dict(nearest(q, points, 20)), []
        while len(taken) < 10:
            worth = {i: 0.5 * (1 - d) - 0.5 * max((1 - distance("cosine", points[i]["vector"], points[j]["vector"]) for j in taken), default=0) for i, d in near.items() if i not in taken}
            taken.append(min(worth, key=lambda i: (-round(worth[i], 12), i)))
        want[q["query_id"]] = [(i, n) for n, i in enumerate(taken, 1)]
    same(search.mmr_rerank(spark, base), want, "rank")


def test_similar_pairs_and_neighbour_graph(spark, store):
    base, points, _ = store
    docs = {i: p["vector"] for i, p in points.items() if p["collection"] == "docs_main"}
    pairs = {(r.a, r.b) for r in search.similarity_join(spark, base, 0.9).collect()}
    assert (3, 6) in pairs and pairs == {(a, b) for a in docs for b in docs if a < b and 1 - distance("cosine", docs[a], docs[b]) >= 0.9}
    edges = {(r.src, r.dst): r.weight for r in search.knn_graph(spark, base).collect()}
    want = {}
    for a in docs:
        for d, b in sorted((distance("cosine", docs[a], docs[b]), b) for b in docs if b != a)[:5]:
            if d <= 1:
                want[a, b] = 1.0 if d == 0 else 1 / d
    assert edges.keys() == want.keys() and edges[3, 6] == 1.0
    assert all(math.isclose(edges[e], want[e], rel_tol=1e-6) for e in want)


def test_nearest_category(spark, store):
    base, points, _ = store
    groups = defaultdict(list)
    for p in points.values():
        if p["category"]:
            groups[p["collection"], p["category"]].append(p["vector"])
    want = {i: min((distance(METRICS[p["collection"]], p["vector"], np.mean(v, axis=0)), c) for (coll, c), v in groups.items() if coll == p["collection"])[1] for i, p in points.items()}
    assert {r.point_id: r.nearest for r in search.nearest_category(spark, base).collect()} == want


def test_other_geometries(spark, store):
    base, points, queries = store

    def ranked(score, k=10):
        out = {}
        for q in with_vector(queries, "docs_main"):
            found = sorted((score(np.array(q["query_vector"]), np.array(p["vector"])), i) for i, p in points.items() if p["collection"] == "docs_main")
            out[q["query_id"]] = [(i, s) for s, i in found[:k]]
        return out

    def poincare(a, b):
        a, b = a / 2, b / 2
        return math.acosh(1 + 2 * ((a - b) @ (a - b)) / ((1 - a @ a) * (1 - b @ b)))

    def sparse(v):
        keep = sorted(range(DIM), key=lambda i: (-abs(v[i]), i))[:8]
        return np.array([x if i in keep else 0 for i, x in enumerate(v)])

    same(search.hyperbolic_knn(spark, base), ranked(poincare))
    same(search.sparse_search(spark, base), {q: [(i, -s) for i, s in rows] for q, rows in ranked(lambda a, b: -(sparse(a) @ sparse(b))).items()}, "dot")
    short = ranked(lambda a, b: int(((a > 0) != (b > 0)).sum()), 40)
    by_id = {q["query_id"]: q for q in queries}
    same(search.binary_rerank_search(spark, base), {q: nearest(by_id[q], points, 10, "euclidean", lambda p, rows=dict(rows): p["point_id"] in rows) for q, rows in short.items()})


def test_agents_and_preferences(spark, store):
    base, _, queries = store
    quality = {a: sorted((q["quality"], q["query_id"]) for q in queries if q["agent_id"] == a and q["quality"] is not None) for a in ("a0", "a1")}
    value = {a: np.mean([x for x, _ in quality[a]]) / cost for a, cost in (("a0", 1.0), ("a1", 3.0))}
    routed = logs.agent_route(spark, base).collect()
    assert sorted(r.query_id for r in routed) == list(range(36)) and {r.agent_id for r in routed} == {max(value, key=value.get)}
    want = {(a, i + 1, s[-1 - i][1], s[i][1]) for a, s in quality.items() for i in range(len(s) // 2) if s[-1 - i][0] - s[i][0] >= 0.1}
    assert {(r.agent_id, r.i, r.chosen, r.rejected) for r in logs.preference_pairs(spark, base).collect()} == want
