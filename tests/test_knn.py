"""Exact kNN join against a brute-force ranking over small built rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vesper.operators import knn
from vesper.operators.knn import knn_join, score_blocks, similarity_self_join


def brute(queries, corpus, k, metric):
    out = []
    for qid, grp, qv in queries:
        cand = []
        for cid, cgrp, cv in corpus:
            if cgrp != grp:
                continue
            q, c = np.asarray(qv, float), np.asarray(cv, float)
            if metric == "euclidean":
                d = float(np.sqrt(((q - c) ** 2).sum()))
            elif metric == "manhattan":
                d = float(np.abs(q - c).sum())
            elif metric == "dot":
                d = float(-(q @ c))
            else:
                nq, nc = np.sqrt(q @ q), np.sqrt(c @ c)
                d = 1.0 if nq == 0 or nc == 0 else float(1 - (q @ c) / (nq * nc))
            cand.append((d, cid))
        cand.sort()
        for r, (d, cid) in enumerate(cand[:k], start=1):
            out.append((qid, r, cid, round(d, 9)))
    return sorted(out)


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "dot", "manhattan"])
def test_knn_join_matches_brute_force(spark, metric):
    rng = np.random.default_rng(3)
    corpus = [(i, "a" if i % 4 else "b", rng.normal(size=5).round(2).tolist()) for i in range(60)]
    # odd rows: a zero vector, an exact duplicate vector (a distance tie), a group
    # with fewer rows than k
    corpus.append((100, "a", [0.0] * 5))
    corpus.append((101, "a", corpus[1][2]))
    corpus.append((102, "c", [1.0, 0.0, 0.0, 0.0, 0.0]))
    queries = [(1000 + j, "a" if j % 3 else "b", rng.normal(size=5).round(2).tolist()) for j in range(12)]
    queries.append((2000, "a", corpus[1][2]))
    queries.append((2001, "c", [0.0, 1.0, 0.0, 0.0, 0.0]))
    queries.append((2002, "a", [0.0] * 5))
    q = spark.createDataFrame(queries, "query_id bigint, g string, query_vector array<float>")
    c = spark.createDataFrame(corpus, "point_id bigint, g string, vector array<float>")
    # tiny blocks force every group across several cells
    got = knn_join(q, c, k=7, metric=metric, groups=["g"], corpus_block_rows=8, query_block_rows=4)
    rows = sorted((r.query_id, r.rank, r.point_id, round(r.distance, 9)) for r in got.collect())
    f32 = lambda v: np.asarray(v, dtype=np.float32).tolist()
    want = brute([(a, b, f32(v)) for a, b, v in queries], [(a, b, f32(v)) for a, b, v in corpus], 7, metric)
    assert [r[:3] for r in rows] == [w[:3] for w in want]
    assert np.allclose([r[3] for r in rows], [w[3] for w in want], atol=1e-6)


def test_knn_join_per_query_k(spark):
    c = spark.createDataFrame([(i, "g", [float(i), 0.0]) for i in range(10)], "point_id bigint, g string, vector array<float>")
    q = spark.createDataFrame(
        [(1, "g", [0.0, 0.0], 0), (2, "g", [0.0, 0.0], 3), (3, "g", [0.0, 0.0], 50)],
        "query_id bigint, g string, query_vector array<float>, k int",
    )
    got = knn_join(q, c, k=F.col("k"), metric="euclidean", groups=["g"])
    counts = {r.query_id: r.n for r in got.groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {2: 3, 3: 10}


def test_rows_are_not_copied_for_every_block_they_meet(spark):
    """The copies of a shuffle would grow with the square of the tables."""
    rows = [(i, "g", [float(i), 1.0]) for i in range(40)]
    c = spark.createDataFrame(rows, "point_id bigint, g string, vector array<float>")
    q = c.select(F.col("point_id").alias("query_id"), "g", F.col("vector").alias("query_vector"))
    got = knn_join(q, c, k=3, metric="euclidean", groups=["g"], corpus_block_rows=4, query_block_rows=4)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "explode" not in plan
    assert {(r.query_id, r.point_id) for r in got.filter("rank = 1").collect()} == {(i, i) for i in range(40)}


def test_similar_pairs_across_blocks(spark):
    """Every pair is found once, whichever blocks its rows fall in, and no row is copied for each block."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(50, 3)).astype(np.float32).astype(float)
    v[7], v[30] = 0.0, v[3]
    rows = spark.createDataFrame([(i, "g", x.tolist()) for i, x in enumerate(v)], "point_id bigint, g string, vector array<float>")
    got = similarity_self_join(rows, threshold=0.9, groups=["g"], corpus_block_rows=8)
    assert "explode(sequence(0" not in got._jdf.queryExecution().analyzed().toString()
    length = np.linalg.norm(v, axis=1)
    cos = v @ v.T / np.maximum(np.outer(length, length), 1e-300)
    want = {(a, b) for a in range(50) for b in range(a + 1, 50) if cos[a, b] >= 0.9}
    found = [(r.a, r.b) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_few_lists_leave_for_each_query(spark, monkeypatch):
    """A task passes many corpus blocks by a block of queries, so lists of best rows do not grow with the corpus."""
    rows = spark.range(512).select(F.lit("g").alias("g"), F.col("id").alias("_qid"), F.col("id").alias("_cid"))

    def runs(left, rights):
        met = sum(right.num_rows for right in rights)
        yield pa.table({"_qid": left.column("_qid"), "met": pa.array([met] * left.num_rows, pa.int64())})

    monkeypatch.setattr("vesper.operators.knn.LEAST_TASKS", 1, raising=False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = score_blocks(rows.select("g", "_qid"), rows.select("g", "_cid"), ["g"], 64, 8, runs, "_qid bigint, met bigint")
        each = found.groupBy("_qid").agg(F.count("*").alias("lists"), F.sum("met").alias("met")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(each) == 512 and {r.met for r in each} == {512}
    assert max(r.lists for r in each) <= 4


def test_rows_in_range_are_ranked_by_the_task_that_finds_them(spark, monkeypatch):
    """They can be as many as all pairs of both tables, so a shuffle of them would fill the disks."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 3, (90, 4)).astype(float)  # many equal distances
    points = spark.createDataFrame([("a" if i % 3 else "b", i, v.tolist()) for i, v in enumerate(vectors)], "g string, point_id long, vector array<double>")
    asked = points.select("g", F.col("point_id").alias("query_id"), F.col("vector").alias("query_vector"), F.lit("euclidean").alias("metric"), F.lit(1.5).alias("r"))
    want = []
    for i, v in enumerate(vectors):
        near = sorted((float(np.linalg.norm(v - w)), j) for j, w in enumerate(vectors) if (i % 3 == 0) == (j % 3 == 0))
        want += [(i, n, j, 1.5) for n, (d, j) in enumerate(near, 1) if d <= 1.5]
    for name, value in {"QUERY_BLOCK_ROWS": 32, "CORPUS_BLOCK_ROWS": 16, "FOUND_ROWS": 256, "LEAST_FOUND_ROWS": 64, "FORESEEN": 2}.items():
        monkeypatch.setattr(knn, name, value)
    found = knn.range_join(asked, points, radius="r", metric_col="metric", groups=["g"])
    assert sorted((r.query_id, r.rank, r.point_id, r.r) for r in found.collect()) == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[: plan.index("MapInArrow")]
