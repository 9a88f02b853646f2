"""Graph statistics, N-Triples lines and text filters on small hand-written tables."""

import datetime as dt

from vesper.operators.graph import graph_stats
from vesper.plans import text


def test_graph_stats(spark):
    nodes = spark.createDataFrame([(1, ["A", "A", None]), (2, ["A", "B"]), (3, [])], "node_id long, labels array<string>")
    edges = spark.createDataFrame([(1, 2, "x"), (2, 1, "X"), (3, 3, "y"), (1, 9, "x")], "src long, dst long, type string")
    got = {(r.measure, r.name): round(r.value, 6) for r in graph_stats(nodes, edges).collect()}
    assert got == {
        ("nodes", "all"): 3, ("edges", "all"): 3, ("label", "A"): 2, ("label", "B"): 1, ("type", "X"): 2, ("type", "Y"): 1, ("density", "all"): round(1 / 3, 6),
    }


def test_text_filters(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    meta = ['{"city": "x", "score": 1, "age": null, "category": "sports"}', '{"city": null, "category": 5}', "{broken", None]
    meta += ['{"city": "Bari", "score": 2, "category": "Beer"}', '{"city": "Bern", "score": 2, "category": "data"}']
    body = ["Café\tbrebre", "brebre cafés", "CAFÉ", "x", "", ""]
    points = [(i, "c", "t", [1.0], "active", m, b, at) for i, (m, b) in enumerate(zip(meta, body, strict=True))]
    spark.createDataFrame(points, "point_id long, collection string, tenant string, vector array<float>, status string, metadata string, body string, updated_at timestamp").write.parquet(f"{tmp_path}/points.parquet")
    spark.createDataFrame([("c", 1, "cosine")], "collection string, dim int, metric string").write.parquet(f"{tmp_path}/collections.parquet")
    got = {(r.rule, r.point_id) for r in text.payload_text_filter(spark, str(tmp_path)).collect()}
    assert got == {
        ("has_city", 0), ("no_score", 1), ("no_score", 2), ("no_score", 3), ("null_age", 0), ("cafe", 0), ("cafe", 2), ("two_words", 0), ("starts", 0), ("ends", 0),
        ("has_city", 4), ("has_city", 5), ("within", 4),
    }
