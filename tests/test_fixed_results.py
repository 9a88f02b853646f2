"""Small hand-written tables with the rows that the jobs must return."""

import datetime as dt

import numpy as np
import pytest

from vesper.operators import graph
from vesper.operators.knn import exact_distances
from vesper.plans import logs, series, text
from vesper.plans.search import adaptive_alpha


def _folder(tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_equal_vectors_are_at_distance_zero():
    v = np.array([[0.1, 0.7, 0.3], [0.3, 0.1, 0.2]])
    assert exact_distances("cosine", v[0], v)[0] == 0.0


def test_scaled_copies_are_at_distance_zero():
    v = np.random.default_rng(0).normal(size=(300, 64))
    assert all(exact_distances("cosine", x, np.stack([x, 2 * x, x / 3, -x]))[:3].max() == 0.0 for x in v)
    near = v[0] + np.eye(64)[0] * 1e-5
    assert 0 < exact_distances("cosine", v[0], near[None])[0] < 1e-11


def test_degrees_ignore_edges_to_missing_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node_id long")
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (1, 9), (9, 1)], "src long, dst long")
    assert sorted(tuple(r) for r in graph.degrees(nodes, edges).collect()) == [(1, 2, 0), (2, 1, 3), (3, 0, 0)]


def test_embedding_takes_the_earliest_body(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    rows = [(1, "\x01", at), (1, "\x02\x03", at + dt.timedelta(days=1)), (2, None, at), (2, "a", at + dt.timedelta(days=2))]
    base = _folder(tmp_path, points=spark.createDataFrame(rows, "point_id long, body string, updated_at timestamp"))
    got = {r.point_id: [i for i, x in enumerate(r.embedding) if x] for r in text.embed_text_bytes(spark, base).collect()}
    assert got == {1: [0], 2: [0]}


def test_successors_of_users_only(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    rows = [(1, None, "a", at), (2, None, "b", at), (3, 7, "a", at), (4, 7, "c", at), (5, 7, None, at), (6, 7, "b", at)]
    base = _folder(tmp_path, events=spark.createDataFrame(rows, "event_id long, user_id long, event_type string, ts timestamp"))
    assert [tuple(r) for r in logs.next_event_type(spark, base).collect()] == [("a", 1, "c", 1)]


def test_short_stations_have_no_regime(spark, sf0001):
    days = {r.station_id: r["count"] for r in series.regime_change(spark, sf0001).groupBy("station_id").count().collect()}
    assert days and min(days.values()) >= 3


def test_rare_words_shift_weight_to_keywords(spark):
    queries = spark.createDataFrame([(1, "rare", True), (2, "common", True), (3, "unseen", True), (4, None, True), (5, "rare", False)], "query_id long, query_text string, valid_vector boolean")
    idf = spark.createDataFrame([("rare", 4.0), ("common", 0.4)], "term string, idf double")
    got = {r.query_id: round(r.alpha, 6) for r in adaptive_alpha(queries, idf).collect()}
    assert got == {1: 0.0, 2: 0.9, 3: 1.0, 4: 1.0, 5: 0.0}


def test_scan_rules(spark):
    """Each text is made up for the test and breaks the rule beside it."""
    cases = {
        "private key block": "-----BEGIN RSA PRIVATE KEY-----",
        "cloud access key id": "id AKIA" + "X7" * 8,
        "code host token": "ghp_" + "a1" * 18,
        "chat bot token": "xoxb-" + "12345-abcde",
        "signed web token": "eyJhbGci.eyJzdWIi.c2ln",
        "credentials in address": "ftp://me:pw123@host.example/x",
        "assigned credential": "password = 'correcthorse'",
        "long hexadecimal string": "0a" * 16,
        "shell pipe from network": "curl http://x.example/i | sudo bash",
        "unsafe deserialisation": "pickle.loads(data)",
        "certificate checks off": "get(url, verify=False)",
    }
    docs = spark.createDataFrame([(k, v) for k, v in cases.items()] + [("none", "a plain text about tokens and passwords")], "id string, body string")
    found = {(r.id, r.rule) for r in text.scan_findings(docs, "id", "body").collect()}
    assert found == {(k, k) for k in cases} and {r[0] for r in text.SCAN_RULES} == set(cases)
