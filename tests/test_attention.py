"""Attention to all rows and centres in curved space against direct formulas."""

import numpy as np

from vesper.operators.attention import hyperbolic_centroids, linear_attention


def test_attention_equals_the_direct_formula(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(40, 5)).tolist(), *rng.normal(size=(7, 3)).tolist(), [-1.0] * 5, [-1.0] * 5, [], None, [1.0, None, 0.0], [float("nan")] * 3]
    got = {r.k: r.attended for r in linear_attention(spark.createDataFrame(list(enumerate(vectors)), "k long, v array<double>").repartition(4), "k", "v").collect()}
    kept = {i: np.array(v) for i, v in enumerate(vectors[:50])}
    assert got.keys() == kept.keys()
    for i, q in kept.items():
        same = [v for v in kept.values() if len(v) == len(q)]
        w = [np.maximum(q, 0) @ np.maximum(v, 0) for v in same]
        want = sum(a * v for a, v in zip(w, same)) / sum(w) if sum(w) > 1e-8 else np.zeros(len(q))
        assert np.allclose(got[i], want)


def _distance(a, b):
    return np.arccosh(1 + 2 * ((a - b) ** 2).sum() / ((1 - a @ a) * (1 - b @ b)))


def test_centres_have_the_least_spread(spark):
    rng = np.random.default_rng(2)
    ball = lambda n, r: [(r * x / np.linalg.norm(x)) for x in rng.normal(size=(n, 4))]
    groups = {"many": [*ball(30, 0.5), *ball(9, 0.9)], "one": ball(1, 0.7), "two": ball(2, 0.6)}
    rows = [(k, x.tolist()) for k, v in groups.items() for x in v] + [("one", [1.0, 0.0, 0.0, 0.0]), (None, [0.1] * 4)]
    got = {r.k: r for r in hyperbolic_centroids(spark.createDataFrame(rows, "k string, v array<double>"), "k", "v").collect()}
    assert {k: r.points for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    assert np.allclose(got["one"].centroid, groups["one"][0]) and got["one"].spread < 1e-9
    halves = [_distance(np.array(got["two"].centroid), x) for x in groups["two"]]
    assert np.allclose(halves, _distance(*groups["two"]) / 2)
    spread = lambda c: np.mean([_distance(c, x) ** 2 for x in groups["many"]])
    c = np.array(got["many"].centroid)
    assert abs(spread(c) - got["many"].spread) < 1e-6
    assert all(spread(c) <= spread(c + d) for d in rng.normal(size=(50, 4)) * 1e-3)
