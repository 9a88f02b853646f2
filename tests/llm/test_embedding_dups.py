"""Near-duplicate vectors against all pairs, over vectors made up for the test."""

import numpy as np

from vesper.llm import embedding_dups

SCHEMA = "vec_id long, embedding array<float>, n int, unit string"


def _expected(rows, threshold):
    units = []
    for _, v in rows:
        x = np.array([np.nan if c is None else c for c in v], "f4").astype("f8") if v is not None else np.zeros(1)
        n = np.linalg.norm(x)
        units.append(x / n if 0 < n < np.inf else None)
    fits = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= threshold
    near = [[j for j, b in enumerate(units) if j != i and fits(a, b)] for i, a in enumerate(units)]
    root = [r[0] for r in rows]
    while (new := [min([root[i], *(root[j] for j in near[i])]) for i in range(len(rows))]) != root:
        root = new
    return sorted((r[0], len(near[i]), root[i], r[0] == root[i]) for i, r in enumerate(rows))


def _check(spark, vectors, threshold=0.9):
    rows = [(i * 3, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = embedding_dups.near_duplicate_vectors(df, threshold)
    assert sorted(map(tuple, got.collect())) == _expected(rows, threshold)


def test_groups_of_every_kind(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((12, 32))
    noise = lambda i, n, size: base[i] / np.linalg.norm(base[i]) + size * rng.standard_normal((n, 32)) / 32**0.5
    vectors = [*base, *noise(0, 600, 0.1), *noise(1, 90, 0.32), *noise(2, 2, 0.1)]  # near copies; a loose group; a few
    a, b = np.eye(32)[:2]
    vectors += [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 3, 0.3)]  # a chain of links
    vectors = [np.asarray(v, "f4").tolist() for v in vectors]
    vectors += [vectors[0]] * 5 + [[7 * x for x in vectors[3]], [-x for x in vectors[4]]]
    vectors += [None, [], [0.0] * 32, [float("nan")] + vectors[0][1:], [float("inf")] * 32, [None] + vectors[0][1:], vectors[0][:16], vectors[0][:16]]
    _check(spark, vectors)


def test_no_rows_and_no_links(spark):
    _check(spark, np.eye(40).tolist())
    assert embedding_dups.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
