"""Algebraic connectivity against numpy's eigenvalues."""

import numpy as np

from vesper.operators.spectrum import algebraic_connectivity


def test_connectivity_of_many_kinds_of_components(spark):
    rng = np.random.default_rng(5)
    parts = [
        [(0, 1, 2.5)],  # a pair: twice the weight
        [(i, j, 3.0) for i in range(6) for j in range(i)],  # complete
        [(i, i + 1, 1.0) for i in range(9)],  # a path
        [(0, i, 1.0 + i) for i in range(1, 50)],  # a star
        [(i, int(rng.integers(i)), float(rng.uniform(0.1, 9))) for i in range(1, 200) for _ in range(3)],
        [*((i, j, 1.0) for i in range(12) for j in range(i)), *((20 + i, 20 + j, 1.0) for i in range(12) for j in range(i)), (0, 20, 0.01)],  # two clusters
    ]
    edges, want = {}, {}
    for k, part in enumerate(parts):
        ids = sorted({x for a, b, _ in part for x in (a, b)})
        m = np.zeros((len(ids), len(ids)))
        for a, b, w in part:
            i, j = ids.index(a), ids.index(b)
            m[[i, j], [j, i]] -= w
            m[[i, j], [i, j]] += w
            key = (1000 * k + min(a, b), 1000 * k + max(a, b))
            edges[key] = edges.get(key, 0) + w
        want[1000 * k] = (len(ids), np.linalg.eigvalsh(m)[1])
    got = {r.component: (r.nodes, r.connectivity) for r in algebraic_connectivity(spark.createDataFrame([(*k, w) for k, w in edges.items()], "u long, v long, w double")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] / want[k][1] - 1) < 0.005, (k, got[k], want[k])
    assert algebraic_connectivity(spark.createDataFrame([], "u long, v long, w double")).count() == 0
