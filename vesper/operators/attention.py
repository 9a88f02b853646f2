"""Attention of every row to all others, at a cost that follows the number of rows.

A weight that is a product of a query's and a key's own features lets the sums over all keys be
taken first: one matrix, to which each task adds its rows, then serves all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.session import materialize


def _by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length."""
    lengths = vectors.map(len).to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.stack(vectors.iloc[at].to_list()).astype(float)


def linear_attention(rows: DataFrame, key: str, vec: str) -> DataFrame:
    """(key, attended): the mean of all vectors of the same length, weighted by how alike they are.

    The weight of two vectors is the dot product of their positive parts. Vectors that are null, or hold
    a null or an element that is not finite, are left out. Where the weights sum to 1e-8 or less, the
    result is zeros. The sums of one vector length, its square in numbers, are known to every task.
    """
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col(vec).isNotNull() & finite).select(key, F.col(vec).cast("array<double>").alias("v"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for _, v in _by_length(b["v"]):
                own = np.maximum(v, 0).T @ np.column_stack([v, np.ones(len(v))])
                sums[v.shape[1]] = sums.get(v.shape[1], 0) + own
        yield pd.DataFrame({"n": list(sums), "m": [m.ravel() for m in sums.values()]})

    parts = rows.select("v").filter(F.size("v") > 0).mapInPandas(add_up, "n int, m array<double>")
    totals = parts.groupBy("n").agg(vector_to_array(Summarizer.sum(array_to_vector("m"))).alias("m"))
    known = {r.n: np.array(r.m).reshape(r.n, r.n + 1) for r in totals.toLocalIterator()}

    def attend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = b["v"].copy()
            for at, v in _by_length(b["v"]):
                if v.shape[1]:
                    seen = np.maximum(v, 0) @ known[v.shape[1]]
                    found = np.divide(seen[:, :-1], seen[:, -1:], out=np.zeros_like(v), where=seen[:, -1:] > 1e-8)
                    for i, x in zip(at, found, strict=True):
                        out.iloc[i] = x
            yield pd.DataFrame({key: b[key], "attended": out})

    return rows.mapInPandas(attend, f"{key} {rows.schema[key].dataType.simpleString()}, attended array<double>")


def _moebius(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two points of the unit ball, row by row."""
    ab, aa, bb = (np.einsum("ij,ij->i", x, y)[:, None] for x, y in ((a, b), (a, a), (b, b)))
    return ((1 + 2 * ab + bb) * a + (1 - aa) * b) / (1 + 2 * ab + aa * bb)


def _stretched(v: np.ndarray, by) -> np.ndarray:
    """Rows of ``v`` with the lengths ``by(length)``."""
    size = np.linalg.norm(v, axis=1, keepdims=True)
    return v * np.divide(by(size), size, out=np.ones_like(size), where=size > 0)


def hyperbolic_centroids(points: DataFrame, key: str, vec: str, tolerance: float = 1e-6) -> DataFrame:
    """(key, points, centroid, spread): the point of the unit ball with the least mean squared distance.

    Distances are those of the Poincare ball. Vectors of a key have one length; those of size 1 or more
    are left out. In each round every point is seen from its key's centre so far, and the centre moves to
    the mean of what is seen, until no centre moves by more than ``tolerance``. ``spread`` is the mean.
    """
    inside = F.aggregate(vec, F.lit(0.0), lambda s, x: s + x * x) < 1
    kind = points.schema[key].dataType.simpleString()
    points = points.select(key, F.col(vec).cast("array<double>").alias("x")).withColumnRenamed("x", vec).filter(inside & F.col(key).isNotNull()).toDF(key, "x")
    points = materialize(points, "ball")
    centres = materialize(points.groupBy(key).agg(F.transform(F.first("x"), lambda _: F.lit(0.0)).alias("c")), "centres")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            away, square = b["x"].copy(), np.zeros(len(b))
            for at, x in _by_length(b["x"]):
                c = np.stack(b["c"].iloc[at].to_list())
                seen = _stretched(_moebius(-c, x), lambda r: 2 * np.arctanh(np.minimum(r, 1 - 1e-16)))
                square[at] = (seen**2).sum(axis=1)
                for i, v in zip(at, seen, strict=True):
                    away.iloc[i] = v
            yield pd.DataFrame({key: b[key], "c": b["c"], "away": away, "square": square})

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            moved = [_moebius(c[None], _stretched(m[None], lambda r: np.tanh(r / 2)))[0] for c, m in zip(b["c"], b["mean"], strict=True)]
            yield b.assign(c=moved, step=[float(np.linalg.norm(m)) for m in b["mean"]]).drop(columns="mean")

    while True:
        seen = points.join(centres.select(key, "c"), key).mapInPandas(look, f"{key} {kind}, c array<double>, away array<double>, square double")
        means = seen.groupBy(key).agg(F.first("c").alias("c"), vector_to_array(Summarizer.mean(array_to_vector("away"))).alias("mean"), F.count("*").alias("points"), F.avg("square").alias("spread"))
        centres = materialize(means.mapInPandas(move, f"{key} {kind}, c array<double>, points long, spread double, step double"), "centres")
        if centres.filter(F.col("step") > tolerance).isEmpty():
            return centres.select(key, "points", F.col("c").alias("centroid"), "spread")
