"""Second-smallest eigenvalue of each component's Laplacian, solved with edge joins.

The solver is LOBPCG: every round multiplies one vector by the Laplacian L = D - A, one join over the
edges, and takes the best combination of the current vector, its residual divided by the degrees,
and the last step. The best combination needs only a few sums for each component. Dividing by the
degrees keeps the rounds few where hubs have most of the edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.operators.graph import connected_components
from vesper.session import materialize

#: The vector, its scaled residual and the last step.
BASIS = ("x", "r", "p")
PAIRS = [(a, b) for i, a in enumerate(BASIS) for b in BASIS[i:]]


def _times(vector: DataFrame, adjacent: DataFrame) -> DataFrame:
    """(node, around): for each node the weighted sum of its neighbours' values, from (node, value)."""
    return adjacent.join(vector, adjacent["b"] == vector["node"]).groupBy(F.col("a").alias("node")).agg(F.sum(F.col("w") * F.col("value")).alias("around"))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The combination of the basis with the least Rayleigh quotient, for each component."""
    for rows in batches:
        out = []
        for r in rows.to_dict("records"):
            means = np.array([r[f"sum_{a}"] for a in BASIS]) / r["nodes"]
            inner, energy = np.zeros((3, 3)), np.zeros((3, 3))
            for a, b in PAIRS:
                i, j = BASIS.index(a), BASIS.index(b)
                inner[i, j] = inner[j, i] = r[f"inner_{a}{b}"] - means[i] * means[j] * r["nodes"]
                energy[i, j] = energy[j, i] = r[f"energy_{a}{b}"]
            size = np.sqrt(np.maximum(np.diag(inner), 0))
            # what is left of a direction once it has converged is rounding errors
            scale = np.divide(1, size, out=np.zeros(3), where=size > 1e-7 * size[0])
            values, turn = np.linalg.eigh(inner * np.outer(scale, scale))
            kept = values > 1e-11
            basis = scale[:, None] * turn[:, kept] / np.sqrt(values[kept])
            found, mix = np.linalg.eigh(basis.T @ energy @ basis)
            c = basis @ mix[:, 0]
            out.append((r["component"], max(found[0], 0.0), r["before"], *c, float(c @ means)))
        yield pd.DataFrame(out, columns=["component", "value", "before", "c_x", "c_r", "c_p", "shift"])


def algebraic_connectivity(edges: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """(component, nodes, connectivity) for every component of the undirected graph ``edges`` (u, v, w).

    Edges are listed once and have positive weights. ``component`` is the smallest node. Rounds go on until
    no component's value changes by more than the share ``tolerance``; the value is then well within 1%.
    """
    edges = materialize(edges.filter("u <> v").select("u", "v", "w"), "edges")
    adjacent = materialize(edges.toDF("a", "b", "w").union(edges.select("v", "u", "w")), "adjacent")
    degree = adjacent.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("d"))
    labels = connected_components(degree.select(F.col("node").alias("node_id")), edges).toDF("node", "component")
    start = F.pmod(F.xxhash64("node"), F.lit(2_000_003)) / 1_000_001.5 - 1
    zero = F.lit(0.0)
    state = materialize(labels.join(degree, "node").select("node", "component", "d", start.alias("x")), "vector")
    first = state.join(_times(state.select("node", F.col("x").alias("value")), adjacent), "node")
    state = first.select("node", "component", "d", "x", (F.col("d") * F.col("x") - F.col("around")).alias("lx"), zero.alias("p"), zero.alias("lp"), zero.alias("value"))
    while True:
        state = state.withColumn("r", (F.col("lx") - F.col("value") * F.col("x")) / F.col("d"))
        around = _times(state.select("node", F.col("r").alias("value")), adjacent)
        state = materialize(state.join(around, "node").withColumn("lr", F.col("d") * F.col("r") - F.col("around")).drop("around"), "vector")
        sums = [F.count("*").alias("nodes"), F.first("value").alias("before"), *(F.sum(a).alias(f"sum_{a}") for a in BASIS)]
        for a, b in PAIRS:
            sums += [F.sum(F.col(a) * F.col(b)).alias(f"inner_{a}{b}"), F.sum(F.col(a) * F.col(f"l{b}")).alias(f"energy_{a}{b}")]
        solved = state.groupBy("component").agg(*sums).mapInPandas(_combine, "component long, value double, before double, c_x double, c_r double, c_p double, shift double")
        solved = materialize(solved, "combinations")
        if solved.filter(F.abs(F.col("value") - F.col("before")) > tolerance * F.col("value")).isEmpty():
            return state.groupBy("component").agg(F.count("*").alias("nodes")).join(solved, "component").select("component", "nodes", F.col("value").alias("connectivity"))
        mixed = state.drop("value").join(solved, "component")
        step, l_step = (F.col("c_r") * F.col(f"{k}r") + F.col("c_p") * F.col(f"{k}p") for k in ("", "l"))
        state = mixed.select(
            "node", "component", "d", (F.col("c_x") * F.col("x") + step - F.col("shift")).alias("x"), (F.col("c_x") * F.col("lx") + l_step).alias("lx"), step.alias("p"), l_step.alias("lp"), "value"
        )
