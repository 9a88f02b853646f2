"""Connected components of a table of links, for groups of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches, itself included.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self links do not
    matter. Nodes without a link to another node are absent.

    Two star steps alternate until the table of links is stable: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones. Chains shrink
    by a power each time, so long chains need few rounds. Each step is an aggregation
    with partial minima and a join that adaptive execution can split at a hot node.
    Every round is written to the shared work folder, so lost executors cost one round.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(edges, "links")
    state = _state(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``u`` to the smaller ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal only when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
