"""Shared inputs of the jobs, derived from the landed tables with Spark.

Each function takes the folder that holds the landed Parquet tables and returns a lazy
DataFrame, so Catalyst prunes the columns and pushes the filters of the job using it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.functions.vectors import is_finite_vector
from vesper.operators.points import valid_points as _valid_points
from vesper.session import broadcast_if_small, materialize
from vesper.sources.tables import read_table


def collections(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "collections")


def valid_points(spark: SparkSession, base: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Validated, current points (see ``ingest_points``), with the collection metric."""
    pts = read_table(spark, base, "points")
    coll = collections(spark, base)
    vp = _valid_points(pts, coll, extra_cols)
    return vp.join(broadcast_if_small(coll.select("collection", "dim", "metric")), "collection")


def stored_points(spark: SparkSession, base: str, extra_cols: tuple[str, ...] = (), collection: str | None = None) -> DataFrame:
    """``valid_points``, written once for jobs that read them several times, which would check and shuffle them each time."""
    pts = valid_points(spark, base, extra_cols)
    return materialize(pts if collection is None else pts.filter(F.col("collection") == collection), "points")


def logged_queries(spark: SparkSession, base: str) -> DataFrame:
    """Logged searches once per query_id, with their collection's dim and metric.

    ``valid_vector`` marks a non-null, finite query vector of the collection's dim.
    """
    log = read_table(spark, base, "search_log").dropDuplicates(["query_id"])
    coll = collections(spark, base).select("collection", "dim", "metric")
    q = log.join(broadcast_if_small(coll), "collection", "left")
    v = F.col("query_vector")
    ok = v.isNotNull() & F.col("dim").isNotNull() & (F.size(v) == F.col("dim")) & is_finite_vector(v)
    return q.withColumn("valid_vector", F.coalesce(ok, F.lit(False)))


def vector_queries(spark: SparkSession, base: str) -> DataFrame:
    """Logged searches with a valid query vector."""
    return logged_queries(spark, base).filter(F.col("valid_vector"))
