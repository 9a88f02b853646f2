"""Point tables: validation, current rows, change replay, versions and maintenance.

A point table holds one vector entry per ``point_id``. Landed rows are checked against
their collection (known name, vector length = declared dim, finite elements); bad rows
go to a quarantine table with the first failing reason. Change feeds are replayed by
sequence number: a point's final state is its highest-seq applied change, which makes
replay a per-key ``max_by`` rather than a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesper.functions.vectors import is_finite_vector
from vesper.session import broadcast_if_small

QUARANTINE_REASONS = ("unknown_collection", "null_vector", "wrong_dim", "non_finite")


def _with_reason(rows: DataFrame, collections: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Attach ``dim``, ``metric`` and the first failing validation reason (null when valid)."""
    coll = broadcast_if_small(collections.select("collection", F.col("dim").alias("_dim"), F.col("metric").alias("_metric")))
    joined = rows.join(coll, on="collection", how="left")
    v = F.col(vector_col)
    reason = (
        F.when(F.col("_dim").isNull(), F.lit("unknown_collection"))
        .when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != F.col("_dim"), F.lit("wrong_dim"))
        .when(~is_finite_vector(v), F.lit("non_finite"))
    )
    return joined.withColumn("reason", reason)


def validate_points(points: DataFrame, collections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed points into (valid rows, quarantine rows with ``reason``)."""
    checked = _with_reason(points, collections)
    valid = checked.filter(F.col("reason").isNull()).drop("reason", "_dim", "_metric")
    bad = checked.filter(F.col("reason").isNotNull()).drop("_dim", "_metric")
    return valid, bad


def clean_category(c) -> F.Column:
    return F.lower(F.trim(c))


def current_points(valid: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per point_id: the latest ``updated_at`` among valid rows.

    Rows tied on (point_id, updated_at) are the same version; among them the greatest
    (category, status, tenant, collection, ..., vector) is kept, non-null over null, so
    the pick does not depend on the order rows arrive in. ``max`` over a struct is a
    hash aggregate with a map-side partial phase, so a point sent many times is
    reduced before the shuffle.
    """
    keep = ["updated_at", "category", "status", "tenant", "collection", *extra_cols, "vector"]
    picked = valid.groupBy("point_id").agg(F.max(F.struct(*[F.col(c) for c in keep])).alias("r"))
    out = picked.select("point_id", *[F.col(f"r.{c}").alias(c) for c in keep])
    return out.withColumn("category", clean_category(F.col("category")))


def valid_points(points: DataFrame, collections: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """The corpus other jobs search: validated, current points (no writes)."""
    valid, _ = validate_points(points, collections)
    return current_points(valid, extra_cols)


def ingest_points(points: DataFrame, collections: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate, quarantine and write one current row per point, partitioned by collection.

    Returns the clean table as read back from ``clean_path``.
    """
    valid, bad = validate_points(points, collections)
    bad.write.mode("overwrite").parquet(quarantine_path)
    clean = current_points(valid)
    clean.write.mode("overwrite").partitionBy("collection").parquet(clean_path)
    spark = points.sparkSession
    back = spark.read.parquet(clean_path)
    return back.select("point_id", "collection", "tenant", "vector", "category", "status", "updated_at")


# --- change feeds -----------------------------------------------------------------


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq (redeliveries of a seq are identical copies)."""
    return changes.dropDuplicates(["seq"])


def validate_changes(changes: DataFrame, collections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into (applicable, quarantined). Deletes need no vector."""
    checked = _with_reason(changes, collections)
    is_delete = F.lower(F.trim(F.col("op"))) == "delete"
    ok = is_delete | F.col("reason").isNull()
    good = checked.filter(ok).drop("reason", "_dim", "_metric")
    bad = checked.filter(~ok).drop("_dim", "_metric")
    return good, bad


def replay_changes(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Final table after applying ``changes`` (already deduplicated and validated) to ``start``.

    A point's final state is decided by its highest-seq change alone: insert/update
    set collection and vector, delete removes. Untouched start rows pass through.
    Output: point_id, collection, vector, last_seq, updated_at.
    """
    op = F.lower(F.trim(F.col("op")))
    last = changes.groupBy("point_id").agg(
        F.max_by(
            F.struct(
                F.col("seq").alias("seq"),
                op.alias("op"),
                F.col("collection").alias("collection"),
                F.col("vector").alias("vector"),
                F.col("ts").alias("ts"),
            ),
            F.col("seq"),
        ).alias("c")
    )
    s = start.select(
        "point_id",
        F.col("collection").alias("s_collection"),
        F.col("vector").alias("s_vector"),
        F.col("updated_at").alias("s_updated_at"),
    )
    j = s.join(last, on="point_id", how="full_outer")
    touched = F.col("c").isNotNull()
    out = j.filter(~touched | (F.col("c.op") != "delete")).select(
        "point_id",
        F.when(touched, F.col("c.collection")).otherwise(F.col("s_collection")).alias("collection"),
        F.when(touched, F.col("c.vector")).otherwise(F.col("s_vector")).alias("vector"),
        F.when(touched, F.col("c.seq")).alias("last_seq"),
        F.when(touched, F.col("c.ts")).otherwise(F.col("s_updated_at")).alias("updated_at"),
    )
    return out


def apply_point_changes(
    start: DataFrame, changes: DataFrame, collections: DataFrame, as_of=None
) -> tuple[DataFrame, DataFrame]:
    """(final table, quarantined changes). ``as_of`` keeps only changes with ts <= as_of."""
    ch = distinct_changes(changes)
    if as_of is not None:
        ch = ch.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    good, bad = validate_changes(ch, collections)
    return replay_changes(start, good), bad


def diff_versions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Added, removed and modified points between two versions (null-safe compare)."""
    x = a.select("point_id", F.col("collection").alias("a_c"), F.col("vector").alias("old_vector"))
    y = b.select("point_id", F.col("collection").alias("b_c"), F.col("vector").alias("new_vector"))
    j = x.join(y, on="point_id", how="full_outer").withColumn("_ina", F.col("a_c").isNotNull()).withColumn(
        "_inb", F.col("b_c").isNotNull()
    )
    change = (
        F.when(F.col("_ina") & ~F.col("_inb"), F.lit("removed"))
        .when(~F.col("_ina") & F.col("_inb"), F.lit("added"))
        .when(~F.col("a_c").eqNullSafe(F.col("b_c")) | ~F.col("old_vector").eqNullSafe(F.col("new_vector")), F.lit("modified"))
    )
    return (
        j.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("point_id", "change", "old_vector", "new_vector")
    )


def delete_points(table: DataFrame, ids: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Rows of ``table`` whose id is not in ``ids`` (absent ids do nothing)."""
    return table.join(ids.select(F.col(id_col).alias("point_id")).distinct(), on="point_id", how="left_anti")


def reconcile_replicas(changes: DataFrame, policy: str = "last") -> DataFrame:
    """Resolve versions of each point by vector clock.

    Versions: non-delete changes, once per seq. Equal clocks count once (higher seq
    kept). A version survives when no other version of the point dominates it
    (every counter >= and one >). The dominance test is a self-join on point_id,
    which is bounded by the versions of one point; ``policy='last'`` takes the highest
    seq among the survivors.
    """
    if policy not in ("last",):
        raise ValueError(f"unsupported policy {policy!r}")
    v = distinct_changes(changes).filter(F.lower(F.trim(F.col("op"))) != "delete")
    v = v.groupBy("point_id", "clock").agg(F.max("seq").alias("seq"))
    x = v.alias("x")
    y = v.alias("y")
    dominates = F.forall(
        F.arrays_zip(F.col("y.clock").alias("a"), F.col("x.clock").alias("b")), lambda t: t["a"] >= t["b"]
    ) & F.exists(F.arrays_zip(F.col("y.clock").alias("a"), F.col("x.clock").alias("b")), lambda t: t["a"] > t["b"])
    dominated = x.join(
        y, (F.col("x.point_id") == F.col("y.point_id")) & (F.col("x.seq") != F.col("y.seq")) & dominates, "left_semi"
    )
    survivors = v.join(dominated.select("point_id", "seq"), on=["point_id", "seq"], how="left_anti")
    return survivors.groupBy("point_id").agg(
        F.max("seq").alias("winner_seq"), F.count("*").cast("int").alias("concurrent")
    )


def collection_stats(collections: DataFrame, valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per collection: declared dim and metric, valid points, rejected rows, vector bytes."""
    pc = valid.groupBy("collection").agg(F.count("*").alias("points"))
    rc = rejected.groupBy("collection").agg(F.count("*").alias("rejected"))
    out = collections.join(pc, "collection", "left").join(rc, "collection", "left")
    pts = F.coalesce(F.col("points"), F.lit(0)).cast("bigint")
    return out.select(
        "collection",
        "dim",
        "metric",
        "alias",
        pts.alias("points"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        (pts * F.col("dim") * 4).cast("bigint").alias("vector_bytes"),
    )


def dedupe_feed(changes: DataFrame) -> DataFrame:
    """First arrival per seq, kept when op (trimmed, lower-cased) is insert, update or delete."""
    first = changes.groupBy("seq").agg(F.min_by(F.struct(*[F.col(c) for c in changes.columns]), F.col("received_at")).alias("r"))
    rows = first.select("r.*")
    return rows.filter(F.lower(F.trim(F.col("op"))).isin("insert", "update", "delete"))
