"""Session settings and the shared work folder.

Tables that jobs write (quarantine, clean copies, indexes, snapshots) go under the
folder the cluster names in ``spark.checkpoint.dir``. A session without that setting
(a local test run) gets a fresh folder of its own, set once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "vesper", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, Arrow)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder); only when
    neither is set (local runs) a new folder is made and registered as the context's
    checkpoint folder, so every later call in the session agrees.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return _local(path)
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="vesper-")
    sc.setCheckpointDir(path)
    return _local(sc.getCheckpointDir() or path)


def _local(path: str) -> str:
    """A ``file:`` URI as a plain local path; other file systems keep their URI."""
    return path[len("file:"):] if path.startswith("file:") else path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the work folder for one written table."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "round", **options) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    This cuts the lineage like ``checkpoint()`` and survives the loss of an executor,
    and the table read back carries size statistics from its files rather than the
    estimates of the plan that made it. Iterative jobs rely on that: a checkpointed
    plan keeps its original estimates, and joins of joins multiply them round after
    round until planning itself runs out of memory. ``options`` go to the Parquet writer.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join only when it has at most ``max_rows`` rows.

    Used for dimension tables (collections, category centroids) that are small in
    practice but unbounded by schema: above the limit the join stays a shuffle join.
    Counting a small table is one cheap job; counting stops early past the limit.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
