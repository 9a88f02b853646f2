"""Vector entries in landed files: JSON (array or JSON Lines), CSV and NumPy ``.npy``.

Readers use declared schemas and send rows whose vector does not parse to a rejects
table instead of failing or dropping them silently. The ``.npy`` reader is a Python
data source that splits the matrix into row ranges, one partition each, so no single
task or the driver reads the whole file.
"""

from __future__ import annotations

import ast
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

ENTRY_SCHEMA = "id string, vector string, metadata string"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false"}


def _finish(rows: DataFrame, rejects_path: str | None) -> DataFrame:
    """Parse the vector text; rows whose vector is missing or not numeric are rejected."""
    parsed = rows.withColumn("_vec", F.from_json("vector", "array<float>"))
    ok = (
        F.col("_vec").isNotNull()
        & F.col("vector").rlike(r"^\s*\[")
        & F.forall("_vec", lambda x: x.isNotNull())
    )
    ok = F.coalesce(ok, F.lit(False))
    if rejects_path:
        parsed.filter(~ok).select("id", F.col("vector").alias("raw_vector"), "metadata").write.mode("overwrite").parquet(
            rejects_path
        )
    return parsed.filter(ok).select("id", F.col("_vec").alias("vector"), "metadata")


def read_vectors_json(spark: SparkSession, path: str, multiline: bool, rejects_path: str | None = None) -> DataFrame:
    """Entries {id, vector, metadata}: one JSON array per file (``multiline``) or JSON
    Lines. ``id`` keeps its written text, ``metadata`` is JSON text (null if absent)."""
    rows = (
        spark.read.schema(ENTRY_SCHEMA)
        .option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    return _finish(rows, rejects_path)


def read_vectors_csv(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """CSV with header id,vector,metadata; vector as a JSON array, metadata JSON or empty.

    An empty id gets ``gen-`` plus a hash of the file, the line's content and its
    occurrence among identical lines: unique within the load and the same when the
    same file is loaded again.
    """
    rows = spark.read.schema(ENTRY_SCHEMA).options(**CSV_OPTIONS).csv(path)
    rows = rows.withColumn("_file", F.input_file_name()).withColumn(
        "metadata", F.when(F.length(F.trim("metadata")) == 0, None).otherwise(F.col("metadata"))
    )
    same = Window.partitionBy("_file", "vector", "metadata").orderBy("vector")
    rows = rows.withColumn("_occ", F.row_number().over(same))
    gen = F.concat(
        F.lit("gen-"),
        F.sha2(F.concat_ws("\u0001", "_file", F.coalesce("vector", F.lit("")), F.coalesce("metadata", F.lit("")), F.col("_occ").cast("string")), 256).substr(1, 24),
    )
    rows = rows.withColumn("id", F.when(F.col("id").isNull() | (F.length(F.trim("id")) == 0), gen).otherwise(F.col("id")))
    return _finish(rows.drop("_file", "_occ"), rejects_path)


def write_vectors(df: DataFrame, path: str, fmt: str) -> None:
    """Write (id or point_id, ..., vector, metadata) as JSON Lines or CSV (vector as JSON)."""
    if fmt == "jsonl":
        df.write.mode("overwrite").json(path)
    elif fmt == "csv":
        out = df.withColumn("vector", F.to_json("vector"))
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


# --- NumPy matrices ---------------------------------------------------------------------


def npy_header(path: str) -> tuple[tuple[int, int], np.dtype, int]:
    """(shape, dtype, data offset) of a version 1/2/3 ``.npy`` file without reading data."""
    with open(path, "rb") as f:
        magic = f.read(6)
        if magic != b"\x93NUMPY":
            raise ValueError(f"{path} is not a .npy file")
        major = f.read(2)[0]
        hlen = int.from_bytes(f.read(2 if major == 1 else 4), "little")
        header = ast.literal_eval(f.read(hlen).decode("latin1"))
        offset = f.tell()
    if header.get("fortran_order"):
        raise ValueError("Fortran-ordered matrices are not supported")
    shape = tuple(header["shape"])
    if len(shape) != 2:
        raise ValueError("expected a two-dimensional matrix")
    return shape, np.dtype(header["descr"]), offset


class _RowRange(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start, self.stop = start, stop


class _NpyReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.rows_per_partition = int(options.get("rowsPerPartition", "65536"))

    def partitions(self):
        (n, _), _, _ = npy_header(self.path)
        step = max(1, self.rows_per_partition)
        return [_RowRange(s, min(n, s + step)) for s in range(0, n, step)] or [_RowRange(0, 0)]

    def read(self, partition):
        import pyarrow as pa

        (n, d), dtype, offset = npy_header(self.path)
        count = partition.stop - partition.start
        if count <= 0:
            return
        m = np.memmap(self.path, dtype=dtype, mode="r", offset=offset + partition.start * d * dtype.itemsize, shape=(count, d))
        flat = np.ascontiguousarray(m, dtype=np.float32).reshape(-1)
        vec = pa.FixedSizeListArray.from_arrays(pa.array(flat, pa.float32()), d).cast(pa.list_(pa.float32()))
        ids = pa.array([f"vec_{i}" for i in range(partition.start, partition.stop)], pa.string())
        yield pa.RecordBatch.from_arrays([ids, vec], names=["id", "vector"])


class NpyDataSource(DataSource):
    """``spark.read.format("npy").load(path)``: rows ``vec_{i}`` of a 2-D float matrix."""

    @classmethod
    def name(cls):
        return "npy"

    def schema(self):
        return StructType([StructField("id", StringType()), StructField("vector", ArrayType(FloatType()))])

    def reader(self, schema):
        return _NpyReader(self.options)


def read_vectors_npy(spark: SparkSession, path: str, rows_per_partition: int = 65536) -> DataFrame:
    spark.dataSource.register(NpyDataSource)
    return (
        spark.read.format("npy")
        .option("path", os.path.abspath(path))
        .option("rowsPerPartition", str(rows_per_partition))
        .load()
    )
