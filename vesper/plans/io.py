"""Export jobs: write a vector table to files and read it back with the matching reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.plans import inputs
from vesper.session import new_table_path
from vesper.sources.vector_files import CSV_OPTIONS, write_vectors

EXPORT_SCHEMA = "point_id bigint, collection string, vector array<float>, metadata string"


def export_table(df: DataFrame, path: str, fmt: str = "jsonl") -> DataFrame:
    """Write (point_id, collection, vector, metadata) as JSON Lines or CSV and return the
    rows read back from the files with a declared schema."""
    spark = df.sparkSession
    rows = df.select("point_id", "collection", "vector", "metadata")
    write_vectors(rows, path, fmt)
    if fmt == "jsonl":
        return spark.read.schema(EXPORT_SCHEMA).json(path)
    back = spark.read.schema("point_id bigint, collection string, vector string, metadata string").options(**CSV_OPTIONS).csv(path)
    return back.withColumn("vector", F.from_json("vector", "array<float>"))


def export_vectors(spark: SparkSession, base: str, fmt: str = "jsonl") -> DataFrame:
    """Export the valid points (with their metadata) and return the read-back rows."""
    vp = inputs.valid_points(spark, base, ("metadata",))
    return export_table(vp, new_table_path(spark, f"export_{fmt}"), fmt)
