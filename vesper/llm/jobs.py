"""One function per corpus job: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.llm import archive, decontaminate, embedding_dups, licenses, mixing, quality, repeats, secret_scan, simhash, token_files, url_filter
from vesper.session import new_table_path

#: Address rules of this crawl; the longest that fits decides.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.quality_counts(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every crawled page and list the records as read back."""
    path = new_table_path(spark, "archive")
    archive.write_archive(_table(spark, folder, "pages"), path)
    return archive.read_index(spark, path)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that every document states."""
    return licenses.license_summary(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and list them as read back."""
    return write_token_files(_table(spark, folder, "documents"))


def write_token_files(docs: DataFrame) -> DataFrame:
    path = new_table_path(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, path, tokenizer_file())
    return token_files.read_tokens(docs.sparkSession, path).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that the corpus already has."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with target weights takes."""
    plan = mixing.mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and passwords in every document."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding vector."""
    return embedding_dups.near_duplicate_vectors(_table(spark, folder, "embeddings"))
