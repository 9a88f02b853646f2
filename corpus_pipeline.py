"""From crawled documents to packed token files, in five stages.

Each stage takes the documents its predecessor kept, as a written table, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesper.llm import jobs
from vesper.llm.decontaminate import drop_contaminated
from vesper.llm.mixing import repeat_to_mix
from vesper.llm.quality import keep_good
from vesper.llm.simhash import keep_one_of_each_group
from vesper.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources holds them."""
    return repeat_to_mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of all documents, listed as read back."""
    return jobs.write_token_files(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of the folder; each but the last writes its result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
