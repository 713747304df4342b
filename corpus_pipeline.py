"""Training corpus from raw documents: quality, near-duplicates, benchmark passages, mix, shards.

Every stage takes the documents that the one before it kept and returns them with the same columns;
the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.decontamination import drop_contaminated
from carelake.llm.mixing import mix_sources
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.quality import drop_low_quality
from carelake.llm.sharding import assign_shards
from carelake.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return drop_low_quality(docs, read(spark, source_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return drop_contaminated(docs, read(spark, source_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Use documents of small sources up to twice, and every document at least once."""
    return mix_sources(docs, max_repeats=2.0).select(docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the shard that every document belongs to."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result but the last is written and read back."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, source_dir)
