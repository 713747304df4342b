"""Stable placement of records in weighted shards by rendezvous hashing.

Every (key, shard) pair has a score; a record belongs to the shard of its highest score. Adding a
shard adds one score per record, so records move only into the new shard, and a shard's share of
records follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import read, unit_hash

SHARDS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (position in ``weights``) of a record key.

    Only the key's text and the weights decide. A null key has one fixed shard. A shard of weight 0
    takes nothing; at least one weight must be positive.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative and one of them positive")
    scores = F.transform(
        F.array(*[F.lit(float(w)) for w in weights]),
        lambda w, i: F.struct((w / -F.ln(unit_hash(key.cast("string"), i))).alias("score"), i.alias("shard")))
    return F.array_max(scores)["shard"].cast("int")


def assign_shards(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Add a column ``shard`` to every row (it replaces an input column of that name). No shuffle."""
    return docs.withColumn("shard", shard_of(F.col(key), weights))


def number_slots(rows: DataFrame, block_rows: int = 20_000) -> DataFrame:
    """Add ``slot``: the position of each row in its ``shard``, counted from 0 without gaps.

    ``rows`` holds only the columns that identify a record and ``shard``. Shards are numbered in
    hash blocks of about ``block_rows`` rows, and each block starts where the blocks before it end,
    so no task sees a whole shard. Equal rows are counted before the shuffle and spread out again
    afterwards; they get neighbouring slots. An empty input gives an empty result.
    """
    keys = [c for c in rows.columns if c != "shard"]
    blocks = max(64, rows.count() // block_rows)
    counted = (rows.groupBy("shard", *keys).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks))))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counted.groupBy("shard", "_block").agg(F.sum("_n").alias("_size"))
              .select("shard", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_block").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return (counted.withColumn("_end", F.sum("_n").over(inside)).join(starts, ["shard", "_block"])
            .select(*keys, "shard", F.explode(F.sequence(F.col("_start") + F.col("_end") - F.col("_n"),
                                                         F.col("_start") + F.col("_end") - 1)).alias("slot")))


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents in 16 equal shards: size, checksum, shard, slot and the shard each would
    have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return number_slots(assign_shards(docs)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), (1.0,) * (SHARDS + 1)).alias("grown_shard"))
