"""A stored word index of clinical notes that grows with each delivery and ranks notes by relevance.

The index is a folder with two tables, each partitioned by delivery. ``postings`` holds how often a word
occurs in a note, sorted by word, so a search reads only the parts of files that may hold its words.
``notes`` holds the length of every note. A delivery that is sent again after a failure replaces its own part.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans.incremental import path_exists

WORD = r"[\p{L}\p{Nd}]+"
POSTINGS, NOTES = "word string, row_id long, length int, times long, delivery int", "row_id long, length int, delivery int"
TOP = 20
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # usual BM25 parameters


def _write_delivery(df: DataFrame, path: str, delivery: int) -> None:
    (df.withColumn("delivery", F.lit(delivery)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path))


def add_notes(spark: SparkSession, notes: DataFrame, path: str, delivery: int) -> None:
    """Index the notes (row_id, text) that no other delivery has brought; stored ones aren't read again.

    Lengths are written last: only then do the notes count as indexed.
    """
    if path_exists(spark, f"{path}/notes"):
        known = spark.read.schema(NOTES).parquet(f"{path}/notes").where(F.col("delivery") != delivery)
        notes = notes.join(known.select("row_id"), "row_id", "left_anti")
    words = notes.select("row_id", F.coalesce(F.regexp_extract_all("text", F.lit(WORD), 0), F.array().cast("array<string>")).alias("words"))
    words = words.withColumn("length", F.size("words"))
    postings = words.select("row_id", "length", F.explode("words").alias("word")).groupBy(F.lower("word").alias("word"), "row_id", "length").agg(
        F.count(F.lit(1)).alias("times"))
    _write_delivery(postings.repartitionByRange("word", "row_id").sortWithinPartitions("word", "row_id"), f"{path}/postings", delivery)
    _write_delivery(words.select("row_id", "length"), f"{path}/notes", delivery)


def search_notes(spark: SparkSession, path: str, searches: Sequence[str], top: int = TOP) -> DataFrame:
    """The ``top`` notes of each search by BM25 score, ties by lowest row_id. Case doesn't matter, accents do."""
    wanted = [(s, w) for s in searches for w in re.findall(r"[^\W_]+", s.lower())]
    stored = spark.read.schema(NOTES).parquet(f"{path}/notes").agg(F.count(F.lit(1)).alias("notes"), F.avg("length").alias("mean_length"))
    hits = spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(F.col("word").isin(sorted({w for _, w in wanted})))
    found = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log((F.col("notes") - F.col("n") + 0.5) / (F.col("n") + 0.5) + 1)
    terms = (spark.createDataFrame(wanted, "search string, word string").join(found, "word")
             .join(stored, F.lit(True)).select("search", "word", rarity.alias("rarity"), "mean_length"))
    # One row for each word of a search.
    scored = hits.join(F.broadcast(terms), "word").withColumn("score", F.col("rarity") * F.col("times") * (SATURATION + 1) / (
        F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))))
    notes = scored.groupBy("search", "row_id").agg(F.round(F.sum("score"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "row_id"))
    return notes.withColumn("rank", rank).where(F.col("rank") <= top).select("search", "rank", "row_id", "score")
