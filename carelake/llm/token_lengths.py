"""Exact histogram of encoded document lengths, for planning context sizes and token budgets.

One row per distinct length replaces all documents; sums over shorter and longer lengths then give
the total, any quantile and the tokens left after truncation for every context limit.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import read, stored
from carelake.session import ensure_importable_on_workers

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = 1024
# The pattern's look-ahead can't cope with much longer runs of white space, so these are encoded on their own.
LONG_BLANK = 50_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str = PATTERN):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def count_tokens(text: str | None, ranks: bytes) -> int:
    """Number of tokens of a text, however long its runs of white space."""
    if not text:
        return 0
    encode, total, at = _encoding(ranks).encode_ordinary, 0, 0
    if len(text) >= LONG_BLANK:
        for run in re.finditer(rf"[^\S\x1c-\x1f]{{{LONG_BLANK},}}", text):
            end = run.end() - (run.end() < len(text))  # the last blank belongs to the next word
            total += len(encode(text[at:run.start()])) + len(_encoding(ranks, r"(?s:.+)").encode_ordinary(text[run.start():end]))
            at = end
    return total + len(encode(text[at:]))


def encoded_length(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of a whole text; special-token strings count as ordinary text, null as 0.

    The rank file is read once by the driver and travels with the tasks (under 1 MB for 50,000
    tokens), so executors need no file of their own.
    """
    with open(vocabulary_file, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([count_tokens(t, ranks) for t in texts], dtype="int64")

    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """From a column ``n_tokens``, one row per distinct length with sums over all other lengths.

    ``n_docs`` documents have exactly this length, ``docs_within`` at most this and ``docs_longer``
    more; ``tokens_within`` is what the former hold, and ``tokens_truncated`` what the corpus holds
    when every document is cut at this length. Lengths are summed in groups of 1,024 values, then
    over groups, so no task sees them all. An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("_group", F.floor(F.col("n_tokens") / GROUP))
    counts = stored(counts, "length-counts")  # used twice, and texts are to be encoded once
    totals = counts.groupBy("_group").agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
    before, everything = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    totals = totals.select("_group", F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d0"), F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t0"),
                           F.sum("d").over(everything).alias("docs"))
    inside = Window.partitionBy("_group").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumns({"d": F.sum("n_docs").over(inside), "t": F.sum(F.col("n_docs") * F.col("n_tokens")).over(inside)})
            .join(totals, "_group").select("n_tokens", "n_docs", (F.col("d0") + F.col("d")).alias("docs_within"),
                                           (F.col("docs") - F.col("d0") - F.col("d")).alias("docs_longer"), (F.col("t0") + F.col("t")).alias("tokens_within"))
            .withColumn("tokens_truncated", F.col("tokens_within") + F.col("n_tokens") * F.col("docs_longer")))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For any context limits: documents that fit, and tokens left when longer ones are cut."""
    wanted = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("context_limit")
    fits, whole = F.col("n_tokens") <= F.col("context_limit"), F.col("n_docs") * F.col("n_tokens")
    return (histogram.select("n_tokens", "n_docs", wanted).groupBy("context_limit")
            .agg(F.sum(F.when(fits, F.col("n_docs")).otherwise(0)).alias("docs_within"),
                 F.sum(F.when(fits, whole).otherwise(F.col("n_docs") * F.col("context_limit"))).alias("tokens_truncated")))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that at least each given share of the documents stays within."""
    wanted = F.explode(F.array(*[F.lit(float(x)) for x in shares])).alias("share")
    enough = F.col("docs_within") >= F.col("share") * (F.col("docs_within") + F.col("docs_longer"))
    return histogram.select("*", wanted).where(enough).groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def run_token_lengths(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Length histogram of all documents, by default with the byte-level vocabulary in TOKENIZER_DIR."""
    ensure_importable_on_workers(spark)
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(read(spark, source_dir, "documents").select(encoded_length(F.col("text"), path).alias("n_tokens")))
