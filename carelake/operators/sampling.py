"""Reproducible stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of distinct 64-bit hash values, to map a signed hash onto [0, 1).
_HASH_SPAN = float(2 ** 64)


def stratified_sample(df: DataFrame, stratum: Column, identity: Sequence[str], fraction: float,
                      seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, independently, within every stratum.

    The draw is a 64-bit hash of the row identity and the seed mapped to [0, 1), so the same
    seed gives the same sample whatever the partitioning, task retries or input order, and no
    per-stratum fraction table has to be collected first (strata are unbounded, null included).
    Every stratum gets the same fraction, so the rows of a stratum are equally likely to be kept
    and the sample size of a stratum of n rows is binomial(n, fraction).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = (F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]).cast("double") + F.lit(_HASH_SPAN / 2)) / F.lit(_HASH_SPAN)
    return df.withColumn("__stratum", stratum).filter(draw < F.lit(fraction)).drop("__stratum")
