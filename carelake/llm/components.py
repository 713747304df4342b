"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b), every linked id with ``component``, the smallest id it can reach.

    Alternates two steps until nothing changes: connect each id's larger neighbours, then its smaller
    ones, to the smallest of them. Links become stars around the smallest id in few rounds, whatever
    the length of the chains, and their number never grows.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("least"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id").select(F.explode(F.array(
            F.struct(F.col("to").alias("id"), F.col("least").alias("to")), F.struct("id", F.col("least").alias("to")))).alias("l")).select("l.*")
        after = stored(small.where("id <> to").distinct(), "links")
        measure = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if measure(after) == measure(stars):
            break
        stars = after
    roots = stars.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return stars.select("id", F.col("to").alias("component")).unionByName(roots)
