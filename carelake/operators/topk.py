"""Top-k reports: ranked top rows and exact top co-occurring pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based gap-free rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows per
    partition, so no full sort happens; the rank is then numbered over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_cooccurring_pairs(memberships: DataFrame, group: str, item: str, k: int,
                          first_guess: int = 200) -> DataFrame:
    """Exact top-``k`` unordered pairs of distinct items by the number of groups holding both.

    ``memberships`` has one row per (group, item) (duplicates are removed here). Output:
    ``item_a < item_b``, ``groups``, ranked by groups descending, then item_a, item_b.

    Counting every pair of every group is quadratic in group size. Instead candidate pairs come
    only from frequent items: a pair is held by at most min(count(a), count(b)) groups, so once
    the candidate pairs give a k-th best count K, every pair that could rank in the top k has
    both items in at least K groups. If all such items were candidates, the answer is exact;
    otherwise the candidate set widens to exactly those items and the count is repeated.
    Only scalars (K and item counts) reach the driver.
    """
    members = memberships.select(F.col(group).alias("g"), F.col(item).alias("i")).distinct()
    item_counts = members.groupBy("i").agg(F.count("*").alias("n")).cache()
    try:
        ranked_items = item_counts.orderBy(F.desc("n"), F.asc("i"))
        limit = first_guess
        while True:
            candidates = ranked_items.limit(limit).select("i")
            pairs = _pair_counts(members, candidates, limit)
            best = pairs.orderBy(F.desc("groups"), "item_a", "item_b").limit(k).cache()
            rows = best.count()
            total_items = item_counts.count()
            if rows < k:
                if limit >= total_items:
                    return _ranked(best)
                best.unpersist()
                limit = total_items
                continue
            kth = best.agg(F.min("groups")).first()[0]
            needed = item_counts.filter(F.col("n") >= kth).count()
            if needed <= limit:
                return _ranked(best)
            best.unpersist()
            limit = needed
    finally:
        item_counts.unpersist()


# Largest candidate list sent to every task; beyond it the candidates are joined by shuffle.
MAX_BROADCAST_CANDIDATES = 100_000


def _pair_counts(members: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    # The candidate list has at most ``limit`` rows, so its broadcast size is known in advance.
    side = F.broadcast(candidates) if limit <= MAX_BROADCAST_CANDIDATES else candidates
    kept = members.join(side, "i")
    per_group = kept.groupBy("g").agg(F.array_sort(F.collect_list("i")).alias("items"))
    pairs = per_group.select(F.explode(F.expr(
        "flatten(transform(items, (a, n) -> transform(slice(items, n + 2, size(items)), b -> struct(a AS item_a, b AS item_b))))"
    )).alias("p")).select("p.*")
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("groups"))


def _ranked(best: DataFrame) -> DataFrame:
    order = [F.desc("groups"), F.asc("item_a"), F.asc("item_b")]
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
