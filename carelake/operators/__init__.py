"""Reusable DataFrame -> DataFrame steps."""

from carelake.operators.columns import (
    cast_dates, cast_ints, cast_timestamps, drop_columns, lowercase_columns, resolve_column,
)
from carelake.operators.dedup import dedup_by_key, dedup_by_keys, drop_exact_repeats
from carelake.operators.joins import attribute_to_interval, join_dimension
from carelake.operators.sessions import gap_groups
from carelake.operators.sampling import stratified_sample
from carelake.operators.topk import rank_top, top_cooccurring_pairs

__all__ = [
    "cast_dates", "cast_ints", "cast_timestamps", "drop_columns", "lowercase_columns",
    "resolve_column", "dedup_by_key", "dedup_by_keys", "drop_exact_repeats",
    "attribute_to_interval", "join_dimension", "gap_groups", "stratified_sample",
    "rank_top", "top_cooccurring_pairs",
]
