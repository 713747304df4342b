"""De-duplication by key.

Raw deliveries repeat rows (same record id, same values) and re-send records (new record id,
existing natural key). ``drop_exact_repeats`` removes the first kind by sorting, in bounded memory;
``dedup_by_keys`` resolves the second kind deterministically by keeping the first row of each
key under an ordering (by default the lowest record id).

The ordered form is a ``row_number() == 1`` filter. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one row per key:
a key holding a third of all rows costs one row per task on the wire, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_ID = "row_id"


def _record_id(df: DataFrame) -> str | None:
    for c in df.columns:
        if c.lower() == RECORD_ID:
            return c
    return None


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row. Where equal record ids imply equal rows, one row per record id.

    Prune columns before calling: the shuffle key is the whole row. Nearly all rows differ, so a hash
    table of them would fill a task's memory before the shuffle without saving any; sorted rows can spill.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    marker = "__earlier_copy"
    window = Window.partitionBy(*columns).orderBy(columns[0])
    return df.withColumn(marker, F.lag(F.lit(True)).over(window)).filter(F.col(marker).isNull()).drop(marker)


def dedup_by_keys(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per combination of ``keys`` (null is a value), the first under ``order_by``.

    Without ``order_by`` the lowest record id wins when the frame has a ``row_id`` column;
    otherwise an arbitrary row survives. ``order_by`` should be unique within each key for the
    result to be independent of partitioning.
    """
    key_cols = [F.col(f"`{k}`") for k in keys]
    if order_by is None:
        rid = _record_id(df)
        if rid is None:
            return df.dropDuplicates(list(keys))
        order_by = [F.col(f"`{rid}`").asc()]
    marker = "__first_in_key"
    window = Window.partitionBy(*key_cols).orderBy(*order_by)
    return (df.withColumn(marker, F.row_number().over(window))
              .filter(F.col(marker) == 1)
              .drop(marker))


def dedup_by_key(df: DataFrame, key: str, order_by: Sequence[Column] | None = None) -> DataFrame:
    """:func:`dedup_by_keys` with a single key column."""
    return dedup_by_keys(df, [key], order_by)
