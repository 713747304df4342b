"""Ordered per-entity steps that stay balanced when one entity holds a large share of rows.

A window partitioned by entity sorts each entity's whole timeline in one task. Here rows are first
range-partitioned on (entity, order), so a very busy entity is split into several slices. Windows
run inside each slice, and what they need from earlier or later slices comes from a table with one
row per slice and entity. The result is the same as that of the plain window.

* :func:`gap_groups` numbers intervals into groups (ICU episodes, readmission chains).
* :func:`next_in_order` attaches the following row of the same entity (next admission).
* :func:`running_total` sums a column over an entity's rows so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpoint_dir

SLICE = "__slice"


def _sliced(df: DataFrame, entity: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` with the number of the range partition each row lies in.

    A reliable checkpoint pins the slices, so every later pass sees the same ones even if an
    executor is lost in between.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, entity, *order).withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _with_carry(rows: DataFrame, entity: str, summary: Column, carry: Column) -> DataFrame:
    """Add ``__carry``: ``carry``, a window over the ``__summary`` of the entity's slices."""
    carries = (rows.groupBy(SLICE, entity).agg(summary.alias("__summary"))
               .select(F.col(SLICE).alias("__s"), F.col(entity).alias("__e"), carry.alias("__carry")))
    return rows.join(carries, (F.col(SLICE) == F.col("__s")) & F.col(entity).eqNullSafe(F.col("__e"))).drop("__s", "__e")


def gap_groups(df: DataFrame, entity: str, start: str, end: str, tie: str, gap_seconds: int,
               against: str = "max_end", partitions: int | None = None) -> DataFrame:
    """Add ``group_id`` (the ``tie`` of each group's first row) to each entity's intervals.

    Rows are taken by ``start``, ties by ``tie`` (an integer id). A row continues the current
    group when its start is at most ``gap_seconds`` after the reference end, else it opens a
    new group. The reference end is the latest end of all earlier rows of the entity
    (``against='max_end'``: overlapping stays merge) or the previous row's end
    (``against='previous_end'``). Rows need non-null entity, start and end.
    """
    if against not in ("max_end", "previous_end"):
        raise ValueError("against must be 'max_end' or 'previous_end'")
    place = F.struct(start, tie)
    inside = Window.partitionBy(SLICE, entity).orderBy(start, tie)
    earlier = Window.partitionBy(entity).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    rows = _sliced(df, entity, [start, tie], partitions)
    if against == "max_end":
        rows = _with_carry(rows, entity, F.max(end), F.max("__summary").over(earlier))
        before = F.greatest(F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1)), "__carry")
    else:
        rows = _with_carry(rows, entity, F.max_by(end, place), F.last("__summary").over(earlier))
        before = F.coalesce(F.lag(end).over(inside), "__carry")
    rows = rows.withColumn("__before", before).drop("__carry")
    opens = F.col("__before").isNull() | (F.col(start) > F.col("__before") + F.make_dt_interval(secs=F.lit(gap_seconds)))
    rows = rows.withColumn("__opened", F.last(F.when(opens, F.col(tie)), ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, 0)))
    rows = _with_carry(rows, entity, F.max_by("__opened", place), F.last("__summary", ignorenulls=True).over(earlier))
    return rows.select(*df.columns, F.coalesce("__opened", "__carry").cast("long").alias("group_id"))


def next_in_order(df: DataFrame, entity: str, start: str, tie: str, carry_columns: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``carry_columns`` c: the values of the entity's following row
    in (start, tie) order, or null for its last row and for rows without an entity."""
    values = F.struct(*carry_columns)
    slices = Window.partitionBy(entity).orderBy(SLICE)
    rows = _with_carry(_sliced(df, entity, [start, tie], partitions), entity,
                       F.min_by(values, F.struct(start, tie)), F.lead("__summary").over(slices))
    following = F.coalesce(F.lead(values).over(Window.partitionBy(SLICE, entity).orderBy(start, tie)), "__carry")
    rows = rows.withColumn("__next", F.when(F.col(entity).isNotNull(), following))
    return rows.select(*df.columns, *[F.col("__next")[c].alias(f"next_{c}") for c in carry_columns])


def running_total(df: DataFrame, entity: str, order: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``running_<value>``: the sum of ``value`` over the entity's rows up to and including
    each row in ``order`` (``order`` must be unique within an entity)."""
    earlier = Window.partitionBy(entity).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(SLICE, entity).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = _with_carry(_sliced(df, entity, [order], partitions), entity, F.sum(value), F.sum("__summary").over(earlier))
    total = F.sum(value).over(inside) + F.coalesce("__carry", F.lit(0))
    return rows.select(*df.columns, total.cast("long").alias(f"running_{value}"))
