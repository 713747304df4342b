"""Joins: many-to-one dimension lookup and attribution of events to containing intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.columns import drop_columns


def join_dimension(fact: DataFrame, dim: DataFrame, keys: Sequence[str],
                   drop: Sequence[str] = ("row_id",), how: str = "inner") -> DataFrame:
    """Attach dimension attributes to each fact row by equal ``keys``; each key appears once.

    Output columns: the fact columns in their order, then the dimension's non-key columns.

    ``drop`` names dimension columns removed first (the record id by default, which both sides
    carry). Any other non-key name present on both sides fails the job before it runs.

    No broadcast is forced: dimensions here grow with the data. Adaptive execution broadcasts
    the dimension only after measuring it below the broadcast threshold, and otherwise uses a
    sort-merge join whose skewed partitions (one key holding a large share of facts) it splits.
    """
    dim = drop_columns(dim, drop)
    key_set = {k.lower() for k in keys}
    fact_names = {c.lower() for c in fact.columns}
    clashes = sorted(c for c in dim.columns if c.lower() in fact_names and c.lower() not in key_set)
    if clashes:
        raise ValueError(f"columns present on both sides of the join: {clashes}")
    joined = fact.join(dim, list(keys), how)
    dim_rest = [c for c in dim.columns if c.lower() not in key_set]
    return joined.select(*[F.col(f"`{c}`") for c in fact.columns + dim_rest])


def attribute_to_interval(events: DataFrame, intervals: DataFrame, entity: str,
                          event_time: str, start: str, end: str,
                          keep: Sequence[str], rank_by: Sequence[Column]) -> DataFrame:
    """For each event, the best interval of the same entity with start <= event_time <= end.

    This is a range join. Instead of pairing every event of an entity with every interval of
    that entity (quadratic for busy entities), each interval is expanded into the calendar days
    it covers, and events join on (entity, day): an event meets only intervals open on its day.
    The expansion grows with total interval length, and a busy entity's events spread over
    many (entity, day) keys, which adaptive execution can split further when skewed.

    ``events`` must carry a column ``__event_key`` unique per event. The result has every event
    once, with the ``keep`` columns (named ``interval_<name>``) of the first matching interval
    under ``rank_by`` (expressions over those renamed columns), or nulls when none contains it.
    The pick-best window is clustered by (entity, day, event), which the join's partitioning
    already satisfies, so the whole operator costs the one join shuffle.
    """
    spans = (intervals
             .filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
             .select(F.col(entity).alias("__entity"),
                     F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("__day"),
                     F.col(start).alias("__start"), F.col(end).alias("__end"),
                     *[F.col(k).alias(f"interval_{k}") for k in keep]))
    probes = events.withColumn("__entity", F.col(entity)).withColumn("__day", F.to_date(event_time))
    joined = probes.join(
        spans,
        on=[probes["__entity"] == spans["__entity"], probes["__day"] == spans["__day"],
            spans["__start"] <= probes[event_time], probes[event_time] <= spans["__end"]],
        how="left",
    ).drop(spans["__entity"]).drop(spans["__day"])
    window = Window.partitionBy("__entity", "__day", "__event_key").orderBy(*rank_by)
    return (joined.withColumn("__rank", F.row_number().over(window))
                  .filter(F.col("__rank") == 1)
                  .drop("__rank", "__start", "__end", "__entity", "__day"))
