"""Streaming jobs over arriving lab result files.

All jobs read a landing folder as a file stream (oldest file first), keep their progress and
state in a checkpoint folder, and can be stopped and restarted from it. Sinks are either the
exactly-once file sink (append) or an idempotent per-batch merge into a key-bucketed table, so
a batch replayed after a failure leaves the same result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, TimestampNTZType

from carelake.functions.clinical import event_time, hour_start, is_abnormal
from carelake.plans.incremental import append_new_records, replace_by_key
from carelake.session import ensure_importable_on_workers

HOURLY_WATERMARK = "24 hours"
ALERT_WINDOW_MICROS = 24 * 3600 * 1_000_000
ALERT_MIN_EARLIER = 2


def lab_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """Arriving Parquet files under ``landing`` (a folder or glob), oldest first, at most
    ``files_per_batch`` files per micro-batch so a backlog is taken in bounded steps."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def ingest_to_bronze(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append every arriving row to the bronze file table, exactly once across restarts."""
    return _run(stream.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(availableNow=True).start())


def dedup_stream(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Store every record id once, however late its copies arrive.

    The sink is partitioned by chart year, which all copies of a record share, and serves as the
    memory: each micro-batch appends the records that its years don't hold yet. No state grows with
    the stream, no late row is lost, and a replayed batch appends nothing.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("chart_year", F.date_format("CHARTTIME", "yyyy"))
        append_new_records(batch.sparkSession, sink, dated, partition_by="chart_year")

    return _run(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def hourly_counts_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str,
                         watermark: str = HOURLY_WATERMARK) -> StreamingQuery:
    """Results per test and chart hour. Windows close when the watermark passes them; later rows
    are dropped. Each batch's updated windows replace their stored counts in the sink."""
    counts = (stream.withColumn("__event_time", event_time("CHARTTIME"))
              .withWatermark("__event_time", watermark)
              .groupBy(F.window("__event_time", "1 hour").alias("w"), F.col("ITEMID").alias("itemid"),
                       hour_start("CHARTTIME").alias("window_start"))
              .agg(F.count("*").alias("results"))
              .select("itemid", "window_start", "results"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(spark, sink, batch, ["itemid", "window_start"])

    return _run(counts.writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


ALERT_OUTPUT = StructType([StructField("subject_id", LongType()), StructField("alert_time", TimestampNTZType())])
ALERT_STATE = StructType([StructField("times", ArrayType(LongType())),
                          StructField("ids", ArrayType(LongType())),
                          StructField("alert", LongType())])


def earliest_alert(times_us, ids, min_earlier: int = ALERT_MIN_EARLIER, window_us: int = ALERT_WINDOW_MICROS):
    """Chart time (micros) of the first result with ``min_earlier`` earlier results in the window.

    Results are ordered by (time, record id); "earlier" means before in that order and no more
    than ``window_us`` before in time. Returns None when no result qualifies.
    """
    frame = pd.DataFrame({"t": times_us, "id": ids}).drop_duplicates("id").sort_values(["t", "id"])
    t = frame["t"].to_numpy()
    if len(t) <= min_earlier:
        return None
    first_in_window = t.searchsorted(t - window_us, side="left")
    earlier = pd.RangeIndex(len(t)).to_numpy() - first_in_window
    hits = (earlier >= min_earlier).nonzero()[0]
    return int(t[hits[0]]) if len(hits) else None


def _alert_step(key, batches, state):
    subject = key[0]
    if state.exists:
        times, ids, alert = state.get
        times, ids = list(times), list(ids)
    else:
        times, ids, alert = [], [], None
    for pdf in batches:
        times.extend(pdf["t"].astype("int64").tolist())
        ids.extend(pdf["ROW_ID"].astype("int64").tolist())
    candidate = earliest_alert(times, ids)
    changed = candidate is not None and (alert is None or candidate < alert)
    if changed:
        alert = candidate
    # Only results before the current alert can still move it earlier. No three of them share 24
    # hours, so the state holds at most about two results per day of the subject's history.
    keep = [i for i, t in enumerate(times) if alert is None or t < alert]
    times, ids = [times[i] for i in keep], [ids[i] for i in keep]
    state.update((times, ids, alert))
    if changed:
        yield pd.DataFrame({"subject_id": [subject], "alert_time": [pd.Timestamp(alert, unit="us")]})


def abnormal_alerts_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Alert per subject at the first abnormal result with two more in the 24 hours before it.

    A custom stateful operator (pandas, per subject): the state holds the current alert and
    the subject's abnormal results before it, which late results could complete to an earlier
    alert. Results count however late they arrive. An alert is emitted when
    first found and again only if a late result moves it earlier; the sink keeps one row per
    subject, so the final table is independent of arrival order.
    """
    ensure_importable_on_workers(spark)
    abnormal = (stream.filter(is_abnormal("FLAG"))
                .withColumn("__event_time", event_time("CHARTTIME"))
                .select("SUBJECT_ID", "ROW_ID", "__event_time", F.unix_micros("__event_time").alias("t")))
    alerts = abnormal.groupBy("SUBJECT_ID").applyInPandasWithState(
        _alert_step, ALERT_OUTPUT, ALERT_STATE, "update", GroupStateTimeout.NoTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        earliest = batch.groupBy("subject_id").agg(F.min("alert_time").alias("alert_time"))
        replace_by_key(spark, sink, earliest, ["subject_id"], keep="min_alert_time")

    return _run(alerts.writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
