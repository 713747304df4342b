"""Alerts for admissions whose required lab test wasn't taken in time, as admissions and results stream in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.columns import cast_timestamps, lowercase_columns
from carelake.plans.incremental import merge_lowest_record, path_exists, read_bucketed
from carelake.sources.versioned import create_versioned, read_versioned, replace_entities

ALERTS = "hadm_id long, subject_id long, due_time timestamp_ntz"
START, END = "0001-01-01", "9999-12-31"


@dataclass(frozen=True)
class OverdueTest:
    """A lab test that is due within ``hours`` of every admission, watched in a folder of its own.

    An alert is given once any result charted after the due time has arrived. It is withdrawn if a late record
    shows that the test was taken, or that the admission was another patient's. Each batch checks the admissions that
    it brings, those of patients it brings results of, and those that have just become due. A batch taken again after
    a failure changes nothing.
    """

    path: str
    item: int
    hours: int = 24

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Admissions that are overdue as far as is known: hadm_id, subject_id, due_time."""
        return read_versioned(spark, f"{self.path}/alerts", "hadm_id")

    def run(self, admissions: DataFrame, lab: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take all that has arrived in both streams of raw records since the last run."""
        spark = lab.sparkSession
        if not path_exists(spark, f"{self.path}/alerts/replaced"):
            create_versioned(spark.createDataFrame([], ALERTS), f"{self.path}/alerts", "hadm_id")
        records = lowercase_columns(admissions).select("row_id", "hadm_id", "subject_id", "admittime", F.lit(True).alias("admission"))
        results = lowercase_columns(lab).select("subject_id", "itemid", "charttime", F.lit(False).alias("admission"))
        query = (records.unionByName(results, allowMissingColumns=True).writeStream.foreachBatch(self._take)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def finish(self, spark: SparkSession) -> None:
        """Let every due time pass, once both streams have ended."""
        self._check(self._watched(spark).where(F.col("due_time") >= self._clock(spark)), F.lit(END).cast("timestamp_ntz"))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.where("admission").select("row_id", "hadm_id", "subject_id", "admittime")
        merge_lowest_record(spark, f"{self.path}/admissions", cast_timestamps(records, ["admittime"], "null"), "hadm_id")
        results = batch.where("NOT admission")
        taken = results.where(F.col("itemid") == self.item).select("subject_id", "charttime").distinct()
        taken.write.mode("overwrite").parquet(f"{self.path}/results/batch={batch_id}")
        results.agg(F.max("charttime").alias("latest")).write.mode("overwrite").parquet(f"{self.path}/clock/batch={batch_id}")
        now = self._clock(spark)
        became_due = F.col("due_time").between(self._clock(spark, batch_id), now)
        brought = records.select("hadm_id", F.lit(True).alias("brought")).distinct()
        tested = taken.select("subject_id", F.lit(True).alias("tested")).distinct()
        watched = self._watched(spark).join(brought, "hadm_id", "left").join(tested, "subject_id", "left")
        self._check(watched.where(F.col("brought") | F.col("tested") | became_due), now)

    def _watched(self, spark: SparkSession) -> DataFrame:
        """Every admission that has arrived; due_time is null if its time is unknown."""
        due = F.col("admittime") + F.make_dt_interval(hours=F.lit(self.hours))
        return read_bucketed(spark, f"{self.path}/admissions").select("hadm_id", "subject_id", "admittime", due.alias("due_time"))

    def _clock(self, spark: SparkSession, before_batch: int | None = None) -> Column:
        """The latest chart time that has arrived, or had before a batch."""
        clock = spark.read.schema("latest timestamp_ntz, batch long").parquet(f"{self.path}/clock")
        if before_batch is not None:
            clock = clock.where(F.col("batch") < before_batch)
        return F.lit(clock.agg(F.max("latest").cast("string")).first()[0] or START).cast("timestamp_ntz")

    def _check(self, admissions: DataFrame, now: Column) -> None:
        """Give or withdraw the alerts of some admissions. They meet results by patient and day."""
        spark = admissions.sparkSession
        admissions = admissions.select("hadm_id", "subject_id", "admittime", "due_time")
        results = spark.read.parquet(f"{self.path}/results").withColumn("day", F.to_date("charttime"))
        days = admissions.where("due_time IS NOT NULL").withColumn("day", F.explode(F.sequence(F.to_date("admittime"), F.to_date("due_time"))))
        served = days.join(results, ["subject_id", "day"]).where("charttime BETWEEN admittime AND due_time").select("hadm_id").distinct()
        overdue = admissions.where(F.col("due_time") < now).join(served, "hadm_id", "left_anti")
        replace_entities(spark, f"{self.path}/alerts", "hadm_id", admissions, overdue.select("hadm_id", "subject_id", "due_time"))
