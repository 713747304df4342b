"""One time-ordered history per patient of admissions, ICU stays, lab results and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_date
from carelake.functions.sqltext import day, ts
from carelake.operators.sessions import running_total
from carelake.plans.labs import lab_records
from carelake.plans.silver import fact_admissions, fact_icustays, store_silver
from carelake.sources.extracts import read_extract

# Events of one moment follow each other in this order.
EVENT_TYPES = ("admit", "icu_in", "lab", "note", "icu_out", "discharge")


def patient_timeline(admissions_fact: DataFrame, stays: DataFrame, lab: DataFrame, notes: DataFrame) -> DataFrame:
    """Every event with its ``position`` (from 1) in the patient's history.

    Events without a patient or a time are left out. Positions are counted in range slices of the
    ordered events, so a patient with very many of them is spread over tasks.
    """
    def events(rows: DataFrame, kind: str, time, event_id: str) -> DataFrame:
        place = F.struct(time.alias("event_time"), F.lit(EVENT_TYPES.index(kind)).alias("type"), F.col(event_id).cast("long").alias("event_id"))
        return rows.where(F.col("subject_id").isNotNull() & time.isNotNull()).select(F.col("subject_id").alias("subject_id"), place.alias("place"))

    notes = notes.select("ROW_ID", "SUBJECT_ID", F.coalesce("CHARTTIME", parse_date("CHARTDATE").cast("timestamp_ntz")).alias("time")).distinct()
    parts = [
        events(admissions_fact, "admit", F.col("admittime"), "hadm_id"),
        events(stays, "icu_in", F.col("intime"), "icustay_id"),
        events(lab_records(lab, "SUBJECT_ID", "CHARTTIME"), "lab", F.col("CHARTTIME"), "ROW_ID"),
        events(notes, "note", F.col("time"), "ROW_ID"),
        events(stays, "icu_out", F.col("outtime"), "icustay_id"),
        events(admissions_fact, "discharge", F.col("dischtime"), "hadm_id"),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = running_total(union.withColumn("one", F.lit(1)), "subject_id", "place", "one")
    kind = F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("place.type") + 1)
    return counted.select("subject_id", F.col("running_one").alias("position"), "place.event_time", kind.alias("event_type"), "place.event_id")


def store_patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``silver.patient_timeline`` and return the stored table."""
    return store_silver(patient_timeline(
        fact_admissions(read_extract(spark, source_dir, "admissions")), fact_icustays(read_extract(spark, source_dir, "icustays")),
        read_extract(spark, source_dir, "labevents"), read_extract(spark, source_dir, "noteevents")), "patient_timeline")


PATIENT_TIMELINE_SQL = f"""
WITH a AS (SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1),
i AS (SELECT * FROM icustays QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1),
e AS (SELECT SUBJECT_ID AS subject_id, {ts('ADMITTIME')} AS event_time, 1 AS k, 'admit' AS event_type, HADM_ID AS event_id FROM a
      UNION ALL SELECT SUBJECT_ID, {ts('INTIME')}, 2, 'icu_in', ICUSTAY_ID FROM i
      UNION ALL SELECT DISTINCT SUBJECT_ID, CHARTTIME, 3, 'lab', ROW_ID FROM labevents
      UNION ALL SELECT DISTINCT SUBJECT_ID, coalesce(CHARTTIME, {day('CHARTDATE')}::TIMESTAMP), 4, 'note', ROW_ID FROM noteevents
      UNION ALL SELECT SUBJECT_ID, {ts('OUTTIME')}, 5, 'icu_out', ICUSTAY_ID FROM i
      UNION ALL SELECT SUBJECT_ID, {ts('DISCHTIME')}, 6, 'discharge', HADM_ID FROM a)
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY event_time, k, event_id) AS position,
       event_time, event_type, event_id
FROM e WHERE subject_id IS NOT NULL AND event_time IS NOT NULL
"""
