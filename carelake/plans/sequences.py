"""Courses of disease: diagnosis categories that follow one another over many patients' admissions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import icd_category, normalize_code
from carelake.plans.silver import fact_admissions
from carelake.session import checkpoint_dir
from carelake.sources.extracts import read_extract

MIN_SHARE, MIN_PATIENTS = 0.01, 2


def category_events(admissions_fact: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each patient's diagnosis categories with the time of the admission they were given in."""
    category = icd_category(normalize_code("ICD9_CODE"))
    found = diagnoses.select(F.col("HADM_ID").alias("hadm_id"), category.alias("category")).where("category != ''").distinct()
    timed = admissions_fact.where("subject_id IS NOT NULL AND admittime IS NOT NULL").select("hadm_id", "subject_id", F.col("admittime").alias("at"))
    return timed.join(found, "hadm_id").select("subject_id", "at", "category").distinct()


def frequent_sequences(events: DataFrame, min_share: float = MIN_SHARE, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Sequences of two or more categories, and the ``patients`` who have them in this order at rising times.

    Sequences grow by one category a pass. A patient's earliest end of a sequence is all that its longer
    forms need, so a pass keeps one row per patient and sequence. A sequence can only be frequent if it is so
    without its first category, which rules out most extensions before they are counted.
    """
    checkpoint_dir(events.sparkSession)
    events = events.checkpoint()
    needed = max(min_patients, math.ceil(round(min_share * events.select("subject_id").distinct().count(), 6)))

    def followed(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
        frequent = ends.groupBy("categories").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= needed).checkpoint()
        return frequent, ends.join(frequent.select("categories"), "categories", "left_semi").checkpoint()

    frequent, ends = followed(events.groupBy("subject_id", F.array("category").alias("categories")).agg(F.min("at").alias("end")))
    later = events.join(frequent.select(F.col("categories")[0].alias("category")), "category", "left_semi")
    found = frequent.limit(0)
    while not frequent.isEmpty():
        longer = ends.join(later, "subject_id").where("at > end").withColumn("tail", F.concat(F.slice("categories", 2, F.size("categories")), F.array("category")))
        longer = longer.join(frequent.select(F.col("categories").alias("tail")), "tail", "left_semi")
        frequent, ends = followed(longer.groupBy("subject_id", F.concat("categories", F.array("category")).alias("categories")).agg(F.min("at").alias("end")))
        found = found.unionByName(frequent)
    return found


def run_diagnosis_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of diagnosis categories that at least 1 % of patients follow."""
    admissions = fact_admissions(read_extract(spark, source_dir, "admissions"))
    return frequent_sequences(category_events(admissions, read_extract(spark, source_dir, "diagnoses_icd")))
