"""Admission reports: readmissions, chains, monthly volumes, stay length, mortality, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import age_band, seconds_between, stay_days
from carelake.functions.sqltext import age, day, stay, ts
from carelake.operators.sessions import gap_groups, next_in_order
from carelake.plans.silver import (
    dim_patients, fact_admissions, fact_admissions_enriched, fact_icustays,
)
from carelake.sources.extracts import read_extract

READMISSION_DAYS = 30
CHAIN_GAP_SECONDS = READMISSION_DAYS * 86400


def readmissions_30d(admissions_fact: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Each admission with the patient's next admission and whether it began within ``days``."""
    base = (admissions_fact.filter(F.col("subject_id").isNotNull() & F.col("admittime").isNotNull())
            .select("hadm_id", "subject_id", "admittime", "dischtime"))
    nxt = next_in_order(base, "subject_id", "admittime", "hadm_id", ["hadm_id", "admittime"])
    gap = seconds_between("dischtime", "next_admittime") / 86400.0
    return nxt.select("hadm_id", "subject_id", "next_hadm_id", gap.alias("gap_days"),
                      F.coalesce(gap <= days, F.lit(False)).alias("readmit_30d"))


def admission_chains(admissions_fact: DataFrame, gap_seconds: int = CHAIN_GAP_SECONDS) -> DataFrame:
    """Readmission chains: an admission continues a chain if it starts within the gap of the
    previous admission's discharge."""
    base = (admissions_fact.filter(F.col("subject_id").isNotNull() & F.col("admittime").isNotNull()
                                   & F.col("dischtime").isNotNull())
            .select("subject_id", "hadm_id", "admittime", "dischtime"))
    grouped = gap_groups(base, "subject_id", "admittime", "dischtime", "hadm_id", gap_seconds,
                         against="previous_end")
    order_key = F.struct("admittime", "hadm_id")
    return (grouped.groupBy("subject_id", F.col("group_id").alias("first_hadm_id"))
                   .agg(F.count("*").alias("admissions"), F.min("admittime").alias("chain_start"),
                        F.max_by("dischtime", order_key).alias("chain_end")))


def admissions_monthly(admissions_fact: DataFrame) -> DataFrame:
    base = admissions_fact.filter(F.col("admittime").isNotNull())
    return (base.groupBy(F.date_format("admittime", "yyyy-MM").alias("month"))
                .agg(F.count("*").alias("admissions"),
                     F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"),
                     F.countDistinct("subject_id").alias("patients")))


def los_by_admission_type(admissions_fact: DataFrame) -> DataFrame:
    typed = admissions_fact.select(F.upper(F.trim("admission_type")).alias("admission_type"),
                                   stay_days("admittime", "dischtime").alias("los"))
    return typed.groupBy("admission_type").agg(
        F.count("*").alias("admissions"), F.count("los").alias("with_stay"),
        F.avg("los").alias("mean_los_days"), F.max("los").alias("max_los_days"),
        F.count_if(F.col("los") < 0).alias("negative_stays"))


def mortality_by_age_band(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(age_band("age").alias("age_band"))
                    .agg(F.count("*").alias("admissions"),
                         F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
                    .withColumn("death_rate", F.col("deaths") / F.col("admissions")))


def patient_summary(patients_dim: DataFrame, admissions_fact: DataFrame, stays: DataFrame) -> DataFrame:
    per_patient = admissions_fact.groupBy("subject_id").agg(
        F.count("*").alias("admissions"), F.min("admittime").alias("first_admit"),
        F.max("dischtime").alias("last_discharge"),
        F.sum(stay_days("admittime", "dischtime")).alias("total_los_days"),
        F.max(F.col("hospital_expire_flag") == 1).alias("died"))
    icu = stays.groupBy("subject_id").agg(F.count("*").alias("icu_stays"))
    people = patients_dim.filter(F.col("subject_id").isNotNull()).select("subject_id")
    return (people.join(per_patient, "subject_id", "left").join(icu, "subject_id", "left")
            .select("subject_id", F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
                    F.coalesce("icu_stays", F.lit(0)).cast("bigint").alias("icu_stays"),
                    "first_admit", "last_discharge",
                    F.coalesce("total_los_days", F.lit(0)).cast("bigint").alias("total_los_days"),
                    F.coalesce("died", F.lit(False)).alias("died_in_hospital")))


def orphan_admissions(admissions_fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions the enriched table loses: null subject, or a subject absent from patients."""
    known = patients.select(F.col("SUBJECT_ID").alias("subject_id")).filter(F.col("subject_id").isNotNull())
    lost = admissions_fact.select("hadm_id", "subject_id").join(known.distinct(), "subject_id", "left_anti")
    reason = F.when(F.col("subject_id").isNull(), "null_subject").otherwise("unknown_subject")
    return lost.select("hadm_id", "subject_id", reason.alias("reason"))


def _fact(spark, source_dir):
    return fact_admissions(read_extract(spark, source_dir, "admissions"))


def run_readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return readmissions_30d(_fact(spark, source_dir))


def run_admission_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return admission_chains(_fact(spark, source_dir))


def run_admissions_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return admissions_monthly(_fact(spark, source_dir))


def run_los_by_admission_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return los_by_admission_type(_fact(spark, source_dir))


def run_mortality_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    pat = dim_patients(read_extract(spark, source_dir, "patients"))
    return mortality_by_age_band(fact_admissions_enriched(_fact(spark, source_dir), pat))


def run_patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_summary(dim_patients(read_extract(spark, source_dir, "patients")), _fact(spark, source_dir),
                           fact_icustays(read_extract(spark, source_dir, "icustays")))


def run_orphan_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_admissions(_fact(spark, source_dir), read_extract(spark, source_dir, "patients"))


_FACT = f"""(SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, {ts('ADMITTIME')} AS admittime,
       {ts('DISCHTIME')} AS dischtime, ADMISSION_TYPE AS admission_type, HOSPITAL_EXPIRE_FLAG AS hospital_expire_flag
FROM admissions QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1)"""

READMISSIONS_30D_SQL = f"""
WITH a AS (SELECT * FROM {_FACT} WHERE subject_id IS NOT NULL AND admittime IS NOT NULL),
n AS (SELECT *, lead(hadm_id) OVER w AS next_hadm_id, lead(admittime) OVER w AS next_admit FROM a
      WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id))
SELECT hadm_id, subject_id, next_hadm_id, date_diff('second', dischtime, next_admit) / 86400.0 AS gap_days,
       coalesce(date_diff('second', dischtime, next_admit) / 86400.0 <= 30, false) AS readmit_30d
FROM n
"""

ADMISSION_CHAINS_SQL = f"""
WITH a AS (SELECT * FROM {_FACT} WHERE subject_id IS NOT NULL AND admittime IS NOT NULL AND dischtime IS NOT NULL),
f AS (SELECT *, lag(dischtime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev_end FROM a),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR date_diff('second', prev_end, admittime) > 2592000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT subject_id, arg_min(hadm_id, (admittime, hadm_id)) AS first_hadm_id, count(*) AS admissions,
       min(admittime) AS chain_start, arg_max(dischtime, (admittime, hadm_id)) AS chain_end
FROM g GROUP BY subject_id, grp
"""

ADMISSIONS_MONTHLY_SQL = f"""
SELECT strftime(admittime, '%Y-%m') AS month, count(*) AS admissions,
       count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths, count(DISTINCT subject_id) AS patients
FROM {_FACT} WHERE admittime IS NOT NULL GROUP BY 1
"""

LOS_BY_ADMISSION_TYPE_SQL = f"""
WITH a AS (SELECT upper(trim(admission_type)) AS admission_type, {stay('admittime', 'dischtime')} AS los FROM {_FACT})
SELECT admission_type, count(*) AS admissions, count(los) AS with_stay, avg(los) AS mean_los_days,
       max(los) AS max_los_days, count(*) FILTER (WHERE los < 0) AS negative_stays
FROM a GROUP BY 1
"""

_PATIENT_DOB = f"""(SELECT SUBJECT_ID AS subject_id, {day('DOB')} AS dob FROM patients
QUALIFY row_number() OVER (PARTITION BY SUBJECT_ID ORDER BY ROW_ID) = 1)"""

MORTALITY_BY_AGE_BAND_SQL = f"""
WITH e AS (SELECT a.hospital_expire_flag, {age('p.dob', 'a.admittime')} AS age
           FROM {_FACT} a JOIN {_PATIENT_DOB} p ON a.subject_id = p.subject_id),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 44 THEN '18-44'
                     WHEN age <= 64 THEN '45-64' WHEN age <= 89 THEN '65-89' ELSE '90+' END AS age_band FROM e)
SELECT age_band, count(*) AS admissions, count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths,
       (count(*) FILTER (WHERE hospital_expire_flag = 1))::DOUBLE / count(*) AS death_rate
FROM b GROUP BY 1
"""

PATIENT_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT SUBJECT_ID AS subject_id FROM patients WHERE SUBJECT_ID IS NOT NULL),
a AS (SELECT subject_id, count(*) AS admissions, min(admittime) AS first_admit, max(dischtime) AS last_discharge,
             sum({stay('admittime', 'dischtime')}) AS total_los_days, bool_or(hospital_expire_flag = 1) AS died
      FROM {_FACT} GROUP BY 1),
i AS (SELECT subject_id, count(*) AS icu_stays FROM (SELECT SUBJECT_ID AS subject_id FROM icustays
      QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1) GROUP BY 1)
SELECT p.subject_id, coalesce(a.admissions, 0) AS admissions, coalesce(i.icu_stays, 0) AS icu_stays,
       a.first_admit, a.last_discharge, CAST(coalesce(a.total_los_days, 0) AS BIGINT) AS total_los_days,
       coalesce(a.died, false) AS died_in_hospital
FROM p LEFT JOIN a ON a.subject_id = p.subject_id LEFT JOIN i ON i.subject_id = p.subject_id
"""

ORPHAN_ADMISSIONS_SQL = f"""
SELECT hadm_id, subject_id, CASE WHEN subject_id IS NULL THEN 'null_subject' ELSE 'unknown_subject' END AS reason
FROM {_FACT} WHERE subject_id IS NULL
   OR subject_id NOT IN (SELECT SUBJECT_ID FROM patients WHERE SUBJECT_ID IS NOT NULL)
"""


# Share of each admission-type stratum drawn for review, and the default seed.
REVIEW_FRACTION = 0.1
REVIEW_SEED = 20240


def admissions_stratified_sample(admissions_fact: DataFrame, fraction: float = REVIEW_FRACTION,
                                 seed: int = REVIEW_SEED) -> DataFrame:
    from carelake.operators.sampling import stratified_sample

    return stratified_sample(admissions_fact, F.upper(F.trim("admission_type")), ["hadm_id"], fraction, seed)


def run_admissions_stratified_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return admissions_stratified_sample(_fact(spark, source_dir))
