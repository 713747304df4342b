"""Silver tables: typed, de-duplicated patients, ICU stays, admissions and diagnosis codes.

Each builder takes raw frames (upper-case names, times as text) and returns the curated frame.
Unknown columns pass through. Duplicates are resolved by keeping the lowest record id of each
natural key, which makes every table reproducible and lets the enriched table agree with the
stored patient and admission tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.clinical import age_years, stay_days
from carelake.functions.sqltext import age, day, stay, ts
from carelake.operators.columns import (
    cast_dates, cast_ints, cast_timestamps, drop_columns, lowercase_columns,
)
from carelake.operators.dedup import dedup_by_key, dedup_by_keys
from carelake.operators.joins import join_dimension
from carelake.session import work_dir
from carelake.sources.catalog import Target, create_layers, overwrite_table, read_table
from carelake.sources.extracts import read_extract


def dim_patients(patients: DataFrame, on_error: str = "null") -> DataFrame:
    """One row per subject_id (null is one value), lowest record id; dob and dod as dates."""
    one = dedup_by_key(lowercase_columns(patients), "subject_id")
    return cast_dates(one, ["dob", "dod"], on_error)


def fact_icustays(icustays: DataFrame, on_error: str = "null") -> DataFrame:
    """One row per icustay_id, lowest record id; intime and outtime as timestamps."""
    one = dedup_by_key(lowercase_columns(icustays), "icustay_id")
    return cast_timestamps(one, ["intime", "outtime"], on_error)


def fact_admissions(admissions: DataFrame, on_error: str = "null") -> DataFrame:
    """One row per hadm_id, lowest record id even across patients; admit/discharge as timestamps."""
    one = dedup_by_key(lowercase_columns(admissions), "hadm_id")
    return cast_timestamps(one, ["admittime", "dischtime"], on_error)


def fact_admissions_enriched(admissions_fact: DataFrame, patients_dim: DataFrame) -> DataFrame:
    """Admissions of known patients with patient attributes, stay length and age at admission.

    Columns: subject_id, the other admission columns, length_of_stay_days, the other patient
    columns, age. Both record ids are dropped so no name appears twice.
    """
    adm = drop_columns(admissions_fact, ["row_id"]).withColumn(
        "length_of_stay_days", stay_days("admittime", "dischtime"))
    joined = join_dimension(adm, patients_dim, ["subject_id"], drop=["row_id"])
    return joined.withColumn("age", age_years("dob", "admittime"))


def dim_icd_diagnoses(codes: DataFrame) -> DataFrame:
    """One row per exact code text (leading zeros, case and blanks matter), lowest record id."""
    return dedup_by_key(lowercase_columns(codes), "icd9_code")


def normalized_admissions(admissions: DataFrame, on_error: str = "null") -> DataFrame:
    """Lower-case names, typed times and death flag, one row per (subject_id, hadm_id)."""
    typed = cast_ints(cast_timestamps(lowercase_columns(admissions), ["admittime", "dischtime"], on_error),
                      ["hospital_expire_flag"], on_error)
    return dedup_by_keys(typed, ["subject_id", "hadm_id"])


def run_dim_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_patients(read_extract(spark, source_dir, "patients"))


def run_fact_icustays(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_icustays(read_extract(spark, source_dir, "icustays"))


def run_fact_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_admissions(read_extract(spark, source_dir, "admissions"))


def run_fact_admissions_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_admissions_enriched(run_fact_admissions(spark, source_dir), run_dim_patients(spark, source_dir))


def run_dim_icd_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_icd_diagnoses(read_extract(spark, source_dir, "d_icd_diagnoses"))


def run_normalized_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalized_admissions(read_extract(spark, source_dir, "admissions"))


def store_silver(table: DataFrame, name: str) -> DataFrame:
    """Write ``silver.<name>`` and return the stored table. Every run has files of its own, so readers
    of an earlier version aren't disturbed."""
    target = Target(root=work_dir(table.sparkSession, "silver-tables"))
    create_layers(table.sparkSession, target, ("silver",))
    overwrite_table(table, target.table("silver", name), path=target.location("silver", name))
    return read_table(table.sparkSession, target.table("silver", name))


def store_dim_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_silver(run_dim_patients(spark, source_dir), "dim_patients")


def store_fact_icustays(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_silver(run_fact_icustays(spark, source_dir), "fact_icustays")


def store_fact_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_silver(run_fact_admissions(spark, source_dir), "fact_admissions")


def store_fact_admissions_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_silver(run_fact_admissions_enriched(spark, source_dir), "fact_admissions_enriched")


def store_dim_icd_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_silver(run_dim_icd_diagnoses(spark, source_dir), "dim_icd_diagnoses")


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).
_FIRST_PATIENT = "SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY SUBJECT_ID ORDER BY ROW_ID) = 1"
_FIRST_ADMISSION = "SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1"

DIM_PATIENTS_SQL = f"""
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, GENDER AS gender, {day('DOB')} AS dob, {day('DOD')} AS dod,
       DOD_HOSP AS dod_hosp, DOD_SSN AS dod_ssn, EXPIRE_FLAG AS expire_flag
FROM ({_FIRST_PATIENT})
"""

FACT_ICUSTAYS_SQL = f"""
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, ICUSTAY_ID AS icustay_id,
       DBSOURCE AS dbsource, FIRST_CAREUNIT AS first_careunit, LAST_CAREUNIT AS last_careunit,
       FIRST_WARDID AS first_wardid, LAST_WARDID AS last_wardid, {ts('INTIME')} AS intime, {ts('OUTTIME')} AS outtime
FROM icustays QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1
"""

_ADMISSION_REST = """DEATHTIME AS deathtime, ADMISSION_TYPE AS admission_type,
       ADMISSION_LOCATION AS admission_location, DISCHARGE_LOCATION AS discharge_location, INSURANCE AS insurance,
       LANGUAGE AS language, MARITAL_STATUS AS marital_status, ETHNICITY AS ethnicity, EDREGTIME AS edregtime,
       EDOUTTIME AS edouttime, DIAGNOSIS AS diagnosis"""

FACT_ADMISSIONS_SQL = f"""
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, {ts('ADMITTIME')} AS admittime,
       {ts('DISCHTIME')} AS dischtime, {_ADMISSION_REST},
       HOSPITAL_EXPIRE_FLAG AS hospital_expire_flag, HAS_CHARTEVENTS_DATA AS has_chartevents_data
FROM ({_FIRST_ADMISSION})
"""

FACT_ADMISSIONS_ENRICHED_SQL = f"""
WITH a AS ({FACT_ADMISSIONS_SQL}), p AS ({DIM_PATIENTS_SQL})
SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location,
       a.discharge_location, a.insurance, a.language, a.marital_status, a.ethnicity, a.edregtime, a.edouttime,
       a.diagnosis, a.hospital_expire_flag, a.has_chartevents_data,
       {stay('a.admittime', 'a.dischtime')} AS length_of_stay_days,
       p.gender, p.dob, p.dod, p.dod_hosp, p.dod_ssn, p.expire_flag,
       {age('p.dob', 'a.admittime')} AS age
FROM a JOIN p ON a.subject_id = p.subject_id
"""

DIM_ICD_DIAGNOSES_SQL = """
SELECT ROW_ID AS row_id, ICD9_CODE AS icd9_code, SHORT_TITLE AS short_title, LONG_TITLE AS long_title
FROM d_icd_diagnoses QUALIFY row_number() OVER (PARTITION BY ICD9_CODE ORDER BY ROW_ID) = 1
"""

NORMALIZED_ADMISSIONS_SQL = f"""
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, {ts('ADMITTIME')} AS admittime,
       {ts('DISCHTIME')} AS dischtime, {_ADMISSION_REST},
       CAST(HOSPITAL_EXPIRE_FLAG AS INTEGER) AS hospital_expire_flag, HAS_CHARTEVENTS_DATA AS has_chartevents_data
FROM admissions QUALIFY row_number() OVER (PARTITION BY SUBJECT_ID, HADM_ID ORDER BY ROW_ID) = 1
"""
