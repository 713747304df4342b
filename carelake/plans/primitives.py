"""Single-operator jobs over the raw extracts: each applies one reusable step to a whole table.

They are the smallest runnable units of the library and show each operator's behaviour on real
extracts: renaming, dropping, typed conversion, de-duplication, dimension joins, stay length and
age arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import age_years, stay_days
from carelake.functions.parsing import parse_date, parse_timestamp
from carelake.functions.sqltext import age, day, stay, ts
from carelake.operators.columns import (
    cast_dates, cast_ints, cast_timestamps, drop_columns, lowercase_columns,
)
from carelake.operators.dedup import dedup_by_key, dedup_by_keys
from carelake.operators.joins import join_dimension
from carelake.sources.extracts import read_extract

ADMISSION_TIME_COLUMNS = ["admittime", "dischtime", "deathtime", "edregtime", "edouttime"]
PATIENT_DATE_COLUMNS = ["dob", "dod", "dod_hosp", "dod_ssn"]


def run_lowercase_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICU stay records with every column name lower-cased."""
    return lowercase_columns(read_extract(spark, source_dir, "icustays"))


def run_cast_timestamps(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Admission time text columns as timestamps (malformed text null, or a failure)."""
    adm = lowercase_columns(read_extract(spark, source_dir, "admissions"))
    return cast_timestamps(adm.select("row_id", *ADMISSION_TIME_COLUMNS), ADMISSION_TIME_COLUMNS, on_error)


def run_cast_dates(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Patient birth and death text columns as dates."""
    pat = lowercase_columns(read_extract(spark, source_dir, "patients"))
    return cast_dates(pat.select("row_id", *PATIENT_DATE_COLUMNS), PATIENT_DATE_COLUMNS, on_error)


def run_cast_ints(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Lab result text as a 32-bit integer where it is one."""
    lab = read_extract(spark, source_dir, "labevents")
    typed = cast_ints(lab.select(F.col("ROW_ID").alias("row_id"), F.col("VALUE").alias("value_int")),
                      ["value_int"], on_error)
    return typed


def run_drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions without the record id, as before joining to patients; absent names ignored."""
    return drop_columns(read_extract(spark, source_dir, "admissions"), ["ROW_ID", "NO_SUCH_COLUMN"])


def run_join_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lab result of a known test with the test's label, fluid, category and code."""
    lab = read_extract(spark, source_dir, "labevents")
    items = read_extract(spark, source_dir, "d_labitems")
    return join_dimension(lab, items, ["ITEMID"], drop=["ROW_ID"])


def run_dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One lab row per record id: the lowest numeric value (nulls last), then the earliest time."""
    lab = read_extract(spark, source_dir, "labevents")
    return dedup_by_key(lab, "ROW_ID", [F.col("VALUENUM").asc_nulls_last(), F.col("CHARTTIME").asc()])


def run_dedup_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """One diagnosis row per (admission, sequence number), lowest record id."""
    return dedup_by_keys(read_extract(spark, source_dir, "diagnoses_icd"), ["HADM_ID", "SEQ_NUM"])


def run_stay_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-day length of stay of every admission record."""
    adm = read_extract(spark, source_dir, "admissions")
    return adm.select(F.col("ROW_ID").alias("row_id"), F.col("HADM_ID").alias("hadm_id"),
                      stay_days(parse_timestamp("ADMITTIME"), parse_timestamp("DISCHTIME")).alias("length_of_stay_days"))


def run_age_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age at death of every patient record in 365.25-day years, rounded down."""
    pat = read_extract(spark, source_dir, "patients")
    return pat.select(F.col("ROW_ID").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"),
                      age_years(parse_date("DOB"), parse_date("DOD")).alias("age_at_death"))


LOWERCASE_COLUMNS_SQL = """
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, ICUSTAY_ID AS icustay_id, DBSOURCE AS dbsource,
       FIRST_CAREUNIT AS first_careunit, LAST_CAREUNIT AS last_careunit, FIRST_WARDID AS first_wardid,
       LAST_WARDID AS last_wardid, INTIME AS intime, OUTTIME AS outtime
FROM icustays
"""

CAST_TIMESTAMPS_SQL = f"""
SELECT ROW_ID AS row_id, {ts('ADMITTIME')} AS admittime, {ts('DISCHTIME')} AS dischtime, {ts('DEATHTIME')} AS deathtime,
       {ts('EDREGTIME')} AS edregtime, {ts('EDOUTTIME')} AS edouttime
FROM admissions
"""

CAST_DATES_SQL = f"""
SELECT ROW_ID AS row_id, {day('DOB')} AS dob, {day('DOD')} AS dod, {day('DOD_HOSP')} AS dod_hosp, {day('DOD_SSN')} AS dod_ssn
FROM patients
"""

CAST_INTS_SQL = """
SELECT ROW_ID AS row_id,
       CASE WHEN regexp_full_match(VALUE, '[+-]?[0-9]+') THEN try_cast(VALUE AS INTEGER) END AS value_int
FROM labevents
"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (ROW_ID) FROM admissions"

JOIN_DIMENSION_SQL = """
SELECT l.*, d.LABEL, d.FLUID, d.CATEGORY, d.LOINC_CODE
FROM labevents l JOIN d_labitems d ON l.ITEMID = d.ITEMID
"""

DEDUP_BY_KEY_SQL = """
SELECT * FROM labevents
QUALIFY row_number() OVER (PARTITION BY ROW_ID ORDER BY VALUENUM ASC NULLS LAST, CHARTTIME) = 1
"""

DEDUP_BY_KEYS_SQL = """
SELECT * FROM diagnoses_icd
QUALIFY row_number() OVER (PARTITION BY HADM_ID, SEQ_NUM ORDER BY ROW_ID) = 1
"""

STAY_DAYS_SQL = f"""
SELECT ROW_ID AS row_id, HADM_ID AS hadm_id, {stay(ts('ADMITTIME'), ts('DISCHTIME'))} AS length_of_stay_days
FROM admissions
"""

AGE_YEARS_SQL = f"""
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, {age(day('DOB'), day('DOD'))} AS age_at_death
FROM patients
"""
