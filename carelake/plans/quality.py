"""Data-quality jobs: validation with a quarantine, key conflicts, repeat counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_timestamp
from carelake.functions.sqltext import ts
from carelake.session import work_dir
from carelake.sources.extracts import RAW_TABLES, read_extract

# Admission validation rules, in the order they are checked; a record is tagged with the first
# rule it breaks.
ADMISSION_RULES = ("null_subject", "unknown_subject", "bad_admittime", "bad_dischtime", "discharge_before_admit")

# Natural key of each raw table whose records can be re-sent.
NATURAL_KEYS = (("patients", "SUBJECT_ID"), ("admissions", "HADM_ID"), ("icustays", "ICUSTAY_ID"),
                ("d_icd_diagnoses", "ICD9_CODE"))


def tag_admissions(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every admission record with ``reason``: the first rule broken, or null when valid."""
    known = (patients.select(F.col("SUBJECT_ID").alias("__known")).filter(F.col("__known").isNotNull())
             .distinct())
    checked = admissions.join(known, admissions["SUBJECT_ID"] == known["__known"], "left")
    admit, disch = parse_timestamp("ADMITTIME"), parse_timestamp("DISCHTIME")
    reason = (F.when(F.col("SUBJECT_ID").isNull(), F.lit("null_subject"))
               .when(F.col("__known").isNull(), F.lit("unknown_subject"))
               .when(admit.isNull(), F.lit("bad_admittime"))
               .when(F.col("DISCHTIME").isNotNull() & disch.isNull(), F.lit("bad_dischtime"))
               .when(disch < admit, F.lit("discharge_before_admit")))
    return checked.withColumn("reason", reason).drop("__known")


def split_admissions(tagged: DataFrame, clean_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write valid records to the clean table and failing ones, whole, with their reason."""
    tagged.filter(F.col("reason").isNull()).drop("reason").write.format(fmt).mode("overwrite").save(clean_path)
    tagged.filter(F.col("reason").isNotNull()).write.format(fmt).mode("overwrite").save(quarantine_path)


def run_admissions_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag, split into clean and quarantine tables, and report (row_id, hadm_id, reason) from them."""
    tagged = tag_admissions(read_extract(spark, source_dir, "admissions"), read_extract(spark, source_dir, "patients"))
    base = work_dir(spark, "admissions-validation")
    split_admissions(tagged, f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").select("ROW_ID", "HADM_ID", F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{base}/quarantine").select("ROW_ID", "HADM_ID", "reason")
    return clean.unionByName(bad).select(F.col("ROW_ID").alias("row_id"), F.col("HADM_ID").alias("hadm_id"), "reason")


def key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys held by two or more distinct record ids, per table."""
    parts = []
    for name, key in NATURAL_KEYS:
        df = tables[name]
        conflicts = (df.filter(F.col(key).isNotNull())
                     .groupBy(F.col(key).cast("string").alias("key_value"))
                     .agg(F.countDistinct("ROW_ID").alias("records"), F.min("ROW_ID").alias("lowest_row_id"),
                          F.max("ROW_ID").alias("highest_row_id"))
                     .filter(F.col("records") >= 2)
                     .select(F.lit(name).alias("table_name"), "key_value", "records", "lowest_row_id", "highest_row_id"))
        parts.append(conflicts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeat_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct record ids of every raw table.

    One aggregation pass per table: rows are grouped on all columns (nulls equal), then the
    groups are summed, counted, and their record ids counted distinct.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("__copies"))
        parts.append(copies.agg(F.sum("__copies").cast("bigint").alias("row_count"),
                                F.count("*").alias("distinct_rows"),
                                F.countDistinct("ROW_ID").alias("distinct_row_ids"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "distinct_row_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_conflicts({name: read_extract(spark, source_dir, name) for name, _ in NATURAL_KEYS})


def run_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_report({name: read_extract(spark, source_dir, name) for name in RAW_TABLES})


ADMISSIONS_VALIDATION_SQL = f"""
SELECT a.ROW_ID AS row_id, a.HADM_ID AS hadm_id,
       CASE WHEN a.SUBJECT_ID IS NULL THEN 'null_subject'
            WHEN a.SUBJECT_ID NOT IN (SELECT SUBJECT_ID FROM patients WHERE SUBJECT_ID IS NOT NULL) THEN 'unknown_subject'
            WHEN {ts('a.ADMITTIME')} IS NULL THEN 'bad_admittime'
            WHEN a.DISCHTIME IS NOT NULL AND {ts('a.DISCHTIME')} IS NULL THEN 'bad_dischtime'
            WHEN {ts('a.DISCHTIME')} < {ts('a.ADMITTIME')} THEN 'discharge_before_admit' END AS reason
FROM admissions a
"""

KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(DISTINCT ROW_ID) AS records,
       min(ROW_ID) AS lowest_row_id, max(ROW_ID) AS highest_row_id
FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(DISTINCT ROW_ID) >= 2"""
    for t, k in NATURAL_KEYS)

REPEAT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(DISTINCT ROW_ID) FROM {t}) AS distinct_row_ids"""
    for t in RAW_TABLES)
