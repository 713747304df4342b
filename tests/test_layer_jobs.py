"""Declared loads, gold reports, patient erasure and the common data model, on stored tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from carelake.plans import admissions, icu, omop
from carelake.plans.erasure import PATIENT_TABLES, erase_patients
from carelake.plans.gold import load_gold
from carelake.plans.layers import DeclaredFile, load_bronze_declared, load_silver
from carelake.sources.catalog import Target, create_layers, overwrite_table
from carelake.sources.csv import write_csv
from carelake.sources.extracts import RAW_TABLES, read_extract
from tests.oracle import assert_matches_sql, assert_same_rows

GOLD_SQL = {
    "admissions_monthly": admissions.ADMISSIONS_MONTHLY_SQL, "los_by_admission_type": admissions.LOS_BY_ADMISSION_TYPE_SQL,
    "mortality_by_age_band": admissions.MORTALITY_BY_AGE_BAND_SQL, "readmissions_30d": admissions.READMISSIONS_30D_SQL,
    "patient_summary": admissions.PATIENT_SUMMARY_SQL, "icu_daily_census": icu.ICU_DAILY_CENSUS_SQL,
}


@pytest.fixture(scope="module")
def lake(spark, odd):
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_jobs", silver="s_jobs", gold="g_jobs", omop="o_jobs")
    create_layers(spark, target, ("bronze", "silver"))
    for t in RAW_TABLES:
        overwrite_table(read_extract(spark, odd, t), target.table("bronze", f"{t}_raw"), path=target.location("bronze", f"{t}_raw"))
    load_silver(spark, target)
    return target


def test_gold_reports_equal_the_reports_on_raw_extracts(spark, lake, odd):
    for _ in range(2):
        written = {r.table: r.rows for r in load_gold(spark, lake).collect()}
    assert set(written) == set(GOLD_SQL)
    for name, sql in GOLD_SQL.items():
        stored = spark.table(lake.table("gold", name))
        assert written[name] == stored.count() > 0
        assert_matches_sql(stored, sql, odd)


def test_gold_load_without_a_silver_table_writes_nothing(spark):
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), silver="s_absent", gold="g_absent")
    with pytest.raises(FileNotFoundError):
        load_gold(spark, target)
    assert not spark.catalog.databaseExists("spark_catalog.g_absent")


def test_erased_patients_leave_no_row_in_any_file(spark, lake, odd):
    # The list comes from a table that the job changes.
    listed = spark.table(lake.table("bronze", "patients_raw")).select(F.col("SUBJECT_ID").alias("subject_id")).where("subject_id % 10 = 0")
    ids = {r.subject_id for r in listed.collect()}
    overwrite_table(spark.table(lake.table("silver", "fact_admissions")).select("subject_id", "admittime"), lake.table("silver", "timeline"), path=lake.location("silver", "timeline"))
    load_gold(spark, lake)
    omop.load_omop(*(spark.table(lake.table("silver", t)) for t in ("dim_patients", "fact_admissions")),
                   *(read_extract(spark, odd, t) for t in ("diagnoses_icd", "labevents", "noteevents")), lake)
    report = {r.table: r for r in erase_patients(spark, listed, lake).collect()}
    for t in PATIENT_TABLES:
        raw = read_extract(spark, odd, t[:-4])
        left = raw.where(F.col("SUBJECT_ID").isNull() | ~F.col("SUBJECT_ID").isin(ids))
        files = spark.read.parquet(lake.location("bronze", t))
        assert (report[t].rows_before, report[t].rows_left) == (raw.count(), left.count())
        assert report[t].rows_left < report[t].rows_before
        assert_same_rows(files.collect(), left.collect())
    for t in ("dim_patients", "fact_icustays", "fact_admissions", "fact_admissions_enriched"):
        files = spark.read.parquet(lake.location("silver", t))
        assert files.where(F.col("subject_id").isin(ids)).count() == 0
        assert files.count() == report[t].rows_left
    for layer, owner in (("silver", "subject_id"), ("gold", "subject_id"), ("omop", "person_id")):
        tables = [r.tableName for r in spark.sql(f"SHOW TABLES IN {getattr(lake, layer)}").collect()]
        owned = [t for t in tables if owner in spark.table(lake.table(layer, t)).columns]
        assert owned and all(spark.read.parquet(lake.location(layer, t)).where(F.col(owner).isin(ids)).count() == 0 for t in owned)
    facts = spark.table(lake.table("silver", "fact_admissions"))
    assert_same_rows(spark.table(lake.table("gold", "readmissions_30d")).collect(), admissions.readmissions_30d(facts).collect())
    again = erase_patients(spark, spark.createDataFrame([(i,) for i in ids], "subject_id long"), lake).collect()
    assert all(r.rows_before == r.rows_left for r in again)


def test_declared_load_keeps_every_value(spark, odd):
    root = tempfile.mkdtemp(prefix="carelake-declared-")
    manifest = {}
    for n, t in enumerate(RAW_TABLES):
        rows = read_extract(spark, odd, t)
        write_csv(rows.select(*reversed(rows.columns)), f"{root}/raw/{t.upper()}.csv", ",;"[n % 2])
        manifest[f"{t.upper()}.csv"] = DeclaredFile({c: k.replace("timestamp_ntz", "timestamp") for c, k in rows.dtypes}, ",;"[n % 2])
    target = Target(root=f"{root}/lake", bronze="b_declared")
    load_bronze_declared(spark, f"{root}/raw", manifest, target)
    for t in RAW_TABLES:
        stored, rows = spark.table(target.table("bronze", f"{t}_raw")), read_extract(spark, odd, t)
        assert stored.dtypes == rows.dtypes
        empty_as_null = rows.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in rows.columns])
        assert_same_rows(stored.collect(), empty_as_null.collect())


def test_declared_load_checks_headers_before_it_writes(spark):
    root = tempfile.mkdtemp(prefix="carelake-declared-")
    write_csv(spark.createDataFrame([(1,)], "a int"), f"{root}/A.csv")
    target = Target(root=f"{root}/lake", bronze="b_header")
    for manifest in ({"A.csv": DeclaredFile({"a": "int", "b": "int"})}, {"A.csv": DeclaredFile({"a": "int"}), "B.csv": DeclaredFile({"a": "int"})}):
        with pytest.raises((ValueError, FileNotFoundError)):
            load_bronze_declared(spark, root, manifest, target)
    assert not spark.catalog.databaseExists("spark_catalog.b_header")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_data_model_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(omop.run_load_omop(spark, data_dir), omop.LOAD_OMOP_SQL, data_dir)


def test_common_data_model_keeps_source_codes(spark, odd):
    omop.run_load_omop(spark, odd)
    codes = {(r.ROW_ID, r.ICD9_CODE) for r in read_extract(spark, odd, "diagnoses_icd").collect()}
    stored = spark.table("spark_catalog.omop.condition_occurrence").collect()
    assert stored and all((r.condition_occurrence_id, r.condition_source_value) in codes and r.condition_concept_id == 0 for r in stored)
