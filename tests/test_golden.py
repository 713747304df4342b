"""Curated tables on small hand-built extracts with repeated keys, null keys and odd times."""

import datetime as dt

import pytest

from carelake.plans import silver

PATIENTS = [
    (1, 10, "F", "2000-03-01 00:00:00", None),
    (2, 10, "M", "2000-03-01 00:00:00", None),
    (3, 20, "M", "1850-06-01 00:00:00", "2150-06-11 07:00:00"),
    (4, 30, "F", "2101-01-02 00:00:00", None),
    (5, 40, "F", None, None),
    (6, 50, "M", "2050-01-01 00:00:00", None),
    (7, None, "F", "2060-01-01 00:00:00", None),
    (8, None, "M", "2061-01-01 00:00:00", None),
]
ADMISSIONS = [
    (1, 10, 100, "2018-03-01 23:59:00", "2018-03-02 00:01:00", 0),
    (2, 10, 100, "2018-03-01 23:59:00", "2018-03-09 00:00:00", 0),
    (3, 10, 101, "2018-03-02 00:01:00", "2018-03-02 23:59:00", 0),
    (4, 20, 200, "2150-06-01 08:00:00", "2150-06-11 07:00:00", 1),
    (5, 30, 200, "2150-06-01 08:00:00", "2150-06-11 07:00:00", 0),
    (6, 30, 300, "2101-01-01 12:00:00", "2100-12-30 12:00:00", 0),
    (7, 40, 400, "2120-01-01 00:00:00", None, 0),
    (8, 99, 900, "2130-01-01 00:00:00", "2130-01-02 00:00:00", 0),
    (9, None, 901, "2130-01-01 00:00:00", "2130-01-02 00:00:00", 0),
]
ICUSTAYS = [
    (1, 1000, "2150-06-01 09:00:00", "2150-06-03 09:00:00"),
    (2, 1000, "2150-06-01 09:00:00", "2150-06-04 09:00:00"),
    (3, 1001, "2120-01-01 01:00:00", None),
]
CODES = [(1, "0389", "Leading zero"), (2, "389", "No leading zero"), (3, "V30", "Letter code, quoted"),
         (4, "V30", "Repeat")]


@pytest.fixture(scope="module")
def frames(spark):
    return {
        "patients": spark.createDataFrame(PATIENTS, "ROW_ID long, SUBJECT_ID long, GENDER string, DOB string, DOD string"),
        "admissions": spark.createDataFrame(
            ADMISSIONS, "ROW_ID long, SUBJECT_ID long, HADM_ID long, ADMITTIME string, DISCHTIME string, "
                        "HOSPITAL_EXPIRE_FLAG string"),
        "icustays": spark.createDataFrame(ICUSTAYS, "ROW_ID long, ICUSTAY_ID long, INTIME string, OUTTIME string"),
        "codes": spark.createDataFrame(CODES, "ROW_ID long, ICD9_CODE string, SHORT_TITLE string"),
    }


def _row_ids(df):
    return sorted(r["row_id"] for r in df.collect())


def test_surviving_records(frames):
    assert _row_ids(silver.dim_patients(frames["patients"])) == [1, 3, 4, 5, 6, 7]
    assert _row_ids(silver.fact_icustays(frames["icustays"])) == [1, 3]
    assert _row_ids(silver.fact_admissions(frames["admissions"])) == [1, 3, 4, 6, 7, 8, 9]
    assert _row_ids(silver.dim_icd_diagnoses(frames["codes"])) == [1, 2, 3]
    assert _row_ids(silver.normalized_admissions(frames["admissions"])) == [1, 3, 4, 5, 6, 7, 8, 9]


def test_enriched_stay_and_age(frames):
    enriched = silver.fact_admissions_enriched(silver.fact_admissions(frames["admissions"]),
                                               silver.dim_patients(frames["patients"]))
    got = {r["hadm_id"]: (r["subject_id"], r["length_of_stay_days"], r["age"]) for r in enriched.collect()}
    assert got == {100: (10, 1, 17), 101: (10, 0, 18), 200: (20, 10, 299), 300: (30, -2, -1), 400: (40, None, None)}
    assert "row_id" not in enriched.columns
    assert enriched.columns[0] == "subject_id" and enriched.columns[-1] == "age"


def test_types_and_names(frames):
    pat = silver.dim_patients(frames["patients"])
    assert pat.columns == ["row_id", "subject_id", "gender", "dob", "dod"]
    assert dict(pat.dtypes)["dob"] == "date"
    adm = silver.normalized_admissions(frames["admissions"])
    assert dict(adm.dtypes)["hospital_expire_flag"] == "int"
    assert dict(adm.dtypes)["admittime"] == "timestamp_ntz"
    row = silver.fact_icustays(frames["icustays"]).filter("icustay_id = 1001").first()
    assert row["intime"] == dt.datetime(2120, 1, 1, 1, 0) and row["outtime"] is None


def test_codes_stay_text(frames):
    codes = sorted(r["icd9_code"] for r in silver.dim_icd_diagnoses(frames["codes"]).collect())
    assert codes == ["0389", "389", "V30"]
