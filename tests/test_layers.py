"""Layer loads on tiny deliveries made here: the full default manifest, repeat runs, missing input."""

import os
import tempfile

import pytest

from carelake.plans import layers
from carelake.sources.catalog import Target
from carelake.sources.csv import infer_types

# Made-up two-row extracts; the four files the silver load reads carry the columns it needs.
SILVER_FILES = {
    "PATIENTS.csv": "ROW_ID,SUBJECT_ID,GENDER,DOB,DOD\n1,10,F,2000-03-01 00:00:00,\n2,10,M,2000-03-01 00:00:00,\n",
    "ADMISSIONS.csv": "ROW_ID,SUBJECT_ID,HADM_ID,ADMITTIME,DISCHTIME,HOSPITAL_EXPIRE_FLAG\n"
                      "1,10,100,2018-03-01 23:59:00,2018-03-02 00:01:00,0\n2,99,900,2130-01-01 00:00:00,,1\n",
    "ICUSTAYS.csv": "ROW_ID,ICUSTAY_ID,INTIME,OUTTIME\n1,1000,2150-06-01 09:00:00,2150-06-03 09:00:00\n",
    "D_ICD_DIAGNOSES.csv": 'ROW_ID,ICD9_CODE,SHORT_TITLE\n1,0389,"Leading, zero"\n2,V30,Letter\n',
}


@pytest.fixture(scope="module")
def raw_dir():
    folder = tempfile.mkdtemp(prefix="carelake-raw-")
    for name in layers.DEFAULT_MANIFEST:
        text = SILVER_FILES.get(name, "row_id,value\n1,a\n2,b\n")
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    return folder


def test_default_manifest_loads_every_file_twice_the_same(spark, raw_dir):
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_full", silver="s_full", gold="g_full")
    first = {r["table"]: r["rows"] for r in layers.load_bronze(spark, raw_dir, target).collect()}
    assert len(first) == 26
    assert first["spark_catalog.b_full.d_icd_diagnoses_raw"] == 2
    second = {r["table"]: r["rows"] for r in layers.load_bronze(spark, raw_dir, target).collect()}
    assert first == second
    assert spark.catalog.databaseExists("spark_catalog.g_full")
    written = {r["table"]: r["rows"] for r in layers.load_silver(spark, target).collect()}
    assert written == {"spark_catalog.s_full.dim_patients": 1, "spark_catalog.s_full.fact_icustays": 1,
                       "spark_catalog.s_full.fact_admissions": 2, "spark_catalog.s_full.fact_admissions_enriched": 1,
                       "spark_catalog.s_full.dim_icd_diagnoses": 2}
    codes = sorted(r["icd9_code"] for r in spark.table("spark_catalog.s_full.dim_icd_diagnoses").collect())
    assert codes == ["0389", "V30"]


def test_silver_load_writes_nothing_without_bronze(spark):
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_none", silver="s_none", gold="g_none")
    with pytest.raises(FileNotFoundError):
        layers.load_silver(spark, target)
    assert not spark.catalog.databaseExists("spark_catalog.s_none")


def test_external_raw_table_is_registered_when_a_location_is_given(spark, raw_dir):
    root = tempfile.mkdtemp(prefix="carelake-lake-")
    spark.createDataFrame([(1, "x")], "id long, v string").write.parquet(f"{root}/external")
    target = Target(root=root, bronze="b_ext", silver="s_ext", gold="g_ext")
    layers.load_bronze(spark, raw_dir, target, ["PATIENTS.csv"], external_location=f"{root}/external")
    assert spark.table("spark_catalog.b_ext.raw_data").count() == 1


def test_bronze_table_can_be_stored_bucketed(spark, raw_dir):
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_bucket", silver="s_bucket", gold="g_bucket")
    layers.load_bronze(spark, raw_dir, target, ["LABEVENTS.csv"], bucketing={"LABEVENTS.csv": ("row_id", 4)})
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(
        "DESCRIBE TABLE EXTENDED spark_catalog.b_bucket.labevents_raw").collect()}
    assert detail.get("Num Buckets") == "4"
    assert spark.table("spark_catalog.b_bucket.labevents_raw").count() == 2


def test_declared_types_line_breaks_and_removed_columns(spark):
    raw = tempfile.mkdtemp(prefix="carelake-raw-")
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_decl", silver="s_decl", gold="g_decl")

    def deliver(text):
        with open(os.path.join(raw, "ADMISSIONS.csv"), "w", encoding="utf-8") as handle:
            handle.write(text)

    deliver('ROW_ID,CODE,DIAGNOSIS\n1,0389,"two\nlines"\n2,0042,one\n')
    layers.load_bronze(spark, raw, target, ["ADMISSIONS.csv"], types={"ADMISSIONS.csv": {"ROW_ID": "bigint", "CODE": "string"}})
    table = spark.table("spark_catalog.b_decl.admissions_raw")
    assert table.dtypes == [("ROW_ID", "bigint"), ("CODE", "string"), ("DIAGNOSIS", "string")]
    assert sorted(map(tuple, table.collect())) == [(1, "0389", "two\nlines"), (2, "0042", "one")]
    deliver("ROW_ID,CODE\n1,0389\n")
    with pytest.raises(ValueError, match="DIAGNOSIS"):
        layers.load_bronze(spark, raw, target, ["ADMISSIONS.csv"])
    assert spark.table("spark_catalog.b_decl.admissions_raw").count() == 2


def test_resume_keeps_declared_types_and_buckets(spark):
    raw, root = tempfile.mkdtemp(prefix="carelake-raw-"), tempfile.mkdtemp(prefix="carelake-lake-")
    target = Target(root=root, bronze="b_again", silver="s_again", gold="g_again")

    def deliver(name, text):
        with open(os.path.join(raw, name), "w", encoding="utf-8") as handle:
            handle.write(text)

    deliver("CODES.csv", "ROW_ID;CODE\n1;0389\n2;389\n")
    deliver("ITEMS.csv", "ROW_ID,CODE\n1,0042\n")
    manifest = {"CODES.csv": layers.DeclaredFile({"CODE": "string", "ROW_ID": "bigint"}, ";", bucket_by=("ROW_ID", 2))}
    layers.load_bronze_declared(spark, raw, manifest, target)
    layers.load_bronze(spark, raw, target, ["ITEMS.csv"], types={"ITEMS.csv": {"CODE": "string"}})
    resume = lambda files: {r["table"].rsplit(".", 1)[1]: r["action"] for r in layers.resume_bronze(spark, raw, target, files).collect()}
    assert resume(["CODES.csv", "ITEMS.csv"]) == {"codes_raw": "kept", "items_raw": "kept"}
    deliver("CODES.csv", "ROW_ID;CODE\n1;0389\n2;389\n3;00\n")
    assert resume(["CODES.csv", "ITEMS.csv"]) == {"codes_raw": "loaded", "items_raw": "kept"}
    assert sorted(r.CODE for r in spark.table("spark_catalog.b_again.codes_raw").collect()) == ["00", "0389", "389"]
    detail = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED spark_catalog.b_again.codes_raw").collect()}
    assert detail["Num Buckets"] == "2"
    # A new declaration makes the table stale, and a value that doesn't fit leaves all tables as they are.
    deliver("ITEMS.csv", "ROW_ID,CODE\n1,12\n5,7\n")
    with pytest.raises(Exception, match="cannot parse column CODE: '12x'"):
        deliver("CODES.csv", "ROW_ID;CODE\n1;12x\n")
        layers.resume_bronze(spark, raw, target, {"ITEMS.csv": layers.DeclaredFile({"CODE": "int"}), "CODES.csv": layers.DeclaredFile({"CODE": "int"}, ";")})
    assert [r.CODE for r in spark.table("spark_catalog.b_again.items_raw").collect()] == ["0042"]
    with pytest.raises(Exception, match="cannot parse column CODE: '12x'"):
        deliver("CODES.csv", "ROW_ID,CODE\n1,12x\n")
        layers.load_bronze(spark, raw, target, ["ITEMS.csv", "CODES.csv"], types={"ITEMS.csv": {"CODE": "int"}, "CODES.csv": {"CODE": "int"}})
    assert spark.table("spark_catalog.b_again.items_raw").count() == 1 and spark.table("spark_catalog.b_again.codes_raw").count() == 3


def test_command_line_takes_a_manifest_and_an_external_location(spark, monkeypatch, capsys):
    import json

    from carelake import session

    raw, root = tempfile.mkdtemp(prefix="carelake-raw-"), tempfile.mkdtemp(prefix="carelake-lake-")
    for name, text in SILVER_FILES.items():
        with open(os.path.join(raw, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    declared = {name: {"columns": {c: "string" if c in ("ICD9_CODE", "DIAGNOSIS", "GENDER", "SHORT_TITLE") or c[-4:] == "TIME" or c[:2] == "DO" else "bigint"
                                   for c in text.split("\n")[0].split(",")}} for name, text in SILVER_FILES.items()}
    with open(f"{root}/manifest.json", "w", encoding="utf-8") as handle:
        json.dump(declared, handle)
    spark.range(3).write.parquet(f"{root}/external")
    monkeypatch.setattr(session, "build_session", lambda *a, **k: spark)
    options = ["--raw-dir", raw, "--root", f"{root}/lake", "--manifest", f"{root}/manifest.json", "--external-location", f"{root}/external"]
    assert layers.main(['{"STEP": "BRONZE_LOAD"}', *options]) == 0
    assert "d_icd_diagnoses_raw\tICD9_CODE\tstring\t2" in capsys.readouterr().out
    assert spark.table("spark_catalog.bronze.raw_data").count() == 3
    assert sorted(r[0] for r in spark.table("spark_catalog.bronze.d_icd_diagnoses_raw").select("ICD9_CODE").collect()) == ["0389", "V30"]


def test_types_come_from_some_rows_unless_a_later_value_needs_more(spark, monkeypatch):
    monkeypatch.setattr(layers, "FIRST_ROWS", 3)
    seen = []
    monkeypatch.setattr(layers, "infer_types", lambda text: seen.append(text.count()) or infer_types(text))
    folder = tempfile.mkdtemp(prefix="carelake-raw-")
    rows = [f"{i},{i}.5,2150-01-01 00:00:0{i},w{i}," for i in range(9)]
    for name, last in (("EVEN.csv", "9,9,2150-01-01 00:00:09,w,"), ("LATE.csv", "3000000000,1d,2150-02-30 00:00:00,w,7")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(["a,b,c,d,e", *rows, last, ""]))
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_some", silver="s_some", gold="g_some")
    layers.load_bronze(spark, folder, target, ["EVEN.csv"])
    assert seen == [3]
    layers.load_bronze(spark, folder, target, ["LATE.csv"])
    assert seen == [3, 3, 10]
    even, late = (spark.table(f"spark_catalog.b_some.{t}_raw") for t in ("even", "late"))
    assert [t for _, t in even.dtypes] == ["int", "double", "timestamp_ntz", "string", "string"]
    assert [t for _, t in late.dtypes] == ["bigint", "string", "string", "string", "int"]
    assert even.count() == late.count() == 10
    assert tuple(late.where("a = 3000000000").first()) == (3000000000, "1d", "2150-02-30 00:00:00", "w", 7)


def test_first_types_of_records_with_line_breaks_need_only_the_start_of_a_file(spark, monkeypatch):
    monkeypatch.setattr(layers, "FIRST_ROWS", 6)
    seen = []
    monkeypatch.setattr(layers, "infer_types", lambda text: seen.append(sorted(map(tuple, text.collect()))) or infer_types(text))
    folder = tempfile.mkdtemp(prefix="carelake-raw-")
    # Made-up notes; the sixth line lies in the third one, whose end must not be taken for other columns.
    notes = [f'"{i}","note\n,{i}","{i}.5"' for i in range(9)]
    with open(os.path.join(folder, "NOTES.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(['"id","text","score"', *notes, ""]))
    target = Target(root=tempfile.mkdtemp(prefix="carelake-lake-"), bronze="b_start", silver="s_start", gold="g_start")
    layers.load_bronze(spark, folder, target, ["NOTES.csv"])
    assert seen == [[("0", "note\n,0", "0.5"), ("1", "note\n,1", "1.5")]]
    stored = spark.table("spark_catalog.b_start.notes_raw")
    assert [t for _, t in stored.dtypes] == ["int", "string", "double"]
    assert sorted(map(tuple, stored.collect())) == [(i, f"note\n,{i}", i + 0.5) for i in range(9)]
