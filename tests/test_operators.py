"""Operators on small hand-built frames: parsing, casts, renames, drops, joins, dedup, text."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carelake.functions.clinical import age_band, icd_category, lab_value_kind, normalize_code
from carelake.functions.text import count_occurrences, normalize_line_endings
from carelake.operators.columns import cast_dates, cast_ints, cast_timestamps, drop_columns, lowercase_columns
from carelake.operators.dedup import dedup_by_key, dedup_by_keys
from carelake.operators.joins import join_dimension


def test_timestamp_parsing_accepts_only_the_extract_format(spark):
    texts = ["2150-02-28 23:59:59", "2150-02-28", "2150-02-30 00:00:00", "2150-02-28 24:00:00",
             "2150-2-28 10:00:00", " 2150-02-28", "0005", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["t"] for r in cast_timestamps(df, ["t"], "null").collect()]
    assert got[:2] == [dt.datetime(2150, 2, 28, 23, 59, 59), dt.datetime(2150, 2, 28)]
    assert got[2:] == [None] * 8


def test_strict_cast_fails_naming_the_column(spark):
    df = spark.createDataFrame([("2150-01-01 00:00:00",), ("x",)], "admittime string")
    with pytest.raises(PySparkException, match="admittime"):
        cast_timestamps(df, ["ADMITTIME"]).collect()


def test_dates_and_ints(spark):
    df = spark.createDataFrame([("2100-02-29", "1.0"), ("2100-03-01 10:00:00", "+0042"), ("13/07/2123", "99999999999")],
                               "d string, i string")
    rows = cast_ints(cast_dates(df, ["d"], "null"), ["i"], "null").collect()
    assert [r["d"] for r in rows] == [None, dt.date(2100, 3, 1), None]
    assert [r["i"] for r in rows] == [None, 42, None]


def test_lowercase_and_drop(spark):
    df = spark.createDataFrame([(1, 2, 3)], "ROW_ID int, SUBJECT_ID int, Hadm_Id int")
    assert lowercase_columns(df).columns == ["row_id", "subject_id", "hadm_id"]
    assert drop_columns(df, ["row_id", "NO_SUCH_COLUMN"]).columns == ["SUBJECT_ID", "Hadm_Id"]
    clash = spark.createDataFrame([(1, 2)], "A int, a2 int").toDF("A", "a")
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(clash)


def test_join_dimension_keeps_fact_order_and_rejects_shared_names(spark):
    fact = spark.createDataFrame([(1, 7, "x"), (2, 7, "y"), (3, 8, "z"), (4, None, "w")], "ROW_ID int, ITEMID int, V string")
    dim = spark.createDataFrame([(10, 7, "Sodium")], "ROW_ID int, ITEMID int, LABEL string")
    out = join_dimension(fact, dim, ["ITEMID"], drop=["ROW_ID"])
    assert out.columns == ["ROW_ID", "ITEMID", "V", "LABEL"]
    assert sorted(r["ROW_ID"] for r in out.collect()) == [1, 2]
    with pytest.raises(ValueError, match="V"):
        join_dimension(fact, dim.withColumn("V", F.lit("clash")), ["ITEMID"])


def test_dedup_with_order_and_null_key(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, None, 1.0), (3, 9, None), (4, 9, 2.0), (4, 9, 2.0)],
                               "ROW_ID int, K int, V double")
    by_value = dedup_by_key(df, "K", [F.col("V").asc_nulls_last()])
    assert sorted(r["ROW_ID"] for r in by_value.collect()) == [2, 4]
    by_record = dedup_by_keys(df.toDF("row_id", "K", "V"), ["K"])
    assert sorted(r["row_id"] for r in by_record.collect()) == [1, 3]


def test_clinical_scalars(spark):
    df = spark.createDataFrame([(" v30 ", "E8543", "<5.0", -1), ("0389", "2954", "NEG", 95), (None, "12", " ", None)],
                               "c string, e string, v string, a int")
    rows = df.select(normalize_code("c").alias("n"), icd_category("e").alias("cat"),
                     lab_value_kind("v").alias("k"), age_band("a").alias("b")).collect()
    assert [tuple(r) for r in rows] == [("V30", "E854", "bound", "0-17"), ("0389", "295", "word", "90+"),
                                        (None, "12", "missing", "unknown")]


def test_text_helpers(spark):
    # Made-up note text for the test.
    df = spark.createDataFrame([("  Small EFFUSION.\r\nNo effusion\rseen; effusioneffusion  ",)], "t string")
    row = df.select(normalize_line_endings("t").alias("clean"), count_occurrences("t", "effusion").alias("hits")).first()
    assert row["clean"] == "Small EFFUSION.\nNo effusion\nseen; effusioneffusion"
    assert row["hits"] == 4
    special = spark.createDataFrame([("a.b a.b axb",)], "t string").select(count_occurrences("t", "a.b")).first()[0]
    assert special == 2


def test_strict_date_and_int_casts_fail_on_bad_text(spark):
    dates = spark.createDataFrame([("2100-03-01",), ("2100-02-29",)], "dob string")
    with pytest.raises(PySparkException, match="dob"):
        cast_dates(dates, ["DOB"]).collect()
    ints = spark.createDataFrame([("12",), ("<5",)], "value string")
    with pytest.raises(PySparkException, match="value"):
        cast_ints(ints, ["value"]).collect()
    assert [r["value"] for r in cast_ints(ints.filter("value = '12'"), ["value"]).collect()] == [12]


def test_unknown_on_error_mode_is_rejected(spark):
    df = spark.createDataFrame([("1",)], "v string")
    with pytest.raises(ValueError):
        cast_ints(df, ["v"], on_error="skip")


def test_repeats_are_removed_without_a_hash_table_of_all_rows(spark):
    from carelake.operators.dedup import drop_exact_repeats

    rows = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, "a"), (None, "a"), (2, "b")], "id int, v string")
    unique = drop_exact_repeats(rows)
    assert sorted(map(tuple, unique.collect()), key=str) == sorted([(1, None), (1, "a"), (None, "a"), (2, "b")], key=str)
    assert "HashAggregate" not in unique._jdf.queryExecution().executedPlan().toString()
