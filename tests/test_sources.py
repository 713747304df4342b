"""CSV reads, type inference, catalog writes and registration on small files built here."""

import os
import random
import tempfile
import uuid

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.functions.parsing import parse_int, parse_timestamp
from carelake.sources.catalog import overwrite_table, read_table, register_external
from carelake.sources.csv import infer_types, inferred_column, read_csv, read_csv_text


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="carelake-csv-")


def test_quoted_line_breaks_and_quotes_survive(spark, folder):
    # Made-up note text for the test, with a quoted line break and doubled quotes.
    path = _write(folder, "NOTES.csv", 'ROW_ID,TEXT\n1,"first line\nsecond line"\n2,"say ""hi"", ok"\n')
    schema = StructType([StructField("ROW_ID", LongType()), StructField("TEXT", StringType())])
    rows, quarantine = read_csv(spark, path, schema)
    assert sorted((r["ROW_ID"], r["TEXT"]) for r in rows.collect()) == [(1, "first line\nsecond line"), (2, 'say "hi", ok')]
    assert quarantine.count() == 0


def test_lines_that_do_not_fit_go_to_quarantine(spark, folder):
    path = _write(folder, "BAD.csv", "ROW_ID,TEXT\n1,ok\nnot-a-number,bad\n")
    schema = StructType([StructField("ROW_ID", LongType()), StructField("TEXT", StringType())])
    rows, quarantine = read_csv(spark, path, schema)
    assert [r["ROW_ID"] for r in rows.collect()] == [1]
    assert [r["raw_record"] for r in quarantine.collect()] == ["not-a-number,bad"]


def test_header_must_match_schema(spark, folder):
    path = _write(folder, "H.csv", "ROW_ID,OTHER\n1,x\n")
    schema = StructType([StructField("ROW_ID", LongType()), StructField("TEXT", StringType())])
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, path, schema)


def test_type_inference(spark, folder):
    path = _write(folder, "T.csv",
                  "code,big,num,when,bad_when,empty,word\n"
                  "0389,3000000000,1.5,2150-01-01 10:00:00,2150-02-30 00:00:00,,V30\n"
                  "389,1,2e3,2150-01-02 00:00:00,2150-01-01 00:00:00,,x\n")
    types = {r["column"]: r["type"] for r in infer_types(read_csv_text(spark, path)).collect()}
    assert types == {"code": "int", "big": "bigint", "num": "double", "when": "timestamp", "bad_when": "string",
                     "empty": "string", "word": "string"}
    header_only = _write(folder, "E.csv", "a,b\n")
    assert {r["type"] for r in infer_types(read_csv_text(spark, header_only)).collect()} == {"string"}


def test_overwrite_replaces_rows_and_register_keeps_files(spark, folder):
    spark.sql("CREATE DATABASE IF NOT EXISTS spark_catalog.test_layer")
    name = "spark_catalog.test_layer.things"
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), name, path=f"{folder}/t")
    overwrite_table(spark.createDataFrame([(3,)], "id long"), name, path=f"{folder}/t")
    assert [tuple(r) for r in read_table(spark, "SPARK_CATALOG.TEST_LAYER.THINGS").collect()] == [(3,)]
    spark.createDataFrame([(5, "x")], "id long, v string").write.parquet(f"{folder}/files")
    for _ in range(2):
        registered = register_external(spark, "spark_catalog.test_layer.files", f"{folder}/files")
        assert [tuple(r) for r in registered.collect()] == [(5, "x")]
    with pytest.raises(FileNotFoundError):
        register_external(spark, "spark_catalog.test_layer.nothing", f"{folder}/missing")
    with pytest.raises(AnalysisException):
        read_table(spark, "spark_catalog.test_layer.no_such_table").schema


def test_read_without_schema_infers_types(spark, folder):
    path = _write(folder, "I.csv", "ROW_ID,WHEN,CODE\n1,2150-01-01 10:00:00,V30\n2,,0389\n")
    rows, quarantine = read_csv(spark, path, multi_line=False)
    assert dict(rows.dtypes) == {"ROW_ID": "int", "WHEN": "timestamp_ntz", "CODE": "string"}
    assert sorted(r["CODE"] for r in rows.collect()) == ["0389", "V30"]
    assert quarantine.count() == 0


def test_registering_over_a_managed_table_keeps_its_files(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS managed_layer")
    name = "spark_catalog.managed_layer.t" + uuid.uuid4().hex
    spark.range(5).write.saveAsTable(name)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    with pytest.raises(ValueError):
        register_external(spark, name, location)
    assert spark.table(name).count() == spark.read.parquet(location).count() == 5
    spark.sql(f"DROP TABLE {name}")


def test_inferred_numbers_are_plain_digits(spark):
    texts = ["7", "-7", "+7", "007", "-0", " 7", "7 ", "\t7", "7\n", "7.0", "3000000000", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    got = df.select(inferred_column("n", "int"), inferred_column("n", "bigint")).collect()
    assert [r[0] for r in got] == [7, -7, 7, 7, 0] + [None] * 8
    assert [r[1] for r in got] == [7, -7, 7, 7, 0] + [None] * 5 + [3000000000, None, None]


def test_text_with_a_line_break_at_its_end_is_not_parsed(spark):
    df = spark.createDataFrame([("42\n", "2150-01-02\n"), ("42", "2150-01-02")], "i string, t string")
    assert [tuple(r) for r in df.select(parse_int("i").isNull(), parse_timestamp("t").isNull()).collect()] == [(True, True), (False, False)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_over_several_lines_are_read_by_many_tasks(spark, folder, end):
    """Two files cut every 1,000 bytes, against Spark's reader of whole files. Fields are made up of line
    breaks, quotes, separators and blanks, and some records are longer than a part."""
    rng = random.Random(end)
    field = lambda: "".join(rng.choice(["a", " ", ",", '"', end, end + end, "é", "end"]) for _ in range(rng.choice([0, 1, 8, 8, 8, 900])))
    quote = lambda text: '"' + text.replace('"', '""') + '"'
    os.mkdir(f"{folder}/NOTES.csv")
    for k in range(2):
        rows = [f"{i}," + ",".join(quote(field()) for _ in range(2)) for i in range(40)] + ["7,plain,", "", "8,,x y"]
        _write(f"{folder}/NOTES.csv", f"part-{k}.csv", end.join(["ID,TEXT,MORE", *rows]) + end)
    whole = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(f"{folder}/NOTES.csv")
    want = sorted(map(tuple, whole.collect()), key=str)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        text = read_csv_text(spark, f"{folder}/NOTES.csv", multi_line=True)
        assert spark.read.text(f"{folder}/NOTES.csv").rdd.getNumPartitions() > 12
        assert sorted(map(tuple, text.collect()), key=str) == want and len(want) == 84
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_types_of_mixed_columns(spark):
    columns = {"int": ["+1", "-2147483648", "007"], "bigint": ["1", "2147483648"], "double": ["1", "9" * 30, ".5", "1e-5", "12345678.1234"],
               "timestamp": ["2150-01-01 00:00:00", "2150-02-28 23:59:59"]}
    text = ["1 ", " 1", "2150-01-01 00:00:00x", "2150-02-30 00:00:00", "2150-01-01", "-", "1,5", "a", "é", "1234567890 2"]
    cases = [(kind, cells) for kind, cells in columns.items()] + [("string", ["1", t]) for t in text] + [("string", ["1", "2150-01-01 00:00:00"]), ("string", ["", None])]
    rows = [[cells[min(i, len(cells) - 1)] for _, cells in cases] for i in range(5)]
    frame = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(len(cases))))
    assert [r["type"] for r in infer_types(frame).collect()] == [kind for kind, _ in cases]
