"""Bucketed merges, appends and partition replacement on small hand-built tables."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from carelake.plans.incremental import (
    BUCKET, append_new_records, merge_lowest_record, read_bucketed, replace_partitions, write_bucketed,
    write_partitioned,
)

SCHEMA = "row_id long, hadm_id long, note string"
INITIAL = [(2, 100, "a"), (4, 200, "b"), (6, 300, "c")]
BATCH = [(1, 100, "earlier record"), (7, 200, "later record"), (9, 900, "new admission"), (9, 900, "new admission")]


def _rows(df):
    return sorted(tuple(r) for r in df.select("row_id", "hadm_id", "note").collect())


def test_merge_keeps_lowest_record_and_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="carelake-merge-")
    write_bucketed(spark.createDataFrame(INITIAL, SCHEMA), f"{folder}/t", "hadm_id", buckets=8)
    untouched_bucket = (spark.createDataFrame([(300,)], "hadm_id long")
                        .select(F.pmod(F.xxhash64("hadm_id"), F.lit(8)).cast("int")).first()[0])
    batch_buckets = {r[0] for r in spark.createDataFrame(BATCH, SCHEMA)
                     .select(F.pmod(F.xxhash64("hadm_id"), F.lit(8)).cast("int")).collect()}
    before = sorted(glob.glob(f"{folder}/t/{BUCKET}={untouched_bucket}/*.parquet"))
    merged = merge_lowest_record(spark, f"{folder}/t", spark.createDataFrame(BATCH, SCHEMA), "hadm_id", buckets=8)
    expected = [(1, 100, "earlier record"), (4, 200, "b"), (6, 300, "c"), (9, 900, "new admission")]
    assert _rows(merged) == expected
    if untouched_bucket not in batch_buckets:
        assert sorted(glob.glob(f"{folder}/t/{BUCKET}={untouched_bucket}/*.parquet")) == before
    again = merge_lowest_record(spark, f"{folder}/t", spark.createDataFrame(BATCH, SCHEMA), "hadm_id", buckets=8)
    assert _rows(again) == expected

    other = tempfile.mkdtemp(prefix="carelake-merge-")
    write_bucketed(spark.createDataFrame(BATCH, SCHEMA).dropDuplicates(), f"{other}/t", "hadm_id", buckets=8)
    swapped = merge_lowest_record(spark, f"{other}/t", spark.createDataFrame(INITIAL, SCHEMA), "hadm_id", buckets=8)
    assert _rows(swapped) == expected
    assert _rows(read_bucketed(spark, f"{other}/t")) == expected


def test_append_skips_stored_records(spark):
    folder = tempfile.mkdtemp(prefix="carelake-append-")
    first = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "ROW_ID long, V string")
    append_new_records(spark, f"{folder}/t", first)
    files_after_first = set(glob.glob(f"{folder}/t/*.parquet"))
    both = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "ROW_ID long, V string")
    stored = append_new_records(spark, f"{folder}/t", both)
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "x"), (2, "y"), (3, "z")]
    assert files_after_first <= set(glob.glob(f"{folder}/t/*.parquet"))
    again = append_new_records(spark, f"{folder}/t", both)
    assert again.count() == 3


def test_replace_only_partitions_in_batch(spark):
    folder = tempfile.mkdtemp(prefix="carelake-parts-")
    rows = [(1, "2150-01", "x"), (2, "2150-01", "y"), (3, "2150-02", "z")]
    write_partitioned(spark.createDataFrame(rows, "id long, month string, v string"), f"{folder}/t", "month")
    replace_partitions(spark.createDataFrame([(9, "2150-01", "fixed")], "id long, month string, v string"),
                       f"{folder}/t", "month")
    back = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/t").select("id", "month", "v").collect())
    assert back == [(3, "2150-02", "z"), (9, "2150-01", "fixed")]
    assert os.path.isdir(f"{folder}/t/month=2150-02")


def test_merge_keeps_the_bucket_count_of_the_table(spark):
    folder = tempfile.mkdtemp(prefix="carelake-buckets-")
    rows = [(i, i, "first") for i in range(40)]
    write_bucketed(spark.createDataFrame(rows, "row_id long, hadm_id long, note string"), f"{folder}/t", "hadm_id", buckets=128)
    later = spark.createDataFrame([(100 + i, i, "later") for i in range(60)], "row_id long, hadm_id long, note string")
    merged = merge_lowest_record(spark, f"{folder}/t", later, "hadm_id")
    assert sorted(r["hadm_id"] for r in merged.collect()) == list(range(60)) and merged.where("note = 'first'").count() == 40


def test_large_appends_are_split_and_leave_no_staging(spark, tmp_path, monkeypatch):
    import glob
    import os

    from carelake.plans import incremental
    from carelake.session import checkpoint_dir

    monkeypatch.setattr(incremental, "ROWS_PER_FILE", 100)
    rows = spark.range(1000).selectExpr("id AS ROW_ID", "'2150' AS year")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which puts such small parts together
    try:
        for _ in range(2):
            stored = incremental.append_new_records(spark, f"{tmp_path}/t", rows, partition_by="year")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stored.count() == 1000 and len(glob.glob(f"{tmp_path}/t/year=2150/*.parquet")) > 2
    assert not glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "append-staging-*"))


def test_small_partitions_of_a_large_append_get_one_file(spark, tmp_path, monkeypatch):
    from carelake.plans import incremental

    monkeypatch.setattr(incremental, "ROWS_PER_FILE", 100)
    rows = spark.range(1000).selectExpr("id AS ROW_ID", "if(id < 950, '2150', '0151') AS year")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for low in (500, 0):
            incremental.append_new_records(spark, f"{tmp_path}/t", rows.where(f"ROW_ID >= {low}").unionAll(rows.where("ROW_ID > 990")), partition_by="year")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(f"{tmp_path}/t/year=0151/*.parquet")) == 1 and len(glob.glob(f"{tmp_path}/t/year=2150/*.parquet")) > 2
    assert sorted(r.ROW_ID for r in spark.read.parquet(f"{tmp_path}/t").collect()) == list(range(1000))


def test_append_keeps_rows_without_a_key(spark, tmp_path):
    rows = spark.createDataFrame([(None, "x"), (None, "y"), (None, "y"), (1, "z")], "ROW_ID long, V string")
    for _ in range(2):
        stored = append_new_records(spark, f"{tmp_path}/t", rows)
    assert sorted(r.V for r in stored.collect()) == ["x", "x", "y", "y", "z"]
