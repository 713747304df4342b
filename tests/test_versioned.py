"""Replacing the rows of some patients leaves the files of all others alone."""

import glob
import os

from pyspark.sql import functions as F

from carelake.plans.incremental import refresh_enriched, write_bucketed
from carelake.plans.silver import dim_patients, fact_admissions, fact_admissions_enriched
from carelake.sources.extracts import read_extract
from carelake.sources.versioned import VERSION, create_versioned, read_versioned, replace_entities
from tests.oracle import assert_same_rows


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_rows_of_the_last_version_count(spark, tmp_path):
    path, schema = f"{tmp_path}/t", "id long, v string"
    create_versioned(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], schema), path, "id")
    before = _files(path)
    replace_entities(spark, path, "id", spark.createDataFrame([(1,), (3,), (3,)], "id long"), spark.createDataFrame([(3, "new")], schema))
    spark.createDataFrame([(2, "interrupted")], schema).write.parquet(f"{path}/rows/{VERSION}=2")
    assert_same_rows(read_versioned(spark, path, "id").collect(), [(2, "c"), (None, "d"), (3, "new")])
    replace_entities(spark, path, "id", spark.createDataFrame([(3,)], "id long"), spark.createDataFrame([(3, "newer")], schema))
    assert_same_rows(read_versioned(spark, path, "id").collect(), [(2, "c"), (None, "d"), (3, "newer")])
    assert before.items() <= _files(path).items()


def test_refresh_writes_only_patients_of_the_batch(spark, sf001, tmp_path):
    admissions, patients = read_extract(spark, sf001, "admissions"), read_extract(spark, sf001, "patients")
    late = F.col("ROW_ID") % 40 == 0
    first, batch = ((fact_admissions(admissions.where(w)), dim_patients(patients.where(w))) for w in (~late, late))
    write_bucketed(first[0], f"{tmp_path}/admissions", "hadm_id", buckets=4)
    write_bucketed(first[1], f"{tmp_path}/patients", "subject_id", buckets=4)
    create_versioned(fact_admissions_enriched(*first), f"{tmp_path}/enriched", "subject_id")
    before = _files(f"{tmp_path}/enriched")
    expected = fact_admissions_enriched(fact_admissions(admissions), dim_patients(patients)).collect()
    for _ in range(2):  # the second time as after an interruption
        refreshed = refresh_enriched(spark, f"{tmp_path}/enriched", f"{tmp_path}/admissions", f"{tmp_path}/patients", *batch)
        assert_same_rows(refreshed.select(*expected[0].__fields__).collect(), expected)
    assert before.items() <= _files(f"{tmp_path}/enriched").items()
    rewritten = spark.read.parquet(f"{tmp_path}/enriched/rows/{VERSION}=1").count()
    assert 0 < rewritten < len(expected) / 3
