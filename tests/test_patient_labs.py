"""Patient profiles and clusters over lab results made up for the tests."""

from pyspark.sql import functions as F

from carelake.plans import models

RESULTS = "ROW_ID long, SUBJECT_ID long, ITEMID long, FLAG string"
ITEMS = "ITEMID long, CATEGORY string"


def test_profiles_count_each_result_and_test_once(spark, monkeypatch):
    monkeypatch.setattr(models, "RESULTS_PER_TASK", 2)
    lab = spark.createDataFrame([(1, 7, 10, "abnormal"), (1, 7, 10, "abnormal"), (2, 7, 10, None), (3, 7, 20, None), (4, 7, None, None),
                                 (5, 8, 30, None), (6, None, 10, None)], RESULTS)
    items = spark.createDataFrame([(10, "Blood"), (20, None), (20, "Blood")], ITEMS)
    found = {r["subject_id"]: r for r in models.patient_lab_profiles(lab, items).collect()}
    # Test 20 has two dictionary entries, so its result counts in both categories, but it is one test.
    assert {s: (r["results"], r["tests"], r["abnormal_share"], r["share_0"], r["share_1"]) for s, r in found.items()} == {
        7: (5, 2, 0.2, 0.6, 0.4), 8: (1, 1, 0.0, 0.0, 1.0)}


def test_clustering_reads_the_results_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(flag):
        reads.add(1)
        return flag

    lab = spark.range(200).select(F.col("id").alias("ROW_ID"), (F.col("id") % 20).alias("SUBJECT_ID"), (F.col("id") % 7).alias("ITEMID"),
                                  F.udf(read, "string")(F.when(F.col("id") % 3 == 0, "abnormal")).alias("FLAG"))
    items = spark.createDataFrame([(i, "Blood" if i % 2 else "Urine") for i in range(7)], ITEMS)
    assert models.patient_lab_clusters(lab, items, k=2).count() == 20
    assert reads.value == 200
