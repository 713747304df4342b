import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm.decontamination import find_benchmark


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_stages_take_effect(spark, folder, tmp_path):
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, left = {r.doc_id for r in docs.select("doc_id").collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.count()
        assert set(documents.columns) <= set(docs.columns) and {r.doc_id for r in docs.select("doc_id").collect()} <= ids
        if name == "benchmark":
            found = find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
            assert found.where(F.size("found.spans") > 0).count() == 0
    print(documents.count(), left)
    assert left["near_duplicates"] < left["quality"] < documents.count() and left["sharding"] == left["mixing"] > 0.5 * documents.count()
    assert docs.columns == [*documents.columns, "shard"]


def test_empty_documents(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
