"""Streaming upsert of raw admission records into the admission fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake.plans.incremental import merge_lowest_record
from carelake.plans.silver import fact_admissions


def admissions_upsert_stream(spark: SparkSession, landing: str, schema: StructType, table_path: str,
                             checkpoint: str, files_per_batch: int = 100) -> StreamingQuery:
    """Merge each arriving batch into the bucketed fact table by hadm_id (lowest record id wins).

    The merge is idempotent, so a batch replayed after a restart leaves the same table, and
    the result after the whole stream equals the fact table built from all records at once.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lowest_record(spark, table_path, fact_admissions(batch), "hadm_id")

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
