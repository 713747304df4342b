"""Every version of the patient dimension, so that it can be read as of any delivery.

Versions are only ever added. A delivery writes those that it opens to a partition of its own, and a version
ends where the patient's next one begins, so no stored row changes and a repeated delivery replaces its own
partition alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from carelake.plans.incremental import path_exists
from carelake.plans.silver import dim_patients


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("valid_from", IntegerType())])).parquet(path)


def apply_delivery(spark: SparkSession, patients: DataFrame, delivery: int, path: str) -> None:
    """Add the patients of a delivery whose record differs from their latest one in any column but row_id.

    Deliveries are numbered and come in order. Patients who are absent keep their version; a null
    subject_id is one patient.
    """
    records = dim_patients(patients)
    if path_exists(spark, path):
        versions = _stored(spark, path, records.schema).where(F.col("valid_from") < delivery)
        latest = versions.groupBy("subject_id").agg(F.max_by(F.struct(*records.columns), "valid_from").alias("old")).withColumnRenamed("subject_id", "known_id")
        same = F.lit(True)
        for c in records.columns:
            if c != "row_id":
                same = same & F.col(f"`{c}`").eqNullSafe(F.col(f"old.`{c}`"))
        joined = records.join(latest, records.subject_id.eqNullSafe(latest.known_id), "left")
        records = joined.where(F.col("old").isNull() | ~same).select(*[f"`{c}`" for c in records.columns])
    records.write.mode("overwrite").parquet(f"{path}/valid_from={delivery}")


def patient_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, the delivery that replaced them (null if current)."""
    following = Window.partitionBy("subject_id").orderBy("valid_from")
    return _stored(spark, path, schema).withColumn("valid_to", F.lead("valid_from").over(following))


def patients_as_of(versions: DataFrame, delivery: int) -> DataFrame:
    """The patient dimension as it was after a delivery."""
    return versions.where((F.col("valid_from") <= delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") > delivery))).drop("valid_from", "valid_to")
