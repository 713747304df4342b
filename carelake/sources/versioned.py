"""Stored tables in which all rows of an entity, such as a patient, are replaced without touching other files.

``rows`` holds the rows with the version that wrote them, ``replaced`` lists the entities that each version
replaced. An entity's rows are those of the last version that replaced it, or of version 0. ``replaced`` is written
last, so rows of an interrupted replacement don't count. To drop rows that no longer count, write the table as
read to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "row_version"


def create_versioned(df: DataFrame, path: str, entity: str) -> None:
    """Write a new table; fails if there is one already."""
    df.select(entity).limit(0).withColumn(VERSION, F.lit(0)).write.parquet(f"{path}/replaced")
    df.write.parquet(f"{path}/rows/{VERSION}=0")


def read_versioned(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """The rows that count now."""
    rows = spark.read.parquet(f"{path}/rows")
    last = spark.read.parquet(f"{path}/replaced").groupBy(F.col(entity).alias("__entity")).agg(F.max(VERSION).alias("__last"))
    current = rows.join(last, F.col(entity).eqNullSafe(F.col("__entity")), "left").where(F.col(VERSION) == F.coalesce("__last", F.lit(0)))
    return current.select([c for c in rows.columns if c != VERSION])


def replace_entities(spark: SparkSession, path: str, entity: str, entities: DataFrame, rows: DataFrame) -> None:
    """Make ``rows`` all the rows of ``entities``; entities without any lose theirs."""
    replaced = spark.read.parquet(f"{path}/replaced")
    version = 1 + (replaced.agg(F.max(VERSION)).first()[0] or 0)
    rows.write.mode("overwrite").parquet(f"{path}/rows/{VERSION}={version}")
    entities.select(entity).distinct().withColumn(VERSION, F.lit(version)).write.mode("append").parquet(f"{path}/replaced")
