"""Reading the corpus tables and expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import work_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def unit_hash(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the values given."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / F.lit(float(2 ** 53))


def hashed_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows, all if there are no more; never over twice as many. The values of ``keys``
    decide, so each task sends only its own share."""
    total = df.count()
    return df if total <= rows else df.where(unit_hash(*[F.col(k) for k in keys]) < rows / total).limit(2 * rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so later steps don't compute it again
    and survive lost executors."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
