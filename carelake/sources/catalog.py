"""Catalog namespaces and tables: create layers, read, overwrite and register tables.

Tables are written with an explicit storage path under the target's root when one is given,
so a new session (or a new cluster) can re-attach the same files with ``register_external``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Target:
    """Where layer tables go: catalog, layer namespaces, table format and optional storage root."""

    catalog: str = "spark_catalog"
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    omop: str = "omop"
    fmt: str = "parquet"
    root: str | None = None

    def namespace(self, layer: str) -> str:
        return getattr(self, layer)

    def table(self, layer: str, name: str) -> str:
        return f"{quote(self.catalog)}.{quote(self.namespace(layer))}.{quote(name)}"

    def display_name(self, layer: str, name: str) -> str:
        return f"{self.catalog}.{self.namespace(layer)}.{name}".lower()

    def location(self, layer: str, name: str) -> str | None:
        if not self.root:
            return None
        return f"{self.root.rstrip('/')}/{self.namespace(layer)}/{name}"


def create_layers(spark: SparkSession, target: Target, layers=("bronze", "silver", "gold")) -> None:
    """Create the layer namespaces if missing."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(target.catalog)}.{quote(target.namespace(layer))}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by qualified name (case-insensitive); a missing name raises."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        spark.table(name).schema
        return True
    except AnalysisException:
        return False


def require_tables(spark: SparkSession, target: Target, layer: str, names) -> None:
    """Fail if any of the layer's tables is missing."""
    missing = [t for t in names if not table_exists(spark, target.table(layer, t))]
    if missing:
        raise FileNotFoundError(f"{layer} tables missing: {missing}")


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None,
                    partition_by: list[str] | None = None, bucket_by: tuple[str, int] | None = None) -> None:
    """Create the table or replace all its rows and its schema with ``df``.

    ``bucket_by=(column, n)`` stores it in ``n`` buckets sorted by ``column``, so later
    aggregations and joins on that column skip their shuffle.
    """
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        column, buckets = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def register_external(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Drop any table entry called ``name`` and re-create it over the files at ``location``.

    The files are never touched. A location without readable files raises instead of giving an
    empty table. So does a name that belongs to a managed table, as dropping that deletes its files.
    """
    try:
        spark.read.format(fmt).load(location).schema
    except AnalysisException as err:
        raise FileNotFoundError(f"no {fmt} files to register at {location}: {err}") from err
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its files")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    escaped = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{escaped}'")
    return spark.table(name)
