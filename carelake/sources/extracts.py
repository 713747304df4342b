"""Raw extracts: one Parquet file (or folder) per table, named by the lower-case table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the hospital extract and their record-id column.
RAW_TABLES = ("patients", "admissions", "icustays", "d_icd_diagnoses", "diagnoses_icd",
              "d_labitems", "labevents", "noteevents")


def extract_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one raw extract. Columns and filters used later are pruned and pushed into the scan."""
    return spark.read.parquet(extract_path(source_dir, table))
