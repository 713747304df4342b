"""Removal of patients who withdrew consent from all stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.gold import load_gold
from carelake.plans.incremental import staging
from carelake.plans.layers import SILVER_INPUTS, load_silver
from carelake.sources.catalog import Target, quote, read_table, require_tables

PATIENT_TABLES = ("patients_raw", "admissions_raw", "icustays_raw", "diagnoses_icd_raw", "labevents_raw", "noteevents_raw")
SILVER_TABLES = ("dim_patients", "fact_icustays", "fact_admissions", "fact_admissions_enriched")


# Names of the column that tells whose row it is, in the hospital's own tables and in the common data model.
PATIENT_COLUMNS = ("subject_id", "person_id")


def _remove_rows(spark: SparkSession, name: str, column: str, erased: DataFrame, folder: str) -> tuple[int, int]:
    """Rewrite a table without the rows of the erased patients, if it has any; rows before and after."""
    table, on_list = read_table(spark, name), F.col(f"`{column}`") == F.col("erased")
    rows, removed = table.count(), table.join(erased, on_list, "left_semi").count()
    if removed:
        table.join(erased, on_list, "left_anti").write.parquet(folder)
        spark.read.schema(table.schema).parquet(folder).write.insertInto(name, overwrite=True)
    return rows, rows - removed


def _tables(spark: SparkSession, target: Target, layer: str) -> list[str]:
    """Stored tables of a layer; none if the layer doesn't exist."""
    namespace = f"{quote(target.catalog)}.{quote(target.namespace(layer))}"
    if not spark.catalog.databaseExists(f"{target.catalog}.{target.namespace(layer)}"):
        return []
    return sorted(r["tableName"] for r in spark.sql(f"SHOW TABLES IN {namespace}").collect() if not r["isTemporary"])


def erase_patients(spark: SparkSession, subject_ids: DataFrame, target: Target = Target()) -> DataFrame:
    """Remove the patients listed in the column ``subject_id`` from every layer.

    Bronze loses their rows and silver is rebuilt. Any other table of silver, gold or the common data
    model loses the rows that its patient column ties to them, and the gold reports are made anew if there
    are any, as they count patients.

    Rows without a patient stay. A table that holds rows to remove is rewritten as a whole, so none is
    left in older data files; its definition and load history stay, and resuming a load doesn't bring the
    rows back. Raw deliveries are not touched. Returns (layer, table, rows_before, rows_left) for bronze and the
    tables of patients in silver. After a failure the job can simply run again, unless a rewrite was
    interrupted: the rows to keep are then in the staging folder, which is removed only after success.
    """
    require_tables(spark, target, "bronze", sorted({*PATIENT_TABLES, *SILVER_INPUTS}))
    require_tables(spark, target, "silver", SILVER_TABLES)
    before = {t: read_table(spark, target.table("silver", t)).count() for t in SILVER_TABLES}
    with staging(spark, "erasure") as folder:
        # Stored first, as the list may come from the tables that change.
        subject_ids.select(F.col("subject_id").alias("erased")).where("erased IS NOT NULL").distinct().write.parquet(f"{folder}/ids")
        erased = spark.read.schema("erased long").parquet(f"{folder}/ids")
        report = [("bronze", t, *_remove_rows(spark, target.table("bronze", t), "SUBJECT_ID", erased, f"{folder}/{t}")) for t in PATIENT_TABLES]
        load_silver(spark, target)
        for layer in ("silver", "gold", "omop"):
            for t in _tables(spark, target, layer):
                owner = [c for c in read_table(spark, target.table(layer, t)).columns if c.lower() in PATIENT_COLUMNS]
                if owner and t not in SILVER_TABLES:
                    _remove_rows(spark, target.table(layer, t), owner[0], erased, f"{folder}/{layer}-{t}")
        if "admissions_monthly" in _tables(spark, target, "gold"):
            load_gold(spark, target)
    report += [("silver", t, before[t], read_table(spark, target.table("silver", t)).count()) for t in SILVER_TABLES]
    return spark.createDataFrame(report, "layer string, table string, rows_before long, rows_left long")
