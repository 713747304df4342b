"""A new delivery of raw files through all layers in one run that can be restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.gold import load_gold
from carelake.plans.layers import DeclaredFile, bronze_table_name, load_silver, resume_bronze
from carelake.sources.catalog import Target, read_table, register_external


def load_delivery(spark: SparkSession, raw_dir: str, manifest: dict[str, DeclaredFile], target: Target = Target(),
                  external_location: str | None = None) -> DataFrame:
    """Bring bronze, silver and gold in line with the files; returns (layer, table, rows, action) per table.

    Bronze tables whose file and declaration are unchanged stay as they are (``kept``); the others, and all
    of silver and gold, are written. A missing file or column, or a value that doesn't fit its declared
    type, fails the run before any table is replaced. After a failure the same call goes on where it stopped.
    """
    actions = {r["table"]: r["action"] for r in resume_bronze(spark, raw_dir, target, manifest).collect()}
    if external_location:
        register_external(spark, target.table("bronze", "raw_data"), external_location, target.fmt)
    report = []
    for f in manifest:
        name = bronze_table_name(f)
        kept = actions[target.display_name("bronze", name)] == "kept"
        report.append(("bronze", name, read_table(spark, target.table("bronze", name)).count(), "kept" if kept else "written"))
    report += [("silver", r["table"].rsplit(".", 1)[-1], r["rows"], "written") for r in load_silver(spark, target).collect()]
    report += [("gold", r["table"], r["rows"], "written") for r in load_gold(spark, target).collect()]
    return spark.createDataFrame(report, "layer string, table string, rows long, action string")
