"""Gold layer: the standing hospital reports, built from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import admissions, icu
from carelake.plans.incremental import staging
from carelake.sources.catalog import Target, create_layers, overwrite_table, read_table, require_tables

SILVER_INPUTS = ("dim_patients", "fact_icustays", "fact_admissions", "fact_admissions_enriched")


def load_gold(spark: SparkSession, target: Target = Target()) -> DataFrame:
    """Replace the six gold reports; returns (table, rows) for each.

    All reports are computed before the first is replaced. They therefore describe one state of the
    silver layer: if a silver table is missing or replaced meanwhile, the load fails and gold stays as it was.
    """
    require_tables(spark, target, "silver", SILVER_INPUTS)
    patients, stays, facts, enriched = (read_table(spark, target.table("silver", t)) for t in SILVER_INPUTS)
    reports = {
        "admissions_monthly": admissions.admissions_monthly(facts),
        "los_by_admission_type": admissions.los_by_admission_type(facts),
        "mortality_by_age_band": admissions.mortality_by_age_band(enriched),
        "readmissions_30d": admissions.readmissions_30d(facts),
        "patient_summary": admissions.patient_summary(patients, facts, stays),
        "icu_daily_census": icu.icu_daily_census(stays),
    }
    create_layers(spark, target, ("gold",))
    written = []
    with staging(spark, "gold-reports") as folder:
        for name, report in reports.items():
            report.write.parquet(f"{folder}/{name}")
        for name, report in reports.items():
            table = target.table("gold", name)
            overwrite_table(spark.read.schema(report.schema).parquet(f"{folder}/{name}"), table, target.fmt, target.location("gold", name))
            written.append((name, read_table(spark, table).count()))
    return spark.createDataFrame(written, "table string, rows long")
