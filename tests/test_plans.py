"""Plan checks: no Python evaluation in the curated tables, one shuffle per de-duplication,
partial top-row limits before the shuffle, and pruned scans."""

from carelake.plans import labs, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_tables_stay_in_the_jvm(spark, sf001):
    for job in (silver.run_dim_patients, silver.run_fact_admissions, silver.run_fact_admissions_enriched,
                silver.run_fact_icustays, silver.run_dim_icd_diagnoses, silver.run_normalized_admissions):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_is_one_shuffle_with_partial_limit(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(silver.run_fact_admissions(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lab_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(labs.run_lab_abnormal_rate(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "VALUEUOM" not in scan and "VALUE," not in scan and "FLAG" in scan


def test_bucketed_lab_table_removes_repeats_without_a_shuffle(spark, sf001):
    import tempfile

    spark.sql("CREATE DATABASE IF NOT EXISTS spark_catalog.lab_store")
    name = "spark_catalog.lab_store.labevents_bucketed"
    raw = spark.read.parquet(f"{sf001}/labevents.parquet")
    labs.store_lab_results(raw, name, 8, path=tempfile.mkdtemp(prefix="carelake-bucketed-") + "/t")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bucketed = _plan(labs.lab_abnormal_rate(spark.table(name)))
        unbucketed = _plan(labs.lab_abnormal_rate(raw))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert bucketed.count("Exchange hashpartitioning") == 1
    assert unbucketed.count("Exchange hashpartitioning") == 2
    same = sorted(tuple(r) for r in labs.lab_abnormal_rate(spark.table(name)).collect())
    assert same == sorted(tuple(r) for r in labs.lab_abnormal_rate(raw).collect())
