import pytest

from carelake.plans import silver
from tests.oracle import assert_matches_sql

CASES = [
    (silver.run_dim_patients, silver.DIM_PATIENTS_SQL),
    (silver.run_fact_icustays, silver.FACT_ICUSTAYS_SQL),
    (silver.run_fact_admissions, silver.FACT_ADMISSIONS_SQL),
    (silver.run_fact_admissions_enriched, silver.FACT_ADMISSIONS_ENRICHED_SQL),
    (silver.run_dim_icd_diagnoses, silver.DIM_ICD_DIAGNOSES_SQL),
    (silver.run_normalized_admissions, silver.NORMALIZED_ADMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_silver_tables_are_written(spark, sf001):
    stored = silver.store_dim_patients(spark, sf001)
    direct = silver.run_dim_patients(spark, sf001)
    assert stored.schema == direct.schema and sorted(map(str, spark.table("silver.dim_patients").collect())) == sorted(map(str, direct.collect()))
