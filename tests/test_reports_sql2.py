"""Diagnosis, ICU, admission, note and quality reports compared with their reference SQL."""

import pytest

from carelake.plans import admissions, diagnoses, icu, notes, quality
from tests.oracle import assert_matches_sql

CASES = [
    (diagnoses.run_diagnoses_labeled, diagnoses.DIAGNOSES_LABELED_SQL),
    (diagnoses.run_diagnosis_unknown_codes, diagnoses.DIAGNOSIS_UNKNOWN_CODES_SQL),
    (diagnoses.run_diagnosis_top_codes, diagnoses.DIAGNOSIS_TOP_CODES_SQL),
    (diagnoses.run_primary_diagnosis, diagnoses.PRIMARY_DIAGNOSIS_SQL),
    (diagnoses.run_admission_code_lists, diagnoses.ADMISSION_CODE_LISTS_SQL),
    (diagnoses.run_comorbidity_pairs, diagnoses.COMORBIDITY_PAIRS_SQL),
    (diagnoses.run_diagnosis_category_rollup, diagnoses.DIAGNOSIS_CATEGORY_ROLLUP_SQL),
    (diagnoses.run_cohort_by_code_prefix, diagnoses.COHORT_BY_CODE_PREFIX_SQL),
    (icu.run_icu_stays_per_admission, icu.ICU_STAYS_PER_ADMISSION_SQL),
    (icu.run_icu_daily_census, icu.ICU_DAILY_CENSUS_SQL),
    (icu.run_icu_episodes, icu.ICU_EPISODES_SQL),
    (icu.run_icu_readmission_72h, icu.ICU_READMISSION_72H_SQL),
    (icu.run_icu_unit_transfers, icu.ICU_UNIT_TRANSFERS_SQL),
    (notes.run_note_placeholders, notes.NOTE_PLACEHOLDERS_SQL),
    (diagnoses.run_mortality_by_primary_category, diagnoses.MORTALITY_BY_PRIMARY_CATEGORY_SQL),
    (admissions.run_readmissions_30d, admissions.READMISSIONS_30D_SQL),
    (admissions.run_admission_chains, admissions.ADMISSION_CHAINS_SQL),
    (admissions.run_admissions_monthly, admissions.ADMISSIONS_MONTHLY_SQL),
    (admissions.run_los_by_admission_type, admissions.LOS_BY_ADMISSION_TYPE_SQL),
    (admissions.run_mortality_by_age_band, admissions.MORTALITY_BY_AGE_BAND_SQL),
    (admissions.run_patient_summary, admissions.PATIENT_SUMMARY_SQL),
    (admissions.run_orphan_admissions, admissions.ORPHAN_ADMISSIONS_SQL),
    (notes.run_note_counts_by_category, notes.NOTE_COUNTS_BY_CATEGORY_SQL),
    (notes.run_note_store_delay, notes.NOTE_STORE_DELAY_SQL),
    (notes.run_notes_per_admission, notes.NOTES_PER_ADMISSION_SQL),
    (notes.run_note_search, notes.NOTE_SEARCH_SQL),
    (quality.run_admissions_validation, quality.ADMISSIONS_VALIDATION_SQL),
    (quality.run_key_conflicts, quality.KEY_CONFLICTS_SQL),
    (quality.run_repeat_report, quality.REPEAT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
