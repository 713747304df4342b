"""Each report compared with its reference SQL, on a scale sample and on the odd-rows sample."""

import pytest

from carelake.plans import labs, primitives
from tests.oracle import assert_matches_sql

CASES = [
    (primitives.run_lowercase_columns, primitives.LOWERCASE_COLUMNS_SQL),
    (primitives.run_cast_timestamps, primitives.CAST_TIMESTAMPS_SQL),
    (primitives.run_cast_dates, primitives.CAST_DATES_SQL),
    (primitives.run_cast_ints, primitives.CAST_INTS_SQL),
    (primitives.run_drop_columns, primitives.DROP_COLUMNS_SQL),
    (primitives.run_join_dimension, primitives.JOIN_DIMENSION_SQL),
    (primitives.run_dedup_by_key, primitives.DEDUP_BY_KEY_SQL),
    (primitives.run_dedup_by_keys, primitives.DEDUP_BY_KEYS_SQL),
    (primitives.run_stay_days, primitives.STAY_DAYS_SQL),
    (primitives.run_age_years, primitives.AGE_YEARS_SQL),
    (labs.run_lab_item_stats, labs.LAB_ITEM_STATS_SQL),
    (labs.run_lab_daily_item_counts, labs.LAB_DAILY_ITEM_COUNTS_SQL),
    (labs.run_lab_abnormal_rate, labs.LAB_ABNORMAL_RATE_SQL),
    (labs.run_lab_first_result_per_admission, labs.LAB_FIRST_RESULT_PER_ADMISSION_SQL),
    (labs.run_lab_last_before_icu, labs.LAB_LAST_BEFORE_ICU_SQL),
    (labs.run_lab_admission_attribution, labs.LAB_ADMISSION_ATTRIBUTION_SQL),
    (labs.run_lab_median_exact, labs.LAB_MEDIAN_EXACT_SQL),
    (labs.run_lab_outliers, labs.LAB_OUTLIERS_SQL),
    (labs.run_lab_unit_variants, labs.LAB_UNIT_VARIANTS_SQL),
    (labs.run_lab_result_kinds, labs.LAB_RESULT_KINDS_SQL),
    (labs.run_lab_heavy_items_approx, labs.LAB_HEAVY_ITEMS_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
