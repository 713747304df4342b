"""Severity measures and patient histories compared with their reference SQL and with small rows."""

import datetime as dt

import pytest

from carelake.plans import severity, timeline
from tests.oracle import assert_matches_sql

CASES = [
    (severity.run_charlson_index, severity.CHARLSON_INDEX_SQL),
    (severity.run_icu_hourly_labs, severity.ICU_HOURLY_LABS_SQL),
    (severity.run_lab_acute_rises, severity.LAB_ACUTE_RISES_SQL),
    (severity.run_lab_panel_completeness, severity.LAB_PANEL_COMPLETENESS_SQL),
    (timeline.store_patient_timeline, timeline.PATIENT_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_only_the_graver_form_of_a_condition_counts(spark):
    rows = [(1, "25000"), (1, "2504"), (2, " 0420\t"), (2, "420"), (3, "1740"), (3, "1970"), (4, None), (5, "v434"), (5, "71481")]
    got = severity.charlson_index(spark.createDataFrame(rows, "HADM_ID long, ICD9_CODE string"))
    assert {r.hadm_id: r.score for r in got.collect()} == {1: 2, 2: 6, 3: 6, 4: 0, 5: 2}


def test_baseline_reaches_back_exactly_seven_days(spark):
    start = dt.datetime(2150, 1, 1, 12)
    times = [start, start + dt.timedelta(days=7), start + dt.timedelta(days=14, microseconds=1)]
    rows = [(i, 1, 1, t, v) for i, (t, v) in enumerate(zip(times, [1.0, 1.5, 9.0]))]
    got = severity.lab_acute_rises(spark.createDataFrame(rows, "ROW_ID long, SUBJECT_ID long, ITEMID long, CHARTTIME timestamp_ntz, VALUENUM double"))
    assert [(r.row_id, r.baseline) for r in got.collect()] == [(1, 1.0)]
