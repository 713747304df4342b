"""Patient versions over deliveries and survival curves, on records made up for the test."""

import math

import pytest

from carelake.plans import survival
from carelake.plans.history import apply_delivery, patient_versions, patients_as_of
from carelake.plans.silver import dim_patients
from tests.oracle import assert_matches_sql

SCHEMA = "ROW_ID long, SUBJECT_ID long, GENDER string, DOB string, DOD string"


def test_versions_can_be_read_as_of_any_delivery(spark, tmp_path):
    born = "2100-01-01 00:00:00"
    deliveries = [
        [(1, 10, "F", born, None), (2, 20, "M", born, None), (3, None, "M", born, None)],
        [(4, 10, "F", born, None), (5, 20, "m", born, None)],  # 10 is sent again unchanged
        [],
        [(6, 10, "F", born, "2150-01-01 00:00:00"), (7, 20, "M", born, None), (8, None, "M", born, None), (9, 30, None, None, None)],
    ]
    path, frames = f"{tmp_path}/versions", [spark.createDataFrame(d, SCHEMA) for d in deliveries]
    for n in (0, 1, 1, 2, 3, 3):
        apply_delivery(spark, frames[n], n, path)
    versions = patient_versions(spark, path, dim_patients(frames[0]).schema)
    assert sorted(((r.row_id, r.valid_from, r.valid_to) for r in versions.collect())) == [(1, 0, 3), (2, 0, 1), (3, 0, None), (5, 1, 3), (6, 3, None), (7, 3, None), (9, 3, None)]
    as_of = [sorted(r.row_id for r in patients_as_of(versions, n).collect()) for n in range(4)]
    assert as_of == [[1, 2, 3], [1, 3, 5], [1, 3, 5], [3, 6, 7, 9]]


def test_survival_by_hand(spark):
    rows = [("a", 1, True), ("a", 1, False), ("a", 2, True), ("a", 5, True), ("a", 9, False), (None, 3, True), ("b", 3, False)]
    got = {(r.admission_type, r.day): (r.at_risk, r.deaths, r.survival) for r in survival.survival_curves(spark.createDataFrame(rows, "admission_type string, day int, died boolean")).collect()}
    want = {("a", 1): (5, 1, 4 / 5), ("a", 2): (3, 1, 4 / 5 * 2 / 3), ("a", 5): (2, 1, 4 / 15), (None, 3): (1, 1, 0.0)}
    assert got.keys() == want.keys() and all(g[:2] == w[:2] and math.isclose(g[2], w[2], abs_tol=1e-12) for g, w in ((got[k], want[k]) for k in want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_reference_sql(spark, data_root, folder):
    assert_matches_sql(survival.run_survival_after_discharge(spark, f"{data_root}/{folder}"), survival.SURVIVAL_AFTER_DISCHARGE_SQL, f"{data_root}/{folder}")
