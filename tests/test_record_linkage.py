"""Which patient records are taken for one person. All records are made up for the test."""

from carelake.plans.models import patient_record_linkage


def test_records_join_only_on_an_id_or_on_traits_that_one_patient_has(spark):
    rows = [
        (1, 10, "F", "2100-01-01 00:00:00"), (2, 10, "M", "2100-01-02 00:00:00"),  # conflicting records of one id
        (3, 20, "M", "2110-05-05 00:00:00"), (4, 30, "m ", "2110-05-05 00:00:00"),  # two patients alike
        (5, None, "f", "2100-01-01 00:00:00"),  # only patient 10 fits
        (6, None, "M", "2110-05-05 00:00:00"),  # two fit
        (7, None, None, "2100-01-01 00:00:00"), (8, None, "F", "unknown"),
        (5, None, "f", "2100-01-01 00:00:00"),  # repeated row
    ]
    linked = patient_record_linkage(spark.createDataFrame(rows, "ROW_ID long, SUBJECT_ID long, GENDER string, DOB string")).collect()
    assert len(linked) == 8
    assert {r.row_id: r.identity_id for r in linked} == {1: 10, 2: 10, 3: 20, 4: 30, 5: 10, 6: -6, 7: -7, 8: -8}
