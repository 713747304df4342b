"""Streaming jobs on small made-up lab result files, stopped and restarted from a checkpoint."""

import datetime as dt
import tempfile

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.plans.incremental import read_bucketed
from carelake.streaming.labs import _alert_step, abnormal_alerts_stream, dedup_stream, earliest_alert, ingest_to_bronze, lab_stream

SCHEMA = ("ROW_ID long, SUBJECT_ID long, HADM_ID long, ITEMID long, CHARTTIME timestamp_ntz, VALUE string, "
          "VALUENUM double, VALUEUOM string, FLAG string")
T0 = dt.datetime(2150, 1, 1, 8, 0)


def _row(rid, hours):
    # Made-up lab results for the test.
    return (rid, 10, None, 70001, T0 + dt.timedelta(hours=hours), "1.0", 1.0, "mg/dL", None)


DELIVERIES = [[_row(1, 0), _row(2, 1)], [_row(2, 1), _row(3, 2)], [_row(4, 3), _row(4, 3), _row(1, 0)]]


def _deliver(spark, landing, index):
    spark.createDataFrame(DELIVERIES[index], SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{index}")


def test_late_rows_are_kept_and_alerts_ignore_batch_boundaries(spark):
    # Made-up results: one far in the future, then rows years behind it, some of them repeats.
    abnormal = lambda rid, hours: (*_row(rid, hours)[:-1], "abnormal")
    files = [[abnormal(1, 900_000)], [abnormal(5, 30), abnormal(2, 20)], [abnormal(3, 10), abnormal(5, 30)], [abnormal(4, 25), abnormal(1, 900_000)]]
    base = tempfile.mkdtemp(prefix="carelake-late-")
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/part-{k}")
    schema = spark.createDataFrame([], SCHEMA).schema
    for per_batch in (1, 100):
        read = lambda: lab_stream(spark, f"{base}/landing/*", schema, per_batch)
        dedup_stream(read(), f"{base}/unique-{per_batch}", f"{base}/cp-unique-{per_batch}")
        assert sorted(r["ROW_ID"] for r in spark.read.parquet(f"{base}/unique-{per_batch}").collect()) == [1, 2, 3, 4, 5]
        abnormal_alerts_stream(spark, read(), f"{base}/alerts-{per_batch}", f"{base}/cp-alerts-{per_batch}")
        alerts = read_bucketed(spark, f"{base}/alerts-{per_batch}").collect()
        assert [(r["subject_id"], r["alert_time"]) for r in alerts] == [(10, T0 + dt.timedelta(hours=25))]


def test_ingest_and_dedup_survive_a_restart(spark):
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    landing = f"{base}/landing"
    schema = spark.createDataFrame([], SCHEMA).schema
    for index in (0, 1):
        _deliver(spark, landing, index)
    ingest_to_bronze(lab_stream(spark, f"{landing}/*", schema), f"{base}/bronze", f"{base}/cp-bronze")
    dedup_stream(lab_stream(spark, f"{landing}/*", schema), f"{base}/unique", f"{base}/cp-unique")
    _deliver(spark, landing, 2)
    ingest_to_bronze(lab_stream(spark, f"{landing}/*", schema), f"{base}/bronze", f"{base}/cp-bronze")
    dedup_stream(lab_stream(spark, f"{landing}/*", schema), f"{base}/unique", f"{base}/cp-unique")
    bronze = sorted(r["ROW_ID"] for r in spark.read.parquet(f"{base}/bronze").collect())
    assert bronze == sorted(r[0] for d in DELIVERIES for r in d)
    unique = sorted(r["ROW_ID"] for r in spark.read.parquet(f"{base}/unique").collect())
    assert unique == [1, 2, 3, 4]


class _State:
    """Minimal stand-in for Spark's per-group state, driven by the test."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


HOUR_US = 3600 * 1_000_000


@settings(max_examples=60, deadline=None)
@given(hours=st.lists(st.integers(0, 400), min_size=1, max_size=30), seed=st.randoms(use_true_random=False),
       cuts=st.integers(1, 6))
def test_alert_state_gives_the_earliest_alert_in_any_arrival_order(hours, seed, cuts):
    rows = [(i + 1, h * HOUR_US) for i, h in enumerate(hours)]
    arrival = rows[:]
    seed.shuffle(arrival)
    state, emitted = _State(), []
    size = max(1, len(arrival) // cuts)
    for start in range(0, len(arrival), size):
        batch = arrival[start:start + size]
        frame = pd.DataFrame({"ROW_ID": [r[0] for r in batch], "t": [r[1] for r in batch]})
        for out in _alert_step((42,), iter([frame]), state):
            emitted.append(int(out["alert_time"].iloc[0].value // 1000))
    expected = earliest_alert([r[1] for r in rows], [r[0] for r in rows])
    assert (min(emitted) if emitted else None) == expected


def test_overdue_tests_are_alerted_and_alerts_withdrawn_by_late_records(spark, tmp_path):
    """All records are made up for the test."""
    from carelake.streaming.overdue import OverdueTest

    watch = OverdueTest(f"{tmp_path}/watch", item=5)
    admissions, labs = "ROW_ID long, HADM_ID long, SUBJECT_ID long, ADMITTIME string", "SUBJECT_ID long, ITEMID long, CHARTTIME timestamp_ntz"

    def arrive(part, records, results):
        spark.createDataFrame(records, admissions).coalesce(1).write.parquet(f"{tmp_path}/admissions/{part}")
        frame = spark.createDataFrame(results, "s long, i long, t string").selectExpr("s AS SUBJECT_ID", "i AS ITEMID", "CAST(t AS timestamp_ntz) AS CHARTTIME")
        frame.coalesce(1).write.parquet(f"{tmp_path}/labs/{part}")
        watch.run(spark.readStream.schema(admissions).parquet(f"{tmp_path}/admissions/*"),
                  spark.readStream.schema(labs).parquet(f"{tmp_path}/labs/*"), f"{tmp_path}/checkpoint")
        return sorted(r.hadm_id for r in watch.alerts(spark).collect())

    day = "2100-01-0{} 08:00:00".format
    first = [(10, 1, 100, day(1)), (11, 2, 200, day(1)), (12, 3, None, day(1)), (13, 4, 400, day(5)), (14, 5, 500, "unknown")]
    assert arrive(0, first, [(900, 9, day(3)), (200, 5, day(2))]) == [1, 3]
    assert arrive(1, [(15, 2, 600, day(1))], [(100, 5, day(1))]) == [3]  # a late result; a higher record id changes nothing
    assert arrive(2, [(1, 2, 700, day(1))], [(900, 9, day(4))]) == [2, 3]  # admission 2 was another patient's
    watch.finish(spark)
    assert sorted(r.hadm_id for r in watch.alerts(spark).collect()) == [2, 3, 4]
