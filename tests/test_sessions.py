"""Gap grouping and next-row lookup split over many partitions equal a brute-force scan."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.operators.sessions import gap_groups, next_in_order, running_total

BASE = dt.datetime(2150, 1, 1)

# One busy entity (0) and a few quiet ones; starts and lengths in hours.
intervals = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 0, 1, 2, 3]), st.integers(0, 400), st.integers(-5, 60)),
    min_size=1, max_size=60)


def _frame(spark, data):
    rows = [(e, i + 1, BASE + dt.timedelta(hours=s), BASE + dt.timedelta(hours=s + max(length, 0)))
            for i, (e, s, length) in enumerate(data)]
    return rows, spark.createDataFrame(rows, "entity int, tie long, start timestamp_ntz, stop timestamp_ntz")


def _brute_groups(rows, gap, against):
    out = {}
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r[0], []).append(r)
    for items in by_entity.values():
        items.sort(key=lambda r: (r[2], r[1]))
        group, max_end, prev_end = None, None, None
        for r in items:
            reference = max_end if against == "max_end" else prev_end
            if reference is None or (r[2] - reference).total_seconds() > gap:
                group = r[1]
            out[r[1]] = group
            max_end = r[3] if max_end is None else max(max_end, r[3])
            prev_end = r[3]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=intervals, against=st.sampled_from(["max_end", "previous_end"]), parts=st.integers(1, 9))
def test_gap_groups_match_brute_force(spark, data, against, parts):
    rows, df = _frame(spark, data)
    gap = 24 * 3600
    got = {r["tie"]: r["group_id"] for r in gap_groups(df, "entity", "start", "stop", "tie", gap, against, parts).collect()}
    assert got == _brute_groups(rows, gap, against)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=intervals, parts=st.integers(1, 9))
def test_next_in_order_matches_brute_force(spark, data, parts):
    rows, df = _frame(spark, data)
    got = {r["tie"]: (r["next_tie"], r["next_start"])
           for r in next_in_order(df, "entity", "start", "tie", ["tie", "start"], parts).collect()}
    expected = {}
    for e in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == e), key=lambda r: (r[2], r[1]))
        for a, b in zip(items, items[1:] + [None]):
            expected[a[1]] = (b[1], b[2]) if b else (None, None)
    assert got == expected


def test_mistyped_years_and_rows_without_an_entity(spark):
    # Made-up intervals: one ends in a year far beyond any real stay.
    rows = [(1, 1, dt.datetime(2150, 1, 1), dt.datetime(2999, 1, 1)), (1, 2, dt.datetime(2151, 1, 1), dt.datetime(2151, 1, 2)),
            (1, 3, dt.datetime(2999, 1, 3), dt.datetime(2999, 1, 4))]
    df = spark.createDataFrame(rows, "entity int, tie long, start timestamp_ntz, stop timestamp_ntz")
    groups = {r["tie"]: r["group_id"] for r in gap_groups(df, "entity", "start", "stop", "tie", 24 * 3600, "max_end", 3).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}
    alone = df.unionByName(df.selectExpr("CAST(NULL AS int) AS entity", "tie + 10 AS tie", "start", "stop"))
    got = {r["tie"]: r["next_tie"] for r in next_in_order(alone, "entity", "start", "tie", ["tie"], 3).collect()}
    assert got == {1: 2, 2: 3, 3: None, 11: None, 12: None, 13: None}


counts = st.lists(st.tuples(st.sampled_from([7, 7, 7, 8, 9]), st.integers(0, 1000), st.integers(1, 5)),
                  min_size=1, max_size=50, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=counts, parts=st.integers(1, 9))
def test_running_total_matches_brute_force(spark, data, parts):
    df = spark.createDataFrame(data, "item int, v int, c long")
    got = {(r["item"], r["v"]): r["running_c"] for r in running_total(df, "item", "v", "c", parts).collect()}
    expected = {}
    for item in {d[0] for d in data}:
        total = 0
        for _, v, c in sorted(d for d in data if d[0] == item):
            total += c
            expected[(item, v)] = total
    assert got == expected
