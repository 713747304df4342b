"""Matched pairs are mutual, near, and stable: no two admissions would both rather have each other."""

import math
import random
import statistics

import pytest

from carelake.plans.matching import match_pairs, run_matched_cohort


def _check(rows, limit=0.2):
    """rows: key -> (treated, score, match)"""
    odds = {k: math.log(s / (1 - s)) for k, (_, s, _) in rows.items()}
    width = limit * statistics.pstdev(odds.values()) + 1e-9
    own = {}
    for k, (treated, _, match) in rows.items():
        own[k] = math.inf if match is None else abs(odds[k] - odds[match])
        if match is not None:
            assert rows[match][2] == k and rows[match][0] != treated and own[k] <= width
    for a in (k for k, r in rows.items() if r[0]):
        for b in (k for k, r in rows.items() if not r[0]):
            distance = abs(odds[a] - odds[b]) + 1e-9
            assert distance > width - 2e-9 or distance >= own[a] or distance >= own[b]
    return sum(r[2] is not None for r in rows.values()) // 2


@pytest.mark.parametrize("seed,scores", [(1, 7), (2, 60), (3, 10_000)])
def test_no_two_rows_prefer_each_other(spark, seed, scores):
    dice = random.Random(seed)
    data = [(i, dice.random() < 0.4, (dice.randrange(scores) + 1) / (scores + 1)) for i in range(300)]
    matched = match_pairs(spark.createDataFrame(data, "id long, t boolean, score double"), "id", "t")
    assert _check({r.id: (r.t, r.score, r.match_id) for r in matched.collect()}) > 50


def test_rows_of_one_kind_stay_unmatched(spark):
    data = spark.createDataFrame([(1, True, 0.5), (2, True, 0.5)], "id long, t boolean, score double")
    assert [r.match_id for r in match_pairs(data, "id", "t").collect()] == [None, None]
    assert match_pairs(data.limit(0), "id", "t").count() == 0


def test_weekend_admissions_match_alike_weekday_admissions(spark, sf001):
    rows = run_matched_cohort(spark, sf001).collect()
    assert all(0 < r.score < 1 for r in rows) and len({r.hadm_id for r in rows}) == len(rows)
    pairs = _check({r.hadm_id: (r.weekend, r.score, r.match_hadm_id) for r in rows})
    assert pairs > 0.8 * min(sum(r.weekend for r in rows), sum(not r.weekend for r in rows))
