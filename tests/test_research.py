"""Jobs for research: study cohort, note findings, screens of diagnoses, courses of disease, ranked search."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from carelake.plans import associations, cohort, note_findings
from carelake.plans.note_index import add_notes, search_notes
from carelake.plans.sequences import category_events, frequent_sequences
from carelake.session import work_dir
from carelake.sources.extracts import read_extract
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(cohort.store_icu_study_cohort, cohort.ICU_STUDY_COHORT_SQL),
                                     (note_findings.run_note_findings, note_findings.NOTE_FINDINGS_SQL)])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_denials_reach_to_the_end_of_their_sentence(spark):
    rows = [  # notes made up for the test
        (1, "No pericardial effusion. Stable small left EFFUSION."),
        (1, "No pericardial effusion. Stable small left EFFUSION."),
        (2, "Denies pain\nconsolidation; effusions, nothing new: effusion not seen"),
        (3, "without cardiomegaly or effusion, effusion"), (4, "knot effusion"), (5, None), (6, ""),
    ]
    notes = spark.createDataFrame([(i, i, None, None, t) for i, t in rows], "ROW_ID long, SUBJECT_ID long, HADM_ID long, ISERROR string, TEXT string")
    got = {(r.row_id, r.finding): (r.mentions, r.denied, r.present) for r in note_findings.note_findings(notes).collect()}
    assert got == {(1, "effusion"): (2, 1, True), (2, "consolidation"): (1, 0, True), (2, "effusion"): (1, 0, True),
                   (3, "cardiomegaly"): (1, 1, False), (3, "effusion"): (2, 2, False), (4, "effusion"): (1, 0, True)}


def test_associations_keep_the_stated_share_of_false_discoveries(spark, sf001):
    lab, diagnoses = read_extract(spark, sf001, "labevents"), read_extract(spark, sf001, "diagnoses_icd")
    got = associations.lab_diagnosis_associations(lab, diagnoses, rate=0.9)
    rows = got.collect()
    assert_matches_sql(got.drop("significant"), associations.ASSOCIATION_COUNTS_SQL, sf001)
    p_values = sorted(math.erfc(math.sqrt(r.chi2 / 2)) for r in rows if r.chi2 is not None)
    limit = max((p for i, p in enumerate(p_values, 1) if p <= 0.9 * i / len(p_values)), default=-1)
    assert limit > 0 and len({r.significant for r in rows}) == 3
    for r in rows:
        assert r.significant == (None if r.chi2 is None else math.erfc(math.sqrt(r.chi2 / 2)) <= limit)


def _sequences_by_trying_all(events, min_share, min_patients):
    patients = defaultdict(lambda: defaultdict(set))
    for subject, at, category in events:
        patients[subject][at].add(category)
    followers = Counter()
    for stays in patients.values():
        times = sorted(stays)
        followers.update({s for n in range(2, len(times) + 1) for some in combinations(times, n) for s in product(*(stays[t] for t in some))})
    return {s: n for s, n in followers.items() if n >= min_patients and n >= min_share * len(patients)}


@pytest.mark.parametrize("seed,share", [(1, 0.1), (2, 0.3), (3, 0.0)])
def test_sequences_are_those_found_by_trying_all(spark, seed, share):
    dice = random.Random(seed)
    events = sorted({(dice.randrange(25), dice.randrange(5), dice.choice("ABCD")) for _ in range(160)})
    found = frequent_sequences(spark.createDataFrame(events, "subject_id long, at int, category string"), share, 2)
    expected = _sequences_by_trying_all(events, share, 2)
    assert expected and {tuple(r.categories): r.patients for r in found.collect()} == expected


def test_blank_codes_and_unknown_times_give_no_events(spark):
    admissions = spark.sql("""SELECT * FROM VALUES (1L, 7L, timestamp_ntz'2100-01-01'), (2L, 7L, NULL), (3L, NULL, timestamp_ntz'2100-01-01')
                              AS t(hadm_id, subject_id, admittime)""")
    codes = spark.createDataFrame([(1, " e8120 "), (1, "E812"), (1, " "), (1, None), (2, "4280"), (3, "4280")], "HADM_ID long, ICD9_CODE string")
    events = category_events(admissions, codes)
    assert [(r.subject_id, r.category) for r in events.collect()] == [(7, "E812")]
    assert frequent_sequences(events).count() == 0 and frequent_sequences(events.limit(0)).count() == 0


def test_search_ranks_notes_of_all_deliveries_and_a_delivery_can_be_repeated(spark):
    # Notes made up for the test.
    first = [(2, "Fever, fever and cough"), (4, "No complaints"), (6, None)]
    second = [(1, "FEVER"), (3, "Café near the ward"), (5, "cafe"), (2, "Fever, fever and cough")]
    path = f"{work_dir(spark, 'test-index')}/index"
    for delivery, notes in ((0, first), (1, second), (1, second), (0, first)):
        add_notes(spark, spark.createDataFrame(notes, "row_id long, text string"), path, delivery)
    got = search_notes(spark, path, ["Fever", "café", "absent"]).collect()
    assert sorted((r.search, r["rank"], r.row_id) for r in got) == [("Fever", 1, 1), ("Fever", 2, 2), ("café", 1, 3)]
    lengths = [4, 2, 0, 1, 4, 1]
    idf = math.log(1 + (6 - 2 + 0.5) / 2.5)
    expected = idf * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 1 / (sum(lengths) / 6)))
    assert next(r.score for r in got if r.row_id == 1) == pytest.approx(expected, abs=1e-6)
