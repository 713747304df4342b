import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.periodic_runs import digest_runs, find_periodic_runs, find_runs, restore, transform


def brute_runs(words):
    """Every run by its definition, from the smallest period up."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def order(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


def brute_text(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = order(brute_runs(words))
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_transform_is_undone():
    x = np.random.default_rng(1).integers(0, 3 * 2 ** 30, (3, 64)).astype(np.uint64)
    assert (restore(transform(x)) == x).all()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=25), st.integers(1, 6)), max_size=8))
def test_runs_match_their_definition(pieces):
    words = [w for piece, times in pieces for w in piece * times]
    found = find_runs(np.array(words, np.int64)) if words else np.zeros((0, 3))
    assert [tuple(r) for r in found.tolist()] == order(brute_runs(words))


@pytest.mark.parametrize("period, times, size", [(1, 5000, 40), (37, 5, 3), (700, 2, 50), (512, 7, 1000)])
def test_long_periods(period, times, size):
    rng = np.random.default_rng(period)
    words = np.concatenate([rng.integers(100, 200, 90), np.tile(rng.integers(0, size, period), times), rng.integers(100, 200, 33)])
    assert [tuple(r) for r in find_runs(words).tolist()] == order(brute_runs(words.tolist()))


TEXTS = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "x y z " * 7, "go\x0bgo\x0cstop\r\n" * 6 + "end", "é ü " * 9 + " ".join(map(str, range(40))) + " é ü" * 9,
         " ".join(["w"] * 20 + ["v"] + ["w"] * 20 + ["v"] + ["w"] * 20), "n" * 600_000 + " tail", "\x00 b " * 8]


def test_texts(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "extra")]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, periodic string"))
    got = sorted((r.doc_id, [tuple(x) for x in r.periodic.runs], r.periodic.text) for r in found.collect())
    assert got == sorted((i, *brute_text(t)) for i, t, _ in rows)
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_very_long_text_of_one_word(spark):
    n = 300_000
    row = digest_runs(spark.createDataFrame([(1, "la " * n)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, n, 1, 1000 * n)
    assert row.collapsed_sha256 == hashlib.sha256(b"la").hexdigest()


def test_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = {(r.doc_id, r.n_runs, r.runs_sha256, r.collapsed_sha256) for r in digest_runs(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = set()
    for row in docs.collect():
        words = len((row.text or "").split())
        if words < 1500:  # the definition is slow on long texts
            runs, text = brute_text(row.text)
            expected.add((row.doc_id, len(runs), sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(text)))
    assert len(expected) > 500 and expected <= got
