import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import decontamination as dc
from carelake.llm import words as w
from carelake.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
split = lambda text: WORD.findall((text or "").translate(LOWER))


def expected(docs, benchmark, window=10):
    """Brute force: every window of every item as a tuple of words."""
    phrases = {}
    for item, text in benchmark:
        said = split(text)
        size = min(window, len(said))
        for i in range(len(said) - size + 1 if said and item is not None else 0):
            phrases.setdefault(tuple(said[i:i + size]), set()).add(item)
    sizes, out = sorted({len(p) for p in phrases}), []
    for doc, text in docs:
        said, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(said) - size + 1):
                if found := phrases.get(tuple(said[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        names = ",".join(sorted(map(str, items)))
        out.append((doc, len(said), len(hit), len(items), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abA é,.\n1", max_size=30), max_size=8), st.integers(4, 40))
def test_words_are_told_apart(texts, chunk):
    before, w.CHUNK = w.CHUNK, chunk
    w._powers.cache_clear()
    try:
        hashes, rows = w.word_hashes(*w.utf8(pa.array(texts, pa.string())))
        said = [split(t) for t in texts]
        assert np.diff(rows).tolist() == [len(s) for s in said]
        names = [x for s in said for x in s if len(x.encode()) <= chunk]
        if max([0, *(len(x.encode()) for s in said for x in s)]) <= chunk:
            assert len(set(hashes.tolist())) == len(set(names)) == len(set(zip(hashes.tolist(), names)))
    finally:
        w.CHUNK = before
        w._powers.cache_clear()


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), min_size=1, max_size=5))
def test_index_finds_all_occurrences(text, phrases):
    text = np.array([*text, 0])
    index = FMIndex(text, 4, step=3)
    found, low, high = index.search(np.array([[0] * (4 - len(p)) + p for p in phrases]))
    got = {int(f): sorted(index.locate(np.arange(a, b)).tolist()) for f, a, b in zip(found, low, high)}
    want = {k: [i for i in range(len(text)) if text[i:i + len(p)].tolist() == p] for k, p in enumerate(phrases)}
    assert got == {k: v for k, v in want.items() if v}


def test_planted_passages(spark, tmp_path, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(30))
    benchmark = [(1, passage), (2, "Short item!"), (3, None), (None, "w1"), (4, "..."), (10, passage + " more"), (2, "second row of two")]
    docs = [(0, passage.upper()), (1, f"x {' '.join(passage.split()[3:12])}"), (2, f"{' '.join(passage.split()[3:13])} short, ITEM short item"),
            (3, None), (4, ""), (5, "short"), (6, "item second row of two " * 3000), (7, "short"), (8, "item"), (8, "item")]
    spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, found int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = expected(docs, benchmark)
    assert sorted(map(tuple, dc.run_benchmark_overlap(spark, str(tmp_path)).collect()), key=str) == want
    monkeypatch.setattr(dc, "BLOCK_CHARS", 60)
    assert sorted(map(tuple, dc.run_benchmark_overlap(spark, str(tmp_path)).collect()), key=str) == want


def test_odd_and_empty_tables(spark, odd):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{odd}/{name}.parquet").collect()]
    assert sorted(map(tuple, dc.run_benchmark_overlap(spark, odd).collect()), key=str) == expected(read("documents", "doc_id"), read("benchmark", "item_id"))
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark(docs, items).count() == 0
    assert dc.find_benchmark(spark.createDataFrame([(1, "a b")], docs.schema), items).first().found.n_words == 2
