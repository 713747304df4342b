import hashlib
import os
import random
from collections import defaultdict

import pytest

from carelake.llm.line_dedup import LineRuns, drop_repeated_lines, run_line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs):
    """Brute force over (doc_id, text): lines before, dropped, and the checksum of the rest."""
    found, out = defaultdict(set), []
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                found[key(line)].add(doc)
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(found[key(x)]) < 3 or max(found[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 7])
def test_small_documents(spark, tmp_path, batches):
    license_line, other = "This line is in very many documents", "Élan vital, twenty characters"
    docs = [(i, f"own {i}\n {license_line.upper() if i % 2 else license_line}\t\n\n{other if i < 2 else other.lower()}") for i in range(40)]
    docs += [(99, None), (98, ""), (None, license_line), (5, license_line), (5, license_line), (39, f"{license_line}\n{license_line}"), (97, "\n\n")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, version int")
    df.drop("version").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, run_line_dedup(spark, str(tmp_path)).collect()), key=str)
    assert got == expected(docs)
    out = drop_repeated_lines(df, batches=batches)
    assert out.where("doc_id = 0").first().text == f"own 0\n\n{other}"


def test_runs_are_compacted_and_removed(spark):
    runs = LineRuns(spark, fanout=2, buckets=4)
    for start in (30, 20, 10, 0):
        runs.add(spark.createDataFrame([(i % 15, 0, start + i) for i in range(10 + start // 10)], "h1 long, h2 long, doc_id long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert {r.h1: r.holder for r in runs.common().collect()} == {i: 30 + i for i in range(11)}
    folders = list(runs.folders.values())
    runs.remove()
    assert not any(os.path.exists(f.removeprefix("file:")) for f in folders) and not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_later_documents_are_checked_against_earlier_ones(spark):
    rng = random.Random(3)
    lines = [f"A line of more than twenty letters, {k}" for k in range(25)]
    docs = [(i, "\n".join(rng.sample(lines, rng.randrange(5)) + [f"own {i}"])) for i in range(60)]
    rng.shuffle(docs)
    runs, want = LineRuns(spark, fanout=3), expected(docs)
    drop_repeated_lines(spark.createDataFrame(docs[:40], "doc_id long, text string"), batches=5, runs=runs)
    later = drop_repeated_lines(spark.createDataFrame(docs[40:], "doc_id long, text string"), batches=2, runs=runs)
    runs.remove()
    got = {(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in later.collect()}
    assert got == {w for w in want if w[0] in {d for d, _ in docs[40:]}} and any(w[2] for w in got)


def test_odd_and_empty_tables(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, run_line_dedup(spark, odd).collect()), key=str) == expected(docs)
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
