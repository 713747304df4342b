import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import quality as q
from carelake.llm.words import utf8


def test_ngram_sets_are_whole_and_distinct():
    texts = ["abab", None, "é", "", "abcde", "a"]
    grams, starts = q.ngram_sets(*utf8(pa.array(texts)))
    want = [len({b[i:i + n] for n in q.NGRAMS for i in range(len(b) - n + 1)}) for b in ((t or "").encode() for t in texts)]
    assert np.diff(starts).tolist() == want


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = {r.doc_id: r for r in q.run_quality(spark, folder).collect()}
    assert len(rows) == 10_000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    labels = [(rows[d], y) for d, y in duckdb.sql(f"SELECT doc_id, quality FROM '{folder}/labels.parquet'").fetchall() if rows[d].held_out]
    good, bad = [np.array([r.score for r, y in labels if y == k]) for k in (1, 0)]
    auc = (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean()
    print(f"held out: AUC {auc:.4f}, good kept {(good >= 0.3).mean():.4f}, bad rejected {(bad < 0.3).mean():.4f}, {len(good)} and {len(bad)}")
    assert auc > 0.9


def test_odd_tables_and_no_labels(spark, odd):
    out = q.run_quality(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/documents.parquet").count() and out.where("score IS NULL").count() == 0
    docs = spark.createDataFrame([(1, "a text", 3), (None, None, 4)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, q.drop_low_quality(docs, none).collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    assert q.drop_low_quality(docs.where("false"), none).count() == 0


def test_scores_match_the_formula(spark):
    """The column against the score written out with sets, for a model with made-up weights."""
    size = 1 << q.FEATURE_BITS
    packed = np.random.default_rng(1).normal(size=2 * size + 1).astype(np.float32)
    packed[size:-1] = packed[size:-1] ** 2
    texts = [None, "", "a", "some words", "Some words, and more of them. " * 30, "é\x00" * 70_000]
    want = []
    for t in texts:
        b = (t or "").encode()
        grams = set(q.ngram_sets(np.frombuffer(b, np.uint8), np.array([0, len(b)]))[0].tolist())
        margin = sum(float(packed[g]) for g in grams) / max(sum(float(packed[size + g]) for g in grams) ** 0.5, 1e-9) + float(packed[-1])
        want.append(1 / (1 + np.exp(-(0.7 * margin + 0.2))))
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.s for r in df.select("i", q.quality_score(df.text, (0.7, 0.2, packed)).alias("s")).orderBy("i").collect()]
    assert got == pytest.approx(want, abs=1e-5)
