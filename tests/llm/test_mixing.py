import math

import pytest
from pyspark.sql import functions as F

from carelake.llm.mixing import mix_sources, run_mix_sources, source_weights, word_tokens


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, "big" if i % 10 < 7 else "mid" if i % 10 < 9 else None, "w " * (i % 50) + "w", 5) for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, mix_order int")


def test_repeat_limit_is_met_and_every_document_used(spark, corpus):
    weights = {r.source: r for r in source_weights(corpus.withColumn("tokens", word_tokens(F.col("text"))), max_repeats=2.0).collect()}
    assert math.isclose(sum(w.weight for w in weights.values()), 1)
    assert math.isclose(max(w.epochs for w in weights.values()), 2, rel_tol=1e-4)
    assert math.isclose(min(w.epochs for w in weights.values()), 1, rel_tol=1e-6)
    mixed = mix_sources(corpus, max_repeats=1.7).cache()
    assert mixed.select("doc_id").distinct().count() == 6000 and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    used = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(word_tokens(F.col("text")))).collect()}
    had = {r[0]: r[1] for r in corpus.groupBy("source").agg(F.sum(word_tokens(F.col("text")))).collect()}
    want = {r.source: r.epochs for r in source_weights(corpus.withColumn("tokens", word_tokens(F.col("text"))), max_repeats=1.7).collect()}
    assert all(math.isclose(used[s] / had[s], want[s], rel_tol=0.1) for s in had)


def test_entropy_target(spark, corpus):
    weights = source_weights(corpus.withColumn("tokens", word_tokens(F.col("text"))), entropy=1.0).collect()
    assert math.isclose(-sum(w.weight * math.log(w.weight) for w in weights), 1.0, abs_tol=1e-4)


def test_entropy_below_that_of_the_natural_mix(spark, corpus):
    tokens = corpus.withColumn("tokens", word_tokens(F.col("text")))
    weights = source_weights(tokens, entropy=0.5).collect()
    assert math.isclose(-sum(w.weight * math.log(w.weight) for w in weights), 0.5, abs_tol=1e-4)
    assert math.isclose(max(w.epochs for w in weights), 1, rel_tol=1e-6)
    with pytest.raises(ValueError, match="not 1.5"):
        source_weights(tokens, entropy=1.5)


def test_mix_matches_a_plain_version(spark, sf001):
    """Weights by a fine search in plain Python, and the tokens that each source contributes."""
    docs = [(r.source, len((r.text or "").split(" ")) if r.text else 0) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    had = {s: sum(n for t, n in docs if t == s) for s in {s for s, _ in docs}}
    total = sum(had.values())
    for step in range(100_001):
        gain = {s: (n / total) ** (step / 100_000 - 1) for s, n in had.items() if n}
        if max(gain.values()) / min(gain.values()) <= 2:
            break
    want = {s: had[s] * g / min(gain.values()) for s, g in gain.items()}
    mixed = run_mix_sources(spark, sf001)
    used = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("tokens")).collect()}
    longest = max(n for _, n in docs)
    assert used.keys() == want.keys() and all(abs(used[s] - want[s]) <= longest + 1e-3 * want[s] for s in want)
    assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").count() == 0


def test_budget_below_the_corpus(spark, corpus):
    total = corpus.agg(F.sum(word_tokens(F.col("text")))).first()[0]
    used = mix_sources(corpus, budget=total // 2).agg(F.sum(word_tokens(F.col("text")))).first()[0]
    assert math.isclose(used, total // 2, rel_tol=0.08)


def test_small_sources_keep_their_weight(spark):
    # 100 documents in each of three sources, 600 sources of one document, and a large source.
    rows = [(i, f"s{i % 3}" if i < 300 else f"one{i}" if i < 900 else "large", "a b c d") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for share in (0.2, 0.4, 0.6):
        used = {r[0]: r[1] for r in mix_sources(docs, max_repeats=1.0, budget=int(4 * 5000 * share)).groupBy("source").count().collect()}
        assert all(abs(used.get(s, 0) - 100 * share) <= 1 for s in ("s0", "s1", "s2")) and abs(used["large"] - 4100 * share) <= 1
        assert abs(sum(n for s, n in used.items() if s.startswith("one")) - 600 * share) < 60


def test_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    out = run_mix_sources(spark, odd)
    assert out.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    blank = spark.createDataFrame([(1, None, None), (None, "a", ""), (None, "a", "b c"), (None, "a", "b c")], schema)
    assert mix_sources(blank).where("mix_epoch = 0").count() == 4
