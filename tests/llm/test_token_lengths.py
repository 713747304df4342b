import os
import random

import tiktoken

from carelake.llm import token_lengths as tl


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1500, 1500, 4000]
    hist = tl.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    rows = {r.n_tokens: r for r in hist.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.n_docs == lengths.count(limit) and r.docs_within == sum(n <= limit for n in lengths)
        assert r.docs_longer == sum(n > limit for n in lengths) and r.tokens_within == sum(n for n in lengths if n <= limit)
        assert r.tokens_truncated == sum(min(n, limit) for n in lengths)
    limits = {r.context_limit: (r.docs_within, r.tokens_truncated) for r in tl.truncated_totals(hist, [4, 2000]).collect()}
    assert limits == {4: (3, 3 + 4 * 6), 2000: (8, sum(min(n, 2000) for n in lengths))}
    assert {r.share: r.n_tokens for r in tl.length_quantiles(hist, [0.5, 1.0]).collect()} == {0.5: 5, 1.0: 4000}
    assert tl.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_lengths_of_odd_documents(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tl.VOCABULARY)
    encoding = tl._encoding(open(path, "rb").read())
    assert isinstance(encoding, tiktoken.Encoding)
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    want = [len(encoding.encode_ordinary(t or "")) for t in texts]
    out = tl.run_token_lengths(spark, odd).collect()
    assert sum(r.n_docs for r in out) == len(texts)
    assert max(r.tokens_within for r in out) == sum(want) and {r.n_tokens for r in out} == set(want)


def test_long_runs_of_white_space(monkeypatch):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], tl.VOCABULARY), "rb").read()
    assert tl.count_tokens(" " * 3_000_000, ranks) == 3_000_000 and tl.count_tokens("a" + "\n" * 3_000_000 + "b", ranks) > 1
    monkeypatch.setattr(tl, "LONG_BLANK", 4)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice([" ", "  ", "\n", "\t \n  ", "\x1c", "\x85", "a", "it's", "1", ".", "é"]) for _ in range(rng.randrange(20)))
        assert tl.count_tokens(text, ranks) == len(tl._encoding(ranks).encode_ordinary(text)), repr(text)
