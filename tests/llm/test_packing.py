import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm.packing import END_ID, VOCABULARY, pack, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def unpack(pieces, sequence):
    """Ids of every document, put together again, after a check of all places."""
    places, docs = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert len(r.ids) == 4 * r.length > 0
        places[r.sequence_id, r.sequence_tokens].append((r.offset, r.length))
        docs[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4")))
    for (_, capacity), parts in places.items():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] == capacity
        assert capacity == sequence or capacity & capacity - 1 == 0
    out = {}
    for doc, parts in docs.items():
        parts.sort(key=lambda p: p[0])
        assert [p[0] for p in parts] == np.cumsum([0] + [len(p[2]) for p in parts])[:-1].tolist()
        out[doc] = np.concatenate([p[2] for p in parts]).tolist()
        assert {p[1] for p in parts} == {len(out[doc])}
    return out


def whole_ids(texts):
    coded = Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids + [END_ID] for e in coded]


TEXTS = [None, "", " \n", "It's DON'T\tİstanbul ΟΔΟΣ　é e ́", "<|endoftext|>a <|startoftext|> b", "ab" * 50_000, "12 34,5\x1f6\xa07 " * 3000,
         "J\u030c.T\u0308 ab's 'SELF-x'd .'tis we'll' a'1 A1b2 O\u0308l", "日本語のテキスト 한국어", "x\x00y \x85 z"]


@pytest.mark.parametrize("window", [1, 5000, 1 << 21])
def test_round_trip_of_odd_texts(spark, window):
    docs = spark.createDataFrame([(f"d{i}", t, 1) for i, t in enumerate(TEXTS)], "doc_id string, text string, length int").coalesce(2)
    got = unpack(pack_documents(docs, PATH, sequence=256, window_tokens=window).collect(), 256)
    assert got == {f"d{i}": ids for i, ids in enumerate(whole_ids(TEXTS))}


def test_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"])
    rows = docs.collect()
    assert unpack(pack_documents(spark.createDataFrame(rows, docs.schema), PATH).collect(), 4096) == dict(zip([r.doc_id for r in rows], whole_ids([r.text for r in rows])))


def test_repeated_rows_and_empty_table(spark):
    pieces = pack_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string"), PATH).collect()
    assert sum(r.length for r in pieces) == 3 + 3 + 2
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60))
def test_sequences_are_full_and_take_each_token_once(lengths):
    pieces, capacity = pack(np.array(lengths, np.int64), 32, 10)
    assert capacity.sum() == sum(lengths)
    assert (np.bincount(pieces[:, 3], pieces[:, 2], len(capacity)) == capacity).all()
    for i, n in enumerate(lengths):
        own = pieces[pieces[:, 0] == i]
        own = own[np.argsort(own[:, 1])]
        assert (own[:, 1] == np.r_[0, np.cumsum(own[:, 2])][:-1]).all() and own[:, 2].sum() == n


def test_cost_is_even_where_documents_are_much_shorter_than_sequences():
    lengths = np.random.default_rng(3).lognormal(5.5, 1, 5000).astype(int).clip(1, 1000)
    pieces, capacity = pack(lengths, 4096, 0)
    full = np.flatnonzero(capacity == 4096)
    squares = np.bincount(pieces[:, 3], pieces[:, 2].astype(float) ** 2)[full]
    in_order = np.bincount(np.cumsum(lengths) // 4096, lengths.astype(float) ** 2)[:len(full)]
    assert squares.std() < in_order.std() / 3
    assert len(pieces) < len(lengths) + len(capacity)
