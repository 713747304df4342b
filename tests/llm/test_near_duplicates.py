import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import near_duplicates as nd
from carelake.llm.words import utf8, word_hashes

WORDS = [a + b for a in "bcdfghjkl" for b in ("an", "e", "ör", "ust", "i")]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng, words, times):
    words = words.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "edit"
    return " ".join(words)


def brute_force(docs, rarity):
    """Smallest doc_id reachable over all pairs of weighted Jaccard similarity 0.8 or more."""
    sets = {}
    for doc, said in docs:
        h, w, _ = nd.elements(*word_hashes(*utf8(pa.array([said], pa.string()))), rarity)
        sets[doc] = dict(zip(h.tolist(), w.tolist())) or {said or "": 1.0}
    label, similar = {d: d for d in sets}, {}
    for a, b in combinations(sorted(sets), 2):
        shared = sum(w for h, w in sets[a].items() if h in sets[b])
        similar[a, b] = shared / (sum(sets[a].values()) + sum(sets[b].values()) - shared)
    for _ in sets:
        for (a, b), s in similar.items():
            if s >= nd.SIMILARITY:
                label[a] = label[b] = min(label[a], label[b])
    return label, similar


@pytest.mark.parametrize("tile", [2048, 6])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(nd, "TILE_DOCS", tile)
    rng = random.Random(tile)
    docs = [(i, text(rng, rng.choice([3, 40, 150]))) for i in range(40)]
    for i in range(40, 110):
        source = docs[rng.randrange(12)][1]
        docs.append((i, rng.choice([source, source.upper() + "!", edited(rng, source, 1), edited(rng, source, 12), source + " " + source])))
    docs += [(200, None), (201, ""), (202, "!!"), (203, "??"), (204, "!!"), (205, "one two"), (206, "One, two")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, bands int")
    want, similar = brute_force(docs, nd.shingle_rarity(df))
    assert {r.doc_id: r.class_id for r in nd.find_near_duplicates(df).collect()} == want
    assert len(set(want.values())) < 100
    kept = nd.drop_near_duplicates(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    agree, want = 0, 0.0
    for _ in range(60):
        shared, own = rng.integers(1, 2 ** 63, 300, dtype=np.uint64), rng.integers(1, 2 ** 63, (2, 60), dtype=np.uint64)
        weight = lambda h: (1 + (h % np.uint64(7)) / 3).astype(np.float32)
        bands = []
        for side in own:
            h = np.concatenate([shared, side])
            bands.append(nd.sample_bands(h, weight(h), np.array([0, len(h)]))[0])
        agree += (bands[0] == bands[1]).sum()
        s = weight(shared).sum()
        want += nd.BANDS * (s / (s + sum(weight(x).sum() for x in own))) ** nd.ROWS
    assert abs(agree - want) < 4 * np.sqrt(want)


def test_repeated_rows_nulls_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words than those here"), (None, "a b c d e f"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, nd.drop_near_duplicates(df).collect()), key=str) == sorted(set(rows), key=str)
    assert nd.find_near_duplicates(df.where("false")).count() == 0


def test_each_text_of_a_repeated_id_counts_by_itself(spark):
    a, b = text(random.Random(1), 60), text(random.Random(2), 60)
    rows = [(1, a), (5, a), (5, b), (7, b + " end"), (7, b + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, nd.drop_near_duplicates(df).collect())) == [(1, a), (5, b)]
    assert sorted(map(tuple, nd.find_near_duplicates(df).collect())) == [(1, 1, True), (5, 1, False), (5, 5, True), (7, 5, False)]


@pytest.mark.parametrize("docs", [300, 6000])
def test_rare_shingles_outweigh_common_ones_at_any_size(spark, docs):
    # Long enough for ordinary shingles to fill every cell of the count.
    rng = np.random.default_rng(docs)
    words = rng.integers(0, 30_000, (docs, 24_000_000 // docs // 8))
    rows = [(i, " ".join(map(str, w)) + (" one two three four five" if i % 2 else "")) for i, w in enumerate(words.tolist())]
    rarity = nd.shingle_rarity(spark.createDataFrame(rows, "doc_id long, text string"))
    cells = [(nd.shingles(*word_hashes(*utf8(pa.array([t]))))[0] >> np.uint64(64 - nd.CELL_BITS)).astype(int) for t in ("one two three four five", rows[0][1])]
    assert rarity[cells[0]][0] < 1.05 and np.median(rarity[cells[1]]) > min(1.2, 1 + nd.RARITY * np.log(docs) / np.log(1000) - 0.08)
