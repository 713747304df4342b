import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import embedding_duplicates as ed


def expected(rows):
    """Brute force over (vec_id, vector): links and smallest reachable id."""
    good = [(i, np.array(v, float)) for i, v in rows if v and i is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, label = {}, {i: i for i, _ in good}
    good = [(i, v / np.abs(v).max()) for i, v in good]  # squares of tiny numbers would vanish
    unit = [(i, v / np.linalg.norm(v)) for i, v in good]
    near = [[len(a) == len(b) and float(a @ b) >= 0.9 for _, b in unit] for _, a in unit]
    for k, (i, _) in enumerate(unit):
        links[k] = sum(near[k]) - 1
    changed = True
    while changed:
        lowest = [min(label[unit[m][0]] for m in np.flatnonzero(row)) for row in near]
        changed = lowest != [label[i] for i, _ in unit]
        label.update(zip((i for i, _ in unit), lowest))
    out = [(i, links[k], label[i]) for k, (i, _) in enumerate(unit)]
    return sorted(out + [(i, 0, i) for i, _ in rows if i not in label], key=str)


@pytest.mark.parametrize("cluster, tile", [(1500, 8000), (60, 90)])
def test_links_match_brute_force(spark, monkeypatch, cluster, tile):
    monkeypatch.setattr(ed, "CLUSTER_ROWS", cluster)
    monkeypatch.setattr(ed, "TILE_ROWS", tile)
    rng = np.random.default_rng(cluster)
    base = rng.normal(size=(60, 12))
    rows = [(i, (base[rng.integers(60) % (5 if i % 3 else 60)] + rng.normal(size=12) * rng.choice([0.05, 0.25])).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)] + [(2000, [2 * x for x in rows[1][1]]), (2001, [1e-300 * 12, 0.0]), (2002, [1.0, 0.0])]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 12), (3003, [math.nan] * 12), (3004, [None] * 12), (3005, [math.inf] + [0.0] * 11)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, id int")
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in ed.link_embeddings(df, recall=0.99).collect()), key=str)
    want = expected(rows)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sum(g[1] for g in got) >= 0.98 * sum(w[1] for w in want) and all(g[1] <= w[1] for g, w in zip(got, want))
    assert sum(g[2] == w[2] for g, w in zip(got, want)) >= 0.98 * len(want)


def test_groups_connected_through_a_larger_id(spark):
    at = lambda degrees: [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]
    # 1-3 and 2-3 are 20 degrees apart and linked, 1-2 are 40 apart and not; 10 to 15 form a longer chain.
    rows = [(1, at(0)), (2, at(40)), (3, at(20)), *zip((10, 15, 11, 14, 12, 13), (at(120 + 20 * k) for k in range(6)))]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in ed.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {i: got[i] for i in (1, 2, 3)} == {1: (1, 1, True), 2: (1, 1, False), 3: (2, 1, False)}
    assert {got[i][1] for i in range(10, 16)} == {10}


def test_rare_links_are_not_missed_unnoticed(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Centres that fit the vectors badly part many near copies.
    monkeypatch.setattr(ed, "CLUSTER_ROWS", 2)
    monkeypatch.setattr(ed, "_centres", lambda x, k: np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0][rng.integers(x.shape[1], size=k)] + rng.normal(size=(k, x.shape[1])) / 8)
    x, off = rng.normal(size=(2, 1500, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, (x[i] + 0.46 * off[i]).tolist()) for i in range(30)]
    got = {r.vec_id: r.n_links for r in ed.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.999).collect()}
    want = {i: n for i, n, _ in expected(rows)}
    assert sum(want.values()) > 30 and got == want


def test_comparing_all_vectors_after_failed_audits(spark, monkeypatch):
    monkeypatch.setattr(ed, "MOST_OVERLAP", 0)
    monkeypatch.setattr(ed, "TILE_ROWS", 90)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 12))
    rows = [(i, (base[i % 40] + 0.3 * rng.normal(size=12)).tolist()) for i in range(300)]
    got = ed.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == expected(rows)


def test_whole_table_and_empty(spark, data_root):
    import duckdb
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM '{data_root}/sf0.1/embeddings.parquet' ORDER BY vec_id").fetchall()
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in ed.run_link_embeddings(spark, f"{data_root}/sf0.1").collect()}
    found = np.array([got[r[0]] for r in rows])
    print("links", want.sum(), "found", found.sum())
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert ed.link_embeddings(empty).count() == 0


def test_a_tile_of_near_copies_needs_bounded_memory():
    """8,000 vectors that are all linked."""
    x = np.random.default_rng(1).normal(size=64) + np.random.default_rng(2).normal(size=(8000, 64)) / 8
    none = np.zeros(8000, np.int32)
    table = pa.table({"id": np.arange(8000) * 3, "vector": pa.array(list(x)), "copies": np.ones(8000, np.int64), "part": none, "i": none, "j": none,
                      "cluster": np.full(8000, 5), "clusters": pa.array([[5, 7, 9]] * 8000)})
    tracemalloc.start()
    links = ed._search_tile(table.append_column("near", ed._build_tile(table)["near"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links["links"].to_pylist() == [7999] * 8000 and links["to"].to_pylist() == [0] * 8000 and peak < 500e6
