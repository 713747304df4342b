"""Property tests: de-duplication keeps one input row per key whatever the partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.operators.dedup import dedup_by_key
from carelake.operators.topk import top_cooccurring_pairs

rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10_000)), min_size=1, max_size=40,
                unique_by=lambda r: r[1])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_dedup_keeps_lowest_record_per_key(spark, data, parts):
    df = spark.createDataFrame(data, "k int, row_id int").repartition(parts)
    got = sorted(((r["k"], r["row_id"]) for r in dedup_by_key(df, "k").collect()), key=repr)
    expected = {}
    for k, rid in data:
        expected[k] = min(rid, expected.get(k, rid))
    assert got == sorted(expected.items(), key=repr)


memberships = st.lists(st.tuples(st.integers(0, 12), st.sampled_from("abcdefgh")), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=memberships, k=st.integers(1, 6))
def test_pruned_pair_counts_equal_brute_force(spark, data, k):
    df = spark.createDataFrame(data, "g int, i string")
    got = [(r["rank"], r["item_a"], r["item_b"], r["groups"])
           for r in top_cooccurring_pairs(df, "g", "i", k, first_guess=2).orderBy("rank").collect()]
    sets = {}
    for g, i in data:
        sets.setdefault(g, set()).add(i)
    counts = {}
    for items in sets.values():
        ordered = sorted(items)
        for x in range(len(ordered)):
            for y in range(x + 1, len(ordered)):
                counts[(ordered[x], ordered[y])] = counts.get((ordered[x], ordered[y]), 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert got == [(n + 1, a, b, c) for n, ((a, b), c) in enumerate(ranked)]


def test_enriched_holds_exactly_admissions_of_known_patients(spark, odd):
    from carelake.plans import silver

    adm = silver.run_fact_admissions(spark, odd)
    pat = silver.run_dim_patients(spark, odd)
    enriched = silver.fact_admissions_enriched(adm, pat)
    known = {r["subject_id"] for r in pat.collect() if r["subject_id"] is not None}
    expected = sorted(r["hadm_id"] for r in adm.collect() if r["subject_id"] in known)
    assert sorted(r["hadm_id"] for r in enriched.collect()) == expected
    survivors = {tuple(r) for r in silver.run_fact_admissions(spark, odd).select("row_id", "hadm_id").collect()}
    raw = {(r["ROW_ID"], r["HADM_ID"]) for r in spark.read.parquet(f"{odd}/admissions.parquet").collect()}
    assert survivors <= raw
