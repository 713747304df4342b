import math
import struct
import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from carelake.llm.sharding import assign_shards, number_slots, run_shard_documents, shard_of


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(shard_of(F.col("id"), [1.0] * 16).alias("a"), shard_of(F.col("id"), [1.0] * 17).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert all(r.b == 16 for r in moved) and 900 < len(moved) < 1500
    sizes = Counter(r.a for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.15 * min(sizes.values())


def test_share_follows_weight(spark):
    n = Counter(r[0] for r in spark.range(20_000).select(shard_of(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(n) == {0, 1} and math.isclose(n[1] / n[0], 3, rel_tol=0.08)


def test_slots_have_no_gaps_with_repeats_and_nulls(spark):
    rows = spark.createDataFrame([(7, "x")] * 900 + [(None, "y")] * 3 + [(i, "z") for i in range(400)], "doc_id long, shard string")
    out = number_slots(assign_shards(rows), block_rows=10).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert len(out) == 1303 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_manifest_of_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    out = run_shard_documents(spark, odd)
    assert out.count() == docs.count()
    want = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
    assert out.agg(F.sum("size")).first()[0] == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long")
    assert number_slots(assign_shards(empty)).count() == 0


def test_manifest_matches_a_plain_version(spark, sf001):
    """Rendezvous hashing written out: the shard of the highest score of a key."""
    def shard(doc, shards):
        key = xxhash.xxh64_intdigest(str(doc).encode(), seed=42)
        unit = [((xxhash.xxh64_intdigest(struct.pack("<i", i), seed=key) >> 11) + 0.5) / 2 ** 53 for i in range(shards)]
        return max(range(shards), key=lambda i: -1 / math.log(unit[i]))

    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows, slots = run_shard_documents(spark, sf001).collect(), defaultdict(list)
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.shard, r.grown_shard) for r in rows} == {
        (d, len(t) + 1, zlib.crc32(t), "key", shard(d, 16), shard(d, 17)) for d, t in texts.items()}
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
