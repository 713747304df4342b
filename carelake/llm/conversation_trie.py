"""Trie of shared conversation beginnings, for planning how much work a prefix cache saves.

A conversation may be spliced: the head of another one followed by its own later turns. The beginnings
of spliced conversations are compared by fingerprints that can be put together from parts: turns are
digits of a number in a large base, modulo three primes. The fingerprint of a head and that of a stretch
of own turns give the spliced one's without writing out its texts. What counts as one beginning must
agree in the digest of its last turn and in its parent, so by induction in every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from carelake.llm.tables import stored
from carelake.operators.sessions import running_total
from carelake.session import ensure_importable_on_workers

# The three largest primes below 2^31 and a base for each.
PRIMES = (2 ** 31 - 1, 2 ** 31 - 19, 2 ** 31 - 61)
BASES = (1_103_515_245, 742_938_285, 1_343_714_438)
NODE, PARENT = ["depth", "k1", "k2"], ["q1", "q2"]
# Ids whose numbers share all but this many bits are joined to one text before they are hashed.
ID_BITS = 12


@F.arrow_udf(ArrayType(LongType()))
def _powers(exponents: pa.Array) -> pa.Array:
    """Each base to a power, which may be negative, modulo its prime."""
    out = []
    for base, prime in zip(BASES, PRIMES):
        left, result, p = exponents.to_numpy() % (prime - 1), np.ones(len(exponents), np.int64), np.int64(prime)
        square = np.int64(base)
        while left.any():
            result = np.where(left & 1, result * square % p, result)
            square, left = square * square % p, left >> 1
        out.append(result)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(exponents) + 1) * len(PRIMES), pa.int32()), pa.array(np.stack(out, axis=1).ravel()))


def _append(head: str, shift: str, tail: str) -> Column:
    """Fingerprint of a head and a tail, which starts at the power ``shift`` of the bases."""
    return F.array(*[(F.col(head)[k] + F.col(shift)[k] * F.col(tail)[k]) % p for k, p in enumerate(PRIMES)])


def _key(fingerprint: str, names: list[str]) -> list[Column]:
    f = F.col(fingerprint)
    return [(F.shiftleft(f[0], 31) + f[1]).alias(names[0]), f[2].alias(names[1])]


def fingerprint_turns(turns: DataFrame) -> DataFrame:
    """Per turn its place in the conversation (``at``, from 0), the fingerprint of all turns ``before`` it and
    ``with`` it, the first 120 bits of its digest (``r1``, ``r2``) and its characters.

    Turns are split by (conversation, turn), so a very long conversation is spread over tasks. Each
    works out fingerprints from its own first turn on; those of earlier parts are put in front.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    bits = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", bits(1).alias("r1"), bits(16).alias("r2"), F.length(text).cast("long").alias("chars"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartitionByRange(parts, "conv_id", "turn", "r1", "r2").withColumn("part", F.spark_partition_id()), "turn-digests")
    inside = Window.partitionBy("part", "conv_id").orderBy(F.asc_nulls_first("turn"), "r1", "r2")
    digits = [F.col("r1"), F.col("r2"), F.col("r1").bitwiseXOR(F.col("r2"))]
    rows = rows.withColumn("at", (F.row_number().over(inside) - 1).cast("long")).withColumn("power", _powers("at"))
    rows = rows.withColumn("digit", F.array(*[(d % p) * F.col("power")[k] % p for k, (d, p) in enumerate(zip(digits, PRIMES))]))
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("own", F.array(*[F.sum(F.col("digit")[k]).over(so_far) % p for k, p in enumerate(PRIMES)]))
    # What the parts before hold of the same conversation.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("part", "conv_id").agg(F.count(F.lit(1)).alias("n"), *[(F.sum(F.col("digit")[k]) % p).alias(f"s{k}") for k, p in enumerate(PRIMES)])
    carried = carried.withColumn("turns_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("shift", _powers("turns_before"))
    carried = carried.select("part", "conv_id", "turns_before", "shift", F.array(*[
        F.coalesce(F.sum(F.col(f"s{k}") * F.col("shift")[k] % p).over(earlier) % p, F.lit(0)) for k, p in enumerate(PRIMES)]).alias("head"))
    rows = rows.join(carried, ["part", "conv_id"]).withColumn("with", _append("head", "shift", "own"))
    before = F.array(*[(F.col("with")[k] + p - F.col("shift")[k] * F.col("digit")[k] % p) % p for k, p in enumerate(PRIMES)])
    return rows.select("conv_id", (F.col("at") + F.col("turns_before")).alias("at"), before.alias("before"), "with", "r1", "r2", "chars")


def _beginnings(turns: DataFrame, splices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every beginning of every conversation by its fingerprint, and each conversation's number of turns."""
    zero = F.array(*[F.lit(0).cast("long") for _ in PRIMES])
    turns = stored(fingerprint_turns(turns), "turn-fingerprints")
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size"))
    plan = sizes.join(splices.select("conv_id", "base_id", F.greatest("head", F.lit(0)).alias("head")), "conv_id", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    heads = plan.where("head > 0").select("conv_id", "base_id", "head").join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("at < head")
    heads = stored(heads.select("conv_id", "at", "before", "with", "r1", "r2", "chars"), "spliced-heads")
    taken = heads.groupBy("conv_id").agg(F.count(F.lit(1)).alias("taken"), F.max_by("with", "at").alias("taken_print"))
    # Own turns move by as many places as the head is shorter than what it replaces.
    skipped = turns.join(plan.select("conv_id", "head"), "conv_id").where("at = head - 1").select("conv_id", F.col("with").alias("skipped"))
    plan = plan.join(taken, "conv_id", "left").join(skipped, "conv_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    plan = plan.withColumn("shift", _powers(F.col("taken") - F.col("head"))).withColumns({"skipped": F.coalesce("skipped", zero), "taken_print": F.coalesce("taken_print", zero)})
    start = F.array(*[(F.col("taken_print")[k] + p - F.col("shift")[k] * F.col("skipped")[k] % p) % p for k, p in enumerate(PRIMES)])
    plan = stored(plan.select("conv_id", "head", "taken", "shift", start.alias("start"),
                              (F.col("taken") + F.greatest(F.col("size") - F.col("head"), F.lit(0))).alias("size")), "splices")
    own = turns.join(plan.drop("size"), "conv_id").where("at >= head").select(
        "conv_id", (F.col("at") - F.col("head") + F.col("taken")).alias("at"), _append("start", "shift", "before").alias("before"),
        _append("start", "shift", "with").alias("with"), "r1", "r2", "chars")
    both = heads.unionByName(own).select("conv_id", (F.col("at") + 1).alias("depth"), *_key("with", NODE[1:]), *_key("before", PARENT), "r1", "r2", "chars")
    return stored(both, "beginnings"), plan.select("conv_id", "size")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows sorted by node: texts of a node follow one another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch[c].to_pylist() for c in (*NODE, "ids")]):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])


def _ends(beginnings: DataFrame) -> DataFrame:
    """Per node the checksum of the ids of conversations that end there, in ascending order."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = beginnings.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("block")).agg(ids.alias("ids"))
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(_hash_ids, "depth long, k1 long, k2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. A row (conv_id, base_id, head) of ``splices`` replaces the
    first ``head`` turns of a conversation by those of another one as it is in ``turns``: all of them if it
    is shorter, none if it doesn't exist. Conversations without such a row stay as they are.

    Per node: ``conv_id`` (smallest member, a member being a conversation that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (characters
    that needn't be read again, for all members but one), and ``ends_sha256`` of the ids that end there.

    Null turn numbers come first; equal ones are ordered by digest. A null role or text is empty. Repeated
    rows are turns of their own. Rows without a conv_id are left out. An empty table has no nodes.
    """
    ensure_importable_on_workers(turns.sparkSession)
    members, sizes = _beginnings(turns, splices)
    same = [F.min(c) == F.max(c) for c in ("r1", "r2", *PARENT)]
    nodes = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
                                       *[F.min(c).alias(c) for c in PARENT], (same[0] & same[1] & same[2] & same[3]).alias("same"))
    nodes = nodes.withColumn("n_convs", F.when(F.col("same"), F.col("n_convs")).otherwise(F.raise_error(F.lit("two beginnings share a fingerprint"))))
    nodes = stored(nodes.drop("same"), "trie-nodes")
    root = sizes.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("chars"), *[F.lit(None).cast("long").alias(c) for c in PARENT])
    first = root.select("conv_id").first()
    nodes = nodes.unionByName(root)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("k1"), F.col("q2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # The nodes of which a conversation is the smallest member lie on its own path, down to its end. So a
    # subtree holds, for each member, all nodes that this member owns, but for those above it on the owner's path.
    nodes = running_total(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "conv_id", "depth", "saved")
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    everyone = members.select("conv_id", *NODE).unionByName(sizes.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE]))
    below = everyone.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves"))
    ends = _ends(everyone.join(sizes.withColumnRenamed("size", "depth"), ["conv_id", "depth"]))
    parents = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("q1"), F.col("k2").alias("q2"), F.col("conv_id").alias("parent"))
    return (nodes.join(below, NODE).join(ends, NODE, "left").join(parents, ["depth", *PARENT], "left").select(
        "conv_id", "depth", F.when(F.col("depth") == 1, F.lit(first and first[0])).otherwise(F.col("parent")).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("running_saved") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
