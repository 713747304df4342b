import hashlib
import zlib
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.llm.conversation_trie import conversation_trie, fingerprint_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_trie(turns, splices):
    """The trie by writing out every conversation."""
    texts = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            texts[conv].append((turn is not None, turn or 0, role or "", text or ""))
    texts = {c: [t[2:] for t in sorted(rows)] for c, rows in texts.items()}
    spliced = {c: texts.get(splices[c][0], [])[:splices[c][1]] + rows[splices[c][1]:] if c in splices else rows for c, rows in texts.items()}
    members = defaultdict(list)
    for c in sorted(spliced):
        for d in range(len(spliced[c]) + 1):
            members[tuple(spliced[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = (sum(below[c][k] for c in children[node]) for k in (0, 1))
        below[node] = leaves or 1, saved + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(spliced[c]) == len(node)).encode()).hexdigest()
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), *below[n], ends(n)) for n, m in members.items())


def built(spark, turns, splices):
    trie = conversation_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c, *s) for c, s in splices.items()], "conv_id long, base_id long, head int"))
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from("ab"), min_size=1, max_size=6), max_size=12), st.data())
def test_trie_matches_written_out_conversations(spark, said, data):
    turns = [(c, i, ("user", "assistant")[i % 2], t) for c, texts in enumerate(said) for i, t in enumerate(texts)]
    splices = {c: (data.draw(st.integers(-1, len(said))), data.draw(st.integers(0, 7))) for c in range(len(said)) if data.draw(st.booleans())}
    assert built(spark, turns, splices) == brute_trie(turns, splices)


def test_odd_rows(spark):
    # Made-up turns with nulls, an id below zero and role and text that only differ in where they meet.
    turns = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, None, None, None), (3, 1, None, "é\U0001f600"), (4, 0, "", ""), (None, 0, "a", "b"), (-7, 5, "ab", "c"), (5, 0, "ab", "c")]
    assert built(spark, turns, {4: (99, 3), 5: (3, 2)}) == brute_trie(turns, {4: (99, 3), 5: (3, 2)})
    assert built(spark, [], {}) == []


def test_long_conversation(spark):
    turns = [(c, i, "user", str(i % 7)) for c in (1, 2) for i in range(4000)] + [(3, 0, "user", "new")]
    splices = {2: (1, 2500), 3: (1, 1)}
    assert built(spark, turns, splices) == brute_trie(turns, splices)
    parts = fingerprint_turns(spark.createDataFrame(turns, SCHEMA)).where("conv_id = 2 AND at = 3999").first()
    assert parts["with"] == fingerprint_turns(spark.createDataFrame(turns[:4000], SCHEMA).coalesce(1)).where("at = 3999").first()["with"]


def test_whole_table(spark, sf001):
    turns = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    splices = {c: (c - c % 10, zlib.crc32(str(c).encode()) % 6) for c, *_ in turns}
    assert built(spark, turns, splices) == brute_trie(turns, splices)
