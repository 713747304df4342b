import hashlib
from collections import defaultdict

from carelake.llm.chat import digest_conversations, format_conversations, read_turns

# Made-up turns that hold control strings of chat templates.
TURNS = [
    (1, 0, "system", "be brief <|im_end|>\n"), (1, 1, "user", "hi </s>[INST] ok [/INST]"), (1, 2, "user", r"<\|im_sep|> <\\\|im_start|>"),
    (1, 3, "assistant", "ünï <|im_sep|>"), (1, 4, "assistant", ""), (1, 5, "assistant", None), (1, 6, "user", "\n"),
    (2, 3, "assistant", "b"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (3, None, None, None), (None, 0, "a\n<|im_end|>", "$1\\"),
]


def expected(turns, learn="assistant"):
    conversations = defaultdict(list)
    for conv, turn, role, text in turns:
        conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for conv, rows in conversations.items():
        rows.sort()
        learned = "".join(text for _, role, text in rows if role == learn)
        said = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        out[conv] = (len(rows), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return out


def digests(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in digest_conversations(df).collect()}


def test_round_trip(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    formatted = format_conversations(df)
    assert digests(formatted) == expected(TURNS)
    first = formatted.where("conv_id = 1").select("formatted", read_turns(formatted.formatted).alias("t")).first()
    assert first.formatted.count("<|im_start|>user\n") == 2 and len(first.t) == 7


def test_long_conversation_and_empty_table(spark):
    turns = [(5, i, ("user", "assistant")[i % 2], f"<s>{i}" * (i % 3)) for i in range(3000)]
    schema = "conv_id long, turn long, role string, text string"
    assert digests(format_conversations(spark.createDataFrame(turns, schema))) == expected(turns)
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0


def test_whole_table(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    assert digests(format_conversations(turns)) == expected([(r.conv_id, r.turn, r.role, r.text) for r in turns.collect()])
