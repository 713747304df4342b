r"""Conversations as training text, with a mask of the characters to learn.

A conversation becomes one string of messages ``<|im_start|>role\ntext<|im_end|>\n``. Adjacent turns
of one role share a message, with ``<|im_sep|>`` between their texts. Control strings inside a text
get a backslash after their first character, and one more if they have some already, so every text
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# The control strings of this template and of other common ones, without their first character.
CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def _running_total(numbers: Column) -> Column:
    """Inclusive prefix sums of an array, by doubling: each step adds the value 2^k places before."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + F.lit(1))).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, k: F.slice(
        F.zip_with(sums, F.concat(F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), k).cast("int")), sums),
                   lambda a, b: a + b), 1, F.size(sums)))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans`` (start and length, in code points from 0).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are sorted by turn,
    then role and text, and repeated rows all stay. A null text or role is empty; null conversation
    ids form one conversation. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # The first turn of each run of one role, then each run as a slice up to the next one's start.
    rows = rows.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"])))
    rows = rows.withColumn("messages", F.transform("starts", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)))
    # Pieces alternate between markup and texts, so the mask follows from their lengths.
    rows = rows.withColumn("pieces", F.flatten(F.transform("messages", lambda message: F.concat(
        F.flatten(F.transform(message, lambda t, k: F.array(
            F.struct(F.when(k == 0, F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")))
                     .otherwise(F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("learn"))))),
        F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("learn")))))))
    rows = rows.withColumn("ends", _running_total(F.transform("pieces", lambda p: F.length(p["text"]).cast("long"))))
    spans = F.zip_with("pieces", "ends", lambda p, end: F.struct(
        (end - F.length(p["text"])).alias("start"), F.length(p["text"]).cast("long").alias("length"),
        p["learn"].alias("learn")))
    return rows.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")
    return F.flatten(F.transform(messages, lambda m: F.transform(
        F.split(F.substring(m, F.locate("\n", m) + 1, F.length(m)), r"<\|im_sep\|>"),
        lambda text: F.struct(
            F.url_decode(F.substring(F.substring_index(m, "\n", 1), len(START) + 1, F.length(m))).alias("role"),
            unescape(text).alias("text")))))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and checksums per conversation, read back from the formatted text and its mask."""
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned"), 256).alias("loss_sha256"), "formatted_chars"))
