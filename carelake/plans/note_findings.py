"""Findings that notes report as present or rule out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.dedup import drop_exact_repeats
from carelake.plans.notes import marked_in_error
from carelake.sources.extracts import read_extract

FINDINGS = ("effusion", "pneumothorax", "consolidation", "cardiomegaly", "regurgitation")
DENIALS = ("no", "not", "without", "denies")
SENTENCE_ENDS = r".!?;\r\n"


def _word(*choices: str) -> str:
    """Pattern of any of the words, standing alone among letters and digits."""
    return rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(choices)})(?![\p{{L}}\p{{Nd}}])"


def note_findings(notes: DataFrame, findings=FINDINGS, denials=DENIALS) -> DataFrame:
    """One row per note and finding it mentions: ``mentions``, how many are ``denied``, and ``present``.

    A mention is denied if one of ``denials`` stands before it in its sentence. Mentions are counted in the
    scan, so texts are never shuffled. Notes marked in error don't count, repeated notes count once.
    """
    text = F.lower("TEXT")
    denied = F.array_join(F.regexp_extract_all(text, F.lit(f"{_word(*denials)}[^{SENTENCE_ENDS}]*"), 0), "\n")
    counts = F.array(*[F.struct(F.lit(f).alias("finding"), F.regexp_count(text, F.lit(_word(f))).alias("mentions"),
                                F.regexp_count("denied", F.lit(_word(f))).alias("denied")) for f in findings])
    found = (notes.where(~marked_in_error() & F.lower("TEXT").rlike("|".join(findings))).withColumn("denied", denied)
             .select(F.col("ROW_ID").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"), F.col("HADM_ID").alias("hadm_id"),
                     counts.alias("found")))
    return (drop_exact_repeats(found).select("row_id", "subject_id", "hadm_id", F.inline("found")).where("mentions > 0")
            .withColumn("present", F.col("mentions") > F.col("denied")))


def run_note_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_findings(read_extract(spark, source_dir, "noteevents"))


NOTE_FINDINGS_SQL = f"""
WITH n AS (SELECT DISTINCT ROW_ID, SUBJECT_ID, HADM_ID, TEXT FROM noteevents WHERE trim(ISERROR) IS DISTINCT FROM '1'),
s AS (SELECT ROW_ID, SUBJECT_ID, HADM_ID, unnest(regexp_split_to_array(lower(TEXT), '[{SENTENCE_ENDS}]')) AS sentence FROM n),
w AS (SELECT ROW_ID, SUBJECT_ID, HADM_ID, regexp_extract_all(sentence, '[\\p{{L}}\\p{{Nd}}]+') AS words FROM s),
p AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM w),
m AS (SELECT ROW_ID, SUBJECT_ID, HADM_ID, words[place] AS finding, list_has_any(words[1:place - 1], {list(DENIALS)}) AS denied
      FROM p WHERE words[place] IN {FINDINGS})
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, finding, CAST(count(*) AS INTEGER) AS mentions,
       CAST(count(*) FILTER (WHERE denied) AS INTEGER) AS denied, count(*) FILTER (WHERE NOT denied) > 0 AS present
FROM m GROUP BY ALL
"""
