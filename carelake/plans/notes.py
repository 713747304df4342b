"""Clinical note reports.

Notes are large (up to tens of thousands of characters) and arrive with exact repeats. Reports
that do not return the text compute what they need from it inside the scan (length, search
hits) and drop the text before removing repeats, so the de-duplication shuffle moves a few
numbers per note instead of the note itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import seconds_between
from carelake.functions.text import count_occurrences, normalize_line_endings
from carelake.operators.dedup import drop_exact_repeats
from carelake.sources.extracts import read_extract

DEFAULT_TERM = "effusion"
LATE_HOURS = 24


def marked_in_error(col="ISERROR"):
    return F.coalesce(F.trim(F.col(col)) == "1", F.lit(False))


def notes_clean(notes: DataFrame) -> DataFrame:
    kept = notes.filter(~marked_in_error())
    cleaned = kept.select(F.col("ROW_ID").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"),
                          F.col("HADM_ID").alias("hadm_id"), F.trim("CATEGORY").alias("category"),
                          F.col("CHARTTIME").alias("charttime"), F.col("STORETIME").alias("storetime"),
                          normalize_line_endings("TEXT").alias("text"))
    return drop_exact_repeats(cleaned)


def note_counts_by_category(notes: DataFrame) -> DataFrame:
    facts = drop_exact_repeats(notes.select("ROW_ID", F.trim("CATEGORY").alias("category"),
                                            marked_in_error().alias("err"), F.length("TEXT").alias("chars")))
    return facts.groupBy("category").agg(F.count("*").alias("notes"), F.count_if("err").alias("error_notes"),
                                         F.avg("chars").alias("mean_chars"))


def note_search(notes: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    hits = notes.filter(~marked_in_error()).select(
        F.col("ROW_ID").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"), F.col("HADM_ID").alias("hadm_id"),
        F.trim("CATEGORY").alias("category"), count_occurrences("TEXT", term).alias("hits"))
    return drop_exact_repeats(hits.filter(F.col("hits") > 0))


def note_store_delay(notes: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    timed = notes.filter(F.col("CHARTTIME").isNotNull() & F.col("STORETIME").isNotNull())
    facts = drop_exact_repeats(timed.select("ROW_ID", F.trim("CATEGORY").alias("category"),
                                            (seconds_between("CHARTTIME", "STORETIME") / 3600.0).alias("delay")))
    return facts.groupBy("category").agg(
        F.count("*").alias("notes"), F.avg("delay").alias("mean_delay_hours"),
        F.max("delay").alias("max_delay_hours"), F.count_if(F.col("delay") > late_hours).alias("late_notes"))


def notes_per_admission(notes: DataFrame) -> DataFrame:
    facts = drop_exact_repeats(notes.filter(F.col("HADM_ID").isNotNull()).select(
        "ROW_ID", "HADM_ID", F.trim("CATEGORY").alias("category"), F.length("TEXT").alias("chars")))
    return facts.groupBy(F.col("HADM_ID").alias("hadm_id")).agg(
        F.count("*").alias("notes"), F.sum("chars").cast("bigint").alias("total_chars"),
        F.countDistinct("category").cast("int").alias("categories"))


def _notes(spark, source_dir):
    return read_extract(spark, source_dir, "noteevents")


def run_note_counts_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_counts_by_category(_notes(spark, source_dir))


def run_note_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_search(_notes(spark, source_dir))


def run_note_store_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_store_delay(_notes(spark, source_dir))


def run_notes_per_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return notes_per_admission(_notes(spark, source_dir))


_NOTES = "(SELECT DISTINCT * FROM noteevents)"

NOTE_COUNTS_BY_CATEGORY_SQL = f"""
SELECT trim(CATEGORY) AS category, count(*) AS notes, count(*) FILTER (WHERE trim(ISERROR) = '1') AS error_notes,
       avg(length(TEXT)) AS mean_chars
FROM {_NOTES} GROUP BY 1
"""

NOTE_STORE_DELAY_SQL = f"""
SELECT trim(CATEGORY) AS category, count(*) AS notes, avg(date_diff('second', CHARTTIME, STORETIME) / 3600.0) AS mean_delay_hours,
       max(date_diff('second', CHARTTIME, STORETIME) / 3600.0) AS max_delay_hours,
       count(*) FILTER (WHERE date_diff('second', CHARTTIME, STORETIME) / 3600.0 > 24) AS late_notes
FROM {_NOTES} WHERE CHARTTIME IS NOT NULL AND STORETIME IS NOT NULL GROUP BY 1
"""

NOTES_PER_ADMISSION_SQL = f"""
SELECT HADM_ID AS hadm_id, count(*) AS notes, CAST(sum(length(TEXT)) AS BIGINT) AS total_chars,
       CAST(count(DISTINCT trim(CATEGORY)) AS INTEGER) AS categories
FROM {_NOTES} WHERE HADM_ID IS NOT NULL GROUP BY 1
"""

NOTE_SEARCH_SQL = f"""
WITH n AS (SELECT ROW_ID, SUBJECT_ID, HADM_ID, trim(CATEGORY) AS category,
                  CAST((length(lower(TEXT)) - length(replace(lower(TEXT), 'effusion', ''))) / 8 AS INTEGER) AS hits
           FROM {_NOTES} WHERE coalesce(trim(ISERROR), '') <> '1')
SELECT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, category, hits FROM n WHERE hits > 0
"""


def run_notes_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned notes table into the shared working area and return it as stored."""
    from carelake.session import work_dir

    path = work_dir(spark, "notes-clean")
    notes_clean(_notes(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


NOTES_CLEAN_SQL = """
SELECT DISTINCT ROW_ID AS row_id, SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, trim(CATEGORY) AS category,
       CHARTTIME AS charttime, STORETIME AS storetime,
       regexp_replace(regexp_replace(regexp_replace(TEXT, '\\r\\n', chr(10), 'g'), '\\r', chr(10), 'g'),
                      '^\\s+|\\s+$', '', 'g') AS text
FROM noteevents WHERE coalesce(trim(ISERROR), '') <> '1'
"""


# De-identification placeholders left in note text, such as [*Name*] or [**Date**].
PLACEHOLDER_PATTERN = r"\[\*+[^\]\*]*\*+\]"


def note_placeholders(notes: DataFrame) -> DataFrame:
    """De-identification audit: per note category and placeholder kind, occurrences and notes.

    Placeholders are extracted inside the scan and repeats removed over (note, category,
    placeholder list), so the text itself is never shuffled.
    """
    per_note = drop_exact_repeats(notes.select(
        "ROW_ID", F.trim("CATEGORY").alias("category"),
        F.regexp_extract_all("TEXT", F.lit(PLACEHOLDER_PATTERN), 0).alias("found")))
    kinds = (per_note.select("ROW_ID", "category", F.explode("found").alias("placeholder"))
             .withColumn("kind", F.regexp_replace("placeholder", r"[\[\]\*]", "")))
    return kinds.groupBy("category", "kind").agg(F.count("*").alias("occurrences"),
                                                 F.countDistinct("ROW_ID").alias("notes"))


def run_note_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_placeholders(_notes(spark, source_dir))


NOTE_PLACEHOLDERS_SQL = """
WITH n AS (SELECT DISTINCT * FROM noteevents),
p AS (SELECT ROW_ID, trim(CATEGORY) AS category, unnest(regexp_extract_all(TEXT, '\\[\\*+[^\\]\\*]*\\*+\\]')) AS placeholder FROM n),
k AS (SELECT ROW_ID, category, regexp_replace(placeholder, '[\\[\\]\\*]', '', 'g') AS kind, count(*) AS hits FROM p GROUP BY 1, 2, 3)
SELECT category, kind, CAST(sum(hits) AS BIGINT) AS occurrences, count(*) AS notes FROM k GROUP BY 1, 2
"""
