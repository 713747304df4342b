"""Intensive-care reports over the ICU stay fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import seconds_between
from carelake.functions.sqltext import ts
from carelake.operators.sessions import gap_groups, next_in_order
from carelake.plans.silver import fact_icustays
from carelake.sources.extracts import read_extract

# Stays starting within this many seconds of the episode's latest exit join the episode.
EPISODE_GAP_SECONDS = 24 * 3600


def _complete_stays(stays: DataFrame) -> DataFrame:
    return stays.filter(F.col("intime").isNotNull() & F.col("outtime").isNotNull()
                        & (F.col("outtime") >= F.col("intime")))


def icu_stays_per_admission(stays: DataFrame, admissions_fact: DataFrame) -> DataFrame:
    timed = F.col("intime").isNotNull() & F.col("outtime").isNotNull()
    per_admission = stays.groupBy("hadm_id").agg(
        F.count("*").alias("icu_stays"),
        F.sum(F.when(timed, seconds_between("intime", "outtime") / 3600.0)).alias("icu_hours"),
        F.min(F.when(F.col("intime").isNotNull(),
                     F.struct(F.col("intime").alias("k0"), F.col("icustay_id").alias("k1"),
                              F.col("first_careunit").alias("unit")))).alias("first"))
    return (admissions_fact.select("hadm_id").join(per_admission, "hadm_id", "left")
            .select("hadm_id", F.coalesce("icu_stays", F.lit(0)).cast("bigint").alias("icu_stays"),
                    F.coalesce("icu_hours", F.lit(0.0)).alias("icu_hours"),
                    F.col("first.unit").alias("first_careunit")))


def icu_daily_census(stays: DataFrame) -> DataFrame:
    """Stays present per unit and calendar day (intime's day through outtime's day)."""
    days = _complete_stays(stays).select(
        F.col("first_careunit").alias("careunit"),
        F.explode(F.sequence(F.to_date("intime"), F.to_date("outtime"))).alias("day"))
    return days.groupBy("careunit", "day").agg(F.count("*").alias("stays"))


def icu_episodes(stays: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    timed = _complete_stays(stays).select("subject_id", "icustay_id", "intime", "outtime")
    grouped = gap_groups(timed, "subject_id", "intime", "outtime", "icustay_id", gap_seconds, against="max_end")
    return (grouped.groupBy("subject_id", F.col("group_id").alias("first_icustay_id"))
                   .agg(F.min("intime").alias("episode_start"), F.max("outtime").alias("episode_end"),
                        F.count("*").alias("stays"))
                   .select("subject_id", "episode_start", "episode_end", "stays", "first_icustay_id"))


def _stays(spark, source_dir):
    return fact_icustays(read_extract(spark, source_dir, "icustays"))


def run_icu_stays_per_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    # The fact table holds one row per admission id, so its ids are the distinct raw ids; a hash
    # distinct gives them without the ordered de-duplication of whole records.
    admission_ids = read_extract(spark, source_dir, "admissions").select(F.col("HADM_ID").alias("hadm_id")).distinct()
    return icu_stays_per_admission(_stays(spark, source_dir), admission_ids)


def run_icu_daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return icu_daily_census(_stays(spark, source_dir))


def run_icu_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return icu_episodes(_stays(spark, source_dir))


_STAYS = f"""(SELECT SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, ICUSTAY_ID AS icustay_id, FIRST_CAREUNIT AS first_careunit,
       {ts('INTIME')} AS intime, {ts('OUTTIME')} AS outtime
FROM icustays QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1)"""

ICU_STAYS_PER_ADMISSION_SQL = f"""
WITH a AS (SELECT DISTINCT HADM_ID AS hadm_id FROM admissions),
s AS {_STAYS},
g AS (SELECT hadm_id, count(*) AS icu_stays,
             sum(CASE WHEN intime IS NOT NULL AND outtime IS NOT NULL THEN date_diff('second', intime, outtime) / 3600.0 END) AS icu_hours,
             (arg_min(struct_pack(u := first_careunit), (intime, icustay_id)) FILTER (WHERE intime IS NOT NULL)).u AS first_careunit
      FROM s GROUP BY 1)
SELECT a.hadm_id, coalesce(g.icu_stays, 0) AS icu_stays, coalesce(g.icu_hours, 0.0) AS icu_hours, g.first_careunit
FROM a LEFT JOIN g ON a.hadm_id = g.hadm_id
"""

ICU_DAILY_CENSUS_SQL = f"""
WITH s AS (SELECT * FROM {_STAYS} WHERE intime IS NOT NULL AND outtime IS NOT NULL AND outtime >= intime)
SELECT first_careunit AS careunit, CAST(d AS DATE) AS day, count(*) AS stays
FROM s, unnest(generate_series(CAST(intime AS DATE), CAST(outtime AS DATE), INTERVAL 1 DAY)) AS t(d)
GROUP BY 1, 2
"""

ICU_EPISODES_SQL = f"""
WITH s AS (SELECT * FROM {_STAYS} WHERE intime IS NOT NULL AND outtime IS NOT NULL AND outtime >= intime),
f AS (SELECT *, max(outtime) OVER (PARTITION BY subject_id ORDER BY intime, icustay_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR date_diff('second', prev_end, intime) > 86400 THEN 1 ELSE 0 END)
                OVER (PARTITION BY subject_id ORDER BY intime, icustay_id ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT subject_id, min(intime) AS episode_start, max(outtime) AS episode_end, count(*) AS stays,
       arg_min(icustay_id, (intime, icustay_id)) AS first_icustay_id
FROM g GROUP BY subject_id, grp
"""


# ICU stays followed by another stay of the same admission within this many hours count as
# early ICU readmissions (bounce-backs).
BOUNCE_BACK_HOURS = 72


def icu_readmission_72h(stays: DataFrame, hours: int = BOUNCE_BACK_HOURS) -> DataFrame:
    """For every ICU stay with both times, the next stay of the same admission and whether it
    began within ``hours`` of this stay's exit (overlaps count, as negative gaps)."""
    timed = (stays.filter(F.col("intime").isNotNull() & F.col("outtime").isNotNull())
             .select("icustay_id", "hadm_id", "intime", "outtime"))
    nxt = next_in_order(timed, "hadm_id", "intime", "icustay_id", ["icustay_id", "intime"])
    gap = seconds_between("outtime", "next_intime") / 3600.0
    return nxt.select("icustay_id", "hadm_id", "next_icustay_id", gap.alias("gap_hours"),
                      F.coalesce(gap <= hours, F.lit(False)).alias("readmitted_72h"))


def run_icu_readmission_72h(spark: SparkSession, source_dir: str) -> DataFrame:
    return icu_readmission_72h(_stays(spark, source_dir))


ICU_READMISSION_72H_SQL = f"""
WITH s AS (SELECT * FROM {_STAYS} WHERE intime IS NOT NULL AND outtime IS NOT NULL),
n AS (SELECT *, lead(icustay_id) OVER w AS next_icustay_id, lead(intime) OVER w AS next_intime FROM s
      WINDOW w AS (PARTITION BY hadm_id ORDER BY intime, icustay_id))
SELECT icustay_id, hadm_id, next_icustay_id, date_diff('second', outtime, next_intime) / 3600.0 AS gap_hours,
       coalesce(date_diff('second', outtime, next_intime) / 3600.0 <= 72, false) AS readmitted_72h
FROM n
"""


def icu_unit_transfers(stays: DataFrame) -> DataFrame:
    """Per (first unit, last unit) pair: stays, stays that changed unit, and mean hours of those."""
    timed = F.col("intime").isNotNull() & F.col("outtime").isNotNull()
    return (stays.groupBy("first_careunit", "last_careunit")
                 .agg(F.count("*").alias("stays"),
                      F.count_if(~F.col("first_careunit").eqNullSafe(F.col("last_careunit"))).alias("moved"),
                      F.avg(F.when(timed, seconds_between("intime", "outtime") / 3600.0)).alias("mean_hours")))


def run_icu_unit_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return icu_unit_transfers(_stays(spark, source_dir))


ICU_UNIT_TRANSFERS_SQL = f"""
SELECT first_careunit, last_careunit, count(*) AS stays,
       count(*) FILTER (WHERE first_careunit IS DISTINCT FROM last_careunit) AS moved,
       avg(CASE WHEN intime IS NOT NULL AND outtime IS NOT NULL THEN date_diff('second', intime, outtime) / 3600.0 END) AS mean_hours
FROM (SELECT FIRST_CAREUNIT AS first_careunit, LAST_CAREUNIT AS last_careunit, {ts('INTIME')} AS intime,
             {ts('OUTTIME')} AS outtime
      FROM icustays QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1)
GROUP BY 1, 2
"""
