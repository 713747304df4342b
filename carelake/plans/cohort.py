"""The study table of first adult intensive-care stays, with every other stay's reason for exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.severity import CHARLSON_INDEX_SQL, charlson_index
from carelake.plans.silver import (
    FACT_ADMISSIONS_ENRICHED_SQL, FACT_ICUSTAYS_SQL, dim_patients, fact_admissions, fact_admissions_enriched,
    fact_icustays, store_silver,
)
from carelake.sources.extracts import read_extract

ADULT_AGE = 18
FIRST_HOURS = 24
LABS = "array<struct<itemid:bigint,lowest:double,highest:double>>"


def screen_stays(stays: DataFrame, enriched: DataFrame, hours: int = FIRST_HOURS) -> DataFrame:
    """Every stay with ``excluded``, the first reason to leave it out (null: it belongs to the cohort).

    Adds the age and outcome of the stay's admission. The first stay of a patient is looked up in a table of one
    row per patient, so no window has to hold all stays of one.
    """
    known = enriched.select("hadm_id", "age", (F.coalesce("hospital_expire_flag", F.lit(0)) == 1).alias("died"), F.lit(True).alias("admitted"))
    first = stays.where("subject_id IS NOT NULL AND intime IS NOT NULL").groupBy("subject_id").agg(
        F.min(F.struct("intime", "icustay_id")).alias("first"))
    reason = (F.when(F.col("admitted").isNull(), "no admission")
              .when(F.col("intime").isNull() | F.col("outtime").isNull(), "no times")
              .when(F.coalesce(F.col("age") < ADULT_AGE, F.lit(True)), "not adult")
              .when(F.col("first") < F.struct("intime", "icustay_id"), "later stay")
              .when(F.col("outtime") < F.col("intime") + F.make_dt_interval(hours=F.lit(hours)), "short stay"))
    return (stays.select("icustay_id", "subject_id", "hadm_id", "intime", "outtime")
            .join(known, "hadm_id", "left").join(first, "subject_id", "left")
            .select("icustay_id", "subject_id", "hadm_id", "intime", reason.alias("excluded"), "age", "died"))


def first_labs(cohort: DataFrame, lab: DataFrame, hours: int = FIRST_HOURS) -> DataFrame:
    """Lowest and highest value of each test in the first ``hours`` of every stay that has results.

    A cohort holds one stay per patient, so results meet at most one stay. Repeated results change nothing.
    """
    results = lab.where("VALUENUM IS NOT NULL AND NOT isnan(VALUENUM) AND ITEMID IS NOT NULL").select(
        F.col("SUBJECT_ID").alias("subject_id"), F.col("ITEMID").alias("itemid"), F.col("CHARTTIME").alias("charttime"), F.col("VALUENUM").alias("value"))
    early = results.join(cohort.select("icustay_id", "subject_id", "intime"), "subject_id").where(
        (F.col("charttime") >= F.col("intime")) & (F.col("charttime") < F.col("intime") + F.make_dt_interval(hours=F.lit(hours))))
    tests = early.groupBy("icustay_id", "itemid").agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    return tests.groupBy("icustay_id").agg(F.array_sort(F.collect_list(F.struct("itemid", "lowest", "highest"))).alias("labs"))


def icu_study_cohort(screened: DataFrame, diagnoses: DataFrame, lab: DataFrame) -> DataFrame:
    """One row per included stay: age, comorbidity score, outcome and first-day labs."""
    cohort = screened.where("excluded IS NULL").drop("excluded")
    return (cohort.join(charlson_index(diagnoses).withColumnRenamed("score", "charlson"), "hadm_id", "left")
            .join(first_labs(cohort, lab), "icustay_id", "left")
            .select("icustay_id", "subject_id", "hadm_id", "intime", "age", F.coalesce("charlson", F.lit(0)).alias("charlson"),
                    "died", F.coalesce("labs", F.array().cast(LABS)).alias("labs")))


def store_icu_study_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cohort as ``silver.icu_study_cohort``; return it with a row for every excluded stay."""
    patients, admissions, icustays, diagnoses, lab = (
        read_extract(spark, source_dir, t) for t in ("patients", "admissions", "icustays", "diagnoses_icd", "labevents"))
    screened = screen_stays(fact_icustays(icustays), fact_admissions_enriched(fact_admissions(admissions), dim_patients(patients)))
    stored = store_silver(icu_study_cohort(screened, diagnoses, lab), "icu_study_cohort")
    included = stored.select("icustay_id", F.lit(None).cast("string").alias("excluded"), "age", "charlson", "died", "labs")
    return included.unionByName(screened.where("excluded IS NOT NULL").select("icustay_id", "excluded"), allowMissingColumns=True)


ICU_STUDY_COHORT_SQL = f"""
WITH i AS ({FACT_ICUSTAYS_SQL}), e AS ({FACT_ADMISSIONS_ENRICHED_SQL}), c AS ({CHARLSON_INDEX_SQL}),
s AS (SELECT i.*, e.age, coalesce(e.hospital_expire_flag = 1, false) AS died, coalesce(c.score, 0) AS charlson,
        CASE WHEN e.hadm_id IS NULL THEN 'no admission'
             WHEN intime IS NULL OR outtime IS NULL THEN 'no times'
             WHEN age IS NULL OR age < {ADULT_AGE} THEN 'not adult'
             WHEN EXISTS (SELECT 1 FROM i o WHERE o.subject_id = i.subject_id
                          AND (o.intime < i.intime OR o.intime = i.intime AND o.icustay_id < i.icustay_id)) THEN 'later stay'
             WHEN outtime < intime + INTERVAL {FIRST_HOURS} HOUR THEN 'short stay' END AS excluded
      FROM i LEFT JOIN e ON e.hadm_id = i.hadm_id LEFT JOIN c ON c.hadm_id = i.hadm_id),
t AS (SELECT icustay_id, ITEMID AS itemid, min(VALUENUM) AS lowest, max(VALUENUM) AS highest
      FROM s JOIN labevents l ON l.SUBJECT_ID = s.subject_id AND CHARTTIME >= intime AND CHARTTIME < intime + INTERVAL {FIRST_HOURS} HOUR
      WHERE excluded IS NULL AND VALUENUM IS NOT NULL AND NOT isnan(VALUENUM) GROUP BY ALL),
g AS (SELECT icustay_id, list(struct_pack(itemid, lowest, highest) ORDER BY itemid) AS labs FROM t GROUP BY 1)
SELECT icustay_id, excluded, CASE WHEN excluded IS NULL THEN age END AS age, CASE WHEN excluded IS NULL THEN charlson END AS charlson,
       CASE WHEN excluded IS NULL THEN died END AS died, CASE WHEN excluded IS NULL THEN coalesce(labs, []) END AS labs
FROM s LEFT JOIN g USING (icustay_id)
"""
