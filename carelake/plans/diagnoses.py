"""Diagnosis reports over code assignments and the code dictionary.

Assigned codes are compared after trimming and upper-casing; the dictionary keeps exact text,
so '389' never matches '0389'. Admissions per code are distinct counts, computed by Spark as
a two-level aggregation (first per (code, admission), then per code), which spreads a very
common code over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import icd_category, normalize_code
from carelake.functions.sqltext import code, ts
from carelake.operators.dedup import dedup_by_keys, drop_exact_repeats
from carelake.operators.topk import rank_top, top_cooccurring_pairs
from carelake.plans.silver import dim_icd_diagnoses, fact_admissions
from carelake.sources.extracts import read_extract

# Diagnosis code prefixes of the default cohort: septicemia (038) and systemic inflammatory
# response / sepsis (995).
SEPSIS_PREFIXES = ("038", "995")
TOP_CODES = 25
TOP_PAIRS = 50


def normalized_assignments(diagnoses: DataFrame) -> DataFrame:
    """Assignments with ``code`` = the normalized code (null kept)."""
    return diagnoses.withColumn("code", normalize_code("ICD9_CODE"))


def diagnoses_labeled(diagnoses: DataFrame, codes_dim: DataFrame) -> DataFrame:
    titles = codes_dim.select(F.col("icd9_code").alias("code"), "short_title")
    return (normalized_assignments(diagnoses).join(titles, "code", "left")
            .select(F.col("ROW_ID").alias("row_id"), F.col("HADM_ID").alias("hadm_id"),
                    F.col("SEQ_NUM").alias("seq_num"), F.col("code").alias("icd9_code"), "short_title"))


def diagnosis_unknown_codes(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    known = dictionary.select(normalize_code("ICD9_CODE").alias("code"))
    used = normalized_assignments(diagnoses).filter(F.col("code").isNotNull())
    return (used.join(known, "code", "left_anti")
            .groupBy(F.col("code").alias("icd9_code"))
            .agg(F.count("*").alias("rows"), F.countDistinct("HADM_ID").alias("admissions")))


def diagnosis_top_codes(diagnoses: DataFrame, codes_dim: DataFrame, k: int = TOP_CODES) -> DataFrame:
    counts = (normalized_assignments(diagnoses).filter(F.col("code").isNotNull())
              .groupBy("code").agg(F.countDistinct("HADM_ID").alias("admissions")))
    top = rank_top(counts, [F.desc("admissions"), F.asc("code")], k)
    # At most k rows meet the dictionary here.
    titles = codes_dim.select(F.col("icd9_code").alias("code"), "short_title")
    return (top.join(titles, "code", "left")
               .select("rank", F.col("code").alias("icd9_code"), "admissions", "short_title"))


def primary_diagnosis(diagnoses: DataFrame) -> DataFrame:
    present = normalized_assignments(diagnoses).filter(F.col("SEQ_NUM").isNotNull() & F.col("code").isNotNull())
    first = dedup_by_keys(present, ["HADM_ID"], [F.col("SEQ_NUM").asc(), F.col("ROW_ID").asc()])
    return first.select(F.col("HADM_ID").alias("hadm_id"), F.col("SUBJECT_ID").alias("subject_id"),
                        F.col("SEQ_NUM").alias("seq_num"), F.col("code").alias("icd9_code"))


def admission_code_lists(diagnoses: DataFrame) -> DataFrame:
    """Per admission, its normalized codes ordered by sequence number (nulls last), then record id."""
    rows = drop_exact_repeats(diagnoses.select("ROW_ID", "HADM_ID", "SEQ_NUM", "ICD9_CODE"))
    entry = F.when(F.col("ICD9_CODE").isNotNull(),
                   F.struct(F.col("SEQ_NUM").isNull().alias("k0"), F.col("SEQ_NUM").alias("k1"),
                            F.col("ROW_ID").alias("k2"), normalize_code("ICD9_CODE").alias("code")))
    lists = rows.groupBy(F.col("HADM_ID").alias("hadm_id")).agg(F.array_sort(F.collect_list(entry)).alias("e"))
    return lists.select("hadm_id", F.transform("e", lambda s: s["code"]).alias("codes"),
                        F.size("e").alias("code_count"))


def comorbidity_pairs(diagnoses: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    members = (normalized_assignments(diagnoses).filter(F.col("code").isNotNull())
               .select("HADM_ID", "code"))
    pairs = top_cooccurring_pairs(members, "HADM_ID", "code", k)
    return pairs.select("rank", F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"),
                        F.col("groups").alias("admissions"))


def diagnosis_category_rollup(diagnoses: DataFrame) -> DataFrame:
    coded = normalized_assignments(diagnoses).filter(F.col("code").isNotNull())
    return (coded.groupBy(icd_category("code").alias("category"))
                 .agg(F.count("*").alias("rows"), F.countDistinct("HADM_ID").alias("admissions"),
                      F.countDistinct("SUBJECT_ID").alias("patients")))


def cohort_by_code_prefix(diagnoses: DataFrame, admissions_fact: DataFrame,
                          prefixes: Sequence[str] = SEPSIS_PREFIXES) -> DataFrame:
    """Patients with a diagnosis under any prefix, with counts and their first such admission."""
    code_col = F.col("code")
    matches = F.lit(False)
    for p in prefixes:
        matches = matches | code_col.startswith(p.strip().upper())
    hits = (normalized_assignments(diagnoses)
            .filter(F.col("SUBJECT_ID").isNotNull() & code_col.isNotNull() & matches))
    counts = hits.groupBy(F.col("SUBJECT_ID").alias("subject_id")).agg(
        F.count("*").alias("matching_rows"), F.countDistinct("HADM_ID").alias("admissions"))
    admitted = admissions_fact.select("hadm_id", "admittime")
    firsts = (hits.select(F.col("SUBJECT_ID").alias("subject_id"), F.col("HADM_ID").alias("hadm_id")).distinct()
              .join(admitted, "hadm_id")
              .groupBy("subject_id")
              .agg(F.min(F.struct(F.col("admittime").isNull().alias("k0"), F.col("admittime").alias("k1"),
                                  F.col("hadm_id").alias("k2"))).alias("first")))
    return (counts.join(firsts, "subject_id", "left")
                  .select("subject_id", "matching_rows", "admissions", F.col("first.k2").alias("first_hadm_id")))


def _diagnoses(spark, source_dir):
    return read_extract(spark, source_dir, "diagnoses_icd")


def _codes_dim(spark, source_dir):
    return dim_icd_diagnoses(read_extract(spark, source_dir, "d_icd_diagnoses"))


def run_diagnoses_labeled(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnoses_labeled(_diagnoses(spark, source_dir), _codes_dim(spark, source_dir))


def run_diagnosis_unknown_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnosis_unknown_codes(_diagnoses(spark, source_dir), read_extract(spark, source_dir, "d_icd_diagnoses"))


def run_diagnosis_top_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnosis_top_codes(_diagnoses(spark, source_dir), _codes_dim(spark, source_dir))


def run_primary_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_diagnosis(_diagnoses(spark, source_dir))


def run_admission_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return admission_code_lists(_diagnoses(spark, source_dir))


def run_comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return comorbidity_pairs(_diagnoses(spark, source_dir))


def run_diagnosis_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnosis_category_rollup(_diagnoses(spark, source_dir))


def run_cohort_by_code_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    adm = fact_admissions(read_extract(spark, source_dir, "admissions"))
    return cohort_by_code_prefix(_diagnoses(spark, source_dir), adm)


_DICT = "(SELECT * FROM d_icd_diagnoses QUALIFY row_number() OVER (PARTITION BY ICD9_CODE ORDER BY ROW_ID) = 1)"

DIAGNOSES_LABELED_SQL = f"""
SELECT d.ROW_ID AS row_id, d.HADM_ID AS hadm_id, d.SEQ_NUM AS seq_num, {code('d.ICD9_CODE')} AS icd9_code,
       c.SHORT_TITLE AS short_title
FROM diagnoses_icd d LEFT JOIN {_DICT} c ON c.ICD9_CODE = {code('d.ICD9_CODE')}
"""

DIAGNOSIS_UNKNOWN_CODES_SQL = f"""
SELECT {code('ICD9_CODE')} AS icd9_code, count(*) AS rows, count(DISTINCT HADM_ID) AS admissions
FROM diagnoses_icd
WHERE ICD9_CODE IS NOT NULL AND {code('ICD9_CODE')} NOT IN (SELECT {code('ICD9_CODE')} FROM d_icd_diagnoses)
GROUP BY 1
"""

DIAGNOSIS_TOP_CODES_SQL = f"""
WITH c AS (SELECT {code('ICD9_CODE')} AS code, count(DISTINCT HADM_ID) AS admissions
           FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY admissions DESC, code) AS INTEGER) AS rank, code, admissions FROM c)
SELECT r.rank, r.code AS icd9_code, r.admissions, t.SHORT_TITLE AS short_title
FROM r LEFT JOIN {_DICT} t ON t.ICD9_CODE = r.code WHERE r.rank <= 25
"""

PRIMARY_DIAGNOSIS_SQL = f"""
SELECT HADM_ID AS hadm_id, SUBJECT_ID AS subject_id, SEQ_NUM AS seq_num, {code('ICD9_CODE')} AS icd9_code
FROM diagnoses_icd WHERE SEQ_NUM IS NOT NULL AND ICD9_CODE IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY SEQ_NUM, ROW_ID) = 1
"""

ADMISSION_CODE_LISTS_SQL = f"""
SELECT HADM_ID AS hadm_id,
       coalesce(list({code('ICD9_CODE')} ORDER BY SEQ_NUM NULLS LAST, ROW_ID) FILTER (WHERE ICD9_CODE IS NOT NULL), []) AS codes,
       CAST(count(ICD9_CODE) AS INTEGER) AS code_count
FROM (SELECT DISTINCT * FROM diagnoses_icd) GROUP BY 1
"""

COMORBIDITY_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT HADM_ID, {code('ICD9_CODE')} AS code FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL),
p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS admissions
      FROM s a JOIN s b ON a.HADM_ID = b.HADM_ID AND a.code < b.code GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY admissions DESC, code_a, code_b) AS INTEGER) AS rank, * FROM p)
SELECT rank, code_a, code_b, admissions FROM r WHERE rank <= 50
"""

DIAGNOSIS_CATEGORY_ROLLUP_SQL = f"""
SELECT CASE WHEN {code('ICD9_CODE')} LIKE 'E%' THEN substr({code('ICD9_CODE')}, 1, 4) ELSE substr({code('ICD9_CODE')}, 1, 3) END AS category,
       count(*) AS rows, count(DISTINCT HADM_ID) AS admissions, count(DISTINCT SUBJECT_ID) AS patients
FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL GROUP BY 1
"""

COHORT_BY_CODE_PREFIX_SQL = f"""
WITH h AS (SELECT SUBJECT_ID, HADM_ID FROM diagnoses_icd
           WHERE SUBJECT_ID IS NOT NULL AND ICD9_CODE IS NOT NULL
             AND ({code('ICD9_CODE')} LIKE '038%' OR {code('ICD9_CODE')} LIKE '995%')),
a AS (SELECT HADM_ID, {ts('ADMITTIME')} AS admittime FROM admissions
      QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1),
f AS (SELECT h.SUBJECT_ID, a.HADM_ID FROM (SELECT DISTINCT * FROM h) h JOIN a ON a.HADM_ID = h.HADM_ID
      QUALIFY row_number() OVER (PARTITION BY h.SUBJECT_ID ORDER BY a.admittime NULLS LAST, a.HADM_ID) = 1)
SELECT h.SUBJECT_ID AS subject_id, count(*) AS matching_rows, count(DISTINCT h.HADM_ID) AS admissions,
       any_value(f.HADM_ID) AS first_hadm_id
FROM h LEFT JOIN f ON f.SUBJECT_ID = h.SUBJECT_ID GROUP BY h.SUBJECT_ID
"""


def mortality_by_primary_category(diagnoses: DataFrame, admissions_fact: DataFrame) -> DataFrame:
    """In-hospital death rate per category of the admission's primary diagnosis."""
    primary = primary_diagnosis(diagnoses).select("hadm_id", icd_category("icd9_code").alias("category"))
    outcome = admissions_fact.select("hadm_id", "hospital_expire_flag")
    return (primary.join(outcome, "hadm_id")
                   .groupBy("category")
                   .agg(F.count("*").alias("admissions"),
                        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
                   .withColumn("death_rate", F.col("deaths") / F.col("admissions")))


def run_mortality_by_primary_category(spark: SparkSession, source_dir: str) -> DataFrame:
    adm = fact_admissions(read_extract(spark, source_dir, "admissions"))
    return mortality_by_primary_category(_diagnoses(spark, source_dir), adm)


MORTALITY_BY_PRIMARY_CATEGORY_SQL = f"""
WITH p AS ({PRIMARY_DIAGNOSIS_SQL}),
a AS (SELECT HADM_ID, HOSPITAL_EXPIRE_FLAG FROM admissions
      QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1),
c AS (SELECT CASE WHEN icd9_code LIKE 'E%' THEN substr(icd9_code, 1, 4) ELSE substr(icd9_code, 1, 3) END AS category,
             a.HOSPITAL_EXPIRE_FLAG AS flag
      FROM p JOIN a ON a.HADM_ID = p.hadm_id)
SELECT category, count(*) AS admissions, count(*) FILTER (WHERE flag = 1) AS deaths,
       (count(*) FILTER (WHERE flag = 1))::DOUBLE / count(*) AS death_rate
FROM c GROUP BY 1
"""
