"""Which diagnoses go with abnormal lab results: every category against every test, corrected for their number."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from carelake.functions.clinical import icd_category, is_abnormal, normalize_code
from carelake.functions.sqltext import abnormal, code
from carelake.operators.sessions import running_total
from carelake.session import checkpoint_dir, ensure_importable_on_workers
from carelake.sources.extracts import read_extract

FALSE_DISCOVERY_RATE = 0.05
MIN_EXPECTED = 5


@pandas_udf(DoubleType())
def chi2_p_value(chi2: pd.Series) -> pd.Series:
    """Probability of a chi-square at least this high by chance, with one degree of freedom."""
    return chi2.map(lambda x: math.erfc(math.sqrt(x / 2)))


def association_counts(lab: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Tested and abnormal admissions of each category and test, inside and outside the category, with chi2.

    Results shrink to one row per admission and test before they meet the categories of the admission.
    """
    tested = lab.where("HADM_ID IS NOT NULL AND ITEMID IS NOT NULL").groupBy(F.col("HADM_ID").alias("hadm_id"), F.col("ITEMID").alias("itemid")).agg(
        F.max(is_abnormal("FLAG")).cast("int").alias("abnormal"))
    categories = diagnoses.where("HADM_ID IS NOT NULL AND ICD9_CODE IS NOT NULL").select(
        F.col("HADM_ID").alias("hadm_id"), icd_category(normalize_code("ICD9_CODE")).alias("category")).distinct()
    totals = tested.groupBy("itemid").agg(F.count(F.lit(1)).alias("all_tested"), F.sum("abnormal").alias("all_abnormal"))
    cells = (tested.join(categories, "hadm_id").groupBy("category", "itemid").agg(F.count(F.lit(1)).alias("tested"), F.sum("abnormal").alias("abnormal"))
             .join(totals, "itemid"))
    inside, abnormal_all, everyone = (F.col(c).cast("double") for c in ("tested", "all_abnormal", "all_tested"))
    outside, normal_all = everyone - inside, everyone - abnormal_all
    least = F.least(inside, outside) * F.least(abnormal_all, normal_all) / everyone
    # In a two-by-two table all cells are equally far from what is expected.
    chi2 = F.pow(F.col("abnormal") - inside * abnormal_all / everyone, 2) * F.pow(everyone, 3) / (inside * outside * abnormal_all * normal_all)
    return cells.select("category", "itemid", "tested", "abnormal", (F.col("all_tested") - F.col("tested")).alias("tested_others"),
                        (F.col("all_abnormal") - F.col("abnormal")).alias("abnormal_others"), F.when(least >= MIN_EXPECTED, chi2).alias("chi2"))


def lab_diagnosis_associations(lab: DataFrame, diagnoses: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """:func:`association_counts` with ``significant``: whether the association is among those that the
    Benjamini-Hochberg procedure keeps, of which a share of ``rate`` at most is expected to be chance."""
    ensure_importable_on_workers(lab.sparkSession)
    checkpoint_dir(lab.sparkSession)
    counts = association_counts(lab, diagnoses).withColumn(
        "p", F.when(F.col("chi2").isNotNull(), chi2_p_value(F.coalesce("chi2", F.lit(0.0))))).checkpoint()
    tests = counts.where("p IS NOT NULL").select(F.lit(0).alias("all"), F.lit(1).alias("one"), "p", F.struct("p", "category", "itemid").alias("place"))
    ranked = running_total(tests, "all", "place", "one")
    number = ranked.count()
    limit = ranked.where(F.col("p") <= F.col("running_one") * rate / F.lit(max(number, 1))).agg(F.max("p")).first()[0]
    significant = F.col("p") <= F.lit(-1.0 if limit is None else limit)
    return counts.withColumn("significant", significant).drop("p")


def run_lab_diagnosis_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_diagnosis_associations(read_extract(spark, source_dir, "labevents"), read_extract(spark, source_dir, "diagnoses_icd"))


ASSOCIATION_COUNTS_SQL = f"""
WITH t AS (SELECT HADM_ID, ITEMID, bool_or({abnormal('FLAG')}) AS ab FROM labevents WHERE HADM_ID IS NOT NULL AND ITEMID IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT HADM_ID, CASE WHEN {code('ICD9_CODE')} LIKE 'E%' THEN substr({code('ICD9_CODE')}, 1, 4)
                                    ELSE substr({code('ICD9_CODE')}, 1, 3) END AS category FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL),
n AS (SELECT ITEMID, count(*) AS n, count(*) FILTER (WHERE ab) AS m FROM t GROUP BY 1),
x AS (SELECT category, ITEMID AS itemid, count(*) AS tested, count(*) FILTER (WHERE ab) AS abnormal,
             any_value(n) - count(*) AS tested_others, any_value(m) - count(*) FILTER (WHERE ab) AS abnormal_others
      FROM t JOIN c USING (HADM_ID) JOIN n USING (ITEMID) GROUP BY 1, 2),
o AS (SELECT *, unnest([abnormal, tested - abnormal, abnormal_others, tested_others - abnormal_others]) AS observed,
             unnest([tested * (abnormal + abnormal_others), tested * (tested + tested_others - abnormal - abnormal_others),
                     tested_others * (abnormal + abnormal_others), tested_others * (tested + tested_others - abnormal - abnormal_others)])
             / (tested + tested_others) AS expected FROM x)
SELECT category, itemid, tested, abnormal, tested_others, abnormal_others,
       CASE WHEN min(expected) >= {MIN_EXPECTED} THEN sum((observed - expected) ** 2 / CASE WHEN expected > 0 THEN expected END) END AS chi2
FROM o GROUP BY ALL
"""
