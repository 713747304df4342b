"""How long patients live after a hospital stay, counting each only as long as they were followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans.silver import FACT_ADMISSIONS_ENRICHED_SQL, dim_patients, fact_admissions, fact_admissions_enriched
from carelake.sources.extracts import read_extract

FOLLOW_UP_DAYS = 365


def follow_up(enriched: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per patient who left hospital alive: admission_type of that stay, ``day`` on which they die or are no
    longer followed, and ``died``.

    A patient is followed from the first discharge alive until ``days`` after the last discharge of all.
    Who is known to have died before the start is left out.
    """
    alive = F.when((F.col("hospital_expire_flag") == 0) & F.col("dischtime").isNotNull(),
                   F.struct("dischtime", "hadm_id", F.upper(F.trim("admission_type")).alias("admission_type")))
    patients = enriched.groupBy("subject_id").agg(F.min(alive).alias("first"), F.max("dischtime").alias("last"), F.min("dod").alias("dod")).where("first IS NOT NULL")
    start, end = F.to_date("first.dischtime"), F.date_add(F.to_date("last"), days)
    died = F.coalesce(F.col("dod") <= end, F.lit(False))
    return patients.where(F.col("dod").isNull() | (F.col("dod") >= start)).select(
        "subject_id", "first.admission_type", F.datediff(F.when(died, F.col("dod")).otherwise(end), start).alias("day"), died.alias("died"))


def survival_curves(followed: DataFrame, group: str = "admission_type") -> DataFrame:
    """Product-limit survival of each group, one row per day with a death.

    Patients are first counted by group and day, so the running sums see at most one row for each day.
    """
    days = followed.groupBy(group, "day").agg(F.count(F.lit(1)).alias("leave"), F.count_if("died").alias("deaths"))
    later = Window.partitionBy(group).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("at_risk", F.sum("leave").over(later)).where("deaths > 0")
    return days.select(group, "day", "at_risk", "deaths", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival"))


def run_survival_after_discharge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival after discharge by type of admission."""
    patients, admissions = (read_extract(spark, source_dir, t) for t in ("patients", "admissions"))
    return survival_curves(follow_up(fact_admissions_enriched(fact_admissions(admissions), dim_patients(patients))))


SURVIVAL_AFTER_DISCHARGE_SQL = f"""
WITH e AS ({FACT_ADMISSIONS_ENRICHED_SQL}),
s AS (SELECT subject_id, CAST(dischtime AS DATE) AS start, upper(trim(admission_type)) AS admission_type FROM e
      WHERE hospital_expire_flag = 0 AND dischtime IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY dischtime, hadm_id) = 1),
l AS (SELECT subject_id, CAST(max(dischtime) AS DATE) + {FOLLOW_UP_DAYS} AS stop, any_value(dod) AS dod FROM e GROUP BY subject_id),
f AS (SELECT admission_type, coalesce(dod <= stop, false) AS died, date_diff('day', start, CASE WHEN dod <= stop THEN dod ELSE stop END) AS day
      FROM s JOIN l USING (subject_id) WHERE dod IS NULL OR dod >= start),
d AS (SELECT a.admission_type, a.day, count(*) AS at_risk FROM (SELECT DISTINCT admission_type, day FROM f WHERE died) a
      JOIN f ON f.admission_type IS NOT DISTINCT FROM a.admission_type AND f.day >= a.day GROUP BY ALL),
k AS (SELECT admission_type, day, count(*) AS deaths FROM f WHERE died GROUP BY ALL)
SELECT d.admission_type, CAST(d.day AS INTEGER) AS day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY d.admission_type ORDER BY d.day) AS survival
FROM d JOIN k ON d.day = k.day AND d.admission_type IS NOT DISTINCT FROM k.admission_type
"""
