"""Severity of illness: comorbidity scores, hourly lab values in intensive care, acute rises, panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import micros_between, normalize_code
from carelake.functions.sqltext import code, ts
from carelake.plans.labs import lab_records
from carelake.plans.silver import fact_admissions, fact_icustays
from carelake.sources.extracts import read_extract

# Charlson conditions: points and diagnosis code prefixes (a-b: every prefix from a to b).
CHARLSON = {
    "infarction": (1, "410 412"),
    "heart_failure": (1, "428"),
    "vascular": (1, "441 4439 7854 V434"),
    "cerebrovascular": (1, "430-438"),
    "dementia": (1, "290"),
    "lung": (1, "490-496 500-505 5064"),
    "rheumatic": (1, "7100 7101 7104 7140-7142 71481 725"),
    "ulcer": (1, "531-534"),
    "mild_liver": (1, "5712 5714-5716"),
    "diabetes": (1, "2500-2503 2507"),
    "complicated_diabetes": (2, "2504-2506"),
    "paralysis": (2, "342 3441"),
    "kidney": (2, "582 5830-5837 585 586 588"),
    "cancer": (2, "140-172 174-195 200-208"),
    "severe_liver": (3, "4560-4562 5722-5728"),
    "metastasis": (6, "196-199"),
    "aids": (6, "042-044"),
}
# A condition that doesn't count beside its graver form.
GRAVER = {"diabetes": "complicated_diabetes", "mild_liver": "severe_liver", "cancer": "metastasis"}

HOUR = 3_600_000_000  # microseconds
ICU_HOURS = 48
RISE_RATIO, BASELINE_DAYS = 1.5, 7
PANEL_HOURS = 24


def _starts_with_any(text: Column, prefixes: str) -> Column:
    by_length: dict[int, list[str]] = {}
    for entry in prefixes.split():
        low, _, high = entry.partition("-")
        values = [str(n).zfill(len(low)) for n in range(int(low), int(high) + 1)] if high else [low]
        by_length.setdefault(len(low), []).extend(values)
    found = F.lit(False)
    for length, values in by_length.items():
        found = found | F.substring(text, 1, length).isin(values)
    return F.coalesce(found, F.lit(False))


def charlson_index(diagnoses: DataFrame) -> DataFrame:
    """Charlson comorbidity score per admission, without points for age; 0 if no condition is present.

    Repeats and sequence numbers don't matter, so rows are combined before the only shuffle.
    """
    normal = normalize_code("ICD9_CODE")
    flags = diagnoses.groupBy(F.col("HADM_ID").alias("hadm_id")).agg(
        *[F.max(_starts_with_any(normal, prefixes)).alias(name) for name, (_, prefixes) in CHARLSON.items()])
    score = F.lit(0)
    for name, (points, _) in CHARLSON.items():
        counts = F.col(name) & ~F.col(GRAVER[name]) if name in GRAVER else F.col(name)
        score = score + F.when(counts, points).otherwise(0)
    return flags.select("hadm_id", score.cast("int").alias("score"))


def icu_hourly_labs(stays: DataFrame, lab: DataFrame, hours: int = ICU_HOURS) -> DataFrame:
    """Value of every test in each of the first ``hours`` hours of every ICU stay.

    A test starts with the hour of its first result; an hour without one repeats the value before
    (``observed`` is then false). Stays open until their exit, or for all hours if it is unknown.
    Results meet stays by patient and day, so a busy patient's results only meet the stays of their day.
    """
    last = F.coalesce(F.least(F.ceil(micros_between("intime", "outtime") / HOUR) - 1, F.lit(hours - 1)), F.lit(hours - 1))
    open_stays = (stays.where("intime IS NOT NULL AND (outtime IS NULL OR outtime > intime)")
                  .select("icustay_id", "subject_id", "intime", last.cast("int").alias("last_hour")))
    until = F.to_date(F.col("intime") + F.make_dt_interval(hours=F.col("last_hour") + 1))
    days = open_stays.withColumn("day", F.explode(F.sequence(F.to_date("intime"), until)))
    results = lab.where("VALUENUM IS NOT NULL").select(
        F.col("SUBJECT_ID").alias("subject_id"), F.to_date("CHARTTIME").alias("day"), F.col("ITEMID").alias("itemid"),
        F.col("CHARTTIME").alias("charttime"), F.col("VALUENUM").alias("valuenum"), F.col("ROW_ID").alias("row_id"))
    seen = results.join(days, ["subject_id", "day"]).where("charttime >= intime").withColumn(
        "hour", F.floor(micros_between("intime", "charttime") / HOUR).cast("int")).where("hour <= last_hour")
    latest = seen.groupBy("icustay_id", "itemid", "hour", "last_hour").agg(
        F.max_by("valuenum", F.struct("charttime", "row_id")).alias("value"))
    following = F.lead("hour").over(Window.partitionBy("icustay_id", "itemid").orderBy("hour"))
    filled = latest.withColumn("until", F.coalesce(following - 1, "last_hour"))
    return (filled.select("icustay_id", "itemid", F.col("hour").alias("from"), "value",
                          F.explode(F.sequence("hour", "until")).alias("hour"))
            .select("icustay_id", "itemid", "hour", "value", (F.col("hour") == F.col("from")).alias("observed")))


def lab_acute_rises(lab: DataFrame, ratio: float = RISE_RATIO, days: int = BASELINE_DAYS) -> DataFrame:
    """Results at least ``ratio`` times the patient's lowest positive value of the ``days`` before.

    Time is cut into blocks as long as the look-back, so a result needs only its own block and the
    one before. Every positive value therefore also goes to the next block, and no task holds the whole
    history of a patient.
    """
    span = days * 24 * HOUR
    rows = lab_records(lab.where("VALUENUM IS NOT NULL"), "SUBJECT_ID", "ITEMID", "CHARTTIME", "VALUENUM").select(
        *[F.col(c).alias(c.lower()) for c in ("ROW_ID", "SUBJECT_ID", "ITEMID", "CHARTTIME", "VALUENUM")])
    rows = rows.withColumn("at", micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), "charttime"))
    rows = rows.withColumn("ahead", F.explode(F.when(F.col("valuenum") > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    rows = rows.withColumn("block", F.floor(F.col("at") / span) + F.col("ahead"))
    before = Window.partitionBy("subject_id", "itemid", "block").orderBy("at").rangeBetween(-span, -1)
    return (rows.withColumn("baseline", F.min(F.when(F.col("valuenum") > 0, F.col("valuenum"))).over(before))
            .where("ahead = 0").withColumn("ratio", F.col("valuenum") / F.col("baseline")).where(F.col("ratio") >= ratio)
            .select("row_id", "subject_id", "itemid", "charttime", "valuenum", "baseline", "ratio"))


def lab_panel_completeness(admissions_fact: DataFrame, specimens: DataFrame, panels: DataFrame,
                           hours: int = PANEL_HOURS) -> DataFrame:
    """Per admission, the panels whose tests were all drawn in one specimen within ``hours`` of admission."""
    tests = panels.select(F.col("PANEL_ID").alias("panel_id"), F.col("ITEMID").alias("itemid")).distinct()
    sizes = tests.groupBy("panel_id").agg(F.count(F.lit(1)).alias("size"))
    drawn = specimens.select(F.col("HADM_ID").alias("hadm_id"), F.col("SPECIMEN_ID").alias("specimen_id"),
                             F.col("ITEMID").alias("itemid"), F.col("DRAWTIME").alias("drawtime"))
    drawn = (drawn.join(admissions_fact.select("hadm_id", "admittime"), "hadm_id")
             .where(F.col("drawtime").between(F.col("admittime"), F.col("admittime") + F.make_dt_interval(hours=F.lit(hours))))
             .select("hadm_id", "specimen_id", "itemid").distinct())
    complete = (drawn.join(tests, "itemid").groupBy("hadm_id", "specimen_id", "panel_id").agg(F.count(F.lit(1)).alias("size"))
                .join(sizes, ["panel_id", "size"])
                .groupBy("hadm_id").agg(F.array_sort(F.collect_set("panel_id")).alias("complete_panels")))
    return admissions_fact.select("hadm_id").join(complete, "hadm_id", "left").select(
        "hadm_id", F.coalesce("complete_panels", F.array().cast("array<bigint>")).alias("complete_panels"))


def run_charlson_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return charlson_index(read_extract(spark, source_dir, "diagnoses_icd"))


def run_icu_hourly_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    return icu_hourly_labs(fact_icustays(read_extract(spark, source_dir, "icustays")), read_extract(spark, source_dir, "labevents"))


def run_lab_acute_rises(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_acute_rises(read_extract(spark, source_dir, "labevents"))


def run_lab_panel_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_panel_completeness(fact_admissions(read_extract(spark, source_dir, "admissions")),
                                  read_extract(spark, source_dir, "labspecimens"), read_extract(spark, source_dir, "d_labpanels"))


CHARLSON_INDEX_SQL = f"""
WITH c AS (SELECT HADM_ID AS hadm_id, coalesce({code('ICD9_CODE')}, '') AS c FROM diagnoses_icd),
f AS (SELECT hadm_id,
  max(regexp_matches(c, '^41[02]')::INT) + max(regexp_matches(c, '^428')::INT)
  + max(regexp_matches(c, '^(441|4439|7854|V434)')::INT) + max(regexp_matches(c, '^43[0-8]')::INT)
  + max(regexp_matches(c, '^290')::INT) + max(regexp_matches(c, '^(49[0-6]|50[0-5]|5064)')::INT)
  + max(regexp_matches(c, '^(710[014]|714[012]|71481|725)')::INT) + max(regexp_matches(c, '^53[1-4]')::INT)
  + 2 * max(regexp_matches(c, '^(342|3441)')::INT) + 2 * max(regexp_matches(c, '^(582|583[0-7]|58[568])')::INT)
  + 6 * max(regexp_matches(c, '^04[234]')::INT) AS single,
  max(CASE WHEN regexp_matches(c, '^250[4-6]') THEN 2 WHEN regexp_matches(c, '^250[01237]') THEN 1 ELSE 0 END) AS diabetes,
  max(CASE WHEN regexp_matches(c, '^(456[012]|572[2-8])') THEN 3 WHEN regexp_matches(c, '^571[2456]') THEN 1 ELSE 0 END) AS liver,
  max(CASE WHEN regexp_matches(c, '^19[6-9]') THEN 6
           WHEN regexp_matches(c, '^(1[4-6][0-9]|17[0-24-9]|18[0-9]|19[0-5]|20[0-8])') THEN 2 ELSE 0 END) AS tumour
  FROM c GROUP BY 1)
SELECT hadm_id, CAST(single + diabetes + liver + tumour AS INTEGER) AS score FROM f
"""

ICU_HOURLY_LABS_SQL = f"""
WITH s AS (SELECT SUBJECT_ID AS subject_id, ICUSTAY_ID AS icustay_id, {ts('INTIME')} AS intime, {ts('OUTTIME')} AS outtime
           FROM icustays QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1),
h AS (SELECT *, unnest(range(48)) AS hour FROM s WHERE intime IS NOT NULL),
o AS (SELECT subject_id, icustay_id, CAST(hour AS INTEGER) AS hour, intime + to_hours(hour) AS low, intime + to_hours(hour + 1) AS high
      FROM h WHERE outtime IS NULL OR intime + to_hours(hour) < outtime),
r AS (SELECT icustay_id, ITEMID AS itemid, hour, arg_max(VALUENUM, (CHARTTIME, ROW_ID)) AS value
      FROM o JOIN labevents l ON l.SUBJECT_ID = o.subject_id AND CHARTTIME >= low AND CHARTTIME < high
      WHERE VALUENUM IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT f.icustay_id, f.itemid, o.hour FROM (SELECT icustay_id, itemid, min(hour) AS first FROM r GROUP BY 1, 2) f
      JOIN o ON o.icustay_id = f.icustay_id AND o.hour >= f.first)
SELECT g.icustay_id, g.itemid, g.hour, r.value, r.hour = g.hour AS observed
FROM g ASOF JOIN r ON g.icustay_id = r.icustay_id AND g.itemid = r.itemid AND g.hour >= r.hour
"""

LAB_ACUTE_RISES_SQL = """
WITH r AS (SELECT DISTINCT ROW_ID AS row_id, SUBJECT_ID AS subject_id, ITEMID AS itemid, CHARTTIME AS charttime, VALUENUM AS valuenum
           FROM labevents WHERE VALUENUM IS NOT NULL),
b AS (SELECT *, min(valuenum) FILTER (WHERE valuenum > 0) OVER (
          PARTITION BY subject_id, itemid ORDER BY charttime
          RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS baseline FROM r)
SELECT *, valuenum / baseline AS ratio FROM b WHERE valuenum / baseline >= 1.5
"""

LAB_PANEL_COMPLETENESS_SQL = f"""
WITH a AS (SELECT HADM_ID AS hadm_id, {ts('ADMITTIME')} AS admittime FROM admissions
           QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1),
d AS (SELECT a.hadm_id, SPECIMEN_ID, list(DISTINCT ITEMID) AS drawn FROM a JOIN labspecimens s ON s.HADM_ID = a.hadm_id
      WHERE DRAWTIME >= admittime AND DRAWTIME <= admittime + INTERVAL 24 HOUR GROUP BY 1, 2),
p AS (SELECT PANEL_ID, list(DISTINCT ITEMID) AS tests FROM d_labpanels GROUP BY 1),
c AS (SELECT hadm_id, list_sort(list(DISTINCT PANEL_ID)) AS panels FROM d JOIN p ON list_has_all(drawn, tests) GROUP BY 1)
SELECT a.hadm_id, coalesce(c.panels, []) AS complete_panels FROM a LEFT JOIN c ON a.hadm_id = c.hadm_id
"""
