"""Laboratory reports over the lab results extract.

Results arrive with exact repeats (same record id, same values); most reports count each record
once, by taking distinct rows over only the columns they need. Per-test aggregates use Spark's
partial aggregation, so the test that holds a tenth of all results is combined inside each map
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import is_abnormal, lab_value_kind
from carelake.functions.sqltext import abnormal, ts
from carelake.operators.dedup import dedup_by_keys, drop_exact_repeats
from carelake.operators.joins import attribute_to_interval
from carelake.operators.sessions import running_total
from carelake.plans.silver import fact_admissions, fact_icustays
from carelake.sources.extracts import read_extract

# Rank error allowed for approximate quantiles, as a share of the test's result count.
QUANTILE_RELATIVE_ERROR = 0.001
# Registers of the distinct-patient sketch, as a power of two: a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A test is "heavy" when it holds at least this share of all results.
HEAVY_SHARE = 0.01
# Minimum number of results for an abnormal rate to be reported.
MIN_RESULTS_FOR_RATE = 100
# Distance from the test mean, in population standard deviations, that marks an outlier.
OUTLIER_Z = 4.0


def store_lab_results(lab: DataFrame, name: str, buckets: int, path: str | None = None,
                      fmt: str = "parquet") -> None:
    """Store lab results as a catalog table bucketed and sorted by record id.

    Repeats share their record id, so on this table the repeat removal at the start of every
    lab report is already satisfied by the scan's partitioning and needs no shuffle; only the
    per-test partial aggregates move between tasks.
    """
    writer = lab.write.format(fmt).mode("overwrite").bucketBy(buckets, "ROW_ID").sortBy("ROW_ID")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def lab_records(lab: DataFrame, *columns: str) -> DataFrame:
    """One row per record id, over the record id and the named columns only."""
    return drop_exact_repeats(lab.select("ROW_ID", *columns))


def lab_item_stats(lab: DataFrame, items: DataFrame) -> DataFrame:
    stats = (lab_records(lab, "ITEMID", "SUBJECT_ID", "VALUENUM")
             .groupBy("ITEMID")
             .agg(F.count("*").alias("results"),
                  F.countDistinct("SUBJECT_ID").alias("patients"),
                  F.count("VALUENUM").alias("numeric_results"),
                  F.avg("VALUENUM").alias("mean_value"),
                  F.min("VALUENUM").alias("min_value"),
                  F.max("VALUENUM").alias("max_value")))
    labels = items.select("ITEMID", F.col("LABEL").alias("label"))
    return (stats.join(labels, "ITEMID", "left")
                 .select(F.col("ITEMID").alias("itemid"), "label", "results", "patients", "numeric_results",
                         "mean_value", "min_value", "max_value"))


def lab_daily_item_counts(lab: DataFrame) -> DataFrame:
    return (lab_records(lab, "ITEMID", "CHARTTIME", "FLAG")
            .groupBy(F.col("ITEMID").alias("itemid"), F.to_date("CHARTTIME").alias("day"))
            .agg(F.count("*").alias("results"), F.count_if(is_abnormal("FLAG")).alias("abnormal")))


def lab_abnormal_rate(lab: DataFrame, min_results: int = MIN_RESULTS_FOR_RATE) -> DataFrame:
    return (lab_records(lab, "ITEMID", "FLAG")
            .groupBy(F.col("ITEMID").alias("itemid"))
            .agg(F.count("*").alias("results"), F.count_if(is_abnormal("FLAG")).alias("abnormal"))
            .filter(F.col("results") >= min_results)
            .withColumn("abnormal_rate", F.col("abnormal") / F.col("results")))


def lab_first_result_per_admission(lab: DataFrame) -> DataFrame:
    """Earliest result of each test in each admission, ties by lowest record id."""
    firsts = dedup_by_keys(lab.filter(F.col("HADM_ID").isNotNull()), ["HADM_ID", "ITEMID"],
                           [F.col("CHARTTIME").asc(), F.col("ROW_ID").asc()])
    return firsts.select(F.col("HADM_ID").alias("hadm_id"), F.col("ITEMID").alias("itemid"),
                         F.col("CHARTTIME").alias("charttime"), F.col("VALUE").alias("value"),
                         F.col("VALUENUM").alias("valuenum"))


def lab_last_before_icu(lab: DataFrame, stays: DataFrame, hours: int = 24) -> DataFrame:
    """Per ICU stay and test, the subject's latest result in the ``hours`` before ICU entry.

    A range join on (subject, calendar day): each stay is expanded to the days its look-back
    window touches (two at most for 24 hours), so results meet only the stays of their day.
    """
    window_start = F.col("intime") - F.make_dt_interval(hours=F.lit(hours))
    spans = (stays.filter(F.col("intime").isNotNull())
             .select("icustay_id", "subject_id", "intime", window_start.alias("look_from"))
             .withColumn("day", F.explode(F.sequence(F.to_date("look_from"), F.to_date("intime")))))
    results = lab.select("ROW_ID", "SUBJECT_ID", "ITEMID", "CHARTTIME", "VALUENUM",
                         F.to_date("CHARTTIME").alias("day"))
    joined = results.join(
        spans,
        (results["SUBJECT_ID"] == spans["subject_id"]) & (results["day"] == spans["day"])
        & (results["CHARTTIME"] >= spans["look_from"]) & (results["CHARTTIME"] <= spans["intime"]))
    latest = dedup_by_keys(joined, ["icustay_id", "ITEMID"],
                           [F.col("CHARTTIME").desc(), F.col("ROW_ID").desc()])
    return latest.select("icustay_id", F.col("ITEMID").alias("itemid"), F.col("CHARTTIME").alias("charttime"),
                         F.col("VALUENUM").alias("valuenum"))


def lab_admission_attribution(lab: DataFrame, admissions_fact: DataFrame) -> DataFrame:
    """Results without an admission id, given the subject's admission that contains their time."""
    orphans = (lab_records(lab.filter(F.col("HADM_ID").isNull()), "SUBJECT_ID", "CHARTTIME")
               .withColumnRenamed("ROW_ID", "__event_key"))
    admissions = admissions_fact.select("subject_id", "hadm_id", "admittime", "dischtime")
    attributed = attribute_to_interval(
        orphans, admissions, entity="SUBJECT_ID", event_time="CHARTTIME", start="admittime", end="dischtime",
        keep=["hadm_id", "admittime"], rank_by=[F.col("interval_admittime"), F.col("interval_hadm_id")])
    return attributed.select(F.col("__event_key").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"),
                             F.col("interval_hadm_id").alias("hadm_id"))


def lab_median_exact(lab: DataFrame) -> DataFrame:
    """Exact median of numeric results per test.

    Results are first counted per (test, value), so the ordered scan runs over each test's
    distinct values rather than its rows; running counts come from a range-partitioned pass,
    so even a test with very many distinct values is split over tasks. The two middle ranks
    are then located and averaged.
    """
    counts = (lab_records(lab.filter(F.col("VALUENUM").isNotNull()), "ITEMID", "VALUENUM")
              .groupBy("ITEMID", "VALUENUM").agg(F.count("*").alias("c")))
    ranked = running_total(counts, "ITEMID", "VALUENUM", "c")
    ranked = ranked.join(ranked.groupBy("ITEMID").agg(F.max("running_c").alias("n")), "ITEMID")
    low_rank = F.floor((F.col("n") + 1) / 2)
    high_rank = F.floor(F.col("n") / 2) + 1
    holds = lambda r: (F.col("running_c") - F.col("c") < r) & (r <= F.col("running_c"))
    middle = ranked.filter(holds(low_rank) | holds(high_rank))
    return (middle.groupBy(F.col("ITEMID").alias("itemid"))
                  .agg(F.first("n").alias("numeric_results"),
                       F.max(F.when(holds(low_rank), F.col("VALUENUM"))).alias("low"),
                       F.max(F.when(holds(high_rank), F.col("VALUENUM"))).alias("high"))
                  .select("itemid", "numeric_results", ((F.col("low") + F.col("high")) / 2).alias("median_value")))


def lab_outliers(lab: DataFrame, z_limit: float = OUTLIER_Z) -> DataFrame:
    numeric = lab_records(lab.filter(F.col("VALUENUM").isNotNull()), "ITEMID", "VALUENUM")
    stats = numeric.groupBy("ITEMID").agg(F.avg("VALUENUM").alias("mu"), F.stddev_pop("VALUENUM").alias("sd"))
    scored = (numeric.join(stats.filter(F.col("sd") > 0), "ITEMID")
              .withColumn("z", (F.col("VALUENUM") - F.col("mu")) / F.col("sd")))
    return (scored.filter(F.abs(F.col("z")) > z_limit)
                  .select(F.col("ROW_ID").alias("row_id"), F.col("ITEMID").alias("itemid"),
                          F.col("VALUENUM").alias("valuenum"), "z"))


def lab_unit_variants(lab: DataFrame) -> DataFrame:
    units = (lab.filter(F.col("VALUEUOM").isNotNull())
             .groupBy(F.col("ITEMID").alias("itemid"))
             .agg(F.array_sort(F.collect_set("VALUEUOM")).alias("units"),
                  F.size(F.collect_set(F.lower(F.trim("VALUEUOM")))).alias("folded_units")))
    return units.filter(F.size("units") >= 2)


def lab_result_kinds(lab: DataFrame) -> DataFrame:
    return (lab_records(lab, "ITEMID", "VALUE")
            .groupBy(F.col("ITEMID").alias("itemid"), lab_value_kind("VALUE").alias("kind"))
            .agg(F.count("*").alias("results")))


def lab_quantiles_approx(lab: DataFrame, relative_error: float = QUANTILE_RELATIVE_ERROR) -> DataFrame:
    """Median and 90th percentile per test from a mergeable quantile sketch (bounded memory)."""
    accuracy = int(round(1 / relative_error))
    numeric = lab_records(lab.filter(F.col("VALUENUM").isNotNull()), "ITEMID", "VALUENUM")
    q = (numeric.groupBy(F.col("ITEMID").alias("itemid"))
         .agg(F.count("*").alias("numeric_results"),
              F.percentile_approx("VALUENUM", [0.5, 0.9], accuracy).alias("q")))
    return q.select("itemid", "numeric_results", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def lab_distinct_patients_approx(lab: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Result count and distinct patients per test, within a few percent.

    One partially aggregated pass with a HyperLogLog sketch per test. The sketch lists its first
    patients one by one, so tests of few patients are counted almost exactly.
    """
    return lab.groupBy(F.col("ITEMID").alias("itemid")).agg(
        F.count("*").alias("results"),
        F.hll_sketch_estimate(F.hll_sketch_agg("SUBJECT_ID", sketch_bits)).alias("patients_est"))


def lab_heavy_items_approx(lab: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tests holding at least ``share`` of all results, with their counts.

    Per-test counts come from one partially aggregated group-by, which is exact and cheaper
    than a sketch at any scale; the total is a single scalar computed first.
    """
    total = lab.count()
    return (lab.groupBy(F.col("ITEMID").alias("itemid")).agg(F.count("*").alias("results_est"))
               .filter(F.col("results_est") >= F.lit(share * total)))


def _lab(spark, source_dir):
    return read_extract(spark, source_dir, "labevents")


def run_lab_item_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_item_stats(_lab(spark, source_dir), read_extract(spark, source_dir, "d_labitems"))


def run_lab_daily_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_daily_item_counts(_lab(spark, source_dir))


def run_lab_abnormal_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_abnormal_rate(_lab(spark, source_dir))


def run_lab_first_result_per_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_first_result_per_admission(_lab(spark, source_dir))


def run_lab_last_before_icu(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_last_before_icu(_lab(spark, source_dir), fact_icustays(read_extract(spark, source_dir, "icustays")))


def run_lab_admission_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    adm = fact_admissions(read_extract(spark, source_dir, "admissions"))
    return lab_admission_attribution(_lab(spark, source_dir), adm)


def run_lab_median_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_median_exact(_lab(spark, source_dir))


def run_lab_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_outliers(_lab(spark, source_dir))


def run_lab_unit_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_unit_variants(_lab(spark, source_dir))


def run_lab_result_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_result_kinds(_lab(spark, source_dir))


def run_lab_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_quantiles_approx(_lab(spark, source_dir))


def run_lab_distinct_patients_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_distinct_patients_approx(_lab(spark, source_dir))


def run_lab_heavy_items_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab_heavy_items_approx(_lab(spark, source_dir))


_DISTINCT_LABS = "(SELECT DISTINCT * FROM labevents)"

LAB_ITEM_STATS_SQL = f"""
SELECT l.ITEMID AS itemid, d.LABEL AS label, count(*) AS results, count(DISTINCT l.SUBJECT_ID) AS patients,
       count(l.VALUENUM) AS numeric_results, avg(l.VALUENUM) AS mean_value, min(l.VALUENUM) AS min_value,
       max(l.VALUENUM) AS max_value
FROM {_DISTINCT_LABS} l LEFT JOIN d_labitems d ON l.ITEMID = d.ITEMID
GROUP BY l.ITEMID, d.LABEL
"""

LAB_DAILY_ITEM_COUNTS_SQL = f"""
SELECT ITEMID AS itemid, CAST(CHARTTIME AS DATE) AS day, count(*) AS results,
       count(*) FILTER (WHERE {abnormal('FLAG')}) AS abnormal
FROM {_DISTINCT_LABS} GROUP BY 1, 2
"""

LAB_ABNORMAL_RATE_SQL = f"""
SELECT ITEMID AS itemid, count(*) AS results, count(*) FILTER (WHERE {abnormal('FLAG')}) AS abnormal,
       (count(*) FILTER (WHERE {abnormal('FLAG')}))::DOUBLE / count(*) AS abnormal_rate
FROM {_DISTINCT_LABS} GROUP BY 1 HAVING count(*) >= 100
"""

LAB_FIRST_RESULT_PER_ADMISSION_SQL = """
SELECT HADM_ID AS hadm_id, ITEMID AS itemid, CHARTTIME AS charttime, VALUE AS value, VALUENUM AS valuenum
FROM labevents WHERE HADM_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY HADM_ID, ITEMID ORDER BY CHARTTIME, ROW_ID) = 1
"""

LAB_LAST_BEFORE_ICU_SQL = f"""
WITH s AS (
  SELECT ICUSTAY_ID AS icustay_id, SUBJECT_ID AS subject_id, {ts('INTIME')} AS intime
  FROM icustays QUALIFY row_number() OVER (PARTITION BY ICUSTAY_ID ORDER BY ROW_ID) = 1)
SELECT s.icustay_id, l.ITEMID AS itemid, l.CHARTTIME AS charttime, l.VALUENUM AS valuenum
FROM s JOIN labevents l ON l.SUBJECT_ID = s.subject_id
  AND l.CHARTTIME BETWEEN s.intime - INTERVAL 24 HOUR AND s.intime
WHERE s.intime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.icustay_id, l.ITEMID ORDER BY l.CHARTTIME DESC, l.ROW_ID DESC) = 1
"""

LAB_ADMISSION_ATTRIBUTION_SQL = f"""
WITH a AS (
  SELECT SUBJECT_ID AS subject_id, HADM_ID AS hadm_id, {ts('ADMITTIME')} AS admittime, {ts('DISCHTIME')} AS dischtime
  FROM admissions QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1),
l AS (SELECT DISTINCT ROW_ID, SUBJECT_ID, CHARTTIME FROM labevents WHERE HADM_ID IS NULL)
SELECT l.ROW_ID AS row_id, l.SUBJECT_ID AS subject_id, a.hadm_id
FROM l LEFT JOIN a ON a.subject_id = l.SUBJECT_ID AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
  AND a.admittime <= l.CHARTTIME AND l.CHARTTIME <= a.dischtime
QUALIFY row_number() OVER (PARTITION BY l.ROW_ID ORDER BY a.admittime, a.hadm_id) = 1
"""

LAB_MEDIAN_EXACT_SQL = f"""
SELECT ITEMID AS itemid, count(VALUENUM) AS numeric_results, median(VALUENUM) AS median_value
FROM {_DISTINCT_LABS} WHERE VALUENUM IS NOT NULL GROUP BY 1
"""

LAB_OUTLIERS_SQL = f"""
WITH l AS (SELECT * FROM {_DISTINCT_LABS} WHERE VALUENUM IS NOT NULL),
s AS (SELECT ITEMID, avg(VALUENUM) AS mu, stddev_pop(VALUENUM) AS sd FROM l GROUP BY 1)
SELECT l.ROW_ID AS row_id, l.ITEMID AS itemid, l.VALUENUM AS valuenum, (l.VALUENUM - s.mu) / s.sd AS z
FROM l JOIN s ON l.ITEMID = s.ITEMID WHERE s.sd > 0 AND abs((l.VALUENUM - s.mu) / s.sd) > 4
"""

LAB_UNIT_VARIANTS_SQL = """
SELECT ITEMID AS itemid, list_sort(list(DISTINCT VALUEUOM)) AS units,
       CAST(count(DISTINCT lower(trim(VALUEUOM))) AS INTEGER) AS folded_units
FROM labevents WHERE VALUEUOM IS NOT NULL GROUP BY 1 HAVING count(DISTINCT VALUEUOM) >= 2
"""

LAB_RESULT_KINDS_SQL = f"""
SELECT ITEMID AS itemid,
       CASE WHEN VALUE IS NULL OR trim(VALUE) = '' THEN 'missing'
            WHEN lower(VALUE) = 'error' THEN 'error'
            WHEN regexp_full_match(VALUE, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'number'
            WHEN regexp_full_match(VALUE, '[<>][+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'bound'
            ELSE 'word' END AS kind,
       count(*) AS results
FROM {_DISTINCT_LABS} GROUP BY 1, 2
"""

LAB_DISTINCT_PATIENTS_EXACT_SQL = """
SELECT ITEMID AS itemid, count(*) AS results, count(DISTINCT SUBJECT_ID) AS patients_est FROM labevents GROUP BY 1
"""

LAB_HEAVY_ITEMS_EXACT_SQL = """
SELECT ITEMID AS itemid, count(*) AS results_est FROM labevents GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM labevents)
"""
