"""Models over the curated tables, trained and applied with Spark ML (distributed end to end).

Splits are by record id (``id % 5 == 0`` is held out), so they are reproducible and need no
random sampling. Fitted models are saved under a folder passed in, so they can be loaded for
scoring elsewhere.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import age_band, is_abnormal
from carelake.functions.parsing import parse_date
from carelake.operators.dedup import drop_exact_repeats
from carelake.plans.silver import dim_patients, fact_admissions, fact_admissions_enriched
from carelake.session import checkpoint_dir, work_dir
from carelake.sources.extracts import read_extract

HOLDOUT_MODULUS = 5
# Lab results that a task sorts at once, about; and tasks that share those of one patient.
RESULTS_PER_TASK = 500_000
TASKS_PER_PATIENT = 8
# Admission attributes known when the patient is admitted.
ADMISSION_CATEGORIES = ["admission_type", "admission_location", "insurance", "marital_status", "ethnicity",
                        "language", "gender", "age_band"]


def held_out(id_col: str):
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def _categorical_stages(columns: list[str]):
    stages, outputs = [], []
    for c in columns:
        stages.append(StringIndexer(inputCol=f"{c}_key", outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        outputs.append(f"{c}_vec")
    return stages, outputs


def _with_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_key": F.coalesce(F.upper(F.trim(F.col(c))), F.lit("UNKNOWN")) for c in columns})


def mortality_features(enriched: DataFrame) -> DataFrame:
    """Features known by discharge, excluding every column that reveals the outcome."""
    base = _with_keys(enriched.withColumn("age_band", age_band("age")), ADMISSION_CATEGORIES)
    return base.withColumns({
        "los_f": F.coalesce(F.col("length_of_stay_days"), F.lit(-1)).cast("double"),
        "los_missing": F.col("length_of_stay_days").isNull().cast("double"),
        "chart_f": F.coalesce(F.col("has_chartevents_data"), F.lit(0)).cast("double"),
        "label": F.col("hospital_expire_flag").cast("double"),
    })


def train_mortality_model(features: DataFrame, model_path: str) -> PipelineModel:
    """Logistic regression on one-hot admission attributes, age band and stay length.

    Free-text diagnosis tokens were left out: on small cohorts they overfit and lowered the
    held-out ROC area.
    """
    cats, cat_vecs = _categorical_stages(ADMISSION_CATEGORIES)
    assemble = VectorAssembler(inputCols=cat_vecs + ["los_f", "los_missing", "chart_f"],
                               outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=cats + [assemble, lr]).fit(features.filter(~held_out("hadm_id")))
    model.write().overwrite().save(model_path)
    return model


def mortality_model(enriched: DataFrame, model_path: str) -> DataFrame:
    """Train on most admissions, save the model, and score the held-out admissions."""
    features = mortality_features(enriched)
    model = train_mortality_model(features.filter(F.col("label").isNotNull()), model_path)
    scored = model.transform(features.filter(held_out("hadm_id")))
    return scored.select("hadm_id", vector_to_array("probability")[1].alias("prob_death"))


def note_category_model(notes: DataFrame, model_path: str) -> DataFrame:
    """Predict the trimmed note category from the text alone; case and edge blanks are ignored."""
    rows = drop_exact_repeats(notes.select("ROW_ID", "CATEGORY", "TEXT")).select(
        F.col("ROW_ID").alias("row_id"), F.trim("CATEGORY").alias("category"),
        F.lower(F.trim("TEXT")).alias("text"))
    label = StringIndexer(inputCol="category", outputCol="label")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(modelType="multinomial", smoothing=0.5)
    fitted = Pipeline(stages=[label, tokens, tf, idf, nb]).fit(rows.filter(~held_out("row_id")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category",
                             labels=fitted.stages[0].labels)
    model = PipelineModel(stages=fitted.stages + [to_label])
    model.write().overwrite().save(model_path)
    return model.transform(rows.filter(held_out("row_id"))).select("row_id", "predicted_category")


def early_lab_features(lab: DataFrame, admissions_fact: DataFrame, hours: int = 24) -> DataFrame:
    """Per admission: results, abnormal share and distinct tests in the first ``hours``."""
    adm = admissions_fact.select("hadm_id", "admittime").filter(F.col("admittime").isNotNull())
    results = lab.filter(F.col("HADM_ID").isNotNull()).select(
        F.col("ROW_ID"), F.col("HADM_ID").alias("hadm_id"), "ITEMID", "CHARTTIME", "FLAG").distinct()
    early = results.join(adm, "hadm_id").filter(
        (F.col("CHARTTIME") >= F.col("admittime"))
        & (F.col("CHARTTIME") <= F.col("admittime") + F.make_dt_interval(hours=F.lit(hours))))
    return early.groupBy("hadm_id").agg(
        F.count("*").alias("early_results"), F.avg(is_abnormal("FLAG").cast("double")).alias("early_abnormal_share"),
        F.countDistinct("ITEMID").alias("early_tests"))


def length_of_stay_model(enriched: DataFrame, lab: DataFrame, admissions_fact: DataFrame, model_path: str) -> DataFrame:
    """Gradient-boosted trees on admission attributes and first-day labs; held-out predictions."""
    labs = early_lab_features(lab, admissions_fact)
    base = _with_keys(enriched.withColumn("age_band", age_band("age")), ADMISSION_CATEGORIES).join(labs, "hadm_id", "left").withColumns({
        "early_results_f": F.coalesce("early_results", F.lit(0)).cast("double"),
        "early_abnormal_f": F.coalesce("early_abnormal_share", F.lit(0.0)),
        "early_tests_f": F.coalesce("early_tests", F.lit(0)).cast("double"),
        # Stays have extreme outliers (years-long records); the model fits log(1 + days) with
        # negative stays clipped to zero, and predictions are mapped back to days. Unknown stays are left out.
        "label": F.when(F.col("length_of_stay_days").isNotNull(), F.log1p(F.greatest(F.col("length_of_stay_days"), F.lit(0)).cast("double"))),
    }).filter(F.col("label").isNotNull())
    cats, cat_vecs = _categorical_stages(ADMISSION_CATEGORIES)
    assemble = VectorAssembler(inputCols=cat_vecs + ["early_results_f", "early_abnormal_f", "early_tests_f"],
                               outputCol="features")
    gbt = GBTRegressor(maxIter=30, maxDepth=4, seed=11)
    model = Pipeline(stages=cats + [assemble, gbt]).fit(base.filter(~held_out("hadm_id")))
    model.write().overwrite().save(model_path)
    return model.transform(base.filter(held_out("hadm_id"))).select(
        "hadm_id", F.expm1("prediction").alias("predicted_los_days"), "length_of_stay_days")


def patient_lab_profiles(lab: DataFrame, items: DataFrame) -> DataFrame:
    """Per patient: share of results in each lab category, abnormal share, volume and breadth.

    Results move between tasks once and are sorted there by patient and test, so repeats and the first
    result of each test are told from the row before, and a task holds totals of its own patients only. The
    number of tasks grows with the results, so that each takes the same memory whatever their number. A
    patient's tests are dealt over several tasks, as one patient can have a huge number of results.
    """
    categories = sorted(r[0] for r in items.select(F.coalesce("CATEGORY", F.lit("OTHER"))).distinct().collect())
    dealt = lab.filter(F.col("SUBJECT_ID").isNotNull()).select(
        "SUBJECT_ID", F.pmod(F.hash("ITEMID"), F.lit(TASKS_PER_PATIENT)).alias("deal"), "ITEMID", "ROW_ID", "FLAG")
    tasks = 1 + lab.count() // RESULTS_PER_TASK
    same_test = Window.partitionBy("SUBJECT_ID", "deal", "ITEMID").orderBy("ROW_ID", "FLAG")
    results = (drop_exact_repeats(dealt.repartition(tasks, "SUBJECT_ID", "deal"))
               .withColumn("first_of_test", F.col("ITEMID").isNotNull() & F.lag(F.lit(True)).over(same_test).isNull()))
    # A test that the dictionary names twice is still one test.
    entries = items.select("ITEMID", F.coalesce("CATEGORY", F.lit("OTHER")).alias("category"),
                           F.row_number().over(Window.partitionBy("ITEMID").orderBy("CATEGORY")).alias("entry"))
    results = results.join(F.broadcast(entries), "ITEMID", "left").withColumn("category", F.coalesce("category", F.lit("OTHER")))
    counts = [F.count_if(F.col("category") == c).alias(f"count_{i}") for i, c in enumerate(categories)]
    profile = results.groupBy("SUBJECT_ID").agg(
        F.count("*").alias("results"), F.avg(is_abnormal("FLAG").cast("double")).alias("abnormal_share"),
        F.count_if(F.col("first_of_test") & (F.coalesce("entry", F.lit(1)) == 1)).alias("tests"), *counts)
    shares = [(F.col(f"count_{i}") / F.col("results")).alias(f"share_{i}") for i in range(len(categories))]
    return profile.select(F.col("SUBJECT_ID").alias("subject_id"), "results", "tests", "abnormal_share",
                          F.log1p("results").alias("log_results"), *shares)


def patient_lab_clusters(lab: DataFrame, items: DataFrame, k: int = 6, seed: int = 5) -> DataFrame:
    """Clusters of patients by their profiles, which are computed once and stored for all passes of the fit."""
    checkpoint_dir(lab.sparkSession)
    profiles = patient_lab_profiles(lab, items).sortWithinPartitions("subject_id").checkpoint()
    inputs = [c for c in profiles.columns if c.startswith("share_")] + ["abnormal_share", "log_results", "tests"]
    assemble = VectorAssembler(inputCols=inputs, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(profiles)
    return model.transform(profiles).select("subject_id", F.col("cluster").cast("int").alias("cluster"),
                                            "results", "tests", "abnormal_share")


def patient_record_linkage(patients: DataFrame) -> DataFrame:
    """Group patient records into identities.

    Records sharing a patient id are one identity (re-sent or conflicting deliveries). A record
    without a patient id joins the identity whose records share its birth date and folded
    gender, when exactly one identity does; otherwise it stays on its own. Each link is a
    lookup against one representative per key, so no pairs of records are generated.
    """
    records = drop_exact_repeats(patients.select("ROW_ID", "SUBJECT_ID", "GENDER", "DOB")).withColumns({
        "dob_day": parse_date("DOB"), "gender_key": F.upper(F.trim("GENDER"))})
    known = records.filter(F.col("SUBJECT_ID").isNotNull())
    by_traits = (known.filter(F.col("dob_day").isNotNull() & F.col("gender_key").isNotNull())
                 .groupBy("dob_day", "gender_key")
                 .agg(F.countDistinct("SUBJECT_ID").alias("identities"), F.min("SUBJECT_ID").alias("candidate"))
                 .filter(F.col("identities") == 1).drop("identities"))
    anonymous = records.filter(F.col("SUBJECT_ID").isNull()).join(by_traits, ["dob_day", "gender_key"], "left")
    linked_known = known.select(F.col("ROW_ID").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"),
                                F.col("SUBJECT_ID").alias("identity_id"), F.lit("subject_id").alias("rule"))
    linked_anon = anonymous.select(
        F.col("ROW_ID").alias("row_id"), F.col("SUBJECT_ID").alias("subject_id"),
        F.coalesce(F.col("candidate"), -F.col("ROW_ID")).alias("identity_id"),
        F.when(F.col("candidate").isNotNull(), "birth_date_gender").otherwise("unlinked").alias("rule"))
    return linked_known.unionByName(linked_anon)


def _enriched(spark, source_dir):
    adm = fact_admissions(read_extract(spark, source_dir, "admissions"))
    return fact_admissions_enriched(adm, dim_patients(read_extract(spark, source_dir, "patients")))


def run_mortality_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return mortality_model(_enriched(spark, source_dir), work_dir(spark, "mortality-model"))


def run_note_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_category_model(read_extract(spark, source_dir, "noteevents"), work_dir(spark, "note-category-model"))


def run_length_of_stay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    adm = fact_admissions(read_extract(spark, source_dir, "admissions"))
    return length_of_stay_model(_enriched(spark, source_dir), read_extract(spark, source_dir, "labevents"), adm,
                                work_dir(spark, "length-of-stay-model"))


def run_patient_lab_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_lab_clusters(read_extract(spark, source_dir, "labevents"), read_extract(spark, source_dir, "d_labitems"))


def run_patient_record_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_record_linkage(read_extract(spark, source_dir, "patients"))
