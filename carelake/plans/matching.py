"""Pairs of weekend and weekday admissions that are alike, to compare like with like in studies of the weekend effect."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.sessions import running_total
from carelake.plans.silver import dim_patients, fact_admissions, fact_admissions_enriched
from carelake.session import ensure_importable_on_workers
from carelake.sources.extracts import read_extract

CATEGORIES = ("gender", "admission_type", "insurance", "ethnicity")
# Patients above this age have shifted birth dates, so their age in years says nothing more.
OLDEST = 90
LIMIT = 0.2  # standard deviations of the log odds
SPANS = "span long, odds double, treated boolean, first long, last long"


def propensity_scores(rows: DataFrame, treated: str, categories=CATEGORIES) -> DataFrame:
    """Add ``score``, the probability of ``treated`` by age and ``categories``. Unknown values are a category too."""
    known = {f"{c}_known": F.coalesce(F.nullif(F.upper(F.trim(c)), F.lit("")), F.lit("UNKNOWN")) for c in categories}
    features = rows.withColumns(known | {"label": F.col(treated).cast("double"), "age_unknown": F.col("age").isNull().cast("double"),
                                         "years": F.coalesce(F.greatest(F.least("age", F.lit(OLDEST)), F.lit(0)), F.lit(0)).cast("double")})
    formula = RFormula(formula="label ~ years + age_unknown + " + " + ".join(known), featuresCol="features", labelCol="label", handleInvalid="keep")
    model = Pipeline(stages=[formula, LogisticRegression(maxIter=50, regParam=1e-4)]).fit(features)
    score = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - 1e-9)), F.lit(1e-9))
    return model.transform(features).select(*rows.columns, score.alias("score"))


def pair_groups(groups: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Match members of groups with equal odds, always the nearest two opposite groups that have members left.

    ``groups`` has odds, treated and members. Returns spans: the members first to last (from 1) of one group that
    are matched in order to those of the other group with the same span number.
    """
    groups = groups.sort_values(["odds", "treated"])
    odds, treated, left = (groups[c].tolist() for c in ("odds", "treated", "members"))
    used, before, after = [0] * len(odds), [i - 1 for i in range(len(odds))], [i + 1 for i in range(len(odds))]
    near: list[tuple[float, int, int]] = []

    def consider(a: int, b: int) -> None:
        if a >= 0 and b < len(odds) and treated[a] != treated[b] and odds[b] - odds[a] <= limit:
            heapq.heappush(near, (odds[b] - odds[a], a, b))

    for i in range(len(odds) - 1):
        consider(i, i + 1)
    spans = []
    while near:
        _, a, b = heapq.heappop(near)
        count = min(left[a], left[b])
        if not count:
            continue
        for i in (a, b):
            spans.append((len(spans) // 2, odds[i], treated[i], used[i] + 1, used[i] + count))
            used[i], left[i] = used[i] + count, left[i] - count
        for i in (a, b):
            if not left[i]:  # its neighbours now stand side by side
                low, high = before[i], after[i]
                if low >= 0:
                    after[low] = high
                if high < len(odds):
                    before[high] = low
                consider(low, high)
    return pd.DataFrame(spans, columns=["span", "odds", "treated", "first", "last"])


def match_pairs(scored: DataFrame, key: str, treated: str, limit: float = LIMIT) -> DataFrame:
    """Add ``match_<key>``: the row of the other kind that each row is matched with one to one, or null.

    No two rows within the limit are nearer to each other than both are to their matches. Rows with equal scores are interchangeable, so
    only the number of rows for each score is matched in one task: scores come from ages in years and a few
    categories, and don't grow in number with the rows.
    """
    ensure_importable_on_workers(scored.sparkSession)
    rows = scored.select(key, F.col(treated).alias("treated"), F.log(F.col("score") / (1 - F.col("score"))).alias("odds"), F.lit(1).alias("one"))
    rows = running_total(rows.withColumn("group", F.struct("odds", "treated")), "group", key, "one").drop("group")
    width = limit * (rows.agg(F.stddev_pop("odds")).first()[0] or 0.0)
    groups = rows.groupBy("odds", "treated").agg(F.count(F.lit(1)).alias("members"))
    spans = groups.groupBy().applyInPandas(lambda g: pair_groups(g, width), SPANS)
    placed = rows.join(spans, ["odds", "treated"]).where("running_one BETWEEN first AND last").select(
        key, "treated", "span", (F.col("running_one") - F.col("first")).alias("place")).checkpoint()
    one, other = (placed.where(F.col("treated") == kind).select("span", "place", F.col(key).alias(name)) for kind, name in ((True, "a"), (False, "b")))
    pairs = one.join(other, ["span", "place"]).select(F.inline(F.array(
        F.struct(F.col("a").alias(key), F.col("b").alias(f"match_{key}")), F.struct(F.col("b").alias(key), F.col("a").alias(f"match_{key}")))))
    return scored.join(pairs, key, "left")


def matched_cohort(enriched: DataFrame) -> DataFrame:
    """Every admission with its chance of being at a weekend, and its match from the other part of the week."""
    rows = enriched.where("admittime IS NOT NULL").select("hadm_id", F.dayofweek("admittime").isin(1, 7).alias("weekend"), "age", *CATEGORIES)
    return match_pairs(propensity_scores(rows, "weekend"), "hadm_id", "weekend").select("hadm_id", "weekend", "score", "match_hadm_id")


def run_matched_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return matched_cohort(fact_admissions_enriched(fact_admissions(read_extract(spark, source_dir, "admissions")),
                                                   dim_patients(read_extract(spark, source_dir, "patients"))))
