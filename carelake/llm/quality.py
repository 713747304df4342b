"""Text quality from labelled examples: naive Bayes features in a linear support vector machine.

A document is the set of its byte n-grams (case and punctuation count). Each n-gram is scaled by the
log ratio of its frequencies in good and bad examples; a hinge-loss model is then fitted on these
features by dual coordinate descent, and its margin turned into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from carelake.llm.tables import read, stored
from carelake.llm.words import mix, slices, utf8
from carelake.session import ensure_importable_on_workers

NGRAMS, FEATURE_BITS = (2, 4), 18
SLICE_BYTES = 1 << 18
# The model is fitted on at most this many labelled documents, those with the smallest hashed ids.
SAMPLE_DOCS = 6_000
PASSES, COST = 12, 1.0


def ngram_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each row, and where each row's start (one more entry at the end)."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = []
    for n in NGRAMS:
        if len(data) < n:
            continue
        gram = np.zeros(len(data) - n + 1, np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | data[k:len(data) - n + 1 + k]
        whole = row[:len(gram)] == row[n - 1:]
        keys.append(row[:len(gram)][whole] << FEATURE_BITS | (mix(gram[whole] + np.uint64(n << 40)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    found = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    found = found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found
    return found & ((1 << FEATURE_BITS) - 1), np.searchsorted(found >> FEATURE_BITS, np.arange(len(offsets)))


@F.arrow_udf(ArrayType(IntegerType()))
def ngram_column(texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    found, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for low, high in slices(offsets, SLICE_BYTES):
        grams, starts = ngram_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        found.append(grams.astype(np.int32))
        sizes.append(np.diff(starts))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found)))


def _scaled(row: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Feature values of one example: the log ratios of its n-grams, of length 1, and the bias."""
    value = ratio[row]
    return np.append(value / max(np.linalg.norm(value), 1e-9), 0.3).astype(np.float32)


def _descend(rows: list[np.ndarray], values: list[np.ndarray], chosen: np.ndarray, good: np.ndarray, size: int, rng) -> np.ndarray:
    """Weights (the last one is the bias) that minimise the hinge loss over the chosen examples, by dual
    coordinate descent. ``rows`` hold the features of ``values``, the bias last."""
    weights, sign = np.zeros(size + 1), np.where(good, 1.0, -1.0)
    # Both classes weigh the same in sum.
    yes, n = max(good[chosen].sum(), 1), len(chosen)
    most = COST * np.where(good, n / (2 * yes), n / (2 * max(n - good[chosen].sum(), 1)))
    norm, dual = np.array([v @ v for v in values]), np.zeros(len(rows))
    for _ in range(PASSES):
        for i in chosen[rng.permutation(n)]:
            gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
            moved = min(max(dual[i] - gradient / norm[i], 0.0), most[i])
            if moved != dual[i]:
                weights[rows[i]] += (moved - dual[i]) * sign[i] * values[i]
                dual[i] = moved
    return weights


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, with softened targets (Platt)."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, theta = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
        theta = theta - np.clip(step, -5, 5)
    return float(theta[0]), float(theta[1])


def _fit(table: pa.Table) -> pa.Table:
    """From columns grams and good: slope, offset and the model's weights as bytes."""
    table = table.sort_by("doc_id")
    size, rng, good = 1 << FEATURE_BITS, np.random.default_rng(1), table["good"].to_numpy().astype(bool)
    counts = {True: np.ones(size), False: np.ones(size)}
    rows = [np.append(np.asarray(g), np.int32(size)).astype(np.int32) for g in table["grams"].to_numpy()]
    for row, kind in zip(rows, good):
        counts[bool(kind)][row[:-1]] += 1
    ratio = np.log(counts[True] / counts[True].sum()) - np.log(counts[False] / counts[False].sum())
    values = [_scaled(row[:-1], ratio) for row in rows]
    # Margins for the probability come from examples that their model has not seen.
    part, margin = rng.integers(0, 3, len(rows)), np.zeros(len(rows))
    for k in range(3):
        weights = _descend(rows, values, np.flatnonzero(part != k), good, size, rng)
        for i in np.flatnonzero(part == k):
            margin[i] = weights[rows[i]] @ values[i]
    slope, offset = _logistic(margin, good)
    weights = _descend(rows, values, np.arange(len(rows)), good, size, rng)
    packed = np.concatenate([weights[:-1] * ratio, ratio ** 2, [0.3 * weights[-1]]]).astype(np.float32)
    return pa.table({"slope": [slope], "offset": [offset], "weights": [packed.tobytes()]})


def in_training(doc_id: Column) -> Column:
    """Four fifths of the documents may serve as examples; the rest measures the model."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[float, float, np.ndarray]:
    """Fit on up to SAMPLE_DOCS labelled documents. Without examples of both kinds the model is flat.

    A document with several labels counts as good if most of them say so. Null labels are ignored.
    """
    ensure_importable_on_workers(docs.sparkSession)
    chosen = (labels.where(in_training(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id")
              .agg((F.avg("quality") >= 0.5).cast("int").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    examples = stored(docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("good").alias("good"))
                      .select("doc_id", "good", ngram_column(F.col("text")).alias("grams")), "quality-examples")
    if examples.select("good").distinct().count() < 2:
        return 0.0, 0.0, np.zeros((2 << FEATURE_BITS) + 1, np.float32)
    row = examples.groupBy().applyInArrow(_fit, "slope double, offset double, weights binary").first()
    return row.slope, row.offset, np.frombuffer(row.weights, np.float32)


def quality_score(text: Column, model: tuple[float, float, np.ndarray]) -> Column:
    """Probability that a text is good; null and empty texts get the score of a text without n-grams."""
    slope, offset, packed = model
    size = 1 << FEATURE_BITS

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out = []
        for low, high in slices(offsets, SLICE_BYTES):
            grams, starts = ngram_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            sums = [np.diff(np.r_[0, np.cumsum(packed[at + grams].astype(np.float64))][starts]) for at in (0, size)]
            margin = sums[0] / np.maximum(np.sqrt(np.maximum(sums[1], 0)), 1e-9) + packed[-1]
            out.append(1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30))))
        return pa.array(np.concatenate([np.zeros(0), *out]))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Keep the documents whose score reaches the threshold. Columns stay as they are."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= threshold)


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label could have been used for the model."""
    docs = read(spark, source_dir, "documents")
    model = fit_quality(docs, read(spark, source_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(~in_training(F.col("doc_id")), F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
