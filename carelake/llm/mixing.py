"""Mixing sources towards target weights by temperature.

A source's weight is its token share to the power of an exponent, normalised. Exponent 1 keeps the
natural mix, 0 makes all sources equal, and larger ones favour large sources. The exponent is searched for: the smallest that repeats
no source more than a limit, or the one that reaches a target entropy. Weights become whole epochs
of every source plus a part of one more, taken from the front of a permutation of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import read, stored, unit_hash

SEARCH_PARTS, SEARCH_PASSES = 32, 6


def word_tokens(text: Column) -> Column:
    """Blank-separated pieces of a text, the unit of shares and budgets; null has none."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + F.when(text == "", 0).otherwise(1)).cast("long")


def _fit_exponent(shares: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """Bisect the exponent over the source table, each pass splitting the bracket in equal parts.

    Both measures fall as the exponent grows, so the answer is the smallest exponent whose measure
    is within the limit. An entropy that no exponent reaches raises an error.
    """
    largest = shares.agg(F.max("share")).first()[0]
    if largest is None:
        return 1.0
    ratio = F.col("share") / F.lit(largest)  # powers of it stay within the range of numbers

    def measured(exponents: list[float]) -> DataFrame:
        tried = shares.select(ratio.alias("r"), F.explode(F.array(*[F.lit(float(a)) for a in exponents])).alias("a"))
        power = F.pow("r", F.col("a"))
        if entropy is None:
            gain = F.pow("r", F.col("a") - 1)
            return tried.groupBy("a").agg((F.max(gain) / F.min(gain)).alias("m"))
        # Entropy of p_i = r_i^a / Z is ln Z - a * sum(r_i^a ln r_i) / Z.
        return tried.groupBy("a").agg((F.ln(F.sum(power)) - F.sum(power * F.ln("r") * F.col("a")) / F.sum(power)).alias("m"))

    low, high, limit = 0.0, 1.0, max_repeats if entropy is None else entropy
    if entropy is not None:
        reached = {r.a: r.m for r in measured([0.0, *(2.0 ** k for k in range(11))]).collect()}
        if not min(reached.values()) - 1e-6 <= entropy <= reached[0.0] + 1e-6:
            raise ValueError(f"these sources can be mixed to an entropy of {min(reached.values()):.4f} to {reached[0.0]:.4f}, not {entropy}")
        high = min((a for a, m in reached.items() if m <= limit + 1e-12), default=1024.0)
    for _ in range(SEARCH_PASSES):
        step = (high - low) / SEARCH_PARTS
        fits = measured([low + step * i for i in range(SEARCH_PARTS + 1)]).where(F.col("m") <= limit + 1e-12).agg(F.min("a")).first()[0]
        if fits is None or fits <= low:
            return high if fits is None else low
        low, high = fits - step, fits
    return high


def source_weights(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """Per source: ``tokens``, ``weight`` (sums to 1) and ``epochs``, how often its documents are used.

    Without a budget the mix is as long as it takes to use every document at least once, or, if an
    entropy target favours large sources, as long as it can be with no document used twice. With a
    budget (in tokens) sources are used less or more often, in the same proportions. Sources without
    tokens have weight 0 and are used once, or not at all under a budget below the corpus size.
    """
    tokens = docs.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    tokens = stored(tokens, "source-tokens")
    total, most = tokens.agg(F.sum("tokens"), F.max("tokens")).first()
    total, most = total or 0, float(most or 1)
    shares = tokens.where("tokens > 0").select("source", (F.col("tokens") / F.lit(float(max(total, 1)))).alias("share"))
    exponent = _fit_exponent(shares, max_repeats, entropy)
    ratio = F.col("tokens") / F.lit(most)
    norm, least = tokens.where("tokens > 0").agg(F.sum(F.pow(ratio, F.lit(exponent))), F.min(F.pow(ratio, F.lit(exponent - 1)))).first()
    norm, least = norm or 1.0, 1.0 if exponent > 1 else least or 1.0
    length = most * norm / least if budget is None else float(budget)
    weight = F.when(F.col("tokens") > 0, F.pow(ratio, F.lit(exponent)) / norm).otherwise(0.0)
    idle = 1.0 if budget is None or budget >= total else 0.0
    return tokens.select("source", "tokens", weight.alias("weight"), F.when(
        F.col("tokens") > 0, F.round(weight * length / F.col("tokens"), 9)).otherwise(idle).alias("epochs"))


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                budget: int | None = None, seed: int = 7, block_rows: int = 200_000) -> DataFrame:
    """The documents as often as the mix uses them, with ``mix_epoch`` (from 0) and ``mix_order``.

    Sorting by (mix_epoch, mix_order) gives the training order. A last, partial epoch takes the
    front of a permutation of each source, up to its share of the source's tokens. The document at the
    cut-off is used as often as its share before it, by a draw per source, so many sources of few
    documents together keep their weight. Permutations are cut into blocks that carry their token
    totals on. Only keys and token counts are shuffled for that; texts meet a small table of cut-offs.

    Needs doc_id, source and text. A null source is a source of its own; rows that share a doc_id
    are used equally often; an empty table stays empty. Input columns named mix_epoch or mix_order
    are replaced.
    """
    blocks = max(128, docs.count() // block_rows)
    rank = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("mix_epoch", "mix_order")]).alias("row"))
    rows = rows.withColumns({"_source": F.coalesce(F.concat(F.lit("="), F.col("row.source")), F.lit("")), "_rank": rank,
                             "_block": F.floor((rank / F.lit(2.0 ** 64) + 0.5) * blocks)})
    slim = (rows.groupBy("_source", "_block", "_rank").agg(F.sum(word_tokens(F.col("row.text"))).alias("tokens")))
    slim = stored(slim, "mix-tokens")
    weights = source_weights(slim.withColumnRenamed("_source", "source"), max_repeats, entropy, budget)
    weights = weights.select(F.col("source").alias("_source"), F.floor("epochs").alias("_whole"),
                             (F.col("epochs") - F.floor("epochs")).alias("_part"))
    source = Window.partitionBy("_source")
    sizes = slim.groupBy("_source", "_block").agg(F.sum("tokens").alias("_size"))
    sizes = (sizes.withColumns({"_before": F.sum("_size").over(source.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"),
                                "_all": F.sum("_size").over(source)})
             .join(weights, "_source").withColumn("_left", F.col("_part") * F.col("_all") - F.col("_before")))
    sizes = stored(sizes.select("_source", "_block", "_whole", "_size", "_left"), "mix-blocks")
    # Only the block in which a source reaches its share is looked at document by document.
    running = F.sum("tokens").over(Window.partitionBy("_source", "_block").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0))
    inside = slim.join(sizes.where("_left > 0 AND _left < _size"), ["_source", "_block"]).withColumn("_reached", running - F.col("tokens") * unit_hash(F.lit(seed), F.col("_source")))
    inside = inside.where("_reached < _left").groupBy("_source", "_block").agg(F.max("_rank").alias("_last"))
    cuts = sizes.join(inside, ["_source", "_block"], "left").select("_source", "_block", "_whole", F.when(
        (F.col("_left") > 0) & (F.col("_left") >= F.col("_size")), F.lit(2 ** 63 - 1)).otherwise(F.col("_last")).alias("_cut"))
    cuts = stored(cuts, "mix-cuts")  # its size is then known before the texts are joined with it
    uses = F.col("_whole") + F.when(F.col("_rank") <= F.col("_cut"), 1).otherwise(0)
    return (rows.join(cuts, ["_source", "_block"]).withColumn("_uses", uses).where("_uses > 0")
            .select("row.*", "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_uses") - 1)).alias("mix_epoch"))
            .withColumn("mix_order", F.xxhash64(F.lit(seed), F.col("mix_epoch"), F.col("doc_id"))).drop("_block"))


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every use of every document in a mix that repeats no source more than twice."""
    docs = read(spark, source_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", word_tokens(F.col("text")).alias("tokens"), "mix_epoch", "mix_order")
