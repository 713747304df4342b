"""Benchmark passages in training documents.

Each task splits its documents into shards of bounded size and builds an FM-index of each. The
benchmark's phrases are searched in all of them together; occurrences become spans of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.fm_index import FMIndex
from carelake.llm.tables import read
from carelake.llm.words import slices, utf8, word_hashes
from carelake.session import ensure_importable_on_workers

WINDOW = 10
SHARD_BYTES = 3 << 20
BLOCK_CHARS = 20_000_000
RESULT = "n_words long, spans array<struct<start:long,end:long>>, items array<long>"


class Phrases:
    """Windows of consecutive words of benchmark items; an item of fewer words is one window."""

    def __init__(self, ids: list[int], texts: list[str], window: int = WINDOW):
        words, rows = word_hashes(*utf8(pa.array(texts, pa.large_string())))
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        lengths = np.diff(rows)
        windows = np.where(lengths >= window, lengths - window + 1, np.minimum(lengths, 1))
        item = np.repeat(np.arange(len(ids)), windows)
        start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + rows[item]
        size = np.minimum(lengths[item], window)
        at = np.arange(window) - (window - size[:, None])
        padded = np.where(at >= 0, numbers[np.minimum(start[:, None] + np.maximum(at, 0), max(len(numbers) - 1, 0))] + 1, 0) \
            if len(item) else np.zeros((0, window), np.int64)
        self.windows, which = np.unique(padded, axis=0, return_inverse=True)
        self.size = (self.windows > 0).sum(axis=1)
        # Items of each distinct window, side by side.
        pairs = np.unique(np.stack([which.ravel(), np.asarray(ids, np.int64)[item]], axis=1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
        self.items, self.item_start = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))

    def find(self, words: np.ndarray, rows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Merged spans of words and distinct items for each row of a shard."""
        n = len(rows) - 1
        nothing = [np.zeros((0, 2), np.int64)] * n, [np.zeros(0, np.int64)] * n
        if not len(words) or not len(self.windows):
            return nothing
        number = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] == words
        # Other words and the ends of rows only separate: keep one 0 for each run of them.
        at = np.flatnonzero(known)
        if not len(at):
            return nothing
        row = np.searchsorted(rows, at, "right") - 1
        gap = np.r_[(np.diff(at) > 1) | (np.diff(row) > 0), True]
        place = np.arange(len(at)) + np.r_[0, np.cumsum(gap[:-1])]
        text = np.zeros(place[-1] + 2, np.int64)
        text[place] = number[at] + 1
        word_at = np.zeros(len(text), np.int64)
        word_at[place] = at
        index = FMIndex(text, len(self.vocabulary) + 1)
        found, low, high = index.search(self.windows)
        if not len(found):
            return nothing
        times = high - low
        hits = np.repeat(found, times)
        start = word_at[index.locate(np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times))]
        opened, closed = (np.bincount(at, minlength=len(words) + 1) for at in (start, start + self.size[hits]))
        covered = np.cumsum(opened - closed) > 0
        first = covered & np.r_[True, ~covered[:-1]]
        first[rows[:-1]] |= covered[rows[:-1]]  # spans of neighbouring rows stay apart
        begins = np.flatnonzero(first)
        stop = np.zeros(len(words) + 1, bool)
        stop[1:] = covered[:-1] & (~covered[1:] | first[1:])
        spans = np.stack([begins, np.flatnonzero(stop)], axis=1)
        span_rows = np.searchsorted(rows, begins, "right") - 1
        seen = np.unique(np.stack([np.searchsorted(rows, start, "right") - 1, hits], axis=1), axis=0)
        count = self.item_start[seen[:, 1] + 1] - self.item_start[seen[:, 1]]
        each = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.item_start[seen[:, 1]], count)
        pairs = np.unique(np.stack([np.repeat(seen[:, 0], count), self.items[each]], axis=1), axis=0)
        edges = np.arange(n + 1)
        spans = np.split(spans - rows[span_rows][:, None], np.searchsorted(span_rows, edges[1:-1]))
        return spans, np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], edges[1:-1]))


def _ragged(parts: list[np.ndarray], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(p) for p in parts])], pa.int32()), values)


def _search_column(ids: list[int], texts: list[str], window: int):
    phrases = None

    @F.arrow_udf(RESULT)
    def search(column: pa.Array) -> pa.Array:
        nonlocal phrases
        phrases = phrases or Phrases(ids, texts, window)
        data, offsets = utf8(column)
        counts, spans, items = [], [], []
        for low, high in slices(offsets, SHARD_BYTES):
            words, rows = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            s, i = phrases.find(words, rows)
            counts.append(np.diff(rows))
            spans += s
            items += i
        flat = np.concatenate([np.zeros((0, 2), np.int64), *spans])
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "end"])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), _ragged(spans, pairs),
             _ragged(items, pa.array(np.concatenate([np.zeros(0, np.int64), *items])))], ["n_words", "spans", "items"])

    return search


def _merged(spans: Column) -> Column:
    """Union of sorted, possibly overlapping spans."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:long,end:long>>"), add)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, column: str = "found") -> DataFrame:
    """Add a column, by default ``found``: n_words, spans (start and end word, merged) and items (their item_ids).

    An occurrence is ``window`` consecutive words of an item, or all words of a shorter one. Items
    travel to the tasks in blocks of about 20 million characters, one search of the documents for
    each block, so a benchmark may have any size. Null texts have no words; items without words or
    item_id are ignored; rows of one item_id count as one item. An input column of the same name is replaced.
    """
    ensure_importable_on_workers(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        results.append(_search_column([r.item_id for r in rows], [r.text for r in rows], window)(F.col("text")))
    if blocks == 1:
        return docs.withColumn(column, results[0])
    docs = docs.withColumn("_parts", F.array(*results))
    part = lambda name: F.flatten(F.transform("_parts", lambda p: p[name]))
    return docs.withColumn(column, F.struct(F.col("_parts")[0]["n_words"].alias("n_words"), _merged(part("spans")).alias("spans"),
                                             F.array_sort(F.array_distinct(part("items"))).alias("items"))).drop("_parts")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents without any benchmark passage. Columns stay as they are."""
    return find_benchmark(docs, benchmark, column="_found").where(F.size("_found.spans") == 0).drop("_found")


def run_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read(spark, source_dir, "benchmark")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
