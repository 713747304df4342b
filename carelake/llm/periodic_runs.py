"""Periodic runs in texts: stretches of words that repeat themselves with one period.

The words are cut into blocks at every power of two. Squared differences between a block and the words
that follow it, summed for all shifts at once by a number-theoretic transform, are zero exactly where
the block occurs again. Each such distance is extended to both sides as far as words that distance apart
are equal; what is long enough is a run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from carelake.llm.blank_words import IN_WORD, number_words, word_places
from carelake.llm.words import slices, utf8
from carelake.session import ensure_importable_on_workers

LEAST_WORDS = 12
SLICE_BYTES, BATCH_CELLS = 1 << 19, 1 << 19
# 3 * 2^30 + 1 is prime, and 5 generates its multiplicative group: transforms of up to 2^30 values.
PRIME, GENERATOR = 3 * 2 ** 30 + 1, 5
P = np.uint64(PRIME)
# Moduli of the hashes that compare stretches of words, and their bases.
HASHES = ((2 ** 31 - 1, 1_103_515_245), (2 ** 31 - 19, 742_938_285))
RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
RESULT = StructType().add("runs", ArrayType(RUN)).add("text", StringType())


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo a prime below 2^32, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = out[:more] * np.uint64(pow(base, have, prime)) % np.uint64(prime)
        have += more
    return out


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half, PRIME)


def _wrap(x: np.ndarray) -> np.ndarray:
    """Numbers below twice the prime, brought below it."""
    return np.minimum(x, x - P)  # below the prime the difference wraps around to a large number


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, with its values in bit-reversed order."""
    rows, half = len(x), x.shape[1] // 2
    while half:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([_wrap(a + b), _wrap(a + P - b) * _roots(half, False) % P], axis=2).reshape(rows, -1)
        half //= 2
    return x


def restore(x: np.ndarray) -> np.ndarray:
    """Inverse of :func:`transform`."""
    rows, n, half = len(x), x.shape[1], 1
    while half < n:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % P
        x = np.stack([_wrap(a + b), _wrap(a + P - b)], axis=2).reshape(rows, -1)
        half *= 2
    return x * np.uint64(pow(n, -1, PRIME)) % P


def distances(size: int) -> tuple[int, int]:
    """The periods that blocks of ``size`` words look for: any stretch of two such periods holds a whole
    block that occurs again one period on. All sizes together cover every period."""
    return 1 if size == 2 else 2 * size - 1, 4 * size - 2


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks (numbers, of ``size`` words each) occur again at one of their distances.

    Gives block numbers and distances. ``words`` must be followed by 5 * size values that no block holds.
    """
    (low, high), n = distances(size), 4 * size
    shifts, found = high - low + 1, [np.zeros((2, 0), np.int64)]
    for part in range(0, len(blocks), max(1, BATCH_CELLS // n)):
        chosen = blocks[part:part + max(1, BATCH_CELLS // n)]
        start = chosen[:, None] * size
        block, window = np.zeros((len(chosen), n), np.uint64), np.zeros((len(chosen), n), np.uint64)
        own = words[start + np.arange(size)]
        block[:, -np.arange(size)] = own  # backwards, so that the product slides it along the window
        window[:, :shifts + size - 1] = words[start + low + np.arange(shifts + size - 1)]
        squares = np.zeros((len(chosen), shifts + size), np.uint64)
        np.cumsum(window[:, :shifts + size - 1] ** np.uint64(2) % P, axis=1, out=squares[:, 1:])
        both = squares[:, size:] - squares[:, :shifts] + (own ** np.uint64(2) % P).sum(axis=1, keepdims=True)
        product = restore(transform(block) * transform(window) % P)[:, :shifts]
        row, distance = np.nonzero(both % P == np.uint64(2) * product % P)
        found.append(np.stack([chosen[row], distance + low]))
    return tuple(np.concatenate(found, axis=1))


class Stretches:
    """Compares stretches of words by hashes of all beginnings of the text."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers, self.n = [], [], len(words)
        for prime, base in HASHES:
            power = _powers(base, len(words), prime)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum((words + np.uint64(1)) * power % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))
            self.powers.append(power)

    def equal(self, at: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
        same = np.ones(len(at), bool)
        for (prime, _), sums, powers in zip(HASHES, self.sums, self.powers):
            p = np.uint64(prime)
            first, second = (sums[i + length] + p - sums[i] for i in (at, at + distance))
            same &= first % p * powers[distance] % p == second % p
        return same

    def extend(self, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (with step -1: before it) equal those ``distance`` further on."""
        room = self.n - at - distance if step > 0 else at
        length = np.zeros(len(at), np.int64)
        bit = 1 << max(int(room.max(initial=0)).bit_length() - 1, 0)
        while bit:
            fits = np.flatnonzero(length + bit <= room)
            start = at[fits] + length[fits] if step > 0 else at[fits] - length[fits] - bit
            length[fits[self.equal(start, np.full(len(fits), bit), distance[fits])]] += bit
            bit //= 2
        return length


def find_runs(words: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of a row of word numbers, sorted by start and period.

    A run is as long as words one period apart stay equal, at least two periods and LEAST_WORDS words,
    and its period is the smallest that it has.
    """
    n = len(words)
    # How far on each word occurs again: a block with a word that doesn't is not worth a search.
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    found, size, stretches, padded = [np.zeros((0, 3), np.int64)], 2, None, None
    while distances(size)[0] <= n // 2:
        whole = n // size
        blocks = np.flatnonzero(again[:whole * size].reshape(whole, size).max(axis=1) <= distances(size)[1])
        if len(blocks):
            if stretches is None:
                stretches = Stretches(words.astype(np.uint64))
            if padded is None or len(padded) < n + 5 * size:
                padded = np.concatenate([words, np.full(10 * size, words.max() + 1)]).astype(np.uint64)
            block, distance = occurrences(padded, blocks, size)
            # Neighbouring blocks with one distance belong to one stretch.
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            first = np.r_[True, (np.diff(block) != 1) | (np.diff(distance) != 0)] if len(block) else np.zeros(0, bool)
            at, distance = block[first] * size, distance[first]
            after, before = stretches.extend(at, distance, 1), stretches.extend(at, distance, -1)
            length = before + after + distance
            keep = (after > 0) & (length >= np.maximum(LEAST_WORDS, 2 * distance))
            found.append(np.stack([at - before, length, distance], axis=1)[keep])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has the multiples of its period.
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], pa.Array]:
    """Runs of each row of UTF-8 text, and its words without what runs repeat, joined by one space."""
    starts, ends, rows = word_places(data, offsets)
    docs, n = len(offsets) - 1, len(starts)
    # A number of its own after each row keeps matches within rows.
    row = np.repeat(np.arange(docs), np.diff(rows))
    words = np.arange(n + docs, dtype=np.int64) + n
    words[np.arange(n) + row] = number_words(data, starts, ends)[0]
    runs = find_runs(words)
    run_row = np.searchsorted(rows[1:] + np.arange(docs), runs[:, 0], "right")
    cover = np.zeros(n + 1, np.int64)
    first = runs[:, 0] - run_row
    np.add.at(cover, first + runs[:, 2], 1)
    np.add.at(cover, first + runs[:, 1], -1)
    kept = np.cumsum(cover[:n]) == 0
    # Keep the bytes of these words and one byte after each but the last of a row.
    per_row = np.diff(np.r_[0, np.cumsum(kept)][rows])
    last = np.zeros(n, bool)
    at = np.flatnonzero(kept)
    last[at[np.cumsum(per_row)[per_row > 0] - 1]] = True
    chosen = np.zeros(len(data) + 1, bool)
    chosen[:-1][IN_WORD[data]] = np.repeat(kept, ends - starts)
    space = ends[kept & ~last]
    chosen[space] = True
    text = data.copy()
    text[space] = 0x20
    sizes = np.r_[0, np.cumsum(chosen[:-1])][offsets]
    collapsed = pa.Array.from_buffers(pa.large_string(), docs, [None, pa.py_buffer(sizes), pa.py_buffer(text[chosen[:-1]])])
    relative = runs - np.stack([rows[run_row] + run_row, np.zeros_like(run_row), np.zeros_like(run_row)], axis=1)
    return np.split(relative, np.searchsorted(run_row, np.arange(1, docs))), collapsed


@F.arrow_udf(RESULT)
def _runs_of(texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    runs, parts = [np.zeros((0, 3), np.int64)], []
    for low, high in slices(offsets, SLICE_BYTES):
        found, text = collapse_runs(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        runs += found
        parts.append(text.cast(pa.string()))
    flat = np.concatenate(runs)
    structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([len(r) for r in runs]), pa.int32()), structs)
    return pa.StructArray.from_arrays([lists, pa.concat_arrays(parts) if parts else pa.array([], pa.string())], ["runs", "text"])


def find_periodic_runs(docs: DataFrame, column: str = "periodic") -> DataFrame:
    """Add a column with ``runs`` (start and length in words, and period) and ``text`` without repetition.

    Words are what blanks, tabs and line breaks separate. A run is a stretch of at least 12 words and
    two periods that no neighbouring word extends. Of each run the first period stays in ``text``, which
    holds the words that remain with one space in between. A null or empty text has no runs and an empty
    text. An input column of the same name is replaced. Whole texts are searched; nothing is shuffled.
    """
    ensure_importable_on_workers(docs.sparkSession)
    return docs.withColumn(column, _runs_of(F.col("text")))


def digest_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and checksums of all runs and of the shortened text."""
    found = find_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"), F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
