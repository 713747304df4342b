"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles: the k-th occurrence of a shingle is an element
of its own, and rare shingles weigh more than common ones. Samples of that set agree between two
documents as often as their weighted Jaccard similarity says. Samples are banded; documents that
share a band are compared exactly, and groups are the connected components of the links found.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.tables import read, stored
from carelake.llm.words import mix, slices, utf8, word_hashes
from carelake.session import ensure_importable_on_workers

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 10, 4
# Documents that hold a shingle are counted in this many hashed cells. Ordinary shingles fill all cells
# alike, so what a cell holds beyond the median belongs to a common shingle, whatever the corpus size.
CELL_BITS = 18
# A shingle in at most this share of the documents is as rare as can be, and weighs this much more than one
# that every document holds. A small boost keeps single edits to a widely copied text from outweighing
# all that the copies share.
RARE_SHARE, RARITY = 0.001, 0.25
SLICE_BYTES = 1 << 19
# An element's lowest bits hold its weight in steps of 1/3000, so it travels as one number.
WEIGHT_BITS, WEIGHT_STEPS = 12, 3000
# Hashed sets of texts have this many cells for each text, and 2^28 (32 MB) at most. Texts that aren't in the
# set are skipped before any shuffle; beyond some 100 million members more and more of the others pass too.
FILTER_CELLS, MOST_FILTER_BITS = 16, 28
TILE_DOCS, TILE_ELEMENTS = 2048, 1_000_000


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def row_id() -> Column:
    """One number for a doc_id with its text."""
    return F.xxhash64("doc_id", text_hash())


def shingles(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each row and where rows start; a text of fewer words is one shingle."""
    lengths = np.diff(rows)
    counts = np.where(lengths >= SHINGLE, lengths - SHINGLE + 1, np.minimum(lengths, 1))
    starts = np.r_[0, np.cumsum(counts)]
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(starts[-1]) - starts[row] + rows[row]
    padded = np.r_[words, np.zeros(SHINGLE, np.uint64)]
    out = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        word = padded[first + k]
        out = out * np.uint64(0x9E3779B97F4A7C15) + (word if k == 0 else np.where(first + k < rows[row + 1], word, np.uint64(0)))
    return mix(out), starts


def weights_of(hashes: np.ndarray) -> np.ndarray:
    return ((hashes & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.float32)) / WEIGHT_STEPS


def elements(words: np.ndarray, rows: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Element hashes (sorted in each row), their weights, and where rows start.

    The k-th occurrence of a shingle adds what 1 + ln(count) grows by, times the shingle's rarity.
    """
    hashes, starts = shingles(words, rows)
    row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    # Rows are sorted one after the other by keeping their number in the top bits.
    bits = np.uint64(max(1, int(len(starts)).bit_length()))
    key = np.sort(row << (np.uint64(64) - bits) | hashes >> bits)
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    times = np.arange(len(key)) - np.repeat(new, np.diff(np.r_[new, len(key)])) + 1
    shingle = (key << bits) & ~np.uint64(0xFFFF)  # 48 bits of the hash, whatever the number of rows
    weight = np.where(times == 1, 1.0, np.log(times) - np.log(np.maximum(times - 1, 1))) * rarity[(shingle >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    code = np.clip(np.round(weight * WEIGHT_STEPS), 1, (1 << WEIGHT_BITS) - 1).astype(np.uint64)
    hashes = mix(shingle + times.astype(np.uint64)) >> np.uint64(WEIGHT_BITS) << np.uint64(WEIGHT_BITS) | code
    return hashes, weights_of(hashes), starts


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Random variables of the sampling: r and ln c from Gamma(2, 1), b uniform; picked by hash."""
    rng = np.random.default_rng(11)
    r = rng.gamma(2, 1, 1 << 16)
    multipliers = rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
    return multipliers, r.astype(np.float32), np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32), rng.random(1 << 16).astype(np.float32)


def sample_bands(hashes: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per row and band. Rows must not be empty."""
    multipliers, r, ln_c, b = _draws()
    ln_w, out = np.log(weight), np.zeros((BANDS, len(starts) - 1), np.uint64)
    for k, multiplier in enumerate(multipliers):
        scattered = hashes * multiplier
        at = scattered >> np.uint64(48)
        rk, bk = r[at], b[at]
        t = np.floor(ln_w / rk + bk)
        ln_a = ln_c[at] - rk * (t - bk + 1)
        # Order by ln a; equal values by hash. The sample is the element and its t.
        code = (np.clip(ln_a + 64, 0, 127) * 2 ** 24).astype(np.uint64) << np.uint64(32)
        code |= (scattered >> np.uint64(16) & np.uint64(0xFFFFFFFF)) ^ (t.astype(np.int64) & 0xFF).astype(np.uint64)
        sample = np.minimum.reduceat(code, starts[:-1]) & np.uint64(0xFFFFFFFF)
        out[k // ROWS] = mix(out[k // ROWS] + sample + np.uint64(k + 1))
    return out.T


def _count_cells(batches):
    """Per partition: in how many documents each cell's shingles occur, as rows of counts."""
    counts, docs = np.zeros(1 << CELL_BITS, np.int64), 0
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        for low, high in slices(offsets, SLICE_BYTES):
            hashes, starts = shingles(*word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]))
            cell = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
            row = np.repeat(np.arange(high - low), np.diff(starts))
            seen = np.unique(row << CELL_BITS | cell)
            counts += np.bincount(seen & ((1 << CELL_BITS) - 1), minlength=len(counts))
            docs += int((np.diff(starts) > 0).sum())
    parts = counts.reshape(64, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([docs] * 64), pa.array([p.astype(np.int32).tobytes() for p in parts], pa.binary())],
                                     ["part", "docs", "counts"])


def _sum_cells(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in table["counts"])
    return pa.table({"part": [key[0].as_py()], "docs": [sum(table["docs"].to_pylist())], "counts": [total.tobytes()]},
                    schema=pa.schema([("part", pa.int32()), ("docs", pa.int64()), ("counts", pa.binary())]))


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of each cell from its document frequency over the whole corpus: 2 MB at any size."""
    schema = "part int, docs long, counts binary"
    rows = docs.select("text").mapInArrow(_count_cells, schema).groupBy("part").applyInArrow(_sum_cells, schema).orderBy("part").collect()
    if not rows:
        return np.ones(1 << CELL_BITS, np.float32)
    counts, n = np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]), max(rows[0].docs, 1)
    share = np.clip((counts - np.median(counts)) / n, 1 / n, 1)
    return (1 + RARITY * np.minimum(np.log(share) / np.log(RARE_SHARE), 1)).astype(np.float32)


def _sketch_column(rarity: np.ndarray):
    @F.arrow_udf("n long, k1 long, k2 long, bands array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        sizes, keys, bands = [], [], []
        for low, high in slices(offsets, SLICE_BYTES):
            hashes, weight, starts = elements(*word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]), rarity)
            n = np.diff(starts)
            some = np.flatnonzero(n)
            key, band = np.zeros((high - low, 2), np.uint64), np.zeros((high - low, BANDS), np.uint64)
            if len(some):
                kept = np.r_[starts[some], starts[-1]]
                key[some, 0], key[some, 1] = np.add.reduceat(hashes, kept[:-1]), np.add.reduceat(mix(hashes), kept[:-1])
                band[some] = sample_bands(hashes, weight, kept)
            sizes.append(n)
            keys.append(key)
            bands.append(band)
        n, keys, bands = np.concatenate([np.zeros(0, np.int64), *sizes]), np.concatenate([np.zeros((0, 2), np.uint64), *keys]), np.concatenate([np.zeros((0, BANDS), np.uint64), *bands])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(keys[:, 0].copy().view(np.int64)), pa.array(keys[:, 1].copy().view(np.int64)), lists], ["n", "k1", "k2", "bands"])

    return sketch


def _members_filter(ids: DataFrame) -> np.ndarray:
    """Bits of the cells that the ids (hashes) fall into; the number of cells is a power of two."""
    bits = min(max(ids.count() * FILTER_CELLS, 1 << 16).bit_length(), MOST_FILTER_BITS)
    cell = F.shiftrightunsigned(F.col("id"), 64 - bits)
    rows = (ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 AS int)))").alias("bits")).toArrow())
    words = np.zeros(1 << bits - 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint64)


def _in_filter(wanted: np.ndarray, ids: pa.Array) -> np.ndarray:
    cell = ids.to_numpy().view(np.uint64) >> np.uint64(64 - (len(wanted) * 64).bit_length() + 1)
    return (wanted[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)


def _maybe(wanted: np.ndarray):
    @F.arrow_udf("boolean")
    def maybe(ids: pa.Array) -> pa.Array:
        return pa.array(_in_filter(wanted, ids))

    return maybe


def _element_column(rarity: np.ndarray, wanted: np.ndarray):
    """Elements of the texts in ``wanted`` (and of a few more); null for the others."""
    @F.arrow_udf("array<long>")
    def list_elements(ids: pa.Array, texts: pa.Array) -> pa.Array:
        chosen = _in_filter(wanted, ids)
        data, offsets = utf8(texts.filter(pa.array(chosen)))
        parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for low, high in slices(offsets, SLICE_BYTES):
            hashes, _, starts = elements(*word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]), rarity)
            parts.append(hashes)
            sizes.append(np.diff(starts))
        hashes, starts = np.concatenate(parts), np.cumsum(np.concatenate(sizes))
        at = pa.array(starts[np.r_[0, np.cumsum(chosen)]], pa.int32())
        return pa.ListArray.from_arrays(at, pa.array(hashes.view(np.int64)), mask=pa.array(~chosen))

    return list_elements


def similar_pairs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Matrix that tells which rows have a weighted Jaccard similarity of at least SIMILARITY.

    An element weighs the same in every row, so what two rows share is a product of matrices.
    """
    n, weight = len(starts) - 1, weights_of(hashes).astype(np.float64)
    row = np.repeat(np.arange(n), np.diff(starts))
    total = np.bincount(row, weight, n)
    element, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    column, row, weight = number[column[shared]], row[shared], np.sqrt(weight[shared])
    common, by = np.zeros((n, n), np.float32), np.argsort(column, kind="stable")
    column, row, weight = column[by], row[by], weight[by]
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(columns, max(64, (1 << 22) // max(n, 1)))
    for low in range(0, columns, max(width, 1)):
        a, b = np.searchsorted(column, [low, low + width])
        dense = np.zeros((n, width), np.float32)
        dense[row[a:b], column[a:b] - low] = weight[a:b]
        common += dense @ dense.T
    linked = common >= (SIMILARITY - 1e-5) * (total[:, None] + total[None, :] - common)
    np.fill_diagonal(linked, True)
    return linked


def _link_tile(table: pa.Table) -> pa.Table:
    """Compare all documents of a tile; each linked one is tied to the smallest id of its group."""
    ids = table["id"].to_numpy()
    lists = table["elements"].combine_chunks()
    starts = lists.offsets.to_numpy().astype(np.int64)
    linked = similar_pairs(lists.flatten().to_numpy().view(np.uint64), starts - starts[0])
    label = ids.copy()
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            break
        label = least
    apart = label != ids
    return pa.table({"a": ids[apart], "b": label[apart]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _tiles(members: DataFrame) -> DataFrame:
    """Every (band, id) with the tiles it is compared in.

    A band value that many documents share is cut into parts, and a tile holds two of them, so all
    pairs meet in tiles of bounded size. Values with the same members are compared once.
    """
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("elements"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")).where("docs > 1")
    buckets = buckets.groupBy("docs", "elements", "who").agg(F.min("band").alias("band"))
    parts = F.greatest(F.ceil(2 * F.col("docs") / TILE_DOCS), F.ceil(2 * F.col("elements") / TILE_ELEMENTS)).cast("int")
    parts = F.when((F.col("docs") <= TILE_DOCS) & (F.col("elements") <= TILE_ELEMENTS), 1).otherwise(parts)
    tiled = members.join(buckets.select("band", parts.alias("parts")), "band").withColumn("part", F.pmod(F.xxhash64("id", F.lit(3)), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0))))
    return tiled.select("band", "parts", "part", "id", other.alias("other")).where("parts < 3 OR part <> other").select(
        "id", "band", F.when(F.col("parts") < 3, 0).otherwise(F.least("part", "other")).alias("i"), F.when(F.col("parts") < 3, 0).otherwise(F.greatest("part", "other")).alias("j")).distinct()


def group_texts(docs: DataFrame) -> DataFrame:
    """Every distinct (doc_id, text) with its group of near copies.

    Columns: doc_id, ``text_hash``, ``n_rows``, ``class_id`` (smallest doc_id of the group) and ``kept``, true for
    one text of each group: that of the smallest doc_id, of several the one with the smallest hash.
    """
    ensure_importable_on_workers(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = shingle_rarity(docs)
    sketches = stored(docs.select("doc_id", text_hash().alias("text_hash"), _sketch_column(rarity)(F.col("text")).alias("s"))
                      .select("doc_id", "text_hash", "s.n", F.when(F.col("s.n") > 0, F.col("s.k1")).otherwise(F.col("text_hash")).alias("k1"), "s.k2", "s.bands"), "sketches")
    # Texts with the same shingles are compared once, in the row that comes first.
    texts = sketches.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    texts = stored(texts.withColumn("id", F.xxhash64("first.doc_id", "first.text_hash")), "distinct-texts")
    members = texts.where("n > 0").select("id", "n", F.posexplode("bands").alias("k", "value")).select("id", "n", F.xxhash64("k", "value").alias("band"))
    tiles = stored(_tiles(members), "tiles")
    listed = _element_column(rarity, _members_filter(tiles.select("id").distinct()))(row_id(), F.col("text"))
    weighed = docs.select(row_id().alias("id"), listed.alias("elements")).where("elements IS NOT NULL")
    weighed = stored(weighed, "weighed-texts")
    if sketches.select("doc_id", "text_hash").distinct().count() < sketches.count():
        weighed = weighed.dropDuplicates(["id"])
    links = tiles.join(weighed, "id").groupBy("band", "i", "j").applyInArrow(_link_tile, "a long, b long")
    found = texts.join(connected_components(links), "id").select("k1", "k2", "first", "component")
    best = found.groupBy("component").agg(F.min("first").alias("best"))
    groups = texts.select("k1", "k2", "first").join(found.join(best, "component").select("k1", "k2", "best"), ["k1", "k2"], "left")
    groups = groups.select("k1", "k2", F.coalesce("best", "first").alias("best"))
    rows = sketches.groupBy("doc_id", "text_hash", "k1", "k2").agg(F.count(F.lit(1)).alias("n_rows")).join(groups, ["k1", "k2"])
    return rows.select("doc_id", "text_hash", "n_rows", F.col("best.doc_id").alias("class_id"), (F.struct("doc_id", "text_hash") == F.col("best")).alias("kept"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Every doc_id with ``class_id``, the smallest doc_id of its group of near copies, and ``kept``.

    Documents are linked at a weighted Jaccard similarity of 0.8 or more over five-word shingles, and
    a group holds all that links connect. A text without words only equals the same text; a null text is
    empty. Repeated rows count once; different texts of one doc_id are documents of their own, with a row
    each. Rows without a doc_id are left out.
    """
    return group_texts(docs).select("doc_id", "class_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every group, the one with the smallest doc_id, and rows without a doc_id.

    Each text counts by itself: a doc_id that comes with two texts loses only the one that has an
    earlier copy. Of repeated rows one stays.
    """
    texts = stored(group_texts(docs).withColumn("id", F.xxhash64("doc_id", "text_hash")), "classes")
    # A hashed set of the texts to leave out clears most documents without a join. Of the others, those
    # that only share a cell with such a text are few and looked up.
    maybe = _maybe(_members_filter(texts.where("NOT kept OR n_rows > 1").select("id")))
    docs = docs.withColumn("_maybe", F.col("doc_id").isNotNull() & maybe(row_id()))
    unsure = docs.where("_maybe").withColumn("_hash", text_hash())
    chosen = lambda rule: stored(texts.where("kept").where(rule).select("doc_id", F.col("text_hash").alias("_hash")), "kept-texts")
    cleared = unsure.join(chosen((F.col("n_rows") == 1) & maybe(F.col("id"))), ["doc_id", "_hash"], "left_semi")
    repeated = unsure.join(chosen("n_rows > 1"), ["doc_id", "_hash"], "left_semi").dropDuplicates(["doc_id", "_hash"])
    return docs.where("NOT _maybe").drop("_maybe").unionByName(cleared.unionByName(repeated).drop("_maybe", "_hash"))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one to keep."""
    return find_near_duplicates(read(spark, source_dir, "documents"))
