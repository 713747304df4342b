"""Near-duplicate embeddings through a neighbour graph.

Equal vectors are counted first and searched once. Clusters that overlap split the rest: each builds
a pruned neighbour graph, the lists of a vector from all its clusters are joined, and each cluster is
searched with the joined lists. An audit measures what was found. Near copies can be too rare to meet
any in a sample, so probes, made a known way off sampled vectors, are searched along with the table. If
too little was found, the search is repeated with more overlap, and at last by comparing all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.tables import hashed_sample, read, stored
from carelake.llm.vector_graph import DEGREE, build, groups_within, smallest_reached
from carelake.session import ensure_importable_on_workers

SIMILARITY = 0.9
CLUSTER_ROWS, MOST_CLUSTERS, TILE_ROWS = 1_500, 4_096, 8_000
# Cluster centres are fitted on about this many vectors (at most twice as many). This many are audited,
# and as many probes.
SAMPLE_VECTORS, AUDITED = 20_000, 400
MOST_OVERLAP = 48
COMPARED = 512  # rows of a group compared at once with all of it
LINKS = "id long, links long, to long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by the largest value first keeps squares of extreme numbers finite.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _centres(x: np.ndarray, k: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(8):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def _nearest_column(centres: np.ndarray, overlap: int):
    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        k = min(overlap, len(centres))
        out = [np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :k] for x in np.array_split(_matrix(vectors), len(vectors) // 2000 + 1)] if len(vectors) else []
        flat = np.concatenate([np.zeros(0, np.int64), *(o.ravel() for o in out)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * k, pa.int32()), pa.array(flat, pa.int32()))

    return nearest


def _build_tile(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    graph = build(_matrix(table["vector"]).astype(np.float32))
    kept = graph >= 0
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept.sum(axis=1))], pa.int32()), pa.array(ids[graph[kept]]))
    return pa.table({"id": ids, "near": lists})


def _share_earlier(clusters: np.ndarray, cluster: int, rows: np.ndarray) -> np.ndarray:
    """Which of ``rows`` share a cluster of a lower number than ``cluster`` with which vectors."""
    lower, at = np.unique(np.where(clusters < cluster, clusters, cluster), return_inverse=True)
    shared = np.zeros((len(rows), len(clusters)), bool)
    for low in range(0, len(lower) - (lower[-1] == cluster), 512):
        member = np.zeros((len(clusters), 512), np.float32)
        owner, place = np.nonzero((at.reshape(clusters.shape) >= low) & (at.reshape(clusters.shape) < low + 512) & (clusters < cluster))
        member[owner, at.reshape(clusters.shape)[owner, place] - low] = 1
        shared |= member[rows] @ member.T > 0
    return shared


def _connected(label: np.ndarray, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Labels (the smallest number in each group) after a block of links between rows and columns."""
    n = len(label)
    while True:
        least = np.minimum(np.where(linked, label[columns], n).min(axis=1), label[rows])
        back = np.minimum(np.where(linked, least[:, None], n).min(axis=0), label[columns])
        if (least == label[rows]).all() and (back == label[columns]).all():
            return label
        label = smallest_reached(n, np.concatenate([np.arange(n), rows, columns]), np.concatenate([label, least, back]))


def _links_of(table: pa.Table, group: np.ndarray) -> pa.Table:
    """What each vector of a tile gains in links, and the smallest id that links reach in the tile.

    All vectors of a group are compared, in blocks. Two vectors can meet in several tiles; their link counts
    only in the first they share. Probes have no copies: they add no links to others and connect nothing.
    """
    ids, copies, part = (table[c].to_numpy() for c in ("id", "copies", "part"))
    i, j, cluster = (table[c][0].as_py() for c in ("i", "j", "cluster"))
    x, clusters = _matrix(table["vector"]), np.stack(table["clusters"].to_numpy())
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(group, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        for low in range(0, len(members) if len(members) > 1 else 0, COMPARED):
            rows = np.arange(low, min(low + COMPARED, len(members)))
            own = members[rows]
            linked = x[own] @ x[members].T >= SIMILARITY
            linked[np.arange(len(rows)), rows] = False
            label = _connected(label, own, members, linked & (copies[own][:, None] > 0) & (copies[members] > 0))
            linked &= ~_share_earlier(clusters[members], cluster, rows)
            if i != j:  # two vectors of one part meet in all its tiles; the one with the lowest other part counts
                other = np.where(part[own] == i, j, i)
                linked &= (part[own][:, None] != part[members]) | (other == (part[own] == 0))[:, None]
            links[own] += linked @ copies[members]
    linked = (links > 0) | (label < np.arange(len(ids)))
    return pa.table({"id": ids[linked], "links": links[linked], "to": ids[label[linked]]})


def _search_tile(table: pa.Table) -> pa.Table:
    """Links of a tile, found through the neighbour graph."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    near = table["near"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), np.diff(near.offsets.to_numpy()))
    target = near.flatten().to_numpy()
    at = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
    inside = ids[at] == target  # neighbours in other tiles are searched there
    owner, at = owner[inside], at[inside]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    graph = np.full((len(ids), max(DEGREE, int(place.max(initial=0)) + 1)), -1, np.int64)
    graph[owner, place] = at
    return _links_of(table, groups_within(_matrix(table["vector"]), graph, SIMILARITY))


def _compare_tile(table: pa.Table) -> pa.Table:
    """Links of a tile, found by comparing all its vectors."""
    return _links_of(table.sort_by("id"), np.zeros(table.num_rows, np.int64))


def _tiles(placed: DataFrame) -> DataFrame:
    """Every vector with the tiles it is compared in. A crowded cluster is cut into parts, and a tile
    holds two of them."""
    rows = placed.withColumn("cluster", F.explode("clusters"))
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    parts = sizes.select("cluster", F.when(F.col("size") <= TILE_ROWS, 1).otherwise(F.ceil(2 * F.col("size") / TILE_ROWS)).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(parts), "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: (F.col("parts") == 1) | (o != F.col("part")))))
    return rows.select("id", "vector", "copies", "clusters", "cluster", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))


def _search(vectors: DataFrame, overlap: int) -> DataFrame:
    """Table (id, links, to) over distinct vectors (id, vector, copies) of one length."""
    n = vectors.count()
    sample = hashed_sample(vectors, SAMPLE_VECTORS, "id").select("id", "vector").toArrow().sort_by("id")
    centres = _centres(_matrix(sample["vector"]), max(1, min(n // CLUSTER_ROWS, MOST_CLUSTERS, sample.num_rows // 4)))
    placed = stored(vectors.withColumn("clusters", _nearest_column(centres, overlap)(F.col("vector"))), "placed-vectors")
    tiles = _tiles(placed)
    lists = tiles.groupBy("cluster", "i", "j").applyInArrow(_build_tile, "id long, near array<long>")
    lists = lists.select("id", F.explode("near").alias("n")).groupBy("id").agg(F.collect_set("n").alias("near"))
    joined = tiles.join(stored(lists, "vector-graph"), "id", "left").withColumn("near", F.coalesce("near", F.array().cast("array<long>")))
    return joined.groupBy("cluster", "i", "j").applyInArrow(_search_tile, LINKS)


def _compare_all(vectors: DataFrame) -> DataFrame:
    """The same table without a miss: all vectors are one cluster, and every two of them are compared."""
    return _tiles(vectors.withColumn("clusters", F.array(F.lit(0)))).groupBy("cluster", "i", "j").applyInArrow(_compare_tile, LINKS)


def _probes(sample: pa.Table) -> pa.Table:
    """Vectors (id, vector, copies) with a cosine of 0.9 to 0.95 to one of the sample each.

    They lie off it in directions in which the sample itself varies. Their ids are random numbers.
    """
    x, rng = _matrix(sample["vector"]), np.random.default_rng(12)
    off = rng.normal(size=(len(x), len(x))) @ x + 1e-6 * rng.normal(size=x.shape)
    off -= (off * x).sum(axis=1, keepdims=True) * x
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
    cosine = rng.uniform(SIMILARITY + 1e-6, (1 + SIMILARITY) / 2, (len(x), 1))
    vectors = pa.array((cosine * x + np.sqrt(1 - cosine ** 2) * off).tolist(), sample.schema.field("vector").type)
    return pa.table({"id": rng.integers(-1 << 63, (1 << 63) - 1, len(x)), "vector": vectors, "copies": np.zeros(len(x), np.int64)})


def _count_links(vectors: DataFrame, audited: pa.Table) -> dict[int, int]:
    """For each audited vector that has links the number of them, by brute force over all vectors."""
    queries = _matrix(audited["vector"])

    def count(batches):
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                total += part["copies"].to_numpy() @ (_matrix(part["vector"]) @ queries.T >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total)], ["query", "links"])

    rows = vectors.select("vector", "copies").mapInArrow(count, "query long, links long").groupBy("query").agg(F.sum("links").alias("links")).collect()
    ids, own = audited["id"].to_pylist(), audited["copies"].to_pylist()  # a vector meets itself and its copies
    return {ids[r["query"]]: r["links"] - own[r["query"]] for r in rows if r["links"] > own[r["query"]]}


def _recall(true: dict[int, int], links: DataFrame) -> float:
    """Share of its links that a vector was found to have, averaged over the vectors in ``true``."""
    found = links.where(F.col("id").isin(list(true))).groupBy("id").agg(F.sum("links").alias("links")).collect()
    return sum(r["links"] / true[r["id"]] for r in found) / len(true) if true else 1.0


def _audited_links(vectors: DataFrame, recall: float) -> DataFrame:
    """Table (id, links, to) over distinct vectors of one length, searched until the audit is passed."""
    sample = hashed_sample(vectors, AUDITED, "id", "copies").select("id", "vector", "copies").toArrow()
    probes = _probes(sample)
    # Apart, so that links of large groups don't hide that rare ones are missed.
    audits = [_count_links(vectors, probes), _count_links(vectors, sample)]
    searched = stored(vectors.select("id", "vector", "copies").unionByName(vectors.sparkSession.createDataFrame(probes)), "audited-vectors")
    overlap = 3
    while overlap <= MOST_OVERLAP:
        found = stored(_search(searched, overlap), "vector-links")
        if all(_recall(true, found) >= recall for true in audits):
            return found
        overlap *= 2
    return stored(_compare_all(vectors), "vector-links")


def link_embeddings(embeddings: DataFrame, recall: float = 0.95) -> DataFrame:
    """Per row: ``n_links`` (other vectors with a cosine of 0.9 or more), ``component_id`` (smallest
    vec_id that links reach), and ``kept`` (whether that is its own).

    A vector that is null, zero, empty or holds null or non-finite numbers links with nothing, nor do
    vectors of different lengths. Repeated rows are vectors of their own. Rows without a vec_id stay
    unlinked. ``recall`` is the share of links that an audit must find; if no search does, all vectors are
    compared with each other.
    """
    ensure_importable_on_workers(embeddings.sparkSession)
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    valid = rows.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    distinct = stored(valid.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    links = None
    for (length,) in distinct.select(F.size("vector").alias("n")).distinct().orderBy("n").collect():
        found = _audited_links(distinct.where(F.size("vector") == length), recall)
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = distinct.select("id", F.col("copies").alias("links"), F.col("id").alias("to")).where("false")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    totals = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c")))
    joined = valid.join(totals, "vector").select("vec_id", "n", "c")
    alone = rows.where(F.col("vec_id").isNull() | ~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).alias("n"), F.col("vec_id").alias("c"))
    return joined.unionByName(alone).select("vec_id", F.col("n").cast("long").alias("n_links"), F.col("c").alias("component_id"),
                                            F.coalesce(F.col("vec_id") == F.col("c"), F.lit(True)).alias("kept"))


def run_link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_embeddings(read(spark, source_dir, "embeddings"))
