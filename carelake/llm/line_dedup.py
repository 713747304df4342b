"""Removal of lines that recur across documents, with an index that grows batch by batch.

The index is a set of runs: tables of line hashes, bucketed and sorted by hash, that tell in how many
documents of a batch each line occurs and in which last. A new batch is merge-anti-joined with the runs,
which leaves the lines that they don't settle yet, and these become a run of their own. When a level has
gathered enough runs, they are merged into one run of the next level, so a line is rewritten only a few
times however many batches arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import ascii_lower, read, stored
from carelake.session import work_dir

EDGE_SPACE = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


class LineRuns:
    """Levelled runs of (h1, h2, n_docs, holder): documents with a line and the largest doc_id among them.

    Keep one and pass it on to check later documents against all earlier ones; :meth:`remove` deletes it.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, fanout: int = 4, buckets: int | None = None):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.folders: dict[str, str] = {}
        self.id_type = "long"

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.folders[name] = work_dir(self.spark, "line-run")
        rows.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", self.folders[name]).saveAsTable(name)
        return name

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE {name}")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def add(self, lines: DataFrame) -> None:
        """Add the lines (h1, h2, doc_id) of new documents.

        A line that a run already has in enough documents, the last of them after all new ones, needs no entry.
        """
        self.id_type = lines.schema["doc_id"].dataType.simpleString()
        fresh = lines.groupBy(*HASH).agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("holder"))
        for run in (r for level in self.levels for r in level):
            settled = self.spark.table(run).where(F.col("n_docs") >= self.min_docs).select(*HASH, F.col("holder").alias("last"))
            fresh = fresh.join(settled, (fresh.h1 == settled.h1) & (fresh.h2 == settled.h2) & (fresh.holder <= settled["last"]), "left_anti")
        self.levels[0].append(self._write(fresh))
        for k, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._write(self._merged(level)))
                self.levels[k] = []
                for run in level:
                    self._drop(run)

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as files: Spark 4.1 takes a union of bucketed tables for bucketed and leaves its groups apart.
        rows = self.spark.read.schema("h1 long, h2 long, n_docs long, holder " + self.id_type).parquet(*[self.folders[r] for r in runs])
        return rows.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))

    def common(self) -> DataFrame:
        """Lines in at least ``min_docs`` documents, with the largest doc_id that has them."""
        return self._merged([r for level in self.levels for r in level]).where(F.col("n_docs") >= self.min_docs).select(*HASH, "holder")

    def remove(self) -> None:
        """Delete all runs."""
        for run in [r for level in self.levels for r in level]:
            self._drop(run)
        self.levels = [[]]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 6, runs: LineRuns | None = None) -> DataFrame:
    """Documents with ``text`` freed of repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at both ends and with A-Z in lower case. A line of at
    least ``min_chars`` characters found in at least ``min_docs`` documents stays only in the one
    with the largest doc_id. Documents enter the index from the largest doc_id down, in ``batches``
    ranges, so later ones add little for a common line.

    With ``runs``, documents that came before count as well, and the new ones are added for later calls;
    ``min_docs`` is then that of the runs. A doc_id must not come in two calls.

    A null or empty text is one empty line. Rows that share a doc_id are one document. Rows without
    a doc_id keep all their lines and don't count. Input columns n_lines and n_dropped are replaced.
    """
    spark = docs.sparkSession
    version = F.xxhash64("text")
    keys = F.transform(_lines(ascii_lower(F.col("text"))), lambda line: F.btrim(line, F.lit(EDGE_SPACE)))
    lines = (docs.where("doc_id IS NOT NULL").select("doc_id", version.alias("_version"), F.posexplode(keys).alias("at", "line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "_version", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    lines = stored(lines, "line-hashes")
    steps = [i / batches for i in range(1, batches)]
    edges = sorted(set(lines.agg(F.percentile_approx("doc_id", steps)).first()[0] or [])) if steps else []
    index = runs or LineRuns(spark, min_docs)
    for low, high in reversed(list(zip([None, *edges], [*edges, None]))):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        index.add(lines.where(above if high is None else above & (F.col("doc_id") <= high)))
    # Stored, so that their size is known before anything is joined with them.
    common = stored(index.common(), "common-lines")
    dropped = (lines.join(common, HASH).where("doc_id <> holder")
               .groupBy("doc_id", "_version").agg(F.sort_array(F.collect_set("at")).alias("_at"))
               .withColumnRenamed("doc_id", "_doc"))
    dropped = stored(dropped, "dropped-lines")
    if runs is None:
        index.remove()
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in ("n_lines", "n_dropped")]).join(
        dropped, (F.col("doc_id") == F.col("_doc")) & (version == F.col("_version")), "left")
    at, lines_of = F.coalesce("_at", F.array().cast("array<int>")), _lines(F.col("text"))
    # Keep the slices between dropped positions.
    between = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), at), F.concat(at, F.array(F.size(lines_of))),
                                   lambda a, b: F.slice(F.col("_lines"), a + 2, b - a - 1)))
    out = kept.withColumn("_lines", lines_of).withColumns({
        "n_lines": F.size("_lines").cast("long"), "n_dropped": F.size(at).cast("long"),
        "text": F.when(F.size(at) == 0, F.col("text")).otherwise(F.array_join(between, "\n"))})
    return out.drop("_lines", "_at", "_doc", "_version")


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and dropped, and a checksum of the text that stays, for all documents."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
