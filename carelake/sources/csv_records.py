"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks.

Whether a line starts inside a quoted field depends on all quotes before it in the file. Each task counts
them from the start of its own part of a file on; a table with one row per part then tells how the count
stands there. Only lines of records that go over several lines are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import ensure_importable_on_workers, work_dir

PART = ["file", "part"]
LINES = "file string, part long, line long, odd boolean, ends_odd boolean, start_even long, start_odd long, value string"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line, counted from the start of the part: its number, whether an odd number of quotes lies before
    it and up to its end, and the last line up to it with an even and with an odd number before it."""
    key, line, quotes, starts = None, 0, 0, [-1, -1]
    for batch in batches:
        keys = list(zip(batch["file"].to_pylist(), batch["part"].to_pylist()))
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            if keys[low] != key:
                key, line, quotes, starts = keys[low], 0, 0, [-1, -1]
            rows = batch.slice(low, high - low)
            after = quotes + np.cumsum(pc.count_substring(rows["value"], '"').to_numpy(zero_copy_only=False).astype(np.int64))
            before, number = np.r_[quotes, after[:-1]] % 2, line + np.arange(len(after))
            last = [np.maximum(np.maximum.accumulate(np.where(before == k, number, -1)), starts[k]) for k in (0, 1)]
            line, quotes, starts = line + len(after), int(after[-1]), [int(x[-1]) for x in last]
            yield pa.RecordBatch.from_arrays([rows["file"], rows["part"], pa.array(number), pa.array(before == 1), pa.array(after % 2 == 1),
                                              pa.array(last[0]), pa.array(last[1]), rows["value"]],
                                             ["file", "part", "line", "odd", "ends_odd", "start_even", "start_odd", "value"])


def has_odd_quotes(text: str) -> Column:
    """Whether a quoted field that starts in this text goes on after it, or the other way round."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the files at ``path`` as one text (column ``record``), without headers and empty lines."""
    return join_lines(store_lines(spark, path))


def store_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of the files, kept in the shared folder so that parts stay the same in all later steps."""
    ensure_importable_on_workers(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")
    folder = work_dir(spark, "csv-lines")
    lines.mapInArrow(_number_lines, LINES).write.parquet(folder)
    return spark.read.schema(LINES).parquet(folder)


def first_records(lines: DataFrame, count: int) -> DataFrame:
    """The records that lie within the first ``count`` lines of each file, without bringing other lines together."""
    # Where the last record is cut off, one of its fields is still open.
    return join_lines(lines.where((F.col("part") == 0) & (F.col("line") < count))).where(~has_odd_quotes("record"))


def join_lines(lines: DataFrame) -> DataFrame:
    """The records that numbered lines make up. A record must fit in memory."""
    order = Window.partitionBy("file").orderBy("part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ends = lines.groupBy(*PART).agg(F.max(F.struct("line", "ends_odd", "start_even", "start_odd")).alias("last"))
    ends = ends.withColumn("inside", F.coalesce(F.sum(F.col("last.ends_odd").cast("int")).over(before), F.lit(0)) % 2 == 1)
    opened = F.when(F.col("inside"), F.col("last.start_odd")).otherwise(F.col("last.start_even"))
    ends = ends.withColumn("opened", F.when(opened >= 0, F.struct(F.col("part").alias("part"), opened.alias("line"))))
    # One row per part of a file, a few dozen bytes for every split of the scan.
    ends = ends.select(*PART, "inside", F.last("opened", ignorenulls=True).over(before).alias("earlier"))
    lines = lines.join(F.broadcast(ends), PART)
    start = F.when(F.col("inside"), F.col("start_odd")).otherwise(F.col("start_even"))
    lines = lines.select(*PART, "line", "value", F.when(start >= 0, F.struct(F.col("part").alias("part"), start.alias("line"))).otherwise(F.col("earlier")).alias("start"),
                         ((F.col("odd") == F.col("inside")) & (F.col("ends_odd") == F.col("inside"))).alias("whole"))
    parts = lines.where("NOT whole").groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("parts"))
    joined = parts.select("start", F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("record"))
    records = lines.where("whole").select("start", F.col("value").alias("record")).unionByName(joined)
    text = F.col("record")
    # Files with two characters at line ends have them inside fields as well.
    plain = F.when(text.endswith("\r"), F.replace(F.expr("left(record, length(record) - 1)"), F.lit("\r\n"), F.lit("\n"))).otherwise(text)
    return records.where("start.part > 0 OR start.line > 0").select(plain.alias("record")).where("record <> ''")


def parse_records(records: DataFrame, fields: list[tuple[str, str]], options: dict[str, str]) -> DataFrame:
    """Columns of these names and types from the fields of each record."""
    schema = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in fields)
    return records.select(F.from_csv("record", F.lit(schema), options).alias("fields")).select("fields.*")
