"""Incremental maintenance of stored tables without a transactional table format.

Stored fact tables are partitioned by a hash bucket of their key. A merge rewrites only the
buckets a batch touches, using dynamic partition overwrite: every other bucket's files stay as
they are. Within a touched bucket the surviving row per key is the lowest record id over the
stored rows and the batch, which makes a merge idempotent and independent of batch order.
Merged buckets are first written to a staging folder in the shared working area, so the job
never overwrites files it is still reading and a retried task cannot observe half a merge.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.operators.dedup import dedup_by_key, dedup_by_keys
from carelake.plans.silver import fact_admissions_enriched
from carelake.session import work_dir
from carelake.sources.versioned import read_versioned, replace_entities

BUCKET = "key_bucket"
# Buckets per stored fact table: the unit a merge rewrites. Size so that one bucket is a few
# hundred megabytes at the expected table size.
DEFAULT_BUCKETS = 64
BUCKETS_MARKER = "_buckets_"
# Appended rows per file of a partition, at most about so many.
ROWS_PER_FILE = 5_000_000
# Columns of an append in progress: whether a row is a stored key, and its file within the partition.
STORED, FILE = "__stored", "__file"


def _staged(spark: SparkSession, df: DataFrame, name: str, partitioned: bool = True) -> DataFrame:
    """Write ``df`` to a new staging folder in the shared area and read it back (lineage cut).

    Read with the written schema, so an empty batch gives an empty frame rather than an error.
    """
    staging = work_dir(spark, name)
    writer = df.write.mode("overwrite")
    (writer.partitionBy(BUCKET) if partitioned else writer).parquet(staging)
    return spark.read.schema(df.schema).parquet(staging)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@contextmanager
def staging(spark: SparkSession, name: str):
    """A new folder in the shared area, removed once its work has succeeded."""
    folder = work_dir(spark, name)
    yield folder
    path, files = _hadoop_path(spark, folder)
    files.delete(path, True)


def _overwrite_buckets(spark: SparkSession, df: DataFrame, path: str, name: str) -> None:
    """Replace the buckets that ``df`` holds, one file each, through a staging folder removed afterwards."""
    with staging(spark, name) as folder:
        df.repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
        _dynamic(spark.read.schema(df.schema).parquet(folder).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET)).parquet(path)


def _create_bucketed(spark: SparkSession, df: DataFrame, path: str, buckets: int) -> None:
    """Write a whole table in buckets and note their number in the name of an empty file beside them."""
    df.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    marker, files = _hadoop_path(spark, f"{path}/{BUCKETS_MARKER}{buckets}")
    files.create(marker).close()


def stored_buckets(spark: SparkSession, path: str, default: int = DEFAULT_BUCKETS) -> int:
    """The number of buckets a table was created with; ``default`` for a table that doesn't exist yet."""
    pattern, files = _hadoop_path(spark, f"{path}/{BUCKETS_MARKER}*")
    found = files.globStatus(pattern) or []
    return int(found[0].getPath().getName().removeprefix(BUCKETS_MARKER)) if len(found) else default


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic")


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Create (or replace) a table stored in key buckets."""
    _create_bucketed(df.sparkSession, df.withColumn(BUCKET, key_bucket(key, buckets)), path, buckets)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table with data files exists at ``path``.

    A missing folder, or one holding no data files yet (an empty first write), is new. Any
    other failure to read propagates, so a storage hiccup can never make a merge start over.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def merge_lowest_record(spark: SparkSession, path: str, batch: DataFrame, key: str,
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``batch`` (same columns as the table) into the bucketed table at ``path``.

    For each key the stored row becomes the one with the lowest record id among the rows stored
    so far and the batch. Only buckets holding a batch key are rewritten. ``buckets`` applies to a
    new table; a stored one keeps its own number. Returns the table.
    """
    buckets = stored_buckets(spark, path, buckets)
    tagged = batch.withColumn(BUCKET, key_bucket(key, buckets))
    if not path_exists(spark, path):
        _create_bucketed(spark, dedup_by_key(tagged, key), path, buckets)
        return read_bucketed(spark, path)
    stored = spark.read.parquet(path)
    # At most ``buckets`` small integers: a broadcast with a fixed bound.
    touched = F.broadcast(tagged.select(BUCKET).distinct())
    affected = stored.join(touched, BUCKET, "left_semi")
    merged = dedup_by_key(affected.unionByName(tagged.select(*stored.columns)), key)
    _overwrite_buckets(spark, merged, path, "merge-staging")
    return read_bucketed(spark, path)


def append_new_records(spark: SparkSession, path: str, delivery: DataFrame, key: str = "ROW_ID",
                       partition_by: str | None = None) -> DataFrame:
    """Append only records whose ``key`` is not stored yet; a repeated delivery appends nothing.

    Stored files are never rewritten. Rows sharing a key within the delivery are equal, so one
    copy of each is appended. With ``partition_by``, a text column that is equal in all copies of a
    record, the table is partitioned and only the delivery's partitions are read for stored keys.

    The delivery's rows move between tasks once: they meet the stored keys in the task that writes them.
    """
    columns, place = delivery.columns, [key]
    if partition_by:
        delivery = delivery.withColumn(partition_by, F.coalesce(partition_by, F.lit("none")))
        sizes = delivery.groupBy(partition_by).count().collect()
    rows = delivery.withColumn(STORED, F.lit(False))
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if partition_by:
            # The partition's text as written; Spark would read a year as a number.
            stored = spark.read.schema(StructType([stored.schema[key], StructField(partition_by, StringType())])).parquet(path)
            stored = stored.where(F.col(partition_by).isin([r[0] for r in sizes]))
        stored = stored.select(key, *([partition_by] if partition_by else []), F.lit(True).alias(STORED))
        rows = rows.unionByName(stored, allowMissingColumns=True)
    if partition_by:
        # A large partition gets several files, so that no task holds a whole one.
        files = spark.createDataFrame([(r[0], 1 + r[1] // ROWS_PER_FILE) for r in sizes], f"`{partition_by}` string, {FILE} long")
        rows = rows.join(F.broadcast(files), partition_by).withColumn(FILE, F.pmod(F.xxhash64(key), FILE))
        place = [partition_by, FILE]
    same_key = Window.partitionBy(*dict.fromkeys([*place, key]))
    same_row = Window.partitionBy(*dict.fromkeys([*place, key, *columns, STORED])).orderBy(key)
    fresh = (rows.repartition(*place)
             .withColumns({"__copy": F.row_number().over(same_row), "__known": F.max(STORED).over(same_key)})
             .where(~F.col(STORED) & (F.col("__copy") == 1) & (~F.col("__known") | F.col(key).isNull())).select(*columns))
    writer = fresh.write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)


def replace_partitions(batch: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``batch``; all other partitions keep their files."""
    _dynamic(batch.write.mode("overwrite").partitionBy(partition_by)).parquet(path)


def chart_month(df: DataFrame, time_col: str = "CHARTTIME") -> DataFrame:
    return df.withColumn("chart_month", F.date_format(time_col, "yyyy-MM"))


def refresh_enriched(spark: SparkSession, enriched_path: str, admissions_path: str, patients_path: str,
                     admissions_batch: DataFrame, patients_batch: DataFrame,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge new admission and patient records, then recompute enriched rows of touched subjects.

    A subject is touched when a batch admission names it, when a batch record re-assigns one of
    its stored admissions, or when a batch patient record carries it. Rerunning after an
    interruption gives the same table. The enriched table is one of :mod:`carelake.sources.versioned`
    by subject_id: stored files stay as they are. The result equals a full rebuild.
    """
    stored_adm = read_bucketed(spark, admissions_path)
    stored_enriched = read_versioned(spark, enriched_path, "subject_id")
    batch_keys = admissions_batch.select("hadm_id").distinct()
    # The enriched rows of batch admissions name their current patient even if the admission
    # merge already ran in an interrupted earlier attempt, so a rerun still finds every subject.
    touched = (admissions_batch.select("subject_id")
               .unionByName(stored_adm.join(batch_keys, "hadm_id", "left_semi").select("subject_id"))
               .unionByName(stored_enriched.join(batch_keys, "hadm_id", "left_semi").select("subject_id"))
               .unionByName(patients_batch.select("subject_id"))
               .filter(F.col("subject_id").isNotNull()).distinct())
    touched = _staged(spark, touched, "touched-subjects", partitioned=False)

    adm = merge_lowest_record(spark, admissions_path, admissions_batch, "hadm_id", buckets)
    pat = merge_lowest_record(spark, patients_path, patients_batch, "subject_id", buckets)
    recomputed = fact_admissions_enriched(adm.join(touched, "subject_id", "left_semi"),
                                          pat.join(touched, "subject_id", "left_semi"))
    replace_entities(spark, enriched_path, "subject_id", touched, recomputed)
    return read_versioned(spark, enriched_path, "subject_id")


def replace_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                   keep: str = "batch", buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert ``batch`` rows into the bucketed table at ``path`` by ``keys``.

    ``keep='batch'`` replaces stored rows with the batch's; ``keep='min_<column>'`` keeps, per
    key, the row with the smaller value of that column. Only touched buckets are rewritten.
    """
    buckets = stored_buckets(spark, path, buckets)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    tagged = batch.withColumn(BUCKET, bucket)
    if not path_exists(spark, path):
        _create_bucketed(spark, tagged, path, buckets)
        return
    stored = spark.read.parquet(path)
    tagged = tagged.select(*stored.columns)
    touched = F.broadcast(tagged.select(BUCKET).distinct())
    affected = stored.join(touched, BUCKET, "left_semi")
    if keep == "batch":
        merged = affected.join(tagged.select(*keys), keys, "left_anti").unionByName(tagged)
    elif keep.startswith("min_"):
        column = keep[len("min_"):]
        merged = dedup_by_keys(affected.unionByName(tagged), keys, [F.col(column).asc()])
    else:
        raise ValueError("keep must be 'batch' or 'min_<column>'")
    _overwrite_buckets(spark, merged, path, "upsert-staging")
