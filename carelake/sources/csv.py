"""Headed CSV extracts: declared-schema reads with a quarantine, type inference, and writing.

Quoting follows RFC 4180 as the extracts use it: fields in double quotes, quotes inside doubled,
line breaks allowed inside quoted fields. A file whose fields may hold line breaks must be read with
``multi_line=True``. Both ways split large files across tasks, but that one first stores the lines to tell
which belong together, so keep it off for the large numeric extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.session import checkpoint_dir
from carelake.sources.csv_records import first_records, join_lines, parse_records, read_records, store_lines

CORRUPT_COLUMN = "_corrupt_record"

# Inferred column types, most specific first, with the accepted text of each.
INT_PATTERN = r"^[+-]?\d+\z"
DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")


def csv_options(multi_line: bool) -> dict:
    return {"header": "true", "quote": '"', "escape": '"', "multiLine": str(multi_line).lower(),
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False, separator: str = ",") -> DataFrame:
    """Every column as text, names from the header; empty fields are null."""
    text = spark.read.options(**csv_options(multi_line)).option("sep", separator).option("inferSchema", "false").csv(path)
    if not multi_line:
        return text
    return parse_records(read_records(spark, path), [(c, "string") for c in text.columns], csv_options(False) | {"sep": separator})


def read_csv_text_and_start(spark: SparkSession, path: str, multi_line: bool, separator: str, rows: int) -> tuple[DataFrame, DataFrame]:
    """:func:`read_csv_text`, and some of its rows that are found without reading all: at most ``rows``, or from so
    many lines of each file if fields may hold line breaks."""
    text = read_csv_text(spark, path, separator=separator)
    if not multi_line:
        return text, text.limit(rows)
    lines, fields = store_lines(spark, path), [(c, "string") for c in text.columns]
    whole, start = (parse_records(r, fields, csv_options(False) | {"sep": separator}) for r in (join_lines(lines), first_records(lines, rows)))
    return whole, start


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read a headed CSV, with a declared schema bound by header name or with inferred types.

    Returns (rows, quarantine). With a schema, a header that does not name the schema's
    columns fails the read, and lines whose fields do not fit are not returned; they go to the
    quarantine as ``raw_record`` text. Without a schema, names come from the header and types
    are inferred from the text as the bronze load does; nothing is quarantined.
    """
    if schema is None:
        text = read_csv_text(spark, path, multi_line)
        types = {r["column"]: r["type"] for r in infer_types(text).collect()}
        empty = spark.createDataFrame([], StructType([StructField("raw_record", StringType())]))
        return apply_types(text, types), empty
    _check_header(spark, path, schema)
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    options = csv_options(False) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    if multi_line:
        raw = parse_records(read_records(spark, path), [(f.name, f.dataType.simpleString()) for f in with_corrupt], options)
    else:
        # Spark refuses queries that touch only the corrupt-record column of a raw CSV scan, so
        # the parsed result is checkpointed once into the shared folder and both outputs read it.
        checkpoint_dir(spark)
        raw = spark.read.options(**options).option("enforceSchema", "false").schema(with_corrupt).csv(path).checkpoint(eager=True)
    rows = raw.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    quarantine = raw.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("raw_record"))
    return rows, quarantine


def _check_header(spark: SparkSession, path: str, schema: StructType) -> None:
    header = read_csv_text(spark, path).columns
    wanted = [f.name for f in schema.fields]
    if [h.lower() for h in header] != [w.lower() for w in wanted]:
        raise ValueError(f"CSV header {header} does not match the declared columns {wanted}")


def infer_types(text: DataFrame) -> DataFrame:
    """One row per column of an all-text frame: (position, column, type, filled), in one aggregate pass.

    Empty and null fields are ignored; a column without values is 'string' and not filled. Otherwise the type
    is the first of int (32-bit), bigint (64-bit), double, timestamp (``YYYY-MM-DD HH:MM:SS``
    naming a real time) that every value fits, else string.

    The cells are unpivoted to (position, narrowest type) and grouped by position, so the checks
    are generated once whatever the number of columns, and each map task combines its cells
    before the small shuffle.
    """
    names = text.columns
    cells = text.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("v")) for i, c in enumerate(names)
    ])).alias("cell")).select("cell.position", _narrowest_type(F.col("cell.v")).alias("t"))
    stats = cells.groupBy("position").agg(F.min("t").alias("low"), F.max("t").alias("high"))
    # One row per header column, so columns without any cell (a header-only file) still appear.
    positions = text.sparkSession.range(len(names)).select(F.col("id").cast("int").alias("position"))
    stats = positions.join(stats, "position", "left")
    # A number fits all wider number types. Times fit no other type.
    timestamp, string = INFERRED_TYPES.index("timestamp"), len(INFERRED_TYPES) - 1
    fits = (F.col("high") < timestamp) | ((F.col("low") == timestamp) & (F.col("high") == timestamp))
    chosen = F.element_at(F.array(*[F.lit(t) for t in INFERRED_TYPES]), F.when(fits, F.col("high")).otherwise(string) + 1)
    column = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("position") + 1)
    return stats.select("position", column.alias("column"), chosen.alias("type"), F.col("high").isNotNull().alias("filled")).orderBy("position")


def _narrowest_type(v: Column) -> Column:
    """Index in INFERRED_TYPES of the first type that a text fits; null for empty text.

    Two cheap looks spare most cells most patterns: text from ":" on starts with no digit, sign or
    point, and only times have a blank after ten characters.
    """
    code = {t: F.lit(i) for i, t in enumerate(INFERRED_TYPES)}
    whole = F.when(v.try_cast("int").isNotNull(), code["int"]).when(v.try_cast("bigint").isNotNull(), code["bigint"]).otherwise(code["double"])
    time = F.when(v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull(), code["timestamp"]).otherwise(code["string"])
    return (F.when(v.isNull() | (v == ""), None).when(v >= ":", code["string"]).when(F.substring(v, 11, 1) == " ", time)
            .when(v.rlike(INT_PATTERN), whole).when(v.rlike(DOUBLE_PATTERN) & v.try_cast("double").isNotNull(), code["double"])
            .otherwise(code["string"]))


def typed_column(name: str, type_name: str) -> Column:
    """A text column as one of the inferred type names (timestamps as wall-clock values); null if it doesn't fit."""
    text = F.col(f"`{name}`")
    return text if type_name == "string" else text.try_cast("timestamp_ntz" if type_name == "timestamp" else type_name)


def inferred_column(name: str, type_name: str) -> Column:
    """:func:`typed_column`, but also null if type inference would not take the text for this type.

    Whole numbers written as Spark writes them need no look at their pattern.
    """
    patterns = {"int": INT_PATTERN, "bigint": INT_PATTERN, "double": DOUBLE_PATTERN, "timestamp": TIMESTAMP_PATTERN}
    text, typed = F.col(f"`{name}`"), typed_column(name, type_name)
    if type_name not in patterns:
        return typed
    fits = text.rlike(patterns[type_name])
    return F.when((typed.cast("string") == text) | fits if patterns[type_name] == INT_PATTERN else fits, typed)


def apply_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the inferred type names."""
    return text.select(*[typed_column(c, types[c]).alias(c) for c in text.columns])


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a headed CSV folder with every field quoted, so commas, quotes, line breaks and edge
    blanks survive; null and empty text are both written as an empty field."""
    (df.write.mode("overwrite").option("header", "true").option("sep", separator).option("quote", '"').option("escape", '"')
       .option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("nullValue", None).option("emptyValue", '""')
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
       .csv(path))
