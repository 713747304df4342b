"""Layer loads: raw CSV extracts -> bronze tables -> silver tables, and the step runner.

* ``load_bronze`` loads each file of a manifest into ``bronze.<stem>_raw`` with declared column
  types, or types inferred from the text. Every file is checked before the first table is replaced, so a
  missing file never leaves the layer half old, half new.
* ``load_bronze_declared`` loads files whose columns are all declared.
* ``resume_bronze`` restarts a load that stopped part way: each bronze table records the
  fingerprint of the file it was loaded from and how that was declared, and only missing or stale tables
  are rewritten, in the same way as before.
* ``load_silver`` rebuilds the five silver tables from bronze; the enriched admissions table is
  built from the stored patient and admission tables, so the same duplicate survives in all.
* ``run_step`` reads one JSON argument and runs the load it names.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import TypeVar

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.functions.parsing import strict
from carelake.plans import silver
from carelake.plans.incremental import staging
from carelake.sources.catalog import (
    Target, create_layers, overwrite_table, read_table, register_external, require_tables, table_exists,
)
from carelake.sources.csv import infer_types, inferred_column, read_csv_text, read_csv_text_and_start, typed_column
from carelake.sources.csv_records import has_odd_quotes

# The raw extract files of the hospital database, in load order.
DEFAULT_MANIFEST = (
    "ADMISSIONS.csv", "ICUSTAYS.csv", "PATIENTS.csv", "LABEVENTS.csv",
    "CALLOUT.csv", "CAREGIVERS.csv", "CHARTEVENTS.csv", "CPTEVENTS.csv",
    "DATETIMEEVENTS.csv", "DIAGNOSES_ICD.csv", "DRGCODES.csv",
    "D_CPT.csv", "D_ICD_DIAGNOSES.csv", "D_ICD_PROCEDURES.csv",
    "D_ITEMS.csv", "D_LABITEMS.csv", "INPUTEVENTS_CV.csv",
    "INPUTEVENTS_MV.csv", "MICROBIOLOGYEVENTS.csv", "NOTEEVENTS.csv",
    "OUTPUTEVENTS.csv", "PRESCRIPTIONS.csv", "PROCEDUREEVENTS_MV.csv",
    "PROCEDURES_ICD.csv", "SERVICES.csv", "TRANSFERS.csv",
)

# Table property holding the fingerprint of the file a bronze table was loaded from.
SOURCE_VERSION_PROPERTY = "carelake.source_version"
# Table property holding how its file was declared, as JSON.
DECLARATION_PROPERTY = "carelake.declaration"

# Rows, or lines of each file, that give the first types of inferred columns, before all values are checked; and the type of a column
# that is empty in them.
FIRST_ROWS = 10_000
NO_VALUES = "none"

T = TypeVar("T")

SUMMARY_SCHEMA = StructType([StructField("table", StringType()), StructField("rows", LongType())])
RESUME_SCHEMA = StructType([StructField("table", StringType()), StructField("rows", LongType()),
                            StructField("action", StringType())])

# Spelling of the steps accepted by the runner. The silver step keeps the spelling that
# existing job schedules use.
BRONZE_STEP = "BRONZE_LOAD"
SILVER_STEP = "SILVER_TRASNFORM_LOAD"
FULL_STEP = "FULL_LOAD"


def bronze_table_name(file_name: str) -> str:
    stem = file_name[:-4] if file_name.lower().endswith(".csv") else file_name
    return f"{stem.lower()}_raw"


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a file or folder's current contents: names, sizes and modification times.

    Read through the binary-file source with the content column pruned, so only listings are
    touched; a missing path raises.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select("path", "length", "modificationTime"))
    entry = F.concat_ws("|", F.regexp_extract("path", r"[^/]*$", 0), F.col("length").cast("string"),
                        F.col("modificationTime").cast("long").cast("string"))
    digest = listing.agg(F.sha2(F.concat_ws(";", F.array_sort(F.collect_list(entry))), 256).alias("v"),
                         F.count("*").alias("files")).first()
    if not digest or digest["files"] == 0:
        raise FileNotFoundError(f"no files at {path}")
    return digest["v"]


def _check_inputs(spark: SparkSession, raw_dir: str, files: Sequence[str]) -> dict[str, str]:
    versions = {}
    for f in files:
        path = f"{raw_dir.rstrip('/')}/{f}"
        try:
            versions[f] = file_fingerprint(spark, path)
            read_csv_text(spark, path).columns
        except Exception as err:
            raise FileNotFoundError(f"manifest file {f} is missing or unreadable under {raw_dir}: {err}") from err
    return versions


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on in the next line: some line then has an odd number of quotes.

    Such a file is read whole, one task per file; all others line by line, split across tasks.
    """
    return not spark.read.text(path).where(has_odd_quotes("value")).isEmpty()


@dataclass(frozen=True)
class DeclaredFile:
    """Columns of a CSV file with their types (int, bigint, double, timestamp or string), and its separator.

    Other columns of the file are ignored or, with ``infer_rest``, stored with inferred types. ``bucket_by``
    (column, buckets) stores the table bucketed.
    """

    columns: dict[str, str]
    separator: str = ","
    infer_rest: bool = False
    bucket_by: tuple[str, int] | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> DeclaredFile:
        parts = json.loads(text)
        return DeclaredFile(**parts | {"bucket_by": tuple(parts["bucket_by"]) if parts.get("bucket_by") else None})


def write_typed(spark: SparkSession, path: str, declared: DeclaredFile, write: Callable[[DataFrame], T]) -> T:
    """Pass the file's typed rows to ``write``, which replaces what an earlier call wrote.

    Empty text is null; other text that doesn't fit its declared type fails the job. Columns to infer first get
    the types that some rows need, and every value is checked as it is written. Most files are so parsed once. If
    a value doesn't fit, the write stops, types are inferred from all values, and the rows are written again.
    Both ways give the same types, as all values need at least the type that some of them need.
    """
    text, start = read_csv_text_and_start(spark, path, has_line_breaks_in_fields(spark, path), declared.separator, FIRST_ROWS)
    known = {c.lower(): t for c, t in declared.columns.items()}
    rest = [c for c in text.columns if c.lower() not in known] if declared.infer_rest else []
    if not rest:
        return write(_typed(text, declared.columns, {}))
    names = [f"`{c}`" for c in rest]
    kinds = {c: known.get(c.lower()) for c in text.columns}
    first = {r["column"]: r["type"] if r["filled"] else NO_VALUES for r in infer_types(start.select(*names)).collect()}
    try:
        return write(_typed(text, kinds | first, first))
    except SparkRuntimeException:
        types = {r["column"]: r["type"] for r in infer_types(text.select(*names)).collect()}
        return write(_typed(text, kinds | types, types))


def _typed(text: DataFrame, types: dict[str, str], inferred: dict[str, str]) -> DataFrame:
    """Columns of these types; text that doesn't fit fails the job, as does any text in a column of NO_VALUES."""
    def parsed(c: str, t: str) -> Column:
        if t == NO_VALUES:
            return F.lit(None).cast("string")
        return inferred_column(c, t) if c in inferred else typed_column(c, t)

    filled = text.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in types])
    return filled.select(*[(F.col(f"`{c}`") if t == "string" else strict(F.col(f"`{c}`"), parsed(c, t), c)).alias(c) for c, t in types.items()])


def _store(spark: SparkSession, rows: DataFrame, file_name: str, target: Target, version: str, declared: DeclaredFile) -> str:
    """Replace the file's bronze table, and note with it what it was made from."""
    name = target.table("bronze", bronze_table_name(file_name))
    overwrite_table(rows, name, target.fmt, target.location("bronze", bronze_table_name(file_name)), bucket_by=declared.bucket_by)
    properties = {SOURCE_VERSION_PROPERTY: version, DECLARATION_PROPERTY: declared.to_json()}
    escaped = ", ".join("'{}' = '{}'".format(k, v.replace("\\", "\\\\").replace("'", "\\'")) for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({escaped})")
    return name


def replace_bronze(spark: SparkSession, raw_dir: str, target: Target, files: dict[str, DeclaredFile], versions: dict[str, str]) -> None:
    """Replace the tables of these files. Where types are declared, all rows are typed and staged before the
    first table is replaced, so a value that doesn't fit leaves the layer as it was."""
    paths = {f: f"{raw_dir.rstrip('/')}/{f}" for f in files}
    with staging(spark, "bronze-rows") as folder:
        def stage(file_name: str, rows: DataFrame) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{folder}/{bronze_table_name(file_name)}")
            return spark.read.schema(rows.schema).parquet(f"{folder}/{bronze_table_name(file_name)}")

        staged = {f: write_typed(spark, paths[f], declared, partial(stage, f)) for f, declared in files.items() if declared.columns}
        create_layers(spark, target, ("bronze",))
        for f, declared in files.items():
            store = partial(_store, spark, file_name=f, target=target, version=versions[f], declared=declared)
            if f in staged:
                store(staged[f])
            else:
                write_typed(spark, paths[f], declared, store)


def load_bronze(spark: SparkSession, raw_dir: str, target: Target = Target(),
                files: Sequence[str] = DEFAULT_MANIFEST, external_location: str | None = None,
                bucketing: dict[str, tuple[str, int]] | None = None,
                types: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Load every manifest file into its bronze table; returns (table, rows) per table written.

    ``bucketing`` maps a file name to (column, buckets) to store that table bucketed, e.g.
    ``{"LABEVENTS.csv": ("ROW_ID", 512)}`` so lab reports remove repeats without a shuffle.
    ``types`` maps a file name to the types of its columns (int, bigint, double, timestamp or
    string), e.g. to keep codes with leading zeros as text; other columns are inferred. A value that
    doesn't fit its declared type, or a file that lacks columns of its stored table, stops the load before
    any table is replaced.
    """
    versions = _check_inputs(spark, raw_dir, files)
    for f in files:
        name = target.table("bronze", bronze_table_name(f))
        if table_exists(spark, name):
            delivered = {c.lower() for c in read_csv_text(spark, f"{raw_dir.rstrip('/')}/{f}").columns}
            check_removed(f, [c for c in read_table(spark, name).columns if c.lower() not in delivered])
    declared = {f: DeclaredFile((types or {}).get(f, {}), infer_rest=True, bucket_by=(bucketing or {}).get(f)) for f in files}
    create_layers(spark, target)
    if external_location:
        register_external(spark, target.table("bronze", "raw_data"), external_location, target.fmt)
    replace_bronze(spark, raw_dir, target, declared, versions)
    written = [(target.display_name("bronze", bronze_table_name(f)), read_table(spark, target.table("bronze", bronze_table_name(f))).count()) for f in files]
    return spark.createDataFrame(written, SUMMARY_SCHEMA)


def check_declared(spark: SparkSession, raw_dir: str, manifest: dict[str, DeclaredFile]) -> dict[str, str]:
    """Fingerprints of the files; one that is missing or lacks a declared column raises."""
    versions = {}
    for f, declared in manifest.items():
        path = f"{raw_dir.rstrip('/')}/{f}"
        try:
            header = {c.lower() for c in read_csv_text(spark, path, separator=declared.separator).columns}
            versions[f] = file_fingerprint(spark, path)
        except AnalysisException as err:
            raise FileNotFoundError(f"manifest file {f} is missing under {raw_dir}: {err}") from err
        absent = [c for c in declared.columns if c.lower() not in header]
        if absent:
            raise ValueError(f"{f} lacks the declared columns {absent}")
    return versions


def load_bronze_declared(spark: SparkSession, raw_dir: str, manifest: dict[str, DeclaredFile], target: Target = Target(),
                         external_location: str | None = None) -> DataFrame:
    """Load files whose columns are declared; returns (table, column, type, filled) per declared column.

    Columns are found by their header name, whatever their order, and others are ignored. Empty text is
    null; other text that doesn't fit its type fails the load. Files, headers and values are all checked
    before the first table is replaced.
    """
    versions = check_declared(spark, raw_dir, manifest)
    replace_bronze(spark, raw_dir, target, manifest, versions)
    if external_location:
        register_external(spark, target.table("bronze", "raw_data"), external_location, target.fmt)
    report = []
    for f, declared in manifest.items():
        name = bronze_table_name(f)
        counts = read_table(spark, target.table("bronze", name)).agg(*[F.count(F.col(f"`{c}`")) for c in declared.columns]).first()
        report += [(name, c.upper(), t, n) for (c, t), n in zip(declared.columns.items(), counts)]
    return spark.createDataFrame(report, "table string, column string, type string, filled long")


def stored_source(spark: SparkSession, target: Target, file_name: str) -> tuple[str | None, DeclaredFile | None]:
    """Which file version a bronze table holds, and how that file was declared.

    A table of the same name that lies outside the target's storage root tells nothing.
    """
    name, location = target.table("bronze", bronze_table_name(file_name)), target.location("bronze", bronze_table_name(file_name))
    if not table_exists(spark, name):
        return None, None
    plain = lambda path: path.split(":", 1)[-1].strip("/")
    stored_at = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    if location and (not stored_at or plain(stored_at["data_type"]) != plain(location)):
        return None, None
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    declaration = properties.get(DECLARATION_PROPERTY)
    return properties.get(SOURCE_VERSION_PROPERTY), DeclaredFile.from_json(declaration) if declaration else None


def resume_bronze(spark: SparkSession, raw_dir: str, target: Target = Target(),
                  files: Sequence[str] | dict[str, DeclaredFile] = DEFAULT_MANIFEST) -> DataFrame:
    """Finish an interrupted bronze load: rewrite only tables that are missing or stale.

    ``files`` may declare columns. A file without a declaration keeps the one its table was loaded with, so
    codes stay text and buckets stay; types of new tables are then inferred.
    """
    given = files if isinstance(files, dict) else {}
    held = {f: stored_source(spark, target, f) for f in files}
    declared = {f: given.get(f) or held[f][1] or DeclaredFile({}, infer_rest=True) for f in files}
    versions = check_declared(spark, raw_dir, declared)
    create_layers(spark, target)
    stale = {f: d for f, d in declared.items() if held[f] != (versions[f], d)}
    replace_bronze(spark, raw_dir, target, stale, versions)
    return spark.createDataFrame(
        [(target.display_name("bronze", bronze_table_name(f)), read_table(spark, target.table("bronze", bronze_table_name(f))).count(),
          "loaded" if f in stale else "kept") for f in files], RESUME_SCHEMA)


SILVER_INPUTS = ("patients_raw", "icustays_raw", "admissions_raw", "d_icd_diagnoses_raw")


def load_silver(spark: SparkSession, target: Target = Target()) -> DataFrame:
    """Rebuild the silver tables from bronze; nothing is written if an input table is missing."""
    require_tables(spark, target, "bronze", SILVER_INPUTS)
    create_layers(spark, target)
    bronze = {t: read_table(spark, target.table("bronze", t)) for t in SILVER_INPUTS}

    def write(df: DataFrame, name: str) -> tuple[str, int]:
        qualified = target.table("silver", name)
        overwrite_table(df, qualified, target.fmt, target.location("silver", name))
        return target.display_name("silver", name), read_table(spark, qualified).count()

    written = [
        write(silver.dim_patients(bronze["patients_raw"]), "dim_patients"),
        write(silver.fact_icustays(bronze["icustays_raw"]), "fact_icustays"),
        write(silver.fact_admissions(bronze["admissions_raw"]), "fact_admissions"),
    ]
    stored_patients = read_table(spark, target.table("silver", "dim_patients"))
    stored_admissions = read_table(spark, target.table("silver", "fact_admissions"))
    written.append(write(silver.fact_admissions_enriched(stored_admissions, stored_patients), "fact_admissions_enriched"))
    written.append(write(silver.dim_icd_diagnoses(bronze["d_icd_diagnoses_raw"]), "dim_icd_diagnoses"))
    return spark.createDataFrame(written, SUMMARY_SCHEMA)


def parse_step(argument: str) -> str:
    """The STEP member of a JSON object argument; anything else fails before any write."""
    try:
        parameters = json.loads(argument)
    except (TypeError, ValueError) as err:
        raise ValueError(f"step argument is not JSON: {argument!r}") from err
    if not isinstance(parameters, dict) or not isinstance(parameters.get("STEP"), str):
        raise ValueError("step argument must be a JSON object with a string member STEP")
    return parameters["STEP"]


def parse_manifest(declarations: dict[str, dict]) -> dict[str, DeclaredFile]:
    """Declared files from JSON: ``{"A.csv": {"columns": {"ROW_ID": "bigint"}, "separator": ";"}}``."""
    return {f: DeclaredFile.from_json(json.dumps(d)) for f, d in declarations.items()}


def run_step(spark: SparkSession, argument: str, raw_dir: str, target: Target = Target(),
             files: Sequence[str] | dict[str, DeclaredFile] = DEFAULT_MANIFEST, external_location: str | None = None) -> DataFrame:
    """Run the load named by the JSON argument; unknown steps write nothing.

    Members MANIFEST (see :func:`parse_manifest`) and EXTERNAL_LOCATION of the argument replace the
    parameters ``files`` and ``external_location``. The full load needs declared files.
    """
    step, members = parse_step(argument), json.loads(argument)
    files = parse_manifest(members["MANIFEST"]) if members.get("MANIFEST") else files
    external_location = members.get("EXTERNAL_LOCATION") or external_location
    if step == FULL_STEP:
        from carelake.plans.delivery import load_delivery

        if not isinstance(files, dict):
            raise ValueError("a full load needs a manifest of declared files")
        return load_delivery(spark, raw_dir, files, target, external_location)
    if step == BRONZE_STEP and isinstance(files, dict):
        return load_bronze_declared(spark, raw_dir, files, target, external_location)
    if step == BRONZE_STEP:
        return load_bronze(spark, raw_dir, target, files, external_location)
    if step == SILVER_STEP:
        return load_silver(spark, target)
    return spark.createDataFrame([], SUMMARY_SCHEMA)


def main(argv: Sequence[str] | None = None) -> int:
    """Command line: ``python -m carelake.plans.layers '<json>' --raw-dir DIR [--root DIR] [--manifest FILE] ...``."""
    import argparse

    from carelake.session import build_session

    parser = argparse.ArgumentParser(description="Run one load step of the hospital lake.")
    parser.add_argument("argument", help='JSON object such as {"STEP": "BRONZE_LOAD"}')
    parser.add_argument("--raw-dir", required=True, help="folder holding the raw CSV extracts")
    parser.add_argument("--root", default=None, help="storage root for layer tables")
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--manifest", default=None, help="JSON file that declares the files' columns, types and separators")
    parser.add_argument("--external-location", default=None, help="storage location to register as the external raw table")
    args = parser.parse_args(argv)
    step, files = parse_step(args.argument), DEFAULT_MANIFEST
    if args.manifest:
        with open(args.manifest, encoding="utf-8") as handle:
            files = parse_manifest(json.load(handle))
    spark = build_session("carelake-load")
    target = Target(catalog=args.catalog, fmt=args.format, root=args.root)
    for row in run_step(spark, args.argument, args.raw_dir, target, files, args.external_location).collect():
        print(*row, sep="\t")
    print(f"step {step} finished")
    return 0


DRIFT_SCHEMA = StructType([StructField("column", StringType()), StructField("change", StringType()),
                           StructField("stored_type", StringType()), StructField("new_type", StringType())])

_TYPE_NAMES = {"int": "int", "bigint": "bigint", "double": "double", "timestamp_ntz": "timestamp",
               "timestamp": "timestamp", "string": "string"}


def schema_drift(spark: SparkSession, stored: DataFrame, new_text: DataFrame) -> DataFrame:
    """Differences between a stored bronze table and a newly delivered extract (all text).

    Names compare without regard to case; the new file's types are inferred as the bronze load
    infers them. One row per added, removed or re-typed column.
    """
    stored_types = {f.name.lower(): (f.name, _TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString()))
                    for f in stored.schema.fields}
    new_types = {r["column"].lower(): (r["column"], r["type"]) for r in infer_types(new_text).collect()}
    diffs = []
    for key, (name, new_type) in new_types.items():
        if key not in stored_types:
            diffs.append((name, "added", None, new_type))
        elif stored_types[key][1] != new_type:
            diffs.append((name, "type_changed", stored_types[key][1], new_type))
    for key, (name, stored_type) in stored_types.items():
        if key not in new_types:
            diffs.append((name, "removed", stored_type, None))
    return spark.createDataFrame(diffs, DRIFT_SCHEMA)


def check_drift(drift: DataFrame) -> None:
    """Block a load that would drop columns from the stored table."""
    check_removed("new extract", [r["column"] for r in drift.filter(F.col("change") == "removed").collect()])


def check_removed(file_name: str, removed: list[str]) -> None:
    if removed:
        raise ValueError(f"{file_name} removes columns {removed}; load blocked")


if __name__ == "__main__":
    sys.exit(main())
