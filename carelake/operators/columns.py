"""Column-level steps: renames, drops and typed conversions, passing unknown columns through."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.functions.parsing import parse_date, parse_int, parse_timestamp, strict

ON_ERROR_MODES = ("fail", "null")


def resolve_column(df: DataFrame, name: str) -> str:
    """The actual column name matching ``name`` without regard to case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    if len(matches) > 1:
        raise ValueError(f"column {name!r} is ambiguous: {matches}")
    return matches[0]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case name, keeping order; fail on a collision."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, list[str]] = {}
    for original, low in zip(df.columns, lowered):
        seen.setdefault(low, []).append(original)
    clashes = {low: names for low, names in seen.items() if len(names) > 1}
    if clashes:
        raise ValueError(f"lower-casing makes column names collide: {clashes}")
    return df.toDF(*lowered)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns, matched without regard to case; absent names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def _convert(df: DataFrame, names: Iterable[str], parser, target: str, on_error: str) -> DataFrame:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    replacements = {}
    for name in names:
        actual = resolve_column(df, name)
        raw = F.col(f"`{actual}`")
        if isinstance(df.schema[actual].dataType, StringType):
            parsed = parser(raw)
        else:
            parsed = raw.try_cast(target)
        replacements[actual] = strict(raw, parsed, actual) if on_error == "fail" else parsed
    return df.withColumns(replacements)


def cast_timestamps(df: DataFrame, names: Iterable[str], on_error: str = "fail") -> DataFrame:
    """Turn time text columns into wall-clock timestamps in place.

    ``on_error='null'`` maps unparsable text to null; ``'fail'`` stops the job on the first
    non-null text that does not parse, naming the column.
    """
    return _convert(df, names, parse_timestamp, "timestamp_ntz", on_error)


def cast_dates(df: DataFrame, names: Iterable[str], on_error: str = "fail") -> DataFrame:
    """Turn date or date-time text columns into dates in place, dropping the time of day."""
    return _convert(df, names, parse_date, "date", on_error)


def cast_ints(df: DataFrame, names: Iterable[str], on_error: str = "fail") -> DataFrame:
    """Turn text columns into 32-bit integers in place (signed digits within range)."""
    return _convert(df, names, parse_int, "int", on_error)
