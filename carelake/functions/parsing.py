"""Text-to-type parsing with a fixed accepted format.

A bare Spark cast is lenient (it accepts ``2150-6-1``, leading blanks, a lone year) and its
failures depend on ANSI mode. These helpers first check the text against the one format the
extracts use, then let ``try_cast`` reject impossible calendar values (30 February, hour 24).
The result is the same under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a date, optionally followed by a 24-hour clock time.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
# Accepted integer text: optional sign and decimal digits (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?\d+\z"


def _as_column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_timestamp(value) -> Column:
    """Wall-clock timestamp (no zone) from ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD``; else null."""
    c = _as_column(value)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(value) -> Column:
    """Calendar day of a text accepted by :func:`parse_timestamp`; time of day dropped."""
    return F.to_date(parse_timestamp(value))


def parse_int(value) -> Column:
    """32-bit integer from signed decimal digits within range; else null."""
    c = _as_column(value)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict(raw, parsed: Column, column_name: str) -> Column:
    """Fail the job on non-null input that did not parse, naming the column and the text. Each text is parsed once."""
    r = _as_column(raw)
    message = F.concat(F.lit(f"cannot parse column {column_name}: '"), r.cast("string"), F.lit("'"))
    return F.coalesce(parsed, F.when(r.isNotNull(), F.raise_error(message)))
