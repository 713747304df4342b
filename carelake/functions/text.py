"""Text expressions for clinical notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def normalize_line_endings(text) -> Column:
    """CR LF and lone CR become LF; edge white space removed; inner text untouched."""
    unified = F.regexp_replace(F.regexp_replace(_c(text), "\r\n", "\n"), "\r", "\n")
    return F.regexp_replace(unified, r"\A\s+|\s+\z", "")


def count_occurrences(text, term: str) -> Column:
    """Non-overlapping, case-insensitive occurrences of a literal term in the text.

    Both sides are lower-cased, and the count is the number of pieces left by splitting on the
    quoted term, minus one, so no regular-expression character in the term is interpreted.
    """
    lowered = F.lower(_c(text))
    needle = term.lower()
    pattern = "\\Q" + needle.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return (F.size(F.split(lowered, pattern, -1)) - F.lit(1)).cast("int")
