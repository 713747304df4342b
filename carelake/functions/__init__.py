"""Column expressions built only from Spark built-ins, so they stay inside generated code."""

from carelake.functions.parsing import parse_date, parse_int, parse_timestamp, strict
from carelake.functions.clinical import (
    age_band, age_years, icd_category, is_abnormal, lab_value_kind, normalize_code,
    seconds_between, stay_days,
)
from carelake.functions.text import count_occurrences, normalize_line_endings

__all__ = [
    "parse_date", "parse_int", "parse_timestamp", "strict",
    "age_band", "age_years", "icd_category", "is_abnormal", "lab_value_kind", "normalize_code",
    "seconds_between", "stay_days", "count_occurrences", "normalize_line_endings",
]
