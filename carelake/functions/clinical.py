"""Clinical scalar expressions: stay length, age, diagnosis codes, lab flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per year used for age: the 365.25-day year, not calendar birthdays.
DAYS_PER_YEAR = 365.25

# Age bands for mortality reporting, as (label, lowest age, highest age); negative ages count
# as the youngest band and de-identified ages near 300 fall in the open top band.
AGE_BANDS = [("0-17", None, 17), ("18-44", 18, 44), ("45-64", 45, 64), ("65-89", 65, 89), ("90+", 90, None)]

# Lab result text classes.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
BOUND_PATTERN = r"^[<>][+-]?(\d+(\.\d*)?|\.\d+)\z"


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def stay_days(start, end) -> Column:
    """Calendar-day boundaries crossed between two times (23:59 to 00:01 is 1), as int."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def age_years(born, at) -> Column:
    """Whole 365.25-day years from ``born`` to ``at``, rounded down, uncapped, as bigint."""
    return F.floor(F.datediff(F.to_date(_c(at)), F.to_date(_c(born))) / F.lit(DAYS_PER_YEAR))


def normalize_code(code) -> Column:
    """Diagnosis code compared as text: edge white space trimmed, upper-cased; null stays null."""
    return F.upper(F.btrim(_c(code), F.lit(" \t\n\x0b\x0c\r")))


def icd_category(code) -> Column:
    """Three-character category of a numeric or V code, four characters of an E code."""
    c = _c(code)
    return F.when(c.startswith("E"), F.substring(c, 1, 4)).otherwise(F.substring(c, 1, 3))


def is_abnormal(flag) -> Column:
    """True when a lab flag, trimmed and lower-cased, is 'abnormal' (null flags are false)."""
    return F.coalesce(F.lower(F.trim(_c(flag))) == F.lit("abnormal"), F.lit(False))


def lab_value_kind(value) -> Column:
    """'missing', 'error', 'number', 'bound' or 'word' for a lab result text."""
    v = _c(value)
    return (F.when(v.isNull() | (F.trim(v) == ""), F.lit("missing"))
            .when(F.lower(v) == "error", F.lit("error"))
            .when(v.rlike(PLAIN_NUMBER_PATTERN), F.lit("number"))
            .when(v.rlike(BOUND_PATTERN), F.lit("bound"))
            .otherwise(F.lit("word")))


def age_band(age) -> Column:
    """Label of the age band holding ``age``; 'unknown' for null."""
    a = _c(age)
    expr = F.when(a.isNull(), F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        cond = a <= high if low is None else (a >= low if high is None else a.between(low, high))
        expr = expr.when(cond, F.lit(label))
    return expr


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier), zone-free."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end``, zone-free."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def event_time(wall_clock) -> Column:
    """A zone-free wall-clock time as a TIMESTAMP read in UTC, for watermarks and windows.

    Built from its calendar fields, so the result does not depend on the session time zone.
    """
    c = _c(wall_clock)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.extract(F.lit("SECOND"), c), F.lit("UTC"))


def hour_start(wall_clock) -> Column:
    """Start of the clock hour of a zone-free wall-clock time, still zone-free."""
    c = _c(wall_clock)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
