"""Compare a Spark result with reference SQL run by DuckDB over the same raw extracts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("patients", "admissions", "icustays", "d_icd_diagnoses", "diagnoses_icd",
          "d_labitems", "d_labpanels", "labevents", "labspecimens", "noteevents")


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):  # a struct, by field order
        return _norm(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _sort_key(row):
    # Coarse float rounding only orders rows; equality is checked with a tolerance below.
    return tuple((0, "") if v is None else
                 (1, round(v, 3)) if isinstance(v, float) and not math.isnan(v) else
                 (2, repr(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(got_rows, want_rows):
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    if bad:
        exact_missing = Counter(want) - Counter(got)
        raise AssertionError(f"{len(bad)} rows differ, e.g. {bad[:3]}; missing e.g. {list(exact_missing)[:3]}")


def assert_matches_sql(df, sql: str, data_dir: str):
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(df.collect(), expected)
