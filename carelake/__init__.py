"""carelake: Spark jobs that turn raw critical-care hospital extracts into analysis-ready tables.

The library is layered the way a lakehouse is:

* ``sources``   – reading raw extracts (Parquet, CSV) and catalog tables, writing tables.
* ``functions`` – column expressions: text-to-type parsing, stay length, age, code normalization.
* ``operators`` – reusable DataFrame -> DataFrame steps: renames, casts, de-duplication, joins,
  interval attribution, gap-based grouping, sampling, exact top-k pair counting.
* ``plans``     – the curated tables and reports built from those operators, plus the bronze
  and silver layer loads and the incremental maintenance jobs.
* ``streaming`` – Structured Streaming versions of the lab and admission feeds.

Every job is expressed with DataFrame built-ins so Catalyst can prune columns, push filters and
pick join strategies; Python runs inside tasks only where Spark has no built-in (model features).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
