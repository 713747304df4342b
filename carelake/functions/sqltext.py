"""DuckDB text snippets used to state expected results of jobs as reference SQL."""


def ts(col: str) -> str:
    """Wall-clock timestamp from accepted time text, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
            f"THEN try_cast({col} AS TIMESTAMP) END)")


def day(col: str) -> str:
    """Calendar day from accepted time text, else NULL."""
    return f"CAST({ts(col)} AS DATE)"


def stay(start: str, end: str) -> str:
    return f"CAST(date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE)) AS INTEGER)"


def age(born: str, at: str) -> str:
    return f"CAST(floor(date_diff('day', CAST({born} AS DATE), CAST({at} AS DATE)) / 365.25::DOUBLE) AS BIGINT)"


def code(col: str) -> str:
    return f"upper(trim({col}))"


def abnormal(col: str) -> str:
    return f"coalesce(lower(trim({col})) = 'abnormal', false)"
