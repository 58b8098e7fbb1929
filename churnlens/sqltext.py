"""Plain SQL (DuckDB dialect) that states what several queries return.

The queries themselves run on Spark.  The SQL beside them is a second,
independent statement of the same rules, used by the tests to check the Spark
results on real tables.  These helpers only assemble that SQL text.
"""

from __future__ import annotations


def with_steps(steps: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body`` with steps given in dependency order."""
    seen: dict[str, str] = {}
    for name, sql in steps:
        seen.setdefault(name, sql)
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in seen.items())
    return f"WITH {ctes}\n{body}"


def trim_sql(c: str) -> str:
    return f"trim({c}, ' ')"


def date_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def datetime_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"CASE WHEN length({t}) = 10 THEN CAST({date_sql(c)} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"AND {date_sql(c)} IS NOT NULL "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
    )


def int_sql(c: str) -> str:
    t = trim_sql(c)
    return f"CASE WHEN regexp_full_match({t}, '-?\\d+') THEN TRY_CAST({t} AS INTEGER) END"


def bounded_int_sql(c: str, low: int = 0, high: int = 255) -> str:
    v = int_sql(c)
    return f"CAST(CASE WHEN ({v}) BETWEEN {low} AND {high} THEN ({v}) END AS SMALLINT)"


def flag_sql(c: str) -> str:
    t = f"lower({trim_sql(c)})"
    return f"CASE WHEN {t} IN ('1', 'true') THEN TRUE WHEN {t} IN ('0', 'false') THEN FALSE END"


def money_sql(c: str) -> str:
    t = trim_sql(c)
    digits = f"regexp_extract({t}, '^(-?\\d+(\\.\\d{{1,3}})?)', 1)"
    return (
        f"CASE WHEN regexp_full_match({t}, '-?\\d+(\\.\\d+)?') "
        f"THEN TRY_CAST(round(TRY_CAST({digits} AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END"
    )


def norm_sql(c: str) -> str:
    return f"lower({trim_sql(c)})"


def mdiff_sql(a: str, b: str) -> str:
    return f"CAST((year({b}) - year({a})) * 12 + month({b}) - month({a}) AS INTEGER)"


def date_key_sql(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


def month_start_sql(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"
