"""Assembling DuckDB statements from named common table expressions."""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"


def int_sql(column: str) -> str:
    """A text column as a 32-bit integer, NULL where it is no whole number."""
    return f"TRY_CAST(regexp_extract({column}, '^[ \\t\\r\\n]*([+-]?[0-9]+)[ \\t\\r\\n]*$', 1) AS INTEGER)"
