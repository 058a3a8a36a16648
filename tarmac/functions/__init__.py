"""Column expressions shared by the operators; all stay inside Spark's codegen."""

from tarmac.functions.parsing import (
    hhmm_hour,
    is_na_marker,
    parse_int,
    received_date,
)

__all__ = ["hhmm_hour", "is_na_marker", "parse_int", "received_date"]
