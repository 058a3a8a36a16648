"""Cleaning current flight records into the typed table the delay model uses.

A record is kept when

1. ``Cancelled`` reads as the integer 0 ('0.00', 'NA' and NULL do not);
2. none of DepDelay, DepTime, TaxiOut, ArrDelay and CRSElapsedTime is NULL
   or exactly 'NA';
3. after typing, none of the thirteen output columns is NULL.

Eight fields become 32-bit integers, the two clock times become hours, and
the three codes stay exact text.  All of it is one projection and one
filter: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.columns import (
    CLEAN_COLUMNS,
    DROPPED_COLUMNS,
    HOUR_COLUMNS,
    INT_COLUMNS,
    KEPT_SOURCE_COLUMNS,
    NA_TESTED_COLUMNS,
)
from tarmac.functions.parsing import hhmm_hour, is_na_marker, parse_int

# Names of the cleaning outcomes, in the order the rules are tested.
RULE_CANCELLED = "cancelled"
RULE_MISSING = "missing_value"
RULE_UNPARSABLE = "unparsable"
RULE_KEPT = "kept"
RULES = (RULE_CANCELLED, RULE_MISSING, RULE_UNPARSABLE, RULE_KEPT)


def typed_columns() -> dict[str, Column]:
    """The thirteen clean columns as expressions over the source text."""
    out: dict[str, Column] = {}
    ints = dict((dst, src) for src, dst in INT_COLUMNS)
    for name in CLEAN_COLUMNS:
        if name in ints:
            out[name] = parse_int(ints[name])
        elif name in HOUR_COLUMNS:
            out[name] = hhmm_hour(name)
        else:
            out[name] = F.col(name)
    return out


def cast_int_columns(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """The eight numeric source columns as 32-bit integers, NULL when not whole numbers."""
    return df.select(key, *[parse_int(src).alias(dst) for src, dst in INT_COLUMNS])


def hhmm_to_hour(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """DepTime and CRSDepTime replaced by the hour of their hhmm clock time."""
    return df.select(key, *[hhmm_hour(c).alias(c) for c in HOUR_COLUMNS])


def not_cancelled(c: str = "Cancelled") -> Column:
    """True where the cancellation flag reads as the integer 0."""
    return F.coalesce(parse_int(c) == F.lit(0), F.lit(False))


def has_tested_values() -> Column:
    """True where none of the five tested fields is NULL or 'NA'."""
    missing = None
    for c in NA_TESTED_COLUMNS:
        missing = is_na_marker(c) if missing is None else (missing | is_na_marker(c))
    return ~missing


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Keep records whose cancellation flag reads as the number zero."""
    return df.where(not_cancelled())


def filter_na_sentinel(df: DataFrame) -> DataFrame:
    """Keep records with a value, not NULL or 'NA', in the five tested fields."""
    return df.where(has_tested_values())


def drop_columns(df: DataFrame) -> DataFrame:
    """Remove the sixteen source columns the delay model never uses."""
    return df.drop(*DROPPED_COLUMNS)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Keep records with no NULL among the thirteen kept source columns."""
    return drop_columns(df.dropna(how="any", subset=list(KEPT_SOURCE_COLUMNS)))


def delete_na_label(df: DataFrame, label: str = "ArrDelay") -> DataFrame:
    """Remove records whose label is exactly 'NA'; NULL labels stay."""
    return df.where(~F.col(label).eqNullSafe(F.lit("NA")))


def cleaning_rule(typed: dict[str, Column] | None = None) -> Column:
    """The first cleaning rule a record fails, or 'kept'."""
    typed = typed or typed_columns()
    any_null = None
    for expr in typed.values():
        any_null = expr.isNull() if any_null is None else (any_null | expr.isNull())
    return (F.when(~not_cancelled(), F.lit(RULE_CANCELLED))
             .when(~has_tested_values(), F.lit(RULE_MISSING))
             .when(any_null, F.lit(RULE_UNPARSABLE))
             .otherwise(F.lit(RULE_KEPT)))


def classify_records(df: DataFrame, key: str = "flight_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """Type every record and tag it with the first cleaning rule it fails."""
    typed = typed_columns()
    return df.select(key, *extra, *[e.alias(n) for n, e in typed.items()],
                     cleaning_rule(typed).alias("rule"))


def clean_flights(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """Current records to the thirteen typed columns, dropping failed records."""
    return (classify_records(df, key)
            .where(F.col("rule") == F.lit(RULE_KEPT))
            .select(key, *CLEAN_COLUMNS))


def cleaning_drop_report(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """Number of records removed by each rule, and the number kept.

    One global aggregation with a conditional count per rule, so there is
    no shuffle on a key, then the single row is unpivoted into four rows.
    Zero counts appear.
    """
    rule = cleaning_rule()
    counts = df.select(rule.alias("rule")).agg(
        *[F.count_if(F.col("rule") == F.lit(r)).alias(r) for r in RULES])
    stacked = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return counts.selectExpr(f"stack({len(RULES)}, {stacked}) AS (rule, records)")


def quarantine_records(df: DataFrame, key: str = "flight_id", version: str = "received_at") -> DataFrame:
    """Each record that cleaning removes, with the first rule it fails."""
    return (df.select(key, version, cleaning_rule().alias("rule"))
              .where(F.col("rule") != F.lit(RULE_KEPT)))


def with_received_date(df: DataFrame, version: str = "received_at", key: str = "flight_id") -> DataFrame:
    """Each record's calendar date of receipt, in UTC."""
    from tarmac.functions.parsing import received_date
    return df.select(key, version, received_date(version).alias("received_date"))


# DuckDB: the whole-number rule of parse_int on one text column.
def _duck_int(c: str) -> str:
    return (f"TRY_CAST(regexp_extract({c}, '^[ \\t\\r\\n]*([+-]?[0-9]+)[ \\t\\r\\n]*$', 1)"
            f" AS INTEGER)")


def _duck_hour(c: str) -> str:
    return f"CAST({_duck_int(c)} // 100 AS INTEGER)"


def _duck_typed(src_alias: str = "") -> str:
    p = src_alias
    parts = []
    ints = {dst: src for src, dst in INT_COLUMNS}
    for name in CLEAN_COLUMNS:
        if name in ints:
            parts.append(f"{_duck_int(p + ints[name])} AS {name}")
        elif name in HOUR_COLUMNS:
            parts.append(f"{_duck_hour(p + name)} AS {name}")
        else:
            parts.append(f"{p}{name} AS {name}")
    return ",\n       ".join(parts)


_NOT_CANCELLED_SQL = f"COALESCE({_duck_int('r.Cancelled')} = 0, FALSE)"
_TESTED_SQL = " AND ".join(f"(r.{c} IS NOT NULL AND r.{c} <> 'NA')" for c in NA_TESTED_COLUMNS)
_TYPED_NOT_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CLEAN_COLUMNS)

# DuckDB: the current records typed, with the cleaning rule they fail.
CLASSIFIED_RECORDS_SQL = f"""
SELECT r.flight_id, r.received_at,
       {_duck_typed("r.")},
       {_NOT_CANCELLED_SQL} AS _ok_cancel,
       COALESCE({_TESTED_SQL}, FALSE) AS _ok_tested
FROM current r
"""

# DuckDB: the clean flight table over the CTE ``current``.
CLEAN_FLIGHTS_SQL = f"""
SELECT flight_id, {", ".join(CLEAN_COLUMNS)}
FROM ({CLASSIFIED_RECORDS_SQL}) c
WHERE _ok_cancel AND _ok_tested AND {_TYPED_NOT_NULL_SQL}
"""

# DuckDB: the first failed rule of every current record.
RECORD_RULES_SQL = f"""
SELECT flight_id, received_at,
       CASE WHEN NOT _ok_cancel THEN 'cancelled'
            WHEN NOT _ok_tested THEN 'missing_value'
            WHEN NOT ({_TYPED_NOT_NULL_SQL}) THEN 'unparsable'
            ELSE 'kept' END AS rule
FROM ({CLASSIFIED_RECORDS_SQL}) c
"""
