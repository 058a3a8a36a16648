"""Quality of the aircraft tail numbers in current flight records.

History jobs group flights by exact tail number text, so a placeholder or
a mistyped registration forms an aircraft of its own.  This report sorts
every current record into the first of these classes it falls in, so such
values can be reviewed before the history is built:

* ``missing``: NULL, blank or the 'NA' marker;
* ``placeholder``: only zeros ('0', '000000') or the word UNKNOW / UNKNOWN;
* ``over_long``: longer than ``max_length`` characters;
* ``lower_case``: holds a lower-case letter;
* ``ok``: everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAIL = "TailNum"

# Tail number classes, in the order they are tested.
CLASSES = ("missing", "placeholder", "over_long", "lower_case", "ok")

# Placeholder words for an unknown aircraft, as written in the source.
PLACEHOLDER_WORDS = ("UNKNOW", "UNKNOWN")

# Registration marks are at most this long (ICAO marks run to 7 characters).
DEFAULT_MAX_LENGTH = 8


def tail_class(c: str | Column = TAIL, max_length: int = DEFAULT_MAX_LENGTH) -> Column:
    """The quality class of a tail number, as text."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col)
    return (F.when(col.isNull() | (trimmed == F.lit("")) | (col == F.lit("NA")), F.lit("missing"))
             .when(trimmed.rlike("^0+$") | trimmed.isin(*PLACEHOLDER_WORDS), F.lit("placeholder"))
             .when(F.char_length(col) > F.lit(max_length), F.lit("over_long"))
             .when(col.rlike("[a-z]"), F.lit("lower_case"))
             .otherwise(F.lit("ok")))


def tail_number_quality(current: DataFrame, max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """Records and distinct tail texts per quality class.

    One aggregation; the distinct counts are de-duplicated map-side, so the
    shuffle carries distinct (class, tail) pairs, not records.
    """
    return (current.select(tail_class(TAIL, max_length).alias("tail_class"), TAIL)
                   .groupBy("tail_class")
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.count_distinct(TAIL).alias("tails")))
