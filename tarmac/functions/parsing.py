"""Parsing of the text fields of delivered on-time records.

Every source field arrives as text.  A whole number is an optional sign and
decimal digits, possibly surrounded by spaces, tabs or line breaks; anything
else ('5.0', 'NA', '', '5 5', a value beyond 32 bits) is not a number and
becomes NULL rather than failing the job.  The rule is one regular expression
and one ``try_cast``, so it runs JVM-side in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with optional surrounding spaces, tabs and line breaks.
WHOLE_NUMBER_PATTERN = r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$"

# The text that marks a missing value in the source.
NA_MARKER = "NA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Parse text as a 32-bit integer, NULL where it is not a whole number.

    ``' 5 '``, ``'+5'`` and ``'0005'`` give 5; ``'5.0'``, ``'NA'``, ``''``,
    ``'5 5'``, ``'3000000000'`` and NULL give NULL.  No range check.
    """
    digits = F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1)
    return digits.try_cast("int")


def hhmm_hour(c: str | Column) -> Column:
    """Hour of an hhmm clock time, truncating toward zero.

    5 and 59 give 0, 1275 gives 12, 2400 gives 24 (not wrapped) and -150
    gives -1.  Text that is not a whole number gives NULL.
    """
    return (parse_int(c) / F.lit(100)).cast("int")


def is_na_marker(c: str | Column) -> Column:
    """True where the field is NULL or exactly the text 'NA'."""
    col = _col(c)
    return col.isNull() | (col == F.lit(NA_MARKER))


def received_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC; midnight belongs to the day it starts.

    Computed from the microseconds since the epoch, so the session time zone
    does not matter.
    """
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))
