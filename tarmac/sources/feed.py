"""Parsing delivered CSV feed lines into raw on-time records.

A feed table holds one row per text line of the delivered files.  Each file
names its own column order in its first line (the line with the smallest
``line_no``), so fields bind to columns through that file's header:

* header names are split at commas after removing a leading byte-order mark,
  a trailing carriage return and spaces around each name, and match the 29
  source columns ignoring case (``DayOfMonth`` is ``DayofMonth``);
* a file whose header lacks any source column yields no records;
* a data line loses a trailing carriage return and splits at commas outside
  double quotes; a quoted field loses its quotes and ``""`` inside stands
  for one quote; an empty field, quoted or not, is NULL;
* empty lines, ``#`` comments, repeated headers and lines whose field count
  differs from the header's are set aside with a reason.

Everything is built-in column expressions plus one aggregation per file and
one join of lines to their file's header.  The header table has one row per
file and is landed first, so the planner knows its size and chooses the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.columns import SOURCE_COLUMNS
from tarmac.operators.lookup import landed_lookup

# Stands for a comma between fields while a line is being split; no text holds this code point.
_FIELD_MARK = "\uFFFF"
_BOM = "﻿"

REASON_HEADER = "header"
REASON_BAD_HEADER = "header_incomplete"
REASON_EMPTY = "empty"
REASON_COMMENT = "comment"
REASON_REPEATED_HEADER = "repeated_header"
REASON_FIELD_COUNT = "field_count"
REASON_RECORD = "record"


def strip_line_end(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def header_names(line: Column) -> Column:
    """The cleaned-up list of names of a header line."""
    text = strip_line_end(F.regexp_replace(line, f"^{_BOM}", ""))
    return F.transform(F.split(text, ",", -1), lambda n: F.trim(n))


def split_fields(text: Column) -> Column:
    """Fields of a data line: commas outside quotes, quotes removed, empty as NULL.

    Quotes count from the left: cut at quotes, every second piece lies
    outside them, and only its commas separate fields.
    """
    pieces = F.transform(F.split(text, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_FIELD_MARK))).otherwise(piece))
    raw = F.split(F.array_join(pieces, '"'), _FIELD_MARK, -1)

    def unquote(f: Column) -> Column:
        quoted = f.rlike(r'(?s)^".*"$') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line number, names and the position of each source column.

    ``missing`` lists the absent source columns sorted by code point and
    ``unknown`` the header names that match none, in header order.
    """
    first = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("_header_line"))
    names = header_names(F.col("_header_line"))
    canon = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    canon_lower = F.array(*[F.lit(c.lower()) for c in SOURCE_COLUMNS])
    lower = F.transform(F.col("header_names"), lambda n: F.lower(n))
    positions = {f"_pos_{c}": F.array_position(lower, c.lower()).cast("int") for c in SOURCE_COLUMNS}
    return (first.withColumn("header_names", names)
                 .withColumns(positions)
                 .withColumn("missing", F.array_sort(F.filter(
                     canon, lambda c: ~F.array_contains(lower, F.lower(c)))))
                 .withColumn("unknown", F.filter(
                     F.col("header_names"), lambda n: ~F.array_contains(canon_lower, F.lower(n))))
                 .drop("_header_line"))


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with its file's header, its fields and the reason it is or is not a record."""
    text = strip_line_end(F.col("line"))
    joined = lines.join(landed_lookup(headers), "file_name", "inner")
    fields = split_fields(text)
    reason = (F.when(F.col("line_no") == F.col("header_no"), F.lit(REASON_HEADER))
               .when(F.size("missing") > 0, F.lit(REASON_BAD_HEADER))
               .when(text == F.lit(""), F.lit(REASON_EMPTY))
               .when(F.col("line").startswith("#"), F.lit(REASON_COMMENT))
               .when(header_names(F.col("line")) == F.col("header_names"), F.lit(REASON_REPEATED_HEADER))
               .when(F.size(F.col("_fields")) != F.size("header_names"), F.lit(REASON_FIELD_COUNT))
               .otherwise(F.lit(REASON_RECORD)))
    return joined.withColumn("_fields", fields).withColumn("reason", reason)


def bound_field(column: str) -> Column:
    """A source column of a classified line: the field at the column's header position."""
    return F.get(F.col("_fields"), F.col(f"_pos_{column}") - 1)


def bind_records(classified: DataFrame) -> DataFrame:
    """Record lines as raw on-time rows: fields bound to columns by header position."""
    return (classified.where(F.col("reason") == F.lit(REASON_RECORD))
                      .select("line_id", "file_name", "line_no", *[bound_field(c).alias(c) for c in SOURCE_COLUMNS]))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are not records, with the reason."""
    return (classified.where(F.col("reason") != F.lit(REASON_RECORD))
                      .select("line_id", "file_name", "line_no", "reason"))


def ingest_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, rejected lines, file headers) of a table of feed lines."""
    headers = file_headers(lines)
    classified = classify_lines(lines, headers)
    return bind_records(classified), rejected_lines(classified), headers


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: missing and unknown header names, line, record and rejected counts."""
    headers = file_headers(lines)
    classified = classify_lines(lines, headers)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == F.lit(REASON_RECORD)).alias("records"))
    return (headers.select("file_name", "missing", "unknown").join(counts, "file_name")
                   .select("file_name", "missing", "unknown", "lines", "records",
                           (F.col("lines") - F.col("records") - F.lit(1)).alias("rejected")))
