"""Feed-line parsing against an independent line-by-line parser."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tarmac.columns import SOURCE_COLUMNS
from tarmac.sources.feed import header_check, ingest_feed, split_fields, strip_line_end


def _names(line):
    line = line[1:] if line.startswith("﻿") else line
    line = line[:-1] if line.endswith("\r") else line
    return [n.strip() for n in line.split(",")]


def _fields(text):
    parts, start, quotes = [], 0, 0
    for i, ch in enumerate(text):
        if ch == '"':
            quotes += 1
        elif ch == "," and quotes % 2 == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    out = []
    for p in parts:
        if len(p) >= 2 and p[0] == '"' and p[-1] == '"':
            p = p[1:-1].replace('""', '"')
        out.append(None if p == "" else p)
    return out


def reference_parse(rows):
    files, records, report = {}, {}, {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    lower_canon = [c.lower() for c in SOURCE_COLUMNS]
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = _names(lines[0]["line"])
        low = [h.lower() for h in header]
        pos = {c: low.index(c.lower()) if c.lower() in low else None for c in SOURCE_COLUMNS}
        missing = sorted(c for c in SOURCE_COLUMNS if pos[c] is None)
        unknown = [h for h in header if h.lower() not in lower_canon]
        kept = 0
        for r in lines[1:]:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if missing or text == "" or r["line"].startswith("#") or _names(r["line"]) == header:
                continue
            fields = _fields(text)
            if len(fields) != len(header):
                continue
            kept += 1
            records[r["line_id"]] = (r["file_name"], r["line_no"], *[fields[pos[c]] for c in SOURCE_COLUMNS])
        report[name] = (missing, unknown, len(lines), kept, len(lines) - kept - 1)
    return records, report


def _check(spark, folder):
    path = f"{folder}/feed_lines.parquet"
    expected_records, expected_report = reference_parse(pq.read_table(path).to_pylist())
    lines = spark.read.parquet(path)
    records, rejected, _ = ingest_feed(lines)
    got = {r[0]: tuple(r[1:]) for r in records.collect()}
    assert got == expected_records
    assert rejected.count() + len(got) == lines.count()
    report = {r.file_name: (list(r.missing), list(r.unknown), r.lines, r.records, r.rejected)
              for r in header_check(lines).collect()}
    assert report == expected_report


def test_feed_matches_line_parser(spark, data_dir):
    _check(spark, data_dir)


def test_odd_feed_matches_line_parser(spark, odd_dir):
    _check(spark, odd_dir)


def test_hand_made_lines(spark):
    # Invented feed lines made up for this test: a quoted code with a comma,
    # a doubled quote, a comment, a blank line, a repeated header and a short line.
    header = "﻿" + ",".join(reversed(SOURCE_COLUMNS)).replace("DayofMonth", "DayOfMonth") + "\r"
    values = {c: str(i) for i, c in enumerate(SOURCE_COLUMNS)}
    values["Origin"] = '"A,B"'
    values["Dest"] = '"Q""X"'
    values["TaxiIn"] = ""
    data = ",".join(values[c] for c in reversed(SOURCE_COLUMNS))
    lines = [header, data + "\r", "# note, with comma", "", header.lstrip("﻿"), "1,2,3"]
    df = spark.createDataFrame([(i + 1, "f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    records, rejected, _ = ingest_feed(df)
    rows = records.collect()
    assert len(rows) == 1
    assert rows[0].Origin == "A,B" and rows[0].Dest == 'Q"X' and rows[0].TaxiIn is None
    assert rows[0].Year == "0" and rows[0].DayofMonth == "2"
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {1: "header", 3: "comment", 4: "empty", 5: "repeated_header", 6: "field_count"}


def test_landed_in_one_pass_equals_parse(spark, odd_dir):
    import tempfile

    from tarmac.plans.feed import land_parsed_lines
    from tests.conftest import rows_of

    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records, rejected = land_parsed_lines(lines, f"{folder}/parsed")
    want_records, want_rejected, _ = ingest_feed(lines)
    assert records.columns == want_records.columns
    assert rows_of(records) == rows_of(want_records)
    assert rows_of(rejected) == rows_of(want_rejected)
    empty_records, empty_rejected = land_parsed_lines(lines.limit(0), f"{folder}/empty")
    assert empty_records.count() == 0 and empty_rejected.count() == 0


def test_fields_split_at_commas_outside_quotes(spark):
    # Made-up lines: many quoted fields, a stray quote in the last field, doubled quotes.
    lines = {",".join(['"a,b"'] * 10_000): ["a,b"] * 10_000, 'x,y,z"': ["x", "y", 'z"'],
             '"say ""hi"", you",,""': ['say "hi", you', None, None]}
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_fields(F.col("line")).alias("f"))
    assert {r.line: r.f for r in rows.collect()} == lines


def test_one_carriage_return_is_removed(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in rows.select(strip_line_end(F.col("line"))).collect()] == ["a\r", "a", "a"]
