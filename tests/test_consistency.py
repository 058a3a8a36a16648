"""Every rule that links a record's fields, with passing, failing and unreadable values."""

import pytest

from tarmac.columns import SOURCE_COLUMNS
from tarmac.operators.consistency import CAUSES, broken_rules, consistency_report, judge_records

# Made-up field values; what a case leaves out is NA.
CASES = {
    "weekday": [("2023 2 28 2", True), ("2024 2 29 4", True), ("1900 2 29 4", False), ("2023 4 31 1", False), ("2023 13 1 7", False),
                ("0 1 1 6", False), ("10000 1 1 6", False), ("9999 12 31 5", True), ("2023 1 1 1", False), ("2023 1 x 7", None)],
    "elapsed": [("100 10 80 10", True), ("100 10 80 11", False), ("2147483647 2147483647 2147483647 2147483647", False), ("NA 10 80 10", None)],
    "delay": [("5 3 102 100", True), ("-5 3 92 100", True), ("5 3 102 101", False), ("2147483647 -2147483648 0 0", False), ("5 3 1.0 9", None)],
    "causes": [("20 5 5 5 5 0", True), ("20 5 5 5 5 1", False), ("20 5 5 5 5 NA", None)],
    "departure": [("2350 20 10", True), ("10 -20 2350", True), ("2400 0 0", True), ("0 0 2400", True), ("0 2880 0", True), ("900 5 906", False),
                  ("960 5 1005", False), ("2401 0 1", False), ("-5 0 -5", False), ("900 5 ", None)],
}
FIELDS = {"weekday": ["Year", "Month", "DayofMonth", "DayOfWeek"], "elapsed": ["ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"],
          "delay": ["ArrDelay", "DepDelay", "ActualElapsedTime", "CRSElapsedTime"], "causes": ["ArrDelay", *CAUSES],
          "departure": ["CRSDepTime", "DepDelay", "DepTime"]}


@pytest.mark.parametrize("rule", CASES)
def test_rule(spark, rule):
    rows = [(i, *(dict(zip(FIELDS[rule], values.split(" "))).get(c, "NA") for c in SOURCE_COLUMNS)) for i, (values, _) in enumerate(CASES[rule])]
    judged = judge_records(spark.createDataFrame(rows, "flight_id long, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)))
    expected = [outcome for _, outcome in CASES[rule]]
    assert [r[rule] for r in judged.orderBy("flight_id").collect()] == expected
    report = {r.rule: (r.checked, r.failed) for r in consistency_report(judged).collect()}
    assert len(report) == 5 and report[rule] == (len(expected) - expected.count(None), expected.count(False))
    assert {r.flight_id for r in broken_rules(judged).where(f"rule = '{rule}'").collect()} == {i for i, ok in enumerate(expected) if ok is False}
