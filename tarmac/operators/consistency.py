"""Arithmetic that links the fields of one flight record.

Each rule is checked on the records in which all its fields are whole numbers.
A rule column is true where it holds, false where it is broken and NULL where
it could not be checked.  Sums are taken in 64 bits, so they never overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_int

CAUSES = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")
RULES = ("weekday", "elapsed", "delay", "causes", "departure")
_DAY = 24 * 60


def _number(c: str) -> Column:
    return parse_int(c).cast("long")


def gregorian_date(year: Column, month: Column, day: Column) -> Column:
    """The date of three numbers, NULL where there is no such day in the years 1 to 9999."""
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    length = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    real = year.between(1, 9999) & month.between(1, 12) & (day >= 1) & (day <= length)
    return F.make_date(*[F.when(real, part).cast("int") for part in (year, month, day)])


def clock_minutes(hhmm: Column) -> Column:
    """Minutes since midnight of an hhmm clock time from 0 to 2400, NULL where it is none."""
    return F.when(hhmm.between(0, 2400) & (hhmm % 100 < 60), F.floor(hhmm / 100) * 60 + hhmm % 100)


def rule_outcomes() -> dict[str, Column]:
    """One expression per rule over the source text columns."""
    n = {c: _number(c) for c in (
        "Year", "Month", "DayofMonth", "DayOfWeek", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "TaxiIn", "TaxiOut",
        "ArrDelay", "DepDelay", "DepTime", "CRSDepTime", *CAUSES)}
    date = gregorian_date(n["Year"], n["Month"], n["DayofMonth"])
    expected = F.pmod(clock_minutes(n["CRSDepTime"]) + n["DepDelay"], F.lit(_DAY))
    rules = {
        "weekday": (("Year", "Month", "DayofMonth", "DayOfWeek"), F.weekday(date) + 1 == n["DayOfWeek"]),
        "elapsed": (("ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"),
                    n["ActualElapsedTime"] == n["TaxiOut"] + n["AirTime"] + n["TaxiIn"]),
        "delay": (("ArrDelay", "DepDelay", "ActualElapsedTime", "CRSElapsedTime"),
                  n["ArrDelay"] - n["DepDelay"] == n["ActualElapsedTime"] - n["CRSElapsedTime"]),
        "causes": (("ArrDelay", *CAUSES), sum((n[c] for c in CAUSES[1:]), n[CAUSES[0]]) == n["ArrDelay"]),
        "departure": (("CRSDepTime", "DepDelay", "DepTime"), expected == clock_minutes(n["DepTime"]) % _DAY),
    }
    out = {}
    for name, (fields, holds) in rules.items():
        complete = n[fields[0]].isNotNull()
        for c in fields[1:]:
            complete = complete & n[c].isNotNull()
        out[name] = F.when(complete, F.coalesce(holds, F.lit(False)))
    return out


def judge_records(records: DataFrame, key: str = "flight_id") -> DataFrame:
    """The key of each record and the outcome of every rule."""
    return records.select(key, *[outcome.alias(rule) for rule, outcome in rule_outcomes().items()])


def broken_rules(judged: DataFrame, key: str = "flight_id") -> DataFrame:
    """(key, rule) of every rule that a record breaks."""
    broken = F.filter(F.array(*[F.when(~F.col(r), F.lit(r)) for r in RULES]), lambda rule: rule.isNotNull())
    return judged.select(key, F.explode(broken).alias("rule"))


def consistency_report(judged: DataFrame) -> DataFrame:
    """(rule, checked, failed) of every rule, also where nothing was checked."""
    counts = judged.agg(*[F.count(r).alias(f"{r}_checked") for r in RULES], *[F.count_if(~F.col(r)).alias(f"{r}_failed") for r in RULES])
    return counts.selectExpr(f"stack({len(RULES)}, " + ", ".join(f"'{r}', {r}_checked, {r}_failed" for r in RULES) + ") AS (rule, checked, failed)")
