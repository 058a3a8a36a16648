"""Route and carrier profiles, tail number quality, turnarounds, cancellations and delay causes
on small built rows, each against a brute-force computation or hand-counted values."""

import datetime
import math
import random
import tempfile

from tarmac.operators.history import departure_minute, turnaround_delay_report, turnaround_history
from tarmac.operators.profiling import carrier_month_profile, delay_by_route
from tarmac.operators.quality import tail_class, tail_number_quality


def nearest_rank(values, q):
    ordered = sorted(values)
    rank = math.ceil(q * len(ordered) - 1e-9)
    return ordered[max(rank, 1) - 1]


def test_delay_by_route_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    # Invented routes: one very busy, one with a single flight, one with all delays equal.
    for origin, dest, n in (("AAA", "BBB", 2000), ("BBB", "AAA", 1), ("CCC", "AAA", 7), ("AAA", "CCC", 10)):
        for _ in range(n):
            delay = 5 if origin == "CCC" else rnd.randint(-40, 300)
            rows.append((origin, dest, delay))
    df = spark.createDataFrame(rows, "Origin string, Dest string, ArrDelay int")
    got = {(r.Origin, r.Dest): (r.flights, round(r.mean_arr_delay, 9), r.p90_arr_delay)
           for r in delay_by_route(df).collect()}
    expected = {}
    for o, d, _ in rows:
        vals = [v for oo, dd, v in rows if (oo, dd) == (o, d)]
        expected[(o, d)] = (len(vals), round(sum(vals) / len(vals), 9), nearest_rank(vals, 0.9))
    assert got == expected


def test_carrier_month_profile_on_time_share(spark):
    rows = [("C1", 1, 14), ("C1", 1, 15), ("C1", 1, -5), ("C1", 2, 100), ("C2", 1, 0)]
    df = spark.createDataFrame(rows, "UniqueCarrier string, Month int, ArrDelay int")
    got = {(r.UniqueCarrier, r.Month): (r.flights, r.mean_arr_delay, r.on_time_share)
           for r in carrier_month_profile(df).collect()}
    assert got == {("C1", 1): (3, 8.0, 2 / 3), ("C1", 2): (1, 100.0, 0.0), ("C2", 1): (1, 0.0, 1.0)}


def test_tail_classes(spark):
    # Tail numbers made up for the test, one per class and edge.
    cases = [(None, "missing"), ("", "missing"), ("  ", "missing"), ("NA", "missing"),
             ("0", "placeholder"), ("000000", "placeholder"), ("UNKNOW", "placeholder"),
             ("N0000AB", "ok"), ("n0000ab", "lower_case"), ("N0jwp,yjsm", "over_long"),
             ("N12345AB", "ok"), ("N12345ABC", "over_long"), ("00A0", "ok")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "TailNum string")
    got = [r.c for r in df.select(tail_class("TailNum").alias("c")).collect()]
    assert got == [c for _, c in cases]
    report = {r.tail_class: (r.records, r.tails) for r in tail_number_quality(df).collect()}
    assert report["missing"] == (4, 3)
    assert sum(v[0] for v in report.values()) == len(cases)


def brute_minute(y, m, d, t):
    if not (1 <= y <= 9999 and 0 <= t <= 2400 and t % 100 < 60):
        return None
    try:
        day = datetime.date(y, m, d)
    except ValueError:
        return None
    return (day - datetime.date(1970, 1, 1)).days * 1440 + (t // 100) * 60 + t % 100


def test_departure_minute_edges(spark):
    cases = [(2008, 1, 1, 0), (2008, 1, 1, 2400), (2008, 2, 29, 1230), (2007, 2, 29, 1230),
             (2008, 13, 1, 900), (2008, 1, 1, 1275), (2008, 1, 1, -5), (0, 1, 1, 100), (1969, 12, 31, 2359)]
    df = spark.createDataFrame(cases, "Year int, Month int, DayOfMonth int, DepTime int")
    got = [r.m for r in df.select(departure_minute().alias("m")).collect()]
    assert got == [brute_minute(*c) for c in cases]


def test_turnaround_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    key = 0
    # Invented history: a hot placeholder aircraft, a one-flight aircraft and an invalid date.
    for tail, n in (("0", 1500), ("N1", 30), ("N2", 1)):
        for _ in range(n):
            key += 1
            rows.append((key, tail, 2008, rnd.randint(1, 2), rnd.choice([1, 2, 30]),
                         rnd.choice([5, 600, 1230, 2400, 2359]), rnd.randint(-20, 120)))
    df = spark.createDataFrame(
        rows, "flight_id long, TailNum string, Year int, Month int, DayOfMonth int, DepTime int, ArrDelay int")
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stage"
    got = {r.flight_id: (r.gap_minutes, r.previous_ArrDelay)
           for r in turnaround_history(df, stage, blocks=8).collect()}
    expected = {}
    by_tail = {}
    for r in rows:
        by_tail.setdefault(r[1], []).append(r)
    for items in by_tail.values():
        items.sort(key=lambda r: (r[2], r[3], r[4], r[5], r[0]))
        prev = None
        for r in items:
            if prev is None:
                expected[r[0]] = (None, None)
            else:
                a, b = brute_minute(*r[2:6]), brute_minute(*prev[2:6])
                expected[r[0]] = (None if a is None or b is None else a - b, prev[6])
            prev = r
    assert got == expected
    report = {r.gap_band: r.flights for r in turnaround_delay_report(
        turnaround_history(df, stage + "2", blocks=8)).collect()}
    assert report["first_flight"] == 3
    assert sum(report.values()) == len(rows)


def test_cancellations_and_causes(spark):
    from tarmac.operators.disruptions import cancellation_report, delay_cause_breakdown

    # Invented records: flags and codes in awkward forms, cause fields with 'NA' and blanks.
    rows = [("C1", "1", "1", "A", "10", "0", "NA", None, "5"),
            ("C1", "1", " 1 ", " B", "NA", "NA", "NA", "NA", "NA"),
            ("C1", "1", "1.0", "C", "3", "", "2", "0", "0"),
            ("C1", "1", "0", None, None, None, None, None, None),
            ("C2", "2", "NA", "D", "0", "0", "0", "0", "0")]
    df = spark.createDataFrame(rows, "UniqueCarrier string, Month string, Cancelled string, CancellationCode string, "
                                     "CarrierDelay string, WeatherDelay string, NASDelay string, SecurityDelay string, "
                                     "LateAircraftDelay string")
    got = {(r.UniqueCarrier, r.Month): (r.flights, r.cancelled, r.carrier_cancellations, r.weather_cancellations,
                                        r.nas_cancellations, r.security_cancellations, r.cancelled_share)
           for r in cancellation_report(df).collect()}
    assert got == {("C1", 1): (4, 2, 1, 1, 0, 0, 0.5), ("C2", 2): (1, 0, 0, 0, 0, 0, 0.0)}
    causes = {r.UniqueCarrier: r for r in delay_cause_breakdown(df).collect()}
    c1 = causes["C1"]
    assert (c1.flights_with_cause, c1.CarrierDelay, c1.NASDelay, c1.LateAircraftDelay, c1.cause_minutes) == (2, 13, 2, 5, 20)
    assert c1.CarrierDelay_share == 13 / 20
    assert causes["C2"].cause_minutes == 0 and causes["C2"].CarrierDelay_share is None
