"""Planned and missed connections of made-up flights."""

import pytest

from tarmac.operators.connections import missed_connections, scheduled_times

FIELDS = "UniqueCarrier Origin Dest Year Month DayofMonth CRSDepTime CRSArrTime CRSElapsedTime DepDelay ArrDelay".split()


def flights(spark, *rows):
    return spark.createDataFrame([tuple(r.split()) for r in rows], ", ".join(f"{c} string" for c in FIELDS))


@pytest.mark.parametrize("row,minutes", [
    ("C A B 1970 1 1 2330 30 60 0 0", 1470),          # lands after midnight
    ("C A B 1970 1 2 30 2350 -40 0 0", 1430),         # a negative duration lands the day before
    ("C A B 1970 1 2 0 1200 0 0 0", 720),             # twelve hours either way: the earlier day
    ("C A B 1970 1 1 2400 2400 0 0 0", 1440),         # 2400 ends its day
])
def test_arrival_day_is_the_nearest(spark, row, minutes):
    assert scheduled_times(flights(spark, row)).first().arrives == minutes


def test_connections_at_the_limits_of_the_gap(spark):
    arrival = "C A HUB 2023 5 1 900 1000 60 0 {}"
    onward = "C HUB B 2023 5 1 {} 1500 120 {} 0"
    rows = [arrival.format(0), arrival.format(1), onward.format(1029, 0), onward.format(1030, 0), onward.format(1300, 0),
            onward.format(1301, 0), onward.format(1030, 5), "D HUB B 2023 5 1 1100 1500 120 0 0"]
    found = missed_connections(scheduled_times(flights(spark, *rows))).collect()
    # Three departures lie in the gap of both arrivals; one minute late breaks only the tightest.
    assert [tuple(r) for r in found] == [("C", "HUB", 6, 1, 1 / 6)]


def test_a_flight_does_not_connect_to_itself(spark):
    loop = "C A A 2023 5 1 1200 1100 -60 0 0"
    assert missed_connections(scheduled_times(flights(spark, loop))).count() == 0
    assert missed_connections(scheduled_times(flights(spark, loop, loop))).first().connections == 2


def test_incomplete_records_are_left_out(spark):
    bad = ["C A B 2023 2 29 900 1000 60 0 0", "C A B 2023 2 1 960 1000 60 0 0", "C A B 2023 2 1 900 1000 NA 0 0"]
    assert scheduled_times(flights(spark, *bad)).count() == 0


def test_every_field_is_parsed_once(spark):
    plan = scheduled_times(flights(spark, "C A B 2023 5 1 900 1000 60 0 0"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 8
