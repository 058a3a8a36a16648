"""Connections between flights of one carrier, and those that late arrivals break.

Pairing every arrival with the departures of the next hours is a join on a
range of times.  Time is cut into spans as long as the range, so each arrival
looks into two spans only and the join runs on equal carrier, airport and span;
a busy hub is spread over its spans.  Flights with the same minute and delay
are counted before they are paired, which bounds the pairs of a span however
many flights there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_int
from tarmac.operators.consistency import clock_minutes, gregorian_date

SHORTEST_GAP = 30
LONGEST_GAP = 180
_DAY = 24 * 60
_NUMBERS = ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "ArrDelay")
_SPAN = LONGEST_GAP - SHORTEST_GAP + 1


def _computed_once(df: DataFrame, keep: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """``keep`` and the computed ``columns``, as values that later steps read.

    The planner repeats a plain computed column wherever a later filter or
    column names it.  Columns that a generator returns are computed once a row.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def scheduled_times(current: DataFrame) -> DataFrame:
    """Carrier, airports, scheduled minutes since 1970 (local time) and delays of the records that have them all.

    The scheduled arrival lies on the day that brings it closest to the
    scheduled departure plus the planned duration; the earlier one on a tie.
    """
    places = ["UniqueCarrier", "Origin", "Dest"]
    numbers = _computed_once(current, places, [parse_int(c).cast("long").alias(c) for c in _NUMBERS])
    date = gregorian_date(F.col("Year"), F.col("Month"), F.col("DayofMonth"))
    timed = _computed_once(numbers, places, [
        (F.unix_date(date) * F.lit(_DAY) + clock_minutes(F.col("CRSDepTime"))).alias("departs"),
        clock_minutes(F.col("CRSArrTime")).alias("clock"), F.col("CRSElapsedTime").alias("duration"),
        F.col("DepDelay").alias("dep_delay"), F.col("ArrDelay").alias("arr_delay")]).dropna()
    latest = F.col("departs") + F.col("duration") + _DAY // 2 - 1
    return timed.select("UniqueCarrier", "Origin", "Dest", "departs", "dep_delay", "arr_delay",
                        (latest - F.pmod(latest - F.col("clock"), F.lit(_DAY))).alias("arrives"))


def _connects(arrives: Column, departs: Column) -> Column:
    return (departs - arrives).between(SHORTEST_GAP, LONGEST_GAP)


def _misses(arrives: Column, departs: Column) -> Column:
    return departs + F.col("dep_delay") - arrives - F.col("arr_delay") < SHORTEST_GAP


def missed_connections(times: DataFrame) -> DataFrame:
    """(UniqueCarrier, airport, connections, missed, missed_share) from the rows of :func:`scheduled_times`.

    A connection is planned with 30 to 180 minutes between arrival and
    departure and missed when fewer than 30 are left.
    """
    place = ["UniqueCarrier", "airport"]
    arrives, departs = F.col("arrives"), F.col("departs")
    span = lambda minute: F.floor(minute / _SPAN)
    arrivals = times.groupBy("UniqueCarrier", F.col("Dest").alias("airport"), "arrives", "arr_delay").agg(
        F.count(F.lit(1)).alias("n_in")).withColumn(
        "span", F.explode(F.sequence(span(arrives + SHORTEST_GAP), span(arrives + LONGEST_GAP))))
    departures = times.groupBy("UniqueCarrier", F.col("Origin").alias("airport"), "departs", "dep_delay").agg(
        F.count(F.lit(1)).alias("n_out")).withColumn("span", span(departs))
    pairs = arrivals.join(departures, [*place, "span"]).where(_connects(arrives, departs)).select(
        *place, (F.col("n_in") * F.col("n_out")).alias("n"), _misses(arrives, departs).alias("missed"))
    # A round trip with an impossible duration can seem to connect to itself.
    itself = times.where((F.col("Origin") == F.col("Dest")) & _connects(arrives, departs)).select(
        "UniqueCarrier", F.col("Dest").alias("airport"), F.lit(-1).cast("long").alias("n"), _misses(arrives, departs).alias("missed"))
    return (pairs.unionByName(itself).groupBy(*place)
                 .agg(F.sum("n").alias("connections"), F.sum(F.when(F.col("missed"), F.col("n")).otherwise(0)).alias("missed"))
                 .where(F.col("connections") > 0)
                 .withColumn("missed_share", F.col("missed") / F.col("connections")))
