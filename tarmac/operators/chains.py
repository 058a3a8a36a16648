"""Chains of late flights: how far one aircraft's delay carries on.

A chain is a longest unbroken run of late flights of one aircraft.  Inside a
run, the position among all flights and the position among late flights grow
together, so their difference names the run.  Both positions come from the
skew-safe sequencing operator, and each chain is summed before it is moved: a
placeholder tail number with most of the flights stays spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.history import DELAY, KEY, TAIL
from tarmac.operators.sequence import sequence_within_groups


def late_chains(positioned: DataFrame, stage_path: str, blocks: int | None = None) -> DataFrame:
    """One row per chain of flights with an arrival delay above 0.

    ``positioned`` holds each flight's ``TailNum``, ``position`` in its
    aircraft's time order, ``ArrDelay`` and ``Origin``.  Returns the chain's
    aircraft, first and last flight, number of flights, total minutes of
    delay, and the origin and delay of its first flight.  ``stage_path`` is a
    folder this call owns.
    """
    late = positioned.where(F.col(DELAY) > 0).select(KEY, TAIL, "position", DELAY, "Origin")
    numbered = sequence_within_groups(late, TAIL, ["position"], DELAY, stage_path, blocks=blocks, position="late_position")
    first = F.min_by(F.struct(KEY, "Origin", DELAY), "position")
    chains = numbered.groupBy(TAIL, (F.col("position") - F.col("late_position")).alias("run")).agg(
        first.alias("first"), F.max_by(KEY, "position").alias("last_flight_id"),
        F.count(F.lit(1)).alias("flights"), F.sum(DELAY).alias("minutes"))
    return chains.select(TAIL, F.col(f"first.{KEY}").alias("first_flight_id"), "last_flight_id", "flights", "minutes",
                         "first.Origin", F.col(f"first.{DELAY}").cast("long").alias("first_minutes"))


def chain_origins(chains: DataFrame) -> DataFrame:
    """Per origin of the chains' first flights: chains, their flights and the delay at and after the start."""
    return chains.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("chains"), F.sum("flights").alias("late_flights"), F.max("flights").alias("longest"),
        F.sum("first_minutes").alias("first_minutes"), F.sum(F.col("minutes") - F.col("first_minutes")).alias("later_minutes"))
