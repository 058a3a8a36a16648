"""Cancellations and delay causes of the current flight records.

The clean flight table drops cancelled flights and never reads the delay
cause fields, so these reports work on the current records directly,
parsing each field with the same whole-number rule as cleaning.  A flight
counts as cancelled when its flag reads as 1.  Delay causes are filled only
for flights that arrived late; a cause field that is not a whole number
('NA', empty) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_int

# Cancellation codes of the source and the report column of each.
CANCELLATION_CODES = (("A", "carrier_cancellations"), ("B", "weather_cancellations"),
                      ("C", "nas_cancellations"), ("D", "security_cancellations"))

# Delay cause fields of the source, in the source order.
CAUSE_COLUMNS = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")


def cancellation_report(current: DataFrame) -> DataFrame:
    """Flights, cancellations, cancelled share and cancellations per code, per carrier and month."""
    cancelled = F.coalesce(parse_int("Cancelled") == F.lit(1), F.lit(False))
    code = F.trim(F.col("CancellationCode"))
    per_code = [F.count_if(cancelled & (code == F.lit(c))).alias(name) for c, name in CANCELLATION_CODES]
    return (current.select("UniqueCarrier", parse_int("Month").alias("Month"), "Cancelled", "CancellationCode")
                   .groupBy("UniqueCarrier", "Month")
                   .agg(F.count(F.lit(1)).alias("flights"),
                        F.count_if(cancelled).alias("cancelled"),
                        *per_code)
                   .withColumn("cancelled_share", F.col("cancelled") / F.col("flights")))


def delay_cause_breakdown(current: DataFrame) -> DataFrame:
    """Per carrier: flights with a cause, minutes per cause, their total and each cause's share.

    A share is NULL where a carrier has no cause minutes at all.
    """
    minutes = {c: parse_int(c).cast("long") for c in CAUSE_COLUMNS}
    any_cause = None
    for m in minutes.values():
        any_cause = m.isNotNull() if any_cause is None else (any_cause | m.isNotNull())
    sums = (current.groupBy("UniqueCarrier")
                   .agg(F.count_if(any_cause).alias("flights_with_cause"),
                        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(c) for c, m in minutes.items()]))
    total = None
    for c in CAUSE_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    shares = [F.try_divide(F.col(c).cast("double"), F.col("cause_minutes").cast("double")).alias(f"{c}_share")
              for c in CAUSE_COLUMNS]
    return (sums.withColumn("cause_minutes", total)
                .select("UniqueCarrier", "flights_with_cause", *CAUSE_COLUMNS, "cause_minutes", *shares))
