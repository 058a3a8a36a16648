"""When a flight's arrival delay stops changing.

A flight is settled when the first version arrives after which every version
gives the delay of the current record.  All versions of a flight meet in one
window partition; a flight has only a handful of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_int
from tarmac.operators.cleaning import RULE_KEPT, classify_records
from tarmac.operators.consistency import gregorian_date
from tarmac.operators.records import KEY, VERSION, latest_records

_DAY_MICROS = 86_400_000_000


def settled_at(versions: DataFrame, label: str = "ArrDelay") -> DataFrame:
    """(flight_id, settled_at) of every flight; unreadable delays count as missing."""
    flight = Window.partitionBy(KEY)
    delays = versions.select(KEY, VERSION, F.struct(parse_int(label).alias("minutes")).alias("delay"))
    current = delays.withColumn("final", F.max_by("delay", VERSION).over(flight))
    other = F.when(~F.col("delay.minutes").eqNullSafe(F.col("final.minutes")), F.col(VERSION))
    return (current.withColumn("last_other", F.max(other).over(flight))
                   .where(F.col("last_other").isNull() | (F.col(VERSION) > F.col("last_other")))
                   .groupBy(KEY).agg(F.min(VERSION).alias("settled_at")))


def label_maturity(versions: DataFrame) -> DataFrame:
    """(days, flights, settled_share): how many clean flights settle so many days after their date in UTC.

    Flights without a real calendar date are left out.  ``settled_share`` is the
    share of flights settled by then.
    """
    date = gregorian_date(*[parse_int(c) for c in ("Year", "Month", "DayofMonth")])
    dated = classify_records(latest_records(versions).withColumn("flown", date), extra=("flown",)).where(
        (F.col("rule") == RULE_KEPT) & F.col("flown").isNotNull()).select(KEY, "flown")
    after = F.unix_micros("settled_at") - F.unix_date("flown").cast("long") * _DAY_MICROS
    days = dated.join(settled_at(versions), KEY).groupBy(F.floor(after / _DAY_MICROS).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("flights"))
    # One row per day that occurs, however many flights there are.
    so_far, all_days = Window.orderBy("days"), Window.partitionBy()
    return days.withColumn("settled_share", F.sum("flights").over(so_far) / F.sum("flights").over(all_days))
