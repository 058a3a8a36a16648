"""Per-aircraft flight histories and the delay statistics computed over them.

The history keeps, for every current record with a tail number and parsable
date, departure clock time and arrival delay, the full hhmm departure time
(2400 stays 2400) so flights of one aircraft can be put in time order.
Tail numbers are exact text: placeholders such as ``0`` or ``UNKNOW`` form
aircraft of their own, which can be very large groups; the ordered
operators therefore go through :mod:`tarmac.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.columns import HISTORY_TIME_ORDER
from tarmac.functions.parsing import parse_int
from tarmac.operators.lookup import landed_lookup
from tarmac.operators.sequence import sequence_within_groups

TAIL = "TailNum"
DELAY = "ArrDelay"
KEY = "flight_id"
KEY_RANGES = 1 << 16  # ranges in which count_distinct_limited counts keys

_HISTORY_FIELDS = (
    ("Year", "Year"), ("Month", "Month"), ("DayofMonth", "DayOfMonth"),
    ("DayOfWeek", "DayOfWeek"), ("DepTime", "DepTime"), ("ArrDelay", "ArrDelay"),
)


def _typed_fields(current: DataFrame, key: str, extra: tuple[str, ...]) -> tuple[DataFrame, Column]:
    """Records with their history fields typed, and the condition that a record has them all."""
    typed = current.select(key, *extra, F.col(TAIL), *[parse_int(src).alias(dst) for src, dst in _HISTORY_FIELDS])
    ok = F.col(TAIL).isNotNull()
    for _, dst in _HISTORY_FIELDS:
        ok = ok & F.col(dst).isNotNull()
    return typed, ok


def aircraft_history(current: DataFrame, key: str = KEY, extra: tuple[str, ...] = ()) -> DataFrame:
    """History rows: records with a tail number whose date, time and delay parse; ``extra`` columns stay as they are."""
    typed, ok = _typed_fields(current, key, extra)
    return typed.where(ok)


def history_or_null(current: DataFrame, key: str = KEY, extra: tuple[str, ...] = ()) -> DataFrame:
    """All records, with the fields of :func:`aircraft_history`, which are null where a record does not enter the history."""
    typed, ok = _typed_fields(current, key, extra)
    enters = ok & F.col(key).isNotNull()
    return typed.select(key, *extra, *[F.when(enters, F.col(c)).alias(c) for c in (TAIL, *[dst for _, dst in _HISTORY_FIELDS])])


def in_history() -> F.Column:
    """True where a raw record enters the history: a tail number and parsable
    date, departure time and arrival delay (the rule of :func:`aircraft_history`)."""
    ok = F.col(TAIL).isNotNull()
    for src, _ in _HISTORY_FIELDS:
        ok = ok & parse_int(src).isNotNull()
    return ok


def sequenced_history(history: DataFrame, stage_path: str, blocks: int | None = None,
                      key: str = KEY) -> DataFrame:
    """History rows with their position in the aircraft's time order and the previous delay."""
    return sequence_within_groups(history, TAIL, [*HISTORY_TIME_ORDER, key], DELAY,
                                  stage_path, blocks=blocks, position="position",
                                  previous="previous_ArrDelay")


def chronological_sort(sequenced: DataFrame, key: str = KEY) -> DataFrame:
    """Each history flight with its 1-based position in its aircraft's time order."""
    return sequenced.select(key, TAIL, "position")


def previous_delay(sequenced: DataFrame, key: str = KEY) -> DataFrame:
    """Each history flight beside the arrival delay of the aircraft's previous flight."""
    return sequenced.select(key, TAIL, F.col("previous_ArrDelay").cast("int"),
                            F.col(DELAY).alias("current_ArrDelay"))


def previous_was_delayed(prev: DataFrame) -> DataFrame:
    """Flag 1 where the aircraft's previous flight arrived late (delay above 0)."""
    flag = F.when(F.col("previous_ArrDelay") > 0, F.lit(1)).otherwise(F.lit(0))
    return prev.withColumn("previousWasDelayed", flag.cast("int"))


def delay_propagation(flagged: DataFrame) -> DataFrame:
    """Flights and mean arrival delay, by whether the previous flight was late."""
    return (flagged.groupBy("previousWasDelayed")
                   .agg(F.count(F.lit(1)).alias("flights"),
                        F.avg("current_ArrDelay").alias("mean_arr_delay")))


def filter_by_tail(history: DataFrame, tail: str, key: str = KEY) -> DataFrame:
    """The history flights of one aircraft, matched exactly."""
    return (history.where(F.col(TAIL) == F.lit(tail))
                   .select(key, "Year", "Month", "DayOfMonth", "DayOfWeek", "DepTime", DELAY))


def tail_history_topk(history: DataFrame, tail: str, k: int = 10, key: str = KEY) -> DataFrame:
    """The k earliest history flights of one aircraft, ranked from 1.

    A sort with a limit is planned as a top-k (``TakeOrderedAndProject``):
    each task keeps its k best rows, so even a very large aircraft never
    moves more than k rows per task.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = [*HISTORY_TIME_ORDER, key]
    top = filter_by_tail(history, tail, key).orderBy(*order).limit(k)
    # The window below sees at most k rows.
    from pyspark.sql import Window
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def limit_rows(history: DataFrame, n: int = 1, key: str = KEY) -> DataFrame:
    """The n history rows with the smallest key."""
    if n < 0:
        raise ValueError("n must not be negative")
    return history.orderBy(key).limit(n)


def count_distinct_limited(history: DataFrame, n: int = 100_000, key: str = KEY) -> DataFrame:
    """Distinct aircraft among the first ``n`` history rows in ``key`` order.

    A sort with a limit sends up to ``n`` rows of every task to one task.  Rows
    are therefore counted per range of keys first, and only the ranges up to
    the one that holds the n-th row are sorted.  Reads ``history`` several
    times, so it should be a landed table.
    """
    bounds = history.agg(F.min(key).alias("low"), (F.max(key) + 1).alias("high"))
    place = F.width_bucket(F.col(key), bounds.select("low").scalar(), bounds.select("high").scalar(), F.lit(KEY_RANGES))
    ranges = history.groupBy(F.coalesce(place, F.lit(-1)).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    last = ranges.withColumn("_before", before).where(F.col("_before") < n).agg(F.max("_range")).scalar()
    first = history.where(F.coalesce(place, F.lit(-1)) <= last).select(key, TAIL).orderBy(key).limit(n)
    return first.agg(F.count_distinct(TAIL).alias("aircraft"))


def approx_distinct_aircraft(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct aircraft (HyperLogLog++, relative error ``rsd``)."""
    return history.agg(F.approx_count_distinct(TAIL, rsd).alias("aircraft"))


def value_counts(history: DataFrame) -> DataFrame:
    """Number of history flights per arrival delay value."""
    return history.groupBy(DELAY).agg(F.count(F.lit(1)).alias("TotalPerDelay"))


def distinct_values(history: DataFrame) -> DataFrame:
    """The distinct arrival delay values."""
    return history.select(DELAY).distinct()


def _counts(history: DataFrame) -> DataFrame:
    """Rows per delay value, partially counted in each task before the shuffle."""
    return history.groupBy(DELAY).agg(F.count(F.lit(1)).alias("_n"))


def _rows_with_delay(counts: DataFrame) -> F.Column:
    """Scalar subquery: the number of rows with a delay, summed from the per-value counts.

    Being built on the same counts, the subquery reuses their shuffle, so the
    history is scanned once.
    """
    return counts.where(F.col(DELAY).isNotNull()).agg(F.sum("_n")).scalar()


def _delay_total(counts: DataFrame) -> F.Column:
    """Scalar subquery: the sum of all arrival delays, as value times count over the counts."""
    return counts.agg(F.sum(F.col(DELAY).cast("long") * F.col("_n"))).scalar()


def value_probability(history: DataFrame) -> DataFrame:
    """Empirical probability of each non-NULL delay value.

    The divisor is an uncorrelated scalar subquery: Spark runs it once and
    uses its single value in every task, so no join or single-task window
    is needed.
    """
    counts = _counts(history)
    return (counts.where(F.col(DELAY).isNotNull())
                  .select(DELAY, (F.col("_n").cast("double") / _rows_with_delay(counts).cast("double"))
                          .alias("Probability")))


def left_join_probability(history: DataFrame, key: str = KEY) -> DataFrame:
    """Each history flight with the probability of its own delay value.

    The probability table has one row per delay value; it is broadcast when
    a size check bounds it, and otherwise joined by a shuffle in which
    adaptive execution splits skewed delay values.
    """
    probs = landed_lookup(value_probability(history))
    return history.select(key, TAIL, DELAY).join(probs, DELAY, "left").select(key, TAIL, DELAY, "Probability")


def share_of_total(history: DataFrame) -> DataFrame:
    """Each distinct delay value divided by the sum of all delays; NULL when the sum is 0."""
    counts = _counts(history)
    return counts.select(
        DELAY, F.try_divide(F.col(DELAY).cast("double"), _delay_total(counts).cast("double")).alias("share"))


def global_sum(history: DataFrame) -> DataFrame:
    """Total arrival delay minutes as a 64-bit integer."""
    return history.agg(F.sum(F.col(DELAY).cast("long")).alias("total"))


def count_where(history: DataFrame, value: int = 2461) -> DataFrame:
    """Number of history flights whose arrival delay equals ``value``."""
    return (history.where(F.col(DELAY) == F.lit(value))
                   .agg(F.count(F.lit(1)).alias("flights"))
                   .select(F.lit(value).cast("int").alias(DELAY), "flights"))


def count_all(history: DataFrame) -> DataFrame:
    """Number of history rows."""
    return history.agg(F.count(F.lit(1)).alias("rows"))


def delay_distribution(history: DataFrame) -> DataFrame:
    """Count, probability and share of the total per delay value, from one set of counts."""
    counts = _counts(history)
    return counts.select(
        DELAY, F.col("_n").alias("flights"),
        F.try_divide(F.col("_n").cast("double"), _rows_with_delay(counts).cast("double")).alias("probability"),
        F.try_divide(F.col(DELAY).cast("double"), _delay_total(counts).cast("double")).alias("share"))


MINUTES_PER_DAY = 1440


def departure_minute(year: str = "Year", month: str = "Month", day: str = "DayOfMonth",
                     hhmm: str = "DepTime") -> F.Column:
    """Minutes from 1970-01-01 00:00 to a local departure clock time (no zone).

    NULL when the date does not exist (year outside 1..9999, a 30th of
    February) or the clock time is not 0..2400 with minutes below 60.  2400
    is midnight at the end of the day.
    """
    y, m, d, t = F.col(year), F.col(month), F.col(day), F.col(hhmm)
    midnight = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    days = F.unix_date(F.to_date(midnight))
    clock_ok = (t >= 0) & (t <= 2400) & (t % 100 < 60)
    minute = days.cast("long") * MINUTES_PER_DAY + F.floor(t / 100) * 60 + t % 100
    return F.when(y.between(1, 9999) & clock_ok, minute).cast("long")


def turnaround_history(history: DataFrame, stage_path: str, blocks: int | None = None,
                       key: str = KEY) -> DataFrame:
    """Each history flight with the gap since its aircraft's previous departure.

    ``gap_minutes`` is NULL on an aircraft's first flight and where either
    departure has no valid date or clock time; ``previous_ArrDelay`` is the
    arrival delay of the previous flight.  Both come from one pass of the
    skew-safe sequencing operator, carrying delay and departure minute
    together as one struct.
    """
    carried = history.withColumn("_carry", F.struct(F.col(DELAY).alias("delay"),
                                                    departure_minute().alias("minute")))
    seq = sequence_within_groups(carried, TAIL, [*HISTORY_TIME_ORDER, key], "_carry",
                                 stage_path, blocks=blocks, position="position",
                                 previous="_prev")
    gap = F.col("_carry.minute") - F.col("_prev.minute")
    return seq.select(key, TAIL, gap.cast("long").alias("gap_minutes"),
                      F.col("_prev.delay").cast("int").alias("previous_ArrDelay"), DELAY)


# Gap bands of the turnaround report: label and upper bound in minutes (exclusive).
GAP_BANDS = (("under_1h", 60), ("1h_to_2h", 120), ("2h_to_4h", 240), ("4h_to_8h", 480))


def gap_band(gap: str = "gap_minutes", previous: str = "previous_ArrDelay") -> F.Column:
    """The band of a turnaround gap; 'first_flight' and 'unknown_gap' where there is none."""
    g = F.col(gap)
    band = F.when(F.col(previous).isNull(), F.lit("first_flight")).when(g.isNull(), F.lit("unknown_gap"))
    for label, upper in GAP_BANDS:
        band = band.when(g < upper, F.lit(label))
    return band.otherwise(F.lit("8h_or_more"))


def turnaround_delay_report(turnaround: DataFrame) -> DataFrame:
    """Per gap band: flights, mean previous and current arrival delay, and how often
    a late previous flight is followed by a late arrival (delay carried over)."""
    prev_late = F.col("previous_ArrDelay") > 0
    late_after_late = F.when(prev_late, F.when(F.col(DELAY) > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return (turnaround.groupBy(gap_band().alias("gap_band"))
                      .agg(F.count(F.lit(1)).alias("flights"),
                           F.avg("previous_ArrDelay").alias("mean_previous_arr_delay"),
                           F.avg(DELAY).alias("mean_arr_delay"),
                           F.count(F.when(prev_late, F.lit(1))).alias("after_late_flights"),
                           F.avg(late_after_late).alias("late_after_late_share")))
