"""Jobs over the per-aircraft flight history.

The history is built from the current records (see
:func:`tarmac.operators.history.aircraft_history`) and landed as the
``aircraft_history`` table.  The ordered jobs (positions and previous
delays) go through the skew-safe sequencing operator, which stages its
ranged rows under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import chains
from tarmac.operators import history as hist
from tarmac.operators.quality import tail_class
from tarmac.operators.records import CURRENT_RECORDS_SQL
from tarmac.plans.flights import current_records
from tarmac.plans.sqltext import with_ctes
from tarmac.session import Stages, new_path, version_path

# The reference settings of the spot queries over the history.
DEFAULT_TOPK = 10
DEFAULT_LIMIT = 1
DEFAULT_DISTINCT_LIMIT = 100_000
DEFAULT_DELAY_VALUE = 2461


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-aircraft history, computed (not landed)."""
    return hist.aircraft_history(current_records(spark, data_dir))


def busiest_aircraft(history: DataFrame) -> Column:
    """Scalar subquery: the well-formed tail number with the most history rows (ties: smallest text).

    Used when a job is asked for "one aircraft" without naming it.
    Placeholders and garbage name no single aircraft and are left out.
    """
    top = (history.where(tail_class(hist.TAIL) == "ok").groupBy(hist.TAIL).agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.desc("_n"), F.asc(hist.TAIL)).limit(1).select(hist.TAIL))
    return top.scalar()


def _sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = new_path(spark, "history_sequence")
    return hist.sequenced_history(history_frame(spark, data_dir), stage)


def aircraft_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the per-aircraft history as the ``aircraft_history`` table."""
    path = version_path(spark, data_dir, "aircraft_history")
    history_frame(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def chronological_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's flights numbered in time order."""
    return hist.chronological_sort(_sequenced(spark, data_dir))


def previous_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight beside the arrival delay of its aircraft's previous flight."""
    return hist.previous_delay(_sequenced(spark, data_dir))


def previous_was_delayed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight flagged when its aircraft arrived late on the previous flight."""
    return hist.previous_was_delayed(previous_delay_job(spark, data_dir))


def delay_propagation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay after a late previous flight against after an on-time one."""
    return hist.delay_propagation(previous_was_delayed_job(spark, data_dir))


def filter_by_tail_job(spark: SparkSession, data_dir: str, tail: str | None = None) -> DataFrame:
    """History flights of one aircraft (by default the busiest one)."""
    history = history_frame(spark, data_dir)
    return hist.filter_by_tail(history, tail if tail is not None else busiest_aircraft(history))


def tail_history_topk_job(spark: SparkSession, data_dir: str, tail: str | None = None,
                          k: int = DEFAULT_TOPK) -> DataFrame:
    """The k earliest flights of one aircraft (by default the busiest one)."""
    history = history_frame(spark, data_dir)
    return hist.tail_history_topk(history, tail if tail is not None else busiest_aircraft(history), k)


def limit_rows_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_LIMIT) -> DataFrame:
    """The first n history rows in flight_id order."""
    return hist.limit_rows(history_frame(spark, data_dir), n)


def count_distinct_limited_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_DISTINCT_LIMIT) -> DataFrame:
    """Distinct aircraft among the first n history rows in flight_id order."""
    history = Stages(spark, "history").land(history_frame(spark, data_dir).select(hist.KEY, hist.TAIL))
    return hist.count_distinct_limited(history, n)


def approx_distinct_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct aircraft in the whole history."""
    return hist.approx_distinct_aircraft(history_frame(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History flights per arrival delay value."""
    return hist.value_counts(history_frame(spark, data_dir))


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arrival delay values of the history."""
    return hist.distinct_values(history_frame(spark, data_dir))


def value_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical probability of each arrival delay value."""
    return hist.value_probability(history_frame(spark, data_dir))


def left_join_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history flight with the probability of its own delay value."""
    return hist.left_join_probability(Stages(spark, "history").land(history_frame(spark, data_dir)))


def share_of_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delay value as a share of the total delay."""
    return hist.share_of_total(history_frame(spark, data_dir))


def global_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total arrival delay minutes over the history."""
    return hist.global_sum(history_frame(spark, data_dir))


def count_where_job(spark: SparkSession, data_dir: str, value: int = DEFAULT_DELAY_VALUE) -> DataFrame:
    """History flights with one given arrival delay."""
    return hist.count_where(history_frame(spark, data_dir), value)


def count_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of history rows."""
    return hist.count_all(history_frame(spark, data_dir))


def delay_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, probability and share of the total per arrival delay value."""
    return hist.delay_distribution(history_frame(spark, data_dir))


def _turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = new_path(spark, "turnaround_sequence")
    return hist.turnaround_history(history_frame(spark, data_dir), stage)


def aircraft_turnaround_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history flight with the minutes since its aircraft's previous departure
    and that flight's arrival delay."""
    return _turnaround(spark, data_dir)


def turnaround_delay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much arrival delay is carried to the next flight, by turnaround gap band."""
    return hist.turnaround_delay_report(_turnaround(spark, data_dir))


def delay_chain_origins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airports where chains of late flights by one aircraft begin, and how much delay follows from there.

    Lands the chains as the ``late_chains`` table.
    """
    flights = hist.aircraft_history(current_records(spark, data_dir), extra=("Origin",))
    positioned = hist.sequenced_history(flights, new_path(spark, "chain_positions"))
    path = version_path(spark, data_dir, "late_chains")
    chains.late_chains(positioned, new_path(spark, "chain_late_flights")).write.parquet(path)
    return chains.chain_origins(spark.read.parquet(path))


# ---------------------------------------------------------------- oracles

_INT_RE = "'^[ \\t\\r\\n]*([+-]?[0-9]+)[ \\t\\r\\n]*$'"


def _int_sql(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, {_INT_RE}, 1) AS INTEGER)"


# DuckDB: the per-aircraft history over the CTE ``current``.
HISTORY_SQL = f"""
SELECT * FROM (
  SELECT flight_id, TailNum, {_int_sql('Year')} AS Year, {_int_sql('Month')} AS Month,
         {_int_sql('DayofMonth')} AS DayOfMonth, {_int_sql('DayOfWeek')} AS DayOfWeek,
         {_int_sql('DepTime')} AS DepTime, {_int_sql('ArrDelay')} AS ArrDelay
  FROM current) h
WHERE TailNum IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND DayOfMonth IS NOT NULL
  AND DayOfWeek IS NOT NULL AND DepTime IS NOT NULL AND ArrDelay IS NOT NULL
"""

# DuckDB: history rows with position and previous delay in each aircraft's time order.
SEQUENCED_HISTORY_SQL = """
SELECT *,
       row_number() OVER w AS position,
       lag(ArrDelay) OVER w AS previous_ArrDelay
FROM history
WINDOW w AS (PARTITION BY TailNum ORDER BY Year, Month, DayOfMonth, DepTime, flight_id)
"""

# DuckDB: the busiest aircraft, most rows first and ties by text.
BUSIEST_SQL = """
SELECT TailNum FROM history
WHERE trim(TailNum) <> '' AND TailNum <> 'NA' AND length(TailNum) <= 8 AND NOT regexp_matches(TailNum, '[a-z]')
  AND NOT regexp_matches(trim(TailNum), '^0+$') AND trim(TailNum) NOT IN ('UNKNOW', 'UNKNOWN')
GROUP BY TailNum ORDER BY count(*) DESC, TailNum LIMIT 1"""

_H = [("current", CURRENT_RECORDS_SQL), ("history", HISTORY_SQL)]
_S = _H + [("seq", SEQUENCED_HISTORY_SQL)]

AIRCRAFT_HISTORY_SQL = with_ctes(_H, "SELECT * FROM history")
CHRONOLOGICAL_SORT_SQL = with_ctes(_S, "SELECT flight_id, TailNum, CAST(position AS BIGINT) AS position FROM seq")
PREVIOUS_DELAY_SQL = with_ctes(_S, "SELECT flight_id, TailNum, previous_ArrDelay, ArrDelay AS current_ArrDelay FROM seq")
PREVIOUS_WAS_DELAYED_SQL = with_ctes(_S, """
SELECT flight_id, TailNum, previous_ArrDelay, ArrDelay AS current_ArrDelay,
       CASE WHEN previous_ArrDelay > 0 THEN 1 ELSE 0 END AS previousWasDelayed
FROM seq""")
DELAY_PROPAGATION_SQL = with_ctes(_S, """
SELECT CASE WHEN previous_ArrDelay > 0 THEN 1 ELSE 0 END AS previousWasDelayed,
       CAST(count(*) AS BIGINT) AS flights, avg(ArrDelay) AS mean_arr_delay
FROM seq GROUP BY 1""")
FILTER_BY_TAIL_SQL = with_ctes(_H, f"""
SELECT flight_id, Year, Month, DayOfMonth, DayOfWeek, DepTime, ArrDelay
FROM history WHERE TailNum = ({BUSIEST_SQL})""")
TAIL_HISTORY_TOPK_SQL = with_ctes(_H, f"""
SELECT * FROM (
  SELECT flight_id, Year, Month, DayOfMonth, DayOfWeek, DepTime, ArrDelay,
         CAST(row_number() OVER (ORDER BY Year, Month, DayOfMonth, DepTime, flight_id) AS INTEGER) AS rank
  FROM history WHERE TailNum = ({BUSIEST_SQL})) t
WHERE rank <= {DEFAULT_TOPK}""")
LIMIT_ROWS_SQL = with_ctes(_H, f"SELECT * FROM history ORDER BY flight_id LIMIT {DEFAULT_LIMIT}")
COUNT_DISTINCT_LIMITED_SQL = with_ctes(_H, f"""
SELECT CAST(count(DISTINCT TailNum) AS BIGINT) AS aircraft
FROM (SELECT TailNum FROM history ORDER BY flight_id LIMIT {DEFAULT_DISTINCT_LIMIT}) t""")
VALUE_COUNTS_SQL = with_ctes(_H, "SELECT ArrDelay, CAST(count(*) AS BIGINT) AS TotalPerDelay FROM history GROUP BY ArrDelay")
DISTINCT_VALUES_SQL = with_ctes(_H, "SELECT DISTINCT ArrDelay FROM history")
VALUE_PROBABILITY_SQL = with_ctes(_H, """
SELECT ArrDelay, CAST(count(*) AS DOUBLE) / (SELECT count(ArrDelay) FROM history) AS Probability
FROM history WHERE ArrDelay IS NOT NULL GROUP BY ArrDelay""")
LEFT_JOIN_PROBABILITY_SQL = with_ctes(_H, """
SELECT h.flight_id, h.TailNum, h.ArrDelay, p.Probability
FROM history h LEFT JOIN (
  SELECT ArrDelay, CAST(count(*) AS DOUBLE) / (SELECT count(ArrDelay) FROM history) AS Probability
  FROM history WHERE ArrDelay IS NOT NULL GROUP BY ArrDelay) p ON h.ArrDelay = p.ArrDelay""")
SHARE_OF_TOTAL_SQL = with_ctes(_H, """
SELECT ArrDelay, CAST(ArrDelay AS DOUBLE) / NULLIF(CAST((SELECT sum(ArrDelay) FROM history) AS DOUBLE), 0) AS share
FROM (SELECT DISTINCT ArrDelay FROM history) d""")
GLOBAL_SUM_SQL = with_ctes(_H, "SELECT CAST(sum(ArrDelay) AS BIGINT) AS total FROM history")
COUNT_WHERE_SQL = with_ctes(_H, f"""
SELECT CAST({DEFAULT_DELAY_VALUE} AS INTEGER) AS ArrDelay, CAST(count(*) AS BIGINT) AS flights
FROM history WHERE ArrDelay = {DEFAULT_DELAY_VALUE}""")
COUNT_ALL_SQL = with_ctes(_H, "SELECT CAST(count(*) AS BIGINT) AS rows FROM history")
DELAY_DISTRIBUTION_SQL = with_ctes(_H, """
SELECT ArrDelay, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) AS DOUBLE) / (SELECT count(ArrDelay) FROM history) AS probability,
       CAST(ArrDelay AS DOUBLE) / NULLIF(CAST((SELECT sum(ArrDelay) FROM history) AS DOUBLE), 0) AS share
FROM history GROUP BY ArrDelay""")

# DuckDB: history flights with the gap since the aircraft's previous departure.
_TURNAROUND_SQL = """
SELECT flight_id, TailNum, CAST(dep_min - lag(dep_min) OVER w AS BIGINT) AS gap_minutes,
       lag(ArrDelay) OVER w AS previous_ArrDelay, ArrDelay
FROM (SELECT *,
             CASE WHEN Year BETWEEN 1 AND 9999 AND DepTime BETWEEN 0 AND 2400 AND DepTime % 100 < 60
                  THEN date_diff('day', DATE '1970-01-01', TRY(make_date(Year, Month, DayOfMonth))) * 1440
                       + (DepTime // 100) * 60 + DepTime % 100 END AS dep_min
      FROM history) h
WINDOW w AS (PARTITION BY TailNum ORDER BY Year, Month, DayOfMonth, DepTime, flight_id)
"""
_T = _H + [("turn", _TURNAROUND_SQL)]

AIRCRAFT_TURNAROUND_SQL = with_ctes(_T, "SELECT * FROM turn")
TURNAROUND_DELAY_REPORT_SQL = with_ctes(_T, """
SELECT CASE WHEN previous_ArrDelay IS NULL THEN 'first_flight'
            WHEN gap_minutes IS NULL THEN 'unknown_gap'
            WHEN gap_minutes < 60 THEN 'under_1h'
            WHEN gap_minutes < 120 THEN '1h_to_2h'
            WHEN gap_minutes < 240 THEN '2h_to_4h'
            WHEN gap_minutes < 480 THEN '4h_to_8h'
            ELSE '8h_or_more' END AS gap_band,
       CAST(count(*) AS BIGINT) AS flights,
       avg(previous_ArrDelay) AS mean_previous_arr_delay,
       avg(ArrDelay) AS mean_arr_delay,
       CAST(count(CASE WHEN previous_ArrDelay > 0 THEN 1 END) AS BIGINT) AS after_late_flights,
       avg(CASE WHEN previous_ArrDelay > 0 THEN CASE WHEN ArrDelay > 0 THEN 1.0 ELSE 0.0 END END)::DOUBLE
         AS late_after_late_share
FROM turn GROUP BY 1""")

DELAY_CHAIN_ORIGINS_SQL = with_ctes(_S + [
    ("runs", """SELECT *, position - row_number() OVER (PARTITION BY TailNum ORDER BY position) AS run FROM seq WHERE ArrDelay > 0"""),
    ("chains", """SELECT arg_min(flight_id, position) AS flight_id, count(*) AS flights, sum(ArrDelay) AS minutes,
       arg_min(ArrDelay, position) AS first_minutes FROM runs GROUP BY TailNum, run""")], """
SELECT Origin, count(*) AS chains, CAST(sum(flights) AS BIGINT) AS late_flights, max(flights) AS longest,
       CAST(sum(first_minutes) AS BIGINT) AS first_minutes, CAST(sum(minutes - first_minutes) AS BIGINT) AS later_minutes
FROM chains JOIN current USING (flight_id) GROUP BY Origin""")
