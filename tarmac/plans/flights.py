"""Jobs over the current flight records: reduction, cleaning and profiles.

Each job reads ``ontime_raw`` from the data folder, keeps the current version
of each flight (the one received last) and works from there.  The ``*_SQL``
constants state the same results in DuckDB SQL over the delivered tables and
serve as the jobs' test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.columns import DROPPED_COLUMNS, INT_COLUMNS, KEPT_SOURCE_COLUMNS, NA_TESTED_COLUMNS, SOURCE_COLUMNS
from tarmac.operators import adjustment, cleaning, connections, consistency, disruptions, maturity, profiling, quality
from tarmac.operators.evaluation import regression_metrics, regression_metrics_sql
from tarmac.operators.records import CURRENT_RECORDS_SQL, latest_records
from tarmac.plans.sqltext import int_sql, with_ctes
from tarmac.session import Stages, version_path
from tarmac.sources.tables import read_ontime

_ALL = ["flight_id", "received_at", *SOURCE_COLUMNS]
_AFTER_DROP = ["flight_id", "received_at", *[c for c in SOURCE_COLUMNS if c not in DROPPED_COLUMNS]]

# What carriers' delays are adjusted for.
DELAY_CONDITIONS = ("Origin", "Dest", "Month", "DayOfWeek", "CRSDepTime")


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every delivered flight."""
    return latest_records(read_ontime(spark, data_dir))


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flight table, computed (not landed)."""
    return cleaning.clean_flights(current_records(spark, data_dir))


# ---------------------------------------------------------------- jobs

def latest_flight_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records reduced to the current version of each flight."""
    return current_records(spark, data_dir).select(*_ALL)


def cast_int_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric fields of each current record as 32-bit integers."""
    return cleaning.cast_int_columns(current_records(spark, data_dir))


def hhmm_to_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure clock times of each current record as hours."""
    return cleaning.hhmm_to_hour(current_records(spark, data_dir))


def filter_not_cancelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of flights that were not cancelled."""
    return cleaning.filter_not_cancelled(current_records(spark, data_dir)).select(*_ALL)


def filter_na_sentinel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with a value in all five tested fields."""
    return cleaning.filter_na_sentinel(current_records(spark, data_dir)).select(*_ALL)


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records without the sixteen unused source columns."""
    return cleaning.drop_columns(current_records(spark, data_dir)).select(*_AFTER_DROP)


def drop_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with no NULL among the thirteen kept columns."""
    return cleaning.drop_null_rows(current_records(spark, data_dir)).select(*_AFTER_DROP)


def delete_na_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records whose arrival delay is not the 'NA' marker."""
    return cleaning.delete_na_label(current_records(spark, data_dir)).select(*_ALL)


def timestamp_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC calendar date on which each current record was received."""
    return cleaning.with_received_date(current_records(spark, data_dir))


def clean_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current records and land them as the ``clean_flights`` table.

    The table is replaced on every run.  It is written straight from the
    shuffle that picks the current versions, so its files are clustered by
    flight_id hash with no extra exchange.
    """
    path = version_path(spark, data_dir, "clean_flights")
    clean_frame(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def cleaning_drop_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current records each cleaning rule removes, and how many survive."""
    return cleaning.cleaning_drop_report(current_records(spark, data_dir))


def quarantine_bad_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every removed current record with its first failed rule as ``quarantine``."""
    path = version_path(spark, data_dir, "quarantine")
    cleaning.quarantine_records(current_records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per scheduled departure hour of the clean flights."""
    return profiling.group_mean(clean_frame(spark, data_dir))


def sql_over_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly-mean SQL text over the clean flights registered as ``flights``."""
    return profiling.sql_over_view(spark, clean_frame(spark, data_dir))


def category_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of carriers, origins, destinations and hours."""
    return profiling.category_cardinality(clean_frame(spark, data_dir))


def approx_category_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counts of carriers, origins, destinations and hours."""
    return profiling.approx_category_cardinality(clean_frame(spark, data_dir))


def approx_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay per scheduled hour."""
    return profiling.approx_delay_quantiles(clean_frame(spark, data_dir))


def baseline_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of predicting the arrival delay by the departure delay."""
    return regression_metrics(clean_frame(spark, data_dir), label="ArrDelay", prediction="DepDelay")


def delay_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean and 90th percentile of arrival delay per route of the clean flights."""
    return profiling.delay_by_route(clean_frame(spark, data_dir))


def origin_hour_congestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean and 90th percentile of departure delay per origin and scheduled hour."""
    return profiling.origin_hour_congestion(clean_frame(spark, data_dir))


def carrier_month_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and on-time share per carrier and month of the clean flights."""
    return profiling.carrier_month_profile(clean_frame(spark, data_dir))


def tail_number_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct tail numbers per tail number quality class."""
    return quality.tail_number_quality(current_records(spark, data_dir))


def cancellation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and their codes per carrier and month of the current records."""
    return disruptions.cancellation_report(current_records(spark, data_dir))


def delay_cause_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per cause and each cause's share, per carrier of the current records."""
    return disruptions.delay_cause_breakdown(current_records(spark, data_dir))


def record_consistency_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current records break the arithmetic that links their fields, per rule.

    Lands the records that fail as ``inconsistent_records`` (flight_id, rule).
    """
    judged = Stages(spark, "consistency").land(consistency.judge_records(current_records(spark, data_dir)))
    consistency.broken_rules(judged).write.parquet(version_path(spark, data_dir, "inconsistent_records"))
    return consistency.consistency_report(judged)


def label_maturity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after a flight its arrival delay is final, to decide how long to wait before training on it."""
    return maturity.label_maturity(read_ontime(spark, data_dir))


def missed_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned connections per carrier and airport, and those that passengers missed because of delays."""
    times = Stages(spark, "connections").land(connections.scheduled_times(current_records(spark, data_dir)))
    return connections.missed_connections(times)


def carrier_delay_adjusted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carriers' arrival delays as if all flew between the same airports, in the same months, weekdays and hours."""
    rows = adjustment.adjusted_means(clean_frame(spark, data_dir), "UniqueCarrier", DELAY_CONDITIONS, "ArrDelay")
    return spark.createDataFrame(rows, "UniqueCarrier string, flights long, mean_delay double, adjusted_delay double")


# ---------------------------------------------------------------- oracles

_CURRENT = [("current", CURRENT_RECORDS_SQL)]
_CLEAN = _CURRENT + [("clean", cleaning.CLEAN_FLIGHTS_SQL)]
_RULES = _CURRENT + [("rules", cleaning.RECORD_RULES_SQL)]
_ALL_SQL = ", ".join(_ALL)

LATEST_FLIGHT_RECORDS_SQL = with_ctes(_CURRENT, f"SELECT {_ALL_SQL} FROM current")

CAST_INT_COLUMNS_SQL = with_ctes(_CURRENT, "SELECT flight_id, " + ", ".join(
    f"{int_sql(src)} AS {dst}" for src, dst in INT_COLUMNS) + " FROM current")

HHMM_TO_HOUR_SQL = with_ctes(_CURRENT, "SELECT flight_id, " + ", ".join(
    f"CAST({int_sql(c)} // 100 AS INTEGER) AS {c}" for c in ("DepTime", "CRSDepTime")) + " FROM current")

FILTER_NOT_CANCELLED_SQL = with_ctes(_CURRENT, f"SELECT {_ALL_SQL} FROM current WHERE {int_sql('Cancelled')} = 0")

FILTER_NA_SENTINEL_SQL = with_ctes(_CURRENT, f"SELECT {_ALL_SQL} FROM current WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND {c} <> 'NA'" for c in NA_TESTED_COLUMNS))

DROP_COLUMNS_SQL = with_ctes(_CURRENT, f"SELECT {', '.join(_AFTER_DROP)} FROM current")

DROP_NULL_ROWS_SQL = with_ctes(_CURRENT, f"SELECT {', '.join(_AFTER_DROP)} FROM current WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in KEPT_SOURCE_COLUMNS))

DELETE_NA_LABEL_SQL = with_ctes(_CURRENT, f"SELECT {_ALL_SQL} FROM current WHERE ArrDelay IS DISTINCT FROM 'NA'")

TIMESTAMP_TO_DATE_SQL = with_ctes(_CURRENT, "SELECT flight_id, received_at, CAST(timezone('UTC', received_at) AS DATE) AS received_date FROM current")

CLEAN_FLIGHTS_SQL = with_ctes(_CLEAN, "SELECT * FROM clean")

CLEANING_DROP_REPORT_SQL = with_ctes(_RULES, """
SELECT r.rule, CAST(count(x.rule) AS BIGINT) AS records
FROM (VALUES ('cancelled'), ('missing_value'), ('unparsable'), ('kept')) r(rule)
LEFT JOIN rules x ON x.rule = r.rule
GROUP BY r.rule""")

QUARANTINE_BAD_RECORDS_SQL = with_ctes(_RULES, "SELECT flight_id, received_at, rule FROM rules WHERE rule <> 'kept'")

GROUP_MEAN_SQL = with_ctes(_CLEAN, "SELECT CRSDepTime, avg(ArrDelay) AS MeanArrDelay FROM clean GROUP BY CRSDepTime")

SQL_OVER_VIEW_SQL = with_ctes(_CLEAN, "SELECT CRSDepTime AS CRSDepTime_tmp, avg(ArrDelay) AS MeanArrDelay FROM clean GROUP BY CRSDepTime")

CATEGORY_CARDINALITY_SQL = with_ctes(_CLEAN, """
SELECT CAST(count(DISTINCT UniqueCarrier) AS BIGINT) AS carriers,
       CAST(count(DISTINCT Origin) AS BIGINT) AS origins,
       CAST(count(DISTINCT Dest) AS BIGINT) AS dests,
       CAST(count(DISTINCT CRSDepTime) AS BIGINT) AS hours
FROM clean""")

BASELINE_METRICS_SQL = with_ctes(_CLEAN, regression_metrics_sql("clean", "ArrDelay", "DepDelay"))

__all__ = [n for n in dir() if n.endswith("_job") or n.endswith("_SQL")]

# Nearest rank: the smallest delay whose row number reaches 90% of the route's flights.
DELAY_BY_ROUTE_SQL = with_ctes(_CLEAN, """
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights, avg(ArrDelay) AS mean_arr_delay,
       CAST(min(ArrDelay) FILTER (WHERE 10 * rn >= 9 * n) AS INTEGER) AS p90_arr_delay
FROM (SELECT Origin, Dest, ArrDelay,
             row_number() OVER (PARTITION BY Origin, Dest ORDER BY ArrDelay) AS rn,
             count(*) OVER (PARTITION BY Origin, Dest) AS n
      FROM clean) r
GROUP BY Origin, Dest""")

ORIGIN_HOUR_CONGESTION_SQL = with_ctes(_CLEAN, """
SELECT Origin, CRSDepTime, CAST(count(*) AS BIGINT) AS flights, avg(DepDelay) AS mean_dep_delay,
       CAST(min(DepDelay) FILTER (WHERE 10 * rn >= 9 * n) AS INTEGER) AS p90_dep_delay
FROM (SELECT Origin, CRSDepTime, DepDelay,
             row_number() OVER (PARTITION BY Origin, CRSDepTime ORDER BY DepDelay) AS rn,
             count(*) OVER (PARTITION BY Origin, CRSDepTime) AS n
      FROM clean) r
GROUP BY Origin, CRSDepTime""")

CARRIER_MONTH_PROFILE_SQL = with_ctes(_CLEAN, """
SELECT UniqueCarrier, Month, CAST(count(*) AS BIGINT) AS flights, avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END)::DOUBLE AS on_time_share
FROM clean GROUP BY UniqueCarrier, Month""")

TAIL_NUMBER_QUALITY_SQL = with_ctes(_CURRENT, """
SELECT tail_class, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT TailNum) AS BIGINT) AS tails
FROM (SELECT TailNum,
             CASE WHEN TailNum IS NULL OR trim(TailNum) = '' OR TailNum = 'NA' THEN 'missing'
                  WHEN regexp_matches(trim(TailNum), '^0+$') OR trim(TailNum) IN ('UNKNOW', 'UNKNOWN') THEN 'placeholder'
                  WHEN length(TailNum) > 8 THEN 'over_long'
                  WHEN regexp_matches(TailNum, '[a-z]') THEN 'lower_case'
                  ELSE 'ok' END AS tail_class
      FROM current) t
GROUP BY tail_class""")

CANCELLATION_REPORT_SQL = with_ctes(_CURRENT, f"""
SELECT UniqueCarrier, Month, flights, cancelled, carrier_cancellations, weather_cancellations,
       nas_cancellations, security_cancellations, CAST(cancelled AS DOUBLE) / flights AS cancelled_share
FROM (SELECT UniqueCarrier, {int_sql('Month')} AS Month, CAST(count(*) AS BIGINT) AS flights,
             CAST(count(*) FILTER (WHERE {int_sql('Cancelled')} = 1) AS BIGINT) AS cancelled,
             CAST(count(*) FILTER (WHERE {int_sql('Cancelled')} = 1 AND trim(CancellationCode) = 'A') AS BIGINT)
               AS carrier_cancellations,
             CAST(count(*) FILTER (WHERE {int_sql('Cancelled')} = 1 AND trim(CancellationCode) = 'B') AS BIGINT)
               AS weather_cancellations,
             CAST(count(*) FILTER (WHERE {int_sql('Cancelled')} = 1 AND trim(CancellationCode) = 'C') AS BIGINT)
               AS nas_cancellations,
             CAST(count(*) FILTER (WHERE {int_sql('Cancelled')} = 1 AND trim(CancellationCode) = 'D') AS BIGINT)
               AS security_cancellations
      FROM current GROUP BY UniqueCarrier, {int_sql('Month')}) t""")

_CAUSES = disruptions.CAUSE_COLUMNS
DELAY_CAUSE_BREAKDOWN_SQL = with_ctes(_CURRENT, "SELECT UniqueCarrier, flights_with_cause, "
    + ", ".join(_CAUSES) + ", cause_minutes, "
    + ", ".join(f"CAST({c} AS DOUBLE) / NULLIF(CAST(cause_minutes AS DOUBLE), 0) AS {c}_share" for c in _CAUSES)
    + " FROM (SELECT *, " + " + ".join(_CAUSES) + " AS cause_minutes FROM (SELECT UniqueCarrier, "
    + "CAST(count(*) FILTER (WHERE " + " OR ".join(f"{int_sql(c)} IS NOT NULL" for c in _CAUSES)
    + ") AS BIGINT) AS flights_with_cause, "
    + ", ".join(f"CAST(coalesce(sum({int_sql(c)}), 0) AS BIGINT) AS {c}" for c in _CAUSES)
    + " FROM current GROUP BY UniqueCarrier) s) t")


def _clock_sql(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 0 AND 2400 AND {c} % 100 < 60 THEN {c} // 100 * 60 + {c} % 100 END"


_CONSISTENCY_FIELDS = ("Year", "Month", "DayofMonth", "DayOfWeek", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "TaxiIn",
                       "TaxiOut", "ArrDelay", "DepDelay", "DepTime", "CRSDepTime", *consistency.CAUSES)
# Each rule is NULL where a field is missing; an impossible date or clock time breaks it.
RECORD_CONSISTENCY_REPORT_SQL = with_ctes(_CURRENT + [
    ("n", "SELECT " + ", ".join(f"CAST({int_sql(c)} AS BIGINT) AS {c}" for c in _CONSISTENCY_FIELDS) + " FROM current"),
    ("judged", f"""SELECT
  CASE WHEN Year + Month + DayofMonth + DayOfWeek IS NOT NULL THEN coalesce(Year BETWEEN 1 AND 9999 AND
    isodow(TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) = DayOfWeek, false) END AS weekday,
  ActualElapsedTime = TaxiOut + AirTime + TaxiIn AS elapsed,
  ArrDelay - DepDelay = ActualElapsedTime - CRSElapsedTime AS delay,
  {" + ".join(consistency.CAUSES)} = ArrDelay AS causes,
  CASE WHEN CRSDepTime + DepDelay + DepTime IS NOT NULL THEN coalesce(
    (({_clock_sql("CRSDepTime")} + DepDelay) % 1440 + 1440) % 1440 = ({_clock_sql("DepTime")}) % 1440, false) END AS departure
  FROM n""")], " UNION ALL ".join(
    f"SELECT '{r}' AS rule, count({r}) AS checked, count(*) FILTER (WHERE NOT {r}) AS failed FROM judged" for r in consistency.RULES))

LABEL_MATURITY_REPORT_SQL = with_ctes(_CLEAN + [
    ("dated", f"""SELECT flight_id, clean.ArrDelay AS final, {int_sql('Year')} AS y,
       TRY_CAST(printf('%04d-%02d-%02d', {int_sql('Year')}, {int_sql('current.Month')}, {int_sql('current.DayofMonth')}) AS DATE) AS flown
  FROM current JOIN clean USING (flight_id)"""),
    ("versions", f"""SELECT flight_id, flown, received_at, {int_sql('ArrDelay')} IS DISTINCT FROM final AS other
  FROM ontime_raw JOIN dated USING (flight_id) WHERE flown IS NOT NULL AND y BETWEEN 1 AND 9999"""),
    ("settled", """SELECT flight_id, min(epoch_us(received_at) - epoch_us(CAST(flown AS TIMESTAMP))) AS after
  FROM versions v WHERE NOT EXISTS (
    SELECT 1 FROM versions o WHERE o.flight_id = v.flight_id AND o.other AND o.received_at >= v.received_at) GROUP BY flight_id"""),
    ("days", "SELECT CAST(floor(after / 86400000000) AS INTEGER) AS days, count(*) AS flights FROM settled GROUP BY 1")], """
SELECT days, flights, sum(flights) OVER (ORDER BY days) / sum(flights) OVER () AS settled_share FROM days""")

_CONNECTION_FIELDS = ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "ArrDelay")
# A flight's arrival day is the one nearest to departure plus planned duration, picked from all days around it.
MISSED_CONNECTIONS_SQL = with_ctes(_CURRENT + [
    ("n", "SELECT flight_id, UniqueCarrier, Origin, Dest, " + ", ".join(f"CAST({int_sql(c)} AS BIGINT) AS {c}" for c in _CONNECTION_FIELDS)
     + " FROM current"),
    ("planned", f"""SELECT *, CRSElapsedTime + departs AS expected FROM (SELECT *, {_clock_sql("CRSArrTime")} AS clock,
    date_diff('day', DATE '1970-01-01', TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) * 1440
      + {_clock_sql("CRSDepTime")} AS departs FROM n WHERE Year BETWEEN 1 AND 9999) t"""),
    ("f", """SELECT flight_id, UniqueCarrier, Origin, Dest, departs, departs + DepDelay AS left_at, arrives, arrives + ArrDelay AS came_at
  FROM (SELECT *, arg_min(day * 1440 + clock, (abs(day * 1440 + clock - expected), day)) OVER (PARTITION BY flight_id) AS arrives,
               row_number() OVER (PARTITION BY flight_id) AS copy
        FROM (SELECT *, unnest([expected // 1440 - 2, expected // 1440 - 1, expected // 1440, expected // 1440 + 1]) AS day
              FROM planned WHERE expected + clock IS NOT NULL) d) a
  WHERE copy = 1 AND DepDelay + ArrDelay IS NOT NULL AND UniqueCarrier || Origin || Dest IS NOT NULL""")], f"""
SELECT UniqueCarrier, airport, connections, missed, CAST(missed AS DOUBLE) / connections AS missed_share
FROM (SELECT a.UniqueCarrier, a.Dest AS airport, count(*) AS connections,
             count(*) FILTER (WHERE b.left_at - a.came_at < {connections.SHORTEST_GAP}) AS missed
      FROM f a JOIN f b ON a.UniqueCarrier = b.UniqueCarrier AND a.Dest = b.Origin AND a.flight_id <> b.flight_id
       AND b.departs - a.arrives BETWEEN {connections.SHORTEST_GAP} AND {connections.LONGEST_GAP}
      GROUP BY ALL) t""")
