"""Delay and category profiles of the clean flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR = "CRSDepTime"
LABEL = "ArrDelay"

# The hourly-mean SQL text the application runs over the ``flights`` view.
HOURLY_MEAN_QUERY_TEXT = (
    "select CRSDepTime as CRSDepTime_tmp , MEAN(ArrDelay) as MeanArrDelay "
    "from flights as Tmp GROUP BY CRSDepTime"
)


def group_mean(clean: DataFrame, key: str = HOUR, label: str = LABEL,
               out: str = "MeanArrDelay") -> DataFrame:
    """Mean label per distinct key value; partial aggregation runs before the shuffle."""
    return clean.groupBy(key).agg(F.avg(label).alias(out))


def sql_over_view(spark: SparkSession, clean: DataFrame, view: str = "flights",
                  query: str = HOURLY_MEAN_QUERY_TEXT) -> DataFrame:
    """Register ``clean`` as a temporary view and run SQL text over it."""
    clean.createOrReplaceTempView(view)
    return spark.sql(query)


def category_cardinality(clean: DataFrame) -> DataFrame:
    """Exact distinct carriers, origins, destinations and scheduled hours.

    Catalyst rewrites the four distinct counts into one expand-and-aggregate
    plan with map-side de-duplication, so the shuffle carries distinct
    values, not rows.
    """
    return clean.agg(
        F.count_distinct("UniqueCarrier").alias("carriers"),
        F.count_distinct("Origin").alias("origins"),
        F.count_distinct("Dest").alias("dests"),
        F.count_distinct(HOUR).alias("hours"))


def approx_category_cardinality(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the four category counts, one pass, no shuffle of values."""
    return clean.agg(
        F.approx_count_distinct("UniqueCarrier", rsd).alias("carriers"),
        F.approx_count_distinct("Origin", rsd).alias("origins"),
        F.approx_count_distinct("Dest", rsd).alias("dests"),
        F.approx_count_distinct(HOUR, rsd).alias("hours"))


def approx_delay_quantiles(clean: DataFrame, accuracy: int = 10_000,
                           key: str = HOUR, label: str = LABEL) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the label per hour.

    ``percentile_approx`` keeps a mergeable sketch per group, built map-side,
    so a busy hour does not concentrate rows in one task.  Its rank error is
    at most n / accuracy, and every answer is one of the group's values.
    """
    q = F.percentile_approx(label, [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy(key).agg(q.alias("_q"))
                 .select(key, *[F.col("_q")[i].cast("int").alias(n)
                                for i, n in enumerate(("p50", "p90", "p99"))]))


# A flight is on time when it arrives less than this many minutes late.
ON_TIME_MINUTES = 15


def delay_by_route(clean: DataFrame, label: str = LABEL, q: float = 0.9) -> DataFrame:
    """Flights, mean and exact ``q`` quantile of the label per (Origin, Dest) route.

    The quantile is the discrete one (``percentile_disc``): the smallest
    delay with at least a share ``q`` of the route's flights at or below
    it.  Its aggregation buffer is a count per distinct delay value, merged
    map-side before the shuffle, so a route holding a third of all flights
    costs one map of at most a few thousand delay values, never its rows.
    """
    pq = F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{label}`)")
    return (clean.groupBy("Origin", "Dest")
                 .agg(F.count(F.lit(1)).alias("flights"),
                      F.avg(label).alias("mean_arr_delay"),
                      pq.cast("int").alias("p90_arr_delay")))


def origin_hour_congestion(clean: DataFrame, q: float = 0.9) -> DataFrame:
    """Flights, mean and exact ``q`` quantile of departure delay per origin and scheduled hour.

    The same discrete quantile as :func:`delay_by_route`, over the delay at
    take-off, so hours in which an airport's departures queue stand out.
    """
    pq = F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY DepDelay)")
    return (clean.groupBy("Origin", HOUR)
                 .agg(F.count(F.lit(1)).alias("flights"),
                      F.avg("DepDelay").alias("mean_dep_delay"),
                      pq.cast("int").alias("p90_dep_delay")))


def carrier_month_profile(clean: DataFrame, label: str = LABEL,
                          on_time_minutes: int = ON_TIME_MINUTES) -> DataFrame:
    """Flights, mean arrival delay and on-time share per carrier and month."""
    on_time = F.when(F.col(label) < F.lit(on_time_minutes), F.lit(1.0)).otherwise(F.lit(0.0))
    return (clean.groupBy("UniqueCarrier", "Month")
                 .agg(F.count(F.lit(1)).alias("flights"),
                      F.avg(label).alias("mean_arr_delay"),
                      F.avg(on_time).alias("on_time_share")))
