"""Estimates stay close to exact answers, and limits and feed cleaning to plain computations."""

import pytest

from tarmac.operators import history as hist
from tarmac.operators.cleaning import clean_flights
from tarmac.plans import feed, flights, history


def test_category_and_aircraft_estimates(spark, large_dir):
    exact = flights.category_cardinality_job(spark, large_dir).first().asDict()
    estimate = flights.approx_category_cardinality_job(spark, large_dir).first().asDict()
    assert estimate == {name: pytest.approx(n, rel=0.05) for name, n in exact.items()}
    aircraft = history.history_frame(spark, large_dir).select("TailNum").distinct().count()
    assert history.approx_distinct_aircraft_job(spark, large_dir).first().aircraft == pytest.approx(aircraft, rel=0.05)


def test_delay_quantiles_hold_their_rank(spark, large_dir):
    delays: dict[int, list[int]] = {}
    for hour, delay in flights.clean_frame(spark, large_dir).select("CRSDepTime", "ArrDelay").collect():
        delays.setdefault(hour, []).append(delay)
    rows = flights.approx_delay_quantiles_job(spark, large_dir).collect()
    assert {r.CRSDepTime for r in rows} == set(delays)
    for r in rows:
        values = delays[r.CRSDepTime]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below < upto
            assert below <= (share + 0.01) * len(values) and upto >= (share - 0.01) * len(values)


@pytest.mark.parametrize("n", [0, 1, 3, 4, 100])
def test_distinct_aircraft_of_the_first_rows(spark, n):
    rows = [(50, "b"), (-7, "a"), (2**40, "d"), (3, "a"), (4, "c"), (5, "c")]
    first = {tail for _, tail in sorted(rows)[:n]}
    table = spark.createDataFrame(rows, "flight_id long, TailNum string")
    assert hist.count_distinct_limited(table, n).first().aircraft == len(first)
    assert hist.count_distinct_limited(table.limit(0), n).first().aircraft == 0


def test_feed_records_are_cleaned_like_delivered_ones(spark, data_dir):
    records = feed.ingest_feed_files_job(spark, data_dir)
    cleaned = feed.clean_feed_records_job(spark, data_dir)
    assert cleaned.count() > 0
    assert cleaned.exceptAll(clean_flights(records, key="line_id")).isEmpty()
    assert cleaned.join(records, "line_id").where("Cancelled = '1'").isEmpty()
