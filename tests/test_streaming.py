"""Streams over shuffled, split input end equal to the batch jobs, and resume cleanly."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tarmac.operators import history as history_operators
from tarmac.plans import delay_model, feed, flights, history


def _split_copy(src: str, dst: str, parts: int, seed: int) -> None:
    table = pq.read_table(src)
    order = table.to_pandas().sample(frac=1.0, random_state=seed).index.to_numpy()
    shuffled = table.take(order)
    os.makedirs(dst)
    step = -(-shuffled.num_rows // parts)
    for i in range(parts):
        pq.write_table(shuffled.slice(i * step, step), os.path.join(dst, f"part-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def arrivals(odd_dir):
    return _arrivals(odd_dir)


def _arrivals(odd_dir):
    """A data folder whose tables arrive as several shuffled files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, name in enumerate(("ontime_raw", "departures", "feed_lines")):
        _split_copy(f"{odd_dir}/{name}.parquet", f"{folder}/{name}.parquet", parts=4, seed=11 + i)
    return folder


CASES = [
    ("stream_latest_records_job", flights.latest_flight_records_job),
    ("stream_clean_flights_job", flights.clean_flights_job),
    ("stream_hourly_mean_job", flights.group_mean_job),
    ("stream_delay_counts_job", history.value_counts_job),
    ("stream_previous_delay_job", history.previous_was_delayed_job),
    ("stream_ingest_feed_job", feed.ingest_feed_files_job),
]


def test_records_outside_the_history_keep_their_version(spark):
    columns = ["TailNum", "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "ArrDelay"]
    rows = [(1, 5, "N1", "2023", "1", "2", "1", "900", "7"), (2, 6, "N1", "2023", "1", "2", "1", "900", "NA"),
            (None, 7, "N1", "2023", "1", "2", "1", "900", "7")]
    records = spark.createDataFrame(rows, "flight_id long, received_at long, " + ", ".join(f"{c} string" for c in columns))
    found = history_operators.history_or_null(records, extra=("received_at",))
    assert [tuple(r) for r in found.collect()] == [(1, 5, "N1", 2023, 1, 2, 1, 900, 7), (2, 6, *[None] * 7), (None, 7, *[None] * 7)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()  # the records are read once
