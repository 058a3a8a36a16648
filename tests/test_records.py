"""Reducing record versions to the current one: which row stays, and what a task must hold for it."""

import pytest

from tarmac.operators.records import latest_records
from tarmac.plans import flights


def assert_dealt_before_sorting(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange")
    assert "Sort" in after and "Sort" not in before


@pytest.mark.parametrize("job", [flights.latest_flight_records_job, flights.delete_na_label_job, flights.filter_na_sentinel_job, flights.filter_not_cancelled_job])
def test_input_is_not_sorted_before_it_is_dealt_by_flight(spark, data_dir, job):
    assert_dealt_before_sorting(job(spark, data_dir))


def test_newest_version_stays_for_keys_of_several_columns(spark):
    rows = [("N1", 1, 5, "old"), ("N1", 1, 7, "new"), ("N1", 2, 3, "only"), (None, 1, 1, "old"), (None, 1, 2, "new")]
    found = latest_records(spark.createDataFrame(rows, "tail string, day int, version int, text string"), ["tail", "day"], "version")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([rows[1], rows[2], rows[4]], key=repr)
