"""CSV files with a header, read as text and used to train the delay model."""

import csv
import gzip

import pytest

from tarmac.columns import SOURCE_COLUMNS
from tarmac.operators.model import ForestSettings
from tarmac.plans.delay_model import csv_delay_model_job
from tarmac.plans.flights import clean_flights_job, latest_flight_records_job


def _write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow(["flight_id", *SOURCE_COLUMNS])
        writer.writerows(rows)


def test_model_trains_from_csv_with_a_chosen_split(spark, data_dir, tmp_path):
    records = latest_flight_records_job(spark, data_dir).select("flight_id", *SOURCE_COLUMNS).collect()
    _write(tmp_path / "flights.csv", records)
    row = csv_delay_model_job(spark, str(tmp_path), train_weight=0.8, settings=ForestSettings(num_trees=10, max_depth=5)).first()
    total = clean_flights_job(spark, data_dir).count()
    assert row.train_rows + row.test_rows == total
    assert 0.75 < row.train_rows / total < 0.85
    assert abs(row.rmse**2 - row.mse) < 1e-6 and row.r2 > 0
