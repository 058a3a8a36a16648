"""Reading the delivered Parquet tables.

Readers select only the columns a job needs, so the Parquet scan prunes the
rest (``ReadSchema`` in the plan) and filters reach the scan as pushed
filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a delivered table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one delivered table, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered versions of the on-time flight records."""
    return read_table(spark, data_dir, "ontime_raw")


def read_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off messages of flights whose arrival is not yet reported."""
    return read_table(spark, data_dir, "departures")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the delivered CSV files."""
    return read_table(spark, data_dir, "feed_lines")
