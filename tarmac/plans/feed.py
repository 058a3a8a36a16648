"""Jobs over the delivered CSV feed lines.

The feed path mirrors the application's own entry point, which read one CSV
file and trained on every record in it: records parsed from the lines are
cleaned with the same rules as the current records, keyed by ``line_id``
(a flight delivered twice stays twice), and the delay forest is trained with
feature state fitted on all clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import SOURCE_COLUMNS
from tarmac.operators.cleaning import clean_flights
from tarmac.plans.delay_model import reference_fit_metrics
from tarmac.operators.model import DEFAULT_FOREST, ForestSettings
from tarmac.session import version_path
from tarmac.sources.feed import REASON_RECORD, bound_field, classify_lines, file_headers, header_check, ingest_feed
from tarmac.sources.tables import read_feed_lines

KEY = "line_id"


def _land(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def land_parsed_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines in one pass and land them partitioned by outcome.

    Records sit under ``reason=record`` with their 29 fields; every other
    line sits beside them under its own reason, with the fields NULL.  The
    lines are scanned, joined to their headers and written once; the two
    returned tables read back only their own folders (partition pruning).
    """
    classified = classify_lines(lines, file_headers(lines))
    is_record = F.col("reason") == F.lit(REASON_RECORD)
    fields = [F.when(is_record, bound_field(c)).alias(c) for c in SOURCE_COLUMNS]
    out = classified.select("line_id", "file_name", "line_no", *fields, "reason")
    out.write.partitionBy("reason").parquet(path)
    # The schema is given so that a feed with no lines reads back as empty tables.
    parsed = lines.sparkSession.read.schema(out.schema).parquet(path)
    records = parsed.where(F.col("reason") == F.lit(REASON_RECORD)).drop("reason")
    rejected = (parsed.where(F.col("reason") != F.lit(REASON_RECORD))
                      .select("line_id", "file_name", "line_no", "reason"))
    return records, rejected


def ingest_feed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed lines and land them as ``feed_parsed``; returns the records.

    The lines set aside (headers, comments, empty lines, wrong field counts,
    files with incomplete headers) stay in the same table under their reason.
    """
    records, _ = land_parsed_lines(read_feed_lines(spark, data_dir), version_path(spark, data_dir, "feed_parsed"))
    return records


def feed_header_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: header completeness and how many lines become records."""
    return header_check(read_feed_lines(spark, data_dir))


def clean_feed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records parsed from the feed, cleaned into the 13 typed columns, keyed by line."""
    records, _, _ = ingest_feed(read_feed_lines(spark, data_dir))
    return clean_flights(records, key=KEY)


def feed_to_metrics_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Feed lines to records, cleaning, features on all rows, forest and hold-out metrics."""
    records = ingest_feed_files_job(spark, data_dir)
    clean = _land(clean_flights(records, key=KEY), version_path(spark, data_dir, "feed_clean"))
    return reference_fit_metrics(spark, clean, KEY, version_path(spark, data_dir, "feed_predictions"), settings)
