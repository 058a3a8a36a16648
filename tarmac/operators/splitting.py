"""Repeatable train/test split by row key.

A row's bucket is the first eight hex digits of MD5('<seed>:<key>') read as
an unsigned number, modulo 10000; buckets below ``weight * 10000`` train.
The split of a row depends on its key and the seed alone, never on the
other rows, the partitioning or the run, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 5149
DEFAULT_TRAIN_WEIGHT = 0.7
BUCKETS = 10_000
TRAIN = "train"
TEST = "test"


def split_bucket(key: str, seed: int = DEFAULT_SEED) -> Column:
    """The 0..9999 bucket of a row key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(BUCKETS)


def split_label(key: str, seed: int = DEFAULT_SEED, train_weight: float = DEFAULT_TRAIN_WEIGHT) -> Column:
    """'train' or 'test' for a row key."""
    cut = int(round(train_weight * BUCKETS))
    return F.when(split_bucket(key, seed) < F.lit(cut), F.lit(TRAIN)).otherwise(F.lit(TEST))


def with_split(df: DataFrame, key: str = "flight_id", seed: int = DEFAULT_SEED,
               train_weight: float = DEFAULT_TRAIN_WEIGHT, out: str = "split") -> DataFrame:
    """Add the split column."""
    return df.withColumn(out, split_label(key, seed, train_weight))


def split_sql(key: str, seed: int = DEFAULT_SEED, train_weight: float = DEFAULT_TRAIN_WEIGHT) -> str:
    """DuckDB: the same split as a CASE expression."""
    cut = int(round(train_weight * BUCKETS))
    return (f"CASE WHEN ('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % {BUCKETS} < {cut} "
            f"THEN 'train' ELSE 'test' END")
