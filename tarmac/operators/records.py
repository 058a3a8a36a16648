"""Reducing delivered record versions to the current version of each flight.

A flight may be delivered several times: exact repeats and later corrections
share its ``flight_id``.  The current record is the version received last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "flight_id"
VERSION = "received_at"

# DuckDB: the current version of each flight, as a reusable CTE body.
CURRENT_RECORDS_SQL = """
SELECT * FROM ontime_raw
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC) = 1
"""


def latest_records(df: DataFrame, key: str | list[str] = KEY, version: str = VERSION) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so any one of them
    stands for all.  The rows are dealt by ``key`` before they are ranked:
    otherwise every task would first sort all rows of its piece of the input
    to drop repeats there, which takes memory in proportion to that piece and
    removes little.  A key holds only a handful of versions, so the shuffle
    is not skewed.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    keys = [key] if isinstance(key, str) else key
    return (df.repartition(*keys)
              .withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
