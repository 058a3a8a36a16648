"""Numbering rows and reading the previous value inside groups, without hot tasks.

``Window.partitionBy(group)`` sends every row of a group to one task.  When
one group holds a large share of all rows (a placeholder key such as an
aircraft registration ``0``), that task does most of the work alone.  This
operator splits every group across tasks instead:

1. range-partition all rows on (group, order...) and sort inside each
   partition, so a hot group spreads over many consecutive blocks;
2. give each row its block and place in the block and land the result as a
   table, which fixes the numbering and cuts the lineage;
3. number rows and take the previous value inside each (block, group) piece,
   a window whose partitions are at most one block;
4. summarise each piece in one small row (row count, last value) and carry
   offsets and the previous piece's last value across blocks with a window
   over that small table, which holds at most one row per block per group;
5. join the small table back on (block, group).

The result is exact: positions run 1..n per group with no gaps and the
previous value is that of the row just before in the global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sequence_within_groups(df: DataFrame, group: str, order: Sequence[str], value: str,
                           stage_path: str, blocks: int | None = None,
                           position: str = "position", previous: str = "previous_value") -> DataFrame:
    """Add the 1-based ``position`` of each row in its group and the ``previous`` value.

    ``order`` must make the order total inside a group (end it with a unique
    key).  ``stage_path`` is a folder this call owns; the ranged rows land
    there and are read back.  ``blocks`` is the number of range partitions,
    by default the session's shuffle partition count.
    """
    spark: SparkSession = df.sparkSession
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    ranged = (df.repartitionByRange(n_blocks, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_rid", F.monotonically_increasing_id()))
    ranged.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    staged = (staged.withColumn("_blk", F.shiftright("_rid", _ROW_BITS))
                    .withColumn("_loc", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))

    piece = Window.partitionBy("_blk", group).orderBy("_loc")
    rows = (staged.withColumn("_local", F.row_number().over(piece))
                  .withColumn("_prev_local", F.lag(value).over(piece)))

    summary = staged.groupBy("_blk", group).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(value, "_loc").alias("_last"))
    across = Window.partitionBy(group).orderBy("_blk")
    summary = summary.select(
        "_blk", group,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_piece"))

    joined = rows.join(summary, ["_blk", group], "inner")
    return (joined
            .withColumn(position, (F.col("_offset") + F.col("_local")).cast("long"))
            .withColumn(previous, F.when(F.col("_local") == 1, F.col("_prev_piece"))
                                   .otherwise(F.col("_prev_local")))
            .drop("_rid", "_blk", "_loc", "_local", "_prev_local", "_offset", "_prev_piece"))
