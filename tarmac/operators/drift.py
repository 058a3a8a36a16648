"""How far the values of two tables differ, column by column.

Both tables are stacked into (column, value) pairs and counted in one
aggregation, so each is read once and only distinct values remain.  Categories
are compared by the total variation distance.  Numbers are compared by the
greatest difference between their running shares (Kolmogorov-Smirnov);
running totals are summed over buckets of ``BUCKET`` consecutive values first
and then inside each bucket, so no task sorts all values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4096


def value_counts_of_both(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, old, new): how many rows of each table hold each value, as text."""
    def stacked(df: DataFrame, side: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
        return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, value)", f"'{side}' AS side")

    both = stacked(old, "old").unionByName(stacked(new, "new"))
    return both.groupBy("column", "value").agg(*[F.count_if(F.col("side") == s).alias(s) for s in ("old", "new")])


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole)


def _running(counts: DataFrame) -> DataFrame:
    """Running totals ``old_to`` and ``new_to`` of each column's counts in the order of its numbers."""
    placed = counts.withColumn("number", F.col("value").cast("long")).withColumn("bucket", F.floor(F.col("number") / BUCKET))
    across = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("column", "bucket").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        "column", "bucket", *[F.coalesce(F.sum(s).over(across), F.lit(0)).alias(f"{s}_before") for s in ("old", "new")])
    inside = Window.partitionBy("column", "bucket").orderBy("number")
    return placed.join(before, ["column", "bucket"]).withColumns(
        {f"{s}_to": F.col(f"{s}_before") + F.sum(s).over(inside) for s in ("old", "new")})


def column_drift(counts: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """(column, new_rows, distance) from the counts of :func:`value_counts_of_both`.

    ``new_rows`` are the new table's rows with a category that the old table
    lacks, or with a number outside its range.  ``distance`` lies between 0 and
    1 and is NULL when either table is empty.  Every named column has a row.
    """
    totals = counts.groupBy("column").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("all_new"))
    shares = lambda old, new: F.abs(_share(F.col(old), F.col("old_rows")) - _share(F.col(new), F.col("all_new")))
    by_category = counts.where(F.col("column").isin(*categories)).join(totals, "column").groupBy("column").agg(
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("new_rows"), (F.sum(shares("old", "new")) / 2).alias("distance"))
    outside = (F.col("old_to") == 0) | ((F.col("old") == 0) & (F.col("old_to") == F.col("old_rows")))
    by_number = _running(counts.where(F.col("column").isin(*numbers))).join(totals, "column").groupBy("column").agg(
        F.sum(F.when(outside, F.col("new")).otherwise(0)).alias("new_rows"), F.max(shares("old_to", "new_to")).alias("distance"))
    names = counts.sparkSession.createDataFrame([(c,) for c in (*categories, *numbers)], "column string")
    return names.join(by_category.unionByName(by_number), "column", "left").select(
        "column", F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"), "distance")
