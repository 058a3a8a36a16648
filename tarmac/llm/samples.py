"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``doc_id``, so reruns agree.

    Labels are counted first; each gets the share of its rows that leads to
    the wanted number.  ``weight`` says how many rows a chosen row stands
    for.  Rows without label are left out; every label that occurs is used.
    """
    rows = rows.where(F.col(label).isNotNull())
    chances = rows.groupBy(F.col(label).alias("_label")).agg(F.least(F.lit(1.0), per_label / F.count(F.lit(1))).alias("_chance"))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(F.broadcast(chances), F.col(label) == F.col("_label")).where(place < F.col("_chance"))
                .select(*rows.columns, (1 / F.col("_chance")).alias("weight")))


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``weight`` of a sample of the documents that ``labels`` marks.

    The sample is drawn from identifiers alone.  It holds at most about
    ``per_label`` rows per label, which bounds what is broadcast to the scan.
    """
    chosen = labelled_sample(labels.select("doc_id", F.col(label).alias("label")), "label", per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
