"""Exact duplicates by a tree merge of sorted digest runs.

Each partition first reduces its own rows to one sorted run of digests.  The
runs are then merged in rounds: a round brings up to ``FAN_IN`` neighbouring
runs of a digest range together, sorts them and keeps, per text, the
identifier that wins and the number of rows.  A digest held by a third of all
rows therefore arrives at any task at most ``FAN_IN`` times per round,
whatever its number of copies.

Texts count as equal when SHA-256, a second 64-bit hash and the length in
bytes all agree; every level of the merge compares all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 16
ROUNDS = 2
_TEXT_KEY = ["_sha256", "_xxhash64", "_bytes"]


def text_key(text: Column) -> list[Column]:
    """The three columns that identify a text; a missing text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return [F.sha2(whole, 256).alias("_sha256"), F.xxhash64(whole).alias("_xxhash64"),
            F.octet_length(whole).alias("_bytes")]


def merge_runs(runs: DataFrame, keep: str = "largest") -> DataFrame:
    """Merge per-partition runs to one row per text: its key, ``keep_id`` and ``group_size``.

    ``runs`` has the text key and ``doc_id``.  ``keep`` is ``largest`` or
    ``smallest``.  Null identifiers are counted but win only when a text has
    no other.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    pick = F.max if keep == "largest" else F.min
    runs = runs.withColumn("_run", F.spark_partition_id() % (FAN_IN ** ROUNDS))
    merged = runs.groupBy("_run", *_TEXT_KEY).agg(
        pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    for _ in range(ROUNDS):
        merged = (merged.withColumn("_run", F.floor(F.col("_run") / FAN_IN))
                        .repartition("_run", *_TEXT_KEY)
                        .sortWithinPartitions("_run", *_TEXT_KEY)
                        .groupBy("_run", *_TEXT_KEY)
                        .agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return merged.drop("_run")


def find_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per row of ``docs`` with its group of identical texts.

    Reads ``doc_id`` and ``text`` only; other columns may have any name.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` (``doc_id =
    keep_id``) and ``text_sha256``.  A null text is the empty text.  A row that
    repeats an identifier and its text is a copy like any other, so each
    repeat of the winning row is marked as kept.  A row without identifier is
    kept only when its whole group has none.  An empty table gives an empty
    result.
    """
    rows = docs.select("doc_id", *text_key(F.col("text")))
    copies = merge_runs(rows, keep).where("group_size > 1")
    joined = rows.join(copies, _TEXT_KEY, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("_sha256").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row per text: the one whose identifier wins.

    Of rows that repeat both identifier and text, one stays.  All columns and
    their names stay as they are.
    """
    gone = find_exact_copies(docs, keep).where("NOT kept").select(
        F.col("doc_id").alias("_gone_id"), F.col("text_sha256").alias("_gone_sha")).distinct()
    keyed = docs.withColumn("_kept_sha", F.sha2(F.coalesce("text", F.lit("")), 256))
    left = keyed.join(gone, keyed["doc_id"].eqNullSafe(gone["_gone_id"])
                      & (keyed["_kept_sha"] == gone["_gone_sha"]), "left_anti")
    return left.dropDuplicates(["doc_id", "_kept_sha"]).drop("_kept_sha")
