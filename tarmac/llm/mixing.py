"""Mixing sources to target weights with nested hash-threshold histograms.

Every document has a fixed 60-bit hash.  A source takes its documents in hash
order until its budget of words is full, but nothing is sorted: words are
summed per source and hash bucket, the bucket in which the budget runs out is
found from the running totals, and only that bucket is divided again.  After
``LEVELS`` divisions the threshold is exact and a plain filter applies it.

A target above its source's size repeats documents: with a target of 2.3
times the size, every document is taken twice and those under the threshold a
third time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import Stages

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BITS = 12  # 4096 buckets a level, at most that many rows per source in a histogram
LEVELS = 5
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words of a text: runs of characters other than space, tab and line ends; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``_source`` and ``source_size``.

    Sources in code point order, a null source last, weigh ``weights``,
    repeating, and share the sum of all sizes.  A target stops at
    ``max_repeats`` times its source's size; what it leaves is shared by the
    others by weight, again and again until no target is above.  A source
    fills up when its size per unit of weight lies under the common level, so
    one running total over that order finds the level.
    """
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    fill = F.lit(float(max_repeats)) * F.col("source_size")
    rows = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    rows = rows.withColumn("_full_at", fill / F.col("_weight"))
    by_level = Window.orderBy("_full_at", F.col("_source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (rows
            .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum(fill).over(before), F.lit(0.0)))
            .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.col("_open")))
    # The first source that its share does not fill sets the level for itself and all after it.
    level = F.min(F.when(F.col("_full_at") >= F.col("_level"), F.struct("_full_at", "_level"))).over(everything)["_level"]
    return rows.withColumn("target", F.least(fill, F.coalesce(level, F.col("_full_at")) * F.col("_weight"))).select(
        "_source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per row of ``docs`` with the words that the mix takes of it.

    Reads ``doc_id``, ``text`` and ``source`` only.  Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` (both of the source), ``taken`` and
    ``repeats`` (how often the document is taken; ``taken`` = ``size`` x
    ``repeats``).  A source's taken words differ from its target by less than
    its document at the threshold.  Empty texts have size 0 and follow the
    same rule.  Rows that repeat an identifier share its hash and are taken
    together; rows with no identifier are told apart by their text.  Reruns
    agree, in any partitioning.  An empty table gives an empty result.
    """
    sized, edge = _thresholds(docs, weights, max_repeats)
    return (sized.join(edge, sized["_source"].eqNullSafe(edge["_s"]))
                 .withColumn("repeats", _repeats("size", max_repeats))
                 .select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("repeats")).alias("taken"), "repeats"))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The documents that ``mix_sources`` takes, with all their columns, ``taken`` and ``repeats``.

    Each is one row, however often it is taken.  Columns of ``docs`` that are
    called ``taken`` or ``repeats`` give way to those of the mix.
    """
    docs = docs.drop("taken", "repeats")
    edge = _thresholds(docs, weights, max_repeats)[1].select("_s", "_whole", "_budget", "_low")
    rows = docs.withColumns({"_size": count_words(F.col("text")), "_hash": _place()})
    return (rows.join(edge, rows["source"].eqNullSafe(edge["_s"]))
                .withColumn("repeats", _repeats("_size", max_repeats)).where("repeats > 0")
                .select(*docs.columns, (F.col("_size") * F.col("repeats")).alias("taken"), "repeats"))


def _place() -> Column:
    """Where a document stands in the order in which its source is taken."""
    return F.shiftrightunsigned(F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("text"), "text"))
                                 .otherwise(F.xxhash64(F.lit("mix"), "doc_id")), 64 - BITS * LEVELS)


def _repeats(size: str, max_repeats: float) -> Column:
    """How often a document is taken, from its source's threshold."""
    # The document at the threshold is taken when that brings the source nearer to its target.
    repeats = F.col("_whole") + F.when((F.col("_hash") < F.col("_low"))
                                       | ((F.col("_hash") == F.col("_low")) & (F.col(size) <= 2 * F.col("_budget"))), 1).otherwise(0)
    return F.least(repeats, F.lit(int(max_repeats))).cast("int")


def _thresholds(docs: DataFrame, weights: Sequence[float], max_repeats: float) -> tuple[DataFrame, DataFrame]:
    """Sizes and places of all documents, and up to which place each source is taken."""
    stages = Stages(docs.sparkSession, "mixing")
    bits = BITS * LEVELS
    sized = stages.land(docs.select("doc_id", F.col("source").alias("_source"),
                                    count_words(F.col("text")).alias("size"), _place().alias("_hash")))

    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    goals = source_targets(totals, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("_whole", whole.cast("long")).withColumn(
        "_budget", F.col("target") - F.col("_whole") * F.col("source_size"))
    # _low: first hash not taken yet, a whole bucket at the level reached so far.
    edge = stages.land(goals.withColumn("_low", F.lit(0).cast("long")))

    for level in range(1, LEVELS + 1):
        width = bits - BITS * level
        inside = sized.join(edge.select("_source", "_low", "_budget"), sized["_source"].eqNullSafe(edge["_source"])).where(
            F.shiftright("_hash", width + BITS) == F.shiftright("_low", width + BITS)).select(
            sized["_source"], F.shiftright("_hash", width).alias("_bucket"), "size", "_budget")
        buckets = inside.groupBy("_source", "_bucket", "_budget").agg(F.sum("size").alias("_words"))
        running = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket"))
        # Buckets that fit whole are taken; the next bucket that holds rows is the boundary.
        found = (buckets.withColumn("_upto", running)
                        .groupBy(F.col("_source").alias("_s"))
                        .agg(F.coalesce(F.max(F.when(F.col("_upto") <= F.col("_budget"), F.col("_upto"))), F.lit(0)).alias("_used"),
                             F.min(F.when(F.col("_upto") > F.col("_budget"), F.col("_bucket"))).alias("_next"),
                             F.max("_bucket").alias("_last")))
        edge = stages.land(edge.join(found, edge["_source"].eqNullSafe(found["_s"]), "left").select(
            "_source", "source_size", "target", "_whole",
            (F.col("_budget") - F.coalesce("_used", F.lit(0))).alias("_budget"),
            F.when(F.col("_last").isNull(), F.col("_low"))
             .otherwise(F.shiftleft(F.coalesce("_next", F.col("_last") + 1), width)).alias("_low")))

    return sized, edge.withColumnRenamed("_source", "_s")
