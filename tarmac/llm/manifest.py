"""A Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs to it.

Rows are leaves.  Each group's leaves form a binary tree in a given order, and
the groups' roots form another one, whose root stands for the whole table.

* Leaves are numbered over range partitions, so no task holds a whole group.
* A tree grows in rounds of ``PART_LEVELS`` levels: a task hashes the nodes
  above one aligned run of ``2 ** PART_LEVELS`` nodes.
* Proofs are made per run of leaves, as in the Octopus multiproof: the run
  works out which nodes all its proofs together miss and it cannot derive
  itself, these few are fetched in one join, and the run derives the rest from
  its own leaves before it writes out one path per leaf.

A node is the SHA-256, in lowercase hex, of its children's hex digests.  A node
without sibling is hashed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.streams import groups_in_order
from tarmac.operators.sequence import sequence_within_groups
from tarmac.session import Stages, new_path

PART_LEVELS = 12

_NODE_SCHEMA = "tree long, size long, level int, place long, digest string, top boolean"
_COORDINATE_SCHEMA = "tree long, part long, level int, place long"
PATH_TYPE = "array<struct<before: string, after: string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; equal to the true root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the fewest nodes that the proofs of some leaves of a tree of ``size`` leaves need from outside."""
    level, known = 0, np.unique(places)
    while size > 1:
        siblings = known ^ 1
        yield level, siblings[(siblings < size) & ~np.isin(siblings, known)]
        level, known, size = level + 1, np.unique(known >> 1), (size + 1) // 2


def _parents(places: np.ndarray, digests: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes above sorted ``places``, which hold both children of each wherever the level has both."""
    above = np.unique(places >> 1)
    left = digests[np.searchsorted(places, 2 * above)]
    right = digests[np.minimum(np.searchsorted(places, 2 * above + 1), len(places) - 1)]
    right = np.where(2 * above + 1 < size, right, "")
    return above, np.array([hashlib.sha256((a + b).encode()).hexdigest() for a, b in zip(left, right)], object)


def _grow(base: int) -> Callable:
    """The nodes on the next ``PART_LEVELS`` levels above runs of nodes of level ``base``."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in groups_in_order(batches, ["tree", "part"]):
            tree, leaves = run.column("tree")[0].as_py(), run.column("size")[0].as_py()
            places, digests = run.column("place").to_numpy(), run.column("digest").to_pandas().to_numpy()
            size = -(-leaves >> base)
            for level in range(base + 1, base + PART_LEVELS + 1):
                if size == 1:
                    break
                places, digests = _parents(places, digests, size)
                size = (size + 1) // 2
                n = len(places)
                yield pa.RecordBatch.from_arrays([
                    pa.array([tree] * n, pa.int64()), pa.array([leaves] * n, pa.int64()), pa.array([level] * n, pa.int32()),
                    pa.array(places), pa.array(digests, pa.string()), pa.array([size == 1] * n)],
                    ["tree", "size", "level", "place", "digest", "top"])
    return grow


def _find_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in groups_in_order(batches, ["tree", "part"]):
        tree, part, size = (run.column(c)[0].as_py() for c in ("tree", "part", "size"))
        for level, places in missing_nodes(run.column("place").to_numpy(), size):
            n = len(places)
            yield pa.RecordBatch.from_arrays([
                pa.array([tree] * n, pa.int64()), pa.array([part] * n, pa.int64()), pa.array([level] * n, pa.int32()),
                pa.array(places)], ["tree", "part", "level", "place"])


def _write_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Derive the nodes of each run from its leaves and what was fetched; give every leaf its path."""
    for run in groups_in_order(batches, ["tree", "part"]):
        levels, places = run.column("level").to_numpy(), run.column("place").to_numpy()
        digests = run.column("digest").to_pandas().to_numpy()
        fetched = run.column("fetched").to_numpy()
        own = np.flatnonzero(~fetched)
        at, known, values = places[own], places[own], digests[own]
        size, level, before, after = run.column("size")[int(own[0])].as_py(), 0, [], []
        while size > 1:
            more = fetched & (levels == level)
            known, values = np.concatenate([known, places[more]]), np.concatenate([values, digests[more]])
            order = np.argsort(known)
            known, values = known[order], values[order]
            sibling = at ^ 1
            found = values[np.minimum(np.searchsorted(known, sibling), len(known) - 1)]
            found = np.where(sibling < size, found, "")
            before.append(np.where(at & 1 == 1, found, ""))
            after.append(np.where(at & 1 == 0, found, ""))
            own_above = np.unique(at >> 1)
            above, values = _parents(known, values, size)
            kept = np.isin(above, own_above)
            known, values, at = above[kept], values[kept], at >> 1
            size, level = (size + 1) // 2, level + 1
        steps = [pa.array(np.array(side, object).reshape(level, len(own)).T.ravel(), pa.string()) for side in (before, after)]
        offsets = pa.array(np.arange(len(own) + 1) * level, pa.int32())
        paths = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(steps, ["before", "after"])).cast(_PATH)
        leaves = run.take(pa.array(own)).combine_chunks()
        for batch in leaves.append_column("path", paths).select(["tree", "digest", "carried", "path"]).to_batches():
            yield batch


def _with_paths(leaves: DataFrame, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Paths of all leaves (``tree``, ``place``, ``digest``, ``carried``) to their tree's top, and the tops.

    Returns (tree, digest, carried, path) and (tree, top).
    """
    sizes = stages.land(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
    leaves = stages.land(leaves.join(sizes, "tree").withColumn("part", F.shiftright("place", PART_LEVELS)))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    nodes = [leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest", (F.col("size") == 1).alias("top"))]
    base = 0
    while largest > 1 << base:
        lower = nodes[-1].where((F.col("level") == base) & ~F.col("top")).withColumn("part", F.shiftright("place", PART_LEVELS))
        nodes.append(stages.land(lower.repartition("tree", "part").sortWithinPartitions("tree", "part", "place")
                                      .mapInArrow(_grow(base), _NODE_SCHEMA)))
        base += PART_LEVELS
    nodes = reduce(DataFrame.unionByName, nodes)

    runs = leaves.select("tree", "part", "size", "place").repartition("tree", "part").sortWithinPartitions("tree", "part", "place")
    missing = stages.land(runs.mapInArrow(_find_missing, _COORDINATE_SCHEMA))
    fetched = missing.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"]).withColumn("fetched", F.lit(True))
    rows = leaves.withColumns({"level": F.lit(0), "fetched": F.lit(False)}).unionByName(fetched, allowMissingColumns=True)
    schema = f"tree long, digest string, carried {leaves.schema['carried'].dataType.simpleString()}, path {PATH_TYPE}"
    paths = rows.repartition("tree", "part").sortWithinPartitions("tree", "part", "fetched", "place").mapInArrow(_write_paths, schema)
    return paths, nodes.where("top").select("tree", F.col("digest").alias("top"))


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their group."""
    placed = sequence_within_groups(rows, group, order, "digest", new_path(rows.sparkSession, "manifest"), position="place")
    return placed.drop("previous_value").withColumn("place", F.col("place") - 1)


def prove_rows(rows: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Build the manifest of ``rows`` and prove every row.

    ``leaf`` gives a row's digest (see :func:`row_digest`).  Leaves of each
    ``group`` value ascend by ``order``, nulls first; rows equal in it follow
    by digest.  Groups ascend as UTF-8 bytes, null first.  Returns ``order``,
    the columns of ``keep``, ``leaf``, ``subroot`` (its group's root),
    ``root`` and ``path``: one step per level up to the root with the digests
    before and after the node.  A table of one row is its own root with an
    empty path.  Repeated rows are leaves of their own.  An empty table gives
    an empty result.
    """
    stages = Stages(rows.sparkSession, "manifest")
    text = F.col(group).cast("string")
    carried = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in keep if c != order])
    leaves = stages.land(rows.select(F.coalesce(F.concat(F.lit("="), text), F.lit("")).alias("name"),
                                     F.col(order).alias("rank"), leaf.alias("digest"), carried.alias("carried"))
                             .withColumn("tree", F.xxhash64("name")))
    names = stages.land(leaves.select("tree", "name").distinct())
    paths, tops = _with_paths(_numbered(leaves.drop("name"), "tree", ["rank", "digest"]).drop("rank"), stages)

    crowns = names.join(tops, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("top").alias("digest"), "name",
                                             F.struct(F.col("tree").alias("below")).alias("carried"))
    upper, root = _with_paths(_numbered(crowns, "tree", ["name"]).drop("name"), stages)
    upper = stages.land(upper.join(root, "tree").select(
        F.col("carried.below").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("upper")))
    return paths.join(upper, "tree").select(
        "carried.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "upper").alias("path"))
