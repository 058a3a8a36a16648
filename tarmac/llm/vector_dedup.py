"""Near duplicates among embedding vectors, found with a forest of random-projection trees.

1. Vectors with the same components are one node from here on.
2. Each of ``TREES`` trees splits all nodes again and again: along a random
   direction, at a random place near the middle.  Nodes close to the cut go to
   both sides (spill), so that near vectors rarely part.  A round grows every
   open leaf by ``LEVELS`` levels: the cuts are fitted on about
   ``SAMPLE`` of its nodes, then all its nodes are sent down.  Rounds go on
   until leaves hold at most ``LEAF`` nodes or are too dense to be split, so
   the depth follows the number of vectors.
3. Inside a leaf all pairs are compared by cosine in double precision, in
   blocks of ``LEAF`` x ``LEAF`` nodes.  A pair that shares several leaves
   counts in the one with the smallest key only.  A block returns how many
   vectors each node is linked to and no more links than connect its nodes.
4. Components of these links give each vector its group.

A pair with a cosine of just 0.9 parts in about 3 % of a tree's levels and must
part in every tree to be missed; closer pairs part less often.  A dense ball of
n different vectors costs n * n / 2 comparisons, which counting its links needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tarmac.llm.components import connected_components
from tarmac.llm.near_dedup import spanning_links
from tarmac.llm.streams import groups_in_order
from tarmac.llm.words import mix
from tarmac.session import Stages

MIN_COSINE = 0.9
TREES = 5
LEVELS = 5
LEAF = 1024
SAMPLE = 4096
SPILL = 0.5  # half width of the shared strip, as a share of how far a pair just similar enough lies apart along a direction
_DENSE = 0.85  # a cut that leaves a side with more than this share of the nodes is not worth making

_CUTS = 2 ** LEVELS - 1
_PACKED_SCHEMA = "vec_id long, node binary, vector binary"
_PLACED_SCHEMA = "tree int, leaf long, open boolean, node binary, copies long, vector binary"
_FOUND_SCHEMA = "a binary, b binary, n long"


def _packer(kind: type) -> Callable:
    """Pack lists of numbers into bytes; null, zero and non-finite vectors get none."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            usable = np.bincount(owner, flat != 0, len(sizes)) > 0
            usable[owner[~np.isfinite(flat)]] = False
            flat = flat + kind(0)  # turns -0.0 into 0.0, so that equal vectors have equal bytes
            ends = np.cumsum(sizes)
            packed = [flat[e - n:e].tobytes() if ok else None for e, n, ok in zip(ends, sizes, usable)]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").cast(pa.int64()),
                pa.array([p and xxhash.xxh3_128_digest(p) for p in packed], pa.binary()), pa.array(packed, pa.binary())],
                ["vec_id", "node", "vector"])
    return pack


def unit_vectors(packed: list[bytes], kind: type) -> np.ndarray:
    """Packed vectors of one length as rows of length 1 in double precision."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def directions(tree: int, level: int, size: int) -> np.ndarray:
    """The random unit directions of ``LEVELS`` levels of a tree, one per column."""
    drawn = np.random.default_rng([tree, level, size]).standard_normal((size, LEVELS))
    return drawn / np.sqrt((drawn * drawn).sum(axis=0))


def half_strip(size: int, min_cosine: float) -> float:
    """Half the width of the strip around a cut whose vectors go to both sides."""
    return SPILL * np.sqrt(2 * (1 - min_cosine) / size)


def _cut_fitter(kind: type, level: int, min_cosine: float) -> Callable:
    """Fit the cuts of one leaf on a sample of its nodes; NaN where a part stays whole."""
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        leaf, tree, rows = int(sample["leaf"].iloc[0]), int(sample["tree"].iloc[0]), int(sample["rows"].iloc[0])
        vectors = unit_vectors(sample.sort_values("node")["vector"].tolist(), kind)
        size = vectors.shape[1]
        places, strip = vectors @ directions(tree, level, size), half_strip(size, min_cosine)
        rng = np.random.default_rng(leaf % 2**64)
        parts = {0: np.arange(len(vectors))}
        cuts = np.full(_CUTS, np.nan)
        for at in range(_CUTS):
            here = parts.pop(at, None)
            if here is None or rows * len(here) <= LEAF * len(vectors):
                continue
            along = places[here, (at + 1).bit_length() - 1]
            cut = np.quantile(along, rng.uniform(0.4, 0.6))
            left, right = here[along <= cut + strip], here[along > cut - strip]
            if max(len(left), len(right)) > _DENSE * len(here):
                continue
            cuts[at], parts[2 * at + 1], parts[2 * at + 2] = cut, left, right
        return pd.DataFrame({"leaf": [leaf], "cuts": [cuts.tolist()]})
    return fit


def _router(kind: type, level: int, min_cosine: float) -> Callable:
    """Send the nodes of open leaves down the new levels, to both sides near a cut."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, packed = batch.column("tree").to_numpy(), batch.column("vector")
            sizes = pc.binary_length(packed).to_numpy()
            for tree, size in sorted(set(zip(trees.tolist(), sizes.tolist()))):
                rows = batch.take(pa.array(np.flatnonzero((trees == tree) & (sizes == size))))
                vectors = unit_vectors(rows.column("vector").to_pylist(), kind)
                places = vectors @ directions(tree, level, vectors.shape[1])
                strip = half_strip(vectors.shape[1], min_cosine)
                cuts = rows.column("cuts").flatten().to_numpy(zero_copy_only=False).reshape(-1, _CUTS)
                row, at, ended = np.arange(len(places)), np.zeros(len(places), np.int64), []
                for step in range(LEVELS):
                    cut, along = cuts[row, at], places[row, step]
                    ended.append((row[np.isnan(cut)], at[np.isnan(cut)]))
                    left, right = along <= cut + strip, along > cut - strip
                    row, at = np.concatenate([row[left], row[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
                ended.append((row, at))
                row, at = (np.concatenate(parts) for parts in zip(*ended))
                leaf = rows.column("leaf").to_numpy()[row].view(np.uint64)
                out = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([
                    out.column("tree"), pa.array(mix(leaf ^ mix(at.astype(np.uint64), 1)).view(np.int64)),
                    pa.array(at >= _CUTS), *(out.column(c) for c in ("node", "copies", "vector"))],
                    ["tree", "leaf", "open", "node", "copies", "vector"])
    return route


def _place_in_leaves(nodes: DataFrame, kind: type, min_cosine: float, stages: Stages) -> DataFrame:
    """Every node with the keys of its leaves in all trees, one row per leaf."""
    rows = nodes.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "node", "copies", "vector")
    rows = stages.land(rows.select("tree", F.xxhash64("tree", F.octet_length("vector")).alias("leaf"), F.lit(True).alias("open"),
                                   "node", "copies", "vector"))
    done, level = [], 0
    while True:
        large = stages.land(rows.where("open").groupBy("leaf").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > LEAF))
        done.append(rows.join(large, "leaf", "left_anti"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done)
        open_rows = rows.join(large, "leaf")
        chance = F.pmod(F.xxhash64("leaf", "node"), F.lit(1 << 30)) / float(1 << 30)
        cuts = stages.land(open_rows.where(chance < SAMPLE / F.col("rows")).groupBy("leaf").applyInPandas(
            _cut_fitter(kind, level, min_cosine), "leaf long, cuts array<double>"))
        whole = F.array_repeat(F.lit(float("nan")), _CUTS)
        sent = open_rows.join(cuts, "leaf", "left").withColumn("cuts", F.coalesce("cuts", whole))
        rows = stages.land(sent.mapInArrow(_router(kind, level, min_cosine), _PLACED_SCHEMA))
        level += LEVELS


def _first_met(ours: list[np.ndarray], theirs: list[np.ndarray], leaf: int) -> np.ndarray:
    """True where two nodes share no leaf with a smaller key than ``leaf``."""
    earlier = [keys[keys < leaf] for keys in ours + theirs]
    owner = np.repeat(np.arange(len(earlier)), [len(k) for k in earlier])
    keys, column, count = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    held = np.zeros((len(earlier), int((count > 1).sum())), np.float32)
    held[owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]] = 1
    return held[:len(ours)] @ held[len(ours):].T == 0


def _leaf_comparer(kind: type, min_cosine: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups_in_order(batches, ["leaf", "row", "col"]):
            leaf, row, col = (block.column(c)[0].as_py() for c in ("leaf", "row", "col"))
            chunk = block.column("chunk").to_numpy()
            ours, theirs = np.flatnonzero(chunk == row), np.flatnonzero(chunk == col)
            if not len(ours) or not len(theirs):
                continue
            vectors = unit_vectors(block.column("vector").to_pylist(), kind)
            linked = vectors[ours] @ vectors[theirs].T >= min_cosine
            if row == col:
                np.fill_diagonal(linked, False)
            a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(a):
                continue
            linked, ours, theirs = linked[np.ix_(a, b)], ours[a], theirs[b]
            keys = block.column("leaves")
            linked &= _first_met(*([np.asarray(keys[i].as_py()) for i in side.tolist()] for side in (ours, theirs)), leaf)
            every = np.union1d(ours, theirs)
            square = np.zeros((len(every), len(every)), bool)
            square[np.ix_(np.searchsorted(every, ours), np.searchsorted(every, theirs))] = linked
            square |= square.T
            nodes = block.column("node").take(pa.array(every)).to_pylist()
            n = square @ block.column("copies").to_numpy()[every]
            links = list(spanning_links(square))
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes + [nodes[i] for i, _ in links], pa.binary()),
                pa.array([None] * len(nodes) + [nodes[j] for _, j in links], pa.binary()),
                pa.array(n.tolist() + [None] * len(links), pa.int64())], ["a", "b", "n"])
    return compare


def _compare_leaves(placed: DataFrame, kind: type, min_cosine: float) -> DataFrame:
    """Numbers of links (``a``, ``n``) and links that connect what is linked (``a``, ``b``)."""
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / LEAF).alias("chunks"))
    leaves = placed.groupBy("node").agg(F.collect_set("leaf").alias("leaves"))
    members = placed.join(sizes, "leaf").join(leaves, "node").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
    blocks = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).select(
        "leaf", F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("col"), "chunk",
        "node", "copies", "leaves", "vector")
    return (blocks.repartition("leaf", "row", "col").sortWithinPartitions("leaf", "row", "col")
                  .mapInArrow(_leaf_comparer(kind, min_cosine), _FOUND_SCHEMA))


def find_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` with its number of links and its group.

    Reads ``vec_id`` and ``embedding`` (an array of numbers) only.  Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest identifier reachable over links) and ``kept`` (``vec_id =
    component_id``).  Rows are linked when their cosine is at least
    ``min_cosine``.  Vectors that are null, empty, all zero or hold null or
    non-finite components are linked with nothing, and so are vectors of
    different lengths.  Rows that repeat an identifier count as rows of their
    own.  A row without identifier takes part, but names no group unless no
    other row of its group has one.  An empty table gives an empty result.
    """
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    kind = np.float32 if single else np.float64
    column = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    stages = Stages(vectors.sparkSession, "vector-dedup")
    packed = stages.land(vectors.select("vec_id", column.alias("vector")).mapInArrow(_packer(kind), _PACKED_SCHEMA))
    usable = packed.where("node IS NOT NULL")
    nodes = stages.land(usable.groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))

    placed = stages.land(_place_in_leaves(nodes, kind, min_cosine, stages))
    found = stages.land(_compare_leaves(placed, kind, min_cosine))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"), stages)
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("near"))
    known = stages.land(nodes.select("node", "first_id", "copies").join(groups, "node", "left").join(counts, "node", "left")
                             .select("node", "first_id", F.coalesce("component", "node").alias("component"),
                                     (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")))
    firsts = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stages.land(known.join(firsts, "component").select("node", "n_links", "component_id"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return packed.drop("vector").join(labels, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
