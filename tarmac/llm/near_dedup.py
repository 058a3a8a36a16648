"""Near duplicates by fast similarity sketches, banding and exact verification.

1. A text's set holds its distinct runs of ``SHINGLE`` words.  Texts with the
   same set are one node from here on, however many copies there are.
2. A fast similarity sketch has ``COORDINATES`` bins.  In each round every
   element of the set is hashed into one bin with a value; a bin keeps the
   smallest value of the first round that reached it.  Large sets fill all
   bins in the first round or two; after as many rounds as there are bins,
   round ``i`` sends all elements to bin ``i``, so that every bin fills.  Two
   bins agree with a probability equal to the sets' similarity.
3. ``BANDS`` bands of consecutive bins are the buckets in which similar texts
   meet.  At a similarity of 0.75 a pair misses all of them about five times
   in a million.  Within a bucket each node is tied to the smallest one, and
   ties whose sketches differ clearly are cut, which leaves families.  A node
   whose tie was cut is compared, by sketch, with all nodes of the bucket that
   can still be near it, so no near copies part because an earlier text shares their bucket.
4. Inside a family all pairs are compared on their full sets, in blocks of
   ``CHUNK`` x ``CHUNK`` nodes.  A block returns no more links than connect
   its nodes, so a family of n texts never turns into n * n rows.
5. Components of the confirmed links give each text its group.

Sets are compared as 64-bit hashes of their shingles.  The comparison inside
one family of n different texts costs n * n / 2 set intersections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.streams import groups_in_order
from tarmac.llm.words import hash_words, mix, text_slices, words_of
from tarmac.session import Stages

SHINGLE = 5
SIMILARITY_PERCENT = 75
COORDINATES = 128
BANDS = 32
FAMILY_AGREEMENT = 0.4  # share of equal sketch bytes below which a tie within a bucket is cut
PAIR_AGREEMENT = 0.55  # near copies' sketches agree less than this about once in ten million pairs
CHUNK = 256
SKETCH_CHUNK = 2048
_BIN_BITS = 7
_ROWS = COORDINATES // BANDS
_COLUMNS_AT_ONCE = 4096

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
_SET_SCHEMA = "node long, shingles binary"
_LINK_SCHEMA = "a long, b long"
_TIE_SCHEMA = "a long, b long, agreement double"


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; a shorter text is one run, a text without words has none."""
    words = hash_words(words_of(text))
    n = len(words)
    if not n:
        return words
    size = min(SHINGLE, n)
    runs = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x100000001B3) + words[k:n - size + 1 + k]
        runs ^= runs >> np.uint64(29)
    return np.unique(mix(runs))


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Fast similarity sketches of non-empty sets, one row of ``COORDINATES`` values each."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    table = np.full(len(sets) * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * COORDINATES):
        hashed = mix(elements, turn + 1)
        if turn < COORDINATES:
            bins = (hashed >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
        else:
            bins = turn - COORDINATES
        value = (np.uint64(turn) << np.uint64(56)) | ((hashed << np.uint64(_BIN_BITS)) >> np.uint64(8))
        np.minimum.at(table, owner * COORDINATES + bins, value)
        open_rows = (table.reshape(-1, COORDINATES) == np.iinfo(np.uint64).max).any(axis=1)
        if not open_rows.any():
            break
        still = open_rows[owner]
        if not still.all():
            elements, owner = elements[still], owner[still]
    return table.reshape(-1, COORDINATES)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One bucket key per band and sketch; keys of different bands never meet."""
    parts = sketches.reshape(len(sketches), BANDS, _ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sketches), BANDS))
    for k in range(_ROWS):
        keys = mix(keys ^ parts[:, :, k], k)
    return keys.view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            sets = [shingle_set(t) for t in rows.column("text").to_pylist()]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            filled = np.flatnonzero(sizes)
            bands, short = np.zeros((0, BANDS), np.int64), iter(())
            if len(filled):
                sketches = sketch_sets([sets[i] for i in filled])
                bands = band_keys(sketches)
                short = map(bytes, sketches.astype(np.uint8))
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()), pa.array(sizes),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                pa.array([next(short) if n else None for n in sizes], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            sets = [shingle_set(t).tobytes() for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("node").cast(pa.int64()), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])


def _judged_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                       for c in ("sketch_a", "sketch_b"))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((left == right).mean(axis=1))],
                                         ["a", "b", "agreement"])


def _cut_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the nodes whose tie was cut with the nodes of their block whose sketches agree."""
    for block in groups_in_order(batches, ["family", "row", "col"]):
        nodes = block.column("node").to_numpy()
        sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        linked = np.zeros((len(nodes), len(nodes)), bool)
        for i in np.flatnonzero(block.column("cut").to_numpy()):
            linked[i] = (sketches == sketches[i]).mean(axis=1) >= PAIR_AGREEMENT
        links = np.array(list(spanning_links(linked | linked.T)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Square matrix that is true where two sets reach the similarity, computed on the full sets."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, width - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= SIMILARITY_PERCENT * union


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the matrix connects, one fewer than the nodes of each component."""
    free = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not free[root]:
            continue
        free[root] = False
        waiting = [root]
        while waiting:
            node = waiting.pop()
            reached = np.flatnonzero(linked[node] & free)
            free[reached] = False
            waiting.extend(reached.tolist())
            yield from ((node, other) for other in reached.tolist())


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a: list[int] = []
    b: list[int] = []
    for block in groups_in_order(batches, ["family", "row", "col"]):
        nodes = block.column("node").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        for i, j in spanning_links(similar_pairs(sets)):
            a.append(nodes[i])
            b.append(nodes[j])
        if len(a) > 50_000:
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
            a, b = [], []
    yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _in_blocks(members: DataFrame, size: int) -> DataFrame:
    """Deal the members of each ``family`` into blocks (``row``, ``col``) of two chunks, so that every pair meets in one."""
    sizes = members.groupBy(F.col("family").alias("_family")).agg(F.ceil(F.count(F.lit(1)) / size).alias("chunks"))
    placed = members.join(sizes, F.col("family") == F.col("_family")).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
    # Two different chunks make a block that also covers the pairs inside each of them.
    other = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), F.col("chunk"))))
    return placed.withColumn("other", other).select(
        *members.columns, F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("col"))


def _bucket_ties(nodes: DataFrame, stages: Stages) -> DataFrame:
    """Tie nodes that share a bucket: to its smallest node, or to each other where that one differs too much."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = members.join(shared, "bucket").where("node > first").select("bucket", F.col("first").alias("a"), F.col("node").alias("b"))
    sketches = nodes.select("node", "sketch")
    judged = stages.land(met.select("a", "b").distinct().join(sketches.toDF("a", "sketch_a"), "a")
                            .join(sketches.toDF("b", "sketch_b"), "b").mapInArrow(_judged_ties, _TIE_SCHEMA))
    ties = judged.where(F.col("agreement") >= FAMILY_AGREEMENT).select("a", "b")
    # Shares of differing places add up at most, so a near copy of a cut node agrees with the smallest node less than this.
    near_cut = FAMILY_AGREEMENT + 1 - PAIR_AGREEMENT
    is_cut = F.col("agreement") < FAMILY_AGREEMENT
    firsts = judged.groupBy("a").agg(F.max(is_cut).alias("any_cut")).where("any_cut").select("a")
    apart = judged.where(F.col("agreement") < near_cut).join(firsts, "a", "left_semi").withColumn("cut", is_cut)
    left = stages.land(met.join(apart, ["a", "b"]).select(F.col("bucket").alias("family"), F.col("b").alias("node"), "cut"))
    open_buckets = left.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.max("cut").alias("any_cut")).where("n > 1 AND any_cut")
    blocks = _in_blocks(left.join(open_buckets.select("family"), "family", "left_semi"), SKETCH_CHUNK)
    return ties.unionByName(blocks.join(sketches, "node").repartition("family", "row", "col")
                                  .sortWithinPartitions("family", "row", "col").mapInArrow(_cut_links, _LINK_SCHEMA))


def _verified_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Compare the full sets of every family's nodes, block by block."""
    blocks = _in_blocks(families.select("node", F.col("component").alias("family")), CHUNK)
    texts = docs.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = texts.select(F.col("doc_id").alias("node"), "text").mapInArrow(_set_batches, _SET_SCHEMA)
    return (sets.join(blocks, "node").repartition("family", "row", "col")
                .sortWithinPartitions("family", "row", "col")
                .mapInArrow(_confirmed_links, _LINK_SCHEMA))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the group of texts it is linked to.

    Reads ``doc_id`` and ``text`` only.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest identifier reachable over links) and
    ``kept`` (``doc_id = component_id``).  Texts are linked when their sets
    overlap by at least 75 % of their union.  Missing texts and texts without
    words have an empty set and are linked with nothing.  Rows that repeat an
    identifier are each placed by their own text.  A row without identifier
    is linked with nothing: its component is null and it is kept.  An empty
    table gives an empty result.
    """
    stages = Stages(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stages.land(docs.mapInArrow(_sketch_batches, _SKETCH_SCHEMA))
    known = sketched.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    firsts = stages.land(known.groupBy("set_key").agg(F.min("doc_id").alias("node")))
    nodes = known.join(firsts.withColumnRenamed("set_key", "_key"),
                       (F.col("doc_id") == F.col("node")) & (F.col("set_key") == F.col("_key")), "left_semi")
    nodes = nodes.withColumnRenamed("doc_id", "node")

    families = connected_components(_bucket_ties(nodes, stages), stages)
    groups = connected_components(_verified_links(docs, families), stages)

    labels = stages.land(firsts.join(groups, "node", "left").select(
        F.col("set_key").alias("_key"), F.coalesce("component", "node").alias("_component")))
    stages.discard(firsts, families, groups)
    found = sketched.join(labels, (F.col("set_key") == F.col("_key")) & F.col("doc_id").isNotNull(), "left")
    component = F.coalesce("_component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts whose group holds a smaller identifier; all columns stay as they are."""
    gone = find_near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")
