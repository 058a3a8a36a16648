"""Removing lines that many documents share, with a sharded minimal perfect hash.

1. Count, per distinct line key, the documents that hold it.
2. Cut the distinct line hashes into shards.  Each shard becomes a minimal
   perfect hash: bit arrays send every key to a place of its own among n
   places.  A place holds a 32-bit fingerprint and a 16-bit count, so a line
   costs about 7 bytes, however long it is.
3. Documents send their line hashes, packed per shard, past the arrays and get
   back those found in enough documents.  A shard with much-used lines has
   several copies, so a line that every document holds is served by many tasks.
4. Rewrite the texts without those lines.

A line's key is the line without white space at both ends and with A-Z in
lower case.  Keys are compared as 64-bit hashes with fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.probing import NO_ID, PACKED_SCHEMA, pack, probe, split_by_shard
from tarmac.llm.streams import groups_in_order
from tarmac.llm.words import mix, text_slices
from tarmac.session import Stages

MIN_DOCUMENTS = 10
SHARD_KEYS = 1 << 17
COPY_QUESTIONS = 1 << 20  # line keys that one copy of a shard serves
_MOST = np.iinfo(np.uint16).max
_FINGERPRINT_SEED = 1_000
_GAMMA = 2.0

_COUNT_SCHEMA = "line long, documents long"
_COMMON_SCHEMA = "doc_id long, line long"
_TEXT_SCHEMA = "doc_id long, text string, n_lines long, n_dropped long"


def line_keys(text: str | None) -> np.ndarray:
    """Hashes of the keys of a text's lines, in order; 0 for a blank line."""
    lines = (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
    return np.fromiter((xxhash.xxh64_intdigest(k) or 1 if (k := line.strip()) else 0 for line in lines),
                       np.uint64, len(lines))


class LineIndex:
    """Minimal perfect hash of one shard's line hashes with a fingerprint and a count per line."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        bits, self.sizes, left = [], [], keys
        while len(left):
            size = max(8, int(_GAMMA * len(left)))
            places = (mix(left, len(self.sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            bits.append(alone)
            self.sizes.append(size)
            left = left[~alone[places]]
        self.bits = np.packbits(np.concatenate(bits)) if bits else np.zeros(0, np.uint8)
        self.fingerprints = np.zeros(len(keys), np.uint32)
        self.counts = np.zeros(len(keys), np.uint16)
        places = self._places(keys)
        self.fingerprints[places] = self._fingerprint(keys)
        self.counts[places] = np.minimum(counts, _MOST)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, _FINGERPRINT_SEED) >> np.uint64(32)).astype(np.uint32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_ranks"}

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; any place or -1 for a key that the index does not hold."""
        if "_ranks" not in self.__dict__:
            flags = np.unpackbits(self.bits)[:sum(self.sizes)]
            self._ranks = np.where(flags, np.cumsum(flags, dtype=np.int64) - 1, -1)
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            rank = self._ranks[start + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)]
            found[left] = rank
            left, start = left[rank < 0], start + size
        return found

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """Number of documents that hold each line; 0 for a line that the index does not hold."""
        places = self._places(keys)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == self._fingerprint(keys[known])
        return np.where(known, self.counts[places] if len(self.counts) else 0, 0)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            keys = np.concatenate([np.unique(line_keys(t)) for t in rows.column("text").to_pylist()])
            keys, counts = np.unique(keys[keys != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["line", "documents"])


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in groups_in_order(batches, ["shard"]):
        keys = shard.column("line").to_numpy().view(np.uint64)
        index = LineIndex(keys, shard.column("documents").to_numpy())
        number = shard.column("shard")[0].as_py()
        for copy in range(shard.column("copies")[0].as_py()):
            yield pack([(number, copy, index)])


def _common_lines(index: LineIndex, question: tuple[np.ndarray, np.ndarray], least: int) -> pa.RecordBatch:
    docs, keys = question
    common = index.documents(keys) >= least
    return pa.RecordBatch.from_arrays([pa.array(docs[common]), pa.array(keys[common].view(np.int64))], ["doc_id", "line"])


def drop_lines(text: str | None, common: np.ndarray) -> tuple[str, int, int]:
    """The text without its ``common`` lines, its lines before that, and how many went."""
    keep = ~np.isin(line_keys(text), common)
    lines = (text or "").split("\n")
    return "\n".join(line for line, k in zip(lines, keep) if k), len(lines), int((~keep).sum())


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            texts = rows.column("text").to_pylist()
            common = [np.array(c or (), np.int64).view(np.uint64) for c in rows.column("common").to_pylist()]
            kept, lines, dropped = zip(*map(drop_lines, texts, common))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(lines, pa.int64()),
                                              pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every text of ``docs`` without the lines that at least ``min_documents`` documents hold.

    Reads ``doc_id`` and ``text`` only.  Returns ``doc_id``, the new ``text``,
    ``n_lines`` (before dropping) and ``n_dropped``, one row per row of
    ``docs``.  All lines with a common key go, in every document; blank lines
    always stay.  A missing or empty text is one empty line.  Each row counts
    as one document, also when its identifier is repeated or missing.  An
    empty table gives an empty result.
    """
    if not 1 <= min_documents <= _MOST:
        raise ValueError(f"min_documents must be between 1 and {_MOST}")
    stages = Stages(docs.sparkSession, "line-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stages.land(docs.select("text").mapInArrow(_count_batches, _COUNT_SCHEMA)
                            .groupBy("line").agg(F.sum("documents").alias("documents")))
    n_shards = lines.count() // SHARD_KEYS + 1
    lines = lines.withColumn("shard", F.pmod("line", F.lit(n_shards)))
    loads = stages.land(lines.groupBy("shard").agg(
        F.ceil(F.sum("documents") / COPY_QUESTIONS).cast("long").alias("copies")))
    index = (lines.join(loads, "shard").repartition("shard").sortWithinPartitions("shard")
                  .mapInArrow(_index_batches, PACKED_SCHEMA))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                keys = [np.unique(line_keys(t)) for t in rows.column("text").to_pylist()]
                ids = np.repeat(rows.column("doc_id").fill_null(NO_ID).to_numpy(), list(map(len, keys)))
                keys = np.concatenate(keys)
                ids, keys = ids[keys != 0], keys[keys != 0]
                shards = keys.view(np.int64) % n_shards
                yield pack([(s, int(ids[p[0]]) & (2**62 - 1), (ids[p], keys[p])) for s, p in split_by_shard(shards)])

    questions = docs.mapInArrow(ask, PACKED_SCHEMA).join(loads, "shard").select(
        "shard", F.pmod(F.xxhash64("copy"), "copies").alias("copy"), "payload")
    found = probe(index, questions, lambda i, q: _common_lines(i, q, min_documents), _COMMON_SCHEMA)
    common = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("common"))
    return docs.join(common, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_id"), "left").select(
        "doc_id", "text", "common").mapInArrow(_rewrite_batches, _TEXT_SCHEMA)

