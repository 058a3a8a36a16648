"""Finding benchmark passages in training documents, with spaced seeds.

A seed is a mask over consecutive words: hashed positions must agree, the
others may hold anything.  A passage with changed words still has places where
some mask skips the changes, so its hashes meet those of the benchmark.  Each
meeting fixes an alignment of the document with the item, which is then
compared word by word around the hit.

The benchmark is read in blocks of about ``BLOCK_WORDS`` words.  Each block is
sent to all tasks and searched for in every document, so the documents are
never shuffled and a benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import hash_words, mix, text_slices, words_of

# 1: the word must agree; 0: it may differ.
MASKS = ("11111", "1101011", "11001101", "1010010101")
BLOCK_WORDS = 500_000
# An overlap counts when it holds all words of the item but one in this many ...
WORDS_PER_CHANGE = 8
# ... or, of long items, this many times the root of their words: 20 of 25, 40 of 100, 80 of 400.
ROOTS_OF_WORDS = 4
# A stretch of the alignment goes on as long as each equal word makes up for at most four changed ones.
CHANGE_COST = 0.25
_FILTER_BITS = 20

_OVERLAP_SCHEMA = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long"


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the agreeing positions of every window of ``words``."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.full(n, int(mask, 2), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            hashes = hashes * np.uint64(0x100000001B3) + words[k:k + n]
            hashes ^= hashes >> np.uint64(31)
    return mix(hashes)


def best_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, length and equal words of the stretch in which equal words most outweigh changed ones."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -CHANGE_COST))])
    lowest = np.minimum.accumulate(score)
    end = int(np.argmax(score - lowest))
    start = int(np.argmin(score[:end + 1]))
    return start, end - start, int(equal[start:end].sum())


def least_equal(n_words: int) -> float:
    """Equal words that make an overlap with an item of ``n_words`` words evidence; grows with the item."""
    return min(n_words - n_words // WORDS_PER_CHANGE, ROOTS_OF_WORDS * n_words**0.5)


def item_masks(n_words: int) -> tuple[str, ...]:
    """The masks that find an item; one too short for the usual ones is looked up whole."""
    return MASKS if n_words >= len(MASKS[0]) else ("1" * n_words,)


class BenchmarkBlock:
    """Items of a benchmark with the sorted seed hashes of all their windows."""

    def __init__(self, items: list[tuple[int, str | None]], shortest_item: int = 1) -> None:
        self.items = [(i, w) for i, w in ((i, hash_words(words_of(t))) for i, t in items) if len(w) >= max(1, shortest_item)]
        self.masks = sorted({mask for _, words in self.items for mask in item_masks(len(words))})
        hashes, owners, places = [], [], []
        for owner, (_, words) in enumerate(self.items):
            for mask in item_masks(len(words)):
                found = seed_hashes(words, mask)
                hashes.append(found)
                owners.append(np.full(len(found), owner))
                places.append(np.arange(len(found)))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        hashes = join(hashes, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners, self.places = join(owners, np.int64)[order], join(places, np.int64)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Item and offset of every alignment that some seed of ``words`` supports."""
        found: set[tuple[int, int]] = set()
        for mask in self.masks:
            hashes = seed_hashes(words, mask)
            at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(self.hashes, hashes[at], "left")
            high = np.searchsorted(self.hashes, hashes[at], "right")
            for place, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                found.update(zip(self.owners[a:b].tolist(), (place - self.places[a:b]).tolist()))
        return found

    def overlaps(self, words: np.ndarray) -> dict[int, tuple[int, int, int, int]]:
        """The best confirmed overlap with each item: document word, item word, words, equal words."""
        best: dict[int, tuple[int, int, int, int]] = {}
        for owner, offset in self.alignments(words):
            item_id, item = self.items[owner]
            a, b = max(0, -offset), min(len(item), len(words) - offset)
            same = item[a:b] == words[a + offset:b + offset]
            start, size, equal = best_overlap(same)
            if equal >= least_equal(len(item)) and equal > best.get(item_id, (0, 0, 0, 0))[3]:
                best[item_id] = (a + start + offset, a + start, size, equal)
        return best


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest_item: int = 1) -> DataFrame:
    """One row per document and benchmark item whose passage the document holds.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``.  Returns ``doc_id``, ``item_id``, the first word of the
    overlap in each (``doc_word``, ``item_word``), its length ``n_words`` and
    the words that agree in it, ``n_equal``.  Documents without an overlap have no row.
    Missing texts hold nothing.  Items of up to seven words must agree word for
    word; a benchmark whose shortest answers are everyday words can leave out
    items under ``shortest_item`` words.  Rows with repeated or missing identifiers are searched like
    any other.  An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    words = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0
    n_blocks = words // BLOCK_WORDS + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).collect()
        block = spark.sparkContext.broadcast(BenchmarkBlock([(r.item_id, r.text) for r in rows], shortest_item))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    hits = [(doc_id, item_id, *place)
                            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                            for item_id, place in block.value.overlaps(hash_words(words_of(text))).items()]
                    columns = list(zip(*hits)) or [()] * 6
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [
                        "doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"])

        part = docs.mapInArrow(search, _OVERLAP_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shortest_item: int = 1) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay as they are.

    Rows are told apart by identifier and text, so a repeated or missing
    identifier never takes a clean text along.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    gone = find_benchmark_passages(keyed.select(F.col("_row_key").alias("doc_id"), "text"), benchmark, shortest_item)
    return keyed.join(gone.select(F.col("doc_id").alias("_row_key")).distinct(), "_row_key", "left_anti").drop("_row_key")
