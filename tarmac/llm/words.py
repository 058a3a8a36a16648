"""Splitting texts into words and hashing them, for operators that work on Arrow batches.

A word is a run of characters other than space and the control characters
\\t \\n \\v \\f \\r, after lower-casing A-Z.  Both rules are those of Python's
``bytes.lower`` and ``bytes.split`` on UTF-8, so other letters and other white
space stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that one numpy step works on; bounds a task's memory, not what it reads.
SLICE_BYTES = 4 << 20

_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def words_with_end(texts: pa.Array) -> pa.ListArray:
    """The words of each text, as ``words_of`` finds them, and an empty string for its end; a missing text is just an end."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # Splitting behind the added space gives the empty string; an empty text is one already.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " ")))


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, equal in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits and on ``seed``."""
    x = values + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = np.nan_to_num(np.asarray(
        pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.float64))
    run = (np.cumsum(sizes) // SLICE_BYTES).astype(np.int64)
    starts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)
