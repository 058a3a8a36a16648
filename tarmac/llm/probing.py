"""Looking up many keys in an index that is too large for one machine.

The index is cut into shards of bounded size.  A shard's arrays travel once to
the task that serves it, ahead of the packed key arrays that ask it; the task
holds one shard and streams the questions past it.  Keys move as arrays, not
as one row each, and nothing is joined row by row.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_SCHEMA = "shard long, copy long, payload binary"
# Stands for a missing identifier inside packed arrays.
NO_ID = -(2**63)


def pack(rows: list[tuple[int, int, object]]) -> pa.RecordBatch:
    """A batch of ``(shard, copy, arrays)`` rows."""
    shards, copies, payloads = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([
        pa.array(shards, pa.int64()), pa.array(copies, pa.int64()),
        pa.array([pickle.dumps(p, protocol=5) for p in payloads], pa.binary())], ["shard", "copy", "payload"])


def split_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each shard's keys, in their given order."""
    order = np.argsort(shards, kind="stable")
    if len(order):
        cuts = np.flatnonzero(np.diff(shards[order])) + 1
        for part in np.split(order, cuts):
            yield int(shards[part[0]]), part


def probe(index: DataFrame, questions: DataFrame,
          answer: Callable[[object, object], pa.RecordBatch | None], schema: str,
          merge: Callable[[list], object] = lambda parts: parts[-1]) -> DataFrame:
    """Answer packed ``questions`` from packed ``index`` shards.

    Both tables have the columns of ``PACKED_SCHEMA``.  A shard that gets more
    questions than others may have several copies; a question names the copy
    that serves it.  ``answer`` gets the arrays of a shard and of one question.
    ``merge`` makes one index of a shard that comes in several rows.
    """
    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, arrays = None, [], None
        for batch in batches:
            # Payloads are taken one by one, so that a batch of them is held only once.
            for shard, copy, kind, payload in zip(*(batch.column(c).to_pylist() for c in ("shard", "copy", "kind")), batch.column("payload")):
                if kind == 0:
                    if place != (shard, copy):
                        place, parts, arrays = (shard, copy), [], None
                    parts.append(pickle.loads(payload.as_buffer()))
                elif place == (shard, copy):
                    if parts:
                        arrays, parts = merge(parts), []
                    found = answer(arrays, pickle.loads(payload.as_buffer()))
                    if found is not None and found.num_rows:
                        yield found

    rows = index.withColumn("kind", F.lit(0)).unionByName(questions.withColumn("kind", F.lit(1)))
    return rows.repartition("shard", "copy").sortWithinPartitions("shard", "copy", "kind").mapInArrow(serve, schema)
