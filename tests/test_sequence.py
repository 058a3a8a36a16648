"""The skew-safe sequencing operator against a plain single-task computation."""

import random
import tempfile

from tarmac.operators.sequence import sequence_within_groups


def brute(rows):
    out = {}
    by_group = {}
    for g, t, k, v in rows:
        by_group.setdefault(g, []).append((t, k, v))
    for g, items in by_group.items():
        items.sort()
        prev = None
        for i, (t, k, v) in enumerate(items, start=1):
            out[k] = (i, prev)
            prev = v
    return out


def test_hot_group_spread_over_many_blocks(spark):
    rnd = random.Random(7)
    rows = []
    key = 0
    # One group holds most rows, as a placeholder tail number would; made up for the test.
    for g, n in (("0", 3000), ("N1", 40), ("N2", 1), ("n1", 25), (" N1", 3)):
        for _ in range(n):
            key += 1
            rows.append((g, rnd.randint(0, 50), key, rnd.randint(-30, 90)))
    df = spark.createDataFrame(rows, "g string, t int, k long, v int")
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stage"
    got = sequence_within_groups(df, "g", ["t", "k"], "v", stage, blocks=16, previous="prev")
    result = {r.k: (r.position, r.prev) for r in got.collect()}
    assert result == brute(rows)
    assert got.count() == len(rows)
