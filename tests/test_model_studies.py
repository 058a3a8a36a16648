"""Backtest, tuning, comparison, error, drift and importance reports of the delay model, with small forests."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from tarmac.operators.drift import column_drift, value_counts_of_both
from tarmac.operators.model import ForestSettings
from tarmac.session import output_path

SMALL = ForestSettings(num_trees=6, max_depth=4)
APRIL = datetime.date(2023, 4, 1)


def written(spark, data_dir, name):
    """All versions of a landed table."""
    return spark.read.parquet(output_path(spark, data_dir, name) + "/*")


CATEGORIES, NUMBERS = ("code",), ("delay", "taxi")


def drift_plainly(old, new):
    result = {}
    for at, name in enumerate((*CATEGORIES, *NUMBERS)):
        a, b = Counter(r[at] for r in old), Counter(r[at] for r in new)
        share = lambda c, n, keep: sum(k for v, k in c.items() if keep(v)) / n
        distance = None
        if name in CATEGORIES:
            fresh = sum(k for v, k in b.items() if v not in a)
            if old and new:
                distance = sum(abs(a[v] / len(old) - b[v] / len(new)) for v in a | b) / 2
        else:
            fresh = sum(k for v, k in b.items() if not a or not min(a) <= v <= max(a))
            if old and new:
                distance = max(abs(share(a, len(old), lambda x: x <= v) - share(b, len(new), lambda x: x <= v)) for v in a | b)
        result[name] = (fresh, distance if distance is None else pytest.approx(distance))
    return result


@pytest.mark.parametrize("n_old, n_new", [(300, 200), (1, 50), (0, 40), (40, 0), (0, 0)])
def test_drift_equals_plain_distances(spark, n_old, n_new):
    rng = random.Random(n_old)
    draw = lambda n, codes, mean: [(rng.choice(codes), round(rng.gauss(mean, 9000)), rng.choice([5, 7, -5000, 2**31 - 1])) for _ in range(n)]
    old, new = draw(n_old, ["A", "a", "A "], 0), draw(n_new, ["A", "a", "B"], 4000)
    frames = [spark.createDataFrame(rows, "code string, delay int, taxi int") for rows in (old, new)]
    found = column_drift(value_counts_of_both(*frames, (*CATEGORIES, *NUMBERS)), CATEGORIES, NUMBERS)
    assert {r.column: (r.new_rows, r.distance) for r in found.collect()} == drift_plainly(old, new)
