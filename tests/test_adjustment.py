"""Adjusted group means against a direct least-squares solution."""

import random

import numpy as np
import pytest

from tarmac.operators.adjustment import adjusted_means


def test_adjusted_means_equal_least_squares(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("ABCC"), rnd.choice(["X", "Y", "x", "Y "]), rnd.randint(1, 5), rnd.randint(-20, 90)) for _ in range(300)]
    rows.append(("D", "only here", 9, 7))
    got = adjusted_means(spark.createDataFrame(rows, "g string, place string, hour int, v int"), "g", ["place", "hour"], "v")
    levels = [sorted({r[k] for r in rows}) for k in range(3)]
    matrix = np.array([[float(r[k] == level) for k in range(3) for level in levels[k]] for r in rows])
    values = np.array([r[3] for r in rows], float)
    effects = np.linalg.lstsq(matrix, values, rcond=None)[0]
    others = matrix[:, len(levels[0]):] @ effects[len(levels[0]):]
    # Group D shares no condition with the others, so its own effect is not determined.
    assert [g for g, *_ in got] == levels[0]
    differences = np.array([a for *_, a in got])[:3]
    expected = effects[:3] + others.mean()
    assert differences - differences[0] == pytest.approx(expected - expected[0], abs=1e-8)
    assert sum(n * a for _, n, _, a in got) / len(rows) == pytest.approx(values.mean())
    for group, n, mean, _ in got:
        own = [r[3] for r in rows if r[0] == group]
        assert (n, mean) == (len(own), pytest.approx(sum(own) / n))


def test_no_rows_give_no_means(spark):
    assert adjusted_means(spark.createDataFrame([], "g string, p string, v int"), "g", ["p"], "v") == []
