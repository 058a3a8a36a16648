"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<{}>, node string, leaf int, label int"


def compared_plainly(rows):
    """(id, links, component, kept) of every row, with all pairs compared in double precision."""
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float64) / np.abs(v).max()
        return v / np.sqrt(v @ v)
    units = [unit(v) for _, v in rows]
    near = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9]
            for i, a in enumerate(units)]
    result, seen = [], {}
    for i in range(len(rows)):
        if i not in seen:
            group, waiting = {i}, [i]
            while waiting:
                new = set(near[waiting.pop()]) - group
                group |= new
                waiting += new
            least = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
            seen |= dict.fromkeys(group, least)
        result.append((rows[i][0], len(near[i]), seen[i], rows[i][0] == seen[i]))
    return sorted(result, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(500, 24))
    near = np.concatenate([c + rng.normal(size=(k, 24)) * 0.15 for c, k in zip(centres, [90, 40, 9, 5, 3, 2, 2, 2])])
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([centres, near])]
    vectors += vectors[:7] + vectors[:2]
    rng.shuffle(vectors)
    return [(i * 3, v) for i, v in enumerate(vectors)]


ODD = [(2, None), (4, []), (5, [0.0] * 24), (7, [float("nan")] + [1.0] * 23), (8, [1.0] * 23 + [None]),
       (10, [float("inf")] * 24), (11, [1.0, 2.0]), (13, [2.0, 4.0]), (13, [2.0, 4.0]), (None, [-1.0, 5.0]), (None, None),
       (14, [-0.0, 1.0]), (16, [0.0, 1.0])]


@pytest.mark.parametrize("kind, scale", [("float", 1.0), ("double", 1e-200)])
def test_links_equal_all_pairs(spark, rows, monkeypatch, kind, scale):
    monkeypatch.setattr(vector_dedup, "LEAF", 48)  # many leaves and rounds, and dense leaves cut into blocks
    data = [(i, v and [x and x * scale for x in v]) for i, v in rows + ODD]
    found = vector_dedup.find_near_vectors(spark.createDataFrame([(i, v, "x", 1, 2) for i, v in data], SCHEMA.format(kind)))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    got, want = sorted(map(tuple, found.collect()), key=repr), compared_plainly(data)
    links = sum(r[1] for r in want)
    assert len(got) == len(want)
    assert 0.98 * links <= sum(r[1] for r in got) <= links
    assert all(g[1] <= w[1] for g, w in zip(sorted(got, key=lambda r: repr(r[0])), sorted(want, key=lambda r: repr(r[0]))) if g[0] not in (None, 13))
    assert sum(r[2:] == w[2:] for r, w in zip(got, want)) >= 0.98 * len(want)


def test_one_leaf_finds_every_link(spark, rows):
    data = rows + ODD
    found = vector_dedup.find_near_vectors(spark.createDataFrame([(i, v, "x", 1, 2) for i, v in data], SCHEMA.format("float")))
    key = lambda r: tuple(map(repr, r))
    assert sorted(((r[0], r[1], r[2]) for r in found.collect()), key=key) == sorted((r[:3] for r in compared_plainly(data)), key=key)


def test_no_vectors(spark):
    assert vector_dedup.find_near_vectors(spark.createDataFrame([], SCHEMA.format("float"))).count() == 0
