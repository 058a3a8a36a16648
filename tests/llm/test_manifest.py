"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, path int, place string, leaf string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def steps(tree, at):
    path = []
    for nodes in tree[:-1]:
        path.append((nodes[at - 1] if at % 2 else "", "" if at % 2 else "".join(nodes[at + 1:at + 2])))
        at //= 2
    return path


def proven_plainly(rows):
    """(doc_id, leaf, subroot, root, path) of every row of (doc_id, lang, text)."""
    def digest(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(row), row[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf[2] for leaf in sorted(groups[g])]) for g in order]
    top = levels([tree[-1][0] for tree in trees])
    return sorted(((leaf[3], leaf[2], tree[-1][0], top[-1][0], steps(tree, at) + steps(top, k))
                   for k, (g, tree) in enumerate(zip(order, trees)) for at, leaf in enumerate(sorted(groups[g]))), key=repr)


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 5, "": 1, "de": 2, "en": 77, "zz": 33, "é": 3, "￿": 2, "\U0001f600": 4}
    made = [(i * 7 + k, lang, f"text {i} é" if i % 9 else None) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    return made + made[10:13] + [(None, "en", "no id"), (None, None, None)]


def proofs(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], SCHEMA)
    return manifest.prove_rows(table, manifest.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")]), keep=["tree", "place"])


@pytest.mark.parametrize("part_levels", [2, 12])
def test_proofs_equal_plain_trees(spark, rows, monkeypatch, part_levels):
    monkeypatch.setattr(manifest, "PART_LEVELS", part_levels)
    found = proofs(spark, rows)
    assert found.columns == ["doc_id", "tree", "place", "leaf", "subroot", "root", "path"]
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()), key=repr)
    assert got == proven_plainly(rows)


def test_only_the_true_leaf_leads_to_the_root(spark, rows):
    folded = proofs(spark, rows).select(
        (manifest.fold_path(F.col("leaf"), F.col("path")) == F.col("root")).alias("true"),
        (manifest.fold_path(F.sha2(F.concat("leaf", F.lit("x")), 256), F.col("path")) == F.col("root")).alias("changed"))
    assert {tuple(r) for r in folded.collect()} == {(True, False)}


def test_a_single_row_is_its_own_root(spark):
    row = proofs(spark, [(1, "en", "alone")]).first()
    assert row.leaf == row.subroot == row.root and row.path == []


def test_no_rows(spark):
    assert proofs(spark, []).count() == 0


def test_runs_ask_for_the_fewest_nodes():
    asked = [(level, p) for level, places in manifest.missing_nodes(np.array([2, 3, 4, 12]), 13) for p in places.tolist()]
    # Leaves 2 and 3 give each other; leaf 12 stands alone until it meets the node above leaves 8 to 11.
    assert asked == [(0, 5), (1, 0), (1, 3), (2, 2)]
