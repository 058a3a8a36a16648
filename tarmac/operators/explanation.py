"""Which features move a forest's prediction away from its average, and by how much.

On a row's way from a tree's root to a leaf, each split moves the expected
label from the node's mean to the child's.  These moves are summed per feature
and averaged over the trees; with the mean of the roots they add up to the
prediction.  The trees are read from the written model as flat arrays, whose
size depends on the number and depth of the trees only, and sent to all tasks;
rows are followed through each tree a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.features import FEATURES


class TreePaths:
    """One regression tree; node 0 is the root and a leaf has feature -1."""

    def __init__(self, nodes: pd.DataFrame) -> None:
        nodes = nodes.sort_values("id")
        self.value, self.feature = nodes["prediction"].to_numpy(), nodes["feature"].to_numpy()
        self.left, self.right = nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()
        coded = nodes["arity"].to_numpy() > 0
        self.threshold = np.array([np.inf if c or not len(s) else s[0] for c, s in zip(coded, nodes["goes_left"])])
        # Category k of a node goes left where goes_left[start + k] is set; -1 marks a split by threshold.
        sizes = np.where(coded, nodes["arity"], 0)
        self.start = np.where(coded, np.cumsum(sizes) - sizes, -1)
        self.goes_left = np.zeros(int(sizes.sum()) + 1, bool)
        for start, codes in zip(self.start[coded], nodes["goes_left"][coded]):
            self.goes_left[start + np.asarray(codes, int)] = True

    def add_moves(self, rows: np.ndarray, moves: np.ndarray) -> None:
        """Add each row's moves to ``moves``, one column per feature."""
        at, active = np.zeros(len(rows), int), np.arange(len(rows))
        while True:
            active = active[self.feature[at[active]] >= 0]
            if not len(active):
                return
            node = at[active]
            feature, start = self.feature[node], self.start[node]
            given = rows[active, feature]
            by_code = self.goes_left[np.where(start >= 0, start + given.astype(int), 0)]
            child = np.where(np.where(start >= 0, by_code, given <= self.threshold[node]), self.left[node], self.right[node])
            moves[active, feature] += self.value[child] - self.value[node]
            at[active] = child


def read_trees(forest: RandomForestRegressionModel, path: str, spark) -> list[TreePaths]:
    """The trees of ``forest``, which is written to the new folder ``path`` first."""
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"), F.col("nodeData.split.numCategories").alias("arity"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("goes_left")).toPandas()
    return [TreePaths(tree) for _, tree in nodes.groupby("treeID")]


def explain_predictions(predicted: DataFrame, trees: list[TreePaths], names: tuple[str, ...], key: str) -> DataFrame:
    """(key, prediction, base, contributions, main_feature) of rows with ``features`` and ``prediction``.

    ``contributions`` follows the slots of the vector; ``main_feature`` names
    the slot with the largest one in either direction, the first on a tie.
    """
    sent = predicted.sparkSession.sparkContext.broadcast(trees)
    base = float(np.mean([tree.value[0] for tree in trees]))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch["slots"]) if len(batch) else np.zeros((0, len(names)))
            moves = np.zeros(rows.shape)
            for tree in sent.value:
                tree.add_moves(rows, moves)
            moves /= len(sent.value)
            yield pd.DataFrame({key: batch[key], "prediction": batch["prediction"], "base": base, "contributions": list(moves),
                                "main_feature": np.array(names, object)[np.abs(moves).argmax(axis=1)]})

    return predicted.select(key, "prediction", vector_to_array(FEATURES).alias("slots")).mapInPandas(
        explain, f"{key} long, prediction double, base double, contributions array<double>, main_feature string")
