"""Random-forest regression of arrival delay.

The default settings are those of the delay application: 100 trees of depth
at most 9, at most 2700 bins, variance impurity, a third of the slots tried
at each node and seed 5149.  Categorical slots come from the vector's
metadata, so the codes are never split by their order.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LEAST_PARTITIONS = 8
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Training settings of the delay forest.

    ``partitions`` is the number of training tasks; left open, it grows with
    the training rows (``ROWS_PER_PARTITION`` each, ``LEAST_PARTITIONS`` at
    least).  Every running task holds up to ``max_memory_mb`` of split
    statistics on the heap, so an executor needs that much for each of its cores.
    """

    num_trees: int = 100
    max_depth: int = 9
    max_bins: int = 2700
    impurity: str = "variance"
    feature_subset: str = "onethird"
    seed: int = 5149
    max_memory_mb: int = 64
    partitions: int | None = None

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_FOREST = ForestSettings()


def forest_estimator(settings: ForestSettings = DEFAULT_FOREST) -> RandomForestRegressor:
    """The configured ``RandomForestRegressor`` over (features, label)."""
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        numTrees=settings.num_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        impurity=settings.impurity, featureSubsetStrategy=settings.feature_subset,
        seed=settings.seed, maxMemoryInMB=settings.max_memory_mb)


def fit_forest(train: DataFrame, key: str, settings: ForestSettings = DEFAULT_FOREST) -> RandomForestRegressionModel:
    """Train the forest on (key, label, features) rows.

    Bootstrap samples are drawn per partition, so the rows are first put in
    a fixed layout (hash of the key, sorted by key) to make a refit on the
    same rows give the same forest.  The number of partitions depends only on
    the settings and the number of rows for that reason.  The layout is
    persisted for the many passes the tree growth makes.
    """
    partitions = settings.partitions or max(LEAST_PARTITIONS, -(-train.count() // ROWS_PER_PARTITION))
    laid_out = (train.repartition(partitions, key).sortWithinPartitions(key)
                     .select("label", "features").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return forest_estimator(settings).fit(laid_out)
    finally:
        laid_out.unpersist()


def predict(model: RandomForestRegressionModel, vectors: DataFrame, key: str) -> DataFrame:
    """(key, label, prediction); a prediction is the mean of the trees' outputs."""
    return model.transform(vectors).select(key, "label", "prediction")


def tree_summary(model: RandomForestRegressionModel) -> list[tuple[int, int, int]]:
    """(tree, depth, nodes) of every tree of the forest, read from the fitted model."""
    return [(i, t.depth, t.numNodes) for i, t in enumerate(model.trees)]


def prediction_preview(predictions: DataFrame, key: str, n: int = 50) -> DataFrame:
    """The n predictions with the smallest key, a top-k with no full sort."""
    if n < 0:
        raise ValueError("n must not be negative")
    return predictions.orderBy(key).limit(n)


def prediction_series(predictions: DataFrame, key: str, n: int = 50) -> DataFrame:
    """Numbered (row_number from 0, real_value, predicted_value) of the first n predictions."""
    from pyspark.sql import Window
    top = prediction_preview(predictions, key, n)
    # The window sees at most n rows.
    return top.select((F.row_number().over(Window.orderBy(key)) - 1).cast("int").alias("row_number"),
                      F.col("label").alias("real_value"), F.col("prediction").alias("predicted_value"))
