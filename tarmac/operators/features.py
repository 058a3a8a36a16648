"""Model features of clean flights: hourly mean delay, category codes, scaling.

Feature state is fitted on one table (all clean rows, or training rows only)
and applied to any table:

* the hourly mean: the mean label per scheduled hour, a small aggregate
  broadcast after a size check and joined back on the hour, with the mean
  of all fitted rows for an hour the fit never saw;
* category codes: one multi-column ``StringIndexer``, most frequent value
  first, equal counts by text; the codes carry nominal metadata, which the
  vector keeps so the forest treats the slots as unordered categories;
* scaling: each continuous feature divided by its sample standard deviation
  over the fitted rows, without centring; a deviation of 0 (or one row)
  gives 0.

The 12-slot vector is the seven codes, the unscaled scheduled elapsed time
and the four scaled continuous values.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.columns import (
    CATEGORICAL_COLUMNS,
    CATEGORICAL_SLOTS,
    HOUR_KEY,
    LABEL,
    SCALED_COLUMNS,
    UNSCALED_COLUMN,
    index_name,
)
from tarmac.operators.lookup import landed_lookup

MEAN = "MeanArrDelay"
FEATURES = "features"


def scaled_name(column: str) -> str:
    """Name of the scaled copy of a continuous column."""
    return f"{column}_scaled"


VECTOR_INPUTS = ([index_name(c) for c in CATEGORICAL_SLOTS] + [UNSCALED_COLUMN]
                 + [scaled_name(c) for c in SCALED_COLUMNS])


@dataclass
class FeatureState:
    """Everything fitted before features can be built for a row."""

    hour_means: DataFrame
    fallback_mean: float | None
    indexer: StringIndexerModel
    deviations: dict[str, float | None]

    def save(self, path: str) -> None:
        """Write the state under ``path`` (overwriting)."""
        self.hour_means.write.mode("overwrite").parquet(f"{path}/hour_means")
        self.indexer.write().overwrite().save(f"{path}/indexer")
        spark = self.hour_means.sparkSession
        meta = json.dumps({"fallback_mean": self.fallback_mean, "deviations": self.deviations})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/scalars")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureState":
        """Read a state written by :meth:`save`."""
        meta = json.loads(spark.read.json(f"{path}/scalars").first()["meta"])
        return FeatureState(spark.read.parquet(f"{path}/hour_means"), meta["fallback_mean"],
                            StringIndexerModel.load(f"{path}/indexer"), meta["deviations"])


def fit_hour_means(df: DataFrame, key: str = HOUR_KEY, label: str = LABEL) -> DataFrame:
    """Mean label per hour over the fitted rows."""
    return df.groupBy(key).agg(F.avg(label).alias(MEAN))


def apply_hour_means(df: DataFrame, means: DataFrame, fallback: float | None,
                     key: str = HOUR_KEY) -> DataFrame:
    """Add the hour's fitted mean; an hour the fit never saw gets ``fallback``."""
    joined = df.join(means, key, "left")
    if fallback is None:
        return joined
    return joined.withColumn(MEAN, F.coalesce(F.col(MEAN), F.lit(float(fallback))))


def fit_indexer(df: DataFrame, handle_invalid: str = "error") -> StringIndexerModel:
    """Frequency-ranked codes of the seven categorical columns.

    ``handle_invalid='keep'`` gives a value the fit never saw the code k.
    """
    indexer = StringIndexer(inputCols=list(CATEGORICAL_COLUMNS),
                            outputCols=[index_name(c) for c in CATEGORICAL_COLUMNS],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    return indexer.fit(df)


def fit_deviations(df: DataFrame, columns=SCALED_COLUMNS) -> dict[str, float | None]:
    """Sample standard deviation of each continuous column: one aggregation, one row back."""
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def apply_scaling(df: DataFrame, deviations: dict[str, float | None]) -> DataFrame:
    """Add ``<c>_scaled`` = value / deviation, or 0 when the deviation is 0 or undefined."""
    cols = {}
    for c, s in deviations.items():
        if s is None or s == 0.0 or s != s:
            cols[scaled_name(c)] = F.lit(0.0)
        else:
            cols[scaled_name(c)] = F.col(c).cast("double") / F.lit(float(s))
    return df.withColumns(cols)


def fit_feature_state(df: DataFrame, handle_invalid: str = "error", label: str = LABEL) -> FeatureState:
    """Fit hourly means, codes and deviations on ``df``.

    The hourly means are landed by the caller when the state is saved; the
    deviations are computed after the means are attached, since the mean is
    itself a scaled feature.
    """
    means = landed_lookup(fit_hour_means(df, label=label))
    fallback = df.agg(F.avg(label)).first()[0]
    indexer = fit_indexer(df, handle_invalid)
    with_mean = apply_hour_means(df, means, fallback)
    return FeatureState(means, fallback, indexer, fit_deviations(with_mean))


def add_codes_and_means(df: DataFrame, state: FeatureState) -> DataFrame:
    """Add the hourly mean and the seven code columns."""
    return state.indexer.transform(apply_hour_means(df, state.hour_means, state.fallback_mean))


def assemble(df: DataFrame, out: str = FEATURES) -> DataFrame:
    """Pack the 12 slots into one vector, keeping the categorical metadata."""
    return VectorAssembler(inputCols=VECTOR_INPUTS, outputCol=out).transform(df)


def build_vectors(df: DataFrame, state: FeatureState, key: str, label: str = LABEL,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, label, features) for every row of ``df``."""
    coded = apply_scaling(add_codes_and_means(df, state), state.deviations)
    vec = assemble(coded)
    return vec.select(key, *keep, F.col(label).cast("double").alias("label"), FEATURES)


def vectors_as_arrays(df: DataFrame) -> DataFrame:
    """The feature vector as an array of 12 doubles."""
    return df.withColumn(FEATURES, vector_to_array(FEATURES))


def categorical_arities(indexer: StringIndexerModel) -> list[tuple[int, str, int]]:
    """(slot, name, number of fitted categories) of the seven categorical slots."""
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    return [(slot, index_name(c), len(labels[c])) for slot, c in enumerate(CATEGORICAL_SLOTS)]


def string_index_table(df: DataFrame) -> DataFrame:
    """(column, value, rows, code) of every value of the seven categorical columns.

    Counted with one stacked aggregation (partial counts per task before the
    shuffle), then ranked per column over the small table of distinct values.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in CATEGORICAL_COLUMNS)
    stacked = df.selectExpr(f"stack({len(CATEGORICAL_COLUMNS)}, {pairs}) AS (column, value)")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    rank = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast("double"))
