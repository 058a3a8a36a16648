"""How likely a flight is to arrive late, from what its schedule says."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.columns import LABEL

LATE_MINUTES = 15
CODES = ("Month", "DayOfMonth", "DayOfWeek", "CRSDepTime", "UniqueCarrier", "Origin", "Dest")
AMOUNTS = ("CRSElapsedTime", "Distance")
# Holds back the effects of rare codes, which would otherwise repeat the chance of a few flights.
PENALTY = 0.01


def is_late() -> Column:
    """True for an arrival at least 15 minutes after schedule."""
    return F.col(LABEL) >= LATE_MINUTES


def fit_late_risk(train: DataFrame, penalty: float = PENALTY) -> PipelineModel:
    """A logistic fit with one effect per code value; values that it never saw have none."""
    indexed, encoded = [f"{c}_index" for c in CODES], [f"{c}_effect" for c in CODES]
    steps = [StringIndexer(inputCols=list(CODES), outputCols=indexed, handleInvalid="keep"),
             OneHotEncoder(inputCols=indexed, outputCols=encoded),
             VectorAssembler(inputCols=[*encoded, *AMOUNTS], outputCol="schedule"),
             LogisticRegression(featuresCol="schedule", labelCol="late", probabilityCol="chances", regParam=penalty)]
    return Pipeline(stages=steps).fit(train.select(*CODES, *AMOUNTS, is_late().cast("double").alias("late")))


def late_probability(model: PipelineModel, flights: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the ``probability`` of a late arrival, from the schedule columns of ``flights`` alone."""
    chances = vector_to_array("chances")
    # With flights of one outcome only, the fit may know no second class.
    return model.transform(flights).select(*keep, F.coalesce(F.try_element_at(chances, F.lit(2)), F.lit(0.0)).alias("probability"))
