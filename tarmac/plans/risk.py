"""What to expect of single flights: the risk of a late arrival, the range of the delay and what drives it.

Everything fitted comes from the training rows, and the results are for the
held-out ones.  The fitted state is kept, or used at once, for flights whose
arrival is not known yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delay_ranges
from tarmac.operators import features as feat
from tarmac.operators.comparison import fit_linear
from tarmac.operators.explanation import explain_predictions, read_trees
from tarmac.operators.late_risk import fit_late_risk, is_late, late_probability
from tarmac.operators.model import DEFAULT_FOREST, ForestSettings
from tarmac.operators.splitting import TEST, TRAIN
from tarmac.plans.delay_model import KEY, DelayModel, landed_split_rows, load_or_fit_delay_model, scorable_departures
from tarmac.plans.model_studies import SLOT_NAMES
from tarmac.session import Stages, new_path, version_path
from tarmac.sources.tables import read_departures

# One training flight in this many measures the errors of the fit on the others.
ERROR_SHARE = 4


def _departed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departed flights that can be scored; their arrival delay is not known yet."""
    return scorable_departures(read_departures(spark, data_dir)).withColumn("ArrDelay", F.lit(None).cast("int"))


def late_risk_before_departure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each held-out flight was to arrive 15 minutes late or more, by its schedule alone.

    The fitted model is kept as ``late_risk_model``; it scores any flights that have the schedule columns.
    """
    rows = landed_split_rows(spark, data_dir)
    model = fit_late_risk(rows.where(F.col("split") == TRAIN))
    model.write().save(version_path(spark, data_dir, "late_risk_model"))
    return late_probability(model, rows.where(F.col("split") == TEST).withColumn("was_late", is_late()), KEY, "was_late").withColumnRenamed(
        "was_late", "late")


def arrival_delay_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range for each held-out flight's arrival delay that holds it nine times out of ten.

    Lands the ranges of the departed flights as ``departure_delay_ranges``, from the same fitted state.
    """
    rows = landed_split_rows(spark, data_dir)
    train = rows.where(F.col("split") == TRAIN)
    features = DelayModel(None, feat.fit_feature_state(train, handle_invalid="keep"))
    vectors = Stages(spark, "delay-ranges").land(features.vectors(train, keep=("DepDelay",)))
    measured = F.pmod(F.xxhash64(KEY), F.lit(ERROR_SHARE)) == 0
    model = fit_linear(vectors.where(~measured))
    errors = delay_ranges.fit_error_ranges(model.transform(vectors.where(measured)).select(
        "DepDelay", (F.col("label") - F.col("prediction")).alias("error")))
    delay_ranges.add_ranges(features.vectors(_departed(spark, data_dir), keep=("DepDelay",)), model, errors, KEY).write.parquet(
        version_path(spark, data_dir, "departure_delay_ranges"))
    return delay_ranges.add_ranges(features.vectors(rows.where(F.col("split") == TEST), keep=("DepDelay",)), model, errors, KEY, "label")


def explain_departure_predictions_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Which features push each departed flight's predicted arrival delay up or down, and by how many minutes."""
    model, _ = load_or_fit_delay_model(spark, data_dir, settings)
    trees = read_trees(model.forest, new_path(spark, "explained_forest"), spark)
    return explain_predictions(model.forest.transform(model.vectors(_departed(spark, data_dir))), trees, SLOT_NAMES, KEY)
