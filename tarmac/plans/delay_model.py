"""The delay model jobs: features, split, forest, scoring and metrics.

``delay_model_job`` is the production job: it lands the clean rows with
their split, fits all feature state (hourly means, codes, deviations) on
training rows only, trains the forest, keeps forest and state together in
the model folder, lands the hold-out predictions and returns the metrics.
Later jobs (prediction views, departure scoring) load that model when it
was fitted on the same input, and fit it otherwise.

``delay_model_reference_fit`` follows the application's original order:
feature state fitted on all clean rows before the split, so test labels
reach the hourly-mean feature.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import CATEGORICAL_COLUMNS, CLEAN_COLUMNS, SCALED_COLUMNS, index_name
from tarmac.operators import features as feat
from tarmac.operators.evaluation import regression_metrics
from tarmac.operators.lookup import landed_lookup
from tarmac.operators.model import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    predict,
    prediction_preview,
    prediction_series,
    tree_summary,
)
from tarmac.operators.cleaning import CLEAN_FLIGHTS_SQL as _CLEAN_SQL
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.records import CURRENT_RECORDS_SQL as _CURRENT_SQL
from tarmac.operators.records import latest_records
from tarmac.operators.splitting import split_sql
from tarmac.plans.sqltext import with_ctes
from tarmac.operators.splitting import DEFAULT_SEED, DEFAULT_TRAIN_WEIGHT, TEST, TRAIN, with_split
from tarmac.functions.parsing import hhmm_hour, parse_int
from tarmac.plans.flights import clean_frame
from tarmac.session import Stages, output_path, version_path
from tarmac.sources.csv_files import csv_scan
from tarmac.sources.tables import read_departures, read_ontime

KEY = "flight_id"
MODEL_FOLDER = "delay_model"
_VERSION_SCHEMA = "path string, rows_path string, fingerprint string"


def _land(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with their train/test split, computed (not landed)."""
    return with_split(clean_frame(spark, data_dir), KEY)


def landed_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with their split, landed as ``split_rows``.

    Fitting feature state takes several passes (means, codes, deviations);
    they read the landed table instead of reducing the delivered versions
    again each time.
    """
    return _land(split_rows(spark, data_dir), version_path(spark, data_dir, "split_rows"))


def fitted_on_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.FeatureState]:
    """The clean flights, landed as ``feature_fit_rows``, and feature state fitted on all of them."""
    clean = _land(clean_frame(spark, data_dir), version_path(spark, data_dir, "feature_fit_rows"))
    return clean, feat.fit_feature_state(clean)


# ------------------------------------------------------------ feature jobs

def flight_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight with its hourly mean delay and seven category codes."""
    clean, state = fitted_on_all(spark, data_dir)
    out = feat.add_codes_and_means(clean, state)
    return out.select(KEY, *CLEAN_COLUMNS, feat.MEAN, *[index_name(c) for c in CATEGORICAL_COLUMNS])


def join_group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight paired with the mean delay of its scheduled hour."""
    clean = Stages(spark, "clean").land(clean_frame(spark, data_dir))
    means = landed_lookup(feat.fit_hour_means(clean))
    return clean.join(means, "CRSDepTime", "inner").select(KEY, "CRSDepTime", "ArrDelay", feat.MEAN)


def string_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts and frequency-ranked codes of the seven categorical columns."""
    return feat.string_index_table(clean_frame(spark, data_dir))


def categorical_slots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven categorical slots with their observed number of categories."""
    clean = clean_frame(spark, data_dir)
    rows = feat.categorical_arities(feat.fit_indexer(clean))
    return spark.createDataFrame(rows, "slot int, name string, arity int")


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four continuous features of every clean flight, scaled without centring."""
    clean, state = fitted_on_all(spark, data_dir)
    scaled = feat.apply_scaling(feat.apply_hour_means(clean, state.hour_means, state.fallback_mean),
                                state.deviations)
    return scaled.select(KEY, *[feat.scaled_name(c) for c in SCALED_COLUMNS])


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 12-slot feature vectors of all clean flights, state fitted on all rows."""
    clean, state = fitted_on_all(spark, data_dir)
    return feat.vectors_as_arrays(feat.build_vectors(clean, state, KEY))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train/test split of every clean flight."""
    return split_rows(spark, data_dir).select(KEY, "split")


def _train_state(rows: DataFrame) -> feat.FeatureState:
    return feat.fit_feature_state(rows.where(F.col("split") == TRAIN), handle_invalid="keep")


def train_fitted_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means and codes fitted on training rows only, for every clean flight."""
    rows = landed_split_rows(spark, data_dir)
    out = feat.add_codes_and_means(rows, _train_state(rows))
    return out.select(KEY, "split", feat.MEAN, *[index_name(c) for c in CATEGORICAL_COLUMNS])


def train_feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every clean flight with all state fitted on training rows."""
    rows = landed_split_rows(spark, data_dir)
    return feat.vectors_as_arrays(feat.build_vectors(rows, _train_state(rows), KEY, keep=("split",)))


# ------------------------------------------------------------ model store

def _fingerprint(spark: SparkSession, data_dir: str, settings: ForestSettings) -> str:
    """A digest of the input files and the settings, read from file metadata only.

    Path, size and modification time of every input file (the hidden
    ``_metadata`` column) and the row count identify the input; the scan
    reads no column data (an empty ``ReadSchema``), so checking whether a
    kept model is current costs a listing and the Parquet footers, not a
    pass over the records.
    """
    files = read_ontime(spark, data_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    row = (files.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64("file_path", "file_size", "file_modification_time")
                            .cast("decimal(38,0)")).alias("h"))
                .first())
    return json.dumps({"rows": row["n"], "hash": str(row["h"]), "settings": settings.as_dict()}, sort_keys=True)


class DelayModel:
    """A fitted forest with the feature state it was trained with."""

    def __init__(self, forest: RandomForestRegressionModel, state: feat.FeatureState):
        self.forest = forest
        self.state = state

    def save(self, path: str) -> None:
        self.forest.write().save(f"{path}/forest")
        self.state.save(f"{path}/state")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "DelayModel":
        return DelayModel(RandomForestRegressionModel.load(f"{path}/forest"),
                          feat.FeatureState.load(spark, f"{path}/state"))

    def vectors(self, rows: DataFrame, key: str = KEY, keep: tuple[str, ...] = ()) -> DataFrame:
        return feat.build_vectors(rows, self.state, key, keep=keep)


def _keep_model(spark: SparkSession, data_dir: str, model: DelayModel, rows_path: str, fingerprint: str) -> None:
    """Save a new version of the model, then name it as the current one.

    The list of versions only grows, by one file per finished save, so a fit
    that fails midway leaves the model before it in use.
    """
    path = version_path(spark, data_dir, MODEL_FOLDER)
    model.save(path)
    spark.createDataFrame([(path, rows_path, fingerprint)], _VERSION_SCHEMA).coalesce(1) \
         .write.mode("append").json(output_path(spark, data_dir, f"{MODEL_FOLDER}_versions"))


def _kept_model(spark: SparkSession, data_dir: str, fingerprint: str) -> tuple[str, str] | None:
    """Folders of the newest kept model with this fingerprint and of the rows it was fitted on."""
    try:
        versions = spark.read.schema(_VERSION_SCHEMA).json(output_path(spark, data_dir, f"{MODEL_FOLDER}_versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = versions.where(F.col("fingerprint") == fingerprint).orderBy(F.desc("path")).first()
    return row and (row["path"], row["rows_path"])


def fit_delay_model(spark: SparkSession, data_dir: str,
                    settings: ForestSettings = DEFAULT_FOREST) -> tuple[DelayModel, DataFrame]:
    """Fit state on training rows and train the forest; returns the model and landed rows."""
    rows_path = version_path(spark, data_dir, "delay_model_rows")
    rows = _land(split_rows(spark, data_dir), rows_path)
    state = _train_state(rows)
    model = DelayModel(None, state)
    train = model.vectors(rows.where(F.col("split") == TRAIN))
    model.forest = fit_forest(train, KEY, settings)
    _keep_model(spark, data_dir, model, rows_path, _fingerprint(spark, data_dir, settings))
    return model, rows


def load_or_fit_delay_model(spark: SparkSession, data_dir: str,
                            settings: ForestSettings = DEFAULT_FOREST) -> tuple[DelayModel, DataFrame]:
    """The stored model when it was fitted on this input with these settings, else a new fit."""
    kept = _kept_model(spark, data_dir, _fingerprint(spark, data_dir, settings))
    if kept:
        return DelayModel.load(spark, kept[0]), spark.read.parquet(kept[1])
    return fit_delay_model(spark, data_dir, settings)


def _holdout_predictions(model: DelayModel, rows: DataFrame) -> DataFrame:
    return predict(model.forest, model.vectors(rows.where(F.col("split") == TEST)), KEY)


# ------------------------------------------------------------ model jobs

def delay_model_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Clean, split, fit features on training rows, train, predict the hold-out, report metrics."""
    model, rows = fit_delay_model(spark, data_dir, settings)
    preds = _land(_holdout_predictions(model, rows), version_path(spark, data_dir, "delay_predictions"))
    return regression_metrics(preds)


def forest_fit_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Train and keep the delay forest; one row per tree with its depth and node count."""
    model, _ = fit_delay_model(spark, data_dir, settings)
    return spark.createDataFrame(tree_summary(model.forest), "tree int, depth int, nodes int")


def forest_predict_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Hold-out predictions of the kept forest."""
    model, rows = load_or_fit_delay_model(spark, data_dir, settings)
    return _holdout_predictions(model, rows)


def regression_metrics_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Error metrics of the kept forest's hold-out predictions."""
    return regression_metrics(forest_predict_job(spark, data_dir, settings))


def prediction_preview_job(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first 50 hold-out predictions in flight_id order."""
    return prediction_preview(forest_predict_job(spark, data_dir), KEY, n)


def prediction_series_job(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Numbered real and predicted delays of the first n hold-out flights."""
    return prediction_series(forest_predict_job(spark, data_dir), KEY, n)


def reference_fit_metrics(spark: SparkSession, clean: DataFrame, key: str, predictions_path: str,
                          settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Fit feature state on all ``clean`` rows, then split by ``key``, train and evaluate."""
    state = feat.fit_feature_state(clean)
    vectors = with_split(feat.build_vectors(clean, state, key), key)
    forest = fit_forest(vectors.where(F.col("split") == TRAIN), key, settings)
    preds = _land(predict(forest, vectors.where(F.col("split") == TEST), key), predictions_path)
    return regression_metrics(preds)


def delay_model_reference_fit_job(spark: SparkSession, data_dir: str,
                                  settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """The delay job with feature state fitted on all clean rows before the split."""
    clean = _land(clean_frame(spark, data_dir), version_path(spark, data_dir, "reference_fit_rows"))
    return reference_fit_metrics(spark, clean, KEY, version_path(spark, data_dir, "reference_fit_predictions"),
                                 settings)


def csv_delay_model_job(spark: SparkSession, csv_path: str, train_weight: float = DEFAULT_TRAIN_WEIGHT,
                        seed: int = DEFAULT_SEED, label: str = "ArrDelay",
                        settings: ForestSettings = DEFAULT_FOREST, multi_line: bool = True) -> DataFrame:
    """Train and test the delay forest from CSV files with a header.

    The files name ``flight_id`` and the source columns.  ``train_weight`` is
    the share of flights to train on, ``seed`` draws the split, ``label`` is
    the typed column to predict.  All feature state is fitted on training
    rows.  Pass ``multi_line=False`` when no field holds a line break, so that
    large files are read by many tasks.  Keeps the forest with its state and the hold-out predictions
    (flight_id, label, prediction); returns one row with the rows of each
    side and the error metrics.
    """
    records = csv_scan(spark, csv_path, multi_line=multi_line).withColumn(KEY, F.col(KEY).cast("long"))
    rows = _land(with_split(clean_flights(records, key=KEY), KEY, seed, train_weight),
                 version_path(spark, csv_path, "csv_model_rows"))
    train, test = rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)
    state = feat.fit_feature_state(train, handle_invalid="keep", label=label)
    forest = fit_forest(feat.build_vectors(train, state, KEY, label=label), KEY, settings)
    DelayModel(forest, state).save(version_path(spark, csv_path, "csv_model"))
    preds = _land(predict(forest, feat.build_vectors(test, state, KEY, label=label), KEY),
                  version_path(spark, csv_path, "csv_predictions"))
    sides = rows.agg(F.count_if(F.col("split") == TRAIN).alias("train_rows"), F.count_if(F.col("split") == TEST).alias("test_rows"))
    return sides.join(regression_metrics(preds).select("mse", "rmse", "r2"), how="cross")


# ------------------------------------------------------------ scoring

_DEPARTURE_INTS = (("Month", "Month"), ("DayofMonth", "DayOfMonth"), ("DayOfWeek", "DayOfWeek"),
                   ("CRSElapsedTime", "CRSElapsedTime"), ("DepDelay", "DepDelay"),
                   ("Distance", "Distance"), ("TaxiOut", "TaxiOut"))


def scorable_departures(departures: DataFrame, key: str = KEY) -> DataFrame:
    """Latest take-off message per flight, typed, keeping those with every feature present."""
    latest = latest_records(departures, key)
    typed = latest.select(key, *[parse_int(s).alias(d) for s, d in _DEPARTURE_INTS],
                          hhmm_hour("DepTime").alias("DepTime"), hhmm_hour("CRSDepTime").alias("CRSDepTime"),
                          "UniqueCarrier", "Origin", "Dest")
    ok = None
    for c in typed.columns:
        ok = F.col(c).isNotNull() if ok is None else (ok & F.col(c).isNotNull())
    return typed.where(ok)


def score_frame(model: DelayModel, departures: DataFrame, key: str = KEY) -> DataFrame:
    """(key, prediction) of every scorable departure."""
    rows = scorable_departures(departures, key).withColumn("ArrDelay", F.lit(None).cast("int"))
    return model.forest.transform(model.vectors(rows, key)).select(key, "prediction")


def score_departures_job(spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Predict the arrival delay of each departed flight and land the scores."""
    model, _ = load_or_fit_delay_model(spark, data_dir, settings)
    scores = score_frame(model, read_departures(spark, data_dir))
    return _land(scores, version_path(spark, data_dir, "departure_scores"))



# ------------------------------------------------------------ oracles


_CODE_SELECTS = ",\n".join(
    f"(SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = CAST(f.{c} AS VARCHAR)) AS {c}Indx"
    for c in CATEGORICAL_COLUMNS)

_STACKED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM fit_rows" for c in CATEGORICAL_COLUMNS)

# DuckDB: value counts and codes of the categorical columns over ``fit_rows``.
CODES_SQL = f"""
SELECT column_name, value, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS code
FROM ({_STACKED_SQL}) s GROUP BY column_name, value
"""

_BASE = [("current", _CURRENT_SQL), ("clean", _CLEAN_SQL)]
_ALL_FIT = _BASE + [("fit_rows", "SELECT * FROM clean"), ("codes", CODES_SQL),
                    ("means", "SELECT CRSDepTime, avg(ArrDelay) AS MeanArrDelay FROM fit_rows GROUP BY CRSDepTime")]
_FEATURES_BODY = f"""
SELECT f.flight_id, {", ".join("f." + c for c in CLEAN_COLUMNS)}, m.MeanArrDelay,
{_CODE_SELECTS}
FROM clean f JOIN means m ON f.CRSDepTime = m.CRSDepTime
"""

FLIGHT_FEATURES_SQL = with_ctes(_ALL_FIT, _FEATURES_BODY)

JOIN_GROUP_MEAN_SQL = with_ctes(_ALL_FIT, """
SELECT f.flight_id, f.CRSDepTime, f.ArrDelay, m.MeanArrDelay
FROM clean f JOIN means m ON f.CRSDepTime = m.CRSDepTime""")

STRING_INDEX_SQL = with_ctes(_ALL_FIT, """
SELECT column_name AS "column", value, CAST(rows AS BIGINT) AS rows, code FROM codes""")

CATEGORICAL_SLOTS_SQL = with_ctes(_ALL_FIT, """
SELECT CAST(slot AS INTEGER) AS slot, name, CAST(arity AS INTEGER) AS arity FROM (
  SELECT 0 AS slot, 'MonthIndx' AS name, count(DISTINCT Month) AS arity FROM clean UNION ALL
  SELECT 1, 'DayOfMonthIndx', count(DISTINCT DayOfMonth) FROM clean UNION ALL
  SELECT 2, 'DayOfWeekIndx', count(DISTINCT DayOfWeek) FROM clean UNION ALL
  SELECT 3, 'UniqueCarrierIndx', count(DISTINCT UniqueCarrier) FROM clean UNION ALL
  SELECT 4, 'OriginIndx', count(DISTINCT Origin) FROM clean UNION ALL
  SELECT 5, 'DestIndx', count(DISTINCT Dest) FROM clean UNION ALL
  SELECT 6, 'CRSDepTimeIndx', count(DISTINCT CRSDepTime) FROM clean) s""")

_FEATURED = _ALL_FIT + [("featured", _FEATURES_BODY)]
_DEV_SQL = ("SELECT " + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in SCALED_COLUMNS) + " FROM featured")


def _scaled(c: str) -> str:
    return f"CASE WHEN d.s_{c} IS NULL OR d.s_{c} = 0 THEN 0.0 ELSE CAST(x.{c} AS DOUBLE) / d.s_{c} END"


STANDARD_SCALE_SQL = with_ctes(_FEATURED + [("dev", _DEV_SQL)], "SELECT x.flight_id, " + ", ".join(
    f"{_scaled(c)} AS {c}_scaled" for c in SCALED_COLUMNS) + " FROM featured x, dev d")

_VECTOR_SQL = ("[" + ", ".join([f"x.{c}Indx" for c in ("Month", "DayOfMonth", "DayOfWeek", "UniqueCarrier",
                                                          "Origin", "Dest", "CRSDepTime")]
                               + ["CAST(x.CRSElapsedTime AS DOUBLE)"] + [_scaled(c) for c in SCALED_COLUMNS]) + "]")

FEATURE_VECTORS_SQL = with_ctes(_FEATURED + [("dev", _DEV_SQL)], f"""
SELECT x.flight_id, CAST(x.ArrDelay AS DOUBLE) AS label, {_VECTOR_SQL} AS features
FROM featured x, dev d""")

TRAIN_TEST_SPLIT_SQL = with_ctes(_BASE, f"SELECT flight_id, {split_sql('flight_id')} AS split FROM clean")

_SPLIT = _BASE + [("rows", f"SELECT *, {split_sql('flight_id')} AS split FROM clean"),
                  ("fit_rows", "SELECT * FROM rows WHERE split = 'train'"), ("codes", CODES_SQL),
                  ("means", "SELECT CRSDepTime, avg(ArrDelay) AS MeanArrDelay FROM fit_rows GROUP BY CRSDepTime"),
                  ("fallback", "SELECT avg(ArrDelay) AS m FROM fit_rows"),
                  ("arity", "SELECT column_name, count(*) AS k FROM codes GROUP BY column_name")]

_TRAIN_CODE_SELECTS = ",\n".join(
    f"COALESCE((SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = CAST(f.{c} AS VARCHAR)),"
    f" (SELECT CAST(k AS DOUBLE) FROM arity a WHERE a.column_name = '{c}')) AS {c}Indx"
    for c in CATEGORICAL_COLUMNS)

_TRAIN_FEATURES_BODY = f"""
SELECT f.*, COALESCE(m.MeanArrDelay, (SELECT m FROM fallback)) AS MeanArrDelay,
{_TRAIN_CODE_SELECTS}
FROM rows f LEFT JOIN means m ON f.CRSDepTime = m.CRSDepTime
"""

TRAIN_FITTED_FEATURES_SQL = with_ctes(_SPLIT + [("featured", _TRAIN_FEATURES_BODY)], """
SELECT flight_id, split, MeanArrDelay, """ + ", ".join(f"{c}Indx" for c in CATEGORICAL_COLUMNS) + " FROM featured")

_TRAIN_DEV_SQL = ("SELECT " + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in SCALED_COLUMNS)
                  + " FROM featured WHERE split = 'train'")

TRAIN_FEATURE_VECTORS_SQL = with_ctes(_SPLIT + [("featured", _TRAIN_FEATURES_BODY), ("dev", _TRAIN_DEV_SQL)], f"""
SELECT x.flight_id, x.split, CAST(x.ArrDelay AS DOUBLE) AS label, {_VECTOR_SQL} AS features
FROM featured x, dev d""")
