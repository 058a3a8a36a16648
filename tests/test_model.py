"""The delay forest at its full settings: structure, bounds and the baseline it must beat."""

import re

import pytest
from pyspark.sql import functions as F
from tarmac.operators.model import ForestSettings, fit_forest, predict
from tarmac.plans import delay_model as dm
from tarmac.plans import feed


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    model, rows = dm.fit_delay_model(spark, data_dir)
    return model, rows


def test_forest_structure(fitted):
    model, _ = fitted
    trees = model.forest.trees
    assert len(trees) == 100
    assert all(t.depth <= 9 and t.numNodes % 2 == 1 and t.numNodes <= 1023 for t in trees)


def test_categorical_slots_split_by_sets(fitted):
    model, _ = fitted
    text = model.forest.toDebugString
    for slot in range(7):
        assert not re.search(rf"feature {slot} <=", text)
        assert not re.search(rf"feature {slot} >", text)
    assert re.search(r"feature [0-6] (not )?in \{", text)


def test_refit_gives_the_same_forest(spark, fitted):
    model, rows = fitted
    train = model.vectors(rows.where(F.col("split") == "train"))
    again = fit_forest(train, "flight_id")
    test_vectors = model.vectors(rows.where(F.col("split") == "test"))
    a = {r.flight_id: r.prediction for r in predict(model.forest, test_vectors, "flight_id").collect()}
    b = {r.flight_id: r.prediction for r in predict(again, test_vectors, "flight_id").collect()}
    assert a == b


def test_test_labels_do_not_reach_training_features(spark, data_dir, fitted):
    model, rows = fitted
    changed = rows.withColumn("ArrDelay", F.when(F.col("split") == "test", F.lit(999)).otherwise(F.col("ArrDelay")))
    state = dm._train_state(changed)
    assert state.fallback_mean == pytest.approx(model.state.fallback_mean)
    assert state.deviations == pytest.approx(model.state.deviations)


def test_scoring_departures_is_repeatable(spark, data_dir, fitted):
    first = {r.flight_id: r.prediction for r in dm.score_departures_job(spark, data_dir).collect()}
    model, _ = dm.load_or_fit_delay_model(spark, data_dir)
    again = {r.flight_id: r.prediction for r in
             dm.score_frame(model, spark.read.parquet(f"{data_dir}/departures.parquet")).collect()}
    assert first == again and len(first) > 0


def test_prediction_series_numbers_from_zero(spark, data_dir, fitted):
    series = dm.prediction_series_job(spark, data_dir, n=7).orderBy("row_number").collect()
    assert [r.row_number for r in series] == list(range(7))
    with pytest.raises(ValueError):
        dm.prediction_series_job(spark, data_dir, n=-1)


def test_preview_and_metrics_follow_the_predictions(spark, data_dir, fitted):
    preds = sorted((r.flight_id, r.label, r.prediction) for r in dm.forest_predict_job(spark, data_dir).collect())
    preview = dm.prediction_preview_job(spark, data_dir)
    assert preview.columns == ["flight_id", "label", "prediction"]
    assert sorted(map(tuple, preview.collect())) == preds[:50]
    metrics = dm.regression_metrics_job(spark, data_dir).first()
    assert metrics.mse == pytest.approx(sum((y - p) ** 2 for _, y, p in preds) / len(preds))


SMALL_FOREST = ForestSettings(num_trees=8, max_depth=5)


def test_fit_reports_every_tree(spark, odd_dir):
    trees = dm.forest_fit_job(spark, odd_dir, SMALL_FOREST).orderBy("tree").collect()
    assert len(trees) == 8 and all(t.depth <= 5 and t.nodes % 2 == 1 for t in trees)


@pytest.mark.parametrize("job", [dm.delay_model_job, dm.delay_model_reference_fit_job, feed.feed_to_metrics_job])
def test_model_jobs_explain_delays(spark, data_dir, job):
    metrics = job(spark, data_dir, SMALL_FOREST).first()
    assert metrics.rmse == pytest.approx(metrics.mse ** 0.5)
    assert 0 < metrics.r2 < 1
    assert metrics.explained_variance > 0  # in squared minutes, not a share
