"""Results of jobs over the same data stay readable when another job, or the same one, runs."""

import pytest

from tarmac.plans import delay_model, flights, history
from tarmac.session import shared_root


@pytest.mark.parametrize("first, second", [
    (history.previous_delay_job, history.chronological_sort_job),
    (history.aircraft_turnaround_job, history.turnaround_delay_report_job),
    (delay_model.flight_features_job, delay_model.standard_scale_job),
    (delay_model.train_fitted_features_job, delay_model.train_feature_vectors_job),
    (flights.clean_flights_job, flights.clean_flights_job),
])
def test_sibling_jobs_leave_each_other_alone(spark, data_dir, first, second):
    held = first(spark, data_dir)
    other = second(spark, data_dir)
    assert other.count() > 0
    assert held.count() > 0


def test_failed_refit_leaves_the_kept_model_in_use(spark, data_dir, monkeypatch):
    settings = delay_model.ForestSettings(num_trees=2, max_depth=2)
    delay_model.fit_delay_model(spark, data_dir, settings)
    mark = delay_model._fingerprint(spark, data_dir, settings)
    kept = delay_model._kept_model(spark, data_dir, mark)

    def fail(self, path):
        self.state.save(f"{path}/state")
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(delay_model.DelayModel, "save", fail)
        with pytest.raises(OSError):
            delay_model.fit_delay_model(spark, data_dir, settings)
    assert delay_model._kept_model(spark, data_dir, mark) == kept
    model, rows = delay_model.load_or_fit_delay_model(spark, data_dir, settings)
    assert delay_model._holdout_predictions(model, rows).count() > 0


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        get = staticmethod(lambda key, default=None: default)

    class Context:
        master, applicationId = "spark://host:7077", "app"

    class Session:
        conf, sparkContext = Conf, Context

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Session)
