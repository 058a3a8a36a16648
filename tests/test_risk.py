"""Late risk, delay ranges and explained predictions of single flights."""

import numpy as np
import pytest

from tarmac.operators.delay_ranges import LEAST_FLIGHTS, fit_error_ranges
from tarmac.operators.late_risk import AMOUNTS, CODES, fit_late_risk, late_probability
from tarmac.operators.model import ForestSettings
from tarmac.plans import delay_model, risk

SMALL_FOREST = ForestSettings(num_trees=8, max_depth=5)


def test_late_risk_sees_the_schedule_only(spark):
    # Made-up flights: those of carrier B are late, and the codes of the last were never seen.
    schema = ", ".join([*[f"{c} string" for c in CODES], *[f"{c} int" for c in AMOUNTS], "ArrDelay int"])
    code = lambda carrier: ("1", "1", "1", "9", carrier, "X", "Y", 60, 300)
    train = spark.createDataFrame([(*code("AB"[k % 2]), 15 * (k % 2)) for k in range(200)], schema)
    model = fit_late_risk(train)
    new = spark.createDataFrame([(*code("A"), 99), (*code("A"), None), (*code("B"), 0), (*["?"] * 7, 60, 300, 0)], schema)
    on_time, again, late, unseen = (r.probability for r in late_probability(model, new).collect())
    assert on_time == again < 0.3 and late > 0.7 and 0 <= unseen <= 1
    never = fit_late_risk(train.where("ArrDelay = 0"))
    assert late_probability(never, new).first().probability == pytest.approx(0, abs=1e-6)


def test_error_ranges_leave_out_a_twentieth_on_each_side(spark):
    rows = [(20, float(k)) for k in range(1, 1001)] + [(90, 5000.0)] * (LEAST_FLIGHTS - 1)
    found = fit_error_ranges(spark.createDataFrame(rows, "DepDelay int, error double"))
    assert found[2] == (50.0, 950.0)
    assert found[0] == found[1] == found[3] != found[2]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_held_out_flights_get_risks_and_ranges(spark, request, folder):
    data = request.getfixturevalue(folder)
    test = delay_model.split_rows(spark, data).where("split = 'test'")
    labels = {r.flight_id: r.ArrDelay for r in test.select("flight_id", "ArrDelay").collect()}
    risks = risk.late_risk_before_departure_job(spark, data).collect()
    assert {r.flight_id: r.late for r in risks} == {k: v >= 15 for k, v in labels.items()}
    assert all(0 <= r.probability <= 1 for r in risks)
    ranges = risk.arrival_delay_ranges_job(spark, data).collect()
    assert {r.flight_id: r.label for r in ranges} == labels and all(np.isfinite([r.lower, r.upper]).all() and r.lower <= r.upper for r in ranges)


def test_contributions_add_up_to_the_prediction(spark, data_dir):
    scores = {r.flight_id: r.prediction for r in delay_model.score_departures_job(spark, data_dir, SMALL_FOREST).collect()}
    found = risk.explain_departure_predictions_job(spark, data_dir, SMALL_FOREST).collect()
    assert {r.flight_id: r.prediction for r in found} == scores
    assert len({r.base for r in found}) == 1
    for r in found:
        assert r.base + sum(r.contributions) == pytest.approx(r.prediction)
        assert r.main_feature == risk.SLOT_NAMES[int(np.abs(r.contributions).argmax())]
    assert len({r.main_feature for r in found}) > 1
