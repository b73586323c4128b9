import json
from dataclasses import replace

import numpy as np
import pytest

from blocktime.jobs.scoring import predict_requests
from blocktime.models import backprop
from blocktime.models.model import build_logistic_model
from blocktime.models.scoring import (
    add_cancel_decision,
    predict_label,
    predict_probability,
)
from blocktime.models.store import load_model, save_model, model_to_dict
from blocktime.plans.inputs import load_saved_model
from tests.support import assert_rows, rows, make_table

REQUEST = {
    "DEP_DELAY": 8,
    "TAXI_OUT": 21.0,
    "DISTANCE": 640,
    "CARRIER": "DL",
    "ORIGIN": "",
    "DEST": "é",
}


@pytest.fixture(scope="module")
def deep(spark, sample_dir):
    return load_saved_model(spark, sample_dir, "deep_10")


def test_model_save_and_load_round_trip(spark, deep, tmp_path):
    loaded = load_model(spark, save_model(spark, deep, str(tmp_path)))
    assert model_to_dict(loaded) == model_to_dict(deep)


def test_invalid_or_missing_models_raise(spark, sample_dir, deep, tmp_path):
    with pytest.raises(ValueError, match="layer 2 gets 64 inputs"):
        replace(deep, layers=deep.layers[::2])
    with pytest.raises(ValueError, match="exactly one unit"):
        replace(deep, layers=deep.layers[:2])
    with pytest.raises(ValueError, match="carrier needs 15 vectors"):
        replace(deep, vectors=deep.vectors[::-1])
    with pytest.raises(ValueError, match="finite"):
        build_logistic_model([0, 1, 2, np.nan])
    with pytest.raises(LookupError, match="deep_99"):
        load_saved_model(spark, sample_dir, "deep_99")
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("size", [1, 7, 1500])
def test_predictions_are_independent_of_batch_size(deep, size):
    rng = np.random.default_rng(0)
    slots = rng.integers(-1, 15, (2100, 3))
    numeric_features = rng.normal(20, 20, (2100, 3))
    batches = [slice(start, start + size) for start in range(0, 2100, size)]
    batched = np.concatenate(
        [
            backprop.predict(deep, slots[batch], numeric_features[batch])
            for batch in batches
        ]
    )
    assert np.array_equal(batched, backprop.predict(deep, slots, numeric_features))


@pytest.mark.parametrize("name", ["logistic", "simple_10", "deep_10"])
def test_scoring_handles_extreme_and_null_features(spark, sample_dir, name):
    flights = (
        {"dep_delay": delay, "taxi_out": 9.0, "distance": 1.0}
        for delay in (-1e9, 1e9, None)
    )
    model = load_saved_model(spark, sample_dir, name)
    scored = predict_probability(make_table(spark, "flights", flights), model)
    assert_rows(
        scored.select("dep_delay", "probability"),
        [(-1e9, 1.0), (1e9, 0.0), (None, None)],
    )


def test_probability_of_one_half_predicts_late(spark):
    flight = make_table(
        spark, "flights", [{"dep_delay": 2.0, "taxi_out": 1.0, "distance": 1.0}]
    )
    scored = add_cancel_decision(
        predict_label(predict_probability(flight, build_logistic_model([0, 1, -1, -1])))
    )
    assert_rows(
        scored.select("probability", "predicted", "cancel_meeting"), [(0.5, 0, True)]
    )


def test_predict_requests_accepts_file_and_in_memory_input(spark, deep, tmp_path):
    model_path = save_model(spark, deep, str(tmp_path / "model"))
    output_dir = str(tmp_path / "out")
    (tmp_path / "request.json").write_text(json.dumps(REQUEST, indent=4))
    from_file = predict_requests(
        spark, tmp_path / "request.json", model_path, output_dir
    )
    ((probability,),) = rows(from_file.select("probability"))
    from_memory = predict_requests(spark, REQUEST, model_path, output_dir)
    assert rows(from_memory.select("probability")) == [(probability,)]

    batch = [
        REQUEST,
        REQUEST | {"TAXI_OUT": True, "DEST": None},
        REQUEST | {"DEST": None},
    ]
    predictions = predict_requests(spark, batch, model_path, output_dir)
    assert rows(
        predictions.select("request_id", "probability", "outcome", "reject_reason")
    ) == [
        (1, probability, "accepted", None),
        (2, None, "quarantined", "wrong_type:TAXI_OUT"),
        (3, None, "quarantined", "missing_field:DEST"),
    ]


@pytest.mark.parametrize("requests", [42, None, b"{}", ["request.json"]])
def test_predict_requests_rejects_unsupported_input_types(spark, tmp_path, requests):
    with pytest.raises(ValueError, match="requests must be"):
        predict_requests(spark, requests, str(tmp_path), str(tmp_path))
