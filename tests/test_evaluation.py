import json
import math
import random

import pytest

from blocktime.models.network import should_stop
from blocktime.operators import evaluation
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.histories import (
    find_early_stop_epochs,
    collect_metric_histories,
)
from tests.support import assert_rows, make_table


def _make_scored_df(spark, pairs):
    return create_local_dataframe(spark, pairs, "ontime int, probability double")


def test_probability_equal_to_threshold_does_not_cancel(spark):
    scored_df = _make_scored_df(
        spark, [(0, 0.2), (1, 0.69), (1, 0.7), (0, 0.9), (1, 0.95)]
    )
    assert_rows(evaluation.evaluate_decisions(scored_df), [(2, 0.5, 3, 2 / 3)])
    assert_rows(
        evaluation.evaluate_decisions(scored_df, threshold=0.1), [(0, 0.0, 5, 0.6)]
    )


def test_threshold_sweep_is_exact_at_floating_point_boundaries(spark):
    probabilities = [
        math.nextafter(k / 100, toward)
        for k in range(101)
        for toward in (0, k / 100, 1)
    ]
    sweep = evaluation.sweep_thresholds(
        _make_scored_df(spark, [(1, p) for p in probabilities])
    )
    expected = [(k, sum(p < k / 100 for p in probabilities)) for k in range(1, 100)]
    assert_rows(sweep.select("threshold_pct", "total_cancel"), expected)


def test_extreme_probabilities_are_clipped_only_for_log_loss(spark):
    scored_df = _make_scored_df(spark, [(1, 0.0), (1, 1.0), (1, 0.5), (1, None)])
    loss = -(math.log(1e-7) + math.log(1 - 1e-7) + math.log(0.5)) / 3
    assert_rows(
        evaluation.compute_probability_metrics(scored_df),
        [(3, loss, 1 / 3, math.sqrt(1.25 / 3))],
    )
    bins = evaluation.compute_calibration_bins(scored_df).select("bin", "flights")
    assert_rows(bins, [(0, 1), (5, 1), (9, 1)])


@pytest.mark.usefixtures("many_partitions")
def test_roc_auc_matches_pairwise_reference(spark):
    rng = random.Random(3)
    pairs = [
        (label, rng.randrange(30) / 40 + label / 5)
        for label in rng.choices((0, 1), k=600)
    ]
    ontime, late = (
        [p for label, p in pairs if label == target_label] for target_label in (1, 0)
    )
    auc = sum((a > b) + (a == b) / 2 for a in ontime for b in late) / (
        len(ontime) * len(late)
    )
    auc_df = evaluation.compute_roc_auc(_make_scored_df(spark, pairs), "probability")
    assert_rows(auc_df, [(len(ontime), len(late), auc)])


def _reference_early_stopping(losses):
    for epoch in losses:
        history = {e: loss for e, loss in losses.items() if e <= epoch}
        if stopped := should_stop(list(history.values()), patience=3):
            break
    finite = [
        (loss, e)
        for e, loss in history.items()
        if loss is not None and math.isfinite(loss)
    ]
    best_loss, best_epoch = min(finite, default=(None, None))
    return stopped, epoch, best_epoch, best_loss, len(losses) - len(history)


@pytest.mark.usefixtures("many_partitions")
def test_early_stopping_from_history_matches_training_rule(spark):
    assert should_stop([0.3, 0.3, None, math.nan, 0.4], 3) and not should_stop(
        [0.3, 0.3, 0.4], 3
    )
    rng = random.Random(5)
    invalid_losses = [None, math.nan, math.inf, -math.inf]
    runs = {
        run: {
            epoch: (
                rng.choice(invalid_losses)
                if rng.random() < 0.2
                else float(rng.randrange(4) - step // 2)
            )
            for step, epoch in enumerate(
                sorted(rng.sample(range(1, 20_000), rng.randint(1, 14)))
            )
        }
        for run in range(300)
    }
    runs[-1] = {epoch: 1 / min(epoch, 8191) for epoch in range(1, 8300, 2)}
    history = [
        {"run_id": run, "epoch": epoch, "val_loss": loss}
        for run, losses in runs.items()
        for epoch, loss in losses.items()
    ]
    stop_epochs = find_early_stop_epochs(
        make_table(spark, "training_history", history[::-1] + history[::3])
    )
    assert_rows(
        stop_epochs,
        [(run, *_reference_early_stopping(losses)) for run, losses in runs.items()],
    )


def test_metric_histories_serialize_to_valid_json_with_null_placeholders(spark):
    losses = {4: math.inf, 1: 0.5, 2: math.nan}
    history = [
        {"run_id": 1, "epoch": epoch, "loss": loss} for epoch, loss in losses.items()
    ]
    runs = collect_metric_histories(
        make_table(spark, "training_history", history * 2), ["run_id"]
    )
    (run_json,) = runs.toJSON().collect()
    run = json.loads(run_json)
    assert (run["epochs"], run["loss"], run["rmse"]) == (
        [1, 2, 4],
        [0.5, None, None],
        [None] * 3,
    )
