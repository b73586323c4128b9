import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, xxhash64

from blocktime.domain import HISTORY_METRICS
from blocktime.jobs import networks as jobs
from blocktime.jobs import promotion
from blocktime.models import backprop, network
from blocktime.models.model import init_network
from blocktime.models.network import (
    TrainingSchedule,
    TrainingState,
    fit_network,
    train_epochs,
)
from blocktime.models.scoring import predict_probability
from blocktime.models.shards import ShardingConfig, training_set
from blocktime.models.store import load_model
from blocktime.operators.evaluation import compute_probability_metrics
from blocktime.operators.populations import filter_trainable
from blocktime.operators.sampling import split_train_val_test
from blocktime.plans import scoring as scoring_plans
from blocktime.plans import training as plans
from blocktime.plans.inputs import load_labelled_flights, load_saved_model
from blocktime.plans.scoring_sql import REQUEST_PREDICTIONS
from blocktime.sinks.files import write_csv
from blocktime.sources.tables import read_table
from tests.support import assert_matches_sql, collect_records, rows, make_table


@pytest.fixture(scope="module")
def by_airport(spark):
    """Rows whose label depends only on origin, with unusual codes and a constant feature."""
    label_by_origin = {"AAA": 1, "BBB": 0, "ccc ": 1, "Ďď": 0}
    records = (
        {
            "row_id": i,
            "ontime": label,
            "dep_delay": float(i % 7),
            "taxi_out": 10.0,
            "distance": 100.0 * (i % 11),
            "carrier": [None, "AA", "??"][i % 3],
            "origin": origin,
            "dest": "",
        }
        for i, (origin, label) in enumerate(list(label_by_origin.items()) * 1000)
    )
    return make_table(spark, "modelvars", records)


def _with_split(train, val):
    return train.withColumn("split", lit("train")).union(
        val.withColumn("split", lit("val"))
    )


@pytest.mark.parametrize("kind", ["simple", "deep"])
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(0)
    model = init_network(kind, seed=0)
    weights = rng.normal(0, 0.3, len(model.parameters()))
    batch = rng.integers(-1, 3, (32, 3)), rng.normal(size=(32, 3)), np.arange(32) % 2
    gradient = np.ones_like(weights)
    backprop.fill_gradient(
        model.with_parameters(gradient), model.with_parameters(weights), *batch
    )
    for direction in rng.normal(0, 1e-7, (20, len(weights))):
        loss_plus, loss_minus = (
            backprop.compute_metric_sums(model.with_parameters(weights + step), *batch)[
                0
            ]
            / 32
            for step in (direction, -direction)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-4
        )


@pytest.mark.parametrize("query", [plans.train_simple_model, plans.train_deep_model])
def test_trained_networks_outperform_base_rate_on_held_out_rows(spark, data_dir, query):
    scored = query(spark, data_dir)
    labelled = filter_trainable(read_table(spark, data_dir, "modelvars"))
    splits = split_train_val_test(labelled, "row_id")
    assert rows(scored.drop("probability")) == rows(
        splits.select("row_id", "split", "ontime")
    )
    (base_rate,) = splits.filter("split = 'train'").agg(avg("ontime")).first()
    model_loss, baseline_loss = (
        dict(
            rows(
                compute_probability_metrics(predictions, ["split"]).select(
                    "split", "loss"
                )
            )
        )
        for predictions in (scored, splits.withColumn("probability", lit(base_rate)))
    )
    assert all(
        model_loss[split] < 0.5 * baseline_loss[split] for split in ("val", "test")
    )


def test_training_converges_with_extreme_delay_outliers(spark, sample_dir):
    delay = expr("if(dep_delay > 300, 100 * dep_delay, dep_delay)")
    labelled = filter_trainable(read_table(spark, sample_dir, "modelvars"))
    with_outliers = split_train_val_test(
        labelled.withColumn("dep_delay", delay), "row_id"
    )
    with training_set(with_outliers, "row_id") as data:
        for kind in ("simple", "deep"):
            assert fit_network(data, kind).history[-1]["val_loss"] < 0.25


@pytest.mark.parametrize("per_round", [30, 80])
def test_sharded_training_is_independent_of_input_partitioning(by_airport, per_round):
    sharding = ShardingConfig(50, per_round)
    schedule = TrainingSchedule(last_epoch=2, batch_size=8)
    states = []
    for train, val in [
        (by_airport, by_airport),
        (by_airport.repartition(5), by_airport.limit(0)),
    ]:
        with training_set(_with_split(train, val), "row_id", sharding) as data:
            assert data.train_shards == 80
            states.append(fit_network(data, "deep", schedule))
    assert np.array_equal(*(state.model.parameters() for state in states))
    measured = compute_probability_metrics(
        predict_probability(by_airport, states[0].model)
    ).first()
    reported = [states[0].history[-1][name] for name in HISTORY_METRICS]
    assert reported == pytest.approx([*measured[1:], *measured[1:]])
    assert states[1].history[-1]["val_loss"] is None


def test_clearing_cache_does_not_change_model(spark, by_airport):
    initial_state = TrainingState.starting_from(init_network("deep", 1))
    with training_set(
        _with_split(by_airport, by_airport), "row_id", ShardingConfig(500)
    ) as data:
        *_, cached_state = train_epochs(data, initial_state, TrainingSchedule(3))
        for uncached_state in train_epochs(data, initial_state, TrainingSchedule(3)):
            spark.catalog.clearCache()
    assert np.array_equal(
        uncached_state.model.parameters(), cached_state.model.parameters()
    )


def test_training_stops_early_when_validation_loss_keeps_rising(by_airport):
    flipped_labels = by_airport.withColumn("ontime", 1 - col("ontime"))
    with training_set(_with_split(by_airport, flipped_labels), "row_id") as data:
        state = fit_network(data, "simple")
    assert [epoch["epoch"] for epoch in state.history] == [
        1,
        2,
        3,
        4,
    ] and state.epoch == 4
    assert state.history[-1]["accuracy"] == 1


@pytest.mark.parametrize("rows_in_shard", [1, 64, 1000, 100_001])
def test_epoch_covers_every_row_once_in_batches_of_64(rows_in_shard):
    batches = TrainingSchedule().batches(epoch=1, shard=0, rows=rows_in_shard)
    assert sorted(np.concatenate(batches)) == list(range(rows_in_shard))
    assert all(len(batch) == 64 for batch in batches[:-1])


def test_large_dataset_trains_in_multiple_rounds_and_outperforms_baseline(
    spark, sample_dir
):
    labelled = filter_trainable(read_table(spark, sample_dir, "modelvars"))
    splits = split_train_val_test(labelled, "row_id")
    copy_id = explode(expr("sequence(1, if(split = 'train', 60, 1))"))
    large_df = splits.withColumn("copy", copy_id).withColumn(
        "key", xxhash64("row_id", "copy")
    )
    with training_set(large_df, "key", ShardingConfig(per_round=8)) as data:
        state = fit_network(data, "deep", TrainingSchedule(last_epoch=1))
    assert data.train_rows > 400_000 and data.rounds == 4
    assert state.steps == pytest.approx(
        4 * data.train_rows / data.train_shards / 64, rel=0.02
    )
    (base_rate,) = labelled.agg(avg("ontime")).first()
    baseline_loss = -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(
        1 - base_rate
    )
    assert state.history[-1]["val_loss"] < 0.5 * baseline_loss


def test_development_mode_runs_two_epochs_of_three_steps(spark, by_airport, tmp_path):
    assert [len(batch) for batch in network.DEV_SCHEDULE.batches(1, 0, 10_000)] == [
        64
    ] * 3
    output_dir = str(tmp_path)
    jobs.export_splits(by_airport, output_dir)
    globs = jobs.get_split_glob(output_dir, "train"), jobs.get_split_glob(
        output_dir, "val"
    )
    jobs.train_network(spark, *globs, "deep", output_dir, develop=True)
    history = json.loads((tmp_path / "history.json").read_text())
    assert tuple(history) == HISTORY_METRICS
    assert all(len(values) == 2 for values in history.values())


def test_training_on_files_with_duplicate_ids_is_order_independent(
    spark, by_airport, tmp_path
):
    same_id_df = by_airport.withColumn("row_id", lit(7))
    models = []
    for name, df in {
        "given": same_id_df,
        "sorted": same_id_df.orderBy("origin"),
    }.items():
        output_dir = f"{tmp_path}/{name}"
        write_csv(df, f"{output_dir}/csv")
        files = f"{output_dir}/csv/*.csv"
        models.append(
            jobs.train_network(spark, files, files, "simple", output_dir, develop=True)
        )
    assert np.array_equal(*(model.parameters() for model in models))


def test_restart_skips_completed_epochs_and_matches_uninterrupted_run(
    spark, by_airport, tmp_path
):
    state = TrainingState.starting_from(init_network("deep", 1))
    schedule = TrainingSchedule(3)

    def run_training(output_dir, last_epoch):
        run_schedule = replace(schedule, last_epoch=last_epoch)
        labelled = _with_split(by_airport, by_airport)
        return jobs.resume_training(
            labelled, "row_id", state, run_schedule, str(output_dir)
        )

    run_training(tmp_path / "stopped", 2)
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "stopped" / "epochs").iterdir()
    }
    assert rows(run_training(tmp_path / "stopped", 3)) == rows(
        run_training(tmp_path / "unbroken", 3)
    )
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())
    models = (
        load_model(spark, f"{tmp_path}/{name}/model")
        for name in ("stopped", "unbroken")
    )
    assert np.array_equal(*(model.parameters() for model in models))


def test_resumed_training_starts_from_saved_model_and_reduces_loss(spark, data_dir):
    history = collect_records(plans.resume_deep_training(spark, data_dir))
    assert [epoch["epoch"] for epoch in history] == [3, 4, 5, 6]
    model = load_saved_model(spark, data_dir, "deep_03")
    scored = predict_probability(load_labelled_flights(spark, data_dir), model)
    (_, val_rows, *val), (_, train_rows, *train) = rows(
        compute_probability_metrics(scored, ["split"])
    )
    assert list(history[0].values()) == pytest.approx(
        [3, train_rows, val_rows, *train, *val], 1e-9
    )
    assert history[-1]["loss"] < history[0]["loss"]


def test_all_compared_models_outperform_never_cancel_baseline(spark, data_dir):
    test_df = load_labelled_flights(spark, data_dir, train=False)
    row_count, ontime_count = test_df.agg(count("*"), F.sum("ontime")).first()
    comparison = collect_records(plans.compare_trained_models(spark, data_dir))
    assert [row["kind"] for row in comparison] == ["deep", "logistic", "simple"]
    for row in comparison:
        decisions = "cancel", "noncancel"
        correct_count = sum(
            row[f"total_{name}"] * row[f"correct_{name}"] for name in decisions
        )
        assert (row["test_rows"], row["ontime_rows"]) == (row_count, ontime_count)
        assert row["accuracy"] == pytest.approx(correct_count / row_count)
        assert row["accuracy"] > ontime_count / row_count + 0.05


def test_comparison_saves_models_that_reproduce_its_predictions(
    spark, by_airport, tmp_path
):
    labelled = split_train_val_test(by_airport, "row_id")
    comparison = collect_records(jobs.compare_models(labelled, "row_id", str(tmp_path)))
    assert json.loads((tmp_path / "comparison.json").read_text()) == {
        "models": comparison
    }
    for kind in ("logistic", "simple", "deep"):
        written = spark.read.parquet(f"{tmp_path}/predictions/kind={kind}")
        saved_model = load_model(spark, f"{tmp_path}/{kind}/model")
        rescored = predict_probability(labelled.filter("split = 'test'"), saved_model)
        assert saved_model.kind == kind and rows(written) == rows(
            rescored.select(*written.columns)
        )


def test_learning_curves_are_saved_to_one_history_file(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring_plans, "new_run_folder", lambda *_: str(tmp_path))
    curves = collect_records(
        scoring_plans.learning_curves(spark, sample_dir).orderBy("epoch")
    )
    history = json.loads((tmp_path / "history.json").read_text())
    assert history == {
        name: [epoch[name] for epoch in curves] for name in HISTORY_METRICS
    }


def test_promotion_requires_lower_loss_and_restart_skips_training(
    spark, by_airport, tmp_path
):
    models_dir = f"{tmp_path}/models"
    test_df = by_airport.withColumnRenamed("row_id", "flight_id")
    request = {
        "DEP_DELAY": 1,
        "TAXI_OUT": 10,
        "DISTANCE": 0,
        "CARRIER": "",
        "ORIGIN": "AAA",
        "DEST": "",
    }
    promotion.deploy_model(spark, init_network("deep", 1), models_dir)

    def run_promotion(labelled, run_id):
        inputs = labelled, test_df, [request, {}], models_dir, str(tmp_path), run_id
        (prediction,) = collect_records(
            promotion.retrain_and_promote(*inputs).filter("source = 'request'")
        )
        decision = json.loads(
            (tmp_path / "runs" / run_id / "decision.json").read_text()
        )
        assert prediction["promoted"] == (decision["new_loss"] < decision["old_loss"])
        return prediction

    better = run_promotion(by_airport, "first")
    assert better["promoted"] and better["probability"] == better["p_new"] > 0.9
    assert run_promotion(by_airport.limit(0), "first") == better
    worse = run_promotion(by_airport.withColumn("ontime", 1 - col("ontime")), "second")
    assert (
        not worse["promoted"]
        and worse["probability"] == worse["p_old"] == better["p_new"]
    )
    assert len(list(tmp_path.glob("models/versions/*/model.json"))) == 3
    assert (
        spark.read.parquet(f"{tmp_path}/predictions/outcome=quarantined").count() == 1
    )


def test_retraining_scores_each_test_flight_and_valid_request_once(spark, sample_dir):
    scored = plans.retrain_and_promote(spark, sample_dir).cache()
    flights, requests = (
        scored.filter(col("source") == name) for name in ("flight", "request")
    )
    test_df = load_labelled_flights(spark, sample_dir, train=False).select(
        "flight_id", "ontime"
    )
    assert rows(flights.select("id", "ontime")) == rows(test_df.distinct())
    reference_sql = f"""
        SELECT request_id AS id, probability AS p_old FROM ({REQUEST_PREDICTIONS}) WHERE valid
    """
    assert_matches_sql(requests.select("id", "p_old"), reference_sql, sample_dir)
    old_loss, new_loss = (
        compute_probability_metrics(flights.withColumn("probability", col(name)))
        .first()
        .loss
        for name in ("p_old", "p_new")
    )
    assert rows(scored.select("promoted").distinct()) == [(new_loss < old_loss,)]
    assert scored.filter("NOT probability <=> if(promoted, p_new, p_old)").isEmpty()
    scored.unpersist()


def test_exported_embeddings_separate_ontime_and_late_airports(
    spark, by_airport, tmp_path
):
    exported = collect_records(jobs.export_embeddings(by_airport, str(tmp_path)))
    vectors = {row["code"]: np.array(row["vector"]) for row in exported}
    assert sorted(vectors) == ["AA", "AAA", "BBB", "ccc ", "Ďď"]
    assert vectors["AAA"] @ vectors["ccc "] > 0 > vectors["AAA"] @ vectors["BBB"]
    model = load_model(spark, str(tmp_path / "model"))
    tables = {
        category.name: table for category, table in zip(model.categories, model.vectors)
    }
    assert all(
        tables[row["feature"]][row["slot"]].tolist() == row["vector"]
        for row in exported
    )
