"""Batch jobs that prepare data for the embedding networks and train them."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blocktime import storage
from blocktime.domain import CANCEL_THRESHOLD, HISTORY_METRICS
from blocktime.functions.literals import array_literal
from blocktime.models.logistic import fit_logistic
from blocktime.models.model import HIDDEN_LAYERS, Model
from blocktime.models.network import (
    DEV_SCHEDULE,
    TrainingSchedule,
    TrainingState,
    fit_network,
    train_epochs,
)
from blocktime.models.scoring import predict_with_models
from blocktime.models.shards import ShardingConfig, training_set
from blocktime.models.store import (
    model_from_dict,
    load_model,
    save_model,
    model_to_dict,
)
from blocktime.operators.evaluation import decision_metric_aggs
from blocktime.operators.features import count_category_codes
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.populations import filter_trainable
from blocktime.operators.sampling import SPLITS, split_train_val_test, with_content_key
from blocktime.schemas import TABLE_SCHEMAS, to_ddl, uppercase_column_names
from blocktime.sinks.files import write_csv, write_metrics, write_parquet
from blocktime.sources.csv_files import read_csv, read_labelled_csv
from blocktime.sources.tables import Source

HISTORY_SCHEMA = {
    "epoch": "int",
    "train_rows": "bigint",
    "val_rows": "bigint",
    **dict.fromkeys(HISTORY_METRICS, "double"),
}


def get_split_glob(output: str, split: str) -> str:
    """Return the glob pattern for the files that :func:`export_splits` writes for one split."""
    return f"{output}/splits/split={split}/*.csv"


def export_splits(labelled_df: DataFrame, output: str, seed: int = 42) -> DataFrame:
    """Write the train, val and test splits as CSV, and return them as read back.

    Rows are assigned to splits by ``row_id``. If any id is missing, a content-based key is used
    instead, and duplicate rows are assigned independently. If the table has no ids at all, the
    column is omitted from the files.
    """
    spark = labelled_df.sparkSession
    schema = dict(TABLE_SCHEMAS["modelvars"])
    path = f"{output}/splits"
    row_id = col("row_id") if "row_id" in labelled_df.columns else lit(None)
    row_count, id_count = labelled_df.agg(count("*"), count(row_id)).first()
    if "row_id" not in labelled_df.columns or id_count == 0 < row_count:
        del schema["row_id"]
    export_df = labelled_df.select(*schema).toDF(*uppercase_column_names(schema))
    keyed_df = (
        export_df.withColumn("key", row_id)
        if id_count == row_count
        else with_content_key(export_df, "key")
    )
    write_csv(split_train_val_test(keyed_df, "key", seed).drop("key"), path, "split")
    for split in SPLITS:
        if not storage.exists(spark, f"{path}/split={split}"):
            write_csv(export_df.filter(lit(False)), f"{path}/split={split}")
    return read_csv(spark, path, uppercase_column_names(schema)).toDF(*schema, "split")


def export_table_splits(
    source: Source, output: str, table: str = "modelvars", seed: int = 42
) -> DataFrame:
    """Run :func:`export_splits` on the named labelled table from a folder or database source."""
    return export_splits(source.read("modelvars", table), output, seed)


def _save_result(spark: SparkSession, state: TrainingState, output: str) -> Model:
    history = {
        name: [epoch[name] for epoch in state.history] for name in HISTORY_METRICS
    }
    storage.write_json(spark, f"{output}/history.json", history)
    return load_model(spark, save_model(spark, state.model, f"{output}/model"))


def train_network(
    spark: SparkSession,
    train_files: str,
    val_files: str,
    kind: str,
    output: str,
    develop: bool = False,
    sharding: ShardingConfig = ShardingConfig(),
) -> Model:
    """Train a ``simple`` or ``deep`` network on labelled CSV files, and return the reloaded model.

    Writes ``model`` and ``history.json``. ``develop`` runs only two epochs of three steps.
    """
    train_df, val_df = (
        read_labelled_csv(spark, files).withColumn("split", lit(split))
        for split, files in (("train", train_files), ("val", val_files))
    )
    trainable_df = filter_trainable(
        train_df.union(val_df).withColumnRenamed("label", "ontime")
    )
    # Ids in external files may be missing or duplicated, so shard on a hash of the whole row.
    keyed_df = trainable_df.withColumn("row_key", xxhash64(*trainable_df.columns))
    with training_set(keyed_df, "row_key", sharding) as dataset:
        state = fit_network(
            dataset, kind, DEV_SCHEDULE if develop else TrainingSchedule()
        )
    return _save_result(spark, state, output)


def resume_training(
    labelled_df: DataFrame,
    key_col: str,
    initial_state: TrainingState,
    schedule: TrainingSchedule,
    output: str,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Train up to the schedule's last epoch, checkpointing every epoch, and return the history.

    Rows whose ``split`` is not ``train`` are used only for validation. If the output folder already
    contains checkpoints, training resumes from the latest one instead of ``initial_state``, and
    produces exactly the same result as an uninterrupted run.
    """
    spark = labelled_df.sparkSession
    state = _load_latest_checkpoint(spark, output) or initial_state
    with training_set(labelled_df, key_col, sharding) as dataset:
        for state in train_epochs(dataset, state, schedule):
            _save_checkpoint(spark, state, output)
    _save_result(spark, state, output)
    history_rows = ([epoch[name] for name in HISTORY_SCHEMA] for epoch in state.history)
    return create_local_dataframe(spark, history_rows, to_ddl(HISTORY_SCHEMA))


def _save_checkpoint(spark: SparkSession, state: TrainingState, output: str) -> None:
    state_dict = {
        **vars(state),
        "model": model_to_dict(state.model),
        "moments": state.moments.tolist(),
    }
    storage.write_json(spark, f"{output}/epochs/{state.epoch:06}.json", state_dict)


def _load_latest_checkpoint(spark: SparkSession, output: str) -> TrainingState | None:
    path = max(storage.glob_paths(spark, f"{output}/epochs/[0-9]*.json"), default=None)
    if path is None:
        return None
    state_dict = storage.read_json(spark, path)
    return TrainingState(
        model_from_dict(state_dict["model"]),
        state_dict["epoch"],
        np.array(state_dict["moments"]),
        state_dict["steps"],
        tuple(state_dict["history"]),
    )


def _fit_networks(
    labelled_df: DataFrame, key_col: str, kinds: Sequence[str]
) -> dict[str, TrainingState]:
    """Train networks on the same shards, holding out 20% of the rows for early stopping."""
    split_df = split_train_val_test(labelled_df, key_col, held_out=0.2, test_share=0)
    with training_set(split_df, key_col) as dataset:
        return {kind: fit_network(dataset, kind) for kind in kinds}


def compare_models(labelled_df: DataFrame, key_col: str, output: str) -> DataFrame:
    """Train all three model kinds on the ``train`` split, and evaluate their decisions on ``test``.

    Writes one folder per kind, their ``predictions`` and ``comparison.json``.
    """
    spark = labelled_df.sparkSession
    train_df = labelled_df.filter("split = 'train'")
    test_df = labelled_df.filter("split = 'test'")
    logistic_path = save_model(
        spark, fit_logistic(train_df).model, f"{output}/logistic/model"
    )
    models = {"logistic": load_model(spark, logistic_path)}
    for kind, state in _fit_networks(train_df, key_col, list(HIDDEN_LAYERS)).items():
        models[kind] = _save_result(spark, state, f"{output}/{kind}")

    scored_df = predict_with_models(test_df, models, [key_col, "ontime"], "kind")
    should_cancel = col("probability") < CANCEL_THRESHOLD
    metrics_df = (
        write_parquet(scored_df, f"{output}/predictions", "kind")
        .groupBy("kind")
        .agg(
            count("*").alias("test_rows"),
            F.sum("ontime").alias("ontime_rows"),
            *decision_metric_aggs(should_cancel),
            avg((should_cancel == (col("ontime") == 0)).cast("int")).alias("accuracy"),
        )
    )
    comparison_df = create_local_dataframe(spark, zip(models), "kind string").join(
        metrics_df, "kind", "left"
    )
    comparison_df = comparison_df.fillna(
        0, [name for name in metrics_df.columns if name != "accuracy"]
    )
    summary_df = comparison_df.agg(
        sort_array(collect_list(struct("*"))).alias("models")
    )
    return write_metrics(summary_df, f"{output}/comparison.json").select(
        inline("models")
    )


def export_embeddings(labelled_df: DataFrame, output: str) -> DataFrame:
    """Train the deep network, and write the embedding ``vector`` of each observed carrier and airport.

    Airports in the same hash bucket share a ``slot`` and vector. ``row_count`` is the number of
    rows that support each code.
    """
    trainable_df = filter_trainable(labelled_df)
    state = _fit_networks(trainable_df, "row_id", ["deep"])["deep"]
    model = _save_result(labelled_df.sparkSession, state, output)
    vector_lookups = [
        when(
            col("feature") == category.name,
            get(array_literal(embedding_table.tolist(), "array<double>"), "slot"),
        )
        for category, embedding_table in zip(model.categories, model.vectors)
    ]
    embeddings_df = count_category_codes(trainable_df, model.categories).withColumn(
        "vector", coalesce(*vector_lookups)
    )
    return write_parquet(embeddings_df, f"{output}/embeddings")
