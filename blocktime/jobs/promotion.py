"""Retrain the serving network and promote the candidate only if it outperforms the incumbent.

A model registry folder stores every trained model under ``versions``, and a copy of the deployed
one under ``serving``. That copy is a single file and is replaced atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blocktime import storage
from blocktime.jobs.networks import export_splits, get_split_glob, train_network
from blocktime.jobs.scoring import predict_requests
from blocktime.jobs.stages import run_stages
from blocktime.models.model import Model
from blocktime.models.scoring import evaluate_models, predict_probability, probability
from blocktime.models.store import load_model, save_model, save_new_version
from blocktime.schemas import MODEL_INPUT_SCHEMA
from blocktime.sinks.quarantine import filter_accepted
from blocktime.sources.requests import RequestSource


def get_serving_path(registry_dir: str) -> str:
    """Return the path of the serving model in a model registry folder."""
    return f"{registry_dir}/serving"


def deploy_model(spark: SparkSession, model: Model, registry_dir: str) -> None:
    """Save a model as a new version and deploy it without comparing it to the incumbent."""
    save_new_version(spark, model, f"{registry_dir}/versions")
    save_model(spark, model, get_serving_path(registry_dir))


def retrain_and_promote(
    labelled_df: DataFrame,
    eval_df: DataFrame,
    requests: RequestSource,
    registry_dir: str,
    output: str,
    run_id: str,
) -> DataFrame:
    """Train a candidate, promote it if its loss on ``eval_df`` is lower, and score the requests.

    Writes the ``predictions``, and both losses to ``runs/<run_id>/decision.json``. Rerunning with
    the same ``run_id`` skips completed stages. Returns one row per evaluation flight and valid
    request, with the probabilities from the old model, the new model and the one now serving.
    """
    spark = labelled_df.sparkSession
    serving_path = get_serving_path(registry_dir)
    run_dir = f"{output}/runs/{run_id}"
    model_paths = {"old": f"{run_dir}/incumbent", "new": f"{run_dir}/model"}
    eval_df = eval_df.select("flight_id", "ontime", *MODEL_INPUT_SCHEMA)

    def load_models() -> dict[str, Model]:
        return {name: load_model(spark, path) for name, path in model_paths.items()}

    def train() -> None:
        candidate = train_network(
            spark,
            get_split_glob(run_dir, "train"),
            get_split_glob(run_dir, "val"),
            "deep",
            run_dir,
        )
        save_new_version(spark, candidate, f"{registry_dir}/versions")

    def evaluate() -> None:
        save_model(spark, load_model(spark, serving_path), model_paths["old"])
        losses = dict(
            evaluate_models(eval_df, load_models())
            .select("model_name", "loss")
            .collect()
        )
        should_promote = None not in losses.values() and losses["new"] < losses["old"]
        decision = {
            "old_loss": losses["old"],
            "new_loss": losses["new"],
            "promoted": should_promote,
        }
        storage.write_json(spark, f"{run_dir}/decision.json", decision)

    def is_promoted() -> bool:
        return storage.read_json(spark, f"{run_dir}/decision.json")["promoted"]

    def promote() -> None:
        if is_promoted():
            save_model(spark, load_model(spark, model_paths["new"]), serving_path)

    def split() -> None:
        export_splits(labelled_df, run_dir)

    run_stages(
        spark, output, run_id, split=split, train=train, judge=evaluate, promote=promote
    )

    flight_scores = predict_probability(eval_df, load_model(spark, serving_path))
    flight_scores = flight_scores.withColumns(
        {"source": lit("flight"), "id": col("flight_id")}
    )
    request_scores = filter_accepted(
        predict_requests(spark, requests, serving_path, output)
    )
    request_scores = request_scores.withColumns(
        {"source": lit("request"), "id": col("request_id")}
    )
    return flight_scores.unionByName(request_scores, allowMissingColumns=True).select(
        "source",
        "id",
        "ontime",
        *(
            probability(model).alias(f"p_{name}")
            for name, model in load_models().items()
        ),
        lit(is_promoted()).alias("promoted"),
        "probability",
    )
