"""Model persistence. Weight shapes are always validated on load."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime import storage
from blocktime.domain import NUMERIC_FEATURES
from blocktime.functions.categories import CATEGORICAL_FEATURES, CategoricalFeature
from blocktime.models.model import Model

MODEL_FILE = "model.json"


def model_to_dict(model: Model) -> dict:
    """Convert weights and feature definitions to a JSON-compatible dict, at full precision."""
    return {
        "kind": model.kind,
        "numbers": model.numbers,
        "categories": [asdict(category) for category in model.categories],
        "vectors": [table.tolist() for table in model.vectors],
        "layers": [
            {"kernel": kernel.tolist(), "bias": bias.tolist()}
            for kernel, bias in model.layers
        ],
    }


def model_from_dict(model_dict: Mapping) -> Model:
    """Rebuild a model from the output of :func:`model_to_dict`."""
    return Model(
        kind=model_dict["kind"],
        numbers=tuple(model_dict["numbers"]),
        categories=tuple(
            CategoricalFeature(
                entry["name"], tuple(entry["vocabulary"]), entry["buckets"]
            )
            for entry in model_dict["categories"]
        ),
        vectors=tuple(np.array(table, dtype=float) for table in model_dict["vectors"]),
        layers=tuple(
            (
                np.array(layer["kernel"], dtype=float),
                np.array(layer["bias"], dtype=float),
            )
            for layer in model_dict["layers"]
        ),
    )


def save_model(spark: SparkSession, model: Model, model_dir: str) -> str:
    """Save a model with its feature definitions and return the directory path."""
    storage.write_json(spark, f"{model_dir}/{MODEL_FILE}", model_to_dict(model))
    return model_dir


def _get_latest_version_number(spark: SparkSession, base_dir: str) -> int:
    suffixes = (
        path.rpartition("/v")[2] for path in storage.glob_paths(spark, f"{base_dir}/v*")
    )
    versions = (
        int(suffix)
        for suffix in suffixes
        if suffix.isdigit()
        and storage.exists(spark, f"{base_dir}/v{suffix}/{MODEL_FILE}")
    )
    return max(versions, default=0)


def save_new_version(spark: SparkSession, model: Model, base_dir: str) -> str:
    """Save a model in the next version directory (``v1``, ``v2``, ...) and return its path."""
    return save_model(
        spark, model, f"{base_dir}/v{_get_latest_version_number(spark, base_dir) + 1}"
    )


def get_latest_version_path(spark: SparkSession, base_dir: str) -> str:
    """Return the directory of the latest model saved by :func:`save_new_version`."""
    if not (version := _get_latest_version_number(spark, base_dir)):
        raise FileNotFoundError(f"{base_dir} holds no saved model")
    return f"{base_dir}/v{version}"


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the model saved in ``model_dir``."""
    return model_from_dict(storage.read_json(spark, f"{model_dir}/{MODEL_FILE}"))


def _model_from_catalog_row(row: Mapping) -> Model:
    categories = () if row["kind"] == "logistic" else CATEGORICAL_FEATURES
    return model_from_dict(
        {
            **row,
            "numbers": NUMERIC_FEATURES,
            "categories": [asdict(category) for category in categories],
            "vectors": [row[f"{category.name}_vectors"] for category in categories],
        }
    )


def load_catalog_models(
    catalog_df: DataFrame, names: Sequence[str]
) -> dict[str, Model]:
    """Load models by name from a ``saved_models`` table, which has one row per model."""
    rows = catalog_df.filter(col("model_name").isin(*names)).collect()
    models_by_name = {
        row["model_name"]: _model_from_catalog_row(row.asDict()) for row in rows
    }
    if missing := [name for name in names if name not in models_by_name]:
        raise LookupError(f"no saved model is named {', '.join(missing)}")
    return {name: models_by_name[name] for name in names}


def load_catalog_epoch_models(catalog_df: DataFrame, kind: str) -> dict[int, Model]:
    """Load all models of the given kind from a ``saved_models`` table, keyed by epoch."""
    rows = catalog_df.filter(col("kind") == kind).collect()
    if not rows:
        raise LookupError(f"no saved model is of kind {kind}")
    return {row["epoch"]: _model_from_catalog_row(row.asDict()) for row in rows}
