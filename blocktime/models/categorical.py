"""Interpretable Spark ML logistic regression with one weight per carrier and airport bucket."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, get, lit, pmod, when

from blocktime.domain import NUMERIC_FEATURES
from blocktime.functions.categories import CATEGORICAL_FEATURES, CategoricalFeature
from blocktime.functions.literals import array_literal
from blocktime.models.model import Model

# L2 regularisation, just strong enough to keep the weights of rare airports finite.
DEFAULT_PENALTY = 2e-6


def fit_categorical_logistic(
    labelled: DataFrame,
    categories: Sequence[CategoricalFeature] = CATEGORICAL_FEATURES,
    numeric_features: Sequence[str] = NUMERIC_FEATURES,
    reg_param: float = DEFAULT_PENALTY,
) -> Model:
    """Fit ``ontime`` on one-hot encoded categorical features and non-null numeric features.

    The returned model stores each slot's weight as a one-dimensional embedding.
    """
    if labelled.isEmpty():
        raise ValueError("there are no rows to fit the model on")
    slot_cols = [category.slot_name for category in categories]
    one_hot_cols = [f"{category.name}_indicator" for category in categories]
    # Unknown codes map to an extra last index, which the encoder drops (an all-zero vector).
    # Declaring the cardinality in the column metadata saves the encoder a pass over the data.
    encoded_df = labelled.select(
        "ontime",
        *numeric_features,
        *(
            pmod(category.slot(), category.size + 1).alias(
                category.slot_name,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": category.size + 1}
                },
            )
            for category in categories
        ),
    )
    stages = [
        OneHotEncoder(inputCols=slot_cols, outputCols=one_hot_cols, dropLast=True),
        VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_features], outputCol="features"
        ),
        # Without standardisation, the penalty has almost no effect on the numeric weights.
        LogisticRegression(
            labelCol="ontime",
            family="binomial",
            regParam=reg_param,
            standardization=False,
            tol=1e-5,
        ),
    ]
    lr_model = Pipeline(stages=stages).fit(encoded_df).stages[-1]

    offsets = np.cumsum([category.size for category in categories])
    *embeddings, numeric_weights = np.split(
        lr_model.coefficients.toArray()[:, None], offsets
    )
    kernel = np.vstack([np.ones((len(categories), 1)), numeric_weights])
    # Spark ML returns an infinite intercept when the data contains only one class.
    bias = np.nan_to_num([lr_model.intercept], posinf=30, neginf=-30)
    layers = ((kernel, bias),)
    return Model(
        "categorical",
        tuple(numeric_features),
        layers,
        tuple(categories),
        tuple(embeddings),
    )


def build_weight_table(labelled: DataFrame, model: Model) -> DataFrame:
    """Return each categorical logistic model weight that the data uses, with its row count."""
    ((kernel, bias),) = model.layers
    numeric_weights = kernel[len(model.categories) :]
    weights = {
        "intercept": bias.tolist(),
        **dict(zip(model.numbers, numeric_weights.tolist())),
        **{
            c.name: table[:, 0].tolist()
            for c, table in zip(model.categories, model.vectors)
        },
    }
    slot_exprs = {name: lit(0) for name in weights} | {
        c.name: c.slot() for c in model.categories
    }
    weight_expr = coalesce(
        *(
            when(col("feature") == name, get(array_literal(values, "double"), "slot"))
            for name, values in weights.items()
        )
    )
    return (
        labelled.withColumns(slot_exprs)
        .unpivot([], list(weights), "feature", "slot")
        .groupBy("feature", "slot")
        .agg(count("*").alias("row_count"))
        .filter("slot >= 0")
        .withColumn("weight", weight_expr)
    )
