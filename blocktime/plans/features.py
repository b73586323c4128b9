"""Queries that prepare and profile model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime.functions.categories import CATEGORICAL_FEATURES
from blocktime.jobs.networks import export_splits
from blocktime.operators import features, sampling
from blocktime.operators.populations import filter_scorable
from blocktime.plans.inputs import DEEP_MODEL, load_labelled_flights, load_saved_model
from blocktime.schemas import MODEL_INPUT_SCHEMA
from blocktime.session import new_run_folder
from blocktime.sources.tables import read_table

CATEGORY_COLUMNS = tuple(category.name for category in CATEGORICAL_FEATURES)


def assemble_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and feature vector for each completed flight on a training or test day."""
    return features.assemble_features(load_labelled_flights(spark, data_dir)).select(
        "flight_id", "split", col("ontime").cast("double").alias("label"), "features"
    )


def export_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled table to train, validation and test CSV files and read them back."""
    labelled_df = read_table(spark, data_dir, "modelvars")
    splits_df = export_splits(labelled_df, new_run_folder(spark, "splits"))
    return splits_df.select("row_id", "split", "ontime", *MODEL_INPUT_SCHEMA)


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row a shard, 64-row batch and batch position for each of two epochs."""
    row_ids_df = read_table(spark, data_dir, "modelvars").select("row_id")
    return sampling.assign_shuffled_batches(row_ids_df, "row_id", epochs=2)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's carrier as a vocabulary index and both airports as hash buckets."""
    encoded_df = features.encode_categories(read_table(spark, data_dir, "modelvars"))
    return encoded_df.select(
        "row_id", *(category.slot_name for category in CATEGORICAL_FEATURES)
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse vectors of one-hot and numeric features for rows with no missing numeric values."""
    scorable_df = filter_scorable(read_table(spark, data_dir, "modelvars"))
    return features.one_hot_encode(scorable_df).select("row_id", "slots", "slot_values")


def embed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deployed deep network's twelve input features for each row."""
    model = load_saved_model(spark, data_dir, DEEP_MODEL)
    labelled_df = read_table(spark, data_dir, "modelvars")
    embedding_tables = {
        category: table.tolist()
        for category, table in zip(model.categories, model.vectors)
    }
    embedded_df = features.embed_categories(labelled_df, embedding_tables)
    return embedded_df.select(
        "row_id", *embedded_df.columns[len(labelled_df.columns) :], *model.numbers
    )


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash bucket collisions between airports and count the affected rows."""
    return features.find_hash_collisions(read_table(spark, data_dir, "modelvars"))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of carriers, airports and routes for sizing hash buckets."""
    column_groups = {
        **{name: [name] for name in CATEGORY_COLUMNS},
        "route": ["origin", "dest"],
    }
    return features.estimate_category_cardinality(
        read_table(spark, data_dir, "modelvars"), column_groups
    )


def ontime_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and mean departure delay for each carrier, origin and destination."""
    return features.compute_ontime_rate_by_category(
        read_table(spark, data_dir, "modelvars"), CATEGORY_COLUMNS
    )
