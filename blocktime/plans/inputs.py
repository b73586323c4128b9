"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.models.model import Model
from blocktime.models.store import load_catalog_models
from blocktime.operators.populations import get_model_flights, split_by_day
from blocktime.sources.tables import read_table

# Names of the active models in the saved_models table.
LOGISTIC_MODEL = "logistic"
SIMPLE_MODEL = "simple_10"
DEEP_MODEL = "deep_10"


def load_flights_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the flight table and the train/test calendar."""
    return read_table(spark, data_dir, "flights"), read_table(
        spark, data_dir, "traindays"
    )


def load_labelled_flights(
    spark: SparkSession, data_dir: str, train: bool | None = None
) -> DataFrame:
    """Load flights eligible for modelling from the train split, test split or both (default)."""
    flights_df, calendar_df = load_flights_and_calendar(spark, data_dir)
    return split_by_day(get_model_flights(flights_df), calendar_df, train)


def load_saved_model(spark: SparkSession, data_dir: str, model_name: str) -> Model:
    """Load a model by name from the saved_models table."""
    return load_catalog_models(
        read_table(spark, data_dir, "saved_models"), [model_name]
    )[model_name]
