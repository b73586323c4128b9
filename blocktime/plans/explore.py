"""Queries for exploratory analysis of the flight table."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import explore, populations, quantiles
from blocktime.operators.sampling import sample_training_flights
from blocktime.plans.inputs import load_flights_and_calendar
from blocktime.session import new_run_folder
from blocktime.sinks.files import write_parquet
from blocktime.sources.tables import query_views, read_table

LABELLED_COLUMNS = (
    "flight_id",
    "fl_date",
    "distance",
    "dep_delay",
    "arr_delay",
    "ontime",
)
PLOTTED_COLUMNS = ("distance", "dep_delay")
MODEL_COLUMNS = ("dep_delay", "taxi_out", "arr_delay", "distance")

TRAINING_SET_STATEMENT = """
SELECT flight_id, fl_date, distance, dep_delay, arr_delay, IF(arr_delay < 15, 1, 0) AS ontime
FROM flights JOIN traindays USING (fl_date)
WHERE is_train_day AND dep_delay IS NOT NULL
"""


def _load_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = populations.get_training_flights(
        *load_flights_and_calendar(spark, data_dir)
    )
    return training_df.select(*LABELLED_COLUMNS)


def _load_completed_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, calendar_df = load_flights_and_calendar(spark, data_dir)
    return populations.split_by_day(
        populations.filter_completed(flights), calendar_df, train=True
    )


def query_flight_views(
    spark: SparkSession, data_dir: str, statement: str = TRAINING_SET_STATEMENT
) -> DataFrame:
    """Run SQL against the ``flights`` and ``traindays`` views, selecting the training set by default."""
    flights, calendar_df = load_flights_and_calendar(spark, data_dir)
    return query_views(spark, statement, flights=flights, traindays=calendar_df)


def preview_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flights under 2,000 miles with a departure delay above -20 minutes."""
    bounds = {"dep_delay": (-20, None), "distance": (None, 2000)}
    filtered_df = populations.filter_open_ranges(
        read_table(spark, data_dir, "flights"), bounds
    )
    return explore.preview(filtered_df, key="flight_id")


def count_ontime_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and on-time arrivals on training, test and unassigned days."""
    return populations.count_ontime_by_split(
        *load_flights_and_calendar(spark, data_dir)
    )


def audit_train_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose flights are in both splits, in neither split, or duplicated."""
    return populations.audit_calendar(*load_flights_and_calendar(spark, data_dir))


def describe_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the model columns over completed training flights."""
    return explore.describe_columns(
        _load_completed_training_flights(spark, data_dir), MODEL_COLUMNS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the model columns over completed training flights."""
    flights = _load_completed_training_flights(spark, data_dir)
    return explore.correlate_columns(flights, sorted(MODEL_COLUMNS))


def most_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five training flights with the longest departure delay."""
    return explore.rank_by_departure_delay(_load_training_flights(spark, data_dir))


def sort_flights_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort training flights by descending departure delay, write them to Parquet and read them back."""
    ranked_df = explore.rank_by_departure_delay(
        _load_training_flights(spark, data_dir), k=None
    )
    return write_parquet(ranked_df, new_run_folder(spark, "by-delay"))


def filter_explored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled training flights to the plotted distance and delay ranges."""
    return populations.filter_open_ranges(_load_training_flights(spark, data_dir))


def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of training flights within the plotted ranges."""
    flights, calendar_df = load_flights_and_calendar(spark, data_dir)
    sample_df = sample_training_flights(
        populations.filter_open_ranges(flights), calendar_df
    )
    return sample_df.select("flight_id", *PLOTTED_COLUMNS)


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all in-range training flights per hexagonal bin of distance and departure delay."""
    density_df = explore.compute_hexbin_density(
        filter_explored_flights(spark, data_dir), *PLOTTED_COLUMNS
    )
    return density_df.withColumnsRenamed(
        {"center_x": "center_distance", "center_y": "center_delay"}
    )


def marginal_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of distance and departure delay over all in-range training flights."""
    return explore.compute_marginal_histograms(
        filter_explored_flights(spark, data_dir), PLOTTED_COLUMNS
    )


def quantile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile edges of distance and departure delay over training flights."""
    return quantiles.compute_quantile_edges(
        _load_training_flights(spark, data_dir), PLOTTED_COLUMNS
    )


def quantile_edges_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile edges of distance and departure delay over training flights."""
    return quantiles.compute_quantile_edges(
        _load_training_flights(spark, data_dir), PLOTTED_COLUMNS, rel_err=0
    )


def airport_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintiles of departure delay for each origin airport."""
    flights = read_table(spark, data_dir, "flights")
    return quantiles.compute_quantiles_by_group(flights, "origin", "dep_delay")
