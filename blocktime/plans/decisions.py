"""Queries that fit, apply and evaluate decision tables."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.jobs import decisions
from blocktime.operators import decision_table
from blocktime.operators.evaluation import evaluate_cancel_decisions
from blocktime.operators.populations import (
    label_ontime,
    split_by_day,
    get_training_flights,
)
from blocktime.plans.inputs import load_flights_and_calendar
from blocktime.session import new_run_folder
from blocktime.sources.tables import FolderSource, read_table


def ontime_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed on-time rate per distance band and minute of departure delay."""
    training_df = get_training_flights(*load_flights_and_calendar(spark, data_dir))
    return decision_table.compute_exact_rate_grid(
        decision_table.count_by_distance(training_df)
    )


def fit_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departure delay with the on-time rate closest to 70% in each distance band."""
    output_dir = new_run_folder(spark, "decisions")
    return decisions.build_decision_table(FolderSource(spark, data_dir), output_dir)


def fit_decision_table_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decision table with exact distance edges so that the result is deterministic."""
    output_dir = new_run_folder(spark, "decisions")
    return decisions.build_decision_table(
        FolderSource(spark, data_dir), output_dir, exact=True
    )


def decision_table_open_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the exact decision table with an unbounded last band to cover the longest flights."""
    flights, calendar_df = load_flights_and_calendar(spark, data_dir)
    return decision_table.fit_exact_decision_table(
        flights, calendar_df, open_last_band=True
    )


def decision_tables_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact decision table with an unbounded last band for each origin airport."""
    flights, calendar_df = load_flights_and_calendar(spark, data_dir)
    return decision_table.fit_exact_decision_table(
        flights.filter("origin IS NOT NULL"),
        calendar_df,
        by=["origin"],
        open_last_band=True,
    )


def _load_flights_with_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    thresholds_df = fit_decision_table_exact(spark, data_dir)
    return decision_table.apply_decision_table(
        read_table(spark, data_dir, "flights"), thresholds_df
    )


def apply_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's meeting cancellation decision from the stored exact decision table."""
    decisions_df = _load_flights_with_decisions(spark, data_dir)
    return decisions_df.select(
        "flight_id", "dist_thresh", "delay_thresh", "cancel_meeting"
    )


def evaluate_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact decision table's accuracy on test days, per distance band."""
    calendar_df = read_table(spark, data_dir, "traindays")
    test_df = label_ontime(
        split_by_day(
            _load_flights_with_decisions(spark, data_dir), calendar_df, train=False
        )
    )
    return evaluate_cancel_decisions(test_df, by=["dist_thresh", "delay_thresh"])


def evaluate_origin_decision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of each origin airport's decision table on test days."""
    test_df = label_ontime(
        split_by_day(*load_flights_and_calendar(spark, data_dir), train=False)
    )
    thresholds_df = decision_tables_by_origin(spark, data_dir)
    decisions_df = decision_table.apply_decision_tables(
        test_df, thresholds_df, by=["origin"]
    )
    return evaluate_cancel_decisions(decisions_df, by=["origin"])


def archives_to_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact decision table from the raw flight archives."""
    return decisions.archives_to_decision_table(
        spark,
        read_table(spark, data_dir, "monthly_archives"),
        read_table(spark, data_dir, "traindays"),
        new_run_folder(spark, "decisions"),
        run_id="initial",
    )
