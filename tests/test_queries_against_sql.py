"""Compare each named query that is expressible in SQL against its DuckDB reference query."""

import shutil

import pyarrow.parquet as pq
import pytest

from blocktime.plans import (
    decisions,
    decisions_sql,
    events,
    events_sql,
    explore,
    explore_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from blocktime.schemas import TABLE_SCHEMAS
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingest.merge_refiled_flights: ingest_sql.LATEST_FLIGHT_REPORTS,
    events.recent_airport_delays: events_sql.RECENT_AIRPORT_DELAYS,
    events.locate_airport_zones: events_sql.AIRPORT_ZONES,
    events.attach_airport_zones: events_sql.FLIGHT_ZONES,
    events.reject_bad_flights: events_sql.REJECTED_FLIGHTS,
    events.normalize_flight_times: events_sql.UTC_FLIGHTS,
    events.normalize_wall_clock_times: events_sql.WALL_CLOCK_TIMES,
    events.airport_day_offsets: events_sql.AIRPORT_DAY_OFFSETS,
    events.audit_utc_times: events_sql.INCONSISTENT_TIMES,
    events.backfill_flight_events: events_sql.NUMBERED_EVENTS,
    events.decode_event_payloads: events_sql.DECODED_PAYLOADS,
    events.find_lost_events: events_sql.MISSING_EVENTS,
    explore.query_flight_views: explore_sql.TRAINING_SET,
    explore.count_ontime_by_split: explore_sql.ONTIME_BY_SPLIT,
    explore.audit_train_days: explore_sql.CALENDAR_PROBLEMS,
    explore.describe_training_columns: explore_sql.COLUMN_SUMMARIES,
    explore.filter_explored_flights: explore_sql.EXPLORATION_FLIGHTS,
    explore.preview_flights: explore_sql.FLIGHT_PREVIEW,
    explore.most_delayed_flights: explore_sql.MOST_DELAYED_FLIGHTS,
    explore.sort_flights_by_delay: explore_sql.FLIGHTS_BY_DELAY,
    explore.hexbin_density: explore_sql.HEXAGON_COUNTS,
    explore.marginal_histograms: explore_sql.HISTOGRAMS,
    explore.feature_correlations: explore_sql.COLUMN_CORRELATIONS,
    explore.quantile_edges_exact: explore_sql.EXACT_QUINTILE_EDGES,
    decisions.ontime_rate_grid: decisions_sql.ONTIME_RATE_GRID,
    decisions.fit_decision_table_exact: decisions_sql.EXACT_DECISION_TABLE,
    decisions.decision_table_open_band: decisions_sql.OPEN_DECISION_TABLE,
    decisions.decision_tables_by_origin: decisions_sql.DECISION_TABLES_BY_ORIGIN,
    decisions.apply_decision_table: decisions_sql.CANCEL_DECISIONS,
    decisions.evaluate_decision_table: decisions_sql.DECISION_METRICS_BY_BAND,
    decisions.evaluate_origin_decision_tables: decisions_sql.DECISION_METRICS_BY_ORIGIN,
    features.assemble_labelled_points: features_sql.LABELLED_POINTS,
    features.encode_categories: features_sql.CATEGORY_SLOTS,
    features.one_hot_categories: features_sql.SPARSE_VECTORS,
    features.embed_categories: features_sql.NETWORK_INPUTS,
    features.hash_bucket_collisions: features_sql.HASH_COLLISIONS,
    features.ontime_by_category: features_sql.ONTIME_BY_CATEGORY,
    training.export_training_histories: training_sql.RUN_HISTORIES,
    training.early_stop_runs: training_sql.EARLY_STOPS,
    scoring.request_drift: scoring_sql.REQUEST_DRIFT,
    scoring.predict_requests: scoring_sql.REQUEST_PREDICTIONS,
    scoring.validate_score_requests: scoring_sql.VALIDATED_REQUESTS,
    scoring.score_flights_logistic: scoring_sql.LOGISTIC_FLIGHT_SCORES,
    scoring.response_curve: scoring_sql.RESPONSE_CURVE,
    scoring.score_modelvars: scoring_sql.NETWORK_SCORES,
    scoring.evaluate_decisions: scoring_sql.DECISION_METRICS,
    scoring.probability_metrics: scoring_sql.MODEL_METRICS,
    scoring.learning_curves: scoring_sql.LEARNING_CURVES,
    scoring.sweep_cancel_thresholds: scoring_sql.THRESHOLD_SWEEP,
    scoring.calibration_bins: scoring_sql.CALIBRATION_BINS,
    scoring.ranking_quality: scoring_sql.AREA_UNDER_ROC,
    streams.route_events_by_type: streams_sql.ROUTED_MESSAGES,
    streams.publish_event_envelopes: streams_sql.PUBLISHED_ENVELOPES,
    streams.stream_predict_requests: streams_sql.SCORED_REQUESTS,
    streams.stream_feed_health: streams_sql.FEED_HEALTH,
    streams.stream_flight_status: streams_sql.FLIGHT_STATUS,
    streams.stream_airport_delay_windows: streams_sql.AIRPORT_DELAY_WINDOWS,
    streams.stream_meeting_alerts: streams_sql.MEETING_ALERTS,
    streams.stream_alert_outcomes: streams_sql.ALERT_OUTCOMES,
    streams.stream_decision_table: decisions_sql.EXACT_DECISION_TABLE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, full_dir, query):
    assert_matches_sql(query(spark, full_dir), REFERENCE_SQL[query], full_dir)


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    """Data directory in which every table except saved_models is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    shutil.copyfile(
        f"{sample_dir}/saved_models.parquet", output_dir / "saved_models.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        explore.count_ontime_by_split,
        explore.describe_training_columns,
        explore.feature_correlations,
        explore.marginal_histograms,
        explore.quantile_edges_exact,
        explore.sort_flights_by_delay,
        decisions.apply_decision_table,
        scoring.evaluate_decisions,
        scoring.learning_curves,
        scoring.probability_metrics,
        scoring.ranking_quality,
        scoring.response_curve,
        scoring.sweep_cancel_thresholds,
        streams.stream_feed_health,
    ],
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
