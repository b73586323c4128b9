"""Explicit schemas for the input tables, so that no job depends on schema inference."""

from collections.abc import Mapping

from blocktime.domain import CLOCK_COLUMNS, HISTORY_METRICS, NUMERIC_FEATURES

FLIGHT_REPORT_SCHEMA = {
    "fl_date": "date",
    "carrier": "string",
    "flight_number": "string",
    "origin": "string",
    "dest": "string",
    "origin_airport_seq_id": "string",
    "dest_airport_seq_id": "string",
    **dict.fromkeys(CLOCK_COLUMNS, "string"),
    "dep_delay": "double",
    "taxi_out": "double",
    "taxi_in": "double",
    "arr_delay": "double",
    "distance": "double",
    "cancelled": "int",
    "diverted": "int",
}

FLIGHT_EVENT_SCHEMA = {
    "event_type": "string",
    "event_time": "timestamp",
    **FLIGHT_REPORT_SCHEMA,
    **dict.fromkeys(CLOCK_COLUMNS, "timestamp"),
    "dep_airport_tzoffset": "double",
    "arr_airport_tzoffset": "double",
}

MODEL_INPUT_SCHEMA = {
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
    "carrier": "string",
    "origin": "string",
    "dest": "string",
}

TABLE_SCHEMAS = {
    "flights": {
        "flight_id": "bigint",
        **FLIGHT_REPORT_SCHEMA,
        "loaded_at": "timestamp",
    },
    "traindays": {"fl_date": "date", "is_train_day": "boolean"},
    "flight_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "airport_lines": {"line_no": "bigint", "line_text": "string"},
    "zone_cells": {"lat_cell": "int", "lon_cell": "int", "tz": "string"},
    "monthly_archives": {
        "archive_id": "bigint",
        "file_path": "string",
        "fetched_at": "timestamp",
        "content": "binary",
    },
    "event_feed": {
        "message_id": "bigint",
        "event_type": "string",
        "notify_time": "timestamp",
        "event_data": "string",
        "received_at": "timestamp",
    },
    "modelvars": {"row_id": "bigint", "ontime": "int", **MODEL_INPUT_SCHEMA},
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "training_history": {
        "run_id": "bigint",
        "epoch": "int",
        **dict.fromkeys(HISTORY_METRICS, "double"),
    },
    "saved_models": {
        "model_name": "string",
        "kind": "string",
        "epoch": "int",
        "carrier_vectors": "array<array<double>>",
        "origin_vectors": "array<array<double>>",
        "dest_vectors": "array<array<double>>",
        "layers": "array<struct<kernel: array<array<double>>, bias: array<double>>>",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def uppercase_column_names(schema: Mapping[str, str]) -> dict[str, str]:
    """Return the schema with uppercase column names, as used in CSV headers and JSON keys."""
    return {name.upper(): data_type for name, data_type in schema.items()}
