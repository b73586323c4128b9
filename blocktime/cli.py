"""Command-line interface with one subcommand per job. Paths may use any Spark file system."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocktime.jobs import (
    decisions,
    events,
    ingest,
    logistic,
    networks,
    promotion,
    scoring,
    training_tables,
)
from blocktime.models.shards import ShardingConfig
from blocktime.models.store import load_model
from blocktime.operators.airports import compute_route_distances
from blocktime.operators.drift import DRIFT_THRESHOLD, compute_request_drift
from blocktime.operators.populations import get_model_flights, split_by_day
from blocktime.session import build_session, checkpoint
from blocktime.sinks.files import write_parquet
from blocktime.sources.airports import read_airports_with_timezones
from blocktime.sources.flight_lines import read_json_lines
from blocktime.sources.tables import open_source, query_views, stream_table
from blocktime.streaming import advice, delivery, loading, monitoring
from blocktime.streaming.runtime import StreamOptions, await_queries

Arguments = argparse.Namespace


def _month(text: str) -> tuple[int, int]:
    year, _, month = text.partition("-")
    try:
        return ingest.parse_month(year, month)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2023-03"
        ) from None


_CLI_OPTIONS = {
    "output": {"required": True, "help": "folder for everything that the job writes"},
    "source": {
        "required": True,
        "help": "folder of Parquet tables, or a credentials .json file",
    },
    "tables": {
        "required": True,
        "help": "folder of Parquet tables that new files are added to",
    },
    "archives": {"required": True, "help": "staging folder of monthly ZIP archives"},
    "months": {
        "nargs": "+",
        "type": _month,
        "metavar": "YYYY-MM",
        "help": "default: all present",
    },
    "flights": {"required": True, "help": "JSON-lines flight files"},
    "airports": {"required": True, "help": "airport CSV file, plain or gzipped"},
    "zones": {"required": True, "help": "Parquet grid of time zones"},
    "event-table": {"required": True, "help": "the table that backfill wrote"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "like 2023-11-03T00:00Z; default: open",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first time left out; default: open",
    },
    "flights-table": {"default": "flights"},
    "days-table": {"default": "traindays"},
    "labelled-table": {"default": "modelvars"},
    "run-id": {
        "required": True,
        "help": "a run that is started again skips its finished stages",
    },
    "limit": {
        "type": float,
        "default": DRIFT_THRESHOLD,
        "help": "the drift that is still tolerated",
    },
    "exact": {"action": "store_true", "help": "use exact distance edges"},
    "open-last-band": {
        "action": "store_true",
        "help": "give the longest flights a band too",
    },
    "seed": {"type": int, "default": 42},
    "train": {"required": True, "help": "pattern of the training CSV files"},
    "val": {"required": True, "help": "pattern of the validation CSV files"},
    "kind": {"required": True, "choices": ["simple", "deep"]},
    "develop": {"action": "store_true", "help": "run only two epochs of three steps"},
    "shards-per-round": {
        "type": int,
        "default": ShardingConfig.per_round,
        "help": "cores to keep busy",
    },
    "model": {"required": True, "help": "folder of a saved model"},
    "models": {
        "required": True,
        "help": "folder of the model versions and the serving model",
    },
    "requests": {"required": True, "help": "JSON files with one request each"},
    "statement": {"required": True, "help": "SQL over the views flights and traindays"},
    "interval": {"default": "1 second", "help": "time between polls"},
    "once": {"action": "store_true", "help": "take what is there, then stop"},
}

_POLLING_OPTIONS = "interval once"


def _stream_options(args: Arguments) -> StreamOptions:
    return StreamOptions(None if args.once else args.interval)


def _read_feed_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_table(spark, args.tables, "event_feed")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load monthly archives into the flight table."""
    ingest.ingest_monthly_archives(spark, args.archives, args.output, args.months)


def _ingest_folder(spark: SparkSession, args: Arguments) -> None:
    """Load all archives in a folder and write a per-file ingestion report."""
    report_df = ingest.ingest_folder(spark, args.archives, args.output)
    write_parquet(report_df, f"{args.output}/files").show()


def _build_training_tables(spark: SparkSession, args: Arguments) -> None:
    """Build the training-day calendar and the labelled table from archives."""
    table_names = args.days_table, args.labelled_table
    training_tables.archives_to_training_tables(
        spark, args.archives, args.output, args.run_id, args.seed, *table_names
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract and store every member of every archive."""
    ingest.extract_members(spark, args.archives, args.output)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of filings into the current flights table."""
    filings_df = open_source(spark, args.source).read("flights", args.flights_table)
    ingest.upsert_filings(filings_df, args.output)


def _convert_events(spark: SparkSession, args: Arguments) -> None:
    """Convert JSON-lines flight files to UTC events."""
    events.flights_to_events(
        spark, args.flights, args.airports, args.zones, args.output
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the time-ordered event table from a flight table."""
    flights_df = open_source(spark, args.source).read("flights", args.flights_table)
    airports_df = read_airports_with_timezones(spark, args.airports, args.zones)
    events.backfill_events(flights_df, airports_df, args.output)


def _export_feed(spark: SparkSession, args: Arguments) -> None:
    """Export a time range of historical events as a feed for the streaming jobs."""
    events.export_feed(
        spark.read.parquet(args.event_table), args.start, args.end, args.output
    )


def _route_events(spark: SparkSession, args: Arguments) -> None:
    """Route a time range of historical events by event type."""
    events.events_to_feed(
        spark.read.parquet(args.event_table), args.start, args.end, args.output
    )


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement and write its result."""
    source = open_source(spark, args.source)
    tables = {name: source.read(name) for name in ("flights", "traindays")}
    write_parquet(
        query_views(spark, args.statement, **tables), f"{args.output}/result"
    ).show()


def _fit_decision_table(spark: SparkSession, args: Arguments) -> None:
    """Fit the decision table."""
    source = open_source(spark, args.source)
    table_names = (args.flights_table, args.days_table)
    options = args.exact, args.open_last_band
    decisions.build_decision_table(source, args.output, *options, *table_names).show()


def _train_logistic(spark: SparkSession, args: Arguments) -> None:
    """Train, save and evaluate the logistic regression model."""
    source = open_source(spark, args.source)
    table_names = (args.flights_table, args.days_table)
    logistic.train_evaluate_logistic(source, args.output, *table_names).show(
        vertical=True
    )


def _export_splits(spark: SparkSession, args: Arguments) -> None:
    """Write the labelled table as train, val and test CSV files."""
    source = open_source(spark, args.source)
    networks.export_table_splits(source, args.output, args.labelled_table, args.seed)


def _train_network(spark: SparkSession, args: Arguments) -> None:
    """Train and save an embedding network."""
    options = args.develop, ShardingConfig(per_round=args.shards_per_round)
    networks.train_network(
        spark, args.train, args.val, args.kind, args.output, *options
    )


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Score prediction requests with a saved model."""
    scoring.predict_requests(spark, args.requests, args.model, args.output).show()


def _deploy(spark: SparkSession, args: Arguments) -> None:
    """Deploy a saved model as the serving model in the output folder."""
    promotion.deploy_model(spark, load_model(spark, args.model), args.output)


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain the deep network, promote it if it beats the serving model, and score requests."""
    source = open_source(spark, args.source)
    days_df = source.read("traindays", args.days_table).distinct()
    holdout_df = split_by_day(
        get_model_flights(source.read("flights", args.flights_table)), days_df, False
    )
    labelled_df = source.read("modelvars", args.labelled_table)
    promotion.retrain_and_promote(
        labelled_df, holdout_df, args.requests, args.models, args.output, args.run_id
    )


def _detect_drift(spark: SparkSession, args: Arguments) -> None:
    """Detect drift between each day's prediction requests and the labelled table."""
    source = open_source(spark, args.source)
    labelled_df = source.read("modelvars", args.labelled_table)
    drift_df = compute_request_drift(
        source.read("score_requests"), labelled_df, args.limit
    )
    write_parquet(drift_df, f"{args.output}/drift").filter("drifted").show()


def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Update the flight table as archives are added to the monthly_archives table."""
    archives_df = stream_table(spark, args.tables, "monthly_archives")
    await_queries(
        loading.ingest_archives(archives_df, args.output, _stream_options(args))
    )


def _stream_events(spark: SparkSession, args: Arguments) -> None:
    """Convert JSON-lines flight files to UTC events as they arrive."""
    lines_df = read_json_lines(spark.readStream, args.flights)
    airports_df = read_airports_with_timezones(spark, args.airports, args.zones)
    await_queries(
        delivery.stream_flight_events(
            lines_df, airports_df, args.output, _stream_options(args)
        )
    )


def _stream_route(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate feed messages and route them by event type."""
    await_queries(
        delivery.route_events(
            _read_feed_stream(spark, args), args.output, options=_stream_options(args)
        )
    )


def _stream_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the feed as timestamped message envelopes."""
    options = _stream_options(args)
    await_queries(
        delivery.publish_envelopes(
            _read_feed_stream(spark, args), args.output, options=options
        )
    )


def _stream_monitor(spark: SparkSession, args: Arguments) -> None:
    """Maintain the feed health, flight status and airport delay tables."""
    query_args = _read_feed_stream(spark, args), args.output, _stream_options(args)
    await_queries(
        monitoring.monitor_feed(*query_args),
        monitoring.track_flight_status(*query_args),
        *monitoring.track_airport_delays(*query_args),
    )


def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Alert travellers at wheels-off and track whether each alert was correct."""
    routes_df = checkpoint(
        compute_route_distances(open_source(spark, args.tables).read("flights"))
    )
    model = load_model(spark, args.model)
    query_args = (
        _read_feed_stream(spark, args),
        routes_df,
        model,
        args.output,
        _stream_options(args),
    )
    await_queries(
        advice.alert_travellers(*query_args), advice.track_alert_outcomes(*query_args)
    )


def _stream_predict(spark: SparkSession, args: Arguments) -> None:
    """Score prediction requests as they arrive."""
    requests_df = stream_table(spark, args.tables, "score_requests")
    model = load_model(spark, args.model)
    await_queries(
        advice.serve_predictions(requests_df, model, args.output, _stream_options(args))
    )


def _stream_decision_table(spark: SparkSession, args: Arguments) -> None:
    """Update the decision table as new flight records arrive."""
    flights_df = stream_table(spark, args.tables, "flights")
    days_df = open_source(spark, args.tables).read("traindays")
    await_queries(
        loading.maintain_decision_table(
            flights_df, days_df, args.output, _stream_options(args)
        )
    )


# Maps each subcommand to its handler and the options it accepts in addition to --output.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "ingest": (_ingest, "archives months"),
    "ingest-folder": (_ingest_folder, "archives"),
    "training-tables": (
        _build_training_tables,
        "archives run-id seed days-table labelled-table",
    ),
    "extract": (_extract, "archives"),
    "merge": (_merge, "source flights-table"),
    "events": (_convert_events, "flights airports zones"),
    "backfill": (_backfill, "source flights-table airports zones"),
    "export-feed": (_export_feed, "event-table start end"),
    "deliver": (_route_events, "event-table start end"),
    "sql": (_run_sql, "source statement"),
    "decision-table": (
        _fit_decision_table,
        "source flights-table days-table exact open-last-band",
    ),
    "train-logistic": (_train_logistic, "source flights-table days-table"),
    "export-splits": (_export_splits, "source labelled-table seed"),
    "train-network": (_train_network, "train val kind develop shards-per-round"),
    "predict": (_predict, "requests model"),
    "deploy": (_deploy, "model"),
    "retrain": (
        _retrain,
        "source flights-table days-table labelled-table models requests run-id",
    ),
    "drift": (_detect_drift, "source labelled-table limit"),
    "stream-ingest": (_stream_ingest, f"tables {_POLLING_OPTIONS}"),
    "stream-events": (_stream_events, f"flights airports zones {_POLLING_OPTIONS}"),
    "stream-route": (_stream_route, f"tables {_POLLING_OPTIONS}"),
    "stream-publish": (_stream_publish, f"tables {_POLLING_OPTIONS}"),
    "stream-monitor": (_stream_monitor, f"tables {_POLLING_OPTIONS}"),
    "stream-alerts": (_stream_alerts, f"tables model {_POLLING_OPTIONS}"),
    "stream-predict": (_stream_predict, f"tables model {_POLLING_OPTIONS}"),
    "stream-decision-table": (_stream_decision_table, f"tables {_POLLING_OPTIONS}"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per job."""
    parser = argparse.ArgumentParser(prog="blocktime", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options.split(), "output"):
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blocktime").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
