"""Tests for the physical plan properties and Spark settings required to run at scale."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from blocktime.models import backprop
from blocktime.models.model import init_network
from blocktime.operators.events import build_events_with_rejects
from blocktime.operators.frames import broadcast_if_small, ensure_min_partitions
from blocktime.plans import events, explore, features, scoring
from blocktime.session import (
    checkpoint,
    new_run_folder,
    session_settings,
    get_shared_dir,
)
from blocktime.sinks.events import events_to_json_lines
from blocktime.sources import unzip
from blocktime.sources.flight_lines import parse_flight_lines
from blocktime.sources.tables import read_table
from tests.support import physical_plan

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _build_events_from_lines(spark, data_dir):
    flights = parse_flight_lines(read_table(spark, data_dir, "flight_lines"))
    return events_to_json_lines(
        build_events_with_rejects(flights, events.locate_airport_zones(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        _build_events_from_lines,
        events.normalize_flight_times,
        events.normalize_wall_clock_times,
        events.audit_utc_times,
        events.repair_flight_dates,
        explore.sample_flights,
        features.assemble_labelled_points,
        features.one_hot_categories,
        features.embed_categories,
    ],
)
def test_narrow_transforms_use_codegen_without_shuffle_or_python_udfs(
    spark, sample_dir, query, capsys
):
    with session_settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        result_df = query(spark, sample_dir)
        plan = physical_plan(result_df)
        result_df.explain("codegen")
    assert (
        "- Exchange" not in plan
        and "Python" not in plan
        and plan.count("FileScan") == 1
    )
    code_sizes = [
        int(part.split(";")[0])
        for part in capsys.readouterr().out.split("CodeSize:")[1:]
    ]
    assert 0 < min(code_sizes) and max(code_sizes) < 8000


@pytest.mark.parametrize(
    "query",
    [
        _build_events_from_lines,
        events.find_lost_events,
        scoring.validate_score_requests,
    ],
)
def test_json_is_parsed_once(spark, sample_dir, query):
    assert physical_plan(query(spark, sample_dir)).count("from_json(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(explore.hexbin_density(spark, sample_dir))
    assert (
        "LessThan(distance,2000.0)" in plan and "GreaterThan(dep_delay,-20.0)" in plan
    )
    assert "ReadSchema: struct<fl_date:date,dep_delay:double,distance:double>" in plan


def test_most_delayed_flights_avoids_global_sort(spark, sample_dir):
    plan = physical_plan(explore.most_delayed_flights(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("size", "width", "is_broadcast"),
    [(100, 1, True), (900, 1, False), (100, 500, False)],
)
def test_broadcasts_only_small_lookups_and_preserves_all_rows(
    spark, size, width, is_broadcast
):
    lookup_df = spark.range(size).selectExpr("id", f"repeat('x', {width}) AS text")
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = spark.range(1000).join(
            broadcast_if_small(lookup_df, max_bytes=10_000), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == size


def test_broadcast_lookup_ignores_source_changes_after_size_check(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path), mode="append")
    lookup_df = broadcast_if_small(spark.read.parquet(str(tmp_path)))
    spark.range(1000).write.parquet(str(tmp_path), mode="overwrite")
    assert spark.range(1000).join(lookup_df, "id").count() == 3


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in physical_plan(
        ensure_min_partitions(spark.range(0, 1000, 1, parallelism))
    )
    assert (
        ensure_min_partitions(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )


def test_intermediate_results_use_shared_dir(spark):
    assert new_run_folder(spark, "job").startswith(get_shared_dir(spark))
    assert new_run_folder(spark, "job") != new_run_folder(spark, "job")
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_task_code_unpickles_without_package_installed():
    pickled_task = cloudpickle.dumps(
        (unzip.csv_blocks, backprop.adam_steps, init_network("deep", 0))
    )
    script = "import pickle, sys; sys.modules['blocktime'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, check=True, timeout=60
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
