"""JDBC source tests using Derby embedded in the Spark JVM, so no server or open port is needed."""

import json
from datetime import date

import pytest

from blocktime.jobs.decisions import build_decision_table
from blocktime.jobs.logistic import train_evaluate_logistic
from blocktime.operators.frames import create_local_dataframe
from blocktime.sources.tables import FolderSource, open_source
from tests.support import assert_rows, physical_plan, rows

# Dummy credentials for testing only.
CREDENTIALS = {
    "host": "db.example",
    "database": "ontime",
    "user": "app",
    "password": "made-up-password",
}


@pytest.fixture
def source(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:{database};create=true"
    derby_overrides = {"database": tmp_path.name, "url_template": url}
    (tmp_path / "login.json").write_text(json.dumps(CREDENTIALS | derby_overrides))
    return open_source(spark, str(tmp_path / "login.json"))


def _write_jdbc_table(source, table_name, df):
    df.coalesce(1).write.jdbc(source.credentials.url, table_name)


def test_reads_table_in_parallel_with_predicate_pushdown(spark, source):
    expected = [(i * i - 50, None if i % 7 == 0 else i / 4) for i in range(100)]
    input_df = create_local_dataframe(
        spark, expected, "FLIGHT_ID bigint, Dep_Delay double"
    )
    _write_jdbc_table(
        source,
        "reports",
        input_df.withColumn("Dep_Delay", input_df.Dep_Delay.cast("decimal(9,2)")),
    )
    flights = source.read("flights", "reports")
    assert flights.dtypes == [("flight_id", "bigint"), ("dep_delay", "double")]
    expected_partitions = min(
        spark.sparkContext.defaultParallelism, source.max_connections
    )
    assert flights.rdd.getNumPartitions() == expected_partitions
    assert_rows(flights, expected)
    plan = physical_plan(flights.filter("flight_id > 5"))
    assert "GreaterThan(FLIGHT_ID,5)" in plan and CREDENTIALS["password"] not in plan


def test_table_without_ids_is_partitioned_by_date_and_keeps_null_dates(spark, source):
    days = [(None,), *((date(2023, month, 1),) for month in range(1, 13))] * 2
    _write_jdbc_table(
        source, "flights", create_local_dataframe(spark, days, "fl_date date")
    )
    assert_rows(source.read("flights"), days)


def test_jdbc_and_file_sources_produce_same_models(spark, source, sample_dir, tmp_path):
    folder_source = FolderSource(spark, sample_dir)
    table_names = {"flights_table": "f", "days_table": "d"}
    columns = (
        "fl_date",
        "dep_delay",
        "taxi_out",
        "arr_delay",
        "distance",
        "cancelled",
        "diverted",
    )
    _write_jdbc_table(source, "f", folder_source.read("flights").select(*columns))
    _write_jdbc_table(source, "d", folder_source.read("traindays"))
    for job, options in (
        (build_decision_table, {"exact": True}),
        (train_evaluate_logistic, {}),
    ):
        expected = rows(job(folder_source, f"{tmp_path}/files", **options))
        assert_rows(
            job(source, f"{tmp_path}/database", **options, **table_names), expected
        )
