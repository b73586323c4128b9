import shutil
from datetime import date

import pytest

from blocktime.jobs import ingest
from blocktime.operators.frames import create_local_dataframe
from blocktime.schemas import to_ddl
from blocktime.sinks.changes import ChangeLog
from blocktime.sinks.quarantine import filter_quarantined
from blocktime.sinks.tables import PartitionedTable
from tests.support import assert_rows, make_table, utc

COLUMNS = {"key": "string", "version": "int", "part": "int"}


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), COLUMNS, ("part",))
    _upsert(table, ("a", 1, 1), ("b", 5, 1), ("c", 1, 2), ("d", 1, None))
    return table


def _upsert(table, *changes):
    table.upsert(
        create_local_dataframe(table.spark, changes, to_ddl(COLUMNS)),
        ["key"],
        ["version"],
    )


def test_upsert_rewrites_only_affected_partitions(table, tmp_path):
    unaffected_files = sorted((tmp_path / "table" / "part=2").iterdir())
    _upsert(table, ("a", 2, 1), ("b", 4, 1), ("d", 2, None), ("e", 1, 3), ("e", 2, 3))
    assert_rows(
        table.read(),
        [("a", 2, 1), ("b", 5, 1), ("c", 1, 2), ("d", 2, None), ("e", 2, 3)],
    )
    assert sorted((tmp_path / "table" / "part=2").iterdir()) == unaffected_files
    assert not list((tmp_path / "table.rewrites").iterdir())


def test_interrupted_partition_overwrite_loses_no_data(table, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "table" / "part=1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", delete_partition_and_fail)
        _upsert(table, ("a", 2, 1))

    _upsert(table, ("a", 3, 1))
    _upsert(table, ("c", 2, 2))
    assert_rows(table.read(), [("a", 3, 1), ("b", 5, 1), ("c", 2, 2), ("d", 1, None)])


def test_change_log_compacts_and_handles_replayed_batches(spark, tmp_path):
    change_log, expected = (
        ChangeLog(spark, str(tmp_path), COLUMNS, ["key"], ["version"], fan_in=2),
        {},
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 5, 6, 7, 8):
        changes = (
            []
            if batch_id == 5
            else [(f"own {batch_id}", 0, batch_id), ("shared", batch_id % 7, batch_id)]
        )
        change_log.upsert(
            create_local_dataframe(spark, changes, to_ddl(COLUMNS)), batch_id
        )
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in changes}
        assert_rows(change_log.read(), expected.values())
    assert len(list(tmp_path.glob("level=*/slot=*"))) == 7


def test_upsert_filings_is_idempotent_and_order_independent(spark, tmp_path):
    flight = {
        "fl_date": date(2023, 1, 15),
        "carrier": "AA",
        "flight_number": "1",
        "origin": "",
    }
    older, newer = (
        {**flight, "loaded_at": utc(day)} for day in ("2023-02-01", "2023-03-01")
    )
    first_batch = [
        {**older, "flight_id": 9, "dest": "X"},
        {**older, "flight_id": 1, "carrier": None},
    ]
    second_batch = [{**newer, "flight_id": 2, "dest": "Y"}, {**newer, "flight_id": 3}]
    second_batch += [
        {**newer, "flight_id": 4, "carrier": "aa"},
        {**newer, "flight_id": 5, "carrier": None},
    ]
    for batch in (second_batch, first_batch, second_batch):
        current_flights = ingest.upsert_filings(
            make_table(spark, "flights", batch), str(tmp_path)
        )
    assert_rows(current_flights.select("flight_id", "dest"), [(3, None), (4, None)])
    quarantined = filter_quarantined(
        ingest.get_current_flight_table(spark, str(tmp_path)).read()
    )
    assert_rows(quarantined.select("flight_id"), [(1,), (5,)])
