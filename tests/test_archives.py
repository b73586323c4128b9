import csv
import hashlib
import io
import re
import zipfile
import zlib
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from blocktime.jobs import decisions, events, ingest, networks
from blocktime.jobs.training_tables import archives_to_training_tables
from blocktime.plans import decisions as decision_plans
from blocktime.plans import decisions_sql, events_sql
from blocktime.plans import events as event_plans
from blocktime.plans import ingest as plans
from blocktime.plans import streams as stream_plans
from blocktime.plans import training as training_plans
from blocktime.schemas import FLIGHT_REPORT_SCHEMA, MODEL_INPUT_SCHEMA
from blocktime.sinks.quarantine import filter_quarantined
from blocktime.sources import unzip
from blocktime.sources.archives import read_members, read_records
from blocktime.sources.tables import FolderSource, read_table, stream_table
from blocktime.streaming import loading
from blocktime.streaming.runtime import StreamOptions, await_queries
from tests.builders import append_table_file, build_zip
from tests.support import assert_rows, rows, make_table, utc

_PARSERS_BY_TYPE = {
    "string": str,
    "date": date.fromisoformat,
    "double": float,
    "int": lambda text: int(float(text)),
}


def _parse_value(text, data_type):
    try:
        return _PARSERS_BY_TYPE[data_type](text) if text else None
    except ValueError:
        return None


def _parse_fetch(fetch):
    """Parse a fetch in plain Python, adding its month, members, typed rows and bad record count."""
    name_match = re.search(r"_(\d{4})_([1-9]|1[012])\.zip$", fetch["file_path"])
    try:
        with zipfile.ZipFile(io.BytesIO(fetch["content"])) as archive:
            members = {member: archive.read(member) for member in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        members = None
    valid_records, bad_count = [], 0
    for member, content in (members or {}).items():
        if member.lower().endswith(".csv"):
            header, *lines = filter(
                None, csv.reader(io.StringIO(content.decode(), newline=""))
            )
            well_formed = [
                dict(zip(header, line)) for line in lines if len(line) == len(header)
            ]
            bad_count += len(lines) - len(well_formed)
            for record in well_formed:
                valid_records.append(
                    {
                        c: _parse_value(record.get(c.upper()), t)
                        for c, t in FLIGHT_REPORT_SCHEMA.items()
                    }
                )
    month = tuple(map(int, name_match.groups())) if name_match else None
    return {
        **fetch,
        "month": month,
        "members": members,
        "good": valid_records,
        "bad": bad_count,
    }


@pytest.fixture(scope="module")
def fetches(data_dir):
    table = pq.read_table(f"{data_dir}/monthly_archives.parquet")
    sorted_table = table.sort_by(
        [("fetched_at", "ascending"), ("archive_id", "ascending")]
    )
    return [_parse_fetch(fetch) for fetch in sorted_table.to_pylist()]


def _latest_valid_fetches(fetches):
    valid_fetches = (
        fetch for fetch in fetches if fetch["month"] and fetch["members"] is not None
    )
    return list({fetch["file_path"]: fetch for fetch in valid_fetches}.values())


def _expected_flights(fetches):
    return [
        (f["archive_id"], *f["month"], *row.values())
        for f in fetches
        for row in f["good"]
    ]


def _expected_totals(fetch):
    delays = [
        flight["arr_delay"]
        for flight in fetch["good"]
        if flight["arr_delay"] is not None
    ]
    return (
        fetch["archive_id"],
        *fetch["month"],
        len(fetch["good"]),
        sum(delays) if delays else None,
    )


def test_ingest_loads_latest_valid_fetch_per_path(spark, data_dir, fetches):
    assert_rows(
        plans.ingest_monthly_archives(spark, data_dir),
        _expected_flights(_latest_valid_fetches(fetches)),
    )


def test_lists_all_members_of_readable_archives(spark, data_dir, fetches):
    expected = [
        (fetch["archive_id"], name, len(content), hashlib.md5(content).hexdigest())
        for fetch in fetches
        for name, content in (fetch["members"] or {}).items()
    ]
    assert_rows(plans.extract_archive_members(spark, data_dir), expected)


def test_audit_reports_status_of_every_fetch(spark, data_dir, fetches):
    current = _latest_valid_fetches(fetches)
    expected = []
    for fetch in fetches:
        if fetch in current:
            audit_fields = "current", len(fetch["good"]), fetch["bad"]
        elif not fetch["month"]:
            audit_fields = "misnamed", None, None
        else:
            audit_fields = (
                "unreadable" if fetch["members"] is None else "superseded",
                None,
                None,
            )
        expected.append(
            (fetch["archive_id"], *(fetch["month"] or (None, None)), *audit_fields)
        )
    assert_rows(plans.audit_archives(spark, data_dir), expected)


def test_reingest_updates_only_target_month_to_latest_fetches(spark, data_dir, fetches):
    latest = [
        fetch for fetch in _latest_valid_fetches(fetches) if fetch["month"] == (2023, 3)
    ]
    earliest = [
        fetch
        for fetch in _latest_valid_fetches(fetches[::-1])
        if fetch["month"] != (2023, 3)
    ]
    expected = [_expected_totals(fetch) for fetch in latest + earliest if fetch["good"]]
    assert_rows(plans.reingest_month(spark, data_dir), expected)


def test_streaming_ingest_totals_match_reference(spark, data_dir, fetches):
    expected = [
        (f["file_path"], *_expected_totals(f))
        for f in _latest_valid_fetches(fetches)
        if f["good"]
    ]
    assert_rows(stream_plans.stream_ingest_archives(spark, data_dir), expected)


def test_events_and_decision_table_from_archives_match_sql(
    spark, data_dir, fetches, sql
):
    flights = [
        flight for fetch in _latest_valid_fetches(fetches) for flight in fetch["good"]
    ]
    sql.from_arrow(pa.Table.from_pylist(flights)).create_view("flights", replace=True)
    totals_query = f"""
        SELECT event_type, event_time::DATE, count(*), min(event_time), max(event_time),
            sum(distance)
        FROM ({events_sql.masked_events_sql("flights")}) GROUP BY ALL
    """
    assert_rows(
        event_plans.archives_to_events(spark, data_dir),
        sql.sql(totals_query).fetchall(),
    )
    expected_table = sql.sql(decisions_sql.EXACT_DECISION_TABLE).fetchall()
    assert_rows(
        decision_plans.archives_to_decision_table(spark, data_dir), expected_table
    )


def test_labelled_table_from_archives_matches_reference(spark, data_dir, fetches):
    required_columns = ("dep_delay", "taxi_out", "distance", "arr_delay")
    expected = [
        (
            fetch["archive_id"],
            row["fl_date"],
            int(row["arr_delay"] < 15),
            *map(row.get, MODEL_INPUT_SCHEMA),
        )
        for fetch in _latest_valid_fetches(fetches)
        for row in fetch["good"]
        if row["cancelled"] == row["diverted"] == 0
        and None not in map(row.get, required_columns)
    ]
    labelled_df = training_plans.archives_to_training_tables(spark, data_dir)
    assert_rows(labelled_df.drop("is_train_day"), expected)
    days = rows(labelled_df.select("fl_date", "is_train_day").distinct())
    assert len(dict(days)) == len(days) and all(
        (day is None) == (is_train is None) for day, is_train in days
    )
    train_day_count = sum(bool(is_train) for _, is_train in days)
    assert abs(train_day_count - 0.7 * len(days)) <= 4 * (0.21 * len(days)) ** 0.5 + 1


def test_custom_named_training_tables_are_written_once_and_readable(
    spark, sample_dir, tmp_path
):
    output = str(tmp_path)
    table_names = {"days_table": "calendar", "labelled_table": "examples"}
    first_count, second_count = (
        archives_to_training_tables(spark, archives, output, "a", **table_names).count()
        for archives in (
            read_table(spark, sample_dir, "monthly_archives"),
            f"{output}/gone",
        )
    )
    source = FolderSource(spark, output)
    assert (
        first_count
        == second_count
        == networks.export_table_splits(source, output, "examples").count()
    )
    ingest.read_ingested_flights(spark, output).write.parquet(
        f"{output}/reports.parquet"
    )
    input_tables = {"flights_table": "reports", "days_table": "calendar"}
    assert not decisions.build_decision_table(source, output, **input_tables).isEmpty()


def _make_report_zip(*carriers):
    return build_zip(
        {"a.csv": "CARRIER,DEST\n" + "".join(f"{code},X\n" for code in carriers)}
    )


def _make_archives_df(spark, *fetches):
    """Build an archives DataFrame from ``(id, path, fetch day, content)`` tuples."""
    return make_table(
        spark,
        "monthly_archives",
        (
            {
                "archive_id": i,
                "file_path": path,
                "fetched_at": utc(f"2024-01-0{day}"),
                "content": c,
            }
            for i, path, day, c in fetches
        ),
    )


def _read_ingested_rows(spark, output):
    return rows(
        ingest.read_ingested_flights(spark, str(output)).select("month", "carrier")
    )


def _read_rejected_rows(spark, output):
    bad_records = filter_quarantined(ingest.get_record_table(spark, str(output)).read())
    rejected_archives = ingest.get_rejected_archives_table(spark, str(output)).read()
    return rows(
        bad_records.select("archive_id", "reject_reason", "rejected_text").union(
            rejected_archives.select("archive_id", "reject_reason", "file_path")
        )
    )


@pytest.mark.parametrize("block_bytes", [1, 9, 1 << 20])
def test_parsed_records_are_independent_of_block_size(spark, block_bytes):
    members = {
        "a.CSV": '\ufeff\r\nDEST,CARRIER,\r\n"a,\r\n""b""", 9E ,\r\n\r\nshort\r\n,007,\r\né,"",',
        "header_only.csv": "DEST,CARRIER",
        "empty.csv": "",
        "readme.html": "DEST\nnot a record",
    }
    archives = _make_archives_df(spark, (1, "r_2023_1.zip", 1, build_zip(members)))
    records = read_records(archives, block_bytes=block_bytes)
    assert_rows(
        records.select("dest", "carrier", "taxi_in", "rejected_text"),
        [
            ('a,\r\n"b"', " 9E ", None, None),
            (None, None, None, "short"),
            (None, "007", None, None),
            ("é", None, None, None),
        ],
    )


# Synthetic test data: 100 records of 1 kB each.
LARGE_REPORT_ZIP = _make_report_zip(*["A" * 1000] * 100)


@pytest.fixture
def little_memory(monkeypatch):
    """Fail any task that allows Arrow batches over 8 MB or holds over 8 MB of parsed records."""
    split_records = unzip.split_records
    allocated_bytes = []

    def split_with_memory_check(header, block, fields):
        allocated_bytes.append(pa.total_allocated_bytes())
        batch_limit = TaskContext.get().getLocalProperty(
            "spark.sql.execution.arrow.maxBytesPerBatch"
        )
        if (
            batch_limit is None
            or max(int(batch_limit), allocated_bytes[-1] - allocated_bytes[0])
            > 8_000_000
        ):
            raise MemoryError("too much text at once")
        return split_records(header, block, fields)

    monkeypatch.setattr(unzip, "split_records", split_with_memory_check)


@pytest.mark.usefixtures("little_memory")
def test_ingests_many_archives_per_month_with_bounded_memory(spark, tmp_path):
    archives = _make_archives_df(
        spark, *((i, f"{i}/r_2023_1.zip", 1, LARGE_REPORT_ZIP) for i in range(200))
    )
    ingest.ingest_monthly_archives(spark, archives, str(tmp_path))
    assert ingest.read_ingested_flights(spark, str(tmp_path)).count() == 20_000


def test_members_are_stored_intact_without_path_traversal(spark, tmp_path):
    # The malicious member names are synthetic test data.
    members = {
        "../../escape.txt": b"0123456789" * 3,
        "/etc/absolute": b"",
        "folder/": b"",
    }
    archives = _make_archives_df(
        spark, (1, "any", 1, build_zip(members)), (2, "broken", 1, b"")
    )
    manifest = ingest.extract_members(spark, archives, str(tmp_path / "deep" / "out"))
    assert_rows(
        manifest.select("member_name"), [("../../escape.txt",), ("/etc/absolute",)]
    )
    assert not list(tmp_path.rglob("escape.txt"))
    stored_df = spark.read.parquet(str(tmp_path / "deep" / "out" / "members"))
    assert_rows(
        filter_quarantined(stored_df).select("archive_id", "reject_reason"),
        [(2, "unreadable")],
    )

    parts = (
        read_members(archives, block_bytes=8)
        .filter("size_bytes = 30")
        .select("part", "content")
    )
    assert (
        b"".join(content for _, content in rows(parts)) == members["../../escape.txt"]
    )


def test_invalid_archives_and_bad_records_are_quarantined_once(spark, tmp_path):
    # The second archive is deliberately corrupted in a non-CSV member.
    uncompressed_zip = build_zip(
        {"a.csv": "CARRIER\nZZ", "readme.html": "hello"}, zipfile.ZIP_STORED
    )
    archives = _make_archives_df(
        spark,
        (1, "r_2023_1.zip", 1, _make_report_zip("AA", "too,long")),
        (2, "r_2023_1.zip", 2, uncompressed_zip.replace(b"hello", b"jello")),
        (3, "r_2023_01.zip", 2, _make_report_zip("ZZ")),
    )
    for _ in range(2):
        assert ingest.ingest_monthly_archives(spark, archives, str(tmp_path)) == [
            (2023, 1)
        ]
    assert _read_ingested_rows(spark, tmp_path) == [(1, "AA")]
    assert _read_rejected_rows(spark, tmp_path) == [
        (1, "wrong_field_count", "too,long,X"),
        (2, "unreadable", "r_2023_1.zip"),
        (3, "misnamed", "r_2023_01.zip"),
    ]


def test_reingest_from_files_overwrites_only_target_partition(spark, tmp_path):
    staging = tmp_path / "staging"
    output = tmp_path / "out"
    (staging / "desk").mkdir(parents=True)
    (staging / "desk" / "r_2023_2.zip").write_bytes(_make_report_zip("AA"))
    (staging / "desk" / "r_2023_3.zip").write_bytes(_make_report_zip("DL", "DL"))
    ingest.ingest_monthly_archives(spark, str(staging), str(output))
    february_paths = sorted(output.glob("flights/*/*/month=2/*"))

    (staging / "desk" / "r_2023_3.zip").write_bytes(_make_report_zip("UA"))
    ingest.reingest_month(spark, str(staging), "2023", "03", str(output))
    assert _read_ingested_rows(spark, output) == [(2, "AA"), (3, "UA")]

    (staging / "desk" / "r_2023_3.zip").write_bytes(_make_report_zip())
    ingest.reingest_month(spark, str(staging), 2023, 3, str(output))
    assert _read_ingested_rows(spark, output) == [(2, "AA")]
    assert sorted(output.glob("flights/*/*/month=2/*")) == february_paths != []


def test_unreadable_refetch_preserves_quarantined_records(spark, tmp_path):
    for fetch_number, content in enumerate(
        [_make_report_zip("AA", "too,long"), b"", b"<html>"], start=1
    ):
        archives = _make_archives_df(
            spark, (fetch_number, "r_2023_1.zip", fetch_number, content)
        )
        ingest.ingest_monthly_archives(spark, archives, str(tmp_path))
    assert _read_ingested_rows(spark, tmp_path) == [(1, "AA")]
    reasons = [reason for _, reason, _ in _read_rejected_rows(spark, tmp_path)]
    assert reasons == ["wrong_field_count", "unreadable", "unreadable"]


def test_folder_ingest_reports_all_files_including_underscore_prefixed(spark, tmp_path):
    files = {
        "_2023_3.zip": _make_report_zip("AA", "too,long"),
        "desk 1/deep/_2023_4.zip": _make_report_zip("DL", "DL"),
        "desk 1/_2023_5.zip": b"",
        "notes.txt": b"text",
        "r_2023_6.zip": _make_report_zip(),
    }
    folder = tmp_path / "downloads"
    output = str(tmp_path / "out")
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    assert ingest.ingest_monthly_archives(spark, str(folder), output, [(2023, 4)]) == [
        (2023, 4)
    ]
    audit_df = ingest.ingest_folder(spark, str(folder), output)
    assert rows(audit_df.select("month", "status", "flights", "bad_records")) == [
        (None, "misnamed", 0, 0),
        (3, "loaded", 1, 1),
        (4, "loaded", 2, 0),
        (5, "unreadable", 0, 0),
        (6, "loaded", 0, 0),
    ]
    assert _read_ingested_rows(spark, output) == [(3, "AA"), (4, "DL"), (4, "DL")]
    assert all(
        (folder / name).read_bytes() == content for name, content in files.items()
    )


@pytest.mark.usefixtures("little_memory")
def test_ingests_many_downloads_with_bounded_memory(spark, tmp_path):
    (tmp_path / "downloads").mkdir()
    for index in range(200):
        (tmp_path / "downloads" / f"_{index}_2023_1.zip").write_bytes(LARGE_REPORT_ZIP)
    audit_df = ingest.ingest_folder(spark, f"{tmp_path}/downloads", f"{tmp_path}/out")
    assert rows(audit_df.select("status", "flights")) == [("loaded", 100)] * 200


def test_missing_archive_for_requested_month_fails_before_writing(spark, tmp_path):
    archives = _make_archives_df(
        spark,
        (1, "r_2023_1.zip", 1, _make_report_zip("AA")),
        (2, "r_2023_2.zip", 1, b""),
    )
    with pytest.raises(ingest.MissingArchiveError, match="2023-02"):
        ingest.ingest_monthly_archives(
            spark, archives, str(tmp_path), [(2023, 1), (2023, 2)]
        )
    assert not list(tmp_path.iterdir())


def test_restart_skips_completed_stage(spark, sample_dir, tmp_path):
    archives = read_table(spark, sample_dir, "monthly_archives")
    output = str(tmp_path)
    days = read_table(spark, sample_dir, "traindays")
    with pytest.raises(Exception, match="is_train_day"):
        decisions.archives_to_decision_table(
            spark, archives, days.select("fl_date"), output, "a"
        )

    missing_path = str(tmp_path / "no-archives-here")
    assert not decisions.archives_to_decision_table(
        spark, missing_path, days, output, "a"
    ).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        events.archives_to_events(spark, missing_path, days, output, "another-run")


def test_events_job_restarts_without_reingesting(spark, sample_dir, tmp_path):
    archives = read_table(spark, sample_dir, "monthly_archives")
    output = str(tmp_path)
    airports = event_plans.locate_airport_zones(spark, sample_dir)
    with pytest.raises(Exception, match="zone_status"):
        events.archives_to_events(
            spark, archives, airports.drop("zone_status"), output, "a"
        )
    missing_path = str(tmp_path / "no-archives-here")
    first_count, second_count = (
        events.archives_to_events(spark, missing_path, airports, output, "a").count()
        for _ in range(2)
    )
    assert (
        first_count
        == second_count
        > ingest.read_ingested_flights(spark, output).count()
    )


def test_stream_reads_only_catalog_partitions_for_incoming_months(spark, tmp_path):
    january, february = (
        _make_archives_df(spark, (n, f"r_2023_{n}.zip", 1, _make_report_zip("AA")))
        for n in (1, 2)
    )
    loading.load_archive_batch(january, 0, str(tmp_path))
    (catalog_file,) = tmp_path.glob("archive_catalog/year=2023/month=1/*/part-*")
    # Deliberately corrupt the file so that any attempt to read it fails.
    catalog_file.write_bytes(b"not Parquet")
    loading.load_archive_batch(february, 1, str(tmp_path))
    assert _read_ingested_rows(spark, tmp_path) == [(1, "AA"), (2, "AA")]


def test_stream_keeps_latest_fetch_regardless_of_arrival_order(spark, tmp_path):
    output = tmp_path / "out"
    first_batch = _make_archives_df(
        spark,
        (1, "a_2023_1.zip", 2, _make_report_zip("old", "bad,record")),
        (2, "b_2023_1.zip", 2, _make_report_zip("neighbour")),
        (3, "c_2023_2.zip", 2, _make_report_zip("emptied")),
    )
    second_batch = _make_archives_df(
        spark,
        (4, "a_2023_1.zip", 2, _make_report_zip("new")),
        (5, "b_2023_1.zip", 1, _make_report_zip("stale")),
        (6, "b_2023_1.zip", 3, b"<html>not found</html>"),
        (7, "c_2023_2.zip", 3, _make_report_zip()),
    )
    for batch in (first_batch, second_batch):
        append_table_file(tmp_path, "monthly_archives", batch.toArrow())
        stream = stream_table(spark, str(tmp_path), "monthly_archives")
        await_queries(
            loading.ingest_archives(stream, str(output), StreamOptions(interval=None))
        )
    expected = [(1, "neighbour"), (1, "new")], [(6, "unreadable", "b_2023_1.zip")]
    assert (
        _read_ingested_rows(spark, output),
        _read_rejected_rows(spark, output),
    ) == expected

    loading.load_archive_batch(second_batch, 1, str(output))
    assert (
        _read_ingested_rows(spark, output),
        _read_rejected_rows(spark, output),
    ) == expected


def test_batch_and_streaming_ingest_cannot_share_output_table(spark, tmp_path):
    archives = _make_archives_df(spark, (1, "r_2023_1.zip", 1, _make_report_zip("AA")))
    ingest.ingest_monthly_archives(spark, archives, f"{tmp_path}/batch")
    loading.load_archive_batch(archives, 0, f"{tmp_path}/stream")
    with pytest.raises(FileExistsError, match="streaming ingest"):
        ingest.ingest_monthly_archives(spark, archives, f"{tmp_path}/stream")
    with pytest.raises(FileExistsError, match="batch ingest"):
        loading.ingest_archives(archives, f"{tmp_path}/batch")
