import json

import pytest

from blocktime import storage
from blocktime.jobs.files import load_airports, load_flight_lines, load_labelled_csv
from blocktime.operators.frames import create_local_dataframe
from blocktime.schemas import to_ddl
from blocktime.sinks.files import (
    write_csv,
    write_json_lines,
    write_metrics,
    write_parquet,
)
from blocktime.sinks.quarantine import filter_quarantined
from blocktime.sources.csv_files import read_csv, read_labelled_csv
from blocktime.sources.flight_lines import parse_flight_lines
from blocktime.sources.tables import query_views
from tests.builders import airport_line
from tests.support import assert_rows, rows, make_table, utc

HEADER = "ONTIME,DEP_DELAY,TAXI_OUT,DISTANCE,CARRIER,ORIGIN,DEST"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "\\N",
    ]
    texts += ["null", "#hash", "✈", '""', '"', "\r"]
    numbers = [0.1 + 0.2, None, 1e-300, -12345678.901234567]
    expected = [(text, numbers[i % 4], i) for i, text in enumerate(texts)]
    schema = {"text": "string", "number": "double", "id": "int"}
    df = create_local_dataframe(spark, expected, to_ddl(schema))
    write_csv(df, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), schema)) == rows(df)


def test_json_lines_use_utc_timestamps_and_omit_nulls(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(utc("2023-03-12 02:30"), None)], "at timestamp, note string"
    )
    write_json_lines(df, str(tmp_path))
    assert_rows(spark.read.text(str(tmp_path)), [('{"at":"2023-03-12 02:30:00"}',)])


def test_metrics_are_written_as_single_json_object(spark, tmp_path):
    path = tmp_path / "metrics.json"
    for total in (1, 2):
        metrics_df = create_local_dataframe(
            spark, [(total, [0.5, None])], "total bigint, loss array<double>"
        )
        assert_rows(write_metrics(metrics_df, str(path)), [(total, [0.5, None])])
    assert json.loads(path.read_text()) == {"total": 2, "loss": [0.5, None]}
    with pytest.raises(ValueError, match="exactly one row"):
        write_metrics(spark.range(2), str(path))


def test_interrupted_json_overwrite_preserves_existing_file(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "model.json")
    original_move = storage._move
    storage.write_json(spark, path, "old")
    monkeypatch.setattr(storage, "_move", lambda *_, forced: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        storage.write_json(spark, path, "new")
    assert storage.read_json(spark, path) == "old"
    monkeypatch.setattr(
        storage, "_move", lambda *paths, forced: original_move(*paths, forced=True)
    )
    storage.write_json(spark, path, "forced")
    assert storage.read_json(spark, path) == "forced"


def test_write_parquet_overwrites_only_previous_output(spark, tmp_path):
    write_parquet(spark.range(3), str(tmp_path / "out"))
    assert write_parquet(spark.range(2), str(tmp_path / "out")).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(2), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_labelled_csv_handles_index_column_and_invalid_labels(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f",{HEADER}\n0,1,-2,10,300,AA,SAN,PHX\n1,yes,1,2,3,,,\n"
    )
    edge_case_lines = '0,0.0,n/a,NaN,3,"",x,y\n1,,1,2,3,,,\n2,2,1,2,3,,,\n'
    (tmp_path / "b.csv").write_text(f",{HEADER}\n{edge_case_lines}")
    labelled_df = read_labelled_csv(spark, f"{tmp_path}/*.csv")
    assert labelled_df.select("row_id").distinct().count() == 5
    assert_rows(
        labelled_df.filter("reject_reason IS NULL").drop("row_id", "reject_reason"),
        [
            (1, -2.0, 10.0, 300.0, "AA", "SAN", "PHX"),
            (0, None, None, 3.0, "", "x", "y"),
        ],
    )


def test_labelled_csv_requires_files_label_column_and_matching_headers(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV file matches"):
        read_labelled_csv(spark, f"{tmp_path}/*.csv")
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,1,2,3,AA,SAN,PHX\n")
    with pytest.raises(ValueError, match="lack the columns LATE"):
        read_labelled_csv(spark, f"{tmp_path}/*.csv", label="LATE")
    swapped_header = HEADER.replace("ORIGIN,DEST", "DEST,ORIGIN")
    (tmp_path / "b.csv").write_text(f"{swapped_header}\n1,1,2,3,AA,PHX,SAN\n")
    with pytest.raises(Exception, match="header does not conform"):
        rows(read_labelled_csv(spark, f"{tmp_path}/*.csv"))


@pytest.mark.parametrize(
    ("index", "multiline"), [("", True), ('""', True), ("", False)]
)
def test_detects_swapped_columns_when_index_column_is_present(
    spark, tmp_path, index, multiline
):
    def read_origins():
        return rows(
            read_labelled_csv(spark, f"{tmp_path}/*", multiline=multiline).select(
                "origin"
            )
        )

    (tmp_path / "a.csv").write_text(f"{index},{HEADER}\n0,1,1,2,3,AA,SAN,PHX\n")
    assert read_origins() == [("SAN",)]
    swapped_header = HEADER.replace("ORIGIN,DEST", "DEST,ORIGIN")
    (tmp_path / "b.csv").write_text(f"{index},{swapped_header}\n0,1,1,2,3,AA,PHX,SAN\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_origins()


def test_load_jobs_quarantine_malformed_records(spark, tmp_path):
    # Each file has one valid record and one deliberately malformed record.
    (tmp_path / "lines").write_text('{"CARRIER": "AA"}\n{"CARR\n')
    (tmp_path / "labelled").write_text(
        f"{HEADER}\n1,1,2,3,AA,SAN,PHX\nmaybe,1,2,3,DL,SAN,PHX\n"
    )
    (tmp_path / "airports").write_text(
        f"header\n{airport_line('1', '40', '-73')}\n2,short\n"
    )
    loaders = {
        "lines": load_flight_lines,
        "labelled": load_labelled_csv,
        "airports": load_airports,
    }
    for name, loader in loaders.items():
        assert loader(spark, str(tmp_path / name), f"{tmp_path}/out").count() == 1

    reports_df, labelled_df, short_lines_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("reports", "labelled", "short_airport_lines")
    )
    malformed_df = filter_quarantined(reports_df).selectExpr(
        "line_id IS NOT NULL", "file_name", "line_text"
    )
    assert_rows(malformed_df, [(True, "lines", '{"CARR')])
    assert_rows(
        filter_quarantined(labelled_df).select("carrier", "reject_reason"),
        [("DL", "bad_label")],
    )
    assert_rows(short_lines_df, [("2,short", "short_line")])


def test_invalid_flight_field_is_nulled_without_affecting_other_columns(spark):
    record = {"FL_DATE": "2023-02-30", "DEP_TIME": 930, "ARR_TIME": 930.0}
    record |= {"CARRIER": "", "DEST": " x"}
    record |= {
        "DEP_DELAY": "12",
        "DISTANCE": 300,
        "CANCELLED": 1.0,
        "DIVERTED": 1,
        "taxi_in": 5,
    }
    lines_df = make_table(
        spark, "flight_lines", [{"line_id": 1, "line_text": json.dumps(record)}]
    )
    parsed = parse_flight_lines(lines_df).first().asDict()
    expected = {
        "line_id": 1,
        "dep_time": "930",
        "dest": " x",
        "distance": 300.0,
        "diverted": 1,
    }
    assert parsed == dict.fromkeys(parsed) | expected


def test_query_views_leaves_session_temp_views_unchanged(spark):
    spark.range(7).createOrReplaceTempView("mine")
    join_query = "SELECT count(*) FROM mine JOIN other USING (id)"
    assert_rows(
        query_views(spark, join_query, mine=spark.range(3), other=spark.range(5)),
        [(3,)],
    )
    cte_query = (
        "WITH few AS (FROM mine) SELECT '{id}' || id AS x FROM few ORDER BY id DESC; "
    )
    assert [
        x for (x,) in query_views(spark, cte_query, mine=spark.range(2)).collect()
    ] == [
        "{id}1",
        "{id}0",
    ]
    assert spark.table("mine").count() == 7
    assert spark.catalog.dropTempView("mine") and not spark.catalog.dropTempView(
        "other"
    )
