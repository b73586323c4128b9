import gzip

from blocktime.operators.airports import lookup_timezone
from blocktime.operators.frames import create_local_dataframe
from blocktime.sources.airports import AIRPORT_FIELD_INDEXES, parse_airports
from blocktime.sources.csv_files import read_numbered_lines, read_positional_csv
from tests.builders import airport_line
from tests.support import assert_rows

AIRPORT_LINES = [
    airport_line("header", "1", "1"),
    airport_line("1", "10", "10"),
    airport_line("1", " 40.5 ", '"-73.5"'),
    airport_line("1", "0", "0", country="Canada"),
    airport_line("2", "n/a", "200"),
    airport_line("3", "5", "5", country="United States Minor Outlying Islands"),
    airport_line("4", "5", "5", country=" United States"),
    airport_line("5", "6", "", country="Elsewhere", name='"United States"'),
    airport_line("", "5", "5"),
    "6,United States",
    "",
]


def _make_lines_df(spark, tmp_path):
    path = tmp_path / "airports.csv.gz"
    path.write_bytes(
        gzip.compress("".join(f"{line}\n" for line in AIRPORT_LINES).encode())
    )
    return read_numbered_lines(spark, str(path))


def test_keeps_last_record_per_domestic_airport(spark, tmp_path):
    airports = parse_airports(_make_lines_df(spark, tmp_path))
    assert_rows(airports, [("1", 40.5, -73.5), ("2", None, 200.0), ("5", 6.0, None)])


def test_country_and_field_indexes_are_configurable(spark, tmp_path):
    field_indexes = {"airport_seq_id": 7, "latitude": 0, "longitude": 26}
    airports = parse_airports(_make_lines_df(spark, tmp_path), field_indexes, "Canada")
    assert_rows(airports, [("Canada", 1.0, 0.0)])


def test_rejects_short_lines(spark, tmp_path):
    lines = read_positional_csv(_make_lines_df(spark, tmp_path), AIRPORT_FIELD_INDEXES)
    short_lines = lines.filter("reject_reason = 'short_line'").select("line_text")
    assert_rows(short_lines, [("6,United States",), ("",)])


def test_boundary_points_map_to_northeast_grid_cell(spark):
    cells = [(80, -147, "America/New_York"), (79, -148, "America/Chicago")]
    grid = create_local_dataframe(spark, cells, "lat_cell int, lon_cell int, tz string")
    expected = [
        (40.0, -73.5, "ok", "America/New_York"),
        (39.99, -73.51, "ok", "America/Chicago"),
        (90.0, -180.0, "none", None),
        (90.01, 0.0, "invalid", None),
        (1e300, 0.0, "invalid", None),
        (None, -73.5, "invalid", None),
    ]
    points = create_local_dataframe(
        spark, [row[:2] for row in expected], "latitude double, longitude double"
    )
    assert_rows(lookup_timezone(points, grid), expected)
