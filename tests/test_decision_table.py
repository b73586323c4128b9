from datetime import date

import pytest

from blocktime.jobs import decisions
from blocktime.operators.decision_table import (
    apply_decision_table,
    fit_decision_table,
    fit_exact_decision_table,
)
from blocktime.operators.frames import create_local_dataframe
from blocktime.plans import decisions as plans
from blocktime.plans import decisions_sql
from blocktime.plans.inputs_sql import TRAINING_FLIGHTS
from blocktime.sources.tables import FolderSource
from tests.support import (
    assert_matches_sql,
    assert_near_rank,
    assert_rows,
    rows,
    make_table,
)

DAY = date(2023, 1, 15)
BANDS_SCHEMA = "dist_thresh double, dist_upper double, delay_thresh double"


def test_decision_table_is_exact_given_approximate_quantile_edges(spark, data_dir, sql):
    query = f"""
        SELECT distance, dep_delay, ontime FROM ({TRAINING_FLIGHTS}) WHERE distance IS NOT NULL
    """
    flights = sorted(sql.sql(query).fetchall())
    distances = [distance for distance, _, _ in flights]
    table = rows(plans.fit_decision_table(spark, data_dir))
    assert [row[0] for row in table] == [1, 2, 3, 4] and table[0][1] == distances[0]
    for band, lower, upper, *selected in table:
        assert_near_rank(distances, upper, 20 * band)
        candidates = []
        for minute in range(10, 19):
            labels = [
                y
                for x, delay, y in flights
                if lower <= x < upper and delay // 1 == minute
            ]
            ontime_rate = sum(labels) / len(labels)
            candidates.append(
                [minute, len(labels), ontime_rate, abs(ontime_rate - 0.7)]
            )
        assert selected == min(
            candidates, key=lambda candidate: (candidate[3], candidate[0])
        )


@pytest.mark.usefixtures("many_partitions")
def test_handles_origin_spanning_multiple_partitions(spark, sample_dir):
    tables = plans.decision_tables_by_origin(spark, sample_dir)
    assert_matches_sql(tables, decisions_sql.DECISION_TABLES_BY_ORIGIN, sample_dir)


def test_deduplicates_edges_and_preserves_numbering_across_empty_bands(spark):
    # The edges are 100, 100, 200, 200 and 300, and the first band has no delay from 10 to 18.
    legs = [(100, 9.9, 0), (100, 19, 0), (150, -3, 0), (200, 10, 14), (200, 10.9, 15)]
    legs += [(200, 18.5, None), (250, 18, 0), (300, 12, 0), (900, 12, 0), (900, 0, 0)]
    legs += [(None, 10, 0)]
    flights = make_table(
        spark,
        "flights",
        (
            dict(zip(["fl_date", "distance", "dep_delay", "arr_delay"], [DAY, *leg]))
            for leg in legs
        ),
    )
    days = make_table(spark, "traindays", [{"fl_date": DAY, "is_train_day": True}])
    expected_band = (200.0, 300.0, 10.0, 2, 0.5, 0.2)
    assert_rows(fit_decision_table(flights, days), [(2, *expected_band)])
    open_band_table = fit_exact_decision_table(flights, days, open_last_band=True)
    assert_rows(open_band_table, [expected_band, (300.0, None, 12.0, 2, 1.0, 0.3)])


def test_cancel_decision_requires_matching_band_and_delay_above_threshold(spark):
    table = create_local_dataframe(
        spark, [(500.0, None, 15.0), (100.0, 200.0, 12.0)], BANDS_SCHEMA
    )
    expected = [
        (100.0, 12.0, 100.0, 12.0, False),
        (199.0, 12.5, 100.0, 12.0, True),
        (200.0, 99.0, None, None, None),
        (9000.0, None, 500.0, 15.0, None),
        (None, 99.0, None, None, None),
    ]
    flights = create_local_dataframe(
        spark, [row[:2] for row in expected], "distance double, dep_delay double"
    )
    assert_rows(apply_decision_table(flights, table), expected)


@pytest.mark.parametrize("first_upper", [201.0, None])
def test_rejects_overlapping_bands(spark, first_upper):
    table = create_local_dataframe(
        spark, [(100.0, first_upper, 12.0), (200.0, 300.0, 12.0)], BANDS_SCHEMA
    )
    with pytest.raises(ValueError, match="overlap"):
        apply_decision_table(make_table(spark, "flights", []), table)


def test_writes_decision_table_as_single_sorted_csv(spark, sample_dir, tmp_path):
    table = decisions.build_decision_table(
        FolderSource(spark, sample_dir), str(tmp_path)
    )
    (file,) = (tmp_path / "decision_table").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert header.split(",") == table.columns
    assert [line[0] for line in lines] == ["1", "2", "3", "4"]
    assert rows(decisions.read_decision_table(spark, str(tmp_path))) == rows(table)
