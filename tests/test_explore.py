from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from blocktime.operators import explore
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.quantiles import compute_quantile_edges
from blocktime.plans import explore as plans
from blocktime.plans import features
from blocktime.plans.explore_sql import TRAINING_SET
from tests.support import assert_near_rank, assert_rows, rows


def test_approx_quantile_edges_are_within_rank_error(spark, data_dir, sql):
    edges = rows(plans.quantile_edges_approx(spark, data_dir))
    assert len(edges) == 10
    for name, percentile, count, edge in edges:
        query = (
            f"SELECT {name} FROM ({TRAINING_SET}) WHERE {name} IS NOT NULL ORDER BY 1"
        )
        sorted_values = [value for (value,) in sql.sql(query).fetchall()]
        assert count == len(sorted_values) and (percentile or edge == sorted_values[0])
        assert_near_rank(sorted_values, edge, percentile)


def test_airport_quantiles_are_within_rank_error(spark, data_dir, sql):
    query = """
        SELECT origin, list(dep_delay ORDER BY dep_delay) FROM flights
        WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY origin
    """
    delays_by_origin = dict(sql.sql(query).fetchall())
    result = rows(plans.airport_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (key, len(v)) for key, v in delays_by_origin.items()
    )
    for origin, _, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for percentile, value in zip((20, 40, 60, 80), quantiles, strict=True):
            assert_near_rank(delays_by_origin[origin], value, percentile)


def test_cardinality_estimates_are_within_five_percent(spark, data_dir, sql):
    feature_exprs = {
        name: f"nullif({name}, '')" for name in ("carrier", "origin", "dest")
    }
    feature_exprs["route"] = (
        f"{feature_exprs['origin']} || '>' || {feature_exprs['dest']}"
    )
    result = rows(features.category_cardinality(spark, data_dir))
    assert [row[0] for row in result] == sorted(feature_exprs)
    for feature, *counts, estimate in result:
        expr = feature_exprs[feature]
        agg_sql = f"count({expr}), count(*) - count({expr}), count(DISTINCT {expr})"
        ((*expected, distinct_count),) = sql.sql(
            f"SELECT {agg_sql} FROM modelvars"
        ).fetchall()
        assert (
            counts == expected
            and abs(estimate - distinct_count) <= 0.05 * distinct_count + 1
        )


@pytest.mark.usefixtures("many_partitions")
def test_exact_quantile_edges_handle_skew_and_all_null_column(spark):
    values = [(float(min(i, 300) + max(i - 700, 0)), None) for i in range(1000)]
    edges = compute_quantile_edges(
        create_local_dataframe(spark, values, "x double, y double"),
        ["x", "y"],
        rel_err=0,
    )
    expected = zip((0, 20, 40, 60, 80), (0.0, 199.0, 300.0, 300.0, 399.0))
    assert_rows(
        edges, [r for p, x in expected for r in (("x", p, 1000, x), ("y", p, 0, None))]
    )


@pytest.mark.usefixtures("many_partitions")
def test_output_is_globally_sorted_in_filename_order(spark, sample_dir):
    files = sorted(plans.sort_flights_by_delay(spark, sample_dir).inputFiles())
    ranks = [
        n
        for file in files
        for n in pq.read_table(urlparse(file).path)["place"].to_pylist()
    ]
    assert len(files) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_constant_columns_have_one_bin_and_null_correlation(spark):
    values = [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (None, 3.0)]
    df = create_local_dataframe(spark, values, "x double, y double")
    assert_rows(explore.correlate_columns(df, ["x", "y"]), [("x", "y", 3, None)])
    assert_rows(
        explore.compute_marginal_histograms(df, ["x", "y"], bins=2),
        [
            ("x", 0, 0.1, 0.1, 3),
            ("x", 1, 0.1, 0.1, 0),
            ("y", 0, 1.0, 2.0, 1),
            ("y", 1, 2.0, 3.0, 3),
        ],
    )
    assert_rows(
        explore.compute_hexbin_density(df, "x", "y"),
        [(0, 0, 0.1, 1.0, 1), (1, 11, 0.1, 2.0, 1), (0, 22, 0.1, 3.0, 1)],
    )
