import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import arrow_udf, col, count, count_if, spark_partition_id

from blocktime.operators import ordering
from blocktime.operators.frames import create_local_dataframe
from blocktime.session import session_settings
from tests.support import assert_rows, collect_records, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, position int, value bigint"


@pytest.fixture(scope="module")
def skewed():
    """Skewed rows: about half share one hot key, and some have a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 3 + ["a", "b", None]
    return [
        (rng.choice(keys), position, rng.randrange(-50, 50)) for position in range(2000)
    ]


def test_running_aggregates_match_sequential_scan_per_group(spark, skewed):
    partitioned = ordering.partition_by_range(
        create_local_dataframe(spark, skewed, SCHEMA), ["position"], by=["key"]
    )
    aggregates = {
        agg_name: (agg_name, col("value")) for agg_name in ("sum", "min", "max")
    }
    result = ordering.add_running_aggregates(partitioned, ["position"], aggregates)
    expected = []
    for key in ("hot", "a", "b", None):
        _, positions, values = zip(*(row for row in skewed if row[0] == key))
        running_values = (
            accumulate(values),
            accumulate(values, min),
            accumulate(values, max),
        )
        expected += [
            (key, *row, sum(values)) for row in zip(positions, *running_values)
        ]
    assert_rows(result.select("key", "position", *aggregates, "sum_overall"), expected)


def test_hot_key_is_split_across_partitions(spark, skewed):
    partitioned = ordering.partition_by_range(
        create_local_dataframe(spark, skewed, SCHEMA), ["position"], by=["key"]
    )
    partition_sizes = partitioned.groupBy(spark_partition_id()).count()
    assert max(size for _, size in rows(partition_sizes)) < len(skewed) / 4


def test_row_numbers_are_consecutive_and_follow_sort_order(spark, skewed):
    order_by = [-col("value"), "position"]
    numbered = collect_records(
        ordering.add_row_numbers(
            create_local_dataframe(spark, skewed * 2, SCHEMA), order_by, "place"
        )
    )
    expected = sorted(skewed * 2, key=lambda row: (-row[2], row[1]))
    assert [tuple(row.values()) for row in numbered] == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("size", [0, 1, 5, 2000])
def test_row_numbering_handles_null_and_tied_keys(spark, skewed, size):
    df = create_local_dataframe(spark, skewed[:size], SCHEMA)
    numbered = collect_records(ordering.add_row_numbers(df, ["key"], "place"))
    expected = sorted((key for key, _, _ in skewed[:size]), key=lambda key: key or "")
    assert [(row["place"], row["key"]) for row in numbered] == list(
        enumerate(expected, start=1)
    )


def test_row_numbering_evaluates_other_columns_once_and_splits_hot_key(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(ids):
        rows_evaluated.add(len(ids))
        return ids

    df = spark.range(3000).withColumn("costly", arrow_udf(count_rows, "long")("id"))
    numbered = ordering.add_row_numbers(df, [col("id") % 3 > 0, "id"], "place")
    sizes = Counter(
        task for *_, task in rows(numbered.withColumn("task", spark_partition_id()))
    )
    assert (
        rows_evaluated.value == sizes.total() == 3000 and max(sizes.values()) < 3000 / 4
    )


def test_row_numbering_counts_and_samples_rows_in_one_pass(spark):
    num_rows = 100_000
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(ids):
        rows_read.add(len(ids))
        return ids.is_valid()

    df = spark.range(num_rows).filter(arrow_udf(count_rows, "boolean")("id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        numbered = rows(ordering.add_row_numbers(df, [-col("id")], "place"))
    assert numbered == [(value, num_rows - value) for value in range(num_rows)]
    # The other two passes count the rows per range and shuffle the rows.
    assert rows_read.value == 3 * num_rows


def test_sort_partition_size_is_bounded_with_few_shuffle_partitions(spark):
    num_rows = 1_500_000
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        numbered = ordering.add_row_numbers(
            spark.range(num_rows), [-col("id")], "place"
        )
        by_task = numbered.withColumn("task", spark_partition_id()).groupBy("task")
        counts = rows(
            by_task.agg(count("*"), count_if(col("place") + col("id") == num_rows))
        )
    assert max(size for _, size, _ in counts) < 500_000
    assert (
        sum(size for _, size, _ in counts)
        == sum(correct for *_, correct in counts)
        == num_rows
    )


def test_row_numbers_are_consecutive_when_ties_leave_ranges_empty(spark, skewed):
    df = create_local_dataframe(spark, skewed, SCHEMA)
    numbered = collect_records(
        ordering.add_row_numbers(df, ["value"], "place", range_rows=8)
    )
    expected = sorted(value for *_, value in skewed)
    assert [(row["place"], row["value"]) for row in numbered] == list(
        enumerate(expected, start=1)
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_local_dataframe(
        spark, [("a", 1, 5), ("a", 2, None), (None, 1, 7), (None, 3, 8)], SCHEMA
    )
    latest = ordering.get_latest_per_key(df, ["key"], ["position"])
    assert_rows(latest, [("a", 2, None), (None, 3, 8)])
    earliest = ordering.get_latest_per_key(df, ["key"], ["position"], reverse=True)
    assert_rows(earliest, [("a", 1, 5), (None, 1, 7)])


def test_closest_per_group_resolves_ties_by_lowest_tiebreaker(spark):
    df = create_local_dataframe(
        spark, [("a", 3, 8), ("a", 2, 12), ("a", 1, None), ("b", 1, 0)], SCHEMA
    )
    closest = ordering.get_closest_per_group(df, ["key"], "value", 10, "position")
    assert_rows(closest, [("a", 2, 12, 2), ("b", 1, 0, 10)])
