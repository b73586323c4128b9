import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import desc

from blocktime.jobs import networks
from blocktime.operators import sampling
from blocktime.plans import explore, features
from blocktime.plans.explore_sql import EXPLORATION_FLIGHTS
from blocktime.sources.tables import FolderSource, read_table
from tests.support import rows, make_table

SPLIT_FRACTIONS = {"train": 0.7, "val": 0.201, "test": 0.099}


def test_splits_preserve_rows_and_match_expected_fractions(spark, data_dir):
    splits = features.export_model_splits(spark, data_dir)
    assert rows(splits.drop("split")) == rows(read_table(spark, data_dir, "modelvars"))
    assignments = rows(splits.select("row_id", "ontime", "split"))
    midpoint = len(assignments) // 2
    by_label = (
        [row for row in assignments if row[1] == label] for label in (0, 1, None)
    )
    for subset in (
        assignments,
        assignments[:midpoint],
        assignments[midpoint:],
        *by_label,
    ):
        counts = Counter(split for _, _, split in subset)
        for split, fraction in SPLIT_FRACTIONS.items():
            tolerance = 4 * math.sqrt(len(subset) * fraction * (1 - fraction)) + 1
            assert abs(counts[split] - len(subset) * fraction) <= tolerance


def test_split_without_ids_is_deterministic_and_assigns_duplicates_independently(
    spark, tmp_path
):
    num_duplicates, num_pairs = 25_000, 3000
    delays = [None] * num_duplicates + [float(i) for i in range(num_pairs)] * 2
    records = (
        {"ontime": 1, "dep_delay": d, "taxi_out": 1.0, "distance": 1.0} for d in delays
    )
    df = make_table(spark, "modelvars", records).drop("row_id")
    df.write.parquet(f"{tmp_path}/plain.parquet")
    output_dir = f"{tmp_path}/out"
    splits = networks.export_table_splits(
        FolderSource(spark, str(tmp_path)), output_dir, "plain"
    )
    assert rows(splits.drop("split")) == rows(df)
    assert rows(splits) == rows(
        networks.export_splits(df.repartition(7), f"{tmp_path}/again")
    )

    def is_within_tolerance(count, total, fraction):
        return (
            abs(count - total * fraction)
            <= 4 * math.sqrt(total * fraction * (1 - fraction)) + 1
        )

    counts = dict(rows(splits.where("dep_delay IS NULL").groupBy("split").count()))
    assert all(
        is_within_tolerance(counts[split], num_duplicates, fraction)
        for split, fraction in SPLIT_FRACTIONS.items()
    )
    cross_split_pairs = (
        splits.where("dep_delay IS NOT NULL").distinct().count() - num_pairs
    )
    assert is_within_tolerance(
        cross_split_pairs,
        num_pairs,
        1 - sum(fraction**2 for fraction in SPLIT_FRACTIONS.values()),
    )
    globs = networks.get_split_glob(output_dir, "train"), networks.get_split_glob(
        output_dir, "val"
    )
    assert (
        networks.train_network(spark, *globs, "simple", output_dir, develop=True).kind
        == "simple"
    )


def test_rerun_overwrites_all_three_splits(spark, tmp_path):
    for num_rows in (200, 1):
        labelled = make_table(
            spark, "modelvars", ({"row_id": i} for i in range(num_rows))
        )
        assert networks.export_splits(labelled, str(tmp_path)).count() == num_rows
    for split in SPLIT_FRACTIONS:
        header = (
            next(tmp_path.glob(f"splits/split={split}/*.csv"))
            .read_text()
            .splitlines()[0]
        )
        assert header == "ROW_ID,ONTIME,DEP_DELAY,TAXI_OUT,DISTANCE,CARRIER,ORIGIN,DEST"


def test_sampling_depends_on_seed_but_not_on_order_or_partitioning(spark):
    ids = spark.range(5000)
    shuffled = ids.repartition(7).sortWithinPartitions(desc("id"))
    for sampler in (
        lambda df, seed: sampling.split_train_val_test(df, "id", seed),
        lambda df, seed: sampling.sample_rows(df, ["id"], seed=seed),
        lambda df, seed: sampling.assign_shuffled_batches(
            df, "id", shard_rows=1000, seed=seed
        ),
    ):
        assert (
            rows(sampler(ids, 1)) == rows(sampler(shuffled, 1)) != rows(sampler(ids, 2))
        )


def test_sample_contains_two_percent_of_each_quarter_and_origin(spark, data_dir, sql):
    population = sql.sql(f"""
        SELECT flight_id, e.distance, e.dep_delay, date_trunc('quarter', e.fl_date), origin
        FROM ({EXPLORATION_FLIGHTS}) e JOIN flights USING (flight_id)
        """).fetchall()
    sample = rows(explore.sample_flights(spark, data_dir))
    assert Counter(sample) <= Counter(row[:3] for row in population)
    strata = {row[0]: ("all", *row[3:]) for row in population}
    sample_counts = Counter(stratum for row in sample for stratum in strata[row[0]])
    for stratum, size in Counter(
        s for row in population for s in strata[row[0]]
    ).items():
        assert (
            abs(sample_counts[stratum] - 0.02 * size) <= 5 * math.sqrt(0.02 * size) + 2
        )


def _assert_well_shuffled(batches, ids):
    pdf = batches.toPandas().sort_values(["epoch", "row_id"])
    assert pdf["slot"].between(0, 63).all()
    pdf["place"] = 64 * pdf["batch"] + pdf["slot"]
    for _, shard in pdf.groupby(["epoch", "shard"]):
        assert sorted(shard["place"]) == list(range(len(shard)))
    epochs = [epoch for _, epoch in pdf.groupby("epoch")]
    for epoch in epochs:
        sizes = epoch["shard"].value_counts()
        assert epoch["row_id"].tolist() == ids
        assert (
            sorted(sizes.index) == list(range(len(sizes)))
            and sizes.max() <= 2 * sizes.mean()
        )
    correlations = np.corrcoef([ids, *(epoch["place"] for epoch in epochs)])
    assert np.abs(correlations - np.eye(3)).max() < 0.2


def test_batches_are_full_and_reshuffled_each_epoch(spark, data_dir):
    ids = [row_id for row_id, *_ in rows(read_table(spark, data_dir, "modelvars"))]
    _assert_well_shuffled(features.shuffled_batches(spark, data_dir), ids)


def test_shuffling_handles_evenly_spaced_and_negative_keys(spark):
    keys = range(-(2**40), 2**40, 2**30)
    df = spark.range(keys.start, keys.stop, keys.step).toDF("row_id")
    _assert_well_shuffled(
        sampling.assign_shuffled_batches(df, "row_id", 2, shard_rows=256), list(keys)
    )
