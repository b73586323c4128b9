import math
from collections import Counter

import numpy as np
import pytest

from blocktime.llm.mixing import mix_sources, poisson_quantiles, compute_sampling_rates
from blocktime.llm.queries import source_mix
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_sample_columns,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_records, rows


def make_corpus(spark, records):
    return create_local_dataframe(
        spark, records, "doc_id long, text string, source string"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 7 + ["books"] * 2 + [None]
    return make_corpus(
        spark, [(n, "x" * (10 + n % 7), sources[n % 10]) for n in range(20_000)]
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 7.5, 60])
def test_quantiles_invert_poisson_cdf(mean):
    probabilities = np.random.default_rng(1).random(2000)
    pmf = [math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in range(200)]
    assert (
        poisson_quantiles(probabilities, mean)
        == (np.cumsum(pmf) <= probabilities[:, None]).sum(axis=1)
    ).all()


def test_large_rate_does_not_underflow():
    counts = poisson_quantiles(np.linspace(0, 1, 10_001)[1:-1], 1e6)
    assert abs(counts.mean() - 1e6) < 1 and abs(counts.std() - 1e3) < 5


def test_mix_matches_target_weights(spark, skewed):
    weights = {"web": 2, "books": 5, None: 3, "absent": 10}
    volumes = Counter()
    for row in collect_records(
        mix_sources(skewed, compute_sampling_rates(skewed, weights, epochs=2))
    ):
        volumes[row["source"]] += len(row["text"])
    assert volumes.total() == pytest.approx(2 * 13 * 20_000, rel=0.02)
    proportions = {
        source: volume / volumes.total() for source, volume in volumes.items()
    }
    assert proportions == pytest.approx({"web": 0.2, "books": 0.5, None: 0.3}, abs=0.01)


def test_rates_apply_temperature_and_skip_sources_without_text(spark):
    docs = make_corpus(
        spark, [(1, "x" * 90, "big"), (2, "x" * 10, None), (3, None, "empty")]
    )
    expected = [
        ("big", 90, 0.75, 75 / 90),
        (None, 10, 0.25, 2.5),
        ("empty", 0, 0.0, 0.0),
    ]
    assert_rows(compute_sampling_rates(docs), expected)
    assert rows(
        compute_sampling_rates(docs, {"big": 1}).filter("rate > 0").select("source")
    ) == [("big",)]
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"big": -1})


def test_shuffle_order_is_global_and_depends_only_on_seed(
    spark, skewed, many_partitions
):
    rates = compute_sampling_rates(skewed)
    mixed = collect_records(mix_sources(skewed, rates))
    shuffle_keys = [row["shuffle_key"] for row in mixed]
    assert shuffle_keys == sorted(shuffle_keys)
    assert abs(np.corrcoef(shuffle_keys, [row["doc_id"] for row in mixed])[0, 1]) < 0.03
    assert collect_records(mix_sources(skewed.repartition(5), rates)) == mixed
    assert collect_records(mix_sources(skewed, rates, seed=1)) != mixed


def test_preserves_columns_for_edge_case_rows(spark):
    records = [
        (None, "a", None),
        (1, None, "s"),
        (2, "long " * 100_000, "s"),
        *[(3, "twice", "s")] * 2,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, records), "copy", "shuffle_key", "volume"
    )
    rates = create_local_dataframe(
        spark, [(None, 12.0), ("s", 12.0)], "source string, rate double"
    )
    mixed_df = mix_sources(docs, rates, numbered=False)
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(rows(mixed_df))
    assert copy_counts.keys() == set(rows(docs))
    assert [count % 2 for row, count in copy_counts.items() if row[0] == 3] == [0]
    assert_conflicting_columns_preserved(
        mix_sources(docs, compute_sampling_rates(docs))
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, [])
    assert mix_sources(docs, compute_sampling_rates(docs)).collect() == []


def test_query_samples_about_one_epoch_with_numbered_copies(spark, full_dir):
    texts = dict(read_sample_columns(full_dir, "documents", "doc_id", "text"))
    mixed = collect_records(source_mix(spark, full_dir))
    assert len(mixed) == pytest.approx(len(texts), rel=0.15)
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    expected_keys = {
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    }
    assert {(row["doc_id"], row["copy"]) for row in mixed} == expected_keys
