import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.llm.queries import deduplicated_substrings
from blocktime.llm.substring_dedup import remove_duplicate_substrings
from blocktime.llm.suffix_array import build_lcp_array, build_suffix_array
from blocktime.session import session_settings
from tests.llm.support import (
    make_documents,
    random_prose,
    read_sample_columns,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_records, rows


def brute_force_dedup(records, window):
    seen, results = set(), {}
    for doc_id, text in sorted(records):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "spans": [
                {"start": run.start(), "stop": run.end()}
                for run in re.finditer(b"\1+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


def assert_matches_brute_force(spark, records, window=100, **options):
    docs = with_conflicting_columns(
        make_documents(spark, records), "kept", "repeats", "start"
    )
    actual = collect_records(remove_duplicate_substrings(docs, window, **options))
    expected = brute_force_dedup(records, window)
    assert len(actual) == len(records)
    assert [row["doc_id"] for row in actual if row != expected[row["doc_id"]]] == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"a" * 99, b"ab" * 70, b"\0" * 9])
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    data = b"".join(parts) + b"a"
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(text, suffix_array).tolist() == [0, *expected_lcp]


def test_boundaries_overlaps_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    first = random_prose(rng)
    second = random_prose(rng)
    long_text = random_prose(rng, 3000)
    texts = [
        first,
        second,
        "#" + first[:99] + "#",
        "#" + first[:100] + "#",
        first[-50:] + second[:50],
        first[:120] + second[:120],
        None,
        "",
        "x" * 100,
        "y" * 101,
        "é" * 5000,
        "ab€" * 400,
        long_text,
        long_text[1000:200_000] + first,
    ]
    assert_matches_brute_force(spark, [(n - 3, text) for n, text in enumerate(texts)])


@pytest.mark.parametrize("window", [8, 13, 50])
def test_repetitive_texts_match_brute_force_in_small_batches(
    spark, many_partitions, window
):
    rng = random.Random(window)
    parts = ["".join(rng.choices("ab\0", k=window // 3)) for _ in range(4)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(150)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_matches_brute_force(spark, list(enumerate(texts)), window)


@pytest.mark.parametrize("crowded_from", [1, 10**9])
def test_shared_line_and_heavily_duplicated_text_match_brute_force(
    spark, many_partitions, crowded_from
):
    rng = random.Random(2)
    shared_line = random_prose(rng)[:95]
    duplicate_text = random_prose(rng)
    texts = [
        (
            duplicate_text
            if n % 3 == 0
            else random_prose(rng, 1) + shared_line + random_prose(rng, 1)
        )
        for n in range(1500)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), crowded_from=crowded_from)


def test_duplicate_rows_get_same_result_and_null_id_row_is_unchanged(spark):
    rng = random.Random(3)
    text = random_prose(rng)
    shared_prefix = random_prose(rng)
    records = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, shared_prefix + "a"),
        (3, shared_prefix + "b"),
    ]
    result_df = remove_duplicate_substrings(make_documents(spark, records)).select(
        "doc_id", "n_removed"
    )
    assert rows(result_df) == [
        (None, 0),
        (1, 0),
        (1, 0),
        *[(2, len(text))] * 2,
        (3, 0),
        (3, len(shared_prefix)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_reuses_shuffle_exchange(spark, full_dir):
    expected = brute_force_dedup(
        read_sample_columns(full_dir, "documents", "doc_id", "text"), 100
    ).values()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = deduplicated_substrings(spark, full_dir)
        assert rows(result_df) == [
            (
                r["doc_id"],
                r["n_bytes"],
                r["n_removed"],
                len(r["spans"]),
                sha256(r["kept"]).hexdigest(),
            )
            for r in expected
        ]
    assert "ReusedExchange" in physical_plan(result_df)
