import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from blocktime.llm import exact_dedup
from blocktime.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_digest_runs,
    plan_merge_group_sizes,
)
from blocktime.llm.queries import exact_duplicates
from blocktime.llm.queries_sql import EXACT_DUPLICATES_SQL
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_document_sql,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def brute_force_dedup(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: math.inf if doc_id is None else doc_id)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


EDGE_CASE_ROWS = [
    (5, "a  b\t\r\n\x0b\x0cc"),
    (-(2**63), "a b c"),
    (2**63 - 1, "a b c"),
    (6, " a b c"),
    (7, "a\xa0b c"),
    (8, "A b c"),
    (9, None),
    (10, ""),
    (11, "twice"),
    (11, "twice"),
    (11, "same id, other text"),
    (None, "twice"),
    (None, "only nameless"),
    (None, "only nameless"),
    (12, "long " * 300_000),
    (13, "long\n" * 300_000),
    (14, "long " * 300_000 + "!"),
]


def test_edge_case_rows_match_brute_force(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "kept", "keep_id"
        )
    )
    assert_rows(result_df.drop("row_key"), brute_force_dedup(EDGE_CASE_ROWS))


@pytest.mark.parametrize("radix", [2, 3, 8])
def test_hot_key_is_merged_over_multiple_rounds(
    spark, many_partitions, monkeypatch, radix
):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_WORKER", 150)
    rng = random.Random(radix)
    records = [
        (n, "hot" if n % 3 == 0 else f"text {rng.randrange(900)}") for n in range(3000)
    ]
    assert_rows(
        find_exact_duplicates(make_documents(spark, records, 7), radix).drop("row_key"),
        brute_force_dedup(records),
    )


def test_digest_collisions_are_not_merged(spark):
    # Simulate a hash collision: same digest, but different lengths or checksums.
    lengths_and_checksums = [(5, 1), (5, 1), (5, 2), (5, 2), (6, 1)]
    fingerprints = create_local_dataframe(
        spark,
        [(bytes(32), *pair, n, n) for n, pair in enumerate(lengths_and_checksums)],
        "digest binary, length long, checksum long, doc_id long, row long",
    )
    assert rows(merge_digest_runs(fingerprints, 2).select("keep_id", "group_size")) == [
        (0, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("workers", [1, 2, 8, 9, 1000, 800_000])
def test_merge_rounds_scale_logarithmically_with_workers(workers):
    group_sizes = plan_merge_group_sizes(workers, 8)
    assert max(group_sizes) <= 8 and workers <= math.prod(group_sizes) < 2 * workers


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(row[0],) for row in brute_force_dedup(EDGE_CASE_ROWS) if row[3]],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, full_dir):
    assert_matches_document_sql(
        exact_duplicates(spark, full_dir), EXACT_DUPLICATES_SQL, full_dir
    )
