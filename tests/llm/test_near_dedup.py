import random
import re
from itertools import combinations

import pytest

from blocktime.llm.components import connected_components
from blocktime.llm.lsh_forest import PATHS_TYPE, LSHForest
from blocktime.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from blocktime.llm.prefix_filter import find_candidate_pairs
from blocktime.llm.queries import near_duplicates
from blocktime.llm.queries_sql import NEAR_DUPLICATES_SQL
from blocktime.llm.shingles import ShingleSimilarity
from blocktime.operators.frames import create_local_dataframe
from blocktime.session import session_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_document_sql,
    make_documents,
    random_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows

STRICT_SIMILARITY = ShingleSimilarity(words=3, threshold=0.85)


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def similar_pairs(shingle_sets, threshold_pct):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield a, b


def assert_matches_brute_force(spark, texts, forest):
    shingle_sets = [shingles(text, forest.similarity.words) for text in texts]
    labels = list(range(len(texts)))
    for a, b in similar_pairs(shingle_sets, round(100 * forest.similarity.threshold)):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_documents(spark, enumerate(texts)), "kept"),
        forest,
    )
    expected = [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]
    assert_rows(result_df.drop("row_key"), expected)


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**9)}"
    return edited


def generate_near_duplicates(rng):
    """Generate variants of one text near the similarity threshold, plus near-duplicates of some."""
    base_tokens = words(rng, 120)
    variants = [
        apply_random_edits(rng, base_tokens, rng.choice((1, 2, 3, 4)))
        for _ in range(250)
    ]
    variants += [apply_random_edits(rng, variant, 2) for variant in variants[:60]]
    rng.shuffle(variants)
    return [" ".join(variant) for variant in variants]


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    w_tokens = [f"w{n}" for n in range(102)]
    long_text = random_prose(random.Random(1), 20_000)
    v_tokens = [f"v{n}" for n in range(102)]
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\n",
        "one two",
        "One  two",
        "two one",
        "É a b",
        "é a b",
    ]
    texts += [
        "a\xa0b",
        "a b",
        "a\x1cb",
        "la " * 50,
        "la la la",
        long_text,
        long_text + " more",
    ]
    texts += map(" ".join, (w_tokens, w_tokens[:87], v_tokens, v_tokens[:86]))
    assert_matches_brute_force(spark, texts, LSHForest(STRICT_SIMILARITY))


@pytest.mark.parametrize(
    "forest",
    [LSHForest(STRICT_SIMILARITY), LSHForest(ShingleSimilarity(), region_size=2)],
)
def test_dense_cluster_has_no_missed_duplicates(spark, many_partitions, forest):
    assert_matches_brute_force(
        spark, generate_near_duplicates(random.Random(2)), forest
    )


def test_chain_of_small_edits_forms_one_component(spark):
    rng = random.Random(3)
    chain = [words(rng, 100)]
    for _ in range(80):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    rng.shuffle(chain)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_brute_force(
            spark, [" ".join(tokens) for tokens in chain], LSHForest(STRICT_SIMILARITY)
        )


def test_region_depth_increases_in_dense_subtrees(spark):
    def make_node(node_id, root, first_byte):
        return node_id, 10, [{"root": root, "branch": first_byte << 56 | node_id}]

    sparse = [make_node(n, 1, n) for n in (10, 11, 12)]
    dense = [make_node(n, 2, n // 3) for n in range(21, 27)]
    nodes_df = create_local_dataframe(
        spark,
        [make_node(0, 0, 0), *sparse, *dense, make_node(99, 3, 0)],
        f"node long, n_shingles long, paths {PATHS_TYPE}",
    )
    assert rows(
        LSHForest(STRICT_SIMILARITY, region_size=3)
        .neighbours(nodes_df)
        .filter("node NOT IN (0, 99)")
    ) == [
        (11, [10], None),
        (12, [10, 11], None),
        (21, [], 2),
        (22, [21], 2),
        (23, [21, 22], 2),
        (24, [23], 2),
        (25, [24], 2),
        (26, [24, 25], 2),
    ]


def make_component_members(spark, texts):
    records = [(n, n, text) for n, text in enumerate(texts)]
    return create_local_dataframe(
        spark, records, "node long, component long, text string"
    )


def test_prefix_filter_candidates_include_all_similar_pairs(spark):
    texts = generate_near_duplicates(random.Random(4))
    candidate_pairs = set(
        rows(
            find_candidate_pairs(
                make_component_members(spark, texts), STRICT_SIMILARITY
            ).select("other", "node")
        )
    )
    expected_pairs = set(similar_pairs([shingles(text, 3) for text in texts], 85))
    assert expected_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        expected_pairs
    )


def test_shared_boilerplate_alone_yields_no_candidate_pairs(spark):
    rng = random.Random(5)
    boilerplate = random_prose(rng)
    texts = [
        boilerplate + "".join(f" own{n}-{i}" for i in range(15)) for n in range(200)
    ]
    assert find_candidate_pairs(
        make_component_members(spark, texts), STRICT_SIMILARITY
    ).isEmpty()


def test_connected_components_on_large_path_and_star_graphs(spark, many_partitions):
    path = random.Random(6).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 4000)),
        (7000, 7000),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = connected_components(
            create_local_dataframe(spark, edges, "node long, other long").repartition(5)
        )
    expected = [(n, 0) for n in range(1, 1000)] + [
        (n, 2000) for n in (*range(2001, 4000), 5000)
    ]
    assert rows(result_df) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rng = random.Random(7)
    text = random_prose(rng)
    other_text = random_prose(rng)
    records = [
        (4, text),
        (4, text),
        (5, text + " more"),
        (None, text),
        (None, other_text),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, records))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(4, text), (None, other_text), (6, None), (7, "")],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, full_dir):
    assert_matches_document_sql(
        near_duplicates(spark, full_dir), NEAR_DUPLICATES_SQL, full_dir
    )
