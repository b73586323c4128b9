import math

import numpy as np
import pytest

from blocktime.llm import neighbours
from blocktime.llm.neighbours import (
    adaptive_scan,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from blocktime.llm.queries import nearest_embeddings
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import read_sample_columns, with_conflicting_columns
from tests.support import assert_rows, rows


def vectors(spark, pairs):
    return create_local_dataframe(spark, pairs, "vec_id long, embedding array<double>")


def cosine_similarities(pairs, query_stride):
    ids, matrix = [vec_id for vec_id, _ in pairs], np.array(
        [vector for _, vector in pairs]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        query_id: {
            vec_id: score
            for vec_id, score in zip(ids, (matrix * row).sum(axis=1))
            if vec_id != query_id
        }
        for query_id, row in zip(ids, matrix)
        if query_id % query_stride == 0
    }


def brute_force_neighbours(pairs, query_stride):
    for query_id, scores in cosine_similarities(pairs, query_stride).items():
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def test_exhaustive_search_with_small_tiles_matches_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    matrix = np.random.default_rng(1).standard_normal((900, 21))
    matrix[::3] = matrix[0]
    pairs = list(enumerate(matrix.tolist()))
    vectors_df = with_conflicting_columns(
        vectors(spark, pairs), "list_id", "score", "rank", "query_id"
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        recall=1,
        confidence=math.inf,
    )
    assert_rows(result_df, brute_force_neighbours(pairs, 10))


def test_clustered_vectors_need_few_probes_for_high_recall(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((40, 96))[rng.integers(40, size=6000)]
    vectors_df = vectors(
        spark, enumerate((matrix + 0.3 * rng.standard_normal(matrix.shape)).tolist())
    )
    index = build_index(vectors_df, sample_size=1500)
    queries = vectors_df.filter("vec_id % 50 = 0")
    assert index.list_sizes.sum() == 6000
    assert index.quantiser.probes_for(0.98) < index.quantiser.lists / 5
    exact_df = find_nearest_neighbours(index, queries, recall=1, confidence=math.inf)
    assert measure_recall(find_nearest_neighbours(index, queries), exact_df) >= 0.95


def test_grouping_inverted_lists_does_not_change_probed_lists(spark, monkeypatch):
    vectors_df = vectors(
        spark, enumerate(np.random.default_rng(3).standard_normal((900, 21)).tolist())
    )
    index = build_index(vectors_df)
    queries = vectors_df.filter("vec_id % 10 = 0")
    assert (
        index.shelf_width > 1
        and index.quantiser.probes_for(0.5) < index.quantiser.lists / 4
    )
    expected = rows(
        find_nearest_neighbours(index, queries, recall=0.5, confidence=math.inf)
    )
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    assert index.shelf_width == 1 and len(expected) == 90 * 5
    assert_rows(
        find_nearest_neighbours(index, queries, recall=0.5, confidence=math.inf),
        expected,
    )


def test_adaptive_scan_prunes_distant_candidate_after_first_block():
    query = np.zeros((1, 64), np.float32)
    # Both candidates are within the bound, but the second differs only in the first block.
    candidates = np.array([[0.1] * 64, [0.2] * 16 + [0] * 48], np.float32)
    blocks = np.hsplit(candidates, 4)
    bound = np.array([0.7])
    assert adaptive_scan(query, blocks, bound, 3.0)[1].tolist() == [0]
    assert adaptive_scan(query, blocks, bound, math.inf)[1].tolist() == [0, 1]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[3],
            (3, [5.0, 5.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 50),
        ],
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT BETWEEN 1 AND 3")
    )
    assert_rows(result_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 3, 0.0), (0, 3, 2, -1.0)])


@pytest.mark.parametrize("pairs", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, pairs):
    vectors_df = vectors(spark, pairs)
    assert find_nearest_neighbours(build_index(vectors_df), vectors_df).collect() == []


def test_query_reaches_90_percent_recall_with_exact_scores(spark, full_dir):
    pairs = [
        pair
        for pair in read_sample_columns(full_dir, "embeddings", "vec_id", "embedding")
        if pair[1]
    ]
    result_df = nearest_embeddings(spark, full_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = rows(result_df)
    scores = cosine_similarities(pairs, 50)
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(pairs, 50)
    }
    assert len(actual) == len(expected_pairs)
    assert sum(
        (query_id, vec_id) in expected_pairs for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(expected_pairs)
    assert all(
        abs(score - scores[query_id][vec_id]) < 1e-14
        for query_id, _, vec_id, score in actual
    )
