"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are L2-normalised, randomly rotated, assigned to the inverted list of their nearest centroid
and stored in column blocks. After rotation, the leading dimensions are an unbiased sample of all
dimensions, so the partial distance over them estimates the full distance. Each probed list is
scanned block by block. After each block, a hypothesis test prunes the candidates that are unlikely
to be closer than the query's current k-th result. The rest are scored by exact cosine similarity.

A vector is excluded if it or its id is null, if it is all zeros, if it contains a null or
non-finite value, or if its dimensionality is not the most common one. Rows that share an id are
deduplicated to the lexicographically smallest vector. Columns other than ``vec_id`` and
``embedding`` are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from blocktime.functions.literals import array_literal
from blocktime.llm.arrays import expand_ranges, to_list_array, find_run_starts
from blocktime.llm.corpus import MAX_BROADCAST_BYTES, materialise_to_parquet
from blocktime.llm.quantiser import Quantiser, to_scaled_matrix, fit_quantiser
from blocktime.operators.frames import broadcast_if_small

# Approximate limit on the number of vectors, and separately of queries, that one task compares.
TILE_ROWS = 4096

# Short lists are grouped into a shard (the ``shelf`` column), so that a query is shuffled once for
# all the lists it probes in that shard.
_MAX_LISTS_PER_SHARD = 8
# One in this many vectors is scanned in the pilot pass.
_PILOT_STRIDE = 8
_SCAN_BATCH_ROWS = 256
_MAX_GATHER_ELEMENTS = 1 << 20
# Exceeds the rounding error of float32 distances, so ties are never pruned.
_ROUNDING_TOLERANCE = 1e-4
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index with ``list_id``, ``vec_id``, ``embedding`` and one column per block."""

    table: DataFrame
    quantiser: Quantiser
    blocks: list[str]
    list_sizes: np.ndarray

    @property
    def shelf_width(self) -> int:
        """The number of consecutive lists per shard, capped at how many fit in a tile."""
        return int(
            np.clip(
                TILE_ROWS // max(self.list_sizes.mean(), 1), 1, _MAX_LISTS_PER_SHARD
            )
        )

    def sum_by_shelf(self, list_values: np.ndarray) -> np.ndarray:
        """Sum per-list values along the last axis into per-shard totals."""
        shard_starts = np.arange(0, self.quantiser.lists, self.shelf_width)
        return np.add.reduceat(list_values, shard_starts, axis=-1)


def build_index(
    vectors: DataFrame, block_width: int = 16, sample_size: int = 20_000
) -> VectorIndex:
    """Index all valid vectors, fitting centroids on a hash sample of at most ``sample_size``."""
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    dimensions, num_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = _filter_valid_vectors(vectors, dimensions)
    sample_hash = pmod(xxhash64("vec_id"), lit(2**40))
    sample = vectors.where(sample_hash < 2.0**41 * sample_size / max(num_rows, 1))
    sample = (
        sample.orderBy(sample_hash, "embedding")
        .limit(sample_size)
        .toArrow()["embedding"]
    )
    quantiser = fit_quantiser(
        to_scaled_matrix(sample, dimensions), math.isqrt(num_rows)
    )
    block_slices = {
        f"block_{start}": slice(start, start + block_width)
        for start in range(0, dimensions, block_width)
    }

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = quantiser.rotate(to_scaled_matrix(batch["embedding"], dimensions))
            columns = {"list_id": quantiser.nearest_list(rotated)}
            columns |= {name: batch[name] for name in ("vec_id", "embedding")}
            yield pa.record_batch(
                columns
                | {
                    n: _matrix_to_list_array(rotated[:, s])
                    for n, s in block_slices.items()
                }
            )

    schema = ", ".join(f"{name} array<float>" for name in block_slices)
    schema = f"list_id long, vec_id long, embedding array<double>, {schema}"
    table = materialise_to_parquet(
        _deduplicate_by_id(vectors).mapInArrow(index_batches, schema), "vectors"
    )
    return VectorIndex(
        table,
        quantiser,
        list(block_slices),
        _count_rows_per_key(table, "list_id", quantiser.lists),
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    confidence: float = 3.0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding its own id.

    The output has ``query_id``, ``rank``, ``vec_id`` and ``score``. ``score`` is the cosine
    similarity of the original vectors in double precision, with ties broken by the smaller id. Each
    query probes as many lists as were needed to reach ``recall`` on the index's training sample,
    and more if those lists hold too few vectors. A candidate is pruned when its estimated distance
    exceeds the bound by ``confidence`` standard errors. With ``recall=1`` and infinite
    ``confidence`` the search is exhaustive.

    A pilot pass scans an eighth of each probed list to give the main pass a tight bound. The two
    passes scan disjoint sets of vectors.
    """
    quantiser, blocks = index.quantiser, index.blocks
    queries = _deduplicate_by_id(
        _filter_valid_vectors(queries, quantiser.dimensions)
    ).toDF("query_id", "embedding")
    queries = materialise_to_parquet(
        queries.withColumn("shelves", _select_probe_lists(index, k, recall)), "queries"
    )

    def explode_probes(query_df: DataFrame, min_score: Column) -> DataFrame:
        min_score = coalesce(min_score, lit(-math.inf)).alias("worst")
        probe = posexplode("shelves").alias("shelf", "probed")
        return query_df.select("query_id", "embedding", min_score, probe).where(
            "probed != 0"
        )

    unbounded_probes = explode_probes(queries, lit(None))
    shard_sizes = index.sum_by_shelf(index.list_sizes)
    probe_counts = _count_rows_per_key(unbounded_probes, "shelf", len(shard_sizes))

    def scan_tile(candidates: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _scan_tile(candidates, tile_queries, quantiser, blocks, k, confidence)

    def scan(predicate: Column, fraction: float, probes: DataFrame) -> DataFrame:
        tiles = _cogroup_tiles(
            _assign_shards(index).where(predicate),
            shard_sizes * fraction,
            probes,
            probe_counts,
        )
        return tiles.applyInArrow(scan_tile, _MATCHES_SCHEMA)

    is_pilot = pmod(F.hash("vec_id"), lit(_PILOT_STRIDE)) == 0
    pilot_matches = materialise_to_parquet(
        _select_top_k(scan(is_pilot, 1 / _PILOT_STRIDE, unbounded_probes), k), "found"
    )
    bounded_queries = queries.join(
        pilot_matches.where(col("rank") == k), "query_id", "left"
    )
    main_matches = scan(
        ~is_pilot, 1 - 1 / _PILOT_STRIDE, explode_probes(bounded_queries, col("score"))
    )
    return _select_top_k(pilot_matches.drop("rank").unionByName(main_matches), k)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours that were retrieved, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[
        0
    ]


def adaptive_scan(
    queries: np.ndarray,
    blocks: Sequence[np.ndarray],
    bounds: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices whose squared distance may be within the query's bound."""
    dimensions = queries.shape[1]
    num_candidates = len(blocks[0])
    query_idx, candidate_idx = np.divmod(
        np.arange(len(queries) * num_candidates), num_candidates
    )
    distances = np.zeros(len(query_idx), np.float32)
    dims_scanned = 0
    for block in blocks:
        query_block = queries[:, dims_scanned : dims_scanned + block.shape[1]]
        dims_scanned += block.shape[1]
        distances += (
            np.vecdot(query_block, query_block)[query_idx]
            + np.vecdot(block, block)[candidate_idx]
        )
        # While many pairs remain, one matrix multiplication is cheaper than gathering their rows.
        if len(query_idx) * 16 > len(queries) * num_candidates:
            distances -= 2 * (query_block @ block.T)[query_idx, candidate_idx]
        else:
            distances -= 2 * _paired_dot_products(
                query_block, query_idx, block, candidate_idx
            )
        # The margin scales the relative standard error of a distance estimated from this fraction
        # of the dimensions.
        fraction = dims_scanned / dimensions
        margin = (
            confidence * math.sqrt((1 - fraction) / (2 * dims_scanned))
            if fraction < 1
            else 0
        )
        thresholds = bounds * min(fraction * (1 + margin) ** 2, 1) + _ROUNDING_TOLERANCE
        keep_mask = distances <= thresholds[query_idx]
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        distances = distances[keep_mask]
    return query_idx, candidate_idx


def _select_probe_lists(index: VectorIndex, k: int, recall: float) -> Column:
    """Return one bitmask per shard, marking the lists that the query in ``embedding`` probes."""
    # Send only the index metadata to executors, not the DataFrame.
    index_metadata = replace(index, table=None)
    quantiser = index.quantiser
    list_sizes = index.list_sizes
    num_probes = quantiser.probes_for(recall)

    def compute_probe_masks(embeddings: pa.Array) -> pa.Array:
        ranked_lists = quantiser.rank_lists(
            quantiser.rotate(to_scaled_matrix(embeddings, quantiser.dimensions))
        )
        is_probed = (
            np.cumsum(list_sizes[ranked_lists], axis=1) - list_sizes[ranked_lists] <= k
        )
        is_probed[:, :num_probes] = True
        bits = np.zeros_like(ranked_lists)
        np.put_along_axis(
            bits,
            ranked_lists,
            is_probed << ranked_lists % index_metadata.shelf_width,
            axis=1,
        )
        return _matrix_to_list_array(index_metadata.sum_by_shelf(bits))

    return arrow_udf(compute_probe_masks, "array<long>")("embedding")


def _assign_shards(index: VectorIndex) -> DataFrame:
    """Replace each vector's ``list_id`` with its shard (``shelf``) and its list's ``bit`` there."""
    return index.table.withColumns(
        {
            "shelf": expr(f"int(list_id DIV {index.shelf_width})"),
            "bit": expr(f"1 << int(list_id % {index.shelf_width})"),
        }
    ).drop("list_id")


def _cogroup_tiles(
    candidates: DataFrame,
    shard_sizes: np.ndarray,
    probes: DataFrame,
    probe_counts: np.ndarray,
) -> PandasCogroupedOps:
    """Cogroup vectors and queries by shard, hash-partitioning large shards and large query sets."""
    vector_partitions = _shard_partition_count(
        shard_sizes, np.clip(2 * shard_sizes.mean(), _SCAN_BATCH_ROWS, TILE_ROWS)
    )
    query_partitions = _shard_partition_count(probe_counts, TILE_ROWS)
    partition_counts = {"slice": vector_partitions, "batch": query_partitions}

    def group_by_tile(
        rows: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        rows = rows.where((vector_partitions > 0) & (query_partitions > 0))
        rows = rows.withColumn(
            salt_col, pmod(xxhash64(key), partition_counts[salt_col]) + 1
        )
        rows = rows.withColumn(
            replica_col, explode(sequence(lit(1), partition_counts[replica_col]))
        )
        return rows.groupBy("shelf", *partition_counts)

    candidates = group_by_tile(candidates, "vec_id", "slice", "batch")
    return candidates.cogroup(group_by_tile(probes, "query_id", "batch", "slice"))


def _iter_scan_batches(
    candidates: pa.Table, probe_masks: np.ndarray, k: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield growing batches of each list in a tile, with the indices of the queries probing it."""
    bits = candidates["bit"].to_numpy()
    rows_scanned = 0
    for bit in np.unique(bits):
        remaining = candidates.filter(bits == bit)
        active_queries = np.flatnonzero(probe_masks & bit)
        while len(remaining) and len(active_queries):
            batch = remaining.slice(0, min(rows_scanned + 2 * k, _SCAN_BATCH_ROWS))
            remaining = remaining.slice(len(batch))
            rows_scanned = rows_scanned + len(batch)
            yield batch, active_queries


def _scan_tile(
    candidates: pa.Table,
    queries: pa.Table,
    quantiser: Quantiser,
    blocks: Sequence[str],
    k: int,
    confidence: float,
) -> pa.Table:
    """Find each query's top ``k`` in a tile, tightening the pruning bounds after every batch."""
    query_vectors = to_scaled_matrix(queries["embedding"], quantiser.dimensions)
    rotated = quantiser.rotate(query_vectors)
    query_norms = np.linalg.norm(query_vectors, axis=1)
    query_ids = queries["query_id"].to_numpy()
    min_scores = queries["worst"].to_numpy().copy()
    match_query_idx, match_ids, scores = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0),
    )
    for batch, active_queries in _iter_scan_batches(
        candidates, queries["probed"].to_numpy(), k
    ):
        block_values = [
            batch[name].combine_chunks().flatten().to_numpy() for name in blocks
        ]
        block_values = [values.reshape(len(batch), -1) for values in block_values]
        query_idx, candidate_idx = adaptive_scan(
            rotated[active_queries],
            block_values,
            2 - 2 * min_scores[active_queries],
            confidence,
        )

        query_idx = active_queries[query_idx]
        batch_ids = batch["vec_id"].to_numpy()
        is_not_self = query_ids[query_idx] != batch_ids[candidate_idx]
        query_idx = query_idx[is_not_self]
        candidate_idx = candidate_idx[is_not_self]
        vectors = to_scaled_matrix(batch["embedding"], quantiser.dimensions)
        cosines = _paired_dot_products(query_vectors, query_idx, vectors, candidate_idx)
        cosines /= (
            query_norms[query_idx] * np.linalg.norm(vectors, axis=1)[candidate_idx]
        )

        match_query_idx, match_ids = np.append(match_query_idx, query_idx), np.append(
            match_ids, batch_ids[candidate_idx]
        )
        scores = np.append(scores, cosines)
        order = np.lexsort((match_ids, -scores, match_query_idx))
        run_starts = find_run_starts(match_query_idx[order])
        ranks = expand_ranges(
            np.ones_like(run_starts), np.diff(run_starts, append=len(order))
        )
        np.maximum.at(
            min_scores, match_query_idx[order[ranks == k]], scores[order[ranks == k]]
        )
        match_query_idx, match_ids, scores = (
            column[order[ranks <= k]] for column in (match_query_idx, match_ids, scores)
        )
    return pa.table(
        {"query_id": query_ids[match_query_idx], "vec_id": match_ids, "score": scores}
    )


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in chunks to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = _MAX_GATHER_ELEMENTS // left.shape[1] + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(
            axis=1
        )
    return products


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    vector = col("embedding")
    min_value = array_min(vector)
    max_value = array_max(vector)
    typed_df = vectors.select(col("vec_id").cast("long"), vector.cast("array<double>"))
    # NaN sorts above infinity, and array_contains returns null when it finds no match in an array
    # that contains a null, so this also rejects NaN and null elements.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~array_contains(vector, math.inf)
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return (
        valid_df if dimensions is None else valid_df.where(size(vector) == dimensions)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the smallest vector per id. Ids are counted first to avoid shuffling most vectors."""
    duplicate_ids = (
        vectors.groupBy("vec_id").count().where("count > 1").select("vec_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, MAX_BROADCAST_BYTES)
    deduplicated = (
        vectors.join(duplicate_ids, "vec_id", "semi")
        .groupBy("vec_id")
        .agg(F.min("embedding"))
    )
    return vectors.join(duplicate_ids, "vec_id", "anti").union(deduplicated)


def _count_rows_per_key(rows: DataFrame, number: str, length: int) -> np.ndarray:
    counts = rows.groupBy(number).count().toArrow()
    sizes = np.zeros(length, np.int64)
    sizes[counts[number].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _shard_partition_count(sizes: np.ndarray, rows_per_partition: float) -> Column:
    partition_counts = np.ceil(sizes / rows_per_partition).astype(int).tolist()
    return get(array_literal(partition_counts, "bigint"), "shelf")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
