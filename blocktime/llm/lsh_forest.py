"""LSH Forest over sorted MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by their signature, read from a different offset, so similar
documents end up adjacent and share a long prefix. A path is stored as a ``root``, the hash of its
first few values, and a ``branch``, whose eight bytes hash the values that follow. A document's
region is the shortest prefix of its path that few documents share: the root in sparse parts of a
tree, and a longer prefix in dense parts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from blocktime.llm.arrays import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
)
from blocktime.llm.shingles import ShingleSimilarity

PATHS_TYPE = "array<struct<root: long, branch: long>>"

# Number of signature values hashed into each byte of a branch.
_VALUES_PER_LEVEL = (1, 1, 2, 2, 4, 4, 8, 8)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest in which two similar texts share no root with probability at most ``miss_rate``."""

    similarity: ShingleSimilarity
    miss_rate: float = 1e-7
    region_size: int = 8

    @property
    def root_depth(self) -> int:
        """Signature values per root, so that a pair at the threshold collides with probability ~1/3."""
        return max(
            round(math.log(1 / 3) / math.log(min(self.similarity.threshold, 0.9))), 1
        )

    @property
    def trees(self) -> int:
        """Number of trees needed to stay within ``miss_rate``."""
        miss_rate_per_tree = 1 - min(self.similarity.threshold, 0.99) ** self.root_depth
        return math.ceil(math.log(self.miss_rate) / math.log(miss_rate_per_tree))

    def paths(self, shingle_sets: pa.ListArray) -> pa.ListArray:
        """Compute one path per tree for each set of shingle hashes. Empty sets get no paths."""
        num_trees = self.trees
        root_depth = self.root_depth
        set_sizes = shingle_sets.value_lengths().to_numpy()
        hashes = shingle_sets.flatten().to_numpy().astype(np.uint32)
        starts = lengths_to_offsets(set_sizes)[:-1][set_sizes > 0]
        seeds = splitmix64(np.arange(1, num_trees * root_depth + 1, dtype=np.uint64))
        # Multiplying by an odd number permutes the 32-bit integers.
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        signature = splitmix64(np.column_stack(minhashes) + seeds)

        def hash_band(offset: int, count: int) -> np.ndarray:
            positions = np.arange(num_trees)[:, None] * root_depth + np.arange(
                offset, offset + count
            )
            return signature.take(positions, axis=1, mode="wrap").sum(axis=2).ravel()

        root = hash_band(0, root_depth)
        branch = np.uint64(0)
        depth = root_depth
        for count in _VALUES_PER_LEVEL:
            branch = branch << 8 | hash_band(depth, count) >> 56
            depth = depth + count
        fields = [root.view(np.int64), branch.view(np.int64)]
        paths = pa.StructArray.from_arrays(fields, ["root", "branch"])
        return to_list_array(paths, (set_sizes > 0) * num_trees)

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Find candidate ``neighbours`` in each tree for nodes with ``paths`` and ``n_shingles``.

        A node's candidates are its immediate predecessor under the same root and all earlier nodes
        in its region, except those ruled out by set size. If a root is a single region, all pairs
        under it are therefore covered. Any other root is reported in ``open_root`` for exact search.

        The trees are range-partitioned, so a root of any size is distributed across tasks.
        """
        entries = nodes.select("node", "n_shingles", inline("paths"))
        return entries.orderBy("root", "branch", "node").mapInArrow(
            lambda batches: map(self._neighbours_in, batches),
            "node long, neighbours array<long>, open_root long",
        )

    def _neighbours_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, set_sizes, roots, branches = (
            column.to_numpy() for column in batch.columns
        )
        run_positions, run_sizes = _get_run_positions_and_sizes(roots)
        # The first and last roots may continue in an adjacent batch.
        is_open = (
            (run_sizes > self.region_size) | (roots == roots[0]) | (roots == roots[-1])
        )
        lookback = run_positions.clip(max=1)
        for prefixes in _branch_prefixes(branches):
            run_positions, run_sizes = _get_run_positions_and_sizes(roots, prefixes)
            lookback = np.maximum(
                lookback, run_positions * (run_sizes <= self.region_size)
            )

        rows = np.arange(len(nodes))
        query_rows = np.repeat(rows, lookback)
        candidate_rows = expand_ranges(rows - lookback, lookback)
        passes_size_filter = self.similarity.reached(
            *np.sort([set_sizes[query_rows], set_sizes[candidate_rows]], axis=0)
        )
        neighbour_counts = np.bincount(
            query_rows[passes_size_filter], minlength=len(nodes)
        )
        columns = {
            "node": nodes,
            "neighbours": to_list_array(
                nodes[candidate_rows[passes_size_filter]], neighbour_counts
            ),
            "open_root": pa.array(roots, mask=~is_open),
        }
        return pa.record_batch(columns).filter(is_open | (neighbour_counts > 0))


def _branch_prefixes(branches: np.ndarray) -> Iterator[np.ndarray]:
    yield np.zeros_like(branches)
    for suffix_bytes in reversed(range(len(_VALUES_PER_LEVEL))):
        yield branches >> 8 * suffix_bytes


def _get_run_positions_and_sizes(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based position in its run of equal values, and the size of that run."""
    starts = find_run_starts(*columns)
    lengths = np.diff(starts, append=len(columns[0]))
    return expand_ranges(np.zeros_like(starts), lengths), np.repeat(lengths, lengths)
