"""Near-duplicate detection with a MinHash LSH forest.

Documents with identical shingle sets are collapsed into one node. The forest generates candidate
pairs of nodes, each pair is verified against the full shingle sets, and the verified edges form
connected components. A pair within a known component cannot change the result, so candidates are
verified in three passes, each limited to pairs that span the components found so far:

1. each node's top candidates, which connect most clusters regardless of their size;
2. all remaining candidates from the forest;
3. an exact search within the root buckets that were too large to pair all their nodes.

Candidate limits therefore never drop an edge. An edge is missed only if its two texts share no root
bucket in any tree.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    struct,
)

from blocktime.llm.arrays import iter_chunks
from blocktime.llm.components import (
    filter_cross_component_pairs,
    update_components,
    connected_components,
    with_component,
)
from blocktime.llm.corpus import (
    MAX_BROADCAST_BYTES,
    filter_by_row_keys,
    row_key,
    materialise_to_parquet,
    text_or_empty,
)
from blocktime.llm.lsh_forest import PATHS_TYPE, LSHForest
from blocktime.llm.prefix_filter import find_candidate_pairs
from blocktime.llm.shingles import ShingleSimilarity
from blocktime.operators.frames import broadcast_if_small

_SKETCH_SCHEMA = f"node long, doc_id long, row_key string, n_shingles long, digest binary, paths {PATHS_TYPE}"


def find_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(ShingleSimilarity())
) -> DataFrame:
    """Label each row of ``docs`` with the smallest id in its connected component of similar texts.

    The output has ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` (whether the two ids are
    equal) and ``row_key``, regardless of any other input columns. A text that is null or has no
    words matches nothing. Each row is evaluated on its own text, so duplicate rows get the same
    result. A null id is used as the component id only if the component has no other id.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
    )
    sketches = materialise_to_parquet(_compute_sketches(texts, forest), "sketches")
    shingle_sets = sketches.filter("n_shingles > 0").groupBy("digest")
    shingle_sets = materialise_to_parquet(
        shingle_sets.agg(
            F.min("node").alias("node"), F.min("doc_id").alias("first_id")
        ),
        "sets",
    )
    excluded_nodes = broadcast_if_small(
        sketches.select("node").join(shingle_sets, "node", "anti"), MAX_BROADCAST_BYTES
    )
    components = _cluster_similar_nodes(
        sketches.join(excluded_nodes, "node", "anti"), texts, forest
    )

    shingle_sets = with_component(shingle_sets, components, "node", "component")
    component_ids = materialise_to_parquet(
        shingle_sets.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "names",
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(
        shingle_sets.join(component_ids, "component"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(ShingleSimilarity())
) -> DataFrame:
    """Return each document kept by ``find_near_duplicates`` once, with all its columns."""
    return filter_by_row_keys(docs, find_near_duplicates(docs, forest).filter("kept"))


def _compute_sketches(texts: DataFrame, forest: LSHForest) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            shingle_sets = forest.similarity.shingle_hashes(docs["text"])
            digests = [
                xxhash.xxh3_128_digest(hashes.values.to_numpy())
                for hashes in shingle_sets
            ]
            yield pa.record_batch(
                {name: docs[name] for name in ("node", "doc_id", "row_key")}
                | {
                    "n_shingles": shingle_sets.value_lengths().cast(pa.int64()),
                    "digest": digests,
                    "paths": forest.paths(shingle_sets),
                }
            )

    return texts.withColumn("node", monotonically_increasing_id()).mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return the connected components of the nodes' similarity graph."""
    neighbours = materialise_to_parquet(forest.neighbours(nodes), "neighbours")
    endpoint_cols = "node", "neighbour"
    candidates = neighbours.select("node", explode("neighbours").alias("neighbour"))
    candidates = candidates.groupBy(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    candidates = materialise_to_parquet(
        candidates.agg(count("*").alias("trees")), "proposals"
    )

    candidate_nodes = neighbours.select(
        explode(array_append("neighbours", col("node"))).alias("node")
    )
    candidate_nodes = nodes.join(
        candidate_nodes.distinct(), "node", "left_semi"
    ).select("row_key", "node")
    texts = texts.join(
        broadcast_if_small(candidate_nodes, MAX_BROADCAST_BYTES), "row_key"
    )
    texts = materialise_to_parquet(
        texts.select("node", "text").dropDuplicates(["node"]), "texts"
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(pairs, texts, forest.similarity)

    components = connected_components(verify_pairs(_select_top_candidates(candidates)))
    components = update_components(
        components, verify_pairs(filter_cross_component_pairs(candidates, components))
    )
    unresolved_nodes = materialise_to_parquet(
        _filter_unresolved_buckets(neighbours, components).join(texts, "node"),
        "undecided",
    )
    if unresolved_nodes.isEmpty():
        return components
    prefix_candidates = find_candidate_pairs(unresolved_nodes, forest.similarity)
    return update_components(
        components,
        verify_pairs(prefix_candidates.join(candidates, ["node", "other"], "anti")),
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select each node's best lower-id and higher-id neighbour, ranked by matching tree count."""
    best_lower, best_higher = (
        candidates.groupBy(key_col).agg(
            max_by(neighbour_col, struct("trees", neighbour_col)).alias(neighbour_col)
        )
        for key_col, neighbour_col in (("node", "other"), ("other", "node"))
    )
    return best_lower.unionByName(best_higher).distinct()


def _filter_unresolved_buckets(
    neighbours: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes of oversized buckets (``open_root``) that still span multiple components."""
    members = neighbours.filter("open_root IS NOT NULL")
    members = with_component(members, components, "node", "component")
    has_multiple_components = F.min("component") != F.max("component")
    unresolved_buckets = (
        members.groupBy("open_root")
        .agg(has_multiple_components.alias("divided"))
        .filter("divided")
    )
    members = members.join(
        materialise_to_parquet(unresolved_buckets, "roots"), "open_root", "left_semi"
    )
    return members.select("node", "component").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold, comparing raw shingles rather than hashes."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingle_set)

        def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            left = get_shingles(text.as_py())
            right = get_shingles(other_text.as_py())
            overlap = len(left & right)
            return similarity.reached(overlap, len(left) + len(right) - overlap)

        for batch in batches:
            similar_mask = list(map(is_similar, batch["text"], batch["other_text"]))
            yield batch.select(["node", "other"]).filter(similar_mask)

    binary_texts = texts.select("node", col("text").cast("binary"))
    text_pairs = pairs.select("node", "other").join(binary_texts, "node")
    text_pairs = text_pairs.join(binary_texts.toDF("other", "other_text"), "other")
    return text_pairs.mapInArrow(verify_batches, "node long, other long")
