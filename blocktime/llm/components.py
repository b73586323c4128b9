"""Distributed connected components for graphs too large for a single machine.

Every node points to smaller nodes in its component. Each iteration merges the parents of each node,
applies pointer jumping, and contracts the pointers within each task into stars. Path lengths
therefore halve on every iteration, and no step collects a whole component or a node's neighbours.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
)

from blocktime.llm.corpus import materialise_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between ``node`` and ``other``.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    pointers = _contract_to_stars(
        edges.select("node", "other", lit(True).alias("moved"))
    )
    while not pointers.filter("moved OR size(parents) > 1").isEmpty():
        pointers = _contract_to_stars(_jump_pointers(pointers))
    return pointers.select("node", col("parents")[0].alias("component"))


def update_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the components with new edges, iterating only over cross-component edges."""
    cross_edges = (
        filter_cross_component_pairs(new_edges, components)
        .select("own", "theirs")
        .toDF("node", "other")
    )
    merged = connected_components(cross_edges)
    relabelled = with_component(components, merged, "component", "merged").select(
        "node", "merged"
    )
    return materialise_to_parquet(merged.union(relabelled), "components")


def filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep pairs whose ``node`` and ``other`` are in different components, ``own`` and ``theirs``."""
    pairs = with_component(pairs, components, "node", "own")
    return with_component(pairs, components, "other", "theirs").filter("own != theirs")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. An unlisted node is its own component."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias(output_col)
    )
    return df.join(lookup, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent.

    If that parent has parents of its own, link to the minimum of those instead.
    """
    min_parent = array_min("parents")
    edges = pointers.select(
        explode(array_append(array_remove("parents", min_parent), col("node"))).alias(
            "node"
        ),
        min_parent.alias("parent"),
        (size("parents") > 1).alias("merged"),
    )
    grandparents = pointers.select(
        col("node").alias("parent"), min_parent.alias("grandparent")
    )
    return edges.join(grandparents, "parent", "left").select(
        "node",
        coalesce("grandparent", "parent").alias("other"),
        expr("merged OR grandparent IS NOT NULL").alias("moved"),
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into stars and return each node's parents, at most one per batch."""
    # Pointers from different batch splits can't be combined, so a retried task must form the same batches.
    edges = edges.sortWithinPartitions("other", "node", "moved")
    pointers = edges.mapInArrow(
        _contract_edge_batches, "node long, parent long, moved boolean"
    ).groupBy("node")
    parents = collect_set("parent").alias("parents")
    return materialise_to_parquet(
        pointers.agg(parents, bool_or("moved").alias("moved")), "pointers"
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.stack((batch["node"].to_numpy(), batch["other"].to_numpy()))
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        moved = np.full(len(non_roots), batch["moved"].true_count > 0)
        yield pa.record_batch(
            {
                "node": nodes[non_roots],
                "parent": nodes[roots[non_roots]],
                "moved": moved,
            }
        )
