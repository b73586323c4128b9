"""Prefix filtering for an exact set similarity join across components (Xiao et al., 2008).

When every set is sorted rarest shingle first, two similar sets must share a shingle in their
prefixes, because the suffixes from their first common shingle bound their intersection. Texts that
share only boilerplate have their unique shingles first, so they never become candidates.

Candidate pairs must also pass a bitmap filter (Sandes et al., 2020): each shingle toggles one bit
of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the
sets' symmetric difference.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    least,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

from blocktime.llm.arrays import make_text_udf
from blocktime.llm.corpus import materialise_to_parquet
from blocktime.llm.shingles import ShingleSimilarity

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(8)]


def find_candidate_pairs(
    members: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return a superset of the similar cross-component pairs, with ``node`` > ``other``.

    ``members`` must have ``node``, ``component`` and ``text`` columns.
    """

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return similarity.reached(overlap, size + other_size - overlap)

    prefixes = _compute_prefixes(members, similarity)
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        max_by("component", struct("n", "component")).alias("largest"),
        F.min("size").alias("least_size"),
    )
    candidates = prefixes.join(
        materialise_to_parquet(shingle_stats.filter("components > 1"), "contested"),
        "shingle",
    )
    candidates = candidates.filter(
        meets_threshold(col("rest"), col("size"), col("least_size"))
    )
    candidates = materialise_to_parquet(candidates, "contenders")

    # Keep each shingle's largest component on one side of the join so it is never self-joined.
    a = candidates.filter("component != largest").alias("a")
    b = candidates.alias("b")
    hamming_distance = sum(
        expr(f"bit_count(a.{word} ^ b.{word})") for word in _BITMAP_COLUMNS
    )
    bitmap_bound = shiftright(expr("a.shared + b.shared") - hamming_distance, 1)
    max_overlap = least("a.rest", "b.rest", bitmap_bound)
    pairs = a.join(
        b,
        expr(
            "a.shingle = b.shingle AND (a.component < b.component OR b.component = b.largest)"
        )
        & meets_threshold(max_overlap, col("a.size"), col("b.size")),
    )
    endpoint_cols = "a.node", "b.node"
    return pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    ).distinct()


def _compute_prefixes(members: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return the shared shingles in each set's prefix, each with its suffix length (``rest``)."""
    hashes = make_text_udf(similarity.shingle_hashes, "array<long>")("text")
    shingles = members.select("node", "component", hashes.alias("hashes")).select(
        "node",
        "component",
        F.size("hashes").cast("long").alias("size"),
        explode_outer("hashes").alias("shingle"),
    )
    shared_shingles = materialise_to_parquet(
        shingles.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    # Shingles unique to one set sort first and match nothing, so ranking from the end is enough.
    rank_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = expr(f"pmod(shingle >> 6, {len(_BITMAP_COLUMNS)})")
    bit = expr("1L << int(shingle & 63)")
    bit_masks = {
        name: when(word_index == i, bit).otherwise(0)
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    ranked = shingles.join(shared_shingles, "shingle").withColumns(
        {
            "rest": row_number().over(rank_window).cast("long"),
            "shared": count("*").over(full_window),
            **{
                name: bit_xor(mask).over(full_window)
                for name, mask in bit_masks.items()
            },
        }
    )
    return materialise_to_parquet(
        ranked.filter(similarity.reached(col("rest"), col("size"))), "prefixes"
    )
