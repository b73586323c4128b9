"""Feature engineering for flights and profiling of categorical features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from blocktime.domain import NUMERIC_FEATURES
from blocktime.functions.categories import (
    CATEGORICAL_FEATURES,
    UNKNOWN_INDEX,
    CategoricalFeature,
)
from blocktime.functions.literals import array_literal

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
_SKETCH_BITS = 14


def assemble_features(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Assemble the columns into ``features``, an unscaled array of doubles."""
    return df.withColumn("features", array(*columns).cast("array<double>"))


def encode_categories(
    df: DataFrame, categories: Sequence[CategoricalFeature] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add an index column per categorical feature, e.g. ``carrier_index`` or ``origin_bucket``."""
    return df.withColumns(
        {category.slot_name: category.slot() for category in categories}
    )


def one_hot_encode(
    df: DataFrame,
    categories: Sequence[CategoricalFeature] = CATEGORICAL_FEATURES,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Add a sparse vector, with its non-zero indices in ``slots`` and values in ``slot_values``.

    The vector has a one-hot block for each categorical feature, followed by the numeric features.
    Unknown codes are encoded as an all-zero block.
    """
    indices, values, offset = [], [], 0
    for category in categories:
        category_index = col(category.slot_name)
        indices.append(category_index + offset)
        values.append((category_index != UNKNOWN_INDEX).cast("double"))
        offset += category.size
    for position, name in enumerate(numeric_cols, start=offset):
        indices.append(lit(position))
        values.append(col(name))
    active_indices = [
        when(value == 0, UNKNOWN_INDEX).otherwise(index)
        for index, value in zip(indices, values)
    ]
    return encode_categories(df, categories).withColumns(
        {
            "slots": array_remove(array(*active_indices), UNKNOWN_INDEX),
            "slot_values": array_remove(array(*values), 0.0),
        }
    )


def embed_categories(
    df: DataFrame, embeddings: Mapping[CategoricalFeature, Sequence[Sequence[float]]]
) -> DataFrame:
    """Add each categorical feature's embedding as ``<category>_0``, ``<category>_1`` and so on.

    Unknown codes get a zero vector. An embedding table has one vector per category index, so its
    size is fixed and the lookup can use array indexing instead of a join.
    """
    embedding_cols = {}
    for category, vectors in embeddings.items():
        for dim, values in enumerate(zip(*vectors)):
            component = get(array_literal(values, "double"), category.slot_name)
            embedding_cols[f"{category.name}_{dim}"] = coalesce(component, lit(0.0))
    encoded = encode_categories(df, list(embeddings)).withColumns(embedding_cols)
    return encoded.select(*df.columns, *embedding_cols)


def count_category_codes(
    df: DataFrame, categories: Sequence[CategoricalFeature] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the ``row_count`` and index (``slot``) of each ``feature`` and ``code`` pair.

    Codes without an index are dropped. Aggregating first means each code is hashed only once.
    """
    feature, code = col("feature"), col("code")
    indices = [
        when(feature == category.name, category.slot(code)) for category in categories
    ]
    return (
        df.unpivot([], [category.name for category in categories], "feature", "code")
        .filter(code != "")
        .groupBy("feature", "code")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "slot", explode(array_remove(array(coalesce(*indices)), UNKNOWN_INDEX))
        )
    )


def find_hash_collisions(
    df: DataFrame, categories: Sequence[CategoricalFeature] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Find hash buckets with multiple codes, reporting the most frequent code and its row share."""
    hashed_categories = [category for category in categories if category.buckets]
    return (
        count_category_codes(df, hashed_categories)
        .groupBy("feature", col("slot").alias("bucket"))
        .agg(
            count("*").alias("codes"),
            F.sum("row_count").alias("row_count"),
            min_by("code", struct(-col("row_count"), "code")).alias("top_code"),
            (F.max("row_count") / F.sum("row_count")).alias("top_share"),
        )
        .filter("codes > 1")
    )


def estimate_category_cardinality(
    df: DataFrame, features: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count present and missing rows and estimate the distinct count of each feature.

    A feature consists of one or more columns, and is missing if any of them is null or empty.
    """

    def build_summary(name: str, columns: Sequence[str]) -> Column:
        is_present = expr(" AND ".join(f"`{column}` != ''" for column in columns))
        sketch = hll_sketch_agg(when(is_present, xxhash64(*columns)), _SKETCH_BITS)
        return struct(
            lit(name).alias("feature"),
            count_if(is_present).alias("present_rows"),
            (count("*") - count_if(is_present)).alias("missing_rows"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    summaries = array(
        *(build_summary(name, columns) for name, columns in features.items())
    )
    return df.agg(summaries.alias("summaries")).select(inline("summaries"))


def compute_ontime_rate_by_category(
    labelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the on-time rate and mean departure delay per non-null code in each column."""
    return (
        labelled.filter("ontime IN (0, 1)")
        .unpivot(["ontime", "dep_delay"], list(columns), "feature", "code")
        .filter("code IS NOT NULL")
        .groupBy("feature", "code")
        .agg(
            count("*").alias("flights"),
            F.sum("ontime").alias("ontime"),
            avg("ontime").alias("frac_ontime"),
            avg("dep_delay").alias("mean_dep_delay"),
        )
    )
