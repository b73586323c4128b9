"""Measure daily feature drift between prediction requests and the training baseline.

Both datasets are first aggregated to value counts. Baseline counts are then joined only on the
values observed each day, which avoids replicating the baseline for every date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from blocktime.domain import NUMERIC_FEATURES
from blocktime.functions.clocks import utc_date
from blocktime.operators.ordering import partition_by_range, add_running_aggregates
from blocktime.operators.populations import filter_trainable
from blocktime.schemas import MODEL_INPUT_SCHEMA
from blocktime.session import checkpoint
from blocktime.sources.requests import validate_requests

DRIFT_THRESHOLD = 0.1

_DAILY_FEATURE_KEYS = ["request_date", "feature"]


def compute_request_drift(
    requests: DataFrame, labelled: DataFrame, limit: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute drift per UTC ``request_date`` and ``feature`` over valid, deduplicated requests.

    ``drift`` is the Kolmogorov-Smirnov statistic for numeric features and the L-infinity distance
    between code proportions for categorical ones, with null codes treated as empty strings.
    ``unseen`` counts requests outside the baseline's range or set of codes, and ``drifted`` flags
    drift above ``limit``. All three are null if the baseline is empty.
    """
    valid_df = (
        validate_requests(requests)
        .filter("status = 'ok'")
        .dropDuplicates(["request_id"])
    )
    valid_df = valid_df.withColumn("request_date", utc_date(col("received_at")))
    current = _value_counts(valid_df, "asked", "request_date")
    baseline = _value_counts(filter_trainable(labelled), "known")
    baseline_rows = (baseline.agg(F.sum("known")).first()[0] or 0) // len(
        MODEL_INPUT_SCHEMA
    )

    is_numeric = col("feature").isin(*NUMERIC_FEATURES)
    denominator = max(baseline_rows, 1)
    drift_df = _compute_numeric_drift(
        current.filter(is_numeric), baseline.filter(is_numeric), denominator
    ).unionByName(
        _compute_categorical_drift(
            current.filter(~is_numeric), baseline.filter(~is_numeric), denominator
        )
    )
    metrics = {"drift": col("drift"), "unseen": col("unseen")}
    metrics["drifted"] = col("drift") - limit > 1e-9
    return drift_df.select(
        *_DAILY_FEATURE_KEYS,
        "requests",
        lit(baseline_rows).cast("bigint").alias("baseline_rows"),
        *(
            when(lit(baseline_rows > 0), metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def _value_counts(df: DataFrame, count_col: str, *by: str) -> DataFrame:
    """Count the occurrences of each ``number`` or ``code`` per feature."""
    struct_exprs = [
        (
            f"struct('{feature}' AS feature, {feature} AS number, '' AS code)"
            if feature in NUMERIC_FEATURES
            else f"struct('{feature}' AS feature, 0D AS number, coalesce({feature}, '') AS code)"
        )
        for feature in MODEL_INPUT_SCHEMA
    ]
    unpivoted = df.selectExpr(*by, f"inline(array({', '.join(struct_exprs)}))")
    return checkpoint(
        unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias(count_col))
    )


def _add_cumulative_sum(
    df: DataFrame, order_by: list[str], by: list[str], output_col: str, value_expr: str
) -> DataFrame:
    return add_running_aggregates(
        partition_by_range(df, order_by, by),
        order_by,
        {output_col: ("sum", expr(value_expr))},
    )


def _compute_numeric_drift(
    current: DataFrame, baseline: DataFrame, baseline_rows: int
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic per date and numeric feature.

    A day's empirical CDF only steps at that day's values, so the maximum difference from the
    baseline occurs at or just below one of them.
    """
    keys = ["feature", "number"]
    baseline_cdf = baseline.select(*keys, "known").join(
        current.select(*keys).distinct(), keys, "full"
    )
    baseline_cdf = _add_cumulative_sum(
        baseline_cdf.fillna(0, "known"), ["number"], ["feature"], "known_upto", "known"
    )
    daily_cdf = _add_cumulative_sum(
        current, ["number"], _DAILY_FEATURE_KEYS, "asked_upto", "asked"
    ).join(baseline_cdf, keys)
    cdf_diffs = [
        f"abs(asked_upto / asked_upto_overall - known_upto / {baseline_rows})",
        f"abs((asked_upto - asked) / asked_upto_overall - (known_upto - known) / {baseline_rows})",
    ]
    is_out_of_range = f"known = 0 AND known_upto IN (0, {baseline_rows})"
    return daily_cdf.groupBy(*_DAILY_FEATURE_KEYS).agg(
        F.sum("asked").alias("requests"),
        F.max(greatest(*map(expr, cdf_diffs))).alias("drift"),
        expr(f"sum(if({is_out_of_range}, asked, 0))").alias("unseen"),
    )


def _compute_categorical_drift(
    current: DataFrame, baseline: DataFrame, baseline_rows: int
) -> DataFrame:
    """Compute the L-infinity distance between code proportions per date and categorical feature.

    Of the codes missing on a given day, only the one most frequent in the baseline can produce
    the maximum difference, so the rest are skipped.
    """
    with_sort_key = baseline.select(
        "feature", "code", "known", (-col("known")).alias("rarity")
    )
    ranked = checkpoint(
        _add_cumulative_sum(with_sort_key, ["rarity", "code"], ["feature"], "rank", "1")
    )
    daily_counts = current.join(ranked, ["feature", "code"], "left").fillna(
        {"known": 0, "rank": 2**62}
    )
    daily_stats = (
        add_running_aggregates(
            partition_by_range(daily_counts, ["rank", "code"], _DAILY_FEATURE_KEYS),
            ["rank", "code"],
            {"place": ("sum", lit(1)), "upto": ("sum", col("asked"))},
        )
        .groupBy(*_DAILY_FEATURE_KEYS)
        .agg(
            F.sum("asked").alias("requests"),
            expr(f"max(abs(asked / upto_overall - known / {baseline_rows}))").alias(
                "gap"
            ),
            expr("sum(if(known = 0, asked, 0))").alias("unseen"),
            # Find the day's first missing baseline rank: ranks match row numbers until that gap.
            expr("count_if(rank = place) + 1").alias("rank"),
        )
    )
    drift = greatest("gap", col("known") / baseline_rows).alias("drift")
    return daily_stats.join(ranked, ["feature", "rank"], "left").select(
        *_DAILY_FEATURE_KEYS, "requests", drift, "unseen"
    )
