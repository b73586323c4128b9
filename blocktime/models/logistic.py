"""Unregularised logistic regression on a few numeric features, for one model or many at once.

Rows are first pre-aggregated into cells, which hold the counts for each group and distinct feature
vector. Delays, taxi times and distances repeat so often that the number of cells levels off as
flights are added. Each Newton iteration is then a single aggregation over the cells, returning the
loss, gradient and Hessian per model. Training rows are never collected, and a fit usually takes
fewer than ten passes.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    year,
)

from blocktime.domain import CANCEL_THRESHOLD, NUMERIC_FEATURES
from blocktime.functions.literals import array_literal
from blocktime.models.model import Model, build_logistic_model
from blocktime.operators.evaluation import DECISION_METRICS_SCHEMA, decision_metric_aggs
from blocktime.operators.frames import cached, create_local_dataframe
from blocktime.schemas import to_ddl

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# A fit has converged when its next step would lower the mean loss by less than this.
TOLERANCE = 1e-9

# Each iteration embeds all groups' coefficients in the query plan, so cap the range of group IDs.
MAX_GROUP_SPAN = 50_000


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model with its training row counts, mean cross-entropy and convergence status."""

    model: Model
    rows: int
    ontime_rows: int
    loss: float
    iterations: int
    converged: bool


class _GroupStats(NamedTuple):
    """Row counts for one group, and the offsets used to centre its features."""

    rows: int
    ontime_rows: int
    centre: np.ndarray

    def has_both_labels(self) -> bool:
        return 0 < self.ontime_rows < self.rows


class _NewtonSearch:
    """Newton solver state for one model, on centred features. The next pass evaluates ``trial``."""

    def __init__(self, stats: _GroupStats, start: Model | None) -> None:
        self.group = stats
        base_rate = (stats.ontime_rows + 0.5) / (stats.rows + 1)
        self.best = np.array(
            [math.log(base_rate / (1 - base_rate)), *np.zeros_like(stats.centre)]
        )
        self.loss = (
            -math.log1p(-base_rate) - self.best[0] * stats.ontime_rows / stats.rows
        )
        self.trial = self.best
        if start is not None:
            centred_model = start.for_scaled_numbers(
                stats.centre, np.ones_like(stats.centre)
            )
            self.trial = np.array(centred_model.coefficients())
        self.iterations, self.converged = 0, False

    def result(self, features: Sequence[str]) -> LogisticFit:
        """Return the best fit so far, converted back to uncentred features."""
        rows, ontime_rows, centre = self.group
        model = build_logistic_model(self.best, features).for_raw_numbers(
            centre, np.ones_like(centre)
        )
        return LogisticFit(
            model, rows, ontime_rows, self.loss, self.iterations, self.converged
        )

    def advance(self, sums: Sequence[float]) -> None:
        """Update ``trial`` from its summed loss, gradient and upper-triangular Hessian."""
        num_params = len(self.best)
        (loss,), gradient, upper = np.split(
            np.array(sums) / self.group.rows, [1, 1 + num_params]
        )
        self.iterations += 1
        if not loss <= self.loss + TOLERANCE:
            # Discard a warm start worse than the intercept-only baseline; otherwise halve the step.
            self.trial = (
                self.best if self.iterations == 1 else (self.best + self.trial) / 2
            )
            return
        hessian = np.zeros((num_params, num_params))
        hessian[np.triu_indices(num_params)] = upper
        hessian += np.triu(hessian, 1).T
        # Diagonal scaling normalises units; least squares handles constant or collinear features.
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, 1e-12)[
                0
            ]
            / scale
        )
        self.best, self.loss = self.trial, float(loss)
        self.trial = self.best - step
        loss_decrease = float(gradient @ step / 2)
        self.converged = loss_decrease < TOLERANCE
        # Accept a small final step without another pass: convergence is quadratic and the loss
        # decrease is already known. Steps stay large when the classes are separable.
        if (
            self.converged
            and np.abs(step * scale).sum() < 0.01 * np.abs(self.best * scale).sum()
        ):
            self.best, self.loss = self.trial, self.loss - loss_decrease


def _aggregate_by_features(
    labelled: DataFrame, group_col: Column, features: Sequence[str]
) -> DataFrame:
    feature_cols = [
        col(name).cast("double").alias(f"x{i}") for i, name in enumerate(features, 1)
    ]
    return labelled.groupBy(group_col.alias("group"), *feature_cols).agg(
        count("*").alias("rows"), count_if(col("ontime") == 1).alias("ontime_rows")
    )


def _with_parameters(
    cells: DataFrame, params_by_group: dict[int, Sequence[float]]
) -> DataFrame:
    """Filter to the given groups and add each group's ``parameters`` as an array column."""
    min_group = min(params_by_group)
    max_group = max(params_by_group)
    lookup = [
        list(params_by_group.get(group, ()))
        for group in range(min_group, max_group + 1)
    ]
    group_params = get(array_literal(lookup, "array<double>"), col("group") - min_group)
    return cells.withColumn("parameters", group_params).filter("size(parameters) > 0")


def _log_odds_expr(input_cols: Sequence[str]) -> str:
    """Build the log-odds SQL. ``parameters`` must start with the intercept, then the weights."""
    return " + ".join(
        f"parameters[{i}] * {x}" for i, x in enumerate(["1", *input_cols])
    )


def _aggregate_newton_sums(
    cells: DataFrame, solvers: dict[int, _NewtonSearch], num_features: int
) -> DataFrame:
    """Compute each group's sums for :meth:`_NewtonSearch.advance`. Large scores cannot overflow."""
    parameters = {
        key: [*solver.trial, *solver.group.centre] for key, solver in solvers.items()
    }
    centred_exprs = [
        f"(x{i} - parameters[{num_features + i}])" for i in range(1, num_features + 1)
    ]
    inputs = ["1", *(f"z{i}" for i in range(1, num_features + 1))]
    terms = [
        "rows * (greatest(score, 0) - ln(likelier)) - ontime_rows * score",
        *(f"residual * {z}" for z in inputs),
        *(
            f"curvature * {y} * {z}"
            for y, z in combinations_with_replacement(inputs, 2)
        ),
    ]
    return (
        _with_parameters(cells, parameters)
        .selectExpr(
            "*",
            *(f"{expr} AS {name}" for expr, name in zip(centred_exprs, inputs[1:])),
            f"{_log_odds_expr(inputs[1:])} AS score",
            "1 / (1 + exp(-abs(score))) AS likelier",
            "rows * if(score < 0, 1 - likelier, likelier) - ontime_rows AS residual",
            "rows * likelier * (1 - likelier) AS curvature",
        )
        .groupBy("group")
        .agg(F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS sums"))
    )


def _compute_group_stats(cells: DataFrame, num_features: int) -> dict[int, _GroupStats]:
    # Centre on the minimum rather than the mean, so a constant feature becomes exactly zero.
    centre_expr = array(*(F.min(f"x{i}") for i in range(1, num_features + 1)))
    totals_df = cells.groupBy("group").agg(
        F.sum("rows"), F.sum("ontime_rows"), centre_expr
    )
    groups = {
        key: _GroupStats(rows, ontime_rows, np.array(centre))
        for key, rows, ontime_rows, centre in sorted(totals_df.take(MAX_GROUP_SPAN + 1))
    }
    if groups and max(groups) - min(groups) >= MAX_GROUP_SPAN:
        raise ValueError(
            f"group numbers must lie within {MAX_GROUP_SPAN} of each other"
        )
    return groups


def _solve(
    cells: DataFrame,
    groups: dict[int, _GroupStats],
    features: Sequence[str],
    start: Model | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, LogisticFit]:
    solvers = {key: _NewtonSearch(stats, start) for key, stats in groups.items()}
    unconverged = solvers
    for _ in range(max_iterations):
        if not unconverged:
            break
        for key, sums in _aggregate_newton_sums(
            cells, unconverged, len(features)
        ).collect():
            solvers[key].advance(sums)
        unconverged = {
            key: solver for key, solver in solvers.items() if not solver.converged
        }
    if unconverged:
        log.warning(
            "groups %s did not converge in %d iterations",
            list(unconverged),
            max_iterations,
        )
    return {key: solver.result(features) for key, solver in solvers.items()}


def fit_logistic(
    labelled: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    start: Model | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticFit:
    """Fit ``ontime`` on non-null features, optionally warm-starting from the ``start`` model."""
    with cached(_aggregate_by_features(labelled, lit(0), features)) as cells:
        groups = _compute_group_stats(cells, len(features))
        if not groups:
            raise ValueError("there are no rows to fit the model on")
        return _solve(cells, groups, features, start, max_iterations)[0]


def fit_logistic_per_group(
    labelled: DataFrame, group_col: Column, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[int, LogisticFit]:
    """Fit one model per value of an integer grouping expression, skipping single-class groups."""
    with cached(
        _aggregate_by_features(
            labelled.filter(group_col.isNotNull()), group_col, features
        )
    ) as cells:
        groups = _compute_group_stats(cells, len(features))
        return _solve(
            cells, {k: g for k, g in groups.items() if g.has_both_labels()}, features
        )


def backtest_by_quarter(
    labelled: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    threshold: float = CANCEL_THRESHOLD,
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each quarter with a model fit on earlier data.

    Returns one row per quarter that has flights and whose training data contains both classes. All
    quarters are fitted in the same passes, warm-started from the first quarter's model.
    """
    dated_df = labelled.filter("fl_date IS NOT NULL")
    quarter = year("fl_date") * 4 + F.quarter("fl_date") - 1
    with cached(_aggregate_by_features(dated_df, quarter, features)) as cells:
        train_stats, rows, ontime_rows = {}, 0, 0
        for key, stats in _compute_group_stats(cells, len(features)).items():
            prior_stats = _GroupStats(rows, ontime_rows, stats.centre)
            if prior_stats.has_both_labels():
                train_stats[key] = prior_stats
            rows, ontime_rows = rows + stats.rows, ontime_rows + stats.ontime_rows
        with cached(
            _cumulative_cell_counts(cells, max(train_stats, default=0))
        ) as cumulative_df:
            train_df = cumulative_df.withColumn(
                "group", explode(sequence("first", "last"))
            )
            fits = _solve(
                train_df,
                train_stats,
                features,
                _fit_warm_start_model(cumulative_df, train_stats, features),
            )
        metric_rows = _evaluate_fits(cells, fits, len(features), threshold)

    weights_ddl = ", ".join(f"w_{name} double" for name in features)
    return create_local_dataframe(
        labelled.sparkSession,
        (
            (
                date(group // 4, group % 4 * 3 + 1, 1),
                fits[group].rows,
                test_rows,
                *fits[group].model.coefficients(),
                *metrics,
            )
            for group, test_rows, *metrics in metric_rows
        ),
        "quarter_start date, train_rows bigint, test_rows bigint, intercept double,"
        f" {weights_ddl}, {to_ddl(DECISION_METRICS_SCHEMA)}",
    )


def _cumulative_cell_counts(cells: DataFrame, last_group: int) -> DataFrame:
    """Return running totals per feature vector, valid for groups ``first`` through ``last``.

    Each group then gets one row per distinct feature vector, however many earlier groups had it.
    """
    count_cols = "rows", "ontime_rows"
    window = Window.partitionBy(cells.drop("group", *count_cols).columns).orderBy(
        "group"
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    range_end = least(lead("group").over(window), lit(last_group))
    totals = {name: F.sum(name).over(cumulative_window) for name in count_cols}
    ranges_df = cells.withColumns(
        {"first": col("group") + 1, "last": range_end, **totals}
    )
    return ranges_df.filter(col("first") <= col("last")).drop("group")


def _fit_warm_start_model(
    cumulative_df: DataFrame, groups: dict[int, _GroupStats], features: Sequence[str]
) -> Model | None:
    """Fit the first group as a warm start: it has the fewest cells, and later fits are similar."""
    if len(groups) < 2:
        return None
    first_group = min(groups)
    first_group_df = cumulative_df.filter(
        lit(first_group).between(col("first"), col("last"))
    )
    cells = first_group_df.withColumn("group", lit(first_group))
    return _solve(cells, {first_group: groups[first_group]}, features)[
        first_group
    ].model


def _evaluate_fits(
    cells: DataFrame, fits: dict[int, LogisticFit], num_features: int, threshold: float
) -> list[Row]:
    """Return the row count and decision metrics of each fitted group, on that group's rows."""
    if not fits:
        return []
    coefficients = {group: fit.model.coefficients() for group, fit in fits.items()}
    label_counts_df = _with_parameters(cells, coefficients).selectExpr(
        "group",
        f"{_log_odds_expr([f'x{i}' for i in range(1, num_features + 1)])} AS score",
        "stack(2, 1, ontime_rows, 0, rows - ontime_rows) AS (ontime, rows)",
    )
    should_cancel = 1 / (1 + exp(-col("score"))) < threshold
    metric_aggs = decision_metric_aggs(should_cancel, col("rows"))
    return sorted(
        label_counts_df.groupBy("group").agg(F.sum("rows"), *metric_aggs).collect()
    )
