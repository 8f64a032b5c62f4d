"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied as a SQL expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tramline.llm.corpus import uniform


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    # L2 regularization on leaf values.
    shrinkage: float = 1.0
    bins: int = 32
    # Maximum size of the hash-based training sample. This bounds driver memory.
    max_training_rows: int = 20_000


def fit_log_odds(
    labelled: DataFrame,
    features: Sequence[str],
    key: str,
    config: BoostingConfig = BoostingConfig(),
) -> str:
    """Fit the model and return a SQL expression over ``features`` for the log-odds that ``label`` is true.

    Each tree is a Newton step on the logistic loss (Friedman, 2001), with splits at feature quantiles. Features
    must be non-null and ``label`` must be boolean. Rows are sampled by the hash of the ``key`` column. For empty
    input, the expression is 0.
    """
    columns = [col(name).cast("double") for name in ("label", *features)]
    # Downsample first so the total number of rows that tasks send to the final limit stays near the sample size.
    downsampled = labelled.where(
        uniform(key) < 2 * config.max_training_rows / max(labelled.count(), 1)
    )
    sample = (
        downsampled.orderBy(uniform(key), "label")
        .limit(config.max_training_rows)
        .select(*columns)
    )
    rows = np.array(sample.collect()).reshape(-1, len(columns))
    labels, points = rows[:, 0], rows[:, 1:]

    prior = math.log((labels.sum() + 1) / (labels.size - labels.sum() + 1))
    terms = [_number(prior)]
    if labels.size:
        builder = _TreeBuilder(points, features, config)
        log_odds = np.full(labels.size, prior)
        for _ in range(config.trees):
            predicted = 1 / (1 + np.exp(-log_odds))
            terms.append(
                builder.add_tree(
                    log_odds, labels - predicted, predicted * (1 - predicted)
                )
            )
    return " + ".join(terms)


class _TreeBuilder:
    def __init__(
        self, points: np.ndarray, features: Sequence[str], config: BoostingConfig
    ):
        self._features, self._boosting = features, config
        quantiles = np.arange(1, config.bins) / config.bins
        self._cuts = [
            np.unique(np.quantile(column, quantiles, method="lower"))
            for column in points.T
        ]
        self._bins = np.array(
            [
                bin_edges.searchsorted(column)
                for bin_edges, column in zip(self._cuts, points.T)
            ]
        )

    def add_tree(
        self, log_odds: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> str:
        """Fit one tree, add its predictions to ``log_odds`` in place and return the tree as SQL."""

        def build_node(rows: np.ndarray, depth: int) -> str:
            split = (
                self._best_split(rows, residuals[rows], hessians[rows])
                if depth
                else None
            )
            if split is None:
                leaf_value = residuals[rows].sum() / (
                    hessians[rows].sum() + self._boosting.shrinkage
                )
                log_odds[rows] += self._boosting.learning_rate * leaf_value
                return _number(self._boosting.learning_rate * leaf_value)
            feature, split_bin = split
            is_left = self._bins[feature, rows] <= split_bin
            left_sql = build_node(rows[is_left], depth - 1)
            right_sql = build_node(rows[~is_left], depth - 1)
            return f"if({self._features[feature]} <= {_number(self._cuts[feature][split_bin])}, {left_sql}, {right_sql})"

        return build_node(np.arange(log_odds.size), self._boosting.depth)

    def _best_split(
        self, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, int] | None:
        bins = self._bins.take(rows, axis=1)

        def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            return np.array(
                [np.bincount(column, weights, self._boosting.bins) for column in bins]
            ).cumsum(axis=1)

        def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return residual_sum**2 / (hessian_sum + self._boosting.shrinkage)

        left_g = cumulative_histogram(residuals)
        left_h = cumulative_histogram(hessians)
        total_g, total_h = left_g[:, -1:], left_h[:, -1:]
        gains = (
            score_leaf(left_g, left_h)
            + score_leaf(total_g - left_g, total_h - left_h)
            - score_leaf(total_g, total_h)
        )
        return (
            np.unravel_index(gains.argmax(), gains.shape)
            if gains.max() > 1e-6
            else None
        )


def _number(value: float) -> str:
    return f"{float(value)!r}D"
