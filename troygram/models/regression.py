"""Fitting and evaluating small linear models of log prices."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import ColumnOrName, as_column, clip_symmetric
from troygram.runtime import coalesce_for_sketching

logger = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """Predictions for held-out rows, the fitted weights and the median absolute log errors."""

    predictions: DataFrame
    weights: dict[str, float]
    model_error: float | None
    baseline_error: float | None


def robust_weight(value: Column, outlier_scale: float) -> Column:
    """Return a weight that is 1 at zero, 0.5 at +/- ``outlier_scale`` and then decays rapidly."""
    return 1 / (1 + F.pow(value / outlier_scale, 6))


def fit_weights(
    df: DataFrame,
    features: Sequence[str],
    target: ColumnOrName,
    outlier_scale: float = np.inf,
) -> dict[str, float]:
    """Fit weighted least squares by aggregating the normal equations in a single pass.

    Each row is weighted by the :func:`robust_weight` of its target. Uninformative features get
    weight zero, so even an empty input gives a usable model.
    """
    columns = [*features, "_target"]
    target = as_column(target)
    cross_products = [
        f"coalesce(sum(_trust * {a} * {b}), 0)" for a in features for b in columns
    ]
    weighted = df.withColumns(
        {"_target": target, "_trust": robust_weight(target, outlier_scale)}
    )
    sums = weighted.selectExpr(*cross_products).first()
    equations = np.array(sums, dtype=float).reshape(len(features), len(columns))
    weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
    return dict(zip(features, weights.tolist()))


def predict(weights: dict[str, float], limit: float) -> Column:
    """Return the weighted feature sum, clipped to +/- ``limit`` in case training data was scarce."""
    return clip_symmetric(
        sum(F.col(name) * weight for name, weight in weights.items()), limit
    )


def evaluate(
    predictions: DataFrame, weights: dict[str, float], model_col: str, baseline_col: str
) -> Backtest:
    """Compute and log the model and baseline median absolute log errors against ``actual_usd``."""
    errors = (
        F.abs(F.log(F.col(name) / F.col("actual_usd")))
        for name in (model_col, baseline_col)
    )
    medians = (F.percentile_approx(error, 0.5, 1000) for error in errors)
    model_error, baseline_error = (
        coalesce_for_sketching(predictions).agg(*medians).first()
    )
    logger.info(
        "median log error: %s %s, %s %s",
        model_col,
        model_error,
        baseline_col,
        baseline_error,
    )
    return Backtest(predictions, weights, model_error, baseline_error)
