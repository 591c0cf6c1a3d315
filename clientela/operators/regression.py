"""Linear and logistic regression in a few scans, with scoring as a plain column expression.

MLlib's solvers cache the training rows as dense vectors, many times the size of the stored table, and scan
them dozens of times. With a few dozen features Newton's method is cheaper: each task accumulates one small
matrix, nothing is cached, and a fit takes about five iterations. Failure to converge raises an error.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from clientela.functions.arithmetic import logistic
from clientela.functions.binding import evaluate_once

MAX_STEPS = 100

# The fit has converged once a step improves the per-row log likelihood by less than this.
TOLERANCE = 1e-4

# A small ridge penalty per row keeps the fit unique when features are collinear or classes are separable.
RIDGE = 1e-6

# Means and weights are rounded to this many decimals, so summation order across tasks does not affect scores.
DECIMALS = 6

# Scores are summed in chunks, since a single expression over all features is too large for the JVM to compile.
TERMS_PER_STEP = 8

Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic model over named features. ``means`` holds the feature means of the training data."""

    features: Mapping[str, Column]
    means: Mapping[str, float]
    weights: Mapping[str, float]
    intercept: float
    is_logistic: bool

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction column. Missing features are mean-imputed, so it is never null."""
        terms = [
            coalesce(value, lit(self.means[feature])) * self.weights[feature]
            for feature, value in self.features.items()
        ]
        margin = lit(self.intercept)
        for start in range(0, len(terms), TERMS_PER_STEP):
            df = df.withColumn(
                output_column,
                evaluate_once(sum(terms[start : start + TERMS_PER_STEP], margin)),
            )
            margin = col(output_column)
        return df.withColumn(
            output_column, logistic(margin) if self.is_logistic else margin
        )

    def terms(self) -> list[tuple[str | None, float | None, float]]:
        """Serialize the model as (feature, mean, weight) rows. The intercept's feature is None."""
        return [
            (None, None, self.intercept),
            *((name, self.means[name], self.weights[name]) for name in self.features),
        ]

    @classmethod
    def from_terms(
        cls, terms: Sequence[tuple], features: Mapping[str, Column], is_logistic: bool
    ) -> Self:
        """Restore a model from the output of :meth:`terms`. The feature names must match exactly."""
        means, weights = ({term[0]: term[i] for term in terms} for i in (1, 2))
        if weights.keys() != {None, *features}:
            raise ValueError("the stored model has other features; learn it again")
        intercept, _ = weights.pop(None), means.pop(None)
        return cls(features, means, weights, intercept, is_logistic)


def fit_linear(
    train_df: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    outlier_from: float = math.inf,
) -> LinearModel:
    """Fit a least-squares model to a finite ``label``. With no training rows, the model predicts 0.

    ``outlier_from`` is the Huber loss threshold: larger residuals are clipped to it in the gradient.
    """
    return _fit(train_df, label, features, is_logistic=False, outlier_from=outlier_from)


def fit_logistic(
    train_df: DataFrame, label: Column, features: Mapping[str, Column]
) -> LinearModel:
    """Fit a logistic regression to a boolean ``label``. With no training rows, the model predicts 0.5."""
    return _fit(train_df, label, features, is_logistic=True, outlier_from=math.inf)


def _fit(
    train_df: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    is_logistic: bool,
    outlier_from: float,
) -> LinearModel:
    values = array(*(value.cast("double") for value in features.values()))
    examples = train_df.select(
        evaluate_once(values).alias("_features"), label.cast("double").alias("_label")
    )
    means = _compute_feature_means(examples, len(features))
    weights = np.zeros(len(features) + 1)
    for _ in range(MAX_STEPS):
        n_rows, gradient, hessian = _compute_gradient_and_hessian(
            examples, means, weights, is_logistic, outlier_from
        )
        if not n_rows:
            break
        # The intercept is effectively unregularized. Small tables are penalized as if they had 1 / RIDGE rows.
        penalty = np.array([RIDGE] + [max(RIDGE * n_rows, 1.0)] * len(features))
        gradient = gradient - penalty * weights
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        weights = weights + step
        if step @ gradient / 2 < TOLERANCE * n_rows:
            break
    else:
        raise RuntimeError(f"the regression has not settled after {MAX_STEPS} steps")
    centred_intercept, *slopes = weights.round(DECIMALS).tolist()
    feature_means = dict(zip(features, means.tolist()))
    feature_weights = dict(zip(features, slopes))
    return LinearModel(
        features,
        feature_means,
        feature_weights,
        centred_intercept - float(means @ slopes),
        is_logistic,
    )


def _compute_feature_means(examples: DataFrame, n_features: int) -> np.ndarray:
    def compute_sums_and_counts(
        features: np.ndarray, _labels: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [np.nansum(features, axis=0), (~np.isnan(features)).sum(axis=0)]
        )

    sums, counts = _sum_over_batches(examples, compute_sums_and_counts, (2, n_features))
    return (sums / np.maximum(counts, 1)).round(DECIMALS)


def _compute_gradient_and_hessian(
    examples: DataFrame,
    means: np.ndarray,
    weights: np.ndarray,
    is_logistic: bool,
    outlier_from: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the row count and the gradient and negated Hessian of the log likelihood at ``weights``."""

    def compute_batch_stats(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design = np.column_stack([np.ones(len(labels)), features - means])
        design[np.isnan(design)] = 0
        predicted = design @ weights
        if is_logistic:
            predicted = (1 + np.tanh(predicted / 2)) / 2
            row_weights = predicted * (1 - predicted)
        else:
            row_weights = 1 / np.maximum(np.abs(labels - predicted) / outlier_from, 1)
        residuals = (labels - predicted).clip(-outlier_from, outlier_from)
        return np.vstack(
            [
                design.sum(axis=0),
                residuals @ design,
                (design * row_weights[:, None]).T @ design,
            ]
        )

    totals = _sum_over_batches(
        examples, compute_batch_stats, (len(weights) + 2, len(weights))
    )
    return totals[0, 0], totals[1], totals[2:]


def _sum_over_batches(
    examples: DataFrame, statistic: Statistic, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``statistic(features, labels)`` over all batches of examples. Missing features are passed as NaN."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = (
                batch["_features"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            total += statistic(features, batch["_label"].to_numpy())
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    entries = (
        examples.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .collect()
    )
    return (
        np.reshape([value for _, value in sorted(entries)], shape)
        if entries
        else np.zeros(shape)
    )
