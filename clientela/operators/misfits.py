"""Residuals from predicting each value from the rest of its row under a multivariate normal model."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from clientela.operators.moments import shifted_moments

# Added to the covariance diagonal to keep it invertible when columns are constant or collinear.
RIDGE = 1e-3


def with_residuals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``misfits`` array with one struct per column: ``miss``, ``name``, ``found`` and ``expected``.

    ``miss`` is the absolute residual in standard deviations. The model is fitted on rows without nulls.
    Null values are not used as predictors and get a ``miss`` of 0.
    """
    n_rows, pivots, sums, products = shifted_moments(
        df.dropna(subset=list(columns)), columns
    ).first()
    shifted_mean = np.array(sums) / n_rows if n_rows else np.zeros(len(columns))
    empirical_cov = (
        np.array(products) / n_rows - np.outer(shifted_mean, shifted_mean)
        if n_rows
        else 0
    )
    mean = pivots + shifted_mean
    covariance = empirical_cov + RIDGE * np.eye(len(columns))

    @arrow_udf("array<struct<miss:double,name:string,found:double,expected:double>>")
    def compute_residuals(rows: pa.Array) -> pa.Array:
        observed = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        z_scores = np.zeros_like(observed)
        expected = observed.copy()
        is_present = ~np.isnan(observed) & (n_rows > 1)
        null_patterns = is_present @ (1 << np.arange(len(columns)))
        for pattern in np.unique(null_patterns):
            row_idx = np.flatnonzero(null_patterns == pattern)
            present = is_present[row_idx[0]]
            value_idx = np.ix_(row_idx, present)
            precision = np.linalg.inv(covariance[np.ix_(present, present)])
            residual = (
                (observed[value_idx] - mean[present]) @ precision / precision.diagonal()
            )
            z_scores[value_idx] = np.abs(residual) * np.sqrt(precision.diagonal())
            expected[value_idx] -= residual
        names = pa.array(columns).take(np.arange(observed.size) % len(columns))
        fields = {
            "miss": z_scores.ravel(),
            "name": names,
            "found": observed.ravel(),
            "expected": expected.ravel(),
        }
        offsets = len(columns) * np.arange(len(rows) + 1)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    return df.withColumn("misfits", compute_residuals(array(*columns)))
