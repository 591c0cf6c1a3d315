"""Small deterministic samples used to tune a distributed computation that still runs on the full dataset."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_matrix(
    df: DataFrame, id_column: str, columns: Sequence[str], sample_size: int, n_rows: int
) -> np.ndarray:
    """Sample about ``sample_size`` of the ``n_rows`` rows and return ``columns`` as a matrix. Ids must be unique.

    Rows are selected and sorted by id, so the sample does not depend on how ``df`` is partitioned.
    """
    normalized_hash = xxhash64(id_column) / 2.0**64 + 0.5
    table = (
        df.filter(normalized_hash <= sample_size / max(n_rows, 1))
        .select(id_column, *columns)
        .toArrow()
        .sort_by(id_column)
    )
    return np.column_stack([table[name].to_numpy() for name in columns])
