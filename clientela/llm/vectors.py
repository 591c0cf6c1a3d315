"""Deduplication, validation and NumPy conversion of embeddings for vector search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, forall

from clientela.llm.rows import UniqueRows, deduplicate_by_id


def deduplicate_vectors_by_id(embeddings: DataFrame) -> UniqueRows:
    """Return one ``id`` and ``vector`` per ``vec_id``, using the number of components as the row size."""
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    return deduplicate_by_id(vectors, "id", "vector", array_size("vector"))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep non-null, non-zero vectors whose components are all finite, and add a ``dimension`` column."""
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    is_non_zero = exists("vector", lambda component: component != 0)
    return vectors.filter(is_finite & is_non_zero).withColumn(
        "dimension", array_size("vector")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of the same dimension to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
