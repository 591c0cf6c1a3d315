"""k-means that converges on stable cluster assignments in few passes over the data.

MLlib's KMeans stops when the centres stop moving, which does not bound how many points would still
be reassigned, and it may return fewer clusters than requested. This implementation initializes the
centres from a sample, so the full passes usually only need to confirm convergence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    sqrt,
)

from clientela.functions.names import quoted
from clientela.operators.sampling import sample_matrix

SAMPLE_SIZE = 20_000
SAMPLE_ITERATIONS = 100
MAX_PASSES = 200


def cluster(
    points: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster the points, adding each one's ``segment`` and its ``distance`` to the segment mean.

    ``tolerance`` is the maximum fraction of points that may be closer to another segment's mean. Segments
    are numbered from 1, ordered by the sum of their mean's coordinates. There are ``k`` segments unless there
    are fewer distinct points. ``points`` is scanned several times, so it should be materialized.
    """
    n_points = points.count()
    centres = _init_centres(
        sample_matrix(points, id_column, features, SAMPLE_SIZE, n_points), k
    )
    centres, means = (
        _run_lloyd(points, features, centres, k, tolerance * n_points)
        if n_points
        else (centres, centres)
    )

    segment_ids = (np.argsort(np.argsort(means.sum(axis=1))) + 1).tolist()
    label = col("_group")
    new_columns = {
        "segment": lit(segment_ids)[label],
        "distance": sqrt(_squared_distances(features, means)[label]),
    }
    return (
        points.withColumn("_group", _nearest_centre(features, centres))
        .withColumns(new_columns)
        .drop("_group")
    )


def _run_lloyd(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    k: int,
    max_reassignments: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points. Return the centres used for assignment and the cluster means."""
    prev_centres = None
    for _ in range(MAX_PASSES):
        label = _nearest_centre(features, centres)
        is_reassigned = (
            lit(True)
            if prev_centres is None
            else label != _nearest_centre(features, prev_centres)
        )
        clusters = (
            points.select(*features, label.alias("group"), is_reassigned.alias("moved"))
            .groupBy("group")
            .agg(
                array(*map(avg, features)).alias("mean"),
                count_if("moved").alias("moves"),
            )
            .collect()
        )
        if (
            prev_centres is not None
            and sum(row.moves for row in clusters) <= max_reassignments
        ):
            return prev_centres, centres
        clusters.sort()
        prev_centres = centres[[row.group for row in clusters]]
        centres = np.array([row.mean for row in clusters])
        if (
            len(clusters) < k
            and (new_centres := _split_largest_cluster(points, features, prev_centres))
            is not None
        ):
            prev_centres, centres = None, new_centres
    raise RuntimeError(f"the segments have not settled after {MAX_PASSES} passes")


def _split_largest_cluster(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> np.ndarray | None:
    """Replace the largest splittable cluster's centre with two of its distinct points, or return None."""
    point = array(*features)
    largest = (
        points.groupBy(_nearest_centre(features, centres).alias("group"))
        .agg(
            count("*").alias("size"),
            F.min(point).alias("low"),
            F.max(point).alias("high"),
        )
        .filter(col("low") != col("high"))
        .orderBy(desc("size"), "group")
        .first()
    )
    return largest and np.vstack(
        [np.delete(centres, largest.group, axis=0), largest.low, largest.high]
    )


def _init_centres(sample: np.ndarray, k: int) -> np.ndarray:
    """Initialize up to ``k`` centres from the sample with k-means++, then refine them with Lloyd's algorithm."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    rng = np.random.default_rng(0)
    centres = sample[[rng.integers(len(sample))]]
    while (
        len(centres) < k
        and (
            sq_distances := ((sample[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        ).any()
    ):
        centres = np.vstack(
            [centres, rng.choice(sample, p=sq_distances / sq_distances.sum())]
        )

    labels = None
    for _ in range(SAMPLE_ITERATIONS):
        prev_labels, labels = labels, (
            (centres**2).sum(axis=1) - 2 * sample @ centres.T
        ).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        centres = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    def squared_distance_to(centre: list[float]) -> Column:
        diffs = (
            f"({quoted(feature)} - double('{value!r}'))"
            for feature, value in zip(features, centre)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*map(squared_distance_to, centres.tolist()))


def _nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
