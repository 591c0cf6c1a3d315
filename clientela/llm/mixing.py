"""Sample a corpus so that its token distribution matches several target marginals at once.

Spark sums the tokens in each cell, i.e. each combination of margin values such as source, language and topic.
Iterative proportional fitting (Deming and Stephan, 1940) rescales the cells one margin at a time until all targets
are met. Cells are capped at their available tokens, so the weights are probabilities and no document is upsampled.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clientela.functions.names import quoted
from clientela.llm.arrays import segment_ids, slice_batches
from clientela.llm.rows import unpack_row
from clientela.llm.tasks import use_small_batches
from clientela.llm.words import Words
from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint_with_metrics

# Raking has converged once every margin's error is at most this fraction of the sample's tokens.
TOLERANCE = 1e-6
MAX_SWEEPS = 2000

# Minimum word length for topic assignment. Shorter words are mostly stop words, which carry little signal.
TOPIC_WORD_BYTES = 6


class TargetsNotMetWarning(UserWarning):
    """Issued when the targets cannot all be met. Use ``warnings.simplefilter`` to turn it into an error."""


@dataclass(frozen=True)
class PowerScaledTarget:
    """A target that weights each value by ``tokens ** exponent``: 1 preserves the distribution, 0 makes it uniform."""

    exponent: float


MixtureTarget = Mapping[object, float] | PowerScaledTarget


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget],
    token_share: float,
    seed: int = 0,
    max_cells: int = 2_000_000,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``kept`` flag to ``docs``, which must have ``doc_id`` and ``n_tokens``.

    ``targets`` maps each margin column to the relative weights of its values; unlisted values get zero weight.
    The expected sample size is ``token_share`` of all tokens. A value with too few tokens is included in full, and its
    shortfall is redistributed to the others. Conflicting targets issue a :class:`TargetsNotMetWarning`, and the first
    margin takes precedence. Raises ``ValueError`` above ``max_cells`` cells, because raking runs on the driver.

    Null is treated as a regular margin value, and null or negative token counts as zero. Sampling hashes ``doc_id``
    and ``seed``, so it is deterministic across retries and rows with the same id, including null, get the same draw.
    Empty input gives empty output. Other columns pass through, except that existing ``probability`` and ``kept``
    columns are overwritten.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("need at least one target and a token_share in (0, 1]")
    margins = [f"margin_{i}" for i in range(len(targets))]
    margin_cols = (
        col(quoted(column)).alias(margin) for column, margin in zip(targets, margins)
    )
    rows = docs.select(*margin_cols, struct("*").alias("row"))
    token_sum = F.sum(greatest("row.n_tokens", lit(0))).cast("double").alias("tokens")
    totals, metrics = checkpoint_with_metrics(
        rows.groupBy(*margins).agg(token_sum), cells=count("*")
    )
    if metrics["cells"] > max_cells:
        raise ValueError(
            f"{metrics['cells']} cells exceed max_cells; merge rare values or raise the limit"
        )
    cells = totals.toArrow().sort_by([(margin, "ascending") for margin in margins])
    probability = _sampling_probabilities(
        cells, dict(zip(margins, targets.values())), token_share
    )
    probability_lookup = docs.sparkSession.createDataFrame(
        cells.select(margins).append_column("probability", [probability])
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit("mixing"), lit(seed), "row.doc_id"), 11)
        / 2.0**53
    )
    joined = join_lookup(rows, probability_lookup, margins, "left")
    return unpack_row(
        joined, probability=col("probability"), kept=uniform_draw < col("probability")
    )


def with_word_count_and_topic(docs: DataFrame, n_topics: int) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a zero-based lexical ``topic`` to a corpus that lacks them.

    Words are hashed into ``n_topics`` buckets, and each text is assigned the bucket with the most of its long words,
    so texts with the same keywords share a topic. Ties go to the lowest bucket; texts with no long words get topic 0.
    """

    @arrow_udf("n_tokens long, topic long")
    def profile_texts(texts: pa.Array) -> pa.Array:
        n_words, topics = [], []
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 1 << 20):
            words = Words.of(batch["text"])
            bucket_ids = segment_ids(words.counts) * n_topics + (
                words.hashes() % n_topics
            ).view(np.int64)
            bucket_counts = np.bincount(
                bucket_ids,
                words.ends - words.starts >= TOPIC_WORD_BYTES,
                len(batch) * n_topics,
            )
            n_words.append(words.counts)
            topics.append(bucket_counts.reshape(-1, n_topics).argmax(axis=1))
        return pa.StructArray.from_arrays(
            [np.concatenate(n_words), np.concatenate(topics)], ["n_tokens", "topic"]
        )

    use_small_batches(docs.sparkSession)
    profiled = docs.select(
        struct("*").alias("row"),
        profile_texts(col("text").cast("string")).alias("profile"),
    )
    return unpack_row(
        profiled, n_tokens=col("profile.n_tokens"), topic=col("profile.topic")
    )


def rake(
    tokens: np.ndarray, margins: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each cell's sampling fraction. Each margin is a pair: (value code per cell, target tokens per value)."""
    budget = margins[0][1].sum()
    weights = np.full(len(tokens), budget / tokens.sum())

    def sum_sampled_tokens(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.minimum(weights, 1))

    for _ in range(MAX_SWEEPS):
        for codes, target in reversed(margins):
            actual = sum_sampled_tokens(codes)
            factors = np.divide(
                target, actual, out=np.ones_like(target), where=actual > 0
            )
            weights = np.minimum(weights * factors[codes], 1 / TOLERANCE)
        max_error = max(
            np.abs(sum_sampled_tokens(codes) - target).max()
            for codes, target in margins
        )
        if max_error <= TOLERANCE * budget:
            break
    else:
        warnings.warn(
            f"a margin is {max_error:.0f} tokens from its target, of {budget:.0f} in all",
            TargetsNotMetWarning,
            2,
        )
    return np.minimum(weights, 1)


def _sampling_probabilities(
    cells: pa.Table, targets: Mapping[str, MixtureTarget], token_share: float
) -> np.ndarray:
    tokens = cells["tokens"].to_numpy()
    if not tokens.any():
        return np.full(len(tokens), float(token_share))
    margins = []
    for margin, target in targets.items():
        encoded = (
            cells[margin].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        codes = encoded.indices.to_numpy()
        available = np.bincount(codes, tokens)
        if isinstance(target, PowerScaledTarget):
            weights = available**target.exponent
        else:
            weights = np.array(
                [target.get(value, 0) for value in encoded.dictionary.to_pylist()],
                float,
            )
        margins.append(
            (codes, _allocate_budget(weights, available, token_share * tokens.sum()))
        )
    return rake(tokens, margins)


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each value at its ``available`` tokens."""
    allocation = np.zeros(len(available))
    is_active = weights > 0
    while is_active.any():
        allocation[is_active] = (
            (budget - allocation[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (over_cap := allocation > available).any():
            break
        allocation[over_cap], is_active[over_cap] = available[over_cap], False
    return allocation
