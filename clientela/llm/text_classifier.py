"""Binary text classifier that uses word and character features over sliding windows.

A text's score is the maximum of its window scores. Labels are per text, so training backpropagates through each
text's top-scoring window. A word's input vector combines a learned word embedding, the mean learned embedding
of its character trigrams, and label statistics of the word and its character n-grams. With these statistics a few
hundred examples suffice, as in Wang and Manning, "Baselines and Bigrams" (2012). Characters are UTF-8 bytes.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientela.llm import recurrent
from clientela.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from clientela.llm.words import Words

NGRAM_SIZES = (3, 4, 5, 6, 7, 8)
FEATURE_BITS = 22
EMBEDDING_ROWS = 1 << 16
EMBEDDING_SIZE = 8

# Z-score for the Wilson lower bound on a feature's positive rate.
WILSON_Z = 3.0

_SEPARATORS = (string.whitespace + string.punctuation).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_SLICE_BYTES, _WINDOWS_AT_ONCE = 2 << 20, 384


@dataclass(frozen=True)
class ClassifierSettings:
    """Network architecture and training hyperparameters."""

    window_words: int = 64
    stride_words: int = 48
    hidden_size: int = 16
    steps: int = 300
    batch_texts: int = 24
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Texts encoded as vocabulary indices. Word ``i`` has the n-grams ``gram_bounds[i]:gram_bounds[i + 1]``."""

    indices: np.ndarray
    bounds: np.ndarray
    word_features: np.ndarray
    gram_features: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = Words.of(pc.utf8_lower(texts), _SEPARATORS_TO_SPACES)
        encoded = pa.array(words.hashes()).dictionary_encode()
        indices = encoded.indices.to_numpy()
        occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
        occurrence_idx[indices] = np.arange(len(indices))
        starts = words.starts[occurrence_idx]
        ends = words.ends[occurrence_idx]
        positions = concat_ranges(starts - 1, ends - starts)
        packed_bytes = words.read(
            positions, np.repeat(ends + 1, ends - starts) - positions
        )
        grams = np.stack(
            [
                _hash_features((packed_bytes & 256**size - 1) + size)
                for size in NGRAM_SIZES
            ]
        )
        return cls(
            indices,
            words.bounds,
            _hash_features(encoded.dictionary.to_numpy()),
            grams,
            lengths_to_bounds(ends - starts),
        )

    def features_by_text(self) -> Iterator[np.ndarray]:
        n_grams = np.diff(self.gram_bounds)
        for start, end in pairwise(self.bounds):
            words = np.unique(self.indices[start:end])
            grams = self.gram_features.take(
                concat_ranges(self.gram_bounds[words], n_grams[words]), axis=1
            )
            yield np.append(grams, self.word_features[words]).astype(np.int64)

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices with shape (step, window), and the bounds of each text along the window axis.

        A text's last window ends at its last word. Texts shorter than a window are padded with the index -1.
        """
        max_start = np.maximum(np.diff(self.bounds) - size, 0)
        n_windows = -(-max_start // stride) + 1
        text_idx = segment_ids(n_windows)
        starts = self.bounds[text_idx] + np.minimum(
            stride * concat_ranges(np.zeros_like(n_windows), n_windows),
            max_start[text_idx],
        )
        positions = starts + np.arange(size)[:, None]
        positions[positions >= self.bounds[text_idx + 1]] = -1
        return np.append(self.indices, -1)[positions], lengths_to_bounds(n_windows)


@dataclass(frozen=True)
class Evidence:
    """Sparse log odds ratios for the features associated with the positive class."""

    features: np.ndarray
    log_odds: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """Dense log odds lookup table (16 MB), materialized lazily only where texts are processed."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.log_odds
        return table


@dataclass(frozen=True)
class TextClassifier:
    """A trained model with 4 MB of embeddings and sparse label statistics over a fixed-size feature space."""

    settings: ClassifierSettings
    weights: recurrent.Weights
    word_embeddings: np.ndarray
    trigram_embeddings: np.ndarray
    evidence: Evidence

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        positive_rate: float,
        settings: ClassifierSettings,
    ) -> Self:
        """Train on a sample containing both labels, 0 and 1, drawn from a population with ``positive_rate``."""
        rng = np.random.default_rng(settings.seed)
        counts, prior = _label_counts(texts, labels), labels.mean()
        # Train on leave-one-out statistics to avoid target leakage: unseen texts are not in the counts either.
        leave_one_out = [
            _compute_evidence(counts, prior, held_out) for held_out in ((1, 0), (0, 1))
        ]
        weights = recurrent.init_weights(
            2 * EMBEDDING_SIZE + 1 + len(NGRAM_SIZES), settings.hidden_size, rng
        )
        embeddings = np.zeros((2, EMBEDDING_ROWS, EMBEDDING_SIZE), np.float32)
        model = cls(settings, weights, *embeddings, _compute_evidence(counts, prior))
        optimiser = recurrent.Adam(weights)
        del counts
        n_positive = round(settings.batch_texts * min(max(positive_rate, 0.25), 0.75))
        strata = [
            (np.flatnonzero(labels == 0), settings.batch_texts - n_positive),
            (np.flatnonzero(labels), n_positive),
        ]
        for step in range(settings.steps):
            batch = [
                Lexicon.of(texts.take(rng.choice(rows, count)))
                for rows, count in strata
            ]
            model._learn(
                batch, leave_one_out, optimiser, decay=1 - step / settings.steps
            )
        weights["bias"] += _logit(positive_rate) - _logit(
            n_positive / settings.batch_texts
        )
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability of label 1 as the maximum over its windows. Texts without words get 0."""
        parts = [np.empty(0)]
        for lexicon in _iter_lexicons(texts):
            windows, bounds = lexicon.windows(
                self.settings.window_words, self.settings.stride_words
            )
            max_logits = np.maximum.reduceat(
                self._logits(self._inputs(lexicon, self.evidence), windows), bounds[:-1]
            )
            parts.append(
                recurrent.sigmoid(max_logits.astype(np.float64))
                * (np.diff(lexicon.bounds) > 0)
            )
        return np.concatenate(parts)

    def _inputs(self, lexicon: Lexicon, evidence: Evidence) -> np.ndarray:
        """Build an input vector for each distinct word, plus a final row of zeros for padding."""
        gram_starts = lexicon.gram_bounds[:-1]
        n_grams = np.diff(lexicon.gram_bounds).astype(np.float32)
        trigrams = self.trigram_embeddings.take(
            lexicon.gram_features[0] % EMBEDDING_ROWS, axis=0
        )
        columns = [
            self.word_embeddings.take(lexicon.word_features % EMBEDDING_ROWS, axis=0),
            np.add.reduceat(trigrams, gram_starts) / n_grams[:, None],
            evidence.table[lexicon.word_features, None],
            np.maximum.reduceat(
                evidence.table.take(lexicon.gram_features), gram_starts, axis=1
            ).T,
        ]
        return np.pad(np.hstack(columns), ((0, 1), (0, 0)))

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, math.ceil(windows.shape[1] / _WINDOWS_AT_ONCE), axis=1
        )
        return np.concatenate(
            [
                recurrent.logits(self.weights, inputs.take(batch, axis=0))
                for batch in batches
            ]
        )

    def _learn(
        self,
        batch: list[Lexicon],
        evidence: list[Evidence],
        optimiser: recurrent.Adam,
        decay: float,
    ) -> None:
        """Run one training step on the texts' top-scoring windows. ``batch`` and ``evidence`` are indexed by label."""
        top_windows, top_inputs = [], []
        for lexicon, label_evidence in zip(batch, evidence):
            inputs = self._inputs(lexicon, label_evidence)
            windows, bounds = lexicon.windows(
                self.settings.window_words, self.settings.stride_words
            )
            logit_order = np.lexsort(
                (self._logits(inputs, windows), segment_ids(np.diff(bounds)))
            )
            top_windows.append(windows[:, logit_order[bounds[1:] - 1]])
            top_inputs.append(inputs[top_windows[-1]])
        labels = segment_ids([word_idx.shape[1] for word_idx in top_windows])
        d_weights, d_inputs = recurrent.gradients(
            self.weights, np.hstack(top_inputs), labels
        )
        optimiser.step(d_weights, self.settings.learning_rate * decay)
        for label, (lexicon, word_idx) in enumerate(zip(batch, top_windows)):
            words = word_idx[word_idx >= 0]
            update = (
                -self.settings.embedding_rate
                * decay
                * d_inputs[:, labels == label][word_idx >= 0]
            )
            n_grams = np.diff(lexicon.gram_bounds)[words]
            trigrams = lexicon.gram_features[
                0, concat_ranges(lexicon.gram_bounds[words], n_grams)
            ]
            trigram_update = (
                update[:, EMBEDDING_SIZE : 2 * EMBEDDING_SIZE] / n_grams[:, None]
            ).astype(np.float32)
            np.add.at(
                self.word_embeddings,
                lexicon.word_features[words] % EMBEDDING_ROWS,
                update[:, :EMBEDDING_SIZE],
            )
            np.add.at(
                self.trigram_embeddings,
                trigrams % EMBEDDING_ROWS,
                np.repeat(trigram_update, n_grams, axis=0),
            )


def _hash_features(values: np.ndarray) -> np.ndarray:
    return (values * GOLDEN_GAMMA >> 64 - FEATURE_BITS).astype(np.int32)


def _iter_lexicons(texts: pa.Array) -> Iterator[Lexicon]:
    return (
        Lexicon.of(batch["text"])
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
    )


def _label_counts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Compute the document frequency of each feature per label."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.min_scalar_type(len(labels)))
    text_features = (
        features
        for lexicon in _iter_lexicons(texts)
        for features in lexicon.features_by_text()
    )
    for label, features in zip(labels, text_features):
        counts[label][features] += 1
    return counts


def _compute_evidence(
    counts: np.ndarray, prior: float, held_out: tuple[int, int] = (0, 0)
) -> Evidence:
    """Compute log odds ratios against the prior from the Wilson lower bound of each feature's positive rate.

    Only features whose lower bound exceeds the prior are kept.
    """
    features = np.flatnonzero(counts[1] > held_out[1])
    n_positive = counts[1, features].astype(np.float32) - held_out[1]
    n_total = n_positive + np.maximum(
        counts[0, features].astype(np.float32) - held_out[0], 0
    )
    margin = WILSON_Z * np.sqrt(
        n_positive * (1 - n_positive / n_total) + WILSON_Z**2 / 4
    )
    lower_bound = (n_positive + WILSON_Z**2 / 2 - margin) / (n_total + WILSON_Z**2)
    log_odds_ratio = (_logit(lower_bound) - _logit(prior)).astype(np.float32)
    return Evidence(
        features[log_odds_ratio > 0].astype(np.int32),
        log_odds_ratio[log_odds_ratio > 0],
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
