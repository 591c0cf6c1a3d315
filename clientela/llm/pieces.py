"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from clientela.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    segment_ids,
    concat_ranges,
    slice_batches,
    to_binary,
)
from clientela.llm.rows import select_id_and_text, deduplicate_by_id
from clientela.llm.tasks import broadcast_factory, use_small_batches
from clientela.llm.words import SPACE

SLICE_BYTES = 6 * 1024 * 1024

# Size limit of an encoder's token id cache. It keeps the first words seen, which soon include the frequent ones.
MEMO_BYTES = 12 * 1024 * 1024

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded without special tokens, then ``eos_id`` is appended. Documents longer than ``max_tokens``
    are split into pieces of that length; only the first may be shorter. Null or empty text encodes to just ``eos_id``.
    Null ids are dropped, rows are deduplicated by id, and empty input gives empty output.
    """
    use_small_batches(docs.sparkSession)
    # The tokenizers library never fully frees a tokenizer's memory, so build it only on workers, once per worker.
    tokenizer_bytes = Path(tokenizer_file).read_bytes()
    encoder = broadcast_factory(
        docs.sparkSession, lambda: WordEncoder(Tokenizer.from_buffer(tokenizer_bytes))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids, bounds = encoder.value.encode(batch["text"])
            n_ids = np.diff(bounds) + 1
            n_pieces = -(-n_ids // max_tokens)
            doc_idx = segment_ids(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = n_ids[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
            length = np.minimum(end, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary(
                        np.insert(ids, bounds[1:], eos_id), lengths_to_bounds(length)
                    ),
                }
            )

    texts = deduplicate_by_id(
        select_id_and_text(docs), "doc_id", "text"
    ).rows.withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class WordEncoder:
    """A caching tokenizer wrapper that produces identical ids while encoding only distinct, uncached words.

    A plain byte-level tokenizer always splits before a space followed by a visible character, so texts can be
    safely split and concatenated at those positions. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer_config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        self.splits_at_spaces = (
            tokenizer.normalizer is None
            and {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            <= pre_tokenizer_config.items()
            and not any(
                token.rstrip or " " in token.content for token in added_tokens.values()
            )
        )
        self._begins_word = np.arange(256) > SPACE
        self._begins_word[
            _WHITESPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        n_bytes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        n_bytes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._n_bytes = np.zeros(max(n_bytes) + 1, np.int64)
        self._n_bytes[list(n_bytes)] = list(n_bytes.values())
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = from_binary(texts, np.uint8)
        if not self.splits_at_spaces:
            return self._encode_parts(data, offsets)
        word_bounds = self.word_bounds(data, offsets)
        n_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, to_binary(data, word_bounds)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.dictionary[n_cached:])]
        )
        if words.dictionary.nbytes + word_ids.nbytes <= MEMO_BYTES:
            self._known_words, self._known_ids = words.dictionary, word_ids
        ids, bounds = from_binary(word_ids.take(words.indices[n_cached:]), np.uint32)
        return ids, bounds[np.searchsorted(word_bounds, offsets)]

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundaries in the byte buffer ``data``, whose texts are delimited by ``offsets``."""
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: spaces followed by a visible character in the same segment."""
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[spaces] = self._begins_word[data[spaces + 1]]
        is_split_point[offsets - 1] = False
        return is_split_point

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. Words are encoded in batches, then separated by token byte length."""
        data, offsets = from_binary(words, np.uint8)
        is_batch_start = ~self._safe_cuts(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_parts(data, offsets[is_batch_start])
        return to_binary(
            ids, np.searchsorted(lengths_to_bounds(self._n_bytes[ids]), offsets)
        )

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts = to_binary(data, offsets).cast(pa.string()).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([part], add_special_tokens=False)
            for part in parts
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encoded)
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_bounds(
            list(map(len, ids))
        )
