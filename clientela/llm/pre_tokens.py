"""Split text into pre-tokens at boundaries that preserve its tokenization, and count the tokens in each."""

from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clientela.llm.arrays import from_binary, to_binary
from clientela.llm.pieces import WordEncoder
from clientela.llm.words import SPACE, prepend_space

# SentencePiece's whitespace marker. In input text, it is treated the same as a space.
SPACE_MARK = "▁"


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the ``distinct`` values, an index per occurrence and a count per text."""

    distinct: pa.Array
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def between(
        cls, data: np.ndarray, bounds: np.ndarray, text_bounds: np.ndarray
    ) -> Self:
        encoded = to_binary(data, bounds).dictionary_encode()
        counts = np.diff(np.searchsorted(bounds, text_bounds))
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), counts
        )


class SentencePieceModel:
    """A SentencePiece wrapper. Each pre-token is a line feed or a word with its leading spaces."""

    def __init__(self, processor: SentencePieceProcessor):
        probe = " Ab\tﬁ  Ａ\n"
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        if (
            processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or "<0x0A>" not in pieces
        ):
            raise ValueError(
                "the model must keep text as it is, put a space in front of it and fall back to bytes"
            )
        if any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) or ("\n" in piece and len(piece) > 1)
            for piece in pieces
        ):
            raise ValueError("the model has pieces that span words or lines")
        self._processor = processor

    def split(self, texts: pa.Array) -> PreTokens:
        prefixed = prepend_space(pc.replace_substring(texts, SPACE_MARK, " "))
        data, offsets = from_binary(
            pc.if_else(pc.greater(pc.binary_length(prefixed), 1), prefixed, None),
            np.uint8,
        )
        is_space = data == SPACE
        is_line_feed = data == ord("\n")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] > is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
        )
        is_boundary[offsets] = True
        return PreTokens.between(data, np.flatnonzero(is_boundary), offsets)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        # Prepend a line feed so that the model's dummy prefix space does not attach to the word.
        encoded = self._processor.encode(
            ["\n" + word for word in pre_tokens.to_pylist()], num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64) - len(
            self._processor.encode("\n")
        )


class ByteLevelModel:
    """A byte-level tokenizer wrapper. A pre-token starts at each space followed by a visible character."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = WordEncoder(tokenizer)
        if not self._encoder.splits_at_spaces:
            raise ValueError(
                "the tokenizer must keep text as it is and split its bytes before spaces"
            )

    def split(self, texts: pa.Array) -> PreTokens:
        data, offsets = from_binary(texts, np.uint8)
        return PreTokens.between(
            data, self._encoder.word_bounds(data, offsets), offsets
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        return np.diff(self._encoder.encode(pre_tokens)[1])


def load_model(path: str) -> SentencePieceModel | ByteLevelModel:
    """Load a byte-level tokenizer if ``path`` is a ``.json`` file, otherwise a SentencePiece model."""
    if Path(path).suffix == ".json":
        return ByteLevelModel(Tokenizer.from_file(path))
    return SentencePieceModel(SentencePieceProcessor(model_file=path))
