import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm.arrays import from_binary, slice_batches, to_binary
from clientela.llm.words import Words
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("aAb éÉ\t\n\v\x00\x1f\xa0😀", max_size=60), max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, size):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingles(size)
    shingles_per_text = [
        [
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(split_words, texts)
    ]
    shingles = [
        shingle for text_shingles in shingles_per_text for shingle in text_shingles
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles_per_text))
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_from_binary_decodes_sliced_array():
    values, offsets = from_binary(
        to_binary(np.arange(6), np.array([0, 1, 1, 4, 6])).slice(1, 2), np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


@given(TEXTS)
@settings(deadline=None)
def test_slice_batches_preserves_rows_and_bounds_slice_size(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 20)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= 20 for chunk in chunks
    )
