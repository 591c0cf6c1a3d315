import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientela.llm import queries
from clientela.llm.bin_completion import (
    BinCompletion,
    best_fit_decreasing,
    bin_count_lower_bound,
)
from clientela.llm.packing import assemble_sequences, pack_pieces
from clientela.llm.pieces import WordEncoder, tokenize_into_pieces
from clientela.sources.tables import read_table
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    make_docs_df,
    with_conflicting_columns,
    random_words,
)

CHUNKS_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return queries.tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(n_placed: int, loads: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(loads)
        options = (
            [*loads[:i], load + lengths[n_placed], *loads[i + 1 :]]
            for i, load in enumerate([*loads, 0])
        )
        return min(
            search(n_placed + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


def assert_gapless(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=12))
@settings(deadline=None, max_examples=300)
def test_bin_completion_finds_optimal_packing(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=31)
    bins = BinCompletion(counts, 10**6).solve()
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(counts)
        <= len(bins)
        == optimal_bin_count(sorted(lengths, reverse=True), 30)
    )


@pytest.mark.parametrize(("max_steps", "n_bins"), [(0, 110), (10_000, 90)])
def test_bin_completion_improves_on_best_fit_or_falls_back_at_step_limit(
    max_steps, n_bins
):
    counts = np.bincount([51] * 60 + [27] * 60 + [26] * 60 + [23] * 120, minlength=101)
    assert (
        len(best_fit_decreasing(counts)),
        len(BinCompletion(counts, max_steps).solve()),
    ) == (110, n_bins)


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_matches_full_text_encoding(tokenizer_dir, file_name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(file_name, tokenizer_dir))
    encoder = WordEncoder(tokenizer)
    texts = make_edge_case_texts(1, 5000)
    for batch in (texts[:100], texts, texts[:100]):
        ids, bounds = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    texts = [
        *make_edge_case_texts(2, 600),
        " a" * 31,
        " a" * 32,
        " a" * 63,
        " ".join(random_words(random.Random(3), 30_000)),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*enumerate(texts), (5, texts[5]), (None, "no id")])
    )
    packed = pack_pieces(
        with_conflicting_columns(tokenize_into_pieces(docs, tokenizer_file, 32, 2)),
        32,
        group_pieces=500,
    )
    rows = sorted(packed.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert assert_gapless(rows, 32) == len(sequences)
    restored = defaultdict(list)
    for row in rows:
        assert (
            row.start == len(restored[row.doc_id])
            and (row.piece == 0 or row.length == 32)
            and row.row == "extra"
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encoded)
    }


def test_handles_duplicate_null_and_oversized_chunks(spark):
    chunks = spark.createDataFrame(
        [(1, 0, 5), (1, 0, 5), (2, 0, 5), (None, 0, 5), (3, 0, None)], CHUNKS_SCHEMA
    )
    assert sorted(pack_pieces(chunks, 10).collect()) == [
        (1, 0, 5, 0, 0),
        (1, 0, 5, 0, 0),
        (2, 0, 5, 0, 5),
    ]
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_pieces(chunks, 4)


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    assert (
        queries.build_packing_manifest(documents(spark, []), tokenizer_dir).collect()
        == []
    )


def test_packs_sample_documents(spark, sample_dir, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    docs = read_table(spark, sample_dir, "documents").collect()
    ids = {
        doc.doc_id: np.array(
            [*encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc in docs
    }
    rows = queries.packed_documents(spark, sample_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert assert_gapless(rows, 1024) <= len(
        best_fit_decreasing(np.bincount([row.length for row in rows], minlength=1025))
    )
