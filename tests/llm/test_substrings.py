import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm import shared_keys, substrings
from clientela.llm.arrays import lengths_to_bounds, mix64
from clientela.llm.compact_windows import build_compact_windows, intersect_windows
from clientela.llm.substrings import remove_repeated_passages
from clientela.llm.words import Words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    shingle_set,
    make_docs_df,
    with_conflicting_columns,
    random_words,
)


def removed_positions(row) -> set[int]:
    return {
        position
        for span in row.spans
        for position in range(span.start_word, span.end_word)
    }


def exact_duplicate_positions(texts: list[list[str]], length: int) -> list[set[int]]:
    """For each text, return the word positions covered by a passage that also occurs in an earlier text."""
    seen, duplicate_positions = set(), []
    for text in texts:
        passages = [
            tuple(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]
        starts = [start for start, passage in enumerate(passages) if passage in seen]
        duplicate_positions.append(
            {start + offset for start in starts for offset in range(length)}
        )
        seen.update(passages)
    return duplicate_positions


def near_duplicate_positions(
    texts: list[list[str]], by_signature: bool = False
) -> list[set[int]]:
    """For each text, return the word positions to remove as near duplicates.

    Each passage is compared with all passages in earlier texts, or only with those
    sharing a signature if ``by_signature`` is set.
    """
    seen_by_key = defaultdict(set)
    duplicate_positions = []
    for text in texts:
        tokens, bounds = Words.of(pa.array([" ".join(text)])).shingles(5)
        passages = [
            tokens[start : start + 46].tolist() for start in range(len(text) - 49)
        ]
        keys = [(start, None) for start in range(len(passages))]
        if by_signature:
            per_hash = [
                build_compact_windows(tokens, bounds, 46, seed) for seed in range(12)
            ]
            windows = [
                window
                for i in range(0, 12, 3)
                for window in zip(*intersect_windows(per_hash[i : i + 3]))
            ]
            keys = [
                (pos, (key, anchor - pos))
                for first, last, anchor, key in windows
                for pos in range(first, last + 1)
            ]
        covered = set()
        for start, key in keys:
            shingles = set(passages[start])
            for candidate in seen_by_key[key]:
                if 9 * len(shingles & candidate) >= 4 * (
                    len(shingles) + len(candidate)
                ):
                    matched = [
                        pos
                        for pos, token in enumerate(passages[start], start)
                        if token in candidate
                    ]
                    covered.update(range(matched[0], matched[-1] + 5))
        spans = (range(start, start + 50) for start in covered)
        duplicate_positions.append(
            {pos for span in spans if covered.issuperset(span) for pos in span}
        )
        for start, key in keys:
            seen_by_key[key].add(frozenset(passages[start]))
    return duplicate_positions


def make_overlapping_texts(seed: int, n_texts: int) -> list[list[str]]:
    """Generate texts from a small pool of lines so that many passages overlap partially and some fully."""
    rng = random.Random(seed)
    lines = [
        random_words(rng, length) for length in (3, 6, 8, 12, 25, 44, 49, 50, 51, 700)
    ] + [["x", "y", "z"] * 18]
    return [
        sum(
            (
                rng.choice([*lines, random_words(rng, 4)])
                for _ in range(rng.randrange(8))
            ),
            [],
        )
        for _ in range(n_texts)
    ]


@given(
    st.lists(st.integers(0, 700), max_size=4),
    st.sampled_from([1, 3, 10**9]),
    st.integers(1, 50),
)
@settings(deadline=None, max_examples=40)
def test_intersected_windows_cover_each_passage_once_with_correct_signature(
    lengths, vocab_size, width
):
    def build_windows(tokens: np.ndarray, bounds: np.ndarray):
        return intersect_windows(
            [build_compact_windows(tokens, bounds, width, seed) for seed in range(2)]
        )

    bounds = lengths_to_bounds(np.array(lengths, np.int64))
    tokens = mix64(
        np.random.default_rng(0).integers(1, vocab_size + 1, bounds[-1], np.uint64)
    )
    windows = list(zip(*build_windows(tokens, bounds)))
    expected = [
        start
        for begin, end in zip(bounds, bounds[1:])
        for start in range(begin, end - width + 1)
    ]
    assert [
        start for first, last, _, _ in windows for start in range(first, last + 1)
    ] == expected
    for first, last, anchor, signature in windows[::7]:
        for start in (first, last):
            single_window = build_windows(
                tokens[start : start + width], np.array([0, width])
            )
            assert (single_window.anchor[0] + start, single_window.signature[0]) == (
                anchor,
                signature,
            )


def test_threshold_one_matches_brute_force_exact_dedup(any_size, monkeypatch):
    monkeypatch.setattr(shared_keys, "BLOCK_BYTES", 200_000)
    texts = make_overlapping_texts(1, 900)
    result = collect_by_id(
        remove_repeated_passages(
            documents(any_size, map(" ".join, texts)), threshold=1.0
        )
    )
    for doc_id, expected in enumerate(exact_duplicate_positions(texts, 50)):
        assert removed_positions(result[doc_id]) == expected
        assert result[doc_id].text == " ".join(
            word for pos, word in enumerate(texts[doc_id]) if pos not in expected
        )


def test_removes_all_exact_duplicates_and_no_dissimilar_passages(spark):
    texts = [text for text in make_overlapping_texts(2, 45) if len(text) < 300]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )
    seen = set()
    for doc_id, (text, exact_positions) in enumerate(
        zip(texts, exact_duplicate_positions(texts, 50))
    ):
        passages = [
            frozenset(map(hash, shingle_set(text[start : start + 50], 5)))
            for start in range(len(text) - 49)
        ]
        similar_positions = {
            start + offset
            for start, passage in enumerate(passages)
            if any(
                5 * len(passage & candidate) >= 4 * len(passage | candidate)
                for candidate in seen
            )
            for offset in range(50)
        }
        assert exact_positions <= removed_positions(result[doc_id]) <= similar_positions
        seen.update(passages)


def test_removes_near_duplicates_and_preserves_surrounding_text(spark):
    rng = random.Random(3)
    passages = [random_words(rng, 120) for _ in range(50)]
    originals = [
        " ".join(random_words(rng, 30) + passage + random_words(rng, 30))
        for passage in passages
    ]
    edited = [
        " ".join([*text[:40], "a", *text[41:85], "b", *text[86:]]).upper()
        for text in passages
    ]
    near_duplicates = [
        f"Before  it{i}:\n{text} after{i}." for i, text in enumerate(edited)
    ]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, originals + near_duplicates))
    )
    assert [result[doc_id].text for doc_id in range(50)] == originals
    assert all(result[50 + i].spans[0].source_id == i for i in range(50))
    assert all(110 <= result[50 + i].removed_words <= 120 for i in range(50))
    assert (
        sum(result[50 + i].text == f"Before  it{i}:\nafter{i}." for i in range(50))
        >= 45
    )


def test_removes_near_duplicates_containing_frequent_line(any_size, monkeypatch):
    monkeypatch.setattr(substrings, "HOLDERS_PER_BLOCK", 50)
    rng = random.Random(6)
    lines = [random_words(rng, 40) for _ in range(5)]
    originals = [line + random_words(rng, 10) for line in lines * 60]
    texts = originals + [
        [*text[:44], "changed", *text[45:]] for text in originals[100:]
    ]
    result = collect_by_id(
        remove_repeated_passages(documents(any_size, map(" ".join, texts)))
    )
    removed = [removed_positions(result[doc_id]) for doc_id in range(len(texts))]
    assert near_duplicate_positions(texts) == [set()] * 300 + [set(range(50))] * 200
    assert sum(map(bool, removed)) >= 0.9 * 200
    assert removed == near_duplicate_positions(texts, by_signature=True)
    assert all(
        span.source_id == doc_id - 200
        for doc_id, row in result.items()
        for span in row.spans
    )


def test_every_occurrence_of_line_in_first_document_is_match_candidate(spark):
    rng, texts = random.Random(7), []
    for _ in range(100):
        line = random_words(rng, 40)
        suffix = random_words(rng, 10)
        texts += [
            line + random_words(rng, 10) + line + suffix,
            [*line, *suffix[:4], "changed", *suffix[5:]],
        ]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )
    for doc_id, (required, allowed) in enumerate(
        zip(
            near_duplicate_positions(texts, by_signature=True),
            near_duplicate_positions(texts),
        )
    ):
        assert required <= removed_positions(result[doc_id]) <= allowed


def test_compares_against_all_earlier_passages_with_same_signature(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HOLDERS_PER_BLOCK", 20)
    rng = random.Random(8)
    texts = [
        apply_random_edits(rng, text, rng.randrange(4))
        for text in make_overlapping_texts(8, 500)
        if 50 < len(text) < 300
    ]
    texts += [
        [word for word in random_words(rng, 4, 5) for _ in range(rng.randrange(1, 45))]
        for _ in range(80)
    ]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )
    for doc_id, expected in enumerate(
        near_duplicate_positions(texts, by_signature=True)
    ):
        assert expected <= removed_positions(result[doc_id])


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = " ".join(random_words(random.Random(4), 150_000))
    repetitive_text = " ".join(random_words(random.Random(5), 60) * 3)
    rows = [
        (-1, long_text),
        (2, long_text),
        (2, long_text),
        (3, "ha " * 100_000),
        (4, "ha " * 100_000),
        (5, repetitive_text),
    ]
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [*rows, (6, None), (7, ""), (8, " few words "), (None, long_text)]
        )
    )
    result = remove_repeated_passages(docs.withColumn("spans", docs.doc_id))
    assert result.columns == [*docs.columns, "spans", "removed_words"]
    assert {
        doc_id: (row.text, row.removed_words, row.found)
        for doc_id, row in collect_by_id(result).items()
    } == {
        -1: (long_text, 0, "extra"),
        2: ("", 150_000, "extra"),
        3: ("ha " * 100_000, 0, "extra"),
        4: ("", 100_000, "extra"),
        5: (repetitive_text, 0, "extra"),
        6: (None, 0, "extra"),
        7: ("", 0, "extra"),
        8: (" few words ", 0, "extra"),
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_is_unchanged(spark, texts):
    assert [
        row.text
        for row in remove_repeated_passages(documents(spark, texts))
        .sort("doc_id")
        .collect()
    ] == texts
