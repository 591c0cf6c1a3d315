import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm import jaccard, shared_keys
from clientela.llm.jaccard import PrefixFilter, drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    shingle_set,
    reference_connected_components,
    split_words,
    make_docs_df,
    with_conflicting_columns,
    random_words,
)


def brute_force(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> dict[int, tuple]:
    shingles = [shingle_set(split_words(text), shingle_size) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j])
        >= threshold_pct * len(shingles[i] | shingles[j])
    ]
    components = reference_connected_components(range(len(shingles)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in components
    }


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus with edit chains, a large near-duplicate cluster and boilerplate-only texts.

    About a third of the texts are exact duplicates.
    """
    rng = random.Random(1)
    chain = [random_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    original = random_words(rng, 130)
    lines = [random_words(rng, 30) for _ in range(6)]
    cluster = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(120)]
    boilerplate = [sum(rng.sample(lines, rng.randrange(1, 6)), []) for _ in range(80)]
    short_docs = [
        random_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(60)
    ]
    texts = [
        " ".join(words)
        for words in chain + cluster + boilerplate + short_docs + [original] * 150
    ]
    texts += [None, None, "", "", " \t\n", " \t\n", "A b", "a\vB ", "É", "é", "a\xa0b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "size", "percent"), [("spark", 4, 85), ("as_if_large", 5, 80)]
)
def test_jaccard_join_matches_brute_force(request, monkeypatch, session, size, percent):
    monkeypatch.setattr(shared_keys, "BLOCK_BYTES", 40_000)
    texts = make_near_duplicate_corpus()
    docs = documents(request.getfixturevalue(session), texts)
    expected = brute_force(texts, size, percent)
    options = {"class_limits": (3, 40), "block_sets": 16}
    assert collect_by_id(jaccard_join(docs, size, percent / 100, **options)) == expected
    without_counts = jaccard_join(
        docs, size, percent / 100, count_links=False, **options
    )
    assert collect_by_id(without_counts) == {
        doc_id: row[:-1] for doc_id, row in expected.items()
    }


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = jaccard._verified
    input_counts = []

    def verify_spy(sets, prefix_filter):
        input_counts.append(sets.count())
        return original_verify(sets, prefix_filter)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    original = random_words(rng, 132)
    docs = documents(
        spark, (" ".join(apply_random_edits(rng, original, 1)) for _ in range(3000))
    )
    assert {
        row.component_id
        for row in jaccard_join(docs, count_links=False, block_sets=32).collect()
    } == {0}
    assert sum(input_counts) < 3 * 3000


@given(
    st.integers(0, 2**32), st.integers(1, 300), st.sampled_from([30, 50, 80, 85, 100])
)
@settings(deadline=None, max_examples=400)
def test_sets_at_threshold_share_a_signature(seed, n_common, percent):
    rng = np.random.default_rng(seed)
    n_union = n_common * 100 // percent
    tokens = rng.integers(0, 2**64, n_union, np.uint64)
    counts = np.sort(rng.integers(2, rng.choice([3, 9, 99]), n_union))[::-1]
    split = rng.integers(n_common, n_union + 1)
    prefix_filter = PrefixFilter(5, Fraction(percent, 100), (3, 6), 16)
    left = np.r_[:split]
    right = np.r_[:n_common, split:n_union]
    assert np.intersect1d(
        *(
            prefix_filter.signatures(tokens[idx], counts[idx], len(idx))
            for idx in (left, right)
        )
    ).size


def test_single_shared_frequent_token_yields_no_candidate_pair():
    tokens = np.sort(np.random.default_rng(2).integers(0, 2**64, 199, np.uint64))
    prefix_filter = PrefixFilter(5, Fraction(4, 5), (16, 4096), 16)

    def count_shared_signatures(frequency: int) -> int:
        sides = tokens[:100], tokens[np.r_[0, 100:199]]
        return np.intersect1d(
            *(
                prefix_filter.signatures(side, np.full(100, frequency), 100)
                for side in sides
            )
        ).size

    assert (count_shared_signatures(2), count_shared_signatures(100)) == (1, 0)


def test_handles_nulls_duplicate_ids_long_texts_and_exact_threshold(spark):
    long_doc = random_words(random.Random(3), 200_000)
    boundary_doc = [f"e{i}" for i in range(14)]
    texts = [
        long_doc,
        long_doc[:-9],
        long_doc[:100_000] + long_doc[:100_000:-1],
        ["again"] * 200_000,
        boundary_doc,
        boundary_doc[:12],
        boundary_doc[3:],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*rows, rows[4], (4, None), (None, rows[4][1]), (7, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_by_id(deduplicated_df)) == [0, 2, 3, 4, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
