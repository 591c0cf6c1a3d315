import random
from collections import Counter

import numpy as np
import pytest

from clientela.llm.mixing import (
    PowerScaledTarget,
    TargetsNotMetWarning,
    mix_to_targets,
    rake,
    with_word_count_and_topic,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    with_conflicting_columns,
    random_words,
)

SCHEMA = "doc_id long, source string, lang string, topic long, n_tokens long"


def tokens_by(rows, group_column: str, weight_column: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += (row.n_tokens or 0) * row[weight_column]
    return dict(totals)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    row, column = np.divmod(np.arange(4), 2)
    weighted = tokens * rake(
        tokens, [(row, np.array([60.0, 40])), (column, np.array([50.0, 50]))]
    )
    assert [weighted[:2].sum(), weighted[::2].sum()] == pytest.approx(
        [60, 50], abs=1e-3
    )
    assert weighted[0] * weighted[3] / (weighted[1] * weighted[2]) == pytest.approx(6)


def test_matches_three_skewed_marginals_regardless_of_partitioning(any_size):
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice([0, 0, 1, 2]),
                rng.randrange(400 if source == "books" else 100),
            )
        )
    targets = {
        "source": {"web": 4, "books": 5, None: 1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": PowerScaledTarget(0),
    }
    docs = any_size.createDataFrame(rows, SCHEMA)
    budget = 0.4 * sum(row[-1] for row in rows)
    mixed = collect_by_id(mix_to_targets(docs, targets, 0.4))
    for column, weights in (targets | {"topic": dict.fromkeys(range(3), 1)}).items():
        expected = {
            value: budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert tokens_by(mixed.values(), column, "probability") == pytest.approx(
            expected, rel=1e-4
        )
        assert tokens_by(mixed.values(), column, "kept") == pytest.approx(
            expected, rel=0.06
        )
    assert collect_by_id(mix_to_targets(docs.repartition(3), targets, 0.4)) == mixed


def test_fully_samples_undersized_stratum_and_excludes_unlisted_stratum(spark):
    rows = [(1, "a", "", 0, 10), (2, "b", "", 0, 80), (3, "c", "", 0, 10)]
    mixed = mix_to_targets(
        spark.createDataFrame(rows, SCHEMA),
        {"source": {"a": 1, "b": 1, "absent": 5}},
        0.5,
    )
    assert tokens_by(mixed.collect(), "source", "probability") == pytest.approx(
        {"a": 10, "b": 40, "c": 0}
    )


def test_conflicting_targets_warn_and_prioritize_first_marginal(spark):
    docs = spark.createDataFrame(
        [(1, "a", "en", 0, 100), (2, "b", "de", 0, 100)], SCHEMA
    )
    with pytest.warns(TargetsNotMetWarning):
        mixed = mix_to_targets(
            docs, {"source": {"a": 3, "b": 1}, "lang": PowerScaledTarget(0)}, 0.2
        )
    assert tokens_by(mixed.collect(), "source", "probability") == pytest.approx(
        {"a": 30, "b": 10}
    )


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_handles_edge_case_rows(any_size, n_rows):
    rows = [
        (None,) * 5,
        (1, "a", None, 0, 7),
        (1, "a", None, 0, 7),
        (2, None, "en", 1, 0),
    ][:n_rows]
    docs = with_conflicting_columns(any_size.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "map(1, 2) AS metadata"
    )
    mixed = mix_to_targets(
        docs, dict.fromkeys(("source", "lang", "topic"), PowerScaledTarget(0.5)), 1
    )
    assert mixed.columns == docs.columns
    actual = Counter((*row[:5], row.probability, row.kept) for row in mixed.collect())
    assert actual == Counter((*row, 1, True) for row in rows)


def test_counts_words_and_assigns_topic_by_keyword(spark):
    rng = random.Random(2)
    texts = [
        " ".join(random_words(rng, 30) + [f"subject{doc_id % 10}"] * 20)
        for doc_id in range(50)
    ]
    profiled = collect_by_id(
        with_word_count_and_topic(
            documents(spark, [*texts, None, "", "on\tit " * 500_000]), 8
        )
    )
    assert all(
        profiled[doc_id][2:] == (50, profiled[doc_id % 10].topic)
        for doc_id in range(50)
    )
    assert len({row.topic for row in profiled.values()}) > 3
    assert [profiled[doc_id][2:] for doc_id in (50, 51, 52)] == [
        (0, 0),
        (0, 0),
        (1_000_000, 0),
    ]
