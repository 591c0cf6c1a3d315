import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col

from clientela.llm import queries, recurrent
from clientela.llm.text_classifier import ClassifierSettings, TextClassifier
from clientela.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from clientela.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    make_docs_df,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(rng: random.Random, toxic: bool) -> str:
    """Generate random text, using words prefixed with "grrk" as placeholders for toxic content."""
    words = random_words(rng, rng.randrange(3, 200), vocabulary=3000)
    words += [f"grrk{rng.randrange(10**6)}" for _ in range(2 * toxic)]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> TextClassifier:
    rng = random.Random(1)
    labels = [int(i % 5 == 0) for i in range(600)]
    edge_case_texts = [None, "", "too long to learn from " * 100_000]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*(make_synthetic_text(rng, label) for label in labels), *edge_case_texts],
        )
    )
    edge_case_labels = [
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (600, 1),
        (601, 1),
        (602, 0),
        (999, 0),
    ]
    all_labels = spark.createDataFrame(
        [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA
    )
    return fit_toxicity(docs, all_labels, settings=ClassifierSettings(steps=120))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    d_weights, d_inputs = recurrent.gradients(weights, inputs, labels)

    def compute_loss() -> float:
        logits = recurrent.logits(weights, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_character_features_generalize_to_unseen_spellings(spark, model):
    rng = random.Random(2)
    labels = [i % 2 for i in range(400)]
    scored = score_toxicity(
        documents(spark, [make_synthetic_text(rng, label).upper() for label in labels]),
        model,
    )
    assert [row.predicted for row in scored.sort("doc_id").collect()] == labels


def test_detects_single_toxic_window_anywhere_in_long_text(spark, model):
    clean = random_words(random.Random(3), 100_003, vocabulary=3000)
    texts = [
        clean,
        *(
            [*clean[:pos], "grrk1,", "grrk2!", *clean[pos:]]
            for pos in (0, 63, 50_000, len(clean))
        ),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(documents(spark, map(" ".join, texts)), model).collect()
    ] == [0]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [(1, None), (2, ""), (3, " ?! "), *[(None, "grrk7 grrk8")] * 2]
        )
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.score for row in rows[:3]] == [0, 0, 0] and [
        row.predicted for row in rows
    ] == [0, 0, 0, 1, 1]
    assert drop_toxic(docs, model).collect() == docs.head(3)
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 0), (1, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, ["one", "two"])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0, 0]


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "expected"), [(7, 10**6, 7), (99, 35, 3)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, max_rows, max_bytes, expected
):
    monkeypatch.setattr(
        TextClassifier, "fit", lambda texts, labels, *_: np.bincount(labels).tolist()
    )
    docs = documents(spark, [f"text {i:05}" for i in range(100)])
    assert (
        fit_toxicity(
            docs, docs.withColumn("toxic", col("doc_id") % 2), max_rows, max_bytes
        )
        == [expected] * 2
    )


def test_driver_does_not_materialize_training_sample_or_full_feature_tables(
    spark, model
):
    rng = random.Random(4)
    docs = documents(spark, [make_synthetic_text(rng, i % 2) for i in range(60)])
    original_method = TextClassifier.probabilities
    tracemalloc.start()
    try:
        fitted = fit_toxicity(
            docs,
            docs.withColumn("toxic", col("doc_id") % 2),
            settings=ClassifierSettings(steps=2),
        )
        scored = score_toxicity(docs, fitted)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 32 * 1024 * 1024
    assert (
        type(fitted) is type(model) is TextClassifier
        and TextClassifier.probabilities is original_method
    )
    assert [0 < row.score < 1 for row in scored.collect()] == [True] * 60


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
