"""Toxicity scoring with a recurrent network that is trained on a bounded sample and applied without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from clientela.functions.binding import evaluate_once
from clientela.llm.rows import select_id_and_text
from clientela.llm.tasks import broadcast_model, fit_in_task, use_small_batches
from clientela.llm.text_classifier import ClassifierSettings, TextClassifier

TOXICITY_THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 16 * 1024 * 1024,
    max_text_bytes: int = 256 * 1024,
    settings: ClassifierSettings = ClassifierSettings(),
) -> TextClassifier | None:
    """Train a classifier on documents whose ``toxic`` in ``labels`` is 0 or 1. Return None unless both labels occur.

    Texts of up to ``max_text_bytes`` are sampled in hash order without truncation, limited to ``max_rows`` and
    ``max_bytes`` per label. Only this sample is sent to the training task. Null ids, null or empty texts, other label
    values, and ids or texts with conflicting labels are excluded. Duplicate rows and texts are counted once.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter(col("toxic").isin(0, 1))
    labelled = _drop_conflicting_labels(valid_labels, "doc_id").join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    label_counts = dict(labelled.groupBy("toxic").count().collect())
    hash_ordered = labelled.orderBy(xxhash64("doc_id"))
    sampled = (
        hash_ordered.filter("toxic = 0")
        .limit(max_rows)
        .union(hash_ordered.filter("toxic = 1").limit(max_rows))
    )
    eligible = texts.join(broadcast(sampled), "doc_id").filter(
        octet_length("text").between(1, max_text_bytes)
    )
    cum_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(xxhash64("text"))
    )
    train_set = (
        _drop_conflicting_labels(eligible, "text")
        .withColumn("bytes", cum_bytes)
        .filter(col("bytes") <= max_bytes)
    )

    def fit_classifier(sample: pa.Table) -> TextClassifier | None:
        if len(sample["toxic"].unique()) < 2:
            return None
        (batch,) = (
            sample.sort_by([("toxic", "ascending"), ("bytes", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        toxic_rate = label_counts[1] / sum(label_counts.values())
        return TextClassifier.fit(
            batch["text"], batch["toxic"].to_numpy(), toxic_rate, settings
        )

    use_small_batches(docs.sparkSession)
    return fit_in_task(
        train_set.withColumn("text", make_valid_utf8("text")), fit_classifier
    )


def score_toxicity(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 (the maximum over all windows of ``text``) and a 0/1 ``predicted`` label.

    A score of exactly 0.5 counts as toxic. Null texts and texts without words score 0, as do all rows if ``model``
    is None. Scoring is row-wise, so null ids and duplicate rows are kept, and empty input produces no rows.
    Other columns are preserved, but existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", evaluate_once(_score(docs.sparkSession, model)))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_toxicity` would classify as toxic."""
    return docs.filter(_score(docs.sparkSession, model) < TOXICITY_THRESHOLD)


def _drop_conflicting_labels(labelled: DataFrame, key: str) -> DataFrame:
    label_ranges = labelled.groupBy(key).agg(
        F.min("toxic").alias("lowest"), F.max("toxic").alias("toxic")
    )
    return label_ranges.filter("lowest = toxic").drop("lowest")


def _score(spark: SparkSession, model: TextClassifier | None) -> Column:
    if model is None:
        return lit(0.0)
    use_small_batches(spark)
    model_bc = broadcast_model(spark, model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.probabilities(texts))

    return predict_toxicity(make_valid_utf8(col("text").cast("string")))
