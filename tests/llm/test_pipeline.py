import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from clientela.llm import queries
from clientela.sources.tables import read_table
from clientela.workspace import stage
from tests.comparison import get_executed_plan
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    with_conflicting_columns,
    random_words,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, labels) -> str:
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_words(rng, 200, vocabulary=2000) for _ in range(900)]
    for doc_id in range(100):
        # Use a synthetic word as a placeholder for toxic content.
        texts[doc_id][rng.randrange(200)] = "grrk"
    texts += [
        texts[100],
        apply_random_edits(rng, texts[101], 2),
        texts[102][:100] + texts[103][100:],
        random_words(rng, 50_000, 2000),
    ]
    texts[500][20:80] = texts[104][:60]
    texts = [*map(" ".join, texts), "", None]
    rows = [
        (doc_id, text, rng.choice("eeefg"), rng.choice("aaabc"), len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(50, 500)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[200], (None,) * 5, (906, "alone", None, None, None)],
        labels,
    )

    docs = read_table(spark, data_dir, "documents")
    outputs = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        assert (result := stage(transform(spark, docs, data_dir))).dtypes == docs.dtypes
        docs, outputs[name] = result, {row.doc_id: row for row in result.collect()}
    assert set(outputs["toxicity"]) == {*range(100, 907), None}
    assert set(outputs["ngram_jaccard_join"]) == set(range(100, 907)) - {900, 901}
    changed = {
        doc_id: row
        for doc_id, row in outputs["substring_dedup"].items()
        if row != outputs["toxicity"][doc_id]
    }
    assert set(outputs["substring_dedup"]) == set(outputs["ngram_jaccard_join"]) - {
        902
    } and list(changed) == [500]
    assert len(changed[500].text.split()) == 140 and changed[500].n_chars == len(
        changed[500].text
    )
    assert (
        300 < len(outputs["source_mixing"]) < 700
        and outputs["source_mixing"].items() <= outputs["substring_dedup"].items()
    )
    assert set(
        collect_by_id(corpus_pipeline.run(spark, data_dir).filter(col("piece") == 0))
    ) == set(outputs["source_mixing"])


def test_failed_build_resumes_and_sequences_decode_to_retained_texts(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    output_dir = f"{tmp_path}/training"
    texts = [" ".join(random_words(rng, rng.randrange(1, 90))) for _ in range(60)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(doc_id, text, "e", "a", len(text)) for doc_id, text in enumerate(texts)],
        [],
    )

    def run_build(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage), ("packing", None)],
        )
        return corpus_pipeline.build_training_set(spark, data_dir, output_dir)

    with pytest.raises(ZeroDivisionError):
        run_build(lambda _, docs, __: docs.filter("doc_id < 50"), lambda *_: 1 / 0)
    report = run_build(pytest.fail, lambda _, docs, __: docs.filter("doc_id < 40"))
    assert [row[1:3] for row in report.collect()] == [
        ("input", 60),
        ("first", 50),
        ("second", 40),
    ]
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    decoded = [
        (doc_id, tokenizer.decode(ids[:-1].tolist()))
        for sequence in spark.read.parquet(f"{output_dir}/sequences").collect()
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        )
    ]
    assert sorted(decoded) == list(enumerate(texts[:40]))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "apply",
    [corpus_pipeline.without_repeated_passages, corpus_pipeline.mixed_to_targets],
)
def test_filter_on_udf_result_evaluates_udf_once(spark, sample_dir, apply):
    plan = get_executed_plan(
        apply(spark, read_table(spark, sample_dir, "documents"), sample_dir)
    )
    assert plan.count("ArrowEvalPython") == 1
