import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clientela.llm import queries
from clientela.llm.token_counts import count_tokens
from clientela.sources.tables import read_table
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_id,
    documents,
    make_docs_df,
    with_conflicting_columns,
    random_words,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> str:
    return queries.tokenizer_path(queries.COUNTING_TOKENIZER, tokenizer_dir)


def reference_token_counts(model_path: str, rows) -> dict[int, tuple]:
    encode = SentencePieceProcessor(model_file=model_path).encode
    return {
        doc_id: (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    }


@pytest.mark.parametrize("head_bytes", [0, 2_000, 10**8])
def test_counts_match_full_text_encoding_regardless_of_head_bytes(
    spark, model, head_bytes
):
    texts = make_edge_case_texts(1, 1500)
    assert collect_by_id(
        count_tokens(documents(spark, texts), model, head_bytes)
    ) == reference_token_counts(model, enumerate(texts))


@pytest.mark.parametrize("head_bytes", [0, 2_000])
def test_byte_level_tokenizer_counts_match_full_text_encoding(
    spark, tokenizer_dir, head_bytes
):
    path = queries.tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir)
    texts = [*make_edge_case_texts(3, 1000), "\n7"]
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    counts = count_tokens(documents(spark, texts), path, head_bytes).sort("doc_id")
    assert [row.n_tokens for row in counts.collect()] == list(map(len, encoded))


def test_rejects_tokenizer_that_normalizes_text(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="keep text as it is"):
        count_tokens(
            documents(spark, ["a"]),
            queries.tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        )


def test_handles_edge_case_rows_and_long_texts(spark, model):
    rows = [
        (1, " ".join(random_words(random.Random(2), 200_000))),
        (2, "x" * 300_000),
        (3, "twice"),
        (-4, None),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*rows, (3, "twice"), (3, None), (None, "no id")])
    )
    assert collect_by_id(count_tokens(docs, model)) == reference_token_counts(
        model, rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(spark, model, texts):
    assert collect_by_id(
        count_tokens(documents(spark, texts), model)
    ) == reference_token_counts(model, enumerate(texts))


def test_sample_document_counts_match_reference(spark, sample_dir, model):
    expected = reference_token_counts(
        model,
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect(),
    )
    flagged = {doc_id: (*row, row[2] > 4096) for doc_id, row in expected.items()}
    assert collect_by_id(queries.document_token_counts(spark, sample_dir)) == flagged
