"""Exact token counting that runs the tokenizer once per distinct pre-token in the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    when,
)

from clientela.llm.arrays import segment_ids, slice_batches
from clientela.llm.pre_tokens import PreTokens, load_model
from clientela.llm.rows import select_id_and_text, deduplicate_by_id
from clientela.llm.tasks import broadcast_model, use_small_batches
from clientela.workspace import stage

SLICE_BYTES = 6 * 1024 * 1024


def count_tokens(
    docs: DataFrame, model_path: str, head_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Compute ``n_bytes`` and ``n_tokens`` for each ``doc_id`` using the tokenizer at ``model_path``.

    Supports SentencePiece models and byte-level tokenizers in ``.json`` files. No special tokens are added.
    Pieces never span two pre-tokens (roughly, words with their leading spaces), so they are counted once per
    distinct pre-token, joined to each document's pre-token frequencies and summed.
    The head of the vocabulary (the most frequent pre-tokens, up to ``head_bytes``) is broadcast and joined
    map-side. Only the tail is shuffled, which keeps hot keys out of the shuffle join.

    Null and empty texts have zero bytes and tokens. Long texts are never truncated. Rows with null ids are dropped,
    duplicate ids are counted once, and empty input produces no rows. Tokenizers that normalize text, or whose
    pieces can span pre-tokens, are rejected.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    model_bc = broadcast_model(spark, load_model(model_path))
    texts = deduplicate_by_id(
        select_id_and_text(docs), "doc_id", "text"
    ).rows.withColumn("text", make_valid_utf8("text"))

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            pre_tokens = model_bc.value.split(batch["text"])
            yield pa.record_batch(
                {"pre_token": pre_tokens.distinct, "n": np.bincount(pre_tokens.indices)}
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "n_pieces", pa.array(model_bc.value.count(batch["pre_token"]))
            )

    partial_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, n long"
    )
    pre_token_counts = partial_counts.groupBy("pre_token").agg(F.sum("n").alias("n"))
    vocabulary = stage(
        pre_token_counts.mapInArrow(
            count_pieces, "pre_token string, n long, n_pieces long"
        )
    )
    in_head = col("n") >= _head_frequency_threshold(vocabulary, head_bytes)
    head_bc = spark.sparkContext.broadcast(
        vocabulary.filter(in_head).drop("n").toArrow().combine_chunks()
    )

    def join_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            pre_tokens = model_bc.value.split(batch["text"])
            yield from _frequencies(batch, pre_tokens, head_bc.value).to_batches(
                max_chunksize=1 << 16
            )

    frequencies = texts.mapInArrow(
        join_head, "doc_id long, n long, n_bytes long, pre_token string"
    )
    # Head subtotal rows have a null pre-token, so derive their join key from the document id to avoid skew.
    keyed = frequencies.withColumn(
        "key", coalesce("pre_token", concat(lit("\n"), "doc_id"))
    )
    tail = vocabulary.filter(~in_head).select(col("pre_token").alias("key"), "n_pieces")
    joined = keyed.withColumn("is_subtotal", isnull("pre_token")).join(
        tail.hint("merge"), "key", "left"
    )
    n_tokens = F.sum(col("n") * when(col("is_subtotal"), 1).otherwise(col("n_pieces")))
    return joined.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def _head_frequency_threshold(vocabulary: DataFrame, head_bytes: int) -> int:
    """Return the lowest power-of-two frequency such that all pre-tokens at or above it fit in ``head_bytes``."""
    bucket_sizes = vocabulary.groupBy(length(F.bin("n"))).agg(
        F.sum(octet_length("pre_token") + 12)
    )
    for n_bits, n_bytes in sorted(bucket_sizes.collect(), reverse=True):
        head_bytes -= n_bytes
        if head_bytes < 0:
            return 2**n_bits
    return 1


def _frequencies(
    docs: pa.RecordBatch, pre_tokens: PreTokens, head: pa.Table
) -> pa.Table:
    """Return, per document, one row with its byte count and head token subtotal, and one per distinct tail pre-token."""
    distinct, indices, counts = pre_tokens
    n_pieces = (
        head["n_pieces"]
        .take(pc.index_in(distinct, head["pre_token"]))
        .fill_null(0)
        .to_numpy()
    )
    doc_idx = segment_ids(counts)
    n_pieces = n_pieces.astype(np.float64)[indices]
    subtotals = {
        "doc_id": docs["doc_id"],
        "n": np.bincount(doc_idx, n_pieces, len(counts)).astype(np.int64),
        "n_bytes": pc.binary_length(docs["text"]).fill_null(0).cast(pa.int64()),
    }
    tail_idx = np.flatnonzero(n_pieces == 0)
    keys, n = np.unique(doc_idx[tail_idx] << 32 | indices[tail_idx], return_counts=True)
    tail_counts = {
        "doc_id": docs["doc_id"].take(keys >> 32),
        "n": n,
        "pre_token": distinct.take(keys & 0xFFFFFFFF),
    }
    return pa.concat_tables(
        [pa.table(subtotals), pa.table(tail_counts)], promote_options="default"
    )
