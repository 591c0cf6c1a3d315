"""Queries that run each operator with its production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, struct

from clientela.llm.collisions import find_embedding_duplicates
from clientela.llm.jaccard import jaccard_join
from clientela.llm.main_text import extract_main_text
from clientela.llm.mixing import (
    PowerScaledTarget,
    mix_to_targets,
    with_word_count_and_topic,
)
from clientela.llm.nearest import VantageIndex
from clientela.llm.packing import assemble_sequences, pack_pieces
from clientela.llm.pieces import tokenize_into_pieces
from clientela.llm.rows import (
    find_exact_duplicates,
    select_id_and_text,
    deduplicate_by_id,
)
from clientela.llm.sharding import shard_by_links
from clientela.llm.substrings import remove_repeated_passages
from clientela.llm.text_classifier import TextClassifier
from clientela.llm.token_counts import count_tokens
from clientela.llm.toxicity import fit_toxicity, score_toxicity
from clientela.sources.tables import read_table
from clientela.workspace import checkpoint

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Smooth the source, language and topic distributions toward uniform, and sample 60% of the tokens.
MIXTURE_TARGETS = {
    "source": PowerScaledTarget(0.7),
    "lang": PowerScaledTarget(0.7),
    "topic": PowerScaledTarget(0.7),
}
MIXTURE_TOKEN_SHARE, N_TOPICS = 0.6, 8


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VantageIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10, factor=1.5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> TextClassifier | None:
    """Train a toxicity classifier on 80% of the labelled documents, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into eight byte-balanced shards, co-locating duplicates where they fit. Null text counts as empty."""
    texts = deduplicate_by_id(
        select_id_and_text(read_table(spark, data_dir, "documents")), "doc_id", "text"
    ).rows
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content) + 1).alias("size")
    checksum = crc32(content).alias("text_crc32")
    docs = checkpoint(texts.select("doc_id", size, checksum))
    shards = shard_by_links(
        docs,
        find_exact_duplicates(texts, "doc_id", col("text")),
        n_shards=8,
        tolerance=0,
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments = shards.join(docs.drop("size"), "doc_id")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.9 and pick one representative per cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 1024-token training sequences."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with a checksum in place of its token ids."""
    chunks = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the token ids and document offsets of each sequence described by :func:`build_packing_manifest`."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of each document and flag those that exceed a 4096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, its calibrated probability and whether it is sampled into the training mixture."""
    profiled = with_word_count_and_topic(
        read_table(spark, data_dir, "documents"), N_TOPICS
    )
    return mix_to_targets(
        checkpoint(profiled.select("doc_id", *MIXTURE_TARGETS, "n_tokens")),
        MIXTURE_TARGETS,
        MIXTURE_TOKEN_SHARE,
    )


def sample_documents(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`document_mixture` samples. Texts are read twice but never shuffled."""
    rows = docs.select("doc_id", "text", "source", "lang", struct("*").alias("whole"))
    profiled = with_word_count_and_topic(rows, N_TOPICS)
    return (
        mix_to_targets(profiled, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)
        .filter("kept")
        .select("whole.*")
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
