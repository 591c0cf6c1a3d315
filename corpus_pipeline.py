"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data folder. All but the last preserve the input
schema. Null and empty texts are never treated as toxic or as duplicates, and are packed as a single
end-of-document token. Near-duplicate removal also drops rows with a null id and keeps only one row per id.
Texts are never truncated, extra columns are passed through, and empty input produces empty output.
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct, when, zeroifnull

from clientela.llm.jaccard import drop_near_duplicates
from clientela.llm.queries import (
    sample_documents,
    build_packing_manifest,
    train_toxicity_model,
    training_sequences,
)
from clientela.llm.resumable import ResultCache
from clientela.llm.rows import unpack_row
from clientela.llm.substrings import remove_repeated_passages
from clientela.llm.toxicity import drop_toxic
from clientela.session import build_session
from clientela.sources.tables import read_table
from clientela.workspace import stage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept. Nothing is dropped if either class is
    missing from the training data.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity over five-word shingles, keeping the smallest id per connected component.

    The 0.8 threshold is inclusive. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in a document with a smaller id, recompute ``n_chars``, and drop emptied documents.

    Texts that were already null, empty or under 50 words are left unchanged.
    """
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_modified = col("removed_words") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(
        cleaned.filter(~is_modified | (col("text") != "")),
        text=col("text"),
        n_chars=n_chars,
    )


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics.

    A null source or language is its own category, and a text without words is sampled like any other in its stratum.
    """
    return sample_documents(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign every document chunk a position in a 1024-token sequence, breaking ties in length by id."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("source_mixing", mixed_to_targets),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def build_training_set(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write the token ``sequences`` under ``output``, and return the document and character counts after each stage.

    Each stage's output is also stored there under the stage name. Rerunning with the same folder resumes after the
    last completed stage. Use a new folder after changing a stage or the tokenizer.
    """
    cache = ResultCache(
        spark,
        output,
        [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")],
    )
    docs = read_table(spark, sf_dir, "documents")
    totals = [_compute_stage_totals(docs, 0, "input")]
    for step, (name, stage_fn) in enumerate(STAGES[:-1], 1):
        docs = cache.table(name, partial(stage_fn, spark, docs, sf_dir))
        totals.append(_compute_stage_totals(docs, step, name))
    cache.table("sequences", partial(training_sequences, docs))
    return cache.table("report", partial(reduce, DataFrame.union, totals)).sort("step")


def _compute_stage_totals(docs: DataFrame, step: int, name: str) -> DataFrame:
    aggregates = count("*").alias("n_documents"), zeroifnull(F.sum("n_chars")).alias(
        "n_chars"
    )
    return docs.agg(lit(step).alias("step"), lit(name).alias("stage"), *aggregates)


def main() -> None:
    parser = argparse.ArgumentParser(description=build_training_set.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    args = parser.parse_args()
    build_training_set(build_session(), args.data_dir, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
