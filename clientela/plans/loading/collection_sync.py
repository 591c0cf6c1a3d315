"""Incrementally sync the raw collection with the exports, changing only the documents that differ."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from clientela.operators.cumulative import running_totals
from clientela.operators.joins import join_lookup
from clientela.plans.loading.csv_exports import ingest_campaign_csv
from clientela.schema import DUMP_SCHEMA, RAW_SCHEMA
from clientela.sinks.collection import Collection, FolderCollection
from clientela.sinks.formats import JSON_LINES
from clientela.sinks.published import PublishedDataset
from clientela.sources.documents import load_documents
from clientela.sources.tables import read_collection_dump
from clientela.workspace import (
    checkpoint,
    new_folder_path,
    run_concurrently,
    ensure_min_partitions,
    stage,
    stage_with_metrics,
)

# Copies of a missing row are generated in batches of this size so the work can be distributed across tasks.
COPIES_PER_TASK = 100_000


def synchronise(
    source_rows: DataFrame, collection: Collection, quarantine: PublishedDataset
) -> DataFrame:
    """Sync ``collection`` to one document per source row and return the ``action`` taken on each document.

    Among duplicates, documents with the smallest keys are kept. Unparseable documents are written to
    ``quarantine`` before deletion. Changes are computed from the collection's current state, so an interrupted run
    is safe to retry. Raises ``RuntimeError`` if the collection still differs from the source afterwards.
    """
    loaded = load_documents(ensure_min_partitions(collection.documents()), RAW_SCHEMA)
    documents = checkpoint(loaded.accepted.select(_content_hash(), "doc_key", "ID"))
    rejected = checkpoint(loaded.rejected)
    max_missing = zeroifnull(F.max(col("wanted") - col("held")))
    # Partition by state so downstream steps can prune the partitions they do not need.
    contents, metrics = stage_with_metrics(
        _count_by_content_hash(source_rows, documents),
        partition_by=["state"],
        most=max_missing,
    )
    steps = [
        partial(_assign_document_actions, documents, contents),
        partial(_add_to_quarantine, rejected, quarantine),
    ]
    document_actions, _ = run_concurrently(source_rows.sparkSession, steps)
    document_actions = document_actions.union(
        rejected.select(lit("deleted"), "doc_key", lit(None))
    )
    deletes = document_actions.filter("action = 'deleted'").select("doc_key")
    inserts = _build_missing_documents(contents, metrics["most"])
    if metrics["most"] > 0 or not deletes.isEmpty():
        collection.change(deletes, inserts.select(*DUMP_SCHEMA.names))
        reloaded = load_documents(
            ensure_min_partitions(collection.documents()), RAW_SCHEMA
        )
        if not (
            reloaded.rejected.isEmpty()
            and _content_counts_match(reloaded.accepted, contents)
        ):
            raise RuntimeError(
                "the collection still differs from the files; is something else writing to it?"
            )
    return document_actions.union(inserts.select(lit("inserted"), lit(None), "ID"))


def sync_raw_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Collection | None = None,
) -> DataFrame:
    """Delete and insert raw documents to match the archived exports, and return the action for each document.

    ``target`` defaults to a file-backed collection at ``<output>/raw_collection``, seeded from the dump.
    """
    output = output or new_folder_path(spark, "sync")
    target = target or FolderCollection(
        spark, f"{output}/raw_collection", read_collection_dump(spark, data_dir)
    )
    quarantine = PublishedDataset(spark, f"{output}/rejected_documents", DUMP_SCHEMA)
    return synchronise(ingest_campaign_csv(spark, data_dir, output), target, quarantine)


def _document_json() -> Column:
    return to_json(struct(*RAW_SCHEMA.names), JSON_LINES.write_options)


def _content_hash() -> Column:
    """Hash a raw row's values. Adding zero normalises an income of -0.0 to 0.0."""
    values = struct(*RAW_SCHEMA.names).withField("Income", expr("Income + 0F"))
    return substring(unhex(sha2(to_json(values), 256)), 1, 16).alias("content")


def _count_by_content_hash(source_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Count source rows (``wanted``) and existing documents (``held``) per content hash.

    Also returns the ``ID``, the sync ``state`` and, if copies are missing, the document JSON.
    """
    hashed_rows = source_rows.select(
        _content_hash(), "ID", _document_json().alias("doc_json")
    )
    combined = hashed_rows.unionByName(
        documents.select("content", "ID"), allowMissingColumns=True
    )
    n_source = count("doc_json")
    n_target = count_if(isnull("doc_json"))
    state = (
        when(n_source > n_target, "lacking")
        .when(n_source == n_target, "even")
        .when(n_source > 0, "surplus")
        .otherwise("gone")
    )
    return combined.groupBy("content", "ID").agg(
        n_source.alias("wanted"),
        n_target.alias("held"),
        when(n_source > n_target, F.max("doc_json")).alias("doc_json"),
        state.alias("state"),
    )


def _assign_document_actions(documents: DataFrame, contents: DataFrame) -> DataFrame:
    """Mark documents as kept or deleted, keeping at most the source row count for each content hash.

    Duplicates of a single hash can be ranked across multiple tasks.
    """
    surplus = contents.filter("state IN ('surplus', 'gone')").select(
        "content", "wanted"
    )
    action_by_hash = (
        when(isnull("wanted"), "kept")
        .when(col("wanted") == 0, "deleted")
        .otherwise("contested")
    )
    labelled = join_lookup(documents, surplus, ["content"], "left").withColumn(
        "action", action_by_hash
    )
    staged_actions = stage(labelled, partition_by=["action"])
    duplicates = (
        staged_actions.filter("action = 'contested'")
        .drop("action")
        .repartitionByRange("content", "doc_key")
    )
    partitioned = checkpoint(
        duplicates.withColumns({"slice": spark_partition_id(), "n": lit(1)})
    )
    ranked = running_totals(
        partitioned, ["content"], col("slice"), ["n"], ties=["doc_key"]
    )
    action_by_rank = when(col("n_before") >= col("wanted"), "deleted").otherwise("kept")
    resolved = checkpoint(
        ranked.select(action_by_rank.alias("action"), "doc_key", "ID")
    )
    return (
        staged_actions.filter("action != 'contested'")
        .select(*resolved.columns)
        .union(resolved)
    )


def _build_missing_documents(contents: DataFrame, max_copies: int) -> DataFrame:
    """Build the documents to insert. Keys are unique to each run but stable across task retries."""
    batch_start = explode(
        sequence(col("held") + 1, col("wanted"), lit(COPIES_PER_TASK))
    )
    batches = contents.filter("state = 'lacking'").withColumn("first", batch_start)
    if max_copies > COPIES_PER_TASK:
        batches = batches.repartition("content", "first")
    batch_end = least(col("first") + COPIES_PER_TASK - 1, col("wanted"))
    doc_key = substring(
        sha2(concat_ws(" ", lit(uuid.uuid4().hex), F.hex("content"), "copy"), 256),
        1,
        24,
    )
    copies = batches.withColumn("copy", explode(sequence("first", batch_end)))
    return copies.select(doc_key.alias("doc_key"), "doc_json", "ID")


def _content_counts_match(documents: DataFrame, contents: DataFrame) -> bool:
    """Return whether the document count equals the source row count for every content hash."""
    expected = contents.filter("state != 'gone'").select(
        "content", "ID", col("wanted").alias("balance")
    )
    combined = expected.union(documents.select(_content_hash(), "ID", lit(-1)))
    return (
        combined.groupBy("content", "ID")
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
        .isEmpty()
    )


def _add_to_quarantine(rejected: DataFrame, quarantine: PublishedDataset) -> None:
    quarantine.replace(
        rejected.union(quarantine.read()).distinct()
        if quarantine.is_finished()
        else rejected
    )
