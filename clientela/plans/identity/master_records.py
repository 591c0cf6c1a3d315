"""Build one master record per person by merging the customer export and its updates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from clientela.operators.columns import drop_incomplete, nan_as_null
from clientela.operators.components import connected_components
from clientela.operators.duplicates import set_singles_apart
from clientela.operators.grouping import Slices
from clientela.operators.joins import Lookup
from clientela.operators.near_duplicates import build_near_duplicate_edges
from clientela.schema import ANALYSED_COLUMNS, PROFILE_COLUMNS, UPDATE_ORDER
from clientela.sinks.published import PublishedDataset
from clientela.sources.tables import read_customers, read_updates
from clientela.workspace import new_folder_path, run_concurrently, staged

_ATTRIBUTES = [name for name in ANALYSED_COLUMNS if name != "id"]


def with_person_ids(records: DataFrame) -> DataFrame:
    """Add ``person_id``, the smallest id in each connected component of duplicate or near-duplicate complete records."""
    components = connected_components(
        build_near_duplicate_edges(
            drop_incomplete(records, ANALYSED_COLUMNS), "id", PROFILE_COLUMNS
        )
    )
    linked = Lookup.of(components.toDF("id", "person_id")).join_few(
        records, ["id"], "left"
    )
    return linked.withColumn("person_id", coalesce("person_id", "id"))


def build_master_records(records: DataFrame) -> DataFrame:
    """Select the latest non-null update per person and attribute, falling back to the most common exported value.

    ``records`` must have a ``person_id``. Rows from the export have a null ``update_id``.
    """
    person_slices = Slices.of(records, ["person_id"])
    votes = _count_value_votes(records.filter(isnull("update_id")), person_slices)
    id_counts = records.groupBy("person_id").agg(count_distinct("id").alias("n_ids"))
    candidates = records.unionByName(votes, allowMissingColumns=True).unionByName(
        id_counts, allowMissingColumns=True
    )
    # Nulls sort first, so updates take precedence over vote rows, and vote rows over exported rows.
    resolved_attributes = (
        _max_by_non_null(name, *UPDATE_ORDER, "votes", name) for name in _ATTRIBUTES
    )
    metadata_columns = F.max("n_ids").alias("n_ids"), F.max("changed_at").alias(
        "last_changed_at"
    )
    return person_slices.aggregate(candidates, *metadata_columns, *resolved_attributes)


def build_customer_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one merged record per person to ``master`` and the id-to-person mapping to ``person_ids``."""
    output = output or new_folder_path(spark, "master")
    updates = read_updates(spark, data_dir).select(*ANALYSED_COLUMNS, *UPDATE_ORDER)
    all_records = updates.unionByName(
        read_customers(spark, data_dir).select(*ANALYSED_COLUMNS),
        allowMissingColumns=True,
    )
    with staged(
        nan_as_null(with_person_ids(all_records.filter(isnotnull("id"))))
    ) as records:
        duplicates, singletons = set_singles_apart(records, ["person_id"])
        master_records = build_master_records(duplicates).unionByName(
            _as_master_records(singletons)
        )
        id_mapping = (
            duplicates.select("id", "person_id")
            .distinct()
            .union(singletons.select("id", "person_id"))
        )
        master = PublishedDataset(spark, f"{output}/master", master_records.schema)
        person_ids = PublishedDataset(spark, f"{output}/person_ids", id_mapping.schema)
        run_concurrently(
            spark,
            [
                partial(master.replace, master_records),
                partial(person_ids.replace, id_mapping),
            ],
        )
    return master.read()


def _as_master_records(singletons: DataFrame) -> DataFrame:
    """Project records to the master schema for persons with only one record, which need no conflict resolution."""
    metadata_columns = lit(1).alias("n_ids"), col("changed_at").alias("last_changed_at")
    return singletons.select("person_id", *metadata_columns, *_ATTRIBUTES)


def _count_value_votes(exported: DataFrame, person_slices: Slices) -> DataFrame:
    """Count distinct ids as ``votes`` per person and conflicting value. Each row's other attributes are null."""
    conflict_indices = (
        when(F.min(name) != F.max(name), index)
        for index, name in enumerate(_ATTRIBUTES)
    )
    conflicts = person_slices.aggregate(
        exported, array_compact(array(*conflict_indices)).alias("places")
    )
    conflict_lookup = Lookup.of(
        conflicts.select("person_id", explode("places").alias("place"))
    )
    masked_columns = (
        when(col("place") == index, col(name)).alias(name)
        for index, name in enumerate(_ATTRIBUTES)
    )
    conflicting_values = conflict_lookup.join_few(exported, ["person_id"]).select(
        "person_id", "id", *masked_columns
    )
    return conflicting_values.groupBy("person_id", *_ATTRIBUTES).agg(
        count_distinct("id").alias("votes")
    )


def _max_by_non_null(column: str, *order_by: str) -> Column:
    return max_by(column, when(isnotnull(column), struct(*order_by))).alias(column)
