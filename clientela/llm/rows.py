"""Helpers for deduplicating by id, finding exact duplicates and passing full rows through joins as structs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint


@dataclass(frozen=True)
class UniqueRows:
    """Rows with unique, non-null ids, along with their count and total size."""

    rows: DataFrame
    n_rows: int
    size: int


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_column: str, size: Column | None = None
) -> UniqueRows:
    """Drop rows with a null id and keep the row with the greatest ``order_column`` value for each id.

    A narrow aggregation checks for duplicates first, so the full rows are shuffled only if there are any.
    """
    rows = df.filter(isnotnull(id_column))
    id_stats = rows.groupBy(id_column).agg(
        count("*").alias("n"), F.max(lit(0) if size is None else size).alias("s")
    )
    n_rows, max_rows_per_id, total_size = id_stats.agg(
        count("*"), F.max("n"), F.sum("s")
    ).first()
    if n_rows and max_rows_per_id > 1:
        top_row = max_by(
            struct("*"), struct(order_column, xxhash64(to_json(struct("*"))))
        )
        rows = rows.groupBy(id_column).agg(top_row.alias("chosen")).select("chosen.*")
    return UniqueRows(rows, n_rows, total_size or 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def find_exact_duplicates(df: DataFrame, id_column: str, content: Column) -> DataFrame:
    """Return each ``id`` whose non-null ``content`` also occurs under a smaller id, with the smallest as ``first_id``.

    Only digests are shuffled, and large duplicate groups are reduced by map-side aggregation.
    """
    digest = substring(unhex(sha2(content, 256)), 1, 16)
    digests = checkpoint(
        df.filter(content.isNotNull()).select(
            col(id_column).alias("id"), digest.alias("digest")
        )
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = join_lookup(digests, groups.drop("n"), ["digest"]).filter(
        "id != first_id"
    )
    return checkpoint(duplicates.select("id", "first_id"))


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` by id, nesting the columns of ``df`` in a ``row`` struct to avoid name collisions."""
    packed = df.select(
        col(id_column).cast("long").alias(id_column), struct("*").alias("row")
    )
    return join_lookup(packed, lookup_df, [id_column], how, hot_keys=False)


def unpack_row(df: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing or adding those given in ``overrides``."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in overrides.items()}
        ).values()
    )
