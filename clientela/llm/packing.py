"""Bin-pack document pieces into training sequences, reducing padding without splitting pieces further."""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from clientela.llm.arrays import lengths_to_bounds, segment_ids
from clientela.llm.bin_completion import BinCompletion
from clientela.llm.rows import unpack_row
from clientela.llm.tasks import group_evenly, assign_group
from clientela.workspace import stage


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = 65_536,
    max_steps: int = 200_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Requires ``doc_id``, ``piece`` and ``length``.

    Pieces are hashed into groups of about ``group_pieces``. Each group is packed by a branch-and-bound search
    that is limited to ``max_steps`` and never does worse than best fit. The search only receives the lengths.
    Ties in length are broken by id, so the result is independent of partitioning.

    Rows with a null in a required column are dropped, and duplicate rows for a piece get the same assignment.
    Raises ``ValueError`` for lengths outside ``[1, capacity]``. Empty input gives empty output. Other columns pass
    through, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    keys = ["doc_id", "piece"]
    rows = stage(
        pieces.select(*keys, "length", struct("*").alias("row")).dropna(
            subset=[*keys, "length"]
        )
    )
    n_pieces, n_invalid = rows.agg(
        count("*"), count_if(~col("length").between(1, capacity))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )
    n_groups = max(1, math.ceil(n_pieces / group_pieces))

    def pack_group(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("length", *keys)])
        bins = BinCompletion(
            np.bincount(table["length"].to_numpy(), minlength=capacity + 1), max_steps
        ).solve()
        bin_sizes = np.fromiter(map(len, bins), np.int64)
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_ids = segment_ids(bin_sizes)
        starts = lengths_to_bounds(lengths)[:-1]
        order = np.argsort(lengths, kind="stable")
        offsets = starts - starts[lengths_to_bounds(bin_sizes)[bin_ids]]
        assignments = {
            "sequence_id": bin_ids[order] * n_groups + group_key[0].as_py(),
            "offset": offsets[order],
        }
        return pa.table(
            {name: table[name].cast(pa.int64()) for name in keys} | assignments
        )

    lengths = rows.groupBy(*keys).agg(F.max("length").alias("length"))
    groups = group_evenly(
        lengths.withColumn("group", assign_group(n_groups, *keys)), "group", n_groups
    )
    assignments = groups.applyInArrow(
        pack_group, "doc_id long, piece long, sequence_id long, offset long"
    )
    return unpack_row(
        rows.join(assignments, keys),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` per ``sequence_id``, and collect ``doc_ids`` and ``offsets`` for masking."""
    parts = sort_array(collect_set(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
