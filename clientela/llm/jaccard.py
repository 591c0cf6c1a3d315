"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations.

Each shingle is a token. When all sets are sorted by ascending token frequency, two similar sets must share a
token in their prefixes. This filter is weak when the prefix is boilerplate, so frequent tokens are indexed only in
combinations of two or three, and the prefix is extended until similar sets must share a whole combination.
This is the k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text" (2016).

Candidate pairs are never materialized as rows. Sets are partitioned into blocks of bounded size, and each pair of
blocks that shares a signature forms a tile. Each tile verifies its candidates and emits link counts and a
spanning forest.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from clientela.llm.arrays import (
    from_binary,
    segment_ids,
    concat_ranges,
    run_starts,
    slice_batches,
)
from clientela.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    assign_components,
    select_representatives,
)
from clientela.llm.rows import (
    find_exact_duplicates,
    select_id_and_text,
    deduplicate_by_id,
    join_by_id,
)
from clientela.llm.shared_keys import SharedKeys, map_with_shared_keys
from clientela.llm.words import Words
from clientela.operators.components import connected_components
from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint

# Approximate maximum number of tokens per block, unless a single set is larger.
BLOCK_TOKENS = 1 << 19

_MATRIX_CELLS = 1 << 21
_HUB_TYPE = pa.struct(dict.fromkeys(("token", "n_blocks"), pa.int64()))
_SETS_SCHEMA = pa.schema(
    dict.fromkeys(("id", "n_copies", "n_shingles"), pa.int64())
    | {"hubs": pa.list_(_HUB_TYPE), "tokens": pa.binary(), "signatures": pa.binary()}
)
_SETS_DDL = """id long, n_copies long, n_shingles long,
    hubs array<struct<token:long,n_blocks:long>>, tokens binary, signatures binary"""


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    class_limits: Sequence[int] = (16, 4096),
    block_sets: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

    Returns ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``n_links`` per ``doc_id``.

    Two documents are linked when their similarity is at least ``threshold``. Text is split on ASCII whitespace
    and only A-Z is lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a null or
    blank text has no shingles and is never linked. Long texts are not truncated. Null ids are dropped,
    duplicate ids count once, and empty input returns no rows.

    Tokens that occur at most ``class_limits[k - 1]`` times are indexed in combinations of ``k``, and more
    frequent tokens use the next size up. Neither ``class_limits`` nor ``block_sets`` affects the result.

    Exact duplicates take linear time. Counting links in a cluster of near-duplicates is quadratic, and is
    distributed across tiles. Setting ``count_links=False`` omits ``n_links`` and makes such clusters cheap too:
    a first pass within blocks connects most of each cluster, and connected documents are not compared again.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    scheme = PrefixFilter(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        tuple(class_limits),
        block_sets,
    )
    corpus = deduplicate_by_id(
        select_id_and_text(docs), "doc_id", "text", octet_length("text")
    )
    duplicates = find_exact_duplicates(
        corpus.rows.filter(col("text").rlike(r"[^\x20\x09-\x0D]")),
        "doc_id",
        col("text"),
    )
    texts = select_representatives(
        corpus.rows.withColumnRenamed("doc_id", "id"), duplicates
    ).withColumnRenamed("id", "doc_id")
    sets = checkpoint(
        map_with_shared_keys(texts, corpus.size, scheme.tokens, scheme.sets, _SETS_DDL)
    )
    tallies = (_tally_all_links if count_links else _tally_connecting_links)(
        sets.filter(isnotnull("hubs")), scheme
    )
    components = assign_components(
        sets.select("id", "n_copies", "n_shingles"), duplicates, tallies
    )
    result = components.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop all but the lowest-id document in each :func:`jaccard_join` component, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text").rows
    duplicates = jaccard_join(docs, shingle_words, threshold, count_links=False).filter(
        "doc_id != component_id"
    )
    return join_by_id(docs, duplicates.select("doc_id"), "doc_id", "left_anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter parameters and the executor-side steps that use them."""

    shingle_words: int
    threshold: Fraction
    class_limits: tuple[int, ...]
    block_sets: int

    def tokens(self, docs: pa.Table) -> dict[str, np.ndarray]:
        return {"key": Words.of(docs["text"]).shingles(self.shingle_words)[0]}

    def sets(self, docs: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        """Return each shingle set's size, plus its tokens and signatures if it shares enough tokens to have a link."""
        shingles, bounds = Words.of(docs["text"]).shingles(self.shingle_words)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct_idx = run_starts(shingles, segment_ids(np.diff(bounds)))
        shingles = shingles[distinct_idx]
        bounds = np.searchsorted(distinct_idx, bounds)
        positions, key_stats = shared_keys.find(shingles)
        doc_stats = zip(
            docs["doc_id"].to_pylist(),
            docs["n_copies"].to_pylist(),
            np.diff(bounds).tolist(),
        )
        rows = []
        for (doc_id, n_copies, size), (start, end) in zip(
            doc_stats, pairwise(np.searchsorted(positions, bounds))
        ):
            row = {"id": doc_id, "n_copies": n_copies, "n_shingles": size}
            if size and end - start >= self._least_overlap(size):
                tokens = shingles[positions[start:end]]
                counts = key_stats["n"][start:end]
                row["hubs"] = self._hubs(tokens, counts)
                row |= {
                    "tokens": tokens.tobytes(),
                    "signatures": self.signatures(tokens, counts, size).tobytes(),
                }
            rows.append(row)
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute the prefix signatures of a set of ``size`` tokens.

        ``tokens`` holds the set's shared tokens and ``counts`` their frequencies. All its other tokens occur once.

        Each frequency class is hash-partitioned into groups, and combinations stay within a group, which keeps
        their number linear in the set size. Another set that shares no ``k`` tokens of a group is missing all but
        at most ``k - 1`` of them. The prefix ends once such a set would be missing more than the threshold allows.
        The number of groups depends on the log2 size of the smaller set in a pair, so signatures are generated
        for every feasible value.
        """
        order = np.lexsort((tokens, counts))
        tokens = tokens[order]
        freq_classes = np.searchsorted(self.class_limits, counts[order])
        min_overlap = self._least_overlap(size)
        slack_per_group = math.comb(len(self.class_limits) + 1, 2)
        groups_per_token = min(
            1 - self.threshold, self.threshold / (slack_per_group + 1)
        )
        signatures = []
        for log2_size in range(min_overlap.bit_length() - 1, size.bit_length()):
            if n_groups := int(groups_per_token * 2**log2_size):
                arity = freq_classes + 1
                group_ids = freq_classes * n_groups + (tokens % n_groups).astype(
                    np.int64
                )
            else:
                arity = np.ones_like(freq_classes)
                group_ids = freq_classes
            min_missing = np.cumsum(_rank_in_group(group_ids) >= arity - 1)
            prefix_len = np.searchsorted(min_missing, len(tokens) - min_overlap + 1) + 1
            signatures += _combination_sums(
                tokens[:prefix_len], group_ids[:prefix_len], arity[:prefix_len]
            )
        return np.unique(np.concatenate(signatures))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Tally links between sets in a tile's two blocks that share a signature and meet the threshold."""
        block_ids = tile["block"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        candidates = (
            _intersection_sizes(
                tile["signatures"].take(left), tile["signatures"].take(right)
            )
            > 0
        )
        rows, columns = np.nonzero(
            np.triu(candidates, 1) if low == high else candidates
        )
        tally = LinkTally(tile["id"].to_numpy(), tile["n_copies"].to_numpy())
        if len(rows):
            left_idx, right_idx = left[rows], right[columns]
            intersection = _intersection_sizes(
                tile["tokens"].take(left), tile["tokens"].take(right)
            )[rows, columns]
            union = sizes[left_idx] + sizes[right_idx] - intersection
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            tally.add(left_idx[is_match], right_idx[is_match])
        return tally.table()

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _hubs(self, tokens: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
        """Return up to two blocking keys (hubs), each with the number of blocks needed for the sets that contain it.

        The keys are the smallest token hashes with a frequency close to the set's median, so near-duplicates
        usually share them. Each key buckets the set size at different boundaries, so that sets of nearly equal
        size agree on at least one.
        """
        median_count = np.sort(counts)[len(counts) // 2]
        hub_idx = np.flatnonzero(
            (2 * counts >= median_count) & (counts <= 2 * median_count)
        )
        sizes = len(tokens), len(tokens) * 3 // 2
        sets_per_block = (
            max(1, min(self.block_sets, BLOCK_TOKENS >> size.bit_length()))
            for size in sizes
        )
        return [
            (int(tokens[i] >> 1), math.ceil(counts[i] / n_sets))
            for i, n_sets in zip(hub_idx, sets_per_block)
        ]


def _tally_all_links(indexed: DataFrame, scheme: PrefixFilter) -> DataFrame:
    """Return tallies that count every link exactly once."""
    blocked = indexed.withColumns(
        {"block": _block(col("hubs")[0]), "family": col("id"), "crowd": lit(None)}
    )
    return _verified(
        blocked.withColumn("other", col("block")).unionByName(
            _route_to_candidate_blocks(blocked)
        ),
        scheme,
    )


def _tally_connecting_links(indexed: DataFrame, scheme: PrefixFilter) -> DataFrame:
    """Return tallies for a subset of links that yields the same connected components as the full set.

    Each set is first compared within the blocks of both its blocking keys. These blocks overlap, which connects
    even a very large cluster (``family``). A cluster of at least ``block_sets`` sets (``crowd``) then gets
    dedicated blocks, which only need to be compared with sets outside the cluster.
    """
    initial_blocks = indexed.withColumn(
        "block", explode(transform("hubs", _block))
    ).withColumn("other", col("block"))
    clusters = connected_components(
        _verified(initial_blocks, scheme).select("id", "reaches")
    ).toDF("id", "family")
    large_clusters = (
        clusters.groupBy("family").count().filter(col("count") >= scheme.block_sets)
    )
    labels = join_lookup(
        clusters,
        large_clusters.select("family", col("family").alias("crowd")),
        ["family"],
        "left",
    )
    blocked = join_lookup(indexed, labels, ["id"], "left", hot_keys=False).withColumns(
        {
            "family": coalesce("family", "id"),
            "block": xxhash64(_block(col("hubs")[0]), "crowd"),
        }
    )
    return _verified(_route_to_candidate_blocks(blocked), scheme).union(
        clusters.select("id", lit(0), "family")
    )


def _block(hub: Column) -> Column:
    return xxhash64(hub, pmod(xxhash64(hub, "id"), hub["n_blocks"]))


def _route_to_candidate_blocks(blocked: DataFrame) -> DataFrame:
    """Replicate each set once per ``other`` block that shares a signature, unless both are in one ``family`` or ``crowd``.

    All blocks of a large cluster (``crowd``) share one ``party`` key, and every other block has its own. Candidate
    blocks are listed once per key, so an external set that shares a signature with a large cluster costs work
    that is linear rather than quadratic in the cluster size.
    """
    source = struct("block", coalesce("crowd", "block").alias("party")).alias("home")
    signatures = blocked.select("id", "family", source, "signatures")
    postings = signatures.mapInArrow(
        _build_postings,
        "id long, family long, home struct<block:long,party:long>, signature long",
    )
    # Use a two-level inverted index so that no posting list is longer than a block.
    block_postings = postings.groupBy("signature", "home").agg(
        collect_list("id").alias("ids")
    )
    own_blocks = F.filter("homes", lambda source: source["party"] == col("party"))
    other_blocks = F.filter("homes", lambda source: source["party"] != col("party"))[
        "block"
    ]
    candidate_blocks = (
        postings.groupBy("signature")
        .agg(
            sort_array(collect_set("home")).alias("homes"),
            (F.min("family") < F.max("family")).alias("mixed"),
        )
        .filter(col("mixed") & (array_min("homes.party") < array_max("homes.party")))
        .select(
            "signature", "homes", explode(array_distinct("homes.party")).alias("party")
        )
        .select("signature", own_blocks.alias("own"), other_blocks.alias("others"))
        .select("signature", explode("own").alias("home"), "others")
    )
    target_blocks_by_id = (
        block_postings.join(candidate_blocks, ["signature", "home"])
        .select(explode("ids").alias("id"), "others")
        .groupBy("id")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
    )
    routed = join_lookup(blocked, target_blocks_by_id, ["id"], hot_keys=False)
    return routed.withColumn("other", explode("others")).drop("others")


def _verified(meeting: DataFrame, scheme: PrefixFilter) -> DataFrame:
    """Group sets into one tile per unordered (``block``, ``other``) pair and verify each tile's candidates."""
    tile_keys = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    tiles = meeting.select(
        "id", "n_copies", "n_shingles", "tokens", "signatures", "block", *tile_keys
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: scheme.verify(tile), TALLY_SCHEMA
    )


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "signatures", 1 << 20):
        signatures, bounds = from_binary(batch["signatures"], np.int64)
        exploded = batch.drop_columns("signatures").take(segment_ids(np.diff(bounds)))
        yield exploded.append_column("signature", pa.array(signatures))


def _rank_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each item's zero-based rank within its group, in input order."""
    order = np.argsort(group_ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return rank


def _combination_sums(
    tokens: np.ndarray, group_ids: np.ndarray, arity: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the sums of all combinations of ``arity`` tokens within each group."""
    order = np.argsort(group_ids)
    tokens = tokens[order]
    group_ids = group_ids[order]
    arity = arity[order]
    last_idx = np.arange(len(tokens))
    n_following = np.searchsorted(group_ids, group_ids, "right") - last_idx - 1
    sums = tokens
    for size in range(1, arity.max() + 1):
        is_complete = arity[last_idx] == size
        yield sums[is_complete]
        sums = sums[~is_complete]
        last_idx = last_idx[~is_complete]
        sums = np.repeat(sums, n_following[last_idx])
        last_idx = concat_ranges(last_idx + 1, n_following[last_idx])
        sums += tokens[last_idx]


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes for two arrays of packed sets by multiplying their incidence matrices."""
    decoded = [from_binary(side, np.int64) for side in (left, right)]
    common = pc.unique(
        pc.filter(decoded[0][0], pc.is_in(decoded[0][0], pa.array(decoded[1][0])))
    )
    coords = [
        (
            segment_ids(np.diff(bounds)),
            pc.index_in(items, common).fill_null(-1).to_numpy(),
        )
        for items, bounds in decoded
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, min(len(common), _MATRIX_CELLS // max(overlaps.shape)))
    for start in range(0, len(common), chunk_size):
        incidence = [
            np.zeros((n_rows, chunk_size), np.float32) for n_rows in overlaps.shape
        ]
        for matrix, (rows, columns) in zip(incidence, coords):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[0] @ incidence[1].T).astype(np.int64)
    return overlaps
