import random
import zlib
from collections import Counter, defaultdict

from clientela.llm import queries
from clientela.llm.sharding import shard_by_links
from clientela.sources.tables import read_table
from tests.llm.corpora import collect_by_id, with_conflicting_columns


def run_sharding(spark, sizes, edges, n_shards: int, **options):
    docs = with_conflicting_columns(
        spark.createDataFrame(list(sizes), "doc_id long, size long")
    )
    return collect_by_id(
        shard_by_links(
            docs,
            spark.createDataFrame(edges, "shard long, size long"),
            n_shards,
            **options
        )
    )


def get_shard_sizes(assignments) -> list[int]:
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments.values():
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(max(shard_sizes) + 1)]


def test_colocates_communities_and_balances_shards(spark):
    rng = random.Random(1)
    sizes = [rng.randrange(1, 100) for _ in range(1200)]
    edges = [
        (doc_id, doc_id // 20 * 20 + rng.randrange(20))
        for doc_id in range(1200)
        for _ in range(5)
    ]
    assignments = run_sharding(spark, enumerate(sizes), edges, 4, max_steps=8)
    assert (
        len(assignments) == 1200
        and max(get_shard_sizes(assignments)) <= 1.02 * sum(sizes) / 4 + 100
    )
    # Hash partitioning would cut about 75% of the edges.
    assert sum(
        assignments[src].shard != assignments[dst].shard for src, dst in edges
    ) < 0.15 * len(edges)


def test_splits_oversized_component_and_colocates_small_components(as_if_large):
    pairs = [(doc_id, doc_id + 1) for doc_id in range(1000, 1400, 2)]
    edges = pairs + [(doc_id, 0) for doc_id in range(1000)]
    assignments = run_sharding(
        as_if_large,
        ((doc_id, 10) for doc_id in range(3000)),
        edges,
        8,
        tolerance=0,
        max_steps=3,
    )
    assert get_shard_sizes(assignments) == [3750] * 8
    assert (
        sum(assignments[doc_id].shard == assignments[0].shard for doc_id in range(1000))
        > 250
    )
    assert sum(
        assignments[src].shard == assignments[dst].shard for src, dst in pairs
    ) > 0.9 * len(pairs)


def test_handles_duplicate_and_invalid_rows_and_edges(spark):
    sizes = [(1, 5), (1, 5), (2, 5), (3, 5), (4, 5), (5, None), (6, -3), (None, 9)]
    assignments = run_sharding(
        spark, sizes, [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (5, 77)], 2
    )
    assert sorted(assignments) == [1, 2, 3, 4, 5, 6] and get_shard_sizes(
        assignments
    ) == [10, 10]
    assert assignments[1].shard == assignments[2].shard


def test_empty_input_returns_no_rows(spark):
    assert run_sharding(spark, [], [], 3) == {}


def test_shards_sample_documents(spark, sample_dir):
    assignments = collect_by_id(queries.document_shards(spark, sample_dir))
    shards_by_text = defaultdict(set)
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert assignments[doc.doc_id][1:4] == (
            len(doc.text.encode()) + 1,
            zlib.crc32(doc.text.encode()),
            "bytes",
        )
        shards_by_text[doc.text].add(assignments[doc.doc_id].shard)
    shard_sizes = get_shard_sizes(assignments)
    max_doc_size = max(row.size for row in assignments.values())
    assert len(shard_sizes) == 8 and all(
        abs(size - sum(shard_sizes) / 8) <= max_doc_size for size in shard_sizes
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
