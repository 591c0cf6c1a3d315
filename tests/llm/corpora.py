"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id n row block tokens score shard size length found probability kept chosen digest _salt a.b".split()


def random_words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [random_words(rng, 1), [edited[pos], *random_words(rng, 1)], []]
        )
    return edited


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_df(spark, list(enumerate(texts)))


def make_docs_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, asserting that its ids are unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(tokens: Sequence, size: int) -> set[tuple]:
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def make_edge_case_texts(seed: int, count: int) -> list[str | None]:
    """Generate texts that mix whitespace variants with contractions, special tokens and rare characters."""
    rng = random.Random(seed)
    spaces = [
        " ",
        " ",
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        "\x1f",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "▁",
    ]
    tokens = [
        "the",
        "Word",
        "'s",
        "'",
        "ll",
        "42",
        ";",
        "<s>",
        "</s>",
        "<|endoftext|>",
        "<",
        "é",
        "漢字",
        "😀",
        "\x00",
    ]
    return [None, "", " ", "\n"] + [
        "".join(rng.choices(spaces + tokens, k=rng.randrange(40))) for _ in range(count)
    ]
