"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. Compact windows assign several LSH signatures to every passage. Each signature combines one band of MinHash
   values over the passage's word shingles.
2. Each passage is paired with the first passage in the corpus that has the same signature, so the number of
   candidate pairs is linear rather than quadratic in the number of occurrences.
3. Candidates are joined to their sources, with the join salted by signature frequency, and verified by Jaccard
   similarity.
4. The first occurrence of a signature may fall below the similarity threshold. All occurrences that are not exact
   copies of it are regrouped by signature, and passages not yet fully matched are searched against all earlier ones.
   Occurrences of a frequent signature are split into blocks, and each pair of blocks is compared in one tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clientela.functions.binding import evaluate_once
from clientela.llm.arrays import (
    lengths_to_bounds,
    coverage,
    from_binary,
    mix64,
    segment_ids,
    concat_ranges,
    run_starts,
    slice_batches,
    to_binary,
    true_runs,
)
from clientela.llm.compact_windows import (
    Windows,
    build_compact_windows,
    intersect_windows,
)
from clientela.llm.passage_search import CandidateWindows, PassageSearch
from clientela.llm.rows import (
    select_id_and_text,
    deduplicate_by_id,
    join_by_id,
    unpack_row,
)
from clientela.llm.shared_keys import Columns, SharedKeys, map_with_shared_keys
from clientela.llm.tasks import (
    choose_group_count,
    group_evenly,
    assign_group,
    use_small_batches,
)
from clientela.llm.words import Words
from clientela.operators.joins import Lookup
from clientela.workspace import checkpoint, stage

# Shingles per source chunk sent to verification. Each chunk is extended by one passage width on both sides.
CHUNK_SIZE = 256

# Target number of candidate passages per salt. A source chunk is replicated once per salt.
PASSAGES_PER_SALT = 256

# Approximate maximum number of occurrences of one signature per block. A tile contains up to two blocks.
HOLDERS_PER_BLOCK = 4096

_VERIFY_BATCH_BYTES = 1 << 20
_SEARCH_BATCH_SIZE = 8192
_WINDOW_DTYPE = np.dtype(
    [
        ("signature", np.int64),
        ("first", np.int32),
        ("last", np.int32),
        ("anchor", np.int32),
    ]
)
_EXCERPTS_DDL = """source_id long, chunk long, salt long,
    doc_id long, start long, source_start long, tokens binary, windows binary"""
_REPEATS_DDL = "doc_id long, start long, end long, source_id long"
_MATCHES_DDL = f"{_REPEATS_DDL}, signature long, anchor long, tokens binary, matched binary, similar binary"
_CLEANED_TEXT_DDL = "text string, removed_words long, spans array<struct<start_word:long,end_word:long,source_id:long>>"
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start_word", "end_word", "source_id"), pa.int64())
)
_CLEANED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "removed_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 4,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add the columns ``removed_words`` and ``spans``.

    A passage of ``min_words`` words is a duplicate if its shingles have a Jaccard similarity of at least
    ``threshold`` with a passage in a document with a smaller ``doc_id``; the first occurrence is kept. Exact
    duplicates, ignoring whitespace and ASCII case, are always found. An isolated passage with similarity ``s``
    becomes a candidate with probability ``1 - (1 - s ** hashes_per_band) ** bands`` (0.94 at the default threshold),
    regardless of how many other documents contain part of it. Leading and trailing words missing from its sources
    are kept, and the whole passage is kept if the trimmed match is shorter than ``min_words``. Each span records the
    removed word range ``[start_word, end_word)`` and the ``source_id`` of a document containing its first word.

    Null, empty and short texts are unchanged, as are passages repeated only within one document. A fully duplicated
    text becomes empty. Long texts are never truncated. Rows with null ids are dropped, duplicate ids produce one
    row, and empty input produces no rows. Other columns are preserved, but existing ``removed_words`` and ``spans``
    columns are overwritten.
    """
    if (
        not 0 < threshold <= 1
        or not 1 <= shingle_words <= min_words
        or min(bands, hashes_per_band) < 1
    ):
        raise ValueError(
            "need 0 < threshold <= 1, 1 <= shingle_words <= min_words and at least one hash function"
        )
    use_small_batches(docs.sparkSession)
    finder = PassageFinder(min_words, shingle_words, threshold, bands, hashes_per_band)
    corpus = deduplicate_by_id(docs, "doc_id", "text", octet_length("text"))
    repeats = _find_repeats(select_id_and_text(corpus.rows), corpus.size, finder)
    distinct_spans = collect_set(array("start", "end", "source_id"))
    spans_by_doc = repeats.groupBy("doc_id").agg(flatten(distinct_spans).alias("found"))

    @arrow_udf(_CLEANED_TEXT_DDL)
    def remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(texts, found.to_pylist())
        results = [
            spans and finder.cut(text.as_py(), np.reshape(spans, (-1, 3)))
            for text, spans in pairs
        ]
        return pa.array(results, _CLEANED_TEXT_TYPE)

    joined = join_by_id(corpus.rows, spans_by_doc, "doc_id", "left")
    text_to_clean = when(isnotnull("found"), col("row.text").cast("binary"))
    joined = joined.withColumn(
        "cut", evaluate_once(remove_spans(text_to_clean, "found"))
    )
    defaults = {"text": col("row.text"), "removed_words": lit(0), "spans": array()}
    return unpack_row(
        joined,
        **{
            name: coalesce(f"cut.{name}", default) for name, default in defaults.items()
        },
    )


@dataclass(frozen=True)
class PassageFinder:
    """Executor-side deduplication steps. Positions are shingle offsets, equal to the offset of the first word."""

    min_words: int
    shingle_words: int
    threshold: float
    bands: int
    hashes_per_band: int

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def signatures(self, docs: pa.Table) -> Columns:
        """Return every signature in a block of documents, with its document id and anchor position."""
        _, bounds, windows = self._windows(docs)
        doc_idx = np.searchsorted(bounds, windows.anchor, "right") - 1
        locations = {
            "doc_id": docs["doc_id"].to_numpy()[doc_idx],
            "position": windows.anchor - bounds[doc_idx],
        }
        return {"key": windows.signature} | locations

    def excerpts(self, docs: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        """Build both sides of the verification join: candidates, and source chunks with a null ``doc_id``.

        A hit is a window whose signature is shared. Its ``to_source`` offset maps a position in this block to the
        source position at the same offset from the anchor. A hit is flagged ``crowded`` if its signature has more
        than two occurrences.
        """
        tokens, bounds, windows = self._windows(docs)
        rows, key_stats = shared_keys.find(windows.signature)
        first, last, anchor, signature = windows.take(rows)
        doc_idx = np.searchsorted(bounds, anchor, "right") - 1
        hits = {
            "doc_id": docs["doc_id"].to_numpy()[doc_idx],
            "doc_start": bounds[doc_idx],
            "doc_end": bounds[doc_idx + 1],
            "first": first,
            "last": last,
            "anchor": anchor,
            "signature": signature.view(np.int64),
            "crowded": (key_stats["n"] > 2) | key_stats["again"],
            "content": _hash_spans(tokens, first, last + self.width)
            + signature
            + (anchor - first).astype(np.uint64),
            "source_id": key_stats["doc_id"],
            "chunk": key_stats["position"].astype(np.int64) // CHUNK_SIZE,
            "to_source": key_stats["position"] - anchor,
            "n_salts": -(-key_stats["n"] // PASSAGES_PER_SALT),
        }
        hits = np.rec.fromarrays(list(hits.values()), names=list(hits))
        is_source = (hits.source_id == hits.doc_id) & (
            hits.to_source == -hits.doc_start
        )
        tokens = tokens.astype(np.uint32)
        join_sides = self._candidates(tokens, hits[~is_source]), self._sources(
            tokens, hits[is_source]
        )
        return pa.concat_tables(map(pa.table, join_sides), promote_options="default")

    def verify(self, pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each candidate passage with the source passage at the same offset from the anchor.

        Yields the verified word spans with their ``source_id``, trimmed to shingles present in the source.
        Also yields each ``crowded`` window that differs from its source as input for :meth:`search`, with its
        ``signature``, a ``matched`` mask over its shingles and a ``similar`` mask over its passages.
        """
        for batch in slice_batches(pairs, "source_tokens", _VERIFY_BATCH_BYTES):
            tokens, bounds = from_binary(batch["tokens"], np.uint32)
            token_row = segment_ids(np.diff(bounds))
            position = np.arange(len(tokens))
            chunks, chunk_bounds = from_binary(batch["source_tokens"], np.uint32)
            source_pos = (
                position
                + (batch["shift"].to_numpy() + chunk_bounds[:-1] - bounds[:-1])[
                    token_row
                ]
            )
            in_chunk = (source_pos >= chunk_bounds[token_row]) & (
                source_pos < chunk_bounds[token_row + 1]
            )
            candidate, source = _encode_occurrences(
                tokens, position
            ), _encode_occurrences(chunks[source_pos[in_chunk]], position[in_chunk])
            n_candidate, n_source, n_union = (
                _distinct_per_passage(occurrences, self.width, len(tokens))
                for occurrences in (
                    candidate,
                    source,
                    np.sort(np.concatenate([candidate, source])),
                )
            )
            is_full_passage = position + self.width <= bounds[token_row + 1]
            is_similar = (n_candidate + n_source - n_union) / n_union >= self.threshold
            is_similar &= in_chunk & np.roll(in_chunk, 1 - self.width)
            doc_id = batch["doc_id"].to_numpy()
            word_offset = batch["start"].to_numpy() - bounds[:-1]

            verified = np.flatnonzero(is_full_passage & is_similar)
            runs = run_starts(verified - np.arange(len(verified)), token_row[verified])
            matched = _matching_positions(candidate, source, self.width)
            first = matched[np.searchsorted(matched, verified[runs])]
            last = matched[
                np.searchsorted(
                    matched, np.maximum.reduceat(verified, runs) + self.width
                )
                - 1
            ]
            rows = token_row[first]
            start = first + word_offset[rows]
            end = last + word_offset[rows] + self.shingle_words
            yield _build_match_batch(
                doc_id[rows], start, end, source_id=batch["source_id"].to_numpy()[rows]
            )

            windows, window_bounds = from_binary(batch["windows"], _WINDOW_DTYPE)
            rows = segment_ids(np.diff(window_bounds))
            first = bounds[rows] + windows["first"]
            end = bounds[rows] + windows["last"] + self.width
            cum_mismatches = lengths_to_bounds(
                ~in_chunk | (tokens != chunks.take(source_pos, mode="clip"))
            )
            differs = cum_mismatches[end] > cum_mismatches[first]
            windows, rows, first, length = (
                windows[differs],
                rows[differs],
                first[differs],
                (end - first)[differs],
            )
            start = first + word_offset[rows]
            token_idx = concat_ranges(first, length)
            n_passages = length - self.width + 1
            yield _build_match_batch(
                doc_id[rows],
                start,
                start + length + self.shingle_words - 1,
                signature=windows["signature"].copy(),
                anchor=(windows["anchor"] - windows["first"]).astype(np.int64),
                tokens=to_binary(tokens[token_idx], lengths_to_bounds(length)),
                matched=to_binary(
                    np.bincount(matched, minlength=len(tokens))[token_idx] > 0,
                    lengths_to_bounds(length),
                ),
                similar=to_binary(
                    is_similar[concat_ranges(first, n_passages)],
                    lengths_to_bounds(n_passages),
                ),
            )

    def search(self, candidates: pa.Table) -> pa.Table:
        """Find spans that duplicate an earlier candidate in the same ``tile``, beyond those found by :meth:`verify`."""
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("tile", "doc_id", "start")]
        )
        tile, doc_id, start, anchor = (
            candidates[name].to_numpy()
            for name in ("tile", "doc_id", "start", "anchor")
        )
        tokens, bounds = from_binary(candidates["tokens"], np.uint32)
        n_distinct = _distinct_per_passage(
            _encode_occurrences(tokens, np.arange(len(tokens))), self.width, len(tokens)
        )
        windows = CandidateWindows(
            tile, doc_id, bounds[:-1] + anchor, bounds, tokens, n_distinct
        )
        search = PassageSearch(windows, self.width, self.threshold)
        verified = search.passages[from_binary(candidates["similar"], bool)[0]]
        matched = np.flatnonzero(from_binary(candidates["matched"], bool)[0])
        begin, end = np.searchsorted(matched, [verified, verified + self.width])
        search.note(verified, matched[begin], matched[end - 1])
        first, last, source_rows = search.stretches()
        rows = search.window[first]
        word_offset = start - bounds[:-1]
        start = first + word_offset[rows]
        end = last + word_offset[rows] + self.shingle_words
        return pa.table(
            {
                "doc_id": doc_id[rows],
                "start": start,
                "end": end,
                "source_id": doc_id[source_rows],
            }
        )

    def cut(self, text: bytes, found: np.ndarray) -> dict | None:
        """Remove passages covered by the ``found`` (start, end, source_id) spans, and their copies within ``text``."""
        words = Words.of(pa.array([text], pa.large_binary()))
        n_words = len(words.starts)
        source_by_word = np.zeros(n_words, np.int64)
        for start, end, source_id in found[np.argsort(found[:, 2])[::-1]]:
            source_by_word[start:end] = source_id
        cum_covered = lengths_to_bounds(coverage(found[:, 0], found[:, 1], n_words) > 0)
        repeated = np.flatnonzero(
            cum_covered[self.min_words :] - cum_covered[: -self.min_words]
            == self.min_words
        )
        if not len(repeated):
            return None
        passages = np.arange(n_words - self.min_words + 1)
        hashes = _hash_spans(
            words.shingles(self.shingle_words)[0], passages, passages + self.width
        )
        repeated = repeated[np.argsort(hashes[repeated])]
        match_idx = repeated[
            np.minimum(np.searchsorted(hashes[repeated], hashes), len(repeated) - 1)
        ]
        removed = passages[hashes[match_idx] == hashes]
        starts, ends = true_runs(
            coverage(removed, removed + self.min_words, n_words) > 0
        )
        offsets = np.append(words.starts - 1, len(text))
        cleaned = b"".join(
            text[start:end]
            for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
        )
        return {
            "text": (cleaned.rstrip() if ends[-1] == n_words else cleaned).decode(
                errors="replace"
            ),
            "removed_words": int((ends - starts).sum()),
            "spans": list(
                zip(
                    starts.tolist(),
                    ends.tolist(),
                    source_by_word[match_idx[starts]].tolist(),
                )
            ),
        }

    def _sources(self, tokens: np.ndarray, hits: np.recarray) -> dict:
        """Build the chunks containing the first occurrence of a shared signature, replicated once per salt."""
        hits, group_starts = _group_hits(hits, "doc_id", "chunk")
        n_salts = np.maximum.reduceat(hits.n_salts, group_starts)
        first_hits = hits[np.repeat(group_starts, n_salts)]
        start = first_hits.doc_start + np.maximum(
            first_hits.chunk * CHUNK_SIZE - self.width, 0
        )
        end = np.minimum(
            first_hits.doc_start + (first_hits.chunk + 1) * CHUNK_SIZE + self.width,
            first_hits.doc_end,
        )
        return {
            "source_id": first_hits.source_id,
            "chunk": first_hits.chunk,
            "salt": concat_ranges(np.zeros_like(n_salts), n_salts),
            "source_start": start - first_hits.doc_start,
            "tokens": to_binary(
                tokens[concat_ranges(start, end - start)],
                lengths_to_bounds(end - start),
            ),
        }

    def _candidates(self, tokens: np.ndarray, hits: np.recarray) -> dict:
        """Build one candidate span per document, source chunk and offset, with its ``crowded`` hits as ``windows``."""
        # Content repeated within a document is verified only once; `cut` removes every copy.
        hits, group_starts = _group_hits(hits, "doc_id", "content")
        # Neighbouring windows overlap, so they compress well when stored contiguously.
        sorted_hits, _ = _group_hits(hits[group_starts], "first")
        hits, group_starts = _group_hits(
            sorted_hits, "doc_id", "source_id", "chunk", "to_source"
        )
        first_hits = hits[group_starts]
        start = np.minimum.reduceat(hits.first, group_starts)
        length = np.maximum.reduceat(hits.last, group_starts) + self.width - start
        frequent_hits = hits[hits.crowded]
        rows = segment_ids(np.diff(group_starts, append=len(hits)))[hits.crowded]
        offsets = (
            frequent_hits[name] - start[rows] for name in ("first", "last", "anchor")
        )
        windows = np.rec.fromarrays(
            [frequent_hits.signature, *offsets], dtype=_WINDOW_DTYPE
        )
        return {
            "source_id": first_hits.source_id,
            "chunk": first_hits.chunk,
            "salt": mix64(first_hits.doc_id.astype(np.uint64)).view(np.int64)
            % np.maximum.reduceat(hits.n_salts, group_starts),
            "doc_id": first_hits.doc_id,
            "start": start - first_hits.doc_start,
            "source_start": start + first_hits.to_source,
            "tokens": to_binary(
                tokens[concat_ranges(start, length)], lengths_to_bounds(length)
            ),
            "windows": to_binary(
                windows,
                lengths_to_bounds(np.bincount(rows, minlength=len(group_starts))),
            ),
        }

    def _windows(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray, Windows]:
        """Return a block's shingles, its document boundaries, and the concatenated windows of all bands."""
        tokens, bounds = Words.of(docs["text"]).shingles(self.shingle_words)
        seeds = np.arange(self.bands * self.hashes_per_band).reshape(self.bands, -1)
        bands = [
            intersect_windows(
                [
                    build_compact_windows(tokens, bounds, self.width, seed)
                    for seed in band
                ]
            )
            for band in seeds
        ]
        return tokens, bounds, Windows(*map(np.concatenate, zip(*bands)))


def _find_repeats(texts: DataFrame, n_bytes: int, finder: PassageFinder) -> DataFrame:
    """Find the word spans ``[start, end)`` in ``doc_id`` that duplicate text in ``source_id``. Spans may overlap."""
    excerpts = checkpoint(
        map_with_shared_keys(
            texts,
            n_bytes,
            finder.signatures,
            finder.excerpts,
            _EXCERPTS_DDL,
            with_places=True,
        )
    )
    join_keys = ["source_id", "chunk", "salt"]
    sources = excerpts.filter(isnull("doc_id")).select(
        *join_keys,
        col("source_start").alias("chunk_start"),
        col("tokens").alias("source_tokens"),
    )
    pairs = excerpts.filter(isnotnull("doc_id")).join(sources.hint("merge"), join_keys)
    pairs = pairs.withColumn("shift", col("source_start") - col("chunk_start"))
    matches = stage(
        pairs.mapInArrow(lambda batches: finder.verify(batches), _MATCHES_DDL)
    )

    verified = matches.filter("source_id < doc_id").select(
        "doc_id", "start", "end", "source_id"
    )
    return verified.unionByName(
        _find_repeats_by_signature(matches.filter(isnotnull("signature")), finder)
    )


def _find_repeats_by_signature(
    candidates: DataFrame, finder: PassageFinder
) -> DataFrame:
    """Find duplicate spans among candidates with the same signature. Every such pair shares at least one tile."""
    signature_stats = candidates.groupBy("signature").agg(
        count("*").alias("n"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    n_blocks = ceil(col("n") / HOLDERS_PER_BLOCK).alias("n_blocks")
    lookup = Lookup.of(
        signature_stats.filter("shared").select("signature", "n", n_blocks)
    )
    n_replicas = lookup.table.agg(F.sum(col("n") * col("n_blocks"))).first()[0] or 0
    n_groups = choose_group_count(
        candidates.sparkSession, n_replicas, _SEARCH_BATCH_SIZE
    )

    replicas = lookup.join(candidates, ["signature"]).withColumn(
        "other", explode(sequence(lit(1), "n_blocks"))
    )
    block = pmod(xxhash64("doc_id", "start"), col("n_blocks")) + 1
    tile = xxhash64("signature", least(block, "other"), greatest(block, "other"))
    tiles = replicas.select(
        tile.alias("tile"), "doc_id", "start", "anchor", "tokens", "matched", "similar"
    )
    groups = group_evenly(
        tiles.withColumn("group", assign_group(n_groups, "tile")), "group", n_groups
    )
    return groups.applyInArrow(lambda group: finder.search(group), _REPEATS_DDL)


def _group_hits(hits: np.recarray, *keys: str) -> tuple[np.recarray, np.ndarray]:
    """Return ``hits`` stably sorted by ``keys``, and the start index of each group of equal keys."""
    hits = hits.take(np.lexsort([hits[key] for key in reversed(keys)]))
    return hits, run_starts(*(hits[key] for key in keys))


def _hash_spans(tokens: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the tokens in each ``[start, end)`` span."""
    prefix_sums = np.cumulative_sum(
        mix64(tokens.astype(np.uint64)), include_initial=True
    )
    return prefix_sums[end] - prefix_sums[start]


def _encode_occurrences(tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack occurrences into sorted integers, with the token in the high 32 bits and the position in the low 32."""
    return np.sort(tokens.astype(np.int64) << 32 | positions)


def _distinct_per_passage(occurrences: np.ndarray, width: int, size: int) -> np.ndarray:
    """Count distinct tokens in the passage at each start position, using each token's first occurrence in it."""
    position = occurrences & 0xFFFFFFFF
    n_passages = np.minimum(position + 1, width)
    repeat_idx = np.flatnonzero(occurrences[1:] >> 32 == occurrences[:-1] >> 32) + 1
    n_passages[repeat_idx] = np.minimum(
        n_passages[repeat_idx], position[repeat_idx] - position[repeat_idx - 1]
    )
    return coverage(position - n_passages + 1, position + 1, size)


def _matching_positions(
    candidate: np.ndarray, source: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted positions of candidate tokens that occur in the source less than ``width`` positions away."""
    has_match = np.searchsorted(source, candidate + width) > np.searchsorted(
        source, candidate - width, "right"
    )
    return np.sort(candidate[has_match] & 0xFFFFFFFF)


def _build_match_batch(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray, **known: np.ndarray
) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        ("source_id", "signature", "anchor"), pa.nulls(len(doc_id), pa.int64())
    )
    null_columns |= dict.fromkeys(
        ("tokens", "matched", "similar"), pa.nulls(len(doc_id), pa.binary())
    )
    return pa.record_batch(
        {"doc_id": doc_id, "start": start, "end": end} | null_columns | known
    )
