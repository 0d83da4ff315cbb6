"""Remove long duplicate substrings from a corpus, using suffix arrays built and searched in blocks.

A *window* is a substring of exactly the minimum length in bytes. Its *anchor* is its minimizer (the smallest hash of
its n-grams), so equal windows have equal anchors regardless of position. A *segment* spans consecutive windows with
the same anchor; every window belongs to exactly one. Segments are partitioned into blocks by anchor, and each
block's Burrows-Wheeler transform (``bwt``) identifies its duplicate windows, with no false negatives.

Three optimisations limit the number and size of blocks. A non-periodic segment with a unique anchor cannot contain
a duplicate and is skipped. Identical segments are counted and deduplicated first. Anchors that are still skewed
(``crowded``), such as at the boundary of a passage shared by a third of all documents, have their segments
re-anchored with longer n-grams to split them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import (
    Batches,
    binary_array,
    split_by_size,
    flatten_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from stowline.llm.bwt import mark_repeated_windows
from stowline.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    settle,
    materialize_with_metrics,
    utf8_bytes,
)
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.partitioning import (
    get_shuffle_partitions,
    ensure_min_parallelism,
)

# Target block size. An anchor is never split across blocks; one with more bytes than this is treated as skewed.
BLOCK_BYTES = 256 << 10

_TEXT_BYTES_PER_STEP = 2 << 20
_WINDOWS_PER_TILE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Key of a text to search: either a whole document or a segment starting at byte offset ``origin``.
_TEXT_KEY = (*DOCUMENT_KEY, "origin")
_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_RUN_COLUMNS = (*DOCUMENT_KEY, "start", "windows")


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans as ``start:end`` byte offsets, and ``kept``
    bytes, which may begin or end mid-character. All occurrences are removed, even if they overlap or share a document;
    matches never cross document boundaries. Null text is treated as empty, and duplicate rows count as duplicate text.
    """
    if min_length < 1:
        raise ValueError("the minimum length must be positive")
    texts = documents.select(
        *document_key(),
        F.lit(0).cast("bigint").alias("origin"),
        utf8_bytes().alias("text"),
    )
    runs = union_by_name(_find_repeated_runs(texts, min_length, block_bytes))
    runs_by_document = settle(
        runs.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "windows")).alias("runs")
        )
    )
    texts_with_runs = lookup_join(
        texts, runs_by_document, DOCUMENT_KEY, nulls_match=True
    ).select("doc_id", "text", "runs")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(texts_with_runs, _remove_runs, schema, length=min_length)


def _find_repeated_runs(
    texts: DataFrame, length: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs (``start`` offset and ``windows`` count) that together cover all duplicate windows."""
    # The last pass hashes the whole window, so equal anchors imply equal windows and no skew remains.
    for gram in sorted({max(length // 6, 1), length - length // 12, length}):
        schema = f"{_KEY_SCHEMA}, origin bigint, start bigint, windows bigint, anchor bigint, digest binary, periodic boolean"
        segments = settle(
            map_batches(
                ensure_min_parallelism(texts),
                _split_into_segments,
                schema,
                length=length,
                gram=gram,
            )
        )
        first_value_aggs = (
            F.first(name).alias(name)
            for name in (*_TEXT_KEY, "start", "windows", "periodic")
        )
        distinct_segments = settle(
            segments.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"), *first_value_aggs
            )
        )
        yield lookup_join(
            segments,
            distinct_segments.where("copies > 1").select("digest"),
            ["digest"],
            "semi",
        ).select(*_RUN_COLUMNS)

        is_skewed = (F.sum(F.col("windows") + length) > block_bytes) & F.lit(
            gram < length
        )
        needs_search = (F.min("copies") == 1) & (
            (F.count("*") > 1) | F.bool_or("periodic")
        )
        anchors = distinct_segments.groupBy("anchor").agg(
            is_skewed.alias("crowded"), needs_search.alias("undecided")
        )
        candidates = lookup_join(
            distinct_segments, anchors.where("undecided"), ["anchor"], "inner"
        )
        candidate_texts, metrics = materialize_with_metrics(
            _fetch_segments(texts, candidates, length), crowded=F.count_if("crowded")
        )

        blocks = candidate_texts.where("NOT crowded").repartition(
            get_shuffle_partitions(texts), "anchor"
        )
        yield map_batches(
            blocks.sortWithinPartitions("anchor"),
            _search_blocks,
            f"{_KEY_SCHEMA}, start bigint, windows bigint",
            length=length,
            block_bytes=block_bytes,
        )
        if not metrics["crowded"]:
            return
        texts = candidate_texts.where("crowded").select(*_TEXT_KEY, "text")


def _fetch_segments(texts: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Return each segment's bytes as its own ``text`` row. Segments are grouped so each text is shuffled at most once."""
    parts = F.collect_list(F.struct("start", "windows", "anchor", "crowded")).alias(
        "parts"
    )
    source_texts = lookup_join(
        texts,
        segments.groupBy(*_TEXT_KEY).agg(parts),
        _TEXT_KEY,
        "inner",
        nulls_match=True,
    )
    schema = (
        f"{_KEY_SCHEMA}, origin bigint, anchor bigint, crowded boolean, text binary"
    )
    return map_batches(source_texts, _extract_segments, schema, length=length)


def _split_into_segments(batches: Batches, length: int, gram: int) -> Batches:
    max_windows = length - gram + 1
    for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
        data, offsets = flatten_bytes(batch["text"])
        if np.diff(offsets).max() < length:
            continue
        change_positions, anchors = _anchor_changes(data, length, gram)
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.union1d(
            change_positions, np.concatenate([offsets, window_ends])
        )
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        # An anchor spans more than max_windows windows only in periodic text; split those runs further.
        segment_counts = np.where(
            boundaries[:-1] < window_ends[row_idx],
            -(-np.diff(boundaries) // max_windows),
            0,
        )
        start = (
            np.repeat(boundaries[:-1], segment_counts)
            + concat_ranges(np.zeros_like(segment_counts), segment_counts) * max_windows
        )
        window_counts = np.minimum(
            np.repeat(boundaries[1:], segment_counts) - start, max_windows
        )
        row_idx = np.repeat(row_idx, segment_counts)

        digests, is_periodic = _fingerprint_segments(
            data.tobytes(), start, window_counts, length
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _TEXT_KEY},
                "start": start - offsets[row_idx] + batch["origin"].to_numpy()[row_idx],
                "windows": window_counts,
                "anchor": anchors[
                    np.searchsorted(change_positions, start, "right") - 1
                ].view(np.int64),
                "digest": digests,
                "periodic": is_periodic,
            }
        )


def _fingerprint_segments(
    content: bytes, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> tuple[list[bytes], list[bool]]:
    """Return each segment's digest and whether it may contain two equal windows.

    All windows in a segment share the bytes from the last window's start to the first window's end. If two windows
    are equal, those bytes must occur again later in the segment.
    """
    digests, is_periodic = [], []
    for first, last in zip(starts.tolist(), (starts + window_counts - 1).tolist()):
        digests.append(xxhash.xxh3_128_digest(content[first : last + length]))
        is_periodic.append(
            content.find(content[last : first + length], last + 1, last + length) >= 0
        )
    return digests, is_periodic


def _anchor_changes(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows whose anchor differs from the previous window's."""
    positions, anchors = [], []
    for tile_start in range(0, len(data) - length + 1, _WINDOWS_PER_TILE):
        tile = data[tile_start : tile_start + _WINDOWS_PER_TILE + length - 1]
        span = 8 if gram >= 8 else 1
        packed_bytes = np.ndarray(
            len(tile) - span + 1, f"<u{span}", tile, strides=1
        ).astype(np.uint64)
        min_hashes = _widen_windows(
            _widen_windows(packed_bytes, span, gram, _combine_hashes)
            * _HASH_MULTIPLIER,
            1,
            length - gram + 1,
            np.minimum,
        )
        change_idx = run_starts(min_hashes)
        positions.append(change_idx + tile_start)
        anchors.append(min_hashes[change_idx])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    change_idx = run_starts(anchors)
    return positions[change_idx], anchors[change_idx]


def _widen_windows(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``target_span`` positions by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed


def _extract_segments(batches: Batches, length: int) -> Batches:
    for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
        data, offsets = flatten_bytes(batch["text"])
        segments, row_idx = (
            batch["parts"].flatten(),
            pc.list_parent_indices(batch["parts"]).to_numpy(),
        )
        starts = (
            segments.field("start").to_numpy()
            - batch["origin"].to_numpy()[row_idx]
            + offsets[row_idx]
        )
        ends = starts + segments.field("windows").to_numpy() + length - 1
        content = data.tobytes()
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                "origin": segments.field("start"),
                "anchor": segments.field("anchor"),
                "crowded": segments.field("crowded"),
                "text": pa.array(
                    [
                        content[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
            }
        )


def _search_blocks(batches: Batches, length: int, block_bytes: int) -> Batches:
    for block in rebatch_by_key(batches, "anchor", "text", block_bytes):
        data, offsets = flatten_bytes(block["text"])
        row_idx, start, end = _find_marked_runs(
            mark_repeated_windows(data, offsets, length), offsets
        )
        yield pa.record_batch(
            {
                **{name: block[name].take(row_idx) for name in DOCUMENT_KEY},
                "start": start + block["origin"].to_numpy()[row_idx],
                "windows": end - start,
            }
        )


def _remove_runs(batches: Batches, length: int) -> Batches:
    for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
        data, offsets = flatten_bytes(batch["text"])
        runs = batch["runs"].flatten()
        run_offsets = (
            runs.field("start").to_numpy()
            + offsets[pc.list_parent_indices(batch["runs"]).to_numpy()]
        )
        is_duplicate = np.zeros(len(data), bool)
        for start, num_windows in zip(
            run_offsets.tolist(), runs.field("windows").to_pylist()
        ):
            is_duplicate[start : start + num_windows + length - 1] = True
        row_idx, start, end = _find_marked_runs(is_duplicate, offsets)
        span_counts = np.bincount(row_idx, minlength=batch.num_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(
                    pa.StructArray.from_arrays([start, end], ["start", "end"]),
                    span_counts,
                ),
                "kept": binary_array(
                    data[~is_duplicate],
                    offsets
                    - lengths_to_offsets(end - start)[lengths_to_offsets(span_counts)],
                ),
            }
        )


def _find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and text-relative ``start:end`` offsets of each maximal run of marked bytes in a text."""
    boundaries = np.union1d(run_starts(mask), offsets)
    is_marked = mask[boundaries[:-1]]
    start = boundaries[:-1][is_marked]
    end = boundaries[1:][is_marked]
    row_idx = np.searchsorted(offsets, start, "right") - 1
    return row_idx, start - offsets[row_idx], end - offsets[row_idx]
