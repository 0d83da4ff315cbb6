"""Running NumPy code over Arrow batches inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stowline.shipping import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame,
    task: Callable[..., Batches],
    schema: str | StructType,
    **parameters,
) -> DataFrame:
    """Apply ``task(batches, **parameters)`` to each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(partial(task, **parameters), schema)


def split_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Batches:
    """The same rows in slices that hold under ``limit`` bytes of a binary column, not counting their last row."""
    for batch in batches:
        if batch.num_rows:
            sizes = byte_lengths(batch[column]) + 1
            yield from _slice_batch(
                batch, run_starts((np.cumsum(sizes) - sizes) // limit)
            )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, limit: int
) -> Batches:
    """Like ``by_size`` for rows sorted by an integer ``key``, but the rows of one key stay together."""
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        if rows.num_rows:
            sizes = byte_lengths(rows[column]) + 1
            groups = run_starts(rows[key].to_numpy())
            *finished, unfinished = _slice_batch(
                rows, groups[run_starts((np.cumsum(sizes) - sizes)[groups] // limit)]
            )
            yield from finished
    if unfinished is not None:
        yield unfinished


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offset of each value followed by the total. No nulls allowed."""
    wide = values.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The values that lie between consecutive byte ``offsets`` of ``data``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: Iterable[int]) -> pa.Array:
    """Consecutive ``values`` as lists of these lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of consecutive runs starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the position before, the first included."""
    differs = np.ones(len(keys[0]), bool)
    differs[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(differs)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on every other (the SplitMix64 finaliser)."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _slice_batch(batch: pa.RecordBatch, starts: np.ndarray) -> list[pa.RecordBatch]:
    ends = [*starts[1:], batch.num_rows]
    return [batch.slice(start, end - start) for start, end in zip(starts, ends)]
