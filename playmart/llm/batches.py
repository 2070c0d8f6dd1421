"""Process Arrow batches in bounded-size chunks so that long texts cannot exhaust worker memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BYTES = 2**20
# Per-row overhead, added to the content size so that chunks of empty rows are also bounded.
ROW_BYTES = 64

_SPACE = re.compile(rb"\s")


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``limit`` bytes. An oversized row gets its own."""
    offsets = lengths_to_offsets(sizes + ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    texts: pa.Array, limit: int = PIECE_BYTES
) -> Iterator[list[bytes]]:
    """Yield non-null binary ``texts`` in chunks of about ``limit`` bytes. No text is split."""
    for row_slice in iter_slices_by_size(pc.binary_length(texts).to_numpy(), limit):
        yield texts[row_slice].to_pylist()


def word_pieces(
    texts: Sequence[bytes], limit: int = PIECE_BYTES
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield ``texts`` in chunks of about ``limit`` bytes, with each segment's source row index.

    Longer texts are split at whitespace so that they can be processed in bounded memory.
    """
    row_indices, segments = [], []
    for row_index, text in enumerate(texts):
        offsets = [0]
        while len(text) - offsets[-1] > limit and (
            space := _SPACE.search(text, offsets[-1] + limit)
        ):
            offsets.append(space.start())
        segments += [
            text[start:stop] for start, stop in zip(offsets, [*offsets[1:], None])
        ]
        row_indices += [row_index] * len(offsets)
    for chunk_slice in iter_slices_by_size(np.array(list(map(len, segments))), limit):
        yield np.array(row_indices[chunk_slice]), segments[chunk_slice]


def map_texts(
    texts: Column,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    limit: int = PIECE_BYTES,
) -> Column:
    """Apply ``func`` to non-null binary texts in chunks, returning a ``return_type`` column."""

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(batch, limit)]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return F.arrow_udf(map_batch, return_type).asNondeterministic()(texts)


def to_record_batches(
    rows: Iterable[Sequence],
    schema: pa.Schema,
    size_fn: Callable[[Sequence], int] = lambda row: 0,
) -> Iterator[pa.RecordBatch]:
    """Buffer a stream of tuples into record batches of bounded size."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += size_fn(row) + ROW_BYTES
        if pending_bytes >= PIECE_BYTES:
            yield pa.record_batch(list(map(list, zip(*pending))), schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(map(list, zip(*pending))), schema)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as Python tuples, converting one chunk at a time."""
    for batch in batches:
        step = max(1, PIECE_BYTES * batch.num_rows // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(values.to_pylist() for values in batch.slice(start, step).columns)
            )


def release_unused_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    lengths: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate binary values, which must be non-null, into a single byte string."""
    return pc.binary_join(to_list_array([len(values)], values), b"")[0].as_py()


def iter_group_slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted integer array with the slice it occupies."""
    starts = np.flatnonzero(group_start_mask(sorted_keys)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(sorted_keys)]):
        yield int(sorted_keys[start]), slice(start, stop)


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask
