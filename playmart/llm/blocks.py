"""Join the words of a corpus to a corpus-wide lookup table, shuffling only a few bytes per word.

A shuffled row costs about twenty bytes, so one row per word would shuffle several times the corpus
size. Instead, documents are packed into compressed blocks. Each block hash-partitions its distinct
keys into buckets and sends one request per bucket. The bucket's task responds, and the responses
are joined back to the block. Keys are deduplicated per block, which also limits hot-key skew.

Messages are built and read with vectorized column operations, so they cost no more than plain rows
even when there are so many buckets that each message holds a single key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.batches import (
    PIECE_BYTES,
    iter_slices_by_size,
    iter_group_slices,
    concat_bytes,
    release_unused_memory,
    group_start_mask,
    iter_tuples,
)
from playmart.scratch import materialize
from playmart.session import estimate_size_bytes, is_plain_scan, shuffle_partitions

BLOCK_BYTES = 8 * 2**20

_BLOCK_SCHEMA = pa.schema({"block": pa.int64(), "rows": pa.binary()})
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int32(), "body": pa.binary(), "turn": pa.int32()}
)


class Block(NamedTuple):
    """A batch of whole documents, with its responses concatenated in bucket order."""

    id: int
    rows: pa.RecordBatch
    answers: bytes = b""


class BucketMessages(NamedTuple):
    """Messages for one bucket: their concatenated bodies, end offsets and source block ids."""

    bucket: int
    turn: int
    data: bytes
    ends: np.ndarray
    blocks: np.ndarray

    def senders(self, offsets: np.ndarray) -> np.ndarray:
        """Return the source block id for each byte offset."""
        return self.blocks[np.searchsorted(self.ends, offsets, "right")]


def build_messages(
    values: np.ndarray,
    block: np.ndarray | int,
    bucket: np.ndarray | int,
    turn: int = 0,
    offsets: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one message per run of entries with the same block and bucket.

    Either ``block`` or ``bucket`` must be an array.

    Args:
        turn: the processing order within a bucket; lower values are read first.
        offsets: the start offset of each entry in ``values``, followed by the final end offset.
            Defaults to one value per entry.
    """
    block, bucket = np.broadcast_arrays(block, bucket)
    starts = np.flatnonzero(group_start_mask(block, bucket))
    bounds = np.append(starts, len(block))
    bounds = (
        bounds if offsets is None else offsets[bounds].astype(int)
    ) * values.itemsize
    buffers = [
        None,
        pa.array(bounds, pa.int32()).buffers()[1],
        pa.py_buffer(values.tobytes()),
    ]
    bodies = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    columns = [block[starts], bucket[starts], bodies, np.full(len(starts), turn)]
    return pa.record_batch(columns, _MESSAGE_SCHEMA)


class BlockStore:
    """DataFrame rows stored in compressed blocks, shuffled once and reused by every pass.

    Args:
        content: converts the first column of a batch to the binary values used to size blocks.
    """

    def __init__(
        self,
        rows: DataFrame,
        content: Callable[[pa.Array], pa.Array] = lambda values: values,
    ) -> None:
        # A retried task must produce the same blocks, so the row order must be deterministic.
        rows = rows if is_plain_scan(rows) else materialize(rows)
        self._width = shuffle_partitions(rows.sparkSession)
        self._bytes = estimate_size_bytes(rows)
        serialized = rows.mapInArrow(
            partial(_serialize_blocks, content=content),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        self._packed = serialized.repartition(self._width, "block")

    def buckets(self, bytes_per_bucket: int) -> int:
        """Return a bucket count that keeps estimated input per bucket within the given size."""
        return max(self._width, math.ceil(self._bytes / bytes_per_bucket))

    def send(
        self,
        build_requests: Callable[[Block], Iterable[pa.RecordBatch]],
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Return each block's request messages, given any ``responses`` to earlier requests."""

        def build_initial_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, rows in iter_tuples(batches):
                yield from build_requests(Block(block, _deserialize_block(rows)))
                release_unused_memory()

        def build_followup_requests(block: Block) -> pa.Table:
            return pa.Table.from_batches(build_requests(block), _MESSAGE_SCHEMA)

        if responses is None:
            return self._packed.mapInArrow(
                build_initial_requests, from_arrow_schema(_MESSAGE_SCHEMA)
            )
        return self.join(
            responses, build_followup_requests, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def join(
        self,
        responses: DataFrame,
        transform: Callable[[Block], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Join each block to its responses and apply ``transform``.

        Output columns are matched to ``schema`` by position.
        """

        def process_cogroup(blocks: pa.Table, block_responses: pa.Table) -> pa.Table:
            if blocks.num_rows != 1:
                raise RuntimeError("the documents changed while they were being read")
            [(block, rows)] = iter_tuples(blocks.to_batches())
            bodies = concat_bytes(
                block_responses.sort_by("bucket")["body"].combine_chunks()
            )
            result = transform(Block(block, _deserialize_block(rows), bodies))
            release_unused_memory()
            return result.rename_columns(schema.names)

        cogrouped = self._packed.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(process_cogroup, schema)


def process_buckets(
    requests: DataFrame,
    handler: Callable[[Iterator[BucketMessages]], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Stream each bucket's requests through ``handler``, which responds via ``build_messages``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, messages in groupby(
            _iter_bucket_messages(batches), attrgetter("bucket")
        ):
            yield from handler(messages)
            release_unused_memory()

    partitioned = requests.repartitionById(
        shuffle_partitions(requests.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket", "turn").mapInArrow(
        process_partition, requests.schema
    )


def _iter_bucket_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BucketMessages]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        turns = batch["turn"].to_numpy()
        for _, group_slice in iter_group_slices(
            np.cumsum(group_start_mask(buckets, turns))
        ):
            group_key = int(buckets[group_slice.start]), int(turns[group_slice.start])
            block_ids = batch["block"][group_slice].to_numpy()
            bodies = batch["body"][group_slice]
            sizes = pc.binary_length(bodies).to_numpy()
            for chunk in iter_slices_by_size(sizes, PIECE_BYTES):
                yield BucketMessages(
                    *group_key,
                    concat_bytes(bodies[chunk]),
                    np.cumsum(sizes[chunk]),
                    block_ids[chunk],
                )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], content: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.RecordBatch]:
    # Block ids hash all content the task has read so far, so no response can join the wrong block.
    hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    for batch in batches:
        batch = batch.set_column(0, batch.schema.names[0], content(batch[0]))
        values = batch[0].fill_null(b"")
        sizes = pc.binary_length(values).to_numpy()
        for row_slice in iter_slices_by_size(sizes, BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch[row_slice])
            compressed = zstandard.compress(sink.getvalue())
            hasher.update(sizes[row_slice])
            hasher.update(concat_bytes(values[row_slice]))
            yield pa.record_batch(
                [[hasher.intdigest() - 2**63], [compressed]], _BLOCK_SCHEMA
            )


def _deserialize_block(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(rows)).read_next_batch()
