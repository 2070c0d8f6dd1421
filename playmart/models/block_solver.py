"""Per-block ALS computations that run in the tasks of ``factorise``.

This module is pickled by value, so executors need numpy and pyarrow but not playmart.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_SCHEMA = "cells binary, block int"
ROUTING_SCHEMA = "id int, readers array<boolean>"
FACTOR_SCHEMA = "id int, features array<float>"
# A message holds vectors with the same destination blocks (``readers``).
# A row with null ``readers`` holds a chunk's Gram matrix and loss terms.
MESSAGE_SCHEMA = (
    "readers array<int>, ids binary, vectors binary, "
    "piece binary, gram binary, misfit double, penalty double"
)

_CELLS_AT_ONCE = 2**15

Batches = Iterator[pa.RecordBatch]


class _MatrixPartition:
    """A chunk of sparse matrix rows: their ``ids``, ``sizes`` and cells in row-major order."""

    def __init__(self, packed: bytes) -> None:
        cells = pa.ipc.open_stream(packed).read_all()
        ids, self.neighbours, self.weights = (
            column.to_numpy() for column in cells.columns
        )
        offsets = _group_boundaries(ids)
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.ids = ids[self.starts]

    def readers(self, blocks: int) -> np.ndarray:
        """Flag the blocks that need each row's vector: by symmetry, those of its neighbours."""
        routing_mask = np.zeros((len(self.ids), blocks), bool)
        routing_mask[
            np.arange(len(self.ids)).repeat(self.sizes), self.neighbours % blocks
        ] = True
        return routing_mask

    def rectangles(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of equal-length rows with their cell indices, in size-limited batches."""
        for start, end in pairwise(_group_boundaries(self.sizes).tolist()):
            row_length = self.sizes[start]
            width = max(1, _CELLS_AT_ONCE // (end - start))
            for offset in range(0, row_length, width):
                cell_offsets = np.arange(offset, min(offset + width, row_length))
                yield slice(start, end), self.starts[start:end, None] + cell_offsets


class BlockSolver(NamedTuple):
    """Least-squares solver for the rows of one block, whose ids are equal modulo ``blocks``."""

    dimensions: int
    blocks: int
    confidence: float
    regularisation: float

    def pack(self, cells: pa.Table) -> pa.Table:
        """Serialize and compress a chunk, grouping equal-length rows for batched solving."""
        ids = cells["id"].to_numpy()
        _, row_indices, sizes = np.unique(ids, return_inverse=True, return_counts=True)
        order = np.lexsort((cells["neighbour"].to_numpy(), ids, sizes[row_indices]))
        cells = cells.select(["id", "neighbour", "weight"]).take(order)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, cells.schema, options=options) as writer:
            writer.write_table(cells)
        return pa.table(
            {"cells": [sink.getvalue().to_pybytes()], "block": ids[:1] % self.blocks}
        )

    def list_readers(self, chunks: Batches) -> Batches:
        """Yield the routing table: each id with a mask of the blocks that need its vector."""
        for batch in chunks:
            for chunk in map(_MatrixPartition, batch["cells"].to_pylist()):
                readers = _matrix_to_list_array(chunk.readers(self.blocks))
                yield pa.record_batch({"id": chunk.ids, "readers": readers})

    def wrap(self, factors: Batches) -> Batches:
        """Encode rows of ``id``, ``features`` and ``readers`` as factor messages."""
        for batch in factors:
            vectors, readers = (
                batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
                for name in ("features", "readers")
            )
            yield _build_messages(batch["id"].to_numpy(), vectors, readers)

    def unwrap(self, messages: Batches) -> Batches:
        """Decode factor messages into one row per vector."""
        for batch in messages:
            ids = np.frombuffer(_concat_bytes(batch["ids"]), np.int32)
            values = np.frombuffer(_concat_bytes(batch["vectors"]), np.float32)
            features = _matrix_to_list_array(values.reshape(-1, self.dimensions))
            yield pa.record_batch({"id": ids, "features": features})

    def solve(self, batches: Batches) -> Batches:
        """Compute a block's output messages from its chunks and input messages, in any order."""
        id_bytes = bytearray()
        vector_bytes = bytearray()
        grams = {}
        packed_chunks = []
        for batch in batches:
            id_bytes += _concat_bytes(batch["ids"])
            vector_bytes += _concat_bytes(batch["vectors"])
            grams.update(
                zip(_non_null_values(batch["piece"]), _non_null_values(batch["gram"]))
            )
            packed_chunks += _non_null_values(batch["cells"])
        # Sum in a fixed order so rounding does not depend on how messages are split across files.
        partial_grams = np.frombuffer(
            b"".join(grams[chunk_id] for chunk_id in sorted(grams))
        )
        gram = partial_grams.reshape(-1, self.dimensions, self.dimensions).sum(axis=0)
        ids = np.frombuffer(id_bytes, np.int32)
        fixed_factors = np.frombuffer(vector_bytes, np.float32).reshape(
            -1, self.dimensions
        )
        id_to_index = np.full(ids.max(initial=0) + 1, len(ids), np.int32)
        id_to_index[ids] = np.arange(len(ids), dtype=np.int32)
        for chunk in map(_MatrixPartition, packed_chunks):
            yield self._solve_piece(
                chunk, fixed_factors, id_to_index[chunk.neighbours], gram
            )

    def _solve_piece(
        self,
        piece: _MatrixPartition,
        fixed_factors: np.ndarray,
        factor_indices: np.ndarray,
        gram: np.ndarray,
    ) -> pa.RecordBatch:
        """Solve each row's normal equations; ``factor_indices`` maps cells to ``fixed_factors``."""
        lhs = np.tile(gram, (len(piece.ids), 1, 1))
        rhs = np.zeros((len(piece.ids), self.dimensions, 1))
        scaled_weights = self.confidence * piece.weights.astype(np.float64)
        for rows, cells in piece.rectangles():
            neighbour_factors = fixed_factors.take(
                factor_indices[cells], axis=0
            ).astype(np.float64)
            weights = scaled_weights[cells, None]
            lhs[rows] += neighbour_factors.swapaxes(1, 2) @ (
                weights * neighbour_factors
            )
            rhs[rows] += neighbour_factors.swapaxes(1, 2) @ (1 + weights)
        ridge = self.regularisation * piece.sizes
        diagonal = np.arange(self.dimensions)
        lhs[:, diagonal, diagonal] += ridge[:, None]
        solution = np.linalg.solve(lhs, rhs)
        # At the minimum, this equals the rows' total loss minus the penalty on the fixed factors.
        misfit = (1 + scaled_weights).sum() - (solution * rhs).sum()
        penalty = ridge @ (solution**2).sum(axis=(1, 2))
        vectors = solution[:, :, 0].astype(np.float32)
        return _build_messages(
            piece.ids, vectors, piece.readers(self.blocks), misfit, penalty
        )


def _build_messages(
    ids: np.ndarray,
    vectors: np.ndarray,
    readers: np.ndarray,
    misfit: float = 0,
    penalty: float = 0,
) -> pa.RecordBatch:
    """Build one row per set of ``readers`` and a final row with the Gram matrix and loss terms."""
    order = np.lexsort(np.packbits(readers, axis=1).T)
    offsets = _group_boundaries(readers[order])
    routing_masks = readers[order[offsets[:-1]]]
    vectors_f64 = vectors.astype(np.float64)

    def serialize_groups(values: np.ndarray) -> pa.Array:
        buffers = (offsets * values[0].nbytes).astype(np.int32), values[order]
        return pa.Array.from_buffers(
            pa.binary(), len(routing_masks), [None, *map(pa.py_buffer, buffers)]
        )

    block_ids = routing_masks.nonzero()[1].astype(np.int32)
    messages = {
        "readers": pa.ListArray.from_arrays(
            np.r_[0, routing_masks.sum(axis=1).cumsum()], block_ids
        ),
        "ids": serialize_groups(ids),
        "vectors": serialize_groups(vectors),
    }
    aggregates = {
        "piece": [ids[0].tobytes()],
        "gram": [(vectors_f64.T @ vectors_f64).tobytes()],
        "misfit": [float(misfit)],
        "penalty": [float(penalty)],
    }
    table = pa.concat_tables(
        [pa.table(messages), pa.table(aggregates)], promote_options="default"
    )
    [batch] = table.combine_chunks().to_batches()
    return batch


def _group_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values or rows, plus the final end offset."""
    rows = values.reshape(len(values), -1)
    return np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1), True])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _non_null_values(column: pa.Array) -> list[bytes]:
    return column.drop_null().to_pylist()


def _concat_bytes(column: pa.Array) -> bytes:
    return b"".join(_non_null_values(column))
