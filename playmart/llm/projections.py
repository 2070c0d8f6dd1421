"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar et al., 2004).

For unit vectors, a cosine similarity of at least ``t`` is equivalent to a distance of at most
``sqrt(2 - 2t)``. Each hash function projects a vector onto a random Gaussian direction and
quantises the result into fixed-width cells. A table's key combines several cell indices.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmart.llm.batches import lengths_to_offsets

# Cell width as a multiple of the maximum distance between matching vectors.
_CELL_WIDTH_FACTOR = 6.0
_MIN_DISTANCE = 1e-3
_VECTORS_PER_BATCH = 1024


class LshTables(NamedTuple):
    """Parameters for ``n_tables`` LSH tables, each using ``n_projections`` random projections."""

    n_tables: int
    n_projections: int
    cell_width: float
    seed: int = 0

    @classmethod
    def for_recall(cls, threshold: float, recall: float, n_vectors: int) -> LshTables:
        """Size the tables to find a pair exactly at ``threshold`` with probability ``recall``.

        Keys are long enough that a vector collides with fewer than one unrelated vector per table
        on average.
        """
        distance = max(math.sqrt(2 - 2 * threshold), _MIN_DISTANCE)
        width = _CELL_WIDTH_FACTOR * distance
        p_unrelated = _collision_probability(math.sqrt(2), width)
        n_projections = math.ceil(math.log(10 * max(n_vectors, 1), 1 / p_unrelated))
        p_same_key = _collision_probability(distance, width) ** n_projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-p_same_key)),
            n_projections,
            width,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per unit vector and one column per table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.n_tables, self.n_projections)
        directions = (
            rng.standard_normal((unit_vectors.shape[1], math.prod(shape)))
            / self.cell_width
        )
        shifts = rng.random(math.prod(shape))
        weights, biases = rng.integers(-(2**63), 2**63, (2, *shape))
        keys = []
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            cells = np.floor(
                unit_vectors[start : start + _VECTORS_PER_BATCH] @ directions + shifts
            )
            keys.append(
                (cells.astype(np.int64).reshape(-1, *shape) * weights + biases).sum(
                    axis=2
                )
            )
        return np.concatenate(keys)


def flatten_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements as doubles, with NaN for null, and each vector's offset."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(vectors.value_lengths().fill_null(0).to_numpy())


def flatten_unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``flatten_vectors`` and L2-normalise each vector. Vectors must be non-empty."""
    values, offsets = flatten_vectors(vectors)
    starts, lengths = offsets[:-1], np.diff(offsets)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))[1]
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths),
        offsets,
    )


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) + tail
