"""Document-level feature hashing over words, prefixes, symbols and token shapes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from playmart.llm.batches import lengths_to_offsets, group_start_mask, word_pieces
from playmart.llm.ordinal import SparseMatrix
from playmart.llm.spans import IS_SPACE

HASH_BITS = 22
N_FEATURES = 2**HASH_BITS

# Prefixes of these byte lengths approximate stems, so inflected forms can share a weight.
_STEM_BYTES = (4, 5, 6, 7)
_MAX_TOKEN_LENGTH = 16

_SPACE, _WORD, _SYMBOL = range(3)
_IS_WORD = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_BYTE_CLASS_TABLE = (
    np.select([IS_SPACE, _IS_WORD], [_SPACE, _WORD], _SYMBOL).astype(np.uint8).tobytes()
)
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_hashed_features(texts: Sequence[bytes]) -> SparseMatrix:
    """Build a sparse matrix of hashed features with one row per text.

    Each value is the square root of the fraction of tokens that have the feature. A token is a run
    of alphanumeric characters or of other symbols. Normalizing by token count makes long and short
    texts comparable, and the square root gives more weight to rare but informative words.
    """
    n_tokens = np.zeros(len(texts))
    all_keys = []
    all_counts = []
    for rows, chunks in word_pieces(texts):
        keys, counts, n_chunk_tokens = _count_features(chunks)
        np.add.at(n_tokens, rows, n_chunk_tokens)
        all_keys.append(rows[keys >> HASH_BITS] << HASH_BITS | keys % N_FEATURES)
        all_counts.append(counts)
    keys, inverse = np.unique(np.concatenate(all_keys), return_inverse=True)
    frequencies = (
        np.bincount(inverse, np.concatenate(all_counts)) / n_tokens[keys >> HASH_BITS]
    )
    return SparseMatrix(
        len(texts), keys >> HASH_BITS, keys % N_FEATURES, np.sqrt(frequencies)
    )


def _count_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct packed (row, feature) keys, their counts, and each row's token count."""
    joined = b" " + b" ".join(texts) + b" " * 8
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    bounds = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    is_token = byte_classes[bounds[:-1]] != _SPACE
    starts = bounds[:-1][is_token]
    stops = bounds[1:][is_token]
    lengths = stops - starts
    n_tokens = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), n_tokens) << np.uint64(
        HASH_BITS
    )

    masks = _PREFIX_MASKS[np.minimum(lengths, 8)]
    lowered = _sliding_uint64_view(joined.lower())
    prefixes = lowered[starts] & masks
    suffixes = lowered[np.maximum(starts, stops - 8)] & masks
    token_hashes = _mix_hash(prefixes) + _mix_hash(
        _mix_hash(suffixes) + lengths.astype(np.uint64)
    )
    n_uppercase = np.bitwise_count(
        _sliding_uint64_view(joined)[starts] & masks ^ prefixes
    )

    all_tokens = slice(None)
    feature_groups = [
        (token_hashes, all_tokens),
        (np.minimum(lengths, _MAX_TOKEN_LENGTH) * 4 + byte_classes[starts], all_tokens),
        (np.minimum(n_uppercase, 2), n_uppercase > 0),
        (byte_classes[starts], ~group_start_mask(rows, token_hashes)),
        *(
            (prefixes & _PREFIX_MASKS[n_bytes], lengths > n_bytes)
            for n_bytes in _STEM_BYTES
        ),
    ]
    keys = [
        rows[selector]
        | _mix_hash(_mix_hash(values[selector]) + np.uint64(salt)) >> 64 - HASH_BITS
        for salt, (values, selector) in enumerate(feature_groups)
    ]
    return *np.unique(np.concatenate(keys).view(np.int64), return_counts=True), n_tokens


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """View ``data`` as overlapping uint64 values, one starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)
