"""Cross-document substring deduplication using fixed-block anchors.

Any duplicate of at least ``2n - 1`` words fully contains one of the source's consecutive ``n``-word
blocks, called anchors. The algorithm has three steps:

1. Index the anchors, one entry per ``n`` words, and probe the index with every rolling window.
2. Extend each hit and its matching anchor to the minimum duplicate length, for every left/right
   split. Group extensions by fingerprint and mark those outside the earliest document as
   duplicates.
3. Merge the duplicate extensions into maximal spans and remove them.

Hits are extended in bulk rather than pairwise. The cost is therefore linear in the number of
documents that share a passage, and no occurrence of a frequent anchor has to be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from playmart.llm.batches import lengths_to_offsets, group_start_mask
from playmart.llm.blocks import (
    Block,
    BlockStore,
    BucketMessages,
    process_buckets,
    build_messages,
)
from playmart.llm.columns import MAX_ID, column
from playmart.llm.spans import SPANS_TYPE, Span, covered, cut_spans

# Bytes of stored input per task, for anchor indexing and extension comparison respectively.
_BYTES_PER_INDEX = 256 * 2**20
_BYTES_PER_COMPARISON = 16 * 2**20
# Minimum number of incoming entries a task buffers before merging them into its state.
_MERGE_AFTER = 2**19

_INDEX, _PROBE, _PROBE_ALIGNED = range(3)
_EXTENSION_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc", "<i8"), ("start", "<u4")]
)
_RESULT_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "removed_spans": SPANS_TYPE}
)

# Odd multipliers that give two independent hashes of a window.
_HIGH = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xD6E8FEB86659FD93)


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove substrings of ``min_words`` or more words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, using 128-bit
    fingerprints. Matching runs against the original input rather than the deduplicated output, and
    the remaining text keeps its whitespace.

    Returns every row with its deduplicated text, plus ``n_words``, ``n_removed`` and the maximal
    ``removed_spans``. Null text stays null and, like empty text, has no words. Duplicates within a
    document, or between rows with the same integer id, are kept. Null ids sort last.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    passthrough_df = docs.drop(text_col, *_RESULT_SCHEMA.names)
    rank = F.coalesce(column(id_col).cast("long"), F.lit(MAX_ID))
    input_cols = [
        column(text_col).cast("binary"),
        rank,
        *map(column, passthrough_df.columns),
    ]
    blocks = BlockStore(
        docs.select(*(col.alias(f"c{i}") for i, col in enumerate(input_cols)))
    )

    anchor_words = (min_words + 1) // 2
    index_buckets = blocks.buckets(_BYTES_PER_INDEX)
    compare_buckets = blocks.buckets(_BYTES_PER_COMPARISON)
    probes = blocks.send(partial(_emit_anchors_and_probes, anchor_words, index_buckets))
    hits = process_buckets(probes, _probe_anchors)
    extensions = blocks.send(
        partial(_extend, anchor_words, min_words, index_buckets, compare_buckets), hits
    )
    duplicates = process_buckets(extensions, _find_later_occurrences)

    text_field = StructField(text_col, StringType())
    schema = StructType(
        [
            text_field,
            *passthrough_df.schema.toNullable(),
            *from_arrow_schema(_RESULT_SCHEMA),
        ]
    )
    deduped_df = blocks.join(
        duplicates, partial(_remove_duplicate_spans, min_words), schema
    )
    return deduped_df.select(
        *map(column, docs.drop(*_RESULT_SCHEMA.names).columns), *_RESULT_SCHEMA.names
    )


class _HashedWords:
    """Word hashes for all documents in a block, concatenated into a flat array."""

    def __init__(self, block: Block) -> None:
        texts = (text.as_py() or b"" for text in block.rows[0])
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        self.counts = np.array(list(map(len, hashes)))
        self.bounds = lengths_to_offsets(self.counts)
        self._hashes = np.concatenate(hashes)
        self._ids = block.rows[1].to_numpy()

    def __len__(self) -> int:
        return len(self._hashes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions whose window stays within one document."""
        return np.repeat(self.bounds[1:] - width, self.counts) >= np.arange(len(self))

    def is_aligned(self, width: int) -> np.ndarray:
        return (
            np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)
        ) % width == 0

    def rolling(self, width: int, multiplier: np.uint64) -> np.ndarray:
        """Hash the window starting at each word by repeatedly doubling shorter windows."""
        hashes, current_width = self._hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = hashes * multiplier + np.roll(hashes, -step)
            hashes ^= hashes >> np.uint64(29)
            current_width += step
        return hashes

    def anchor_keys(self, width: int, buckets: int) -> np.ndarray:
        """Return a key per window: its bucket id followed by 32 hash bits.

        A hash collision only costs an unnecessary extension.
        """
        return self.rolling(width, _HIGH) % np.uint64(buckets << 32)

    def extensions(self, width: int, start_mask: np.ndarray) -> np.ndarray:
        """Return the windows selected by ``start_mask``, sorted by fingerprint and document."""
        starts = np.flatnonzero(start_mask & self.fits(width))
        records = np.empty(len(starts), _EXTENSION_DTYPE)
        records["high"] = self.rolling(width, _HIGH)[starts]
        records["low"] = self.rolling(width, _LOW)[starts]
        records["doc"], records["start"] = self._ids[self.row_at(starts)], starts
        return records[_argsort_by_fingerprint(records)]


def _argsort_by_fingerprint(extensions: np.ndarray) -> np.ndarray:
    return np.lexsort((extensions["doc"], extensions["low"], extensions["high"]))


def _assign_group_ids(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted extensions by fingerprint and return the group-start mask and group ids."""
    is_first = group_start_mask(extensions["high"], extensions["low"])
    return is_first, np.cumsum(is_first) - 1


def _keep_two_per_key(keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two occurrences of each."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _emit_anchors_and_probes(
    width: int, buckets: int, block: Block
) -> Iterator[pa.RecordBatch]:
    words = _HashedWords(block)
    keys = words.anchor_keys(width, buckets)
    fits = words.fits(width)
    aligned = words.is_aligned(width)
    anchors = _keep_two_per_key(keys[fits & aligned])
    probes = _keep_two_per_key(keys[fits & ~aligned])
    for phase, phase_keys in (
        (_INDEX, anchors),
        (_PROBE, probes),
        (_PROBE_ALIGNED, anchors),
    ):
        yield build_messages(
            phase_keys.astype("<u4"), block.id, phase_keys >> 32, phase
        )


def _probe_anchors(all_mail: Iterator[BucketMessages]) -> Iterator[pa.RecordBatch]:
    """Send each block the keys of its windows that match an anchor occurring more than once.

    Aligned windows probe last. They always match their own index entry, so a hit counts only if
    another window also matched it.
    """
    index = np.empty(0, "<u4")
    is_shared = np.empty(0, bool)
    for phase, batches in groupby(all_mail, attrgetter("turn")):
        if phase == _INDEX:
            index, counts = np.unique(_gather_anchors(batches), return_counts=True)
            is_shared = counts > 1
        elif len(index):
            for batch in batches:
                keys = np.frombuffer(batch.data, "<u4")
                positions = np.searchsorted(index, keys) % len(index)
                hits = np.flatnonzero(index[positions] == keys)
                is_shared[positions[hits]] |= phase == _PROBE
                hits = hits[is_shared[positions[hits]]]
                full_keys = keys[hits] + np.uint64(batch.bucket << 32)
                yield build_messages(
                    full_keys, batch.senders(hits * keys.itemsize), batch.bucket
                )


def _gather_anchors(all_mail: Iterator[BucketMessages]) -> np.ndarray:
    anchors, pending = np.empty(0, "<u4"), bytearray()
    for batch in all_mail:
        pending += batch.data
        if len(pending) > anchors.itemsize * max(_MERGE_AFTER, len(anchors)):
            anchors = _keep_two_per_key(
                np.append(anchors, np.frombuffer(pending, "<u4"))
            )
            pending = bytearray()
    return np.append(anchors, np.frombuffer(pending, "<u4"))


def _extend(
    anchor_words: int, width: int, indexes: int, judges: int, block: Block
) -> Iterator[pa.RecordBatch]:
    words = _HashedWords(block)
    hit_keys = np.frombuffer(block.answers, np.uint64)
    is_hit = _is_in(words.anchor_keys(anchor_words, indexes), hit_keys)
    n_offsets = width - anchor_words + 1
    hits_before = np.pad(lengths_to_offsets(is_hit), (0, n_offsets - 1), "edge")
    extensions = words.extensions(
        width, hits_before[n_offsets:] > hits_before[: len(words)]
    )

    # For each fingerprint, the two earliest documents represent all matches in this block.
    extensions = extensions[
        group_start_mask(extensions["high"], extensions["low"], extensions["doc"])
    ]
    is_first = group_start_mask(extensions["high"], extensions["low"])
    extensions = extensions[is_first | np.roll(is_first, 1)]
    yield build_messages(
        extensions, block.id, (extensions["high"] >> 32) * np.uint64(judges) >> 32
    )


def _find_later_occurrences(
    all_mail: Iterator[BucketMessages],
) -> Iterator[pa.RecordBatch]:
    """Send each block the start positions of its extensions that occur in an earlier document.

    Only the earliest occurrences seen so far are retained, so frequent passages need no extra
    memory.
    """
    seen, block_ids = np.empty(0, _EXTENSION_DTYPE), np.empty(0, np.int64)
    while batches := _take_next_messages(all_mail, max(_MERGE_AFTER, len(seen))):
        incoming = [np.frombuffer(batch.data, _EXTENSION_DTYPE) for batch in batches]
        senders = [
            batch.senders(np.arange(0, len(batch.data), seen.itemsize))
            for batch in batches
        ]
        seen, block_ids = np.concatenate([seen, *incoming]), np.concatenate(
            [block_ids, *senders]
        )
        order = _argsort_by_fingerprint(seen)
        seen, block_ids = seen[order], block_ids[order]
        is_first, group_ids = _assign_group_ids(seen)
        is_dup = seen["doc"] > seen["doc"][is_first][group_ids]

        dup_idx = np.flatnonzero(is_dup)
        dup_idx = dup_idx[np.lexsort((seen["start"][dup_idx], block_ids[dup_idx]))]
        yield build_messages(
            seen["start"][dup_idx], block_ids[dup_idx], batches[0].bucket
        )
        seen, block_ids = seen[~is_dup], block_ids[~is_dup]


def _take_next_messages(
    all_mail: Iterator[BucketMessages], n_extensions: int
) -> list[BucketMessages]:
    batches = []
    remaining_bytes = n_extensions * _EXTENSION_DTYPE.itemsize
    while remaining_bytes > 0 and (batch := next(all_mail, None)):
        batches.append(batch)
        remaining_bytes -= len(batch.data)
    return batches


def _find_duplicate_starts(
    words: _HashedWords, width: int, flagged_starts: np.ndarray
) -> np.ndarray:
    """Return the starts of all copies of a flagged window in its own or a later document."""
    hashes = words.rolling(width, _HIGH)
    extensions = words.extensions(width, _is_in(hashes, hashes[flagged_starts]))
    is_first, group_ids = _assign_group_ids(extensions)
    is_flagged = _is_in(extensions["start"], flagged_starts)
    any_flagged = np.zeros(is_first.sum(), bool)
    min_flagged_doc = np.full(is_first.sum(), MAX_ID)
    any_flagged[group_ids[is_flagged]] = True
    np.minimum.at(min_flagged_doc, group_ids[is_flagged], extensions["doc"][is_flagged])
    is_dup = any_flagged[group_ids] & (extensions["doc"] >= min_flagged_doc[group_ids])
    return np.sort(extensions["start"][is_dup]).astype(np.int64)


def _build_maximal_spans(
    words: _HashedWords, width: int, starts: np.ndarray
) -> list[list[Span]]:
    rows = words.row_at(starts)
    is_first = group_start_mask(rows) | (np.diff(starts, prepend=0) > width)
    offsets = starts - words.bounds[rows]
    spans: list[list[Span]] = [[] for _ in words.counts]
    for row, start, last in zip(
        rows[is_first], offsets[is_first], offsets[np.roll(is_first, -1)]
    ):
        spans[row].append((int(start), int(last) + width))
    return spans


def _remove_duplicate_spans(width: int, block: Block) -> pa.Table:
    words = _HashedWords(block)
    flagged_starts = np.frombuffer(block.answers, _EXTENSION_DTYPE["start"])
    spans = _build_maximal_spans(
        words, width, _find_duplicate_starts(words, width, flagged_starts)
    )
    texts = pa.array(map(cut_spans, block.rows[0].to_pylist(), spans), pa.binary())
    results = pa.table(
        [words.counts, list(map(covered, spans)), spans], schema=_RESULT_SCHEMA
    )
    columns = [texts.view(pa.string()), *block.rows.columns[2:], *results.columns]
    return pa.table(columns, names=list(map(str, range(len(columns)))))
