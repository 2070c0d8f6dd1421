"""Utilities for half-open ``[start, stop)`` ranges of word positions in a text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

Span = tuple[int, int]

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

# The bytes that bytes.split() treats as whitespace: space, and tab through carriage return.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def covered(spans: Iterable[Span]) -> int:
    """Count the words covered by ``spans``, which must already be merged."""
    return sum(stop - start for start, stop in spans)


def cut_spans(text: bytes, spans: Sequence[Span], spaced: bytes | None = None) -> bytes:
    """Remove the words in merged ``spans``, and their trailing delimiters, from ``text``.

    Args:
        spaced: a copy of the text with every non-word byte replaced by a space. Only needed if
            words have delimiters other than whitespace.
    """
    if not spans:
        return text
    is_space = IS_SPACE[np.frombuffer(b" " + (spaced or text), np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_offsets[np.ravel(spans)].tolist(), len(text)]
    segments = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
    return b"".join(segments) if segments[-1] else b"".join(segments).rstrip()
