"""Compact a table's small loads into fewer files, preserving its sort order."""

from __future__ import annotations

import math

from playmart.operators.layout import partition_by_range
from playmart.session import estimate_size_bytes
from playmart.streaming.sink import get_replayable_loads
from playmart.warehouse import Table

FILE_BYTES = 256 * 2**20
# Each file is sorted by one task, which holds the rows uncompressed (10x their stored size or more).
FILE_ROWS = 2_000_000


def compact(
    table: Table, file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS
) -> None:
    """Compact a table's loads into one, with files of about ``file_bytes``, preserving rows and ids.

    The swap is atomic for readers. Compacted loads can no longer be rolled back or rerun, so the
    last micro-batch of each stream is excluded because it may be replayed.

    Args:
        file_rows: approximate maximum number of rows per sorted file.
    """
    table.settle()
    load_ids = table.loads() - get_replayable_loads(table)
    if not load_ids:
        return
    df = table.read_stored(load_ids)
    sort_key = table.spec.sort_key
    n_files = max(1, math.ceil(estimate_size_bytes(df) / file_bytes))
    # Bucketed tables write one file per bucket and handle their own layout.
    if sort_key and not table.spec.bucket_key:
        n_files = max(n_files, math.ceil(df.count() / file_rows))
        df = partition_by_range(df, sort_key, parts=n_files)
    elif not table.spec.bucket_key:
        df = df.coalesce(n_files)
    table.exchange(load_ids, df, arranged=True, merges=True)
