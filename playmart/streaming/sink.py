"""Exactly-once delivery of micro-batches to warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playmart.warehouse import Table
from playmart.warehouse.table import resolve_load_id

# Compaction intervals, in batches. Merging batches into one load keeps the partition count low
# for long-running streams, and a row is rewritten at most twice.
MERGE_SPANS = (16, 256)

_BATCH_LOAD_ID_PATTERN = re.compile(r"(.+-stream)-(\d{10})")


def batch_writer(
    stream_df: DataFrame,
    target: Table,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(batch_df, load_id)`` for each micro-batch.

    After a crash, Spark replays the last batch. The load ID stays the same, so its appends
    overwrite the first attempt. The checkpoint is stored in the ``target`` table's directory, so
    dropping that table also resets the stream.
    """
    resolve_load_id(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{name}-{batch_id:010d}")

    checkpoint = target.folder / f"_streams/{name}"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.uri
    )


def compact_batches(
    table: Table, load_id: str, combine: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Compact the preceding batches into one load if ``load_id`` follows a full merge span.

    Earlier batches are never replayed, so they are safe to merge.

    Args:
        combine: reduces rows from several batches to a smaller, equivalent set. At the longest
            span it receives all earlier batches, so the table stays near its fully reduced size.
    """
    stream_name, batch_id = _parse_batch_load_id(load_id)
    span = max((span for span in MERGE_SPANS if batch_id % span == 0), default=0)
    if not (batch_id and span):
        return
    start_id = 0 if combine and span == max(MERGE_SPANS) else batch_id - span
    batches = {
        load: batch for load in table.loads() if (batch := _parse_batch_load_id(load))
    }
    loads_to_compact = {
        load
        for load, batch in batches.items()
        if (stream_name, start_id) <= batch < (stream_name, batch_id)
    }
    if len(loads_to_compact) > 1:
        df = table.read_stored(loads_to_compact)
        compacted_load_id = f"{stream_name}-{start_id:010d}-until-{batch_id}"
        table.exchange(
            loads_to_compact, combine(df) if combine else df, compacted_load_id
        )


def get_replayable_loads(table: Table) -> set[str]:
    """Return each stream's latest load ID, which may be replayed and must not be compacted."""
    batches = sorted(
        (batch, load) for load in table.loads() if (batch := _parse_batch_load_id(load))
    )
    return set({stream_name: load_id for (stream_name, _), load_id in batches}.values())


def _parse_batch_load_id(load_id: str) -> tuple[str, int] | None:
    """Return a load's stream name and first batch ID, or None if it is not a streaming load."""
    match = _BATCH_LOAD_ID_PATTERN.match(load_id)
    return match and (match[1], int(match[2]))


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
