"""Reprocessing of quarantined log lines after their path mapping has been corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from playmart.schemas import REJECTED_RECORDS
from playmart.sources.formats import log_format
from playmart.sources.json_records import is_invalid_record, parse_records
from playmart.warehouse import Warehouse
from playmart.warehouse.changes import Transaction
from playmart.warehouse.table import resolve_load_id


def restage_logs(warehouse: Warehouse, json_paths: Sequence[str] | None = None) -> None:
    """Move quarantined log lines that are valid under ``json_paths`` to staging as a new load.

    Both tables are updated atomically, so a line is always in exactly one of them. Invalid lines
    stay quarantined with an updated rejection reason. If no line is valid, nothing is written.
    """
    staging = warehouse["staging_events"]
    quarantine = warehouse.table(REJECTED_RECORDS)
    is_log = F.col("table_name") == staging.spec.name
    affected_partitions = quarantine.partitions_of(
        quarantine.read_stored().filter(is_log)
    )
    lines = quarantine.read_stored(affected_partitions).select(
        "table_name", "file_path", "body"
    )
    records = parse_records(lines, log_format(json_paths, staging.spec.schema))
    if records.filter(~is_invalid_record()).isEmpty():
        return
    load_id = resolve_load_id(None)
    rejected_load_id = f"{load_id}.rest"
    with Transaction(warehouse.root) as txn:
        txn.draft(staging, [load_id]).append(
            records.filter(~is_invalid_record()), load_id
        )
        txn.draft(quarantine, [rejected_load_id], affected_partitions).append(
            records.filter(is_invalid_record()), rejected_load_id
        )
        txn.commit()
