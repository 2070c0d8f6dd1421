"""Erase the personal data of users who have cancelled their account."""

from __future__ import annotations

import logging
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.plays import CANCEL_PAGE
from playmart.operators.relational import all_not_null, union_labelled
from playmart.schemas import BIGINT, TableSpec, columns
from playmart.scratch import materialize
from playmart.session import run_concurrently
from playmart.warehouse import Warehouse
from playmart.warehouse.table import resolve_load_id

log = logging.getLogger(__name__)

# Maps each table containing personal data to the receipt column that counts its deleted rows.
RECEIPT_COLUMNS = {
    "staging_events": "events_deleted",
    "users": "user_rows_deleted",
    "songplays": "facts_deleted",
}

ERASURE_RECEIPTS = TableSpec(
    "erasure_receipts",
    columns(user_id=BIGINT, **dict.fromkeys(RECEIPT_COLUMNS.values(), BIGINT)),
)


class ErasedRowsRemainError(OSError):
    """Raised when erased rows are no longer visible to readers but remain stored in ``folders``."""

    def __init__(self, load_id: str, folders: list[str]) -> None:
        hint = f"delete these unused folders, then run erasure {load_id} again to verify it"
        super().__init__(
            "\n".join([f"erased rows remain in storage; {hint}:", *folders])
        )
        self.folders = folders


def get_cancelled_users(events: DataFrame) -> DataFrame:
    return events.filter(
        (F.col("page") == CANCEL_PAGE) & all_not_null("user_id")
    ).select("user_id")


def erase_users(
    warehouse: Warehouse, users: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Delete all rows for the given ``user_id`` values, verify the deletion, and return the receipt.

    The receipt is persisted first and then drives the deletes. An interrupted erasure can be resumed
    by rerunning it with the same ``load_id``, even if the cancellation events are already deleted.
    Only the tables in ``RECEIPT_COLUMNS`` are covered, not the quarantine or derived tables.

    Raises:
        ErasedRowsRemainError: if a table's orphan folders (``leftovers``) contain rows for these users.
    """
    load_id = resolve_load_id(load_id)
    log.info("erasure %s: started", load_id)
    receipts = warehouse.table(ERASURE_RECEIPTS)
    if load_id not in receipts.loads():
        requested_users = materialize(users.select("user_id").distinct())
        counts = [
            F.count_if(F.col("table") == name).alias(col)
            for name, col in RECEIPT_COLUMNS.items()
        ]
        receipts.append(
            _find_user_rows(warehouse, requested_users).groupBy("user_id").agg(*counts),
            load_id,
        )

    receipt = receipts.read(load_id)
    user_ids = receipt.select("user_id")
    delete_tasks = [
        partial(warehouse[name].delete, user_ids, "user_id") for name in RECEIPT_COLUMNS
    ]
    run_concurrently(warehouse.spark, delete_tasks)
    n_remaining = _find_user_rows(warehouse, user_ids).count()
    if n_remaining:
        raise RuntimeError(
            f"erasure {load_id} left {n_remaining} rows behind; run it again"
        )
    if folders := _find_orphan_folders_with_users(warehouse, user_ids):
        raise ErasedRowsRemainError(load_id, folders)
    return receipt


def _find_orphan_folders_with_users(
    warehouse: Warehouse, users: DataFrame
) -> list[str]:
    folders = [
        folder for name in RECEIPT_COLUMNS for folder in warehouse[name].leftovers()
    ]
    if not folders:
        return []
    orphan_rows = warehouse.spark.read.schema(users.schema).parquet(
        *folders, recursiveFileLookup=True
    )
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    matched_rows = lookup_join(
        orphan_rows.select("user_id", folder), users, ["user_id"], "left_semi"
    )
    return sorted(
        unquote(row.folder)
        for row in matched_rows.select("folder").distinct().collect()
    )


def _find_user_rows(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    user_ids_by_table = {
        name: warehouse[name].read().select("user_id") for name in RECEIPT_COLUMNS
    }
    return lookup_join(
        union_labelled("table", user_ids_by_table), users, ["user_id"], "left_semi"
    )
