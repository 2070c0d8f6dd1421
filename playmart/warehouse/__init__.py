"""Warehouse storage: Parquet tables registered in the Spark catalog under one root location."""

from playmart.operators.constraints import RefusedWriteError
from playmart.warehouse.database import Warehouse, scratch_warehouse
from playmart.warehouse.table import MissingTableError, Table

__all__ = [
    "MissingTableError",
    "RefusedWriteError",
    "Table",
    "Warehouse",
    "scratch_warehouse",
]
