"""A warehouse: two staging tables, the star schema, and any tables derived from them."""

from __future__ import annotations

import atexit
import copy
import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from playmart.files import SharedPath
from playmart.operators.relational import count_rows, union_labelled
from playmart.schemas import SONGS, WAREHOUSE_TABLES, TableSpec
from playmart.scratch import create_scratch_folder
from playmart.session import run_concurrently
from playmart.warehouse.changes import Transaction
from playmart.warehouse.table import Table

IMPORT_LOAD_ID = "imported"

_WAREHOUSE_MARKER = "_warehouse.json"


def is_warehouse(folder: SharedPath) -> bool:
    return (folder / _WAREHOUSE_MARKER).exists()


class Warehouse:
    """The tables under one ``location``, registered as one database in the session's catalog.

    Args:
        database: the SQL database name. Defaults to the name given at creation or a generated one.
        buckets: number of buckets for the song dimension, bucketed by artist. Defaults to 8.
        decimal_scale: decimal places kept in lengths, durations and coordinates. With the default
            of 0, plays match songs on whole seconds.

    Raises:
        ValueError: if ``buckets`` or ``decimal_scale`` differs from that of the existing tables.
            Only a ``reset`` can change them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        decimal_scale: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, location)
        self._given_name = database or self._recorded_name()
        self.database = self._given_name or self._derived_name()
        self._change: str | None = None
        self._open_database()

        songs = self._handle(SONGS)
        self._buckets = songs.spec.buckets
        self._scale = songs.spec.schema["duration"].dataType.scale
        stored_settings = f"{self._buckets} buckets and decimal scale {self._scale}"
        if self._configure(buckets, decimal_scale) and songs.exists():
            raise ValueError(
                f"{self.root.uri} has {stored_settings}; only a reset can change them"
            )

    def _configure(self, buckets: int | None, scale: int | None) -> bool:
        """Apply the settings to the specs used to create tables; return whether they changed."""
        prev_settings = self._buckets, self._scale
        self._buckets = self._buckets if buckets is None else buckets
        self._scale = self._scale if scale is None else scale
        self.specs = {
            spec.name: replace(
                spec.with_decimal_scale(self._scale), buckets=self._buckets
            )
            for spec in WAREHOUSE_TABLES
        }
        return prev_settings != (self._buckets, self._scale)

    def _handle(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.database, self.root, spec, self._change)

    def _recorded_name(self) -> str | None:
        if not is_warehouse(self.root):
            return None
        return json.loads((self.root / _WAREHOUSE_MARKER).read_text())["database"]

    def _derived_name(self) -> str:
        return f"playmart_{hashlib.sha256(self.root.uri.encode()).hexdigest()[:16]}"

    def _open_database(self) -> None:
        catalog = self.spark.catalog
        if not catalog.databaseExists(self.database):
            self.spark.sql(
                "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
                {"name": self.database, "folder": self.root.uri},
            )
            return
        db_path = SharedPath(
            self.spark, unquote(catalog.getDatabase(self.database).locationUri)
        )
        if db_path.uri != self.root.uri:
            raise ValueError(
                f"database {self.database} is at {db_path.uri}, not {self.root.uri}"
            )

    def __getitem__(self, name: str) -> Table:
        """Return one of the seven core tables, whether or not it has been created."""
        return self._handle(self.specs[name])

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``, creating it if it does not exist."""
        return self._handle(spec).create()

    def as_of(self, transaction: Transaction) -> Warehouse:
        """Return a view of this warehouse as it will be after ``transaction`` commits."""
        view = copy.copy(self)
        view._change = transaction.token
        return view

    def create(self) -> Warehouse:
        """Create any missing core tables. Existing tables keep their rows."""
        for name in self.specs:
            self[name].create()
        if not is_warehouse(self.root):
            (self.root / _WAREHOUSE_MARKER).write_text(
                json.dumps({"database": self._given_name})
            )
        return self

    def drop(self) -> None:
        """Drop the core tables if they exist. Other tables are unaffected."""
        for name in self.specs:
            self[name].drop()

    def reset(
        self, buckets: int | None = None, decimal_scale: int | None = None
    ) -> None:
        """Drop the core tables and recreate them empty, applying any new settings."""
        self._configure(buckets, decimal_scale)
        self.drop()
        self.create()

    def leftovers(self) -> list[str]:
        """Return the core tables' orphaned directories: rows were dropped but files remain."""
        return [folder for name in self.specs for folder in self[name].leftovers()]

    def import_tables(self, source_dfs: Mapping[str, DataFrame]) -> Warehouse:
        """Create tables seeded with the rows of a previous warehouse, preserving their IDs."""
        tables = {name: self[name].create() for name in source_dfs}
        run_concurrently(
            self.spark,
            [
                partial(tables[name].append, df, IMPORT_LOAD_ID, arranged=True)
                for name, df in source_dfs.items()
            ],
        )
        return self

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return exact row counts as ``table_name`` and ``total``. Raises if a table is missing."""
        return row_counts({name: self[name].read() for name in names or self.specs})

    def count_now(self, names: Iterable[str] | None = None) -> dict[str, int]:
        """Eagerly collect the row counts, for comparison with those after a later write."""
        return dict(self.row_counts(names).collect())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each DataFrame's exact row count as ``table_name`` and ``total``, in one query."""
    return union_labelled(
        "table_name", {name: count_rows(df) for name, df in tables.items()}
    )


def scratch_warehouse(spark: SparkSession, **options) -> Warehouse:
    """Create an empty warehouse in shared storage that lasts until the application exits."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse").uri, **options
    )
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_forget, warehouse)
    return warehouse


def _forget(warehouse: Warehouse) -> None:
    if SparkContext._active_spark_context is warehouse.spark.sparkContext:
        warehouse.spark.sql(f"DROP DATABASE IF EXISTS `{warehouse.database}` CASCADE")
