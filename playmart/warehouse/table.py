"""A warehouse table with idempotent writes.

Every write is a dynamic partition overwrite: Spark writes to a staging directory and swaps the
partitions in only after the whole job succeeds. An append writes to the partition for its load ID.
A failed write therefore leaves the table unchanged, and a retry overwrites the previous attempt.

The library never deletes table files itself. For managed tables, Spark's catalog deletes dropped
data. For external tables, the remaining files are marked as dropped, excluded from reads, and
listed by ``leftovers``.
"""

from __future__ import annotations

import itertools
import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.files import SharedPath
from playmart.operators.constraints import refusals_of, require_not_null
from playmart.operators.joins import lookup_join
from playmart.operators.layout import (
    bucket_number,
    partition_by_group,
    partition_by_range,
)
from playmart.operators.numbering import with_unique_ids
from playmart.operators.relational import conform_to_schema, null_safe_anti_join
from playmart.operators.short_texts import DictionaryEncoder
from playmart.schemas import LOAD_ID_COLUMN, LINEAGE_COLUMNS, TableSpec
from playmart.scratch import cached
from playmart.session import set_table_columns
from playmart.warehouse.changes import (
    Transaction,
    TableMetadataLog,
    PendingTableChange,
    get_commit_marker_path,
)

log = logging.getLogger(__name__)

_TABLE_MARKER = "_table.json"
_DROPPED_MARKER = "_dropped"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a table is used before it has been created."""


def resolve_load_id(load_id: str | None) -> str:
    """Return ``load_id`` if it is path-safe, or generate a time-sortable ID if it is ``None``."""
    if load_id is None:
        return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
        raise ValueError(
            f"load id {load_id!r} may only hold letters, digits, '_', '.' and '-'"
        )
    return load_id


class Table:
    """A warehouse table. Concurrent writers are not supported.

    Args:
        spec: Definition used to create the table. Once it exists, the stored definition applies.
        transaction_id: Token of a ``Transaction`` that this instance treats as committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: SharedPath,
        spec: TableSpec,
        transaction_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.name = f"`{database}`.`{spec.name}`"
        self._database = database
        self._wanted = spec
        self._change = transaction_id
        self._partition = spec.partition_columns[0]

    @cached_property
    def spec(self) -> TableSpec:
        """The table definition, with the schema and bucket count of the stored table."""
        marker = self.folder / _TABLE_MARKER
        if not marker.exists():
            return self._wanted
        metadata = json.loads(marker.read_text()) | self._journal.read()
        return self._wanted.as_stored(
            StructType.fromJson(metadata["schema"]), metadata["buckets"]
        )

    @property
    def folder(self) -> SharedPath:
        """The data directory: the table name, plus a numeric suffix if a dropped table uses it."""
        return next(folder for folder in self._folders() if not _is_dropped(folder))

    def exists(self) -> bool:
        """Return whether the table has been created.

        Without a metastore, Spark's catalog does not persist across sessions. A table created
        here by an earlier session is then re-registered as an external table.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        folder = self.folder
        if not (folder / _TABLE_MARKER).exists():
            return False
        self._declare(external=True)
        self.spark.catalog.recoverPartitions(self.name)
        self._drop_partitions(
            [name for name in self._partitions() if _is_dropped(folder / name)]
        )
        return True

    def create(self) -> Table:
        """Create the table if it does not exist. Fail if its directory contains unrelated files."""
        if not self.exists():
            folder = self.folder
            if folder.names():
                raise FileExistsError(
                    f"{folder.uri} holds files that belong to no warehouse table"
                )
            self.spec = spec = self._wanted
            self._declare(external=not folder.uri.endswith(spec.name))
            metadata = {
                "schema": spec.stored_schema.jsonValue(),
                "buckets": spec.buckets,
            }
            (folder / _TABLE_MARKER).write_text(json.dumps(metadata))
        return self

    def drop(self) -> None:
        """Drop the table, if it exists. Spark deletes its files unless it is an external table."""
        if not self.exists():
            return
        self.spark.sql(f"DROP TABLE {self.name}")
        _mark_dropped_if_exists(self.folder)

    def migrate(self, schema: StructType) -> None:
        """Add columns or widen types without rewriting files. Existing data is converted on read.

        Raises:
            ValueError: If the migration could lose data. The table is left unchanged.
        """
        self._require()
        migrated_spec = self.spec.migrated(schema)
        if migrated_spec != self.spec:
            stored_schema = migrated_spec.stored_schema
            data_schema = stored_schema[: -len(migrated_spec.partition_columns)]
            set_table_columns(self.spark, self.name, data_schema)
            self._journal.update(schema=stored_schema.jsonValue())
            self.spec = migrated_spec

    def leftovers(self) -> list[str]:
        """List dropped partition directories still in storage, including those of dropped tables."""

        def list_partition_dirs(table_dir: SharedPath) -> list[SharedPath]:
            folders = [table_dir]
            for _ in self.spec.partition_columns:
                folders = [
                    path / name
                    for path in folders
                    for name in path.names()
                    if "=" in name
                ]
            return folders

        orphaned_dirs = [
            folder for folder in list_partition_dirs(self.folder) if _is_dropped(folder)
        ]
        for dropped_table_dir in itertools.takewhile(_is_dropped, self._folders()):
            orphaned_dirs += list_partition_dirs(dropped_table_dir)
        return [folder.uri for folder in orphaned_dirs]

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to a single load."""
        df = self.read_stored(None if load_id is None else [load_id])
        return df.select(*self.spec.schema.names)

    def read_others(self, load_id: str) -> DataFrame | None:
        """Read all loads except ``load_id``, or return ``None`` if there are no other loads."""
        if not self.loads() - {load_id}:
            return None
        df = self.read_stored().filter(F.col(LOAD_ID_COLUMN) != load_id)
        return df.select(*self.spec.schema.names)

    def read_stored(self, load_ids: Iterable[str] | None = None) -> DataFrame:
        """Read all stored columns, including lineage columns, optionally filtered by load ID."""
        self._require()
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if self.spec.partition_key:
            return df
        load_col = F.col(LOAD_ID_COLUMN)
        hidden_ids = self._hidden()
        if load_ids is not None:
            return df.filter(load_col.isin(set(load_ids) - hidden_ids))
        # Spark needs a partition filter to estimate a partitioned table's size for join planning.
        return df.filter(
            ~load_col.isin(hidden_ids) if hidden_ids else load_col.isNotNull()
        )

    def read_placed(self) -> DataFrame:
        """Read all rows with their physical location, as ``file_name`` and ``row_in_file``."""
        return self.read_stored().select(
            *self.spec.schema.names,
            "_metadata.file_name",
            F.col("_metadata.row_index").alias("row_in_file"),
        )

    def loads(self) -> set[str]:
        """Return the IDs of the loads that have rows in the table."""
        self._require()
        return set(map(_get_first_partition_value, self._partitions())) - self._hidden()

    def merged_loads(self) -> set[str]:
        """Return the IDs of loads merged into others. These cannot be rerun or rolled back."""
        self.settle()
        return set(self._journal.read().get("merged", ()))

    def largest_id(self, df: DataFrame | None) -> int:
        """Return the maximum value of the identity column in ``df``, or 0 if there is none."""
        return 0 if df is None else df.agg(F.max(self.spec.identity)).first()[0] or 0

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        arranged: bool = False,
        ids_after: int | None = None,
        texts: DictionaryEncoder | None = None,
    ) -> str:
        """Append rows, matching columns by name and casting their types. Return the load ID.

        Args:
            load_id: Identifies this append. Reusing an ID overwrites the rows of that load.
            arranged: Whether ``df`` is already suitably partitioned, so each file can be sorted
                without a shuffle. If it needs IDs, it must not exceed the shuffle partition count.
            ids_after: Exclusive lower bound for the IDs generated when ``df`` lacks the identity
                column. Defaults to the maximum ID across all other loads.
            texts: Encoder used to dictionary-encode columns of ``df``, none of which may be a table
                key. Values stay encoded during the shuffle and sort, and are decoded for storage.
        """
        if self.spec.partition_key:
            raise ValueError(
                f"{self.spec.name} keeps no loads; use upsert or replace_partitions"
            )
        load_id = resolve_load_id(load_id)
        if load_id in self.merged_loads():
            raise ValueError(
                f"load {load_id} of {self.spec.name} has been merged with others"
            )
        df = self._checked(df)
        if self.spec.bucket_key or not arranged:
            df = self._distributed(df)
        if texts:
            # Sort while the values are still encoded, so the write needs no further sort.
            sort_key = self.spec.sort_key
            df = texts.restore(df.sortWithinPartitions(sort_key) if sort_key else df)
        if self.spec.identity and self.spec.identity not in df.columns:
            if ids_after is None:
                ids_after = self.largest_id(self.read_others(load_id))
            df = with_unique_ids(df, self.spec.identity, ids_after)
        is_rerun = (self.folder / f"{LOAD_ID_COLUMN}={load_id}").exists()
        self._write(
            df.withColumn(LOAD_ID_COLUMN, F.lit(load_id)), [load_id] if is_rerun else []
        )
        return load_id

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        For a table partitioned by load ID, this is atomic even if interrupted. A table with a
        partition key is overwritten one partition at a time.
        """
        self.settle()
        if self.spec.partition_key:
            self.replace_partitions(df, self.loads())
        elif other_load_ids := self.loads() - {load_id}:
            self.exchange(other_load_ids, df, load_id)
        else:
            self.append(df, load_id)

    def exchange(
        self,
        load_ids: Iterable[str],
        df: DataFrame,
        load_id: str | None = None,
        arranged: bool = False,
        merges: bool = False,
    ) -> None:
        """Atomically remove the given loads and ``append`` ``df`` as a new load.

        Args:
            merges: Whether to record the removed loads in ``merged_loads``.
        """
        load_id = resolve_load_id(load_id)
        with Transaction(self.root) as transaction:
            transaction.draft(self, [load_id], load_ids, merges).append(
                df, load_id, arranged
            )
            transaction.commit()

    def replace_partitions(self, df: DataFrame, superseded: Iterable = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any other ``superseded`` ones."""
        self._write(self._distributed(self._checked(df)), superseded)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing existing rows that match on ``keys``.

        Only the partitions present in ``updates_df`` are scanned and rewritten.
        """
        with cached(
            conform_to_schema(updates_df, self.spec.stored_schema)
        ) as incoming_df:
            partitions = self.partitions_of(incoming_df)
            retained_df = null_safe_anti_join(
                self.read_stored().filter(self._within(partitions)), incoming_df, keys
            )
            self.replace_partitions(retained_df.unionByName(incoming_df))

    def delete(self, keys_df: DataFrame, key: str) -> None:
        """Delete rows whose ``key`` is in ``keys_df``, rewriting only the affected partitions."""
        self.settle()
        stored_df = self.read_stored()
        partitions = self.partitions_of(
            lookup_join(stored_df, keys_df, [key], "left_semi")
        )
        if partitions:
            retained_df = lookup_join(
                stored_df.filter(self._within(partitions)), keys_df, [key], "left_anti"
            )
            self.replace_partitions(retained_df, partitions)

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values in ``df``, such as load IDs or dates."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def as_of(self, transaction_id: str) -> Table:
        """Return a view of this table that treats the given ``Transaction`` as committed."""
        return Table(
            self.spark, self._database, self.root, self._wanted, transaction_id
        )

    def begin(self, pending: PendingTableChange) -> None:
        """Enlist this table in a ``Transaction`` by recording its pending change."""
        self._require()
        self.settle()
        self._journal.update(pending=pending)

    def is_drafting(self, transaction_id: str) -> bool:
        """Return whether the given ``Transaction`` is still pending on this table."""
        pending = self._pending()
        return pending is not None and pending.token == transaction_id

    def settle(self) -> None:
        """Finalize another writer's ``Transaction`` if it committed; otherwise roll it back."""
        pending = self._pending()
        if pending is None or pending.token == self._change:
            return
        self._require()
        self._drop_partitions(self._partitions(self._hidden()))
        merged_ids = self._journal.read().get("merged", [])
        if pending.merges and self._is_committed(pending):
            merged_ids += pending.removed
        self._journal.update(pending=None, merged=merged_ids)

    @property
    def _journal(self) -> TableMetadataLog:
        return TableMetadataLog(self.folder / "_journal")

    def _pending(self) -> PendingTableChange | None:
        entry = self._journal.read().get("pending")
        return entry and PendingTableChange(*entry)

    def _is_committed(self, pending: PendingTableChange) -> bool:
        return (
            pending.token == self._change
            or get_commit_marker_path(self.root, pending.token).exists()
        )

    def _hidden(self) -> set[str]:
        if (pending := self._pending()) is None:
            return set()
        return set(pending.removed if self._is_committed(pending) else pending.added)

    def _folders(self) -> Iterator[SharedPath]:
        yield self.root / self._wanted.name
        yield from (
            self.root / f"{self._wanted.name}.{suffix}" for suffix in itertools.count(2)
        )

    def _partitions(self, values: Iterable | None = None) -> list[str]:
        """List partition paths, optionally filtered by values of the first partition column."""
        names = [
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        if values is None:
            return names
        target_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return [
            name for name in names if _get_first_partition_value(name) in target_values
        ]

    def _within(self, partitions: set) -> Column:
        predicate = F.col(self._partition).isin(partitions - {None})
        return (
            predicate | F.isnull(self._partition) if None in partitions else predicate
        )

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(
                f"table {self.spec.name} is missing from {self.root.uri}"
            )

    def _declare(self, external: bool) -> None:
        spec = self.spec
        fields = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in spec.stored_schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({fields}) USING parquet",
            "OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')",
            f"PARTITIONED BY ({', '.join(spec.partition_columns)})",
        ]
        if spec.bucket_key:
            sort_clause = f"SORTED BY ({spec.sort_key})" if spec.sort_key else ""
            clauses.append(
                f"CLUSTERED BY ({spec.bucket_key}) {sort_clause} INTO {spec.buckets} BUCKETS"
            )
        if external:
            escaped_uri = self.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
            clauses.append(f"LOCATION '{escaped_uri}'")
        self.spark.sql(" ".join(clauses))

    def _checked(self, df: DataFrame) -> DataFrame:
        return require_not_null(df, self.spec.required) if self.spec.required else df

    def _distributed(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        if spec.bucket_key:
            return partition_by_group(df, bucket_number(spec.bucket_key, spec.buckets))
        if partition_key := spec.partition_key or spec.day_key:
            return partition_by_group(df, F.col(partition_key))
        return partition_by_range(df, spec.sort_key) if spec.sort_key else df

    def _write(self, df: DataFrame, superseded: Iterable) -> None:
        """Write ``df`` in one job, then drop superseded partitions that were not overwritten."""
        self._require()
        spec = self.spec
        folder = self.folder
        superseded = list(superseded)
        df = conform_to_schema(
            _add_lineage_columns(df) if spec.traced else df, spec.stored_schema
        )
        if spec.sort_key and not spec.bucket_key:
            df = df.sortWithinPartitions(*spec.partition_columns, spec.sort_key)
        names = self._partitions(superseded) if superseded else []
        files_before = {name: (folder / name).names() for name in names}
        with refusals_of(spec.name):
            df.write.insertInto(self.name, overwrite=True)
        self._drop_partitions(
            [name for name in names if (folder / name).names() == files_before[name]]
        )

    def _drop_partitions(self, names: Sequence[str]) -> None:
        if not names:
            return
        clauses = ", ".join(map(_build_partition_clause, names))
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")
        folder = self.folder
        for name in names:
            _mark_dropped_if_exists(folder / name)


def _add_lineage_columns(df: DataFrame) -> DataFrame:
    """Add missing lineage columns: a null source file, and ``file_date`` or today's UTC date."""
    ingest_date = (
        F.col("file_date")
        if "file_date" in df.columns
        else F.lit(datetime.now(UTC).date())
    )
    defaults = zip(LINEAGE_COLUMNS, (F.lit(None), ingest_date))
    return df.withColumns(
        {name: value for name, value in defaults if name not in df.columns}
    )


def _get_first_partition_value(partition: str) -> str:
    return partition.split("/")[0].partition("=")[2]


def _build_partition_clause(partition: str) -> str:
    values = re.sub("=([^/]*)", r" = '\1'", partition).replace(
        f"'{_NULL_PARTITION}'", "NULL"
    )
    return f"PARTITION ({values.replace('/', ', ')})"


def _is_dropped(folder: SharedPath) -> bool:
    return (folder / _DROPPED_MARKER).exists()


def _mark_dropped_if_exists(folder: SharedPath) -> None:
    """Mark external table data that Spark left behind after a drop, so it is not re-registered."""
    if folder.exists() and not _is_dropped(folder):
        (folder / _DROPPED_MARKER).write_text()
        log.warning("%s is no longer used, but its files remain", folder.uri)
