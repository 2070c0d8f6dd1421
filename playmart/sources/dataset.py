"""Input for the built-in jobs: an archive of tables, each stored as ``<name>.parquet``.

=================  ===========================================================================
``activity_log``   parsed log records, unrounded, with the delivery date in ``file_date``
``song_catalog``   parsed song records, unrounded, with the delivery date in ``file_date``
``log_lines``      raw log lines: ``file_path``, ``line_no`` and ``body``
``song_files``     raw song files: ``file_path`` and ``body``
``prior_<table>``  a snapshot of each star schema table after previous loads
=================  ===========================================================================

A warehouse can be used instead of an archive. Its staging tables then supply the parsed records,
with the delivery date as ``file_date``, and its star schema supplies the prior tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.files import SharedPath
from playmart.functions.numbers import parse_number
from playmart.functions.times import utc_date
from playmart.operators.relational import conform_to_schema
from playmart.schemas import (
    BIGINT,
    DATE,
    DIMENSION_KEYS,
    DOUBLE,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TEXT,
    alter_schema,
    columns,
)
from playmart.warehouse import MissingTableError, Warehouse
from playmart.warehouse.database import is_warehouse

EVENTS_SCHEMA = alter_schema(STAGING_EVENTS.schema, ts=BIGINT, file_date=DATE)
CATALOG_SCHEMA = alter_schema(STAGING_SONGS.schema, file_date=DATE)

DATASET_SCHEMAS = {
    "activity_log": alter_schema(EVENTS_SCHEMA, length=DOUBLE),
    "song_catalog": alter_schema(
        CATALOG_SCHEMA, artist_latitude=DOUBLE, artist_longitude=DOUBLE, duration=DOUBLE
    ),
    "log_lines": columns(file_path=TEXT, line_no=BIGINT, body=TEXT),
    "song_files": columns(file_path=TEXT, body=TEXT),
    **{f"prior_{spec.name}": spec.schema for spec in STAR_TABLES},
}

_STAGING_TABLE_BY_SOURCE = {
    "activity_log": "staging_events",
    "song_catalog": "staging_songs",
}


class Dataset:
    """Read-only access to the tables in ``folder``, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        use_warehouse = is_warehouse(SharedPath(spark, self.folder))
        self._warehouse = Warehouse(spark, self.folder) if use_warehouse else None

    def read(self, name: str) -> DataFrame:
        schema = DATASET_SCHEMAS[name]
        if self._warehouse:
            return conform_to_schema(
                _read_staging_fallback(self._warehouse, name), schema
            )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def events(self) -> DataFrame:
        """Read the activity log, rounding ``length`` to whole seconds to match the warehouse."""
        return conform_to_schema(self.read("activity_log"), EVENTS_SCHEMA)

    def catalog(self) -> DataFrame:
        """Read the song catalog, rounding duration and coordinates to whole seconds and degrees."""
        return conform_to_schema(self.read("song_catalog"), CATALOG_SCHEMA)

    def prior(self, table: str) -> DataFrame:
        """Read the snapshot of a star schema table after previous loads."""
        return self.read(f"prior_{table}")

    def prior_dimensions(self) -> dict[str, DataFrame]:
        return {name: self.prior(name) for name in DIMENSION_KEYS}


def _read_staging_fallback(warehouse: Warehouse, name: str) -> DataFrame:
    if name.startswith("prior_"):
        return warehouse[name.removeprefix("prior_")].read()
    if name not in _STAGING_TABLE_BY_SOURCE:
        raise MissingTableError(
            f"a warehouse keeps no {name}; run this job on an archive"
        )
    table = warehouse[_STAGING_TABLE_BY_SOURCE[name]]
    # Legacy tables have no delivery date column, so fall back to the file modification date.
    modified_date = utc_date(F.unix_millis("_metadata.file_modification_time"))
    file_date = F.col("delivered_on") if table.spec.traced else modified_date
    df = table.read_stored().withColumn("file_date", file_date)
    return df.withColumn("ts", parse_number("ts", BIGINT)) if "ts" in df.columns else df
