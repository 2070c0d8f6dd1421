"""Warehouse table definitions: schemas, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(18, 0)
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

DEFAULT_BUCKETS = 8

# Metadata columns that track row lineage. They are not part of a table's declared schema.
LOAD_ID_COLUMN = "load_id"
LINEAGE_COLUMNS = {"file_path": TEXT, "delivered_on": DATE}


def columns(**types: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def alter_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given column types overridden and any new columns appended."""
    return columns(**{**{field.name: field.dataType for field in schema}, **types})


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage layout of a table.

    Attributes:
        required: the column with a NOT NULL constraint.
        identity: the column populated with generated IDs.
        sort_key: the column that files are sorted by, enabling data skipping on range scans.
        bucket_key: the column used to distribute rows across ``buckets`` buckets.
        partition_key: the column that the table is partitioned by. If unset, the table is
            partitioned by load ID.
        day_key: a date column that subpartitions each load, enabling partition pruning by day.
        traced: whether each row is stored with its source file and delivery date.
    """

    name: str
    schema: StructType
    required: str | None = None
    identity: str | None = None
    sort_key: str | None = None
    bucket_key: str | None = None
    buckets: int = DEFAULT_BUCKETS
    partition_key: str | None = None
    day_key: str | None = None
    traced: bool = False

    def __post_init__(self) -> None:
        if self.buckets < 2:
            raise ValueError(
                f"{self.name} needs at least 2 buckets, not {self.buckets}"
            )

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_key or LOAD_ID_COLUMN, *filter(None, [self.day_key])]

    @property
    def stored_schema(self) -> StructType:
        """The declared columns plus lineage metadata, with partition columns last."""
        fields = alter_schema(self.schema, **self._bookkeeping())
        data_fields = [
            field for field in fields if field.name not in self.partition_columns
        ]
        return StructType(
            [*data_fields, *(fields[name] for name in self.partition_columns)]
        )

    def as_stored(self, stored_schema: StructType, buckets: int) -> TableSpec:
        """Return a copy of this spec that matches the stored schema and bucket count."""
        declared = [
            field for field in stored_schema if field.name not in self._bookkeeping()
        ]
        has_lineage = self.traced and set(LINEAGE_COLUMNS) <= set(stored_schema.names)
        return replace(
            self, schema=StructType(declared), buckets=buckets, traced=has_lineage
        )

    def migrated(self, schema: StructType) -> TableSpec:
        """Return a copy of this spec with ``schema``, rejecting changes that could lose data."""
        types = {field.name: field.dataType for field in schema}
        if conflicts := sorted(types.keys() & self._bookkeeping().keys()):
            raise ValueError(
                f"{self.name} uses {', '.join(conflicts)} for its own bookkeeping"
            )
        for name, old in ((field.name, field.dataType) for field in self.schema):
            is_layout_key = name in (self.bucket_key, *self.partition_columns)
            if types.get(name) != old and (
                is_layout_key or not _is_type_widening(old, types.get(name))
            ):
                raise ValueError(
                    f"the new declaration of {self.name} could lose values of {name}"
                )
        return replace(self, schema=columns(**types))

    def _bookkeeping(self) -> dict[str, DataType]:
        load_columns = {} if self.partition_key else {LOAD_ID_COLUMN: TEXT}
        return (LINEAGE_COLUMNS if self.traced else {}) | load_columns

    def with_decimal_scale(self, scale: int) -> TableSpec:
        """Return a copy of this spec with the given ``scale`` on every ``DECIMAL`` column."""
        decimal_columns = [
            field.name for field in self.schema if field.dataType == DECIMAL
        ]
        scaled_types = dict.fromkeys(
            decimal_columns, DecimalType(DECIMAL.precision, scale)
        )
        return replace(self, schema=alter_schema(self.schema, **scaled_types))


def _is_type_widening(old: DataType, new: DataType | None) -> bool:
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return 0 <= new.scale - old.scale <= new.precision - old.precision
    return old == INT and new in (BIGINT, DOUBLE)


STAGING_EVENTS = TableSpec(
    "staging_events",
    columns(
        artist=TEXT,
        auth=TEXT,
        first_name=TEXT,
        gender=TEXT,
        item_in_session=INT,
        last_name=TEXT,
        length=DECIMAL,
        level=TEXT,
        location=TEXT,
        method=TEXT,
        page=TEXT,
        registration=DOUBLE,
        session_id=BIGINT,
        song=TEXT,
        status=INT,
        ts=TEXT,
        user_agent=TEXT,
        user_id=BIGINT,
    ),
    traced=True,
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    columns(
        num_songs=INT,
        artist_id=TEXT,
        artist_latitude=DECIMAL,
        artist_longitude=DECIMAL,
        artist_location=TEXT,
        artist_name=TEXT,
        song_id=TEXT,
        title=TEXT,
        duration=DECIMAL,
        year=INT,
    ),
    traced=True,
)

USERS = TableSpec(
    "users",
    columns(user_id=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT),
    required="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    "songs",
    columns(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DECIMAL),
    required="song_id",
    sort_key="song_id",
    bucket_key="artist_id",
)

# The "lattitude" misspelling is kept because downstream consumers depend on it.
ARTISTS = TableSpec(
    "artists",
    columns(
        artist_id=TEXT, name=TEXT, location=TEXT, lattitude=DECIMAL, longitude=DECIMAL
    ),
    sort_key="artist_id",
)

TIME = TableSpec(
    "time",
    columns(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=TEXT,
        year=INT,
        weekday=INT,
    ),
    required="start_time",
    sort_key="start_time",
)

SONGPLAYS = TableSpec(
    "songplays",
    columns(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        user_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        session_id=BIGINT,
        location=TEXT,
        user_agent=TEXT,
    ),
    identity="songplay_id",
    sort_key="start_time",
)

# Both groups are in load order.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# The fact table's foreign key for each dimension.
DIMENSION_KEYS = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}

# Quarantine tables for source records that fail parsing and rows that violate NOT NULL.
REJECTED_RECORDS = TableSpec(
    "rejected_records",
    columns(table_name=TEXT, file_path=TEXT, reason=TEXT, field_name=TEXT, body=TEXT),
)
REJECTED_ROWS = TableSpec(
    "rejected_rows", columns(table_name=TEXT, required_column=TEXT, row_json=TEXT)
)
