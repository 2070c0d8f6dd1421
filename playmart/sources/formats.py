"""Mappings from JSON record fields to staging table columns."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType, NumericType, StructType

from playmart.files import SharedPath
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS

_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\.([^.\[]+)|\['([^']+)'\]|\["([^"]+)"\])(.*)"""
)


@dataclass(frozen=True)
class JsonPath:
    """A JSON path, split into its top-level ``key`` and the nested path below it (``rest``)."""

    key: str
    rest: str = ""

    @classmethod
    def parse(cls, path: str) -> JsonPath:
        """Parse ``$.key`` or ``$['key']``, optionally followed by a nested path."""
        match = _JSON_PATH_PATTERN.fullmatch(path.strip())
        if not match:
            raise ValueError(f"{path!r} is no JSON path that starts with a key")
        return cls(match[1] or match[2] or match[3], match[4])

    def __str__(self) -> str:
        return self.key + self.rest


@dataclass(frozen=True)
class RecordFormat:
    """A schema and the source JSON path for each of its columns.

    Attributes:
        max_lengths: the maximum length in characters, keyed by string column name.
    """

    schema: StructType
    paths: Sequence[JsonPath]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.schema):
            raise ValueError(
                f"the mapping has {len(self.paths)} paths for {len(self.schema)} columns"
            )

    @property
    def path_of(self) -> dict[str, JsonPath]:
        return dict(zip(self.schema.names, self.paths))

    @property
    def numeric_columns(self) -> dict[str, NumericType]:
        return {
            f.name: f.dataType
            for f in self.schema
            if isinstance(f.dataType, NumericType)
        }

    @property
    def boolean_columns(self) -> list[str]:
        return [f.name for f in self.schema if isinstance(f.dataType, BooleanType)]


def default_log_paths(schema: StructType = STAGING_EVENTS.schema) -> list[str]:
    """Return the JSON paths for logs whose keys are the staging column names in camelCase."""
    keys = (re.sub("_(.)", lambda m: m[1].upper(), name) for name in schema.names)
    return [f"$['{key}']" for key in keys]


def log_format(
    paths: Sequence[str] | None = None, schema: StructType = STAGING_EVENTS.schema
) -> RecordFormat:
    """Build the log record format, mapping JSON paths to columns by position."""
    parsed = list(
        map(JsonPath.parse, default_log_paths(schema) if paths is None else paths)
    )
    return RecordFormat(schema, parsed, max_lengths={"gender": 1})


def song_format(schema: StructType = STAGING_SONGS.schema) -> RecordFormat:
    """Build the song record format, mapping JSON keys to columns by exact name."""
    return RecordFormat(schema, [JsonPath(name) for name in schema.names])


def read_mapping(spark: SparkSession, uri: str) -> list[str]:
    """Read the paths from a mapping file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    content = json.loads(SharedPath(spark, uri).read_text())
    paths = content.get("jsonpaths") if isinstance(content, dict) else None
    if not isinstance(paths, list) or not all(isinstance(path, str) for path in paths):
        raise ValueError(
            f'{uri} must hold an object with a list of paths under "jsonpaths"'
        )
    return paths
