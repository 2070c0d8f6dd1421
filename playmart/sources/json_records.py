"""Parse JSON text into typed rows and validate each record.

Spark's JSON reader turns ``"39"`` into null for an integer column, ignores trailing text after an
object, and does not report which field is invalid. Records are therefore read as text, parsed with
a single ``from_json``, and cast column by column.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from playmart.functions.numbers import parse_number
from playmart.operators.constraints import raise_violation
from playmart.schemas import BOOLEAN, TEXT, columns
from playmart.sources.formats import JsonPath, RecordFormat

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The key is random so that no record can spoof the end-of-input sentinel.
_SENTINEL_KEY = secrets.token_hex(12)

# Spark parses numbers with a fraction or exponent as doubles, even for string columns, which
# loses precision. This captures each such number and the preceding text so it can be quoted.
_INEXACT_NUMBER_PATTERN = (
    r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d-]++|(?:-[1-9]|\d)\d*+(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)


def read_raw_records(
    spark: SparkSession, uri: str, whole_files: bool = False
) -> DataFrame:
    """Read ``uri`` recursively, returning ``file_path`` and ``body`` per line or per whole file."""
    return _to_raw_records(
        spark.read.text(uri, wholetext=whole_files, recursiveFileLookup=True)
    )


def stream_raw_records(
    spark: SparkSession, uri: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files arriving under ``uri``, returning ``file_path`` and ``body`` per line."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_raw_records(reader.text(uri, recursiveFileLookup=True))


def _to_raw_records(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_path", F.col("value").alias("body"))


def parse_json_object(body: Column, schema: StructType | MapType) -> Column:
    """Parse ``body`` with ``schema``, returning null unless it is exactly one JSON object.

    The text is wrapped in an array with a sentinel, which parses as the second element only if
    nothing else follows the object. The result is a generator, which must be selected on its own.
    The generator also blocks predicate pushdown, which would otherwise repeat the parsing.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL_KEY, TEXT)])
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"{_SENTINEL_KEY}":""}}]'))
    parsed = F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def unwrap_object(pair: Column) -> Column:
        is_single_object = (F.size(pair) == 2) & F.get(pair, 1)[
            _SENTINEL_KEY
        ].isNotNull()
        return F.when(is_single_object, F.get(pair, 0))

    return F.explode(F.transform(F.array(parsed), unwrap_object))


def extract_fields(raw_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add ``is_object`` and each ``record_format`` column as a string, skipping blank records."""
    bool_cols = record_format.boolean_columns
    # Strings are cheaper to parse, but only variants support nested paths or tell true from "true".
    variant_keys = {
        p.key
        for name, p in record_format.path_of.items()
        if p.rest or name in bool_cols
    }
    schema = columns(
        **{
            p.key: VariantType() if p.key in variant_keys else TEXT
            for p in record_format.paths
        }
    )

    def extract_string(name: str, path: JsonPath) -> Column:
        value = F.col("record")[path.key]
        if path.rest:
            value = F.try_variant_get(value, f"${path.rest}", "variant")
        return (
            F.nullif(F.to_json(value), F.lit("null"))
            if name in bool_cols
            else value.cast(TEXT)
        )

    quoted_body = F.regexp_replace("body", _INEXACT_NUMBER_PATTERN, '$1"$2"')
    records = raw_df.filter(F.col("body").rlike(r"[^ \t\r\n]"))
    return records.withColumn("record", parse_json_object(quoted_body, schema)).select(
        *raw_df.columns,
        F.col("record").isNotNull().alias("is_object"),
        *(
            extract_string(name, path).alias(name)
            for name, path in record_format.path_of.items()
        ),
    )


def coerce_types(df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Cast extracted fields to their declared types, and add ``reason`` and ``field_name``.

    Blank numbers become null. ``reason`` is null for a valid record, and otherwise the first of
    ``not_json_object``, ``bad_number``, ``bad_boolean`` and ``too_long`` that applies.
    ``field_name`` is the first key, in code point order, that fails that check.
    """
    numeric_cols = record_format.numeric_columns
    bool_cols = record_format.boolean_columns
    casts = {n: parse_number(n, dtype) for n, dtype in numeric_cols.items()}
    casts |= {
        n: F.when(F.col(n).isin("true", "false"), F.col(n).cast(BOOLEAN))
        for n in bool_cols
    }
    parsed = df.withColumns({f"_{name}": value for name, value in casts.items()})
    checks = {
        "bad_number": {n: F.isnull(f"_{n}") & (F.trim(n) != "") for n in numeric_cols},
        "bad_boolean": {n: F.isnull(f"_{n}") & F.isnotnull(n) for n in bool_cols},
        "too_long": {
            n: F.length(n) > max_len for n, max_len in record_format.max_lengths.items()
        },
    }
    json_keys = {name: str(path) for name, path in record_format.path_of.items()}

    def build_error(reason: str, key: str | None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(key).cast(TEXT).alias("field_name")
        )

    error = F.when(~F.col("is_object"), build_error("not_json_object", None))
    for reason, conditions in checks.items():
        for name in sorted(conditions, key=json_keys.get):
            error = error.when(conditions[name], build_error(reason, json_keys[name]))
    output_cols = [name for name in df.columns if name != "is_object"]
    # As in parse_json_object, a generator blocks predicate pushdown, which would repeat the casts.
    return parsed.select(
        *(
            F.col(f"_{name}").alias(name) if name in casts else name
            for name in output_cols
        ),
        F.inline(F.array(error)),
    )


def parse_records(raw_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse raw records into typed columns, plus ``reason`` and ``field_name``."""
    return coerce_types(extract_fields(raw_df, record_format), record_format)


def read_records(
    spark: SparkSession,
    uri: str,
    record_format: RecordFormat,
    whole_files: bool = False,
) -> DataFrame:
    """Recursively read and parse all files under ``uri``."""
    return parse_records(read_raw_records(spark, uri, whole_files), record_format)


def is_invalid_record() -> Column:
    """Return a predicate matching parsed records that failed validation and cannot be staged."""
    return F.col("reason").isNotNull()


def require_valid_records(records: DataFrame) -> DataFrame:
    """Pass valid records through; fail the job on an invalid one, reporting its file and error."""
    violation = raise_violation(
        F.lit("bad record in"), "file_path", "reason", "field_name"
    )
    return records.filter(F.when(is_invalid_record(), violation).otherwise(True))
