"""Test helpers for comparing Spark output with expected results."""

import itertools
import shutil
import uuid
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart import Warehouse
from playmart.operators.relational import create_literal_df


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_literal_df(spark, tuples, schema)


def to_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def open_unregistered_copy(warehouse: Warehouse) -> Warehouse:
    """Open a warehouse copy absent from the catalog, simulating a restart without a metastore."""
    folder = warehouse.root.uri.removeprefix("file:")
    return Warehouse(
        warehouse.spark, shutil.copytree(folder, f"{folder}-{uuid.uuid4().hex[:8]}")
    )


def fail_once(monkeypatch, target: type, method_name: str, after: bool = False) -> None:
    """Patch a method so its next call raises, either before or after running the original."""
    original = getattr(target, method_name)
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("made-up crash")

    monkeypatch.setattr(target, method_name, wrapper)


def record_calls(monkeypatch, target: object, function_name: str) -> list[tuple]:
    """Spy on a function and return a list that collects each call's positional arguments."""
    original = getattr(target, function_name)
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, function_name, wrapper)
    return calls


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, in any row order, with float tolerance."""
    actual, expected = result.toArrow(), run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            matcher = (
                pytest.approx(expected_values, rel=1e-9)
                if name in double_cols
                else expected_values
            )
            assert actual[name].to_pylist() == matcher, name


def assert_facts_match_sql(facts: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that fact IDs are unique and non-null, and the other columns match the SQL result."""
    ids = facts.select("songplay_id").toArrow()["songplay_id"]
    assert ids.null_count == 0 and len(ids.unique()) == len(ids)
    assert_matches_sql(facts.drop("songplay_id"), statement, data_dir)


def parametrize_jobs(statements: dict):
    """Parametrize a test with each ``job`` and its ``statement``."""
    names = [job.__name__ for job in statements]
    return pytest.mark.parametrize(
        ("job", "statement"), list(statements.items()), ids=names
    )
