"""Tests for the warehouse table lifecycle, failed writes and retries."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playmart import Warehouse
from playmart.schemas import (
    BIGINT,
    DATE,
    SONGPLAYS,
    SONGS,
    TEXT,
    USERS,
    TableSpec,
    alter_schema,
    columns,
)
from playmart.warehouse import MissingTableError, RefusedWriteError, Table
from playmart.warehouse.changes import Transaction
from tests import helpers
from tests.helpers import to_multiset, create_df, get_executed_plan

NOTES = TableSpec("notes", columns(id=BIGINT, text=TEXT, day=DATE), partition_key="day")
MONDAY = date(2021, 1, 4)
TUESDAY = date(2021, 1, 5)


def users(spark, *ids):
    return create_df(spark, USERS.schema, [{"user_id": user_id} for user_id in ids])


def read_user_ids(warehouse):
    return sorted(row.user_id for row in warehouse["users"].read().collect())


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def test_reset_truncates_only_builtin_tables(spark, warehouse, tmp_path):
    warehouse["users"].append(users(spark, 1))
    notes = warehouse.table(NOTES)
    notes.replace(create_df(spark, NOTES.schema, [(1, "kept", MONDAY)]))
    assert warehouse.create().count_now()["users"] == 1

    for _ in range(2):
        warehouse.reset()
        assert warehouse.count_now() == dict.fromkeys(warehouse.specs, 0)
    assert not list_data_files(tmp_path / "warehouse/users")
    assert notes.read().count() == 1


def test_row_counts_raises_on_missing_table(warehouse):
    warehouse["artists"].drop()
    with pytest.raises(MissingTableError, match="table artists is missing"):
        warehouse.row_counts()


def test_reset_fails_on_unrelated_files_without_deleting_them(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users/thesis.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).reset()
    assert (tmp_path / "users/thesis.txt").exists()


def test_rejects_conflicting_database_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="is at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_registers_tables_missing_from_catalog(spark, warehouse, tmp_path):
    warehouse["users"].append(users(spark, 1))
    copy_dir = shutil.copytree(tmp_path / "warehouse", tmp_path / "it's a copy")
    for conflicting_settings in ({"buckets": 5}, {"decimal_scale": 2}):
        with pytest.raises(ValueError, match="8 buckets and decimal scale 0"):
            Warehouse(spark, str(copy_dir), **conflicting_settings)
    reopened = Warehouse(spark, str(copy_dir))
    reopened["users"].append(users(spark, 2))
    assert read_user_ids(Warehouse(spark, str(copy_dir))) == [1, 2]
    assert reopened["songs"].exists()
    assert (
        "INTO 8 BUCKETS"
        in spark.sql(f"SHOW CREATE TABLE {reopened['songs'].name}").first()[0]
    )

    files = list_data_files(copy_dir)
    reopened.reset()
    reopened["users"].append(users(spark, 3))
    orphan_dirs = {
        Path(directory.removeprefix("file:")) for directory in reopened.leftovers()
    }
    assert orphan_dirs == {file.parent for file in files}
    for directory in orphan_dirs:
        shutil.rmtree(directory)
    assert read_user_ids(
        Warehouse(spark, str(shutil.copytree(copy_dir, tmp_path / "again")))
    ) == [3]


def test_overwritten_rows_do_not_reappear_after_reregistration(
    spark, warehouse, tmp_path
):
    def open_notes_copy(source_name, target_name):
        copy_dir = shutil.copytree(tmp_path / source_name, tmp_path / target_name)
        return Warehouse(spark, str(copy_dir)).table(NOTES)

    warehouse.table(NOTES).replace(
        create_df(spark, NOTES.schema, [(1, "a", MONDAY), (2, "b", None)])
    )
    open_notes_copy("warehouse", "second").replace(
        create_df(spark, NOTES.schema, [(3, "c", TUESDAY)])
    )
    assert len(list_data_files(tmp_path / "second")) == 3

    open_notes_copy("second", "third").upsert(
        create_df(spark, NOTES.schema, [(4, "d", MONDAY)]), ["id"]
    )
    assert to_multiset(open_notes_copy("third", "fourth").read()) == to_multiset(
        [(3, "c", TUESDAY), (4, "d", MONDAY)]
    )


def test_append_with_same_load_id_overwrites_load(spark, warehouse):
    table = warehouse["users"]
    table.append(users(spark, 1), "first")
    for ids in ([2, 3], [2, 4], []):
        table.append(users(spark, *ids), "second")
        assert read_user_ids(warehouse) == [1, *ids]
    with pytest.raises(ValueError, match="load id"):
        table.append(users(spark, 5), "../outside")


def test_rejected_write_leaves_table_unchanged(spark, warehouse):
    warehouse["users"].append(users(spark, 1), "first")
    for load_id in ("first", "second"):
        with pytest.raises(RefusedWriteError, match="users: .* user_id"):
            invalid_df = users(spark, 2, None, 3).repartition(3)
            warehouse["users"].append(invalid_df, load_id, arranged=True)
    assert read_user_ids(warehouse) == [1]


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse["users"]
    table.append(users(spark, 1, 2))
    table.replace(table.read().withColumn("user_id", F.col("user_id") * 10))
    assert read_user_ids(warehouse) == [10, 20]
    with pytest.raises(RefusedWriteError):
        table.replace(
            table.read().withColumn("user_id", F.nullif("user_id", F.lit(20)))
        )
    assert read_user_ids(warehouse) == [10, 20]


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_overwrite_is_not_visible(spark, warehouse, monkeypatch, after):
    warehouse["users"].append(users(spark, 1))
    helpers.fail_once(monkeypatch, Table, "_write", after)
    helpers.fail_once(monkeypatch, Transaction, "__exit__")
    with pytest.raises(InterruptedError):
        warehouse["users"].replace(users(spark, 2))
    assert (
        read_user_ids(warehouse)
        == read_user_ids(helpers.open_unregistered_copy(warehouse))
        == [1]
    )


def test_commit_fails_after_concurrent_write(spark, warehouse):
    with Transaction(warehouse.root) as txn, pytest.raises(
        RuntimeError, match="while a change"
    ):
        txn.draft(warehouse["users"], ["draft"]).append(users(spark, 1), "draft")
        warehouse["users"].append(users(spark, 2))
        txn.commit()
    assert read_user_ids(warehouse) == [2]


def test_only_affected_partitions_are_rewritten(spark, warehouse, tmp_path):
    notes = warehouse.table(NOTES)
    notes.replace(
        create_df(
            spark, NOTES.schema, [(1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", None)]
        )
    )
    monday_files = list_data_files(tmp_path / f"warehouse/notes/day={MONDAY}")

    notes.upsert(
        create_df(spark, NOTES.schema, [(2, "B", TUESDAY), (None, "d", TUESDAY)]),
        ["id"],
    )
    notes.delete(create_df(spark, "id long", [(3,), (9,)]), "id")
    assert to_multiset(notes.read()) == to_multiset(
        [(1, "a", MONDAY), (2, "B", TUESDAY), (None, "d", TUESDAY)]
    )
    assert monday_files and monday_files <= list_data_files(tmp_path)

    notes.replace(create_df(spark, NOTES.schema, [(4, "e", None)]))
    assert to_multiset(notes.read()) == to_multiset([(4, "e", None)])
    assert len(list_data_files(tmp_path / "warehouse/notes")) == 1


def test_ids_continue_across_appends(spark, warehouse, many_partitions):
    table = warehouse["songplays"]
    table.append(create_df(spark, SONGPLAYS.schema, [{"songplay_id": 500}]))
    for _ in range(2):
        table.append(create_df(spark, SONGPLAYS.schema, [{}] * 40).drop("songplay_id"))
    ids = [row.songplay_id for row in table.read().collect()]
    assert len(set(ids)) == 81 and min(ids) == 500


def test_appends_preserve_bucketing(spark, warehouse):
    table = warehouse["songs"]
    for load in range(2):
        songs = [
            {"song_id": f"SO{load}{n}", "artist_id": f"AR{n % 9}"} for n in range(40)
        ]
        table.append(create_df(spark, SONGS.schema, songs))
    artist_counts = table.read().groupBy("artist_id").count()
    assert len(artist_counts.collect()) == 9
    assert "Exchange" not in get_executed_plan(artist_counts)


def test_reset_preserves_stored_settings_unless_overridden(spark, tmp_path):
    def read_settings():
        spec = Warehouse(spark, str(tmp_path))["songs"].spec
        return spec.buckets, spec.schema["duration"].dataType.scale

    Warehouse(spark, str(tmp_path), buckets=3, decimal_scale=5).create()
    Warehouse(spark, str(tmp_path)).reset()
    assert read_settings() == (3, 5)
    Warehouse(spark, str(tmp_path)).reset(decimal_scale=1)
    assert read_settings() == (3, 1)


def test_schema_migration_preserves_rows_and_persists_after_reopen(
    spark, warehouse, tmp_path
):
    songs = warehouse["songs"]
    songs.append(
        create_df(spark, SONGS.schema, [("SO1", "A", "AR1", 1999, Decimal(10**18 - 1))])
    )
    changes = [{"load_id": TEXT}, {"duration": DecimalType(18, 2)}, {"year": TEXT}]
    invalid_schemas = [
        SONGS.schema[:-1],
        *(alter_schema(SONGS.schema, **change) for change in changes),
    ]
    for schema in invalid_schemas:
        with pytest.raises(ValueError, match="could lose|bookkeeping"):
            songs.migrate(schema)

    files = list_data_files(tmp_path)
    widened_schema = alter_schema(
        SONGS.schema, year=BIGINT, duration=DecimalType(20, 2), genre=TEXT
    )
    for _ in range(2):
        warehouse["songs"].migrate(widened_schema)
    assert list_data_files(tmp_path) == files
    old_row = ("SO1", "A", "AR1", 1999, 10**18 - 1, None)
    new_row = ("SO2", "B", "AR1", 2**40, Decimal("1.25"), "pop")
    for target_warehouse in (helpers.open_unregistered_copy(warehouse), warehouse):
        target_warehouse["songs"].append(create_df(spark, widened_schema, [new_row]))
        assert to_multiset(target_warehouse["songs"].read()) == to_multiset(
            [old_row, new_row]
        )
