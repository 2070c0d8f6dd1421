"""Predefined load jobs. Each runs on a dataset in a scratch warehouse and returns the result."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import month_start
from playmart.operators import star
from playmart.operators.constraints import count_null_violations
from playmart.operators.joins import lookup_join
from playmart.operators.relational import create_literal_df, union_all, union_labelled
from playmart.plans import commands
from playmart.plans.file_loads import load_clean_files
from playmart.plans.load import Load, LoadOptions
from playmart.plans.publishing import publish_if_sound
from playmart.quality import comparison
from playmart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DIMENSION_KEYS,
    INT,
    LOAD_ID_COLUMN,
    REJECTED_RECORDS,
    REJECTED_ROWS,
    STAGING_TABLES,
    STAR_TABLES,
    TEXT,
    TableSpec,
    columns,
)
from playmart.scratch import materialize_all
from playmart.session import run_concurrently
from playmart.settings import Settings
from playmart.sources.dataset import Dataset
from playmart.sources.formats import read_mapping
from playmart.sources.landing import land_json, write_log_mapping
from playmart.warehouse import RefusedWriteError, Warehouse, scratch_warehouse
from playmart.warehouse.database import IMPORT_LOAD_ID, row_counts

log = logging.getLogger(__name__)

_STAGING_TABLE_NAMES = [spec.name for spec in STAGING_TABLES]
_STAR_TABLE_NAMES = [spec.name for spec in STAR_TABLES]


class _SimulatedFailure(Exception):
    """Raised to interrupt the first run in ``resume_stopped_load``."""


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and report table schemas and row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark).import_tables(
        {**_read_decoded_sources(data), **_read_prior_tables(data, _STAR_TABLE_NAMES)}
    )
    counts_before = warehouse.count_now()
    commands.reset(spark, Settings(warehouse.root.uri))
    counts_after = warehouse.count_now()
    report = []
    for name, spec in warehouse.specs.items():
        col_names = warehouse[name].read().columns
        report.append(
            (
                name,
                ",".join(col_names),
                spec.required,
                counts_before[name],
                counts_after[name],
            )
        )
    schema = columns(
        table_name=TEXT,
        column_names=TEXT,
        required_column=TEXT,
        rows_before=BIGINT,
        rows_after=BIGINT,
    )
    return create_literal_df(spark, report, schema)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging tables, preserving existing star schema rows, and report row counts."""
    warehouse = scratch_warehouse(spark).import_tables(
        _read_prior_tables(Dataset(spark, data_dir), _STAR_TABLE_NAMES)
    )
    return warehouse.create().row_counts()


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a warehouse with a star schema but no staging, and report rows dropped per table."""
    warehouse = scratch_warehouse(spark).import_tables(
        _read_prior_tables(Dataset(spark, data_dir), _STAR_TABLE_NAMES)
    )
    counts_before = warehouse.count_now(_STAR_TABLE_NAMES)
    warehouse.drop()
    report = [
        (name, counts_before.get(name), warehouse[name].exists())
        for name in warehouse.specs
    ]
    schema = columns(table_name=TEXT, rows_dropped=BIGINT, still_exists=BOOLEAN)
    return create_literal_df(spark, report, schema)


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded events to staging by column name, casting to the declared types."""
    table = scratch_warehouse(spark)["staging_events"].create()
    table.append(Dataset(spark, data_dir).read("activity_log"))
    return table.read()


def stage_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a directory tree of JSON logs using a path-mapping file, quarantining bad lines."""
    logs_path = land_json(Dataset(spark, data_dir).read("log_lines"))
    load = _create_initial_load(spark, "staging_events")
    load.stage_logs(logs_path, read_mapping(spark, write_log_mapping(spark)))
    return load.added("staging_events")


def stage_song_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a directory tree of JSON song records by key name, quarantining bad records."""
    load = _create_initial_load(spark, "staging_songs")
    load.stage_songs(land_json(Dataset(spark, data_dir).read("song_files")))
    return load.added("staging_songs")


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both JSON sources to populated staging tables and report loaded and rejected rows."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark).import_tables(_read_decoded_sources(data))
    load = commands.stage(spark, _build_delivery_settings(data, warehouse))
    return _with_rejected_counts(
        _build_growth_report(load, _STAGING_TABLE_NAMES), warehouse, REJECTED_RECORDS
    ).select(
        "table_name",
        "rows_before",
        F.col("rows_added").alias("rows_loaded"),
        F.col("rejected").alias("rows_rejected"),
        "rows_after",
    )


def strict_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or reject each log file as a whole, and report the result per file."""
    table = scratch_warehouse(spark)["staging_events"].create()
    return load_clean_files(Dataset(spark, data_dir).read("log_lines"), table)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty star schema and report row, reject and distinct key counts per table."""
    warehouse = scratch_warehouse(spark).create()
    _load_decoded(Load(warehouse), Dataset(spark, data_dir))
    keys = {**DIMENSION_KEYS, "songplays": "songplay_id"}
    totals_df = union_all(
        warehouse[name]
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, key in keys.items()
    )
    report_df = _with_rejected_counts(totals_df, warehouse, REJECTED_ROWS)
    return report_df.select("table_name", "total", "rejected", "distinct_keys")


def load_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a star schema: only new dimension keys, but all time and fact rows."""
    data = Dataset(spark, data_dir)
    load = Load(scratch_warehouse(spark).create())
    import_star_tables = partial(
        load.warehouse.import_tables, _read_prior_tables(data, _STAR_TABLE_NAMES)
    )
    run_concurrently(spark, [import_star_tables, partial(_stage_decoded, load, data)])
    load.load_star()
    return _build_growth_report(load, _STAR_TABLE_NAMES)


def etl_json_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end ETL from both JSON sources to the star schema and return the facts."""
    settings = _build_delivery_settings(
        Dataset(spark, data_dir), scratch_warehouse(spark)
    )
    return commands.etl(spark, settings).added("songplays")


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the seven tables of an archived warehouse without importing them."""
    data = Dataset(spark, data_dir)
    return row_counts(
        {**_read_decoded_sources(data), **_read_prior_tables(data, _STAR_TABLE_NAMES)}
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse, reload it from JSON and audit it, all with the same settings."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark).import_tables(
        _read_prior_tables(data, _STAR_TABLE_NAMES)
    )
    settings = _build_delivery_settings(data, warehouse)
    commands.stage(spark, settings)

    commands.reset(spark, settings)
    commands.etl(spark, settings)
    return commands.audit(spark, settings)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in a load's time step, rerun the load twice, and report row counts.

    The failure occurs at the worst point: after the write but before the step is marked complete.
    """
    data = Dataset(spark, data_dir)
    warehouse_uri = scratch_warehouse(spark).create().root.uri

    def fail_after_time_write(table_name: str) -> None:
        if table_name == "time":
            raise _SimulatedFailure

    for on_written in (fail_after_time_write, None, None):
        load = Load(Warehouse(spark, warehouse_uri), "drill", on_written=on_written)
        with suppress(_SimulatedFailure):
            _load_decoded(load, data)
    totals = load.warehouse.count_now()
    report = [
        (name, run_no, totals[name]) for name, run_no in load.finished_steps().items()
    ]
    return create_literal_df(
        spark, report, columns(table_name=TEXT, finished_in_run=INT, total=BIGINT)
    )


def rerun_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two separate loads of the same batch without a reset, and count rows after each."""
    warehouse = scratch_warehouse(spark).create()
    report = []
    for run_no in (1, 2):
        _load_decoded(Load(warehouse), Dataset(spark, data_dir))
        report += [
            (run_no, name, total) for name, total in warehouse.count_now().items()
        ]
    return create_literal_df(
        spark, report, columns(run_no=INT, table_name=TEXT, total=BIGINT)
    )


def load_monthly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month by month, overwriting staged events and appending staged songs."""
    sources = _read_decoded_sources(Dataset(spark, data_dir))
    warehouse = scratch_warehouse(spark).create()
    report, counts_before = [], dict.fromkeys(_STAR_TABLE_NAMES, 0)
    for first_day, last_day in _get_file_month_ranges(*sources.values()):
        load = Load(warehouse, f"{first_day:%Y-%m}")
        for name, df in sources.items():
            batch_df = df.filter(F.col("file_date").between(first_day, last_day))
            load.stage_rows(name, batch_df, replace=name == "staging_events")
        load.load_star()
        counts_after = warehouse.count_now(_STAR_TABLE_NAMES)
        report += [
            (
                first_day,
                name,
                counts_after[name] - counts_before[name],
                counts_after[name],
            )
            for name in _STAR_TABLE_NAMES
        ]
        counts_before = counts_after
    schema = columns(batch_month=DATE, table_name=TEXT, rows_added=BIGINT, total=BIGINT)
    return create_literal_df(spark, report, schema)


def undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load month by month, roll back the second month, and report the effect on each load.

    ``orphaned_facts`` counts a load's facts whose dimension key was removed by the rollback.
    """
    data = Dataset(spark, data_dir)
    sources = _read_decoded_sources(data)
    load_ids = []
    warehouse = (
        scratch_warehouse(spark)
        .import_tables(_read_prior_tables(data, _STAR_TABLE_NAMES))
        .create()
    )
    for first_day, last_day in _get_file_month_ranges(*sources.values()):
        load = Load(warehouse, f"{first_day:%Y-%m}")
        for name, df in sources.items():
            load.stage_rows(
                name, df.filter(F.col("file_date").between(first_day, last_day))
            )
        load.load_star(own_events_only=True)
        load_ids.append(load.load_id)

    def get_dimension_keys(name: str) -> DataFrame:
        return warehouse[name].read().select(DIMENSION_KEYS[name]).distinct()

    counts_before = _count_by_load(
        {name: warehouse[name].read_stored() for name in warehouse.specs}
    )
    keys_before = materialize_all(*map(get_dimension_keys, DIMENSION_KEYS))
    for rollback_id in load_ids[:2][-1:]:
        commands.undo(spark, Settings(warehouse.root.uri), rollback_id)

    counts_after = _count_by_load(
        {name: warehouse[name].read_stored() for name in warehouse.specs}
    )
    facts_df = warehouse["songplays"].read_stored()
    orphan_counts = _count_by_load(
        {
            name: lookup_join(
                facts_df,
                old_keys_df.subtract(get_dimension_keys(name)),
                old_keys_df.columns,
                "left_semi",
            )
            for name, old_keys_df in zip(DIMENSION_KEYS, keys_before)
        }
    )
    load_names = {IMPORT_LOAD_ID: "prior"} | dict(zip(load_ids, load_ids))
    report = [
        (
            load_name,
            table,
            *(
                counts.get((table, load_id), 0)
                for counts in (counts_before, counts_after, orphan_counts)
            ),
        )
        for load_id, load_name in load_names.items()
        for table in warehouse.specs
    ]
    metric_types = dict.fromkeys(
        ("rows_before", "rows_after", "orphaned_facts"), BIGINT
    )
    return create_literal_df(
        spark, report, columns(load_name=TEXT, table_name=TEXT, **metric_types)
    )


def publish_audited_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish per month, rejecting batches with over 0.5% duplicate facts."""
    data = Dataset(spark, data_dir)
    prior_tables = _read_prior_tables(data, ["users", "time", "songplays"])
    warehouse = scratch_warehouse(spark).import_tables(prior_tables).create()
    events_df = data.events()

    def write_batch(first_day: date, last_day: date, draft_load: Load) -> None:
        is_in_batch = F.col("file_date").between(first_day, last_day)
        draft_load.stage_rows("staging_events", events_df.filter(is_in_batch))
        staged_df = draft_load.added("staging_events")
        draft_load.load_users(staged_df)
        draft_load.load_time(staged_df)
        draft_load.load_songplays(staged_df, data.catalog())

    report = []
    for month_range in _get_file_month_ranges(events_df):
        audit_result = publish_if_sound(
            warehouse, f"{month_range[0]:%Y-%m}", partial(write_batch, *month_range)
        )
        totals = warehouse.count_now(["staging_events", *prior_tables])
        report.append(
            (
                month_range[0],
                *audit_result,
                totals["staging_events"],
                *map(totals.get, prior_tables),
            )
        )
    schema = columns(
        batch_month=DATE,
        draft_facts=BIGINT,
        repeated_facts=BIGINT,
        published=BOOLEAN,
        **dict.fromkeys(
            ("events_total", "users_total", "time_total", "facts_total"), BIGINT
        ),
    )
    return create_literal_df(spark, report, schema)


def diff_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the star schema from scratch, and list the keys whose rows have changed."""
    data = Dataset(spark, data_dir)
    load = Load(scratch_warehouse(spark).create())
    _load_decoded(load, data)
    reloaded_tables = {name: load.added(name) for name in _STAR_TABLE_NAMES}
    counts = comparison.count_old_and_new_rows(
        _read_prior_tables(data, _STAR_TABLE_NAMES), reloaded_tables, reused=True
    )
    diff_table = scratch_warehouse(spark).table(comparison.DIFFERING_ROWS)
    diff_table.append(comparison.differing_rows(counts))
    return comparison.find_differing_keys(counts)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return one row per play for each user not yet in the dimension."""
    data = Dataset(spark, data_dir)
    load = _create_incremental_load(data, "users")
    load.load_users(data.events())
    return load.added("users")


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the distinct rows for each song id not yet in the dimension."""
    data = Dataset(spark, data_dir)
    load = _create_incremental_load(data, "songs")
    load.load_songs(data.catalog())
    return load.added("songs")


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the distinct rows for each artist id not yet in the dimension."""
    data = Dataset(spark, data_dir)
    load = _create_incremental_load(data, "artists")
    load.load_artists(data.catalog())
    return load.added("artists")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension with the timestamp and calendar fields of every event."""
    load = _create_initial_load(spark, "time")
    load.load_time(Dataset(spark, data_dir).events())
    return load.added("time")


def merge_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append distinct new timestamps to a deduplicated time dimension and return the new rows."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    warehouse["time"].create().append(data.prior("time").distinct())
    load = Load(warehouse, options=LoadOptions(unique=True))
    load.load_time(data.events())
    return load.added("time")


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by joining plays to the catalog on title, artist and duration."""
    data = Dataset(spark, data_dir)
    load = _create_initial_load(spark, "songplays")
    load.load_songplays(data.events(), data.catalog())
    return load.added("songplays")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts with deterministic, gapless ids that continue from the current maximum."""
    data = Dataset(spark, data_dir)
    load = _create_incremental_load(data, "songplays", LoadOptions(gapless_ids=True))
    load.load_songplays(data.events(), data.catalog())
    return load.added("songplays").select(
        "songplay_id", "start_time", "user_id", "session_id", "song_id", "artist_id"
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict write of each dimension and report NOT NULL constraint violations."""
    data = Dataset(spark, data_dir)
    events, catalog = data.events(), data.catalog()
    warehouse = scratch_warehouse(spark)

    def try_write(name: str, df: DataFrame) -> tuple:
        table = warehouse[name].create()
        try:
            table.append(df)
        except RefusedWriteError as exc:
            log.info("refused %s", exc)
        input_count, violation_count = count_null_violations(
            df, table.spec.required
        ).first()
        return (
            name,
            table.spec.required,
            input_count,
            violation_count,
            table.read().count(),
        )

    dimensions = {
        "users": star.build_users(events),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "time": star.build_time(events),
    }
    report = run_concurrently(
        spark, [partial(try_write, name, df) for name, df in dimensions.items()]
    )
    schema = columns(
        table_name=TEXT,
        required_column=TEXT,
        offered=BIGINT,
        violations=BIGINT,
        rows_written=BIGINT,
    )
    return create_literal_df(spark, report, schema)


def sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts sorted by start time, and report each row's file and position."""
    table = scratch_warehouse(spark)["songplays"].create()
    table.append(Dataset(spark, data_dir).prior("songplays"))
    return table.read_placed().select(
        "songplay_id", "start_time", "file_name", "row_in_file"
    )


def bucketed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs bucketed by artist and sorted by id, and report each row's physical location."""
    table = scratch_warehouse(spark)["songs"].create()
    table.append(Dataset(spark, data_dir).prior("songs"))
    # Spark appends the bucket number to the file name, just before the extension.
    bucket = F.regexp_extract("file_name", r"_(\d+)\.", 1).cast("int")
    return table.read_placed().select(
        *table.spec.schema.names, bucket.alias("bucket_no"), "file_name", "row_in_file"
    )


def _read_decoded_sources(data: Dataset) -> dict[str, DataFrame]:
    return {
        "staging_events": data.read("activity_log"),
        "staging_songs": data.read("song_catalog"),
    }


def _get_file_month_ranges(*sources: DataFrame) -> list[tuple[date, date]]:
    """Return the first and last day of each month found in ``file_date``, oldest first."""
    file_dates_df = union_all(df.select("file_date") for df in sources)
    months_df = file_dates_df.select(
        month_start("file_date"), F.last_day("file_date")
    ).distinct()
    return sorted(map(tuple, months_df.collect()))


def _count_by_load(tables: dict[str, DataFrame]) -> dict[tuple[str, str], int]:
    load_id_dfs = {name: df.select(LOAD_ID_COLUMN) for name, df in tables.items()}
    counts_df = (
        union_labelled("table", load_id_dfs).groupBy("table", LOAD_ID_COLUMN).count()
    )
    return {(table, load_id): count for table, load_id, count in counts_df.collect()}


def _read_prior_tables(
    data: Dataset, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: data.prior(name) for name in table_names}


def _create_initial_load(spark: SparkSession, table_name: str) -> Load:
    warehouse = scratch_warehouse(spark)
    warehouse[table_name].create()
    return Load(warehouse)


def _create_incremental_load(
    data: Dataset, table_name: str, options: LoadOptions = LoadOptions()
) -> Load:
    return Load(
        scratch_warehouse(data.spark).import_tables(
            _read_prior_tables(data, [table_name])
        ),
        options=options,
    )


def _stage_decoded(load: Load, data: Dataset) -> None:
    """Stage both sources concurrently, since neither depends on the other."""
    write_tasks = [
        partial(load.stage_rows, name, df)
        for name, df in _read_decoded_sources(data).items()
    ]
    run_concurrently(load.warehouse.spark, write_tasks)


def _load_decoded(load: Load, data: Dataset) -> None:
    _stage_decoded(load, data)
    load.load_star()


def _build_delivery_settings(data: Dataset, warehouse: Warehouse) -> Settings:
    """Write the dataset's raw records as JSON files and return settings that point to them."""
    landing_tasks = [
        partial(land_json, data.read(name)) for name in ("log_lines", "song_files")
    ]
    logs_path, songs_path = run_concurrently(data.spark, landing_tasks)
    return Settings(
        warehouse.root.uri, logs_path, songs_path, write_log_mapping(data.spark)
    )


def _build_growth_report(load: Load, table_names: Iterable[str]) -> DataFrame:
    """Report each table's row count before the load, the rows added, and the new total."""
    is_current_load = F.col(LOAD_ID_COLUMN) == load.load_id
    return union_all(
        load.warehouse[name]
        .read_stored()
        .agg(
            F.lit(name).alias("table_name"),
            F.count_if(~is_current_load).alias("rows_before"),
            F.count_if(is_current_load).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
        for name in table_names
    )


def _with_rejected_counts(
    report_df: DataFrame, warehouse: Warehouse, quarantine_spec: TableSpec
) -> DataFrame:
    rejected_counts_df = (
        warehouse.table(quarantine_spec).read().groupBy("table_name").count()
    )
    joined_df = report_df.join(rejected_counts_df, "table_name", "left")
    return joined_df.select(*report_df.columns, F.zeroifnull("count").alias("rejected"))
