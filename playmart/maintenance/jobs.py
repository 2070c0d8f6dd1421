"""Built-in maintenance jobs. Each runs on a dataset in a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playmart.maintenance import (
    dimensions,
    erasure,
    export,
    late_data,
    repeats,
    retention,
)
from playmart.operators.relational import union_all
from playmart.plans import commands
from playmart.schemas import (
    BOOLEAN,
    INT,
    LOAD_ID_COLUMN,
    REJECTED_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    USERS,
    TableSpec,
    alter_schema,
)
from playmart.scratch import materialize
from playmart.settings import Settings
from playmart.sources.dataset import Dataset
from playmart.sources.formats import default_log_paths
from playmart.sources.landing import land_json, write_log_mapping
from playmart.warehouse import Table, scratch_warehouse

_DELIVERY_DAYS = 7
_SMALL_LOADS = 24


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deduplicated user dimension from each user's latest play and report changes."""
    dataset = Dataset(spark, data_dir)
    users = _write_table(USERS, dimensions.deduplicate_users(dataset.prior("users")))
    return dimensions.merge_users(users, dataset.events())


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert catalog records into the deduplicated song dimension and report changes."""
    dataset = Dataset(spark, data_dir)
    songs = _write_table(SONGS, dimensions.deduplicate_songs(dataset.prior("songs")))
    return dimensions.merge_songs(songs, dataset.catalog())


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's subscription level history as an SCD Type 2 table."""
    history = dimensions.build_level_history(Dataset(spark, data_dir).events())
    return _write_table(dimensions.USER_LEVELS, history).read()


def consolidate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per artist, resolving conflicting catalog records by majority vote."""
    artists = dimensions.best_artist_rows(Dataset(spark, data_dir).catalog())
    return _write_table(dimensions.BEST_ARTISTS, artists).read()


def dedupe_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated activity log with each event's earliest file date."""
    events = repeats.deduplicate_events(Dataset(spark, data_dir).read("activity_log"))
    return _write_table(repeats.CLEAN_EVENTS, events).read()


def merge_facts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the fact table twice to show that the merge is idempotent."""
    dataset = Dataset(spark, data_dir)
    songplays = _write_table(
        SONGPLAYS, repeats.deduplicate_facts(dataset.prior("songplays"))
    )
    load_ids = [
        repeats.merge_facts(songplays, dataset.events(), dataset.catalog())
        for _ in range(2)
    ]
    origin = F.when(F.col(LOAD_ID_COLUMN).isin(load_ids), "new").otherwise("prior")
    return songplays.read_stored().select(
        *repeats.FACT_NATURAL_KEY, "song_id", "artist_id", origin.alias("origin")
    )


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill plays that a daily load misses because their catalog record arrived late."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    warehouse["songplays"].create()
    return late_data.backfill_plays(warehouse, dataset.events(), dataset.catalog())


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last week's delivery to a daily summary, overwriting only affected partitions."""
    events = Dataset(spark, data_dir).events()
    max_file_date = events.agg(F.max("file_date")).first()[0]
    is_new = F.col("file_date") > F.date_sub(F.lit(max_file_date), _DELIVERY_DAYS)
    summary = scratch_warehouse(spark).table(late_data.DAILY_PLAYS)

    late_data.restate_days(summary, events.filter(~is_new))
    prior_counts = materialize(
        summary.read().select("play_date", F.col("plays").alias("plays_before"))
    )
    late_data.restate_days(summary, events, delivery=events.filter(is_new))

    affected_dates = late_data.get_play_dates(events.filter(is_new)).withColumn(
        "rewritten", F.lit(True)
    )
    report = (
        summary.read()
        .join(prior_counts, "play_date", "left")
        .join(affected_dates, "play_date", "left")
    )
    return report.fillna({"plays_before": 0, "rewritten": False}).select(
        "play_date", "plays_before", "plays", "listeners", "rewritten"
    )


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled users from the staging, user and fact tables and return deletion counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark).import_tables(
        {
            "staging_events": dataset.events(),
            "users": dataset.prior("users"),
            "songplays": dataset.prior("songplays"),
        }
    )
    cancelled_users = erasure.get_cancelled_users(warehouse["staging_events"].read())
    return erasure.erase_users(warehouse, cancelled_users)


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one wide row per fact, partitioned by date, even with duplicate dimension keys."""
    dataset = Dataset(spark, data_dir)
    wide_df = export.wide_plays(dataset.prior("songplays"), dataset.prior_dimensions())
    return _write_table(export.WIDE_PLAYS, wide_df).read().drop("play_date")


def compact_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts as 24 loads that overlap in time, compact them and report row placement."""
    songplays = scratch_warehouse(spark)["songplays"].create()
    small_load_id = F.format_string(
        "small-%d", F.pmod("songplay_id", F.lit(_SMALL_LOADS))
    )
    facts = Dataset(spark, data_dir).prior("songplays")
    songplays.replace_partitions(facts.withColumn(LOAD_ID_COLUMN, small_load_id))
    files_before = (
        songplays.read_stored().select("_metadata.file_path").distinct().count()
    )

    commands.compact(spark, Settings(songplays.root.uri))
    return songplays.read_placed().withColumn(
        "files_before", F.lit(files_before).cast("long")
    )


def expire_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 21-day retention, then 14-day twice, and count archived and live plays per month."""
    dataset = Dataset(spark, data_dir)
    prior_tables = {name: dataset.prior(name) for name in ("songplays", "time")}
    warehouse = scratch_warehouse(spark).import_tables(prior_tables)
    if (
        as_of_date := prior_tables["songplays"]
        .agg(F.max("start_time").cast("date"))
        .first()[0]
    ):
        for retention_days in (21, 14, 14):
            commands.expire(
                spark, Settings(warehouse.root.uri), retention_days, as_of_date
            )

    play_counts = {
        "archived_plays": warehouse.table(retention.ARCHIVED_PLAYS).read(),
        "live_plays": retention.count_monthly_plays(warehouse["songplays"].read()),
    }
    combined_counts = union_all(
        df.withColumnRenamed("plays", name) for name, df in play_counts.items()
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in play_counts)
    return combined_counts.groupBy("play_month", "song_id", "level").agg(*totals)


def migrate_staging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the staging ``length`` column, add two columns and stage logs that populate them."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark).import_tables(
        {"staging_events": dataset.events()}
    )
    length_type = DecimalType(23, 5)
    target_schema = alter_schema(
        STAGING_EVENTS.schema, length=length_type, offline=BOOLEAN, device_volume=INT
    )
    mapping = write_log_mapping(
        spark, [*default_log_paths(), "$.offline", "$.device.volume"]
    )
    settings = Settings(
        warehouse.root.uri, land_json(dataset.read("log_lines")), log_mapping=mapping
    )

    commands.migrate(spark, settings, "staging_events", target_schema.toDDL())
    return commands.stage(spark, settings).warehouse["staging_events"].read()


def restage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage logs with ``song`` mismapped to ``length``, then fix the mapping and restage twice."""
    incorrect_paths = [path.replace("length", "song") for path in default_log_paths()]
    warehouse = scratch_warehouse(spark)
    warehouse_uri = warehouse.root.uri
    logs_uri = land_json(Dataset(spark, data_dir).read("log_lines"))
    incorrect_mapping = write_log_mapping(spark, incorrect_paths)
    correct_mapping = write_log_mapping(spark)
    first_load = commands.stage(
        spark, Settings(warehouse_uri, logs_uri, log_mapping=incorrect_mapping)
    )
    for _ in range(2):
        commands.restage(spark, Settings(warehouse_uri, log_mapping=correct_mapping))

    outcome = F.when(
        F.col(LOAD_ID_COLUMN) == first_load.load_id, "first_load"
    ).otherwise("restaged")
    staged_df = warehouse["staging_events"].read_stored().withColumn("outcome", outcome)
    quarantined_df = (
        warehouse.table(REJECTED_RECORDS)
        .read()
        .withColumn("outcome", F.lit("quarantined"))
    )
    return union_all([staged_df, quarantined_df]).select(
        "outcome", *STAGING_EVENTS.schema.names, "body"
    )


def _write_table(spec: TableSpec, df: DataFrame) -> Table:
    table = scratch_warehouse(df.sparkSession).table(spec)
    table.replace(df)
    return table
