"""Retention policy for the fact table. Expired facts are archived as monthly counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import month_start
from playmart.schemas import BIGINT, DATE, TEXT, TableSpec, columns
from playmart.warehouse import Warehouse
from playmart.warehouse.changes import Transaction
from playmart.warehouse.table import resolve_load_id

# Each run appends its own counts, so sum the rows to get a song's monthly total.
ARCHIVED_PLAYS = TableSpec(
    "archived_plays", columns(play_month=DATE, song_id=TEXT, level=TEXT, plays=BIGINT)
)


def count_monthly_plays(facts: DataFrame) -> DataFrame:
    """Count facts per calendar month, song and level."""
    month = month_start("start_time").alias("play_month")
    return facts.groupBy(month, "song_id", "level").agg(F.count("*").alias("plays"))


def expire_facts(warehouse: Warehouse, as_of_date: date, retention_days: int) -> None:
    """Roll up and delete facts dated ``retention_days`` or more before ``as_of_date``.

    The rollup into ``archived_plays`` and the delete commit atomically, so an interrupted run
    cannot lose or double-count facts. Expired time dimension rows are deleted afterwards. Facts
    with a null ``start_time`` are retained, and only loads with expired rows are rewritten.
    """
    cutoff = F.lit(as_of_date - timedelta(retention_days - 1)).cast("timestamp_ntz")
    is_expired = F.col("start_time") < cutoff
    is_retained = ~is_expired | F.isnull("start_time")

    songplays = warehouse["songplays"]
    archive = warehouse.table(ARCHIVED_PLAYS)
    if affected_partitions := songplays.partitions_of(
        songplays.read_stored().filter(is_expired)
    ):
        facts = songplays.read_stored(affected_partitions)
        load_id = resolve_load_id(None)
        with Transaction(warehouse.root) as txn:
            txn.draft(archive, [load_id]).append(
                count_monthly_plays(facts.filter(is_expired)), load_id
            )
            songplays_draft = txn.draft(
                songplays, [load_id], affected_partitions, merges=True
            )
            songplays_draft.append(facts.filter(is_retained), load_id, arranged=True)
            txn.commit()

    time_dim = warehouse["time"]
    if affected_partitions := time_dim.partitions_of(
        time_dim.read_stored().filter(is_expired)
    ):
        time_dim.replace_partitions(
            time_dim.read_stored(affected_partitions).filter(is_retained),
            affected_partitions,
        )
