"""Load one batch of source data into the warehouse as a sequence of resumable steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart.files import SharedPath
from playmart.functions.times import TIME_ENCODINGS
from playmart.operators import star
from playmart.operators.layout import TimeRanges
from playmart.operators.short_texts import DictionaryEncoder
from playmart.schemas import REJECTED_RECORDS, REJECTED_ROWS, STAR_TABLES
from playmart.session import clone_session, run_concurrently, started_together
from playmart.sources.formats import RecordFormat, log_format, song_format
from playmart.sources.json_records import (
    is_invalid_record,
    parse_records,
    read_raw_records,
    require_valid_records,
)
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.changes import Transaction
from playmart.warehouse.table import resolve_load_id

log = logging.getLogger(__name__)

# Hash files into a fixed number of buckets to track those with invalid records in bounded memory.
_FILE_GROUP = "pmod(hash(file_path), 65536)"


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load validates and transforms its input.

    Attributes:
        strict: fail a table's write on any invalid record or null in a required column.
            Otherwise those rows are quarantined and the rest are loaded.
        unique: deduplicate dimensions to one row per new key instead of keeping every version
            or occurrence.
        gapless_ids: assign consecutive, deterministic fact ids, at the cost of one checkpoint.
        time_encoding: how to interpret ``ts``; see ``event_time``.
    """

    strict: bool = False
    unique: bool = False
    gapless_ids: bool = False
    time_encoding: str = "epoch_ms"

    def __post_init__(self) -> None:
        if self.time_encoding not in TIME_ENCODINGS:
            raise ValueError(
                f"time_encoding must be one of {', '.join(TIME_ENCODINGS)}"
            )


class Load:
    """A resumable load that writes each warehouse table at most once and commits it independently.

    Each completed step writes a marker file to its table's directory. Rerunning with the same
    ``load_id`` skips completed steps and retries the others, overwriting their previous output.
    Dropping the tables deletes the markers, so a reset clears all load history.

    Args:
        on_written: callback invoked with the table name after its rows are written and before the
            step is marked complete. It can validate the rows and raise to abort the load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str | None = None,
        options: LoadOptions = LoadOptions(),
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.load_id = resolve_load_id(load_id)
        self.options = options
        self._on_written = on_written
        runs_by_table = (
            {}
            if load_id is None
            else {name: self._runs(name) for name in warehouse.specs}
        )
        self._finished = {
            name: max(runs)
            for name, runs in runs_by_table.items()
            if any(runs.values())
        }
        self._run_no = (
            max(
                (run_no for runs in runs_by_table.values() for run_no in runs),
                default=0,
            )
            + 1
        )

    def finished_steps(self) -> dict[str, int]:
        """Map each completed table to the 1-based number of the run that completed it."""
        return dict(self._finished)

    def stage_logs(
        self, uri: str, json_paths: Sequence[str] | None = None, replace: bool = False
    ) -> None:
        """Stage the JSON log lines under ``uri``, mapping ``json_paths`` to columns by position."""
        table = self.warehouse["staging_events"]
        self._stage(
            table, uri, log_format(json_paths, table.spec.schema), False, replace
        )

    def stage_songs(
        self, uri: str, whole_files: bool = False, replace: bool = False
    ) -> None:
        """Stage the JSON song records under ``uri``, one per line or one per file."""
        table = self.warehouse["staging_songs"]
        self._stage(table, uri, song_format(table.spec.schema), whole_files, replace)

    def stage_rows(self, table_name: str, df: DataFrame, replace: bool = False) -> None:
        """Stage already parsed records, casting them to the table's schema."""
        table = self.warehouse[table_name]
        write = table.replace if replace else table.append
        self._step(table, lambda: write(df, self.load_id))

    def load_star(self, own_events_only: bool = False) -> None:
        """Load the four dimensions and then the fact table from all staged data.

        Args:
            own_events_only: exclude events staged by other loads.
        """
        events = self.warehouse["staging_events"].read(
            self.load_id if own_events_only else None
        )
        catalog = self.warehouse["staging_songs"].read()
        self._load([spec.name for spec in STAR_TABLES], events, catalog)

    def load_users(self, events: DataFrame) -> None:
        self._load(["users"], events, None)

    def load_songs(self, catalog: DataFrame) -> None:
        self._load(["songs"], None, catalog)

    def load_artists(self, catalog: DataFrame) -> None:
        self._load(["artists"], None, catalog)

    def load_time(self, events: DataFrame) -> None:
        self._load(["time"], events, None)

    def load_songplays(self, events: DataFrame, catalog: DataFrame) -> None:
        self._load(["songplays"], events, catalog)

    def added(self, table_name: str) -> DataFrame:
        """Return the rows this load has written to a table."""
        return self.warehouse[table_name].read(self.load_id)

    def undo(self) -> None:
        """Roll back this load's rows from all tables in one transaction so it can be rerun.

        Rows from other loads are unchanged, including facts that were joined to this load's songs.

        Raises:
            ValueError: if any of its rows have been merged with those of other loads.
        """
        tables = [self.warehouse[name] for name in self.warehouse.specs]
        if merged_tables := [
            table.spec.name for table in tables if self.load_id in table.merged_loads()
        ]:
            raise ValueError(
                f"load {self.load_id} was merged with others in {', '.join(merged_tables)}"
            )
        # Reset the steps first: if the rollback is interrupted, a rerun overwrites what remains.
        self.forget_steps()
        quarantine_load_ids = [
            get_quarantine_load_id(self.load_id, table) for table in tables
        ]
        with Transaction(self.warehouse.root) as transaction:
            for table in tables:
                transaction.draft(table, removed=[self.load_id])
            for quarantine_spec in (REJECTED_RECORDS, REJECTED_ROWS):
                transaction.draft(
                    self.warehouse.table(quarantine_spec), removed=quarantine_load_ids
                )
            transaction.commit()

    def forget_steps(self) -> None:
        """Mark all steps as incomplete so that the next run repeats them."""
        for table_name in list(self._finished):
            (
                self._markers(table_name) / f"undone-{self._finished.pop(table_name)}"
            ).write_text()
        self._run_no += 1

    def _markers(self, table_name: str) -> SharedPath:
        return self.warehouse[table_name].folder / f"_loads/{self.load_id}"

    def _runs(self, table_name: str) -> dict[int, bool]:
        """Map each run that completed a table to whether it is still in effect (not undone)."""
        markers = self._markers(table_name).names()
        run_numbers = (
            marker.removeprefix("run-")
            for marker in markers
            if marker.startswith("run-")
        )
        return {
            int(run_no): f"undone-{run_no}" not in markers for run_no in run_numbers
        }

    def _step(self, table: Table, write: Callable[[], object] | None) -> None:
        table_name = table.spec.name
        if table_name in self._finished or self.load_id in table.merged_loads():
            log.info("load %s: %s was finished before", self.load_id, table_name)
            return
        write()
        if self._on_written:
            self._on_written(table_name)
        (self._markers(table_name) / f"run-{self._run_no}").write_text()
        self._finished[table_name] = self._run_no
        log.info("load %s: finished %s", self.load_id, table_name)

    def _stage(
        self,
        table: Table,
        uri: str,
        record_format: RecordFormat,
        whole_files: bool,
        replace: bool,
    ) -> None:
        quarantine = (
            None if self.options.strict else self.warehouse.table(REJECTED_RECORDS)
        )

        def write() -> None:
            # Clone the session: Spark ML cannot apply a model in one that has observed a metric.
            raw_df = read_raw_records(clone_session(table.spark), uri, whole_files)
            store_records(
                raw_df, record_format, table, quarantine, self.load_id, replace
            )

        self._step(table, write)

    def _load(
        self,
        table_names: list[str],
        events: DataFrame | None,
        catalog: DataFrame | None,
    ) -> None:
        """Write tables in order, running their planning queries (counts, samples) concurrently.

        Each plan reads only the sources and its own table, so earlier writes cannot affect it.
        """

        def plan_write(table: Table) -> Callable[[], object] | None:
            if table.spec.name in self._finished:
                return None
            planner = self._plan_facts if table.spec.identity else self._plan_dimension
            return planner(table, events, catalog)

        tables = [self.warehouse[name] for name in table_names]
        with started_together(
            tables[0].spark, [partial(plan_write, target) for target in tables]
        ) as futures:
            for table, future in zip(tables, futures):
                self._step(table, future.result())

    def _plan_dimension(
        self, table: Table, events: DataFrame | None, catalog: DataFrame | None
    ) -> Callable[[], object]:
        table_name = table.spec.name
        existing_df = table.read_others(self.load_id)
        unique = self.options.unique
        encoding = self.options.time_encoding
        build = {
            "users": partial(star.build_users, events),
            "songs": partial(star.build_songs, catalog),
            "artists": partial(star.build_artists, catalog),
            "time": partial(star.build_time, events, encoding=encoding),
        }[table_name]
        arranged = table_name == "time" and not unique
        df = (
            star.build_range_partitioned_time(events, encoding)
            if arranged
            else build(existing_df, unique)
        )
        # Once users or songs is non-empty, its existing-key filter also drops null keys.
        may_have_null_key = table.spec.required and (
            existing_df is None or table_name == "time"
        )
        if self.options.strict or not may_have_null_key:
            return partial(table.append, df, self.load_id, arranged)
        return lambda: store_rows(
            df, table, self.warehouse.table(REJECTED_ROWS), self.load_id, arranged
        )

    def _plan_facts(
        self, table: Table, events: DataFrame, catalog: DataFrame
    ) -> Callable[[], object]:
        # Derive the output files' time ranges from the plays so the catalog join runs only once.
        encoding = self.options.time_encoding

        def build_facts() -> tuple[DictionaryEncoder, DataFrame]:
            encoder = DictionaryEncoder(events, star.PLAY_CONTEXT_COLUMNS)
            return encoder, star.build_songplays(
                encoder.shorten(events), catalog, encoding
            )

        (encoder, facts), time_ranges, max_id = run_concurrently(
            table.spark,
            [
                build_facts,
                lambda: TimeRanges(star.get_play_times(events, encoding), "start_time"),
                lambda: table.largest_id(table.read_others(self.load_id)),
            ],
        )
        append = partial(
            table.append,
            load_id=self.load_id,
            arranged=True,
            ids_after=max_id,
            texts=encoder,
        )
        if self.options.gapless_ids:
            return lambda: append(star.assign_fact_ids(facts, time_ranges, max_id))
        return partial(append, time_ranges.split(facts))


def get_quarantine_load_id(load_id: str, table: Table) -> str:
    """Return the load id under which rows rejected from ``table`` are quarantined."""
    return f"{load_id}.{table.spec.name}"


def store_records(
    raw_df: DataFrame,
    record_format: RecordFormat,
    table: Table,
    quarantine: Table | None,
    load_id: str,
    replace: bool = False,
) -> None:
    """Parse and write valid records. Quarantine invalid ones, or fail if ``quarantine`` is None.

    Valid records are parsed and written in one pass. Only files in a hash bucket that had an
    invalid record are read again.
    """
    write = table.replace if replace else table.append
    parsed_df = parse_records(raw_df, record_format)
    if quarantine is None:
        write(require_valid_records(parsed_df), load_id)
        return
    observation = Observation()
    invalid_buckets_agg = F.collect_set(
        F.when(is_invalid_record(), F.expr(_FILE_GROUP))
    ).cast("array<string>")
    observed_df = parsed_df.observe(
        observation, F.array_join(invalid_buckets_agg, ",").alias("faulty")
    )
    write(observed_df.filter(~is_invalid_record()), load_id)

    # Spark reports no metrics if it can determine up front that the input is empty.
    invalid_buckets = observation.get.get("faulty")
    rescan_df = raw_df.filter(
        f"{_FILE_GROUP} IN ({invalid_buckets})" if invalid_buckets else "false"
    )
    rejected_df = parse_records(rescan_df, record_format).filter(is_invalid_record())
    quarantine_df = rejected_df.withColumn("table_name", F.lit(table.spec.name))
    quarantine.append(quarantine_df, get_quarantine_load_id(load_id, table))


def store_rows(
    df: DataFrame, table: Table, quarantine: Table, load_id: str, arranged: bool = False
) -> None:
    """Append rows to ``table``, quarantining those with a null in the required column."""
    table_name = table.spec.name
    required_column = table.spec.required
    rejected_df = df.filter(F.isnull(required_column)).select(
        F.lit(table_name).alias("table_name"),
        F.lit(required_column).alias("required_column"),
        F.to_json(F.struct(*table.spec.schema.names)).alias("row_json"),
    )
    writes = [
        lambda: table.append(
            df.filter(F.isnotnull(required_column)), load_id, arranged
        ),
        lambda: quarantine.append(rejected_df, get_quarantine_load_id(load_id, table)),
    ]
    run_concurrently(table.spark, writes)
