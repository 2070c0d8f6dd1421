"""Replays an archived table as a stream, to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.scratch import create_scratch_folder
from playmart.streaming.sink import catch_up

NUM_DELIVERIES = 3


class Feed:
    """A table split into ``NUM_DELIVERIES`` partitions that land in a watched directory in turn.

    Args:
        delivery: the zero-based delivery index of each row.
        text_by: an additional partition column. If set, the single remaining column is written as
            lines of text instead of Parquet.
    """

    def __init__(
        self, rows: DataFrame, delivery: Column, text_by: str | None = None
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = create_scratch_folder(self._spark, "waiting")
        self.watched = create_scratch_folder(self._spark, "watched")
        writer = rows.withColumn("delivery", delivery).write.mode("append")
        if text_by:
            writer.partitionBy("delivery", text_by).text(self._waiting.uri)
        else:
            writer.partitionBy("delivery").parquet(self._waiting.uri)

    @property
    def stream(self) -> DataFrame:
        """A streaming DataFrame over the Parquet files in the watched directory."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self.watched.uri, recursiveFileLookup=True)

    def land(self, delivery: int) -> None:
        partition_dir = self._waiting / f"delivery={delivery}"
        if partition_dir.exists():
            partition_dir.move_to(self.watched / f"delivery-{delivery}")


def by_file_date(rows: DataFrame) -> Column:
    """Return a delivery index splitting ``rows`` into equal ``file_date`` ranges, oldest first."""
    epoch_day = F.unix_date("file_date")
    min_day, max_day = rows.agg(
        F.zeroifnull(F.min(epoch_day)), F.zeroifnull(F.max(epoch_day))
    ).first()
    return F.floor((epoch_day - min_day) * NUM_DELIVERIES / (max_day - min_day + 1))


def replay(job: Callable[[], DataStreamWriter], *feeds: Feed) -> None:
    """Land each delivery and run ``job`` until all available data is processed.

    The query is rebuilt and stopped for each delivery, so only persisted state carries over.
    """
    for delivery in range(NUM_DELIVERIES):
        for feed in feeds:
            feed.land(delivery)
        catch_up(job())
