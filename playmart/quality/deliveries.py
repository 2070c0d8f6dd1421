"""Log delivery audits: late-arriving, redelivered and missing events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import single_bit_mask
from playmart.functions.times import utc_date
from playmart.operators.ordered import with_previous
from playmart.operators.relational import all_not_null

# Item numbers are processed in blocks of 2**16, regardless of session length.
_ITEM_BLOCK_BITS = 16


def summarize_delivery_delays(activity_log: DataFrame) -> DataFrame:
    """Count the total, undated, late and redelivered rows per ``file_date``.

    Events are identified by a 128-bit digest, which cuts the shuffle size to a tenth. The
    probability of any collision among a trillion events is about one in 10**15.
    """
    event_columns = [name for name in activity_log.columns if name != "file_date"]
    event_counts = activity_log.groupBy(
        *_digest(event_columns),
        "file_date",
        F.datediff("file_date", utc_date("ts")).alias("delay"),
    ).count()
    first_file_date = F.min("file_date").over(
        Window.partitionBy("digest_0", "digest_1")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        event_counts.withColumn("redelivered", F.col("file_date") > first_file_date)
        .groupBy("file_date")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.isnull("delay")).alias("undated_rows"),
            count_rows_where(F.col("delay") >= 1).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
            count_rows_where(F.col("redelivered")).alias("redelivered_rows"),
        )
    )


def _digest(column_names: list[str]) -> list[Column]:
    # xxhash64 skips nulls, so hash a null indicator alongside each column.
    hash_inputs = [part for name in column_names for part in (F.isnull(name), name)]
    return [
        F.xxhash64(F.lit(salt), *hash_inputs).alias(f"digest_{salt}") for salt in (0, 1)
    ]


def find_missing_item_ranges(events: DataFrame) -> DataFrame:
    """Return the gaps in each session's item numbers, between 0 and the session's maximum."""
    item = F.col("item")
    block = F.shiftright(item, _ITEM_BLOCK_BITS)
    lagged_df = with_previous(
        _find_run_boundaries(events), ["session_id"], block, "item", "item"
    )
    expected_item = F.coalesce(F.col("previous_item") + 1, F.lit(0))
    return lagged_df.filter(F.col("starts_run") & (item > expected_item)).select(
        "session_id",
        expected_item.alias("first_missing"),
        (item - 1).alias("last_missing"),
        (item - expected_item).alias("n_missing"),
    )


def _find_run_boundaries(events: DataFrame) -> DataFrame:
    """Return the first and last ``item`` of each run of consecutive item numbers in a session.

    Items are aggregated into 64-bit bitmaps, so a session is usually shuffled as a single row.
    Runs are split at multiples of 64.
    """
    item = F.col("item_in_session")
    bitmap = F.col("present")
    bitmaps_df = (
        events.filter(all_not_null("session_id") & (item >= 0))
        .groupBy("session_id", (item - item % 64).alias("base"))
        .agg(F.bit_or(single_bit_mask(item)).alias("present"))
    )
    has_previous = F.shiftleft(bitmap, 1)
    has_next = F.shiftrightunsigned(bitmap, 1)
    boundary_mask = bitmap.bitwiseAND(F.bitwise_not(has_previous.bitwiseAND(has_next)))
    return (
        bitmaps_df.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit(boundary_mask, "place") == 1)
        .select(
            "session_id",
            (F.col("base") + F.col("place")).alias("item"),
            (F.getbit(has_previous, "place") == 0).alias("starts_run"),
        )
    )
