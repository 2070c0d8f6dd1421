"""Session activity and concurrency reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    from_epoch_ms,
    utc_date,
)
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import with_running
from playmart.operators.plays import SESSION_KEY, is_play, plays
from playmart.operators.relational import all_not_null, explode_columns, union_all
from playmart.scratch import materialize

_ITEM_KEY = ["session_id", "item"]


def session_spans(events: DataFrame) -> DataFrame:
    """Return the ``first_ts`` and ``last_ts`` of each session."""
    return (
        events.filter(all_not_null(*SESSION_KEY, "ts"))
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def session_summaries(events: DataFrame) -> DataFrame:
    """Return each session's time range, distinct event and play counts, and entry and exit page."""
    order_by = ["ts", "item_in_session", "page"]
    first_event = F.min(F.struct(*order_by))
    last_event = F.max(F.struct(*order_by))
    deduplicated = (
        events.filter(all_not_null(*SESSION_KEY, "ts"))
        .select(*SESSION_KEY, *order_by)
        .distinct()
    )
    return deduplicated.groupBy(*SESSION_KEY).agg(
        from_epoch_ms(first_event["ts"]).alias("start_time"),
        from_epoch_ms(last_event["ts"]).alias("end_time"),
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("plays"),
        first_event["page"].alias("entry_page"),
        last_event["page"].alias("exit_page"),
    )


def skip_rates(events: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Compute how often the next session item follows each track in under ``within_seconds``.

    The next item's min and max timestamps resolve nearly every play. Only plays that fall between
    the two, such as when users share a session id, need an as-of lookup of the next event.
    """
    valid_events = events.filter(all_not_null("session_id", "item_in_session", "ts"))
    item = F.col("item_in_session").cast("long")
    ts = F.col("ts")
    item_events = valid_events.select("session_id", item.alias("item"), "ts")
    play_events = plays(valid_events, "artist", "song").select(
        "session_id", (item + 1).alias("item"), "ts", "artist", "song"
    )
    item_spans = item_events.groupBy(*_ITEM_KEY).agg(
        F.min(ts).alias("first"), F.max(ts).alias("last")
    )
    skip_cutoff = ts + within_seconds * SECOND_MS
    unresolved_key = F.when(
        (F.col("first") < ts) & (ts <= F.col("last")), F.struct(*_ITEM_KEY, ts)
    )
    counts = materialize(
        lookup_join(
            play_events.distinct(),
            item_spans,
            _ITEM_KEY,
            "left",
            skewed_like=play_events,
        )
        .groupBy("artist", "song", unresolved_key.alias("open"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("last") >= ts).alias("followed"),
            F.count_if(F.col("first").between(ts, skip_cutoff - 1)).alias("skipped"),
        )
    )
    unresolved = materialize(
        counts.filter(all_not_null("open")).select("artist", "song", "open.*")
    )
    extra_skips = _with_next_arrival(unresolved, item_events).filter(
        F.col("next_ts") < skip_cutoff
    )
    return (
        union_all([counts, extra_skips.withColumn("skipped", F.lit(1))])
        .groupBy("artist", "song")
        .agg(*(F.sum(name).alias(name) for name in ("plays", "followed", "skipped")))
        .withColumn("skip_rate", F.try_divide("skipped", "followed"))
    )


def _with_next_arrival(play_events: DataFrame, item_events: DataFrame) -> DataFrame:
    """Add ``next_ts``: the item's earliest event timestamp at or after the row's ``ts``."""
    item_keys = play_events.select(*_ITEM_KEY).distinct()
    candidates = materialize(
        lookup_join(item_events, item_keys, _ITEM_KEY, "left_semi").distinct()
    )
    backfilled = with_running(
        union_all([play_events, candidates.withColumn("negated_ts", -F.col("ts"))]),
        _ITEM_KEY,
        block=-floor_div("ts", HOUR_MS),
        order=[F.desc("ts"), F.isnull("negated_ts")],
        maxima=["negated_ts"],
    )
    next_ts = (-F.col("running_negated_ts")).alias("next_ts")
    return backfilled.filter(F.isnull("negated_ts")).select(
        *play_events.columns, next_ts
    )


def daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the time it was first reached.

    Plays are split at midnight and become +1 and -1 deltas, netted per millisecond. Running sums
    are taken within each minute, then across each day's minutes, so no window exceeds 60,000 rows.
    """
    end_ts = F.col("ts") + F.col("length").cast("long") * SECOND_MS
    days = F.sequence(floor_div("ts", DAY_MS), floor_div(end_ts - 1, DAY_MS))
    segments = (
        plays(events, "ts")
        .filter(F.col("length") >= 1)
        .withColumn("day", F.explode(days))
    )
    day_start = F.col("day") * DAY_MS
    endpoints = explode_columns(at=[F.greatest("ts", day_start), end_ts], step=[1, -1])
    deltas = (
        segments.select("day", endpoints)
        .filter(F.col("at") < day_start + DAY_MS)
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", floor_div("at", MINUTE_MS))
    )
    minute_window = (
        Window.partitionBy("minute")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    minute_stats = (
        deltas.withColumn("rise", F.sum("step").over(minute_window))
        .groupBy("minute")
        .agg(F.sum("step").alias("net"), *_peak_aggregates("rise", "at"))
        .withColumn("play_date", utc_date("at"))
    )
    start_count = F.sum("net").over(
        Window.partitionBy("play_date").orderBy("minute")
    ) - F.col("net")
    return (
        minute_stats.withColumn("peak_plays", start_count + F.col("rise"))
        .groupBy("play_date")
        .agg(*_peak_aggregates("peak_plays", "at"))
        .select("play_date", "peak_plays", from_epoch_ms("at").alias("peak_at"))
    )


def _peak_aggregates(value_col: str, ts_col: str) -> list[Column]:
    """Return aggregates for the maximum ``value_col`` and the earliest ``ts_col`` it occurs at."""
    return [
        F.max(value_col).alias(value_col),
        F.min(F.struct(-F.col(value_col), ts_col))[ts_col].alias(ts_col),
    ]


def overlapping_sessions(events: DataFrame) -> DataFrame:
    """Return the users who had concurrent sessions, with their session and location counts.

    A sweep line avoids a self-join. A session overlaps another if and only if more than one of
    the sessions opened by its end had not yet closed at its start.
    """
    endpoints = explode_columns(
        at=[F.col("first_ts"), F.col("last_ts")], opened=[1, 0], closed=[0, 1]
    )
    boundaries = session_spans(events).select(*SESSION_KEY, endpoints)
    running_counts = with_running(
        boundaries,
        ["user_id"],
        floor_div("at", HOUR_MS),
        ["at", "closed"],
        sums=["opened", "closed"],
    )
    n_opened = F.col("running_opened")
    n_closed = F.col("running_closed")
    sessions = materialize(
        running_counts.groupBy(*SESSION_KEY).agg(
            (F.max(n_opened) - F.min(n_closed) > 1).alias("overlaps"),
            F.max(n_opened - n_closed).alias("open_at_once"),
        )
    )
    user_stats = sessions.groupBy("user_id").agg(
        F.count("*").alias("n_sessions"),
        F.count_if("overlaps").alias("overlapping_sessions"),
        F.max("open_at_once").alias("peak_sessions"),
    )
    valid_events = events.filter(
        all_not_null(*SESSION_KEY, "ts") & (F.col("location") != "")
    )
    overlapping = sessions.filter(F.col("overlaps")).select(*SESSION_KEY)
    location_counts = (
        lookup_join(
            valid_events.select(*SESSION_KEY, "location").distinct(),
            overlapping,
            SESSION_KEY,
        )
        .groupBy("user_id")
        .agg(F.count_distinct("location").alias("n_locations"))
    )
    shared_accounts = user_stats.filter(F.col("overlapping_sessions") > 0)
    return shared_accounts.join(location_counts, "user_id", "left").fillna(
        {"n_locations": 0}
    )
