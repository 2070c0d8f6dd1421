"""Job entry points that run each report on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import audience, charts, sessions, sketches, star_schema, upgrades
from playmart.sources.dataset import Dataset
from playmart.warehouse import scratch_warehouse


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most played catalog songs."""
    dataset = Dataset(spark, data_dir)
    return charts.song_chart(dataset.events(), dataset.catalog())


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's 20 most played artists, with their previous week's rank."""
    return charts.weekly_top_artists(Dataset(spark, data_dir).events())


def top_tracks_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's top five tracks by listener count."""
    return charts.tracks_by_location(Dataset(spark, data_dir).events())


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalog by play count, with the cumulative share of all plays."""
    dataset = Dataset(spark, data_dir)
    return charts.long_tail(dataset.events(), dataset.catalog())


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pooled and per-user share of monthly paid listening time."""
    return charts.paid_listening_shares(Dataset(spark, data_dir).events())


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down free and paid plays by weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return star_schema.weekly_rhythm(dataset.prior("songplays"), dataset.prior("time"))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by level, gender and release decade, with all subtotals."""
    facts, users, songs = map(
        Dataset(spark, data_dir).prior, ("songplays", "users", "songs")
    )
    return star_schema.level_gender_decade_cube(facts, users, songs)


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a 10-degree grid."""
    dataset = Dataset(spark, data_dir)
    return star_schema.artist_location_grid(
        dataset.prior("songplays"), dataset.prior("artists")
    )


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's listening volume, artist count, paid plays and top artist."""
    return audience.user_profiles(Dataset(spark, data_dir).events())


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day listener counts for every day."""
    return audience.rolling_listeners(Dataset(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week of their first play."""
    dataset = Dataset(spark, data_dir)
    return audience.weekly_retention(dataset.events(), dataset.prior("songplays"))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest and current streak of consecutive listening days."""
    return audience.streaks(Dataset(spark, data_dir).events())


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down requests, plays, users and failures by platform."""
    return audience.platforms(Dataset(spark, data_dir).events())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session: start and end time, event and play counts, entry and exit page."""
    return sessions.session_summaries(Dataset(spark, data_dir).events())


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each track is skipped within 30 seconds."""
    return sessions.skip_rates(Dataset(spark, data_dir).events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent plays, for capacity planning."""
    return sessions.daily_peak_concurrency(Dataset(spark, data_dir).events())


def shared_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared accounts by finding users with overlapping sessions."""
    return sessions.overlapping_sessions(Dataset(spark, data_dir).events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each free listener through the upgrade funnel to their first paid play."""
    return upgrades.funnel(Dataset(spark, data_dir).events())


def tracks_before_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last track played before each upgrade, and the preceding week's play count."""
    return upgrades.listening_before_upgrades(Dataset(spark, data_dir).events())


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist and month."""
    return sketches.monthly_artist_listeners(Dataset(spark, data_dir).events())


def approx_rolling_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per location and day, then estimate 28-day listeners from the sketches."""
    table = scratch_warehouse(spark).table(sketches.LISTENER_SKETCHES)
    table.append(sketches.daily_listener_sketches(Dataset(spark, data_dir).events()))
    return sketches.rolling_listener_estimates(table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration for each week."""
    return sketches.weekly_session_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks that account for at least 0.1% of all plays, with estimated counts."""
    return sketches.heavy_hitter_tracks(Dataset(spark, data_dir).events())
