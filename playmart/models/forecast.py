"""A seasonal forecast of plays per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import HOUR_MS, from_epoch_ms
from playmart.models.evaluation import EvaluationResult
from playmart.operators.plays import plays
from playmart.scratch import materialize

LEVELS = ["free", "paid"]


def hourly_plays(
    events: DataFrame, holdout_days: int = 7, half_life_days: int = 28
) -> EvaluationResult:
    """Forecast hourly plays per level for the log's last ``holdout_days``, using earlier data.

    The forecast is the level's hour-of-day mean multiplied by a weekday factor shared by both
    levels. Daily weights decay exponentially with a half-life of ``half_life_days``. The baseline
    is each level's unweighted hourly mean.
    """
    counts = materialize(
        plays(events, "ts")
        .filter(F.col("level").isin(LEVELS))
        .groupBy("level", floor_div("ts", HOUR_MS).alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    day = floor_div("hour", 24)
    first_day, end_day = counts.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day) + 1)
    ).first()
    cutoff = end_day - holdout_days if first_day < end_day else end_day

    history = counts.filter(day < cutoff)
    holdout = _fill_missing_hours(counts, cutoff, end_day)
    forecasts = _with_forecast(
        holdout, history, first_day, cutoff, 0.5 ** (1 / half_life_days)
    )
    hourly_mean = F.try_divide(F.sum("actual"), F.lit(24 * (cutoff - first_day)))
    baselines = history.groupBy("level").agg(hourly_mean.alias("baseline"))
    eval_df = materialize(forecasts.join(baselines, "level", "left").fillna(0))

    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("actual"))) for name in ("forecast", "baseline")
    ]
    hour_start = from_epoch_ms(F.col("hour") * HOUR_MS).alias("hour_start")
    predictions = eval_df.select("level", hour_start, "actual", "forecast")
    return EvaluationResult(
        predictions, "mean absolute error in plays", *eval_df.agg(*mae_exprs).first()
    )


def _fill_missing_hours(counts: DataFrame, first_day: int, end_day: int) -> DataFrame:
    """Zero-fill hours with no plays. Returns two rows per hour, regardless of log size."""
    hours = counts.sparkSession.range(first_day * 24, end_day * 24).toDF("hour")
    grid = hours.withColumn("level", F.explode(F.lit(LEVELS)))
    return grid.join(counts, ["level", "hour"], "left").fillna({"actual": 0})


def _with_forecast(
    holdout: DataFrame, history: DataFrame, first_day: int, cutoff: int, decay: float
) -> DataFrame:
    """Add a ``forecast`` column based on exponentially weighted seasonal means.

    Weighted sums are aggregated over all of ``history``. Total weights are derived from the date
    range, so days with no plays still count.
    """

    def total_weight(n_days: Column, step_days: int) -> Column:
        ratio = decay**step_days
        return (1 - F.pow(F.lit(ratio), F.greatest(n_days, F.lit(0)))) / (1 - ratio)

    age = cutoff - 1 - floor_div("hour", 24)
    seasonal_cols = {
        "hour_of_day": F.pmod("hour", F.lit(24)),
        "weekday": F.pmod(age, F.lit(7)),
    }
    weighted = history.withColumns(
        {**seasonal_cols, "plays": F.col("actual") * F.pow(F.lit(decay), age)}
    )
    by_hour = weighted.groupBy("level", "hour_of_day").agg(
        F.sum("plays").alias("at_hour")
    )
    by_weekday = weighted.groupBy("weekday").agg(F.sum("plays").alias("on_weekday"))
    total = weighted.agg(F.sum("plays")).scalar()

    # Each weekday is encoded as the age in days of its latest occurrence before the cutoff.
    n_weeks = F.ceil((cutoff - first_day - F.col("weekday")) / 7)
    weekday_weight = F.pow(F.lit(decay), "weekday") * total_weight(n_weeks, 7)
    daily_mean = F.coalesce(
        F.try_divide(F.zeroifnull("on_weekday"), weekday_weight),
        F.try_divide(total, total_weight(F.lit(cutoff - first_day), 1)),
    )
    return (
        holdout.withColumns(seasonal_cols)
        .join(by_hour, ["level", "hour_of_day"], "left")
        .join(by_weekday, "weekday", "left")
        .withColumn("forecast", F.try_divide("at_hour", total) * daily_mean)
    )
