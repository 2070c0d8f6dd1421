"""Churn and upgrade propensity models.

A logistic regression is trained on point-in-time feature snapshots, each followed by its own label
window. All training label windows end by the cutoff, so no later data leaks into a prediction.

Snapshots are taken weekly, back to the start of the log. ``training_weeks`` can limit training to
the most recent ones, which also caps the number of training rows per user.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.models.evaluation import (
    EvaluationResult,
    NotConvergedError,
    epoch_day,
    get_holdout_start_day,
)
from playmart.operators.plays import (
    CANCEL_PAGE,
    DOWNGRADE_PAGE,
    OFFER_PAGE,
    PLAY_PAGE,
    UPGRADE_PAGE,
    plays,
)
from playmart.operators.relational import all_not_null
from playmart.scratch import materialize

_COUNTED_PAGES = {
    "plays": PLAY_PAGE,
    "offers": OFFER_PAGE,
    "upgrades": UPGRADE_PAGE,
    "downgrades": DOWNGRADE_PAGE,
    "cancellations": CANCEL_PAGE,
    "errors": "Error",
}
_MAX_ITERATIONS = 1000
_ROC_DIGITS = 5


def churn(
    events: DataFrame, horizon_days: int = 14, training_weeks: int | None = None
) -> EvaluationResult:
    """Predict each prior listener's ``probability`` of no plays in the log's last ``horizon_days``.

    Args:
        training_weeks: number of weekly snapshots to train on; defaults to all available.
    """
    cutoff = get_holdout_start_day(plays(events, "user_id"), horizon_days)
    snapshots = _build_feature_snapshots(events, cutoff, horizon_days, training_weeks)
    eligible = snapshots.filter(F.col("plays_before") > 0)
    labelled = eligible.withColumn("churned", F.col("plays_after") == 0)
    return _predict(labelled, cutoff, "plays_before", "churned")


def upgrade(
    events: DataFrame, horizon_days: int = 14, training_weeks: int | None = None
) -> EvaluationResult:
    """Predict each free user's ``probability`` of upgrading in the log's last ``horizon_days``.

    Args:
        training_weeks: number of weekly snapshots to train on; defaults to all available.
    """
    cutoff = get_holdout_start_day(events.filter(all_not_null("user_id")), horizon_days)
    snapshots = _build_feature_snapshots(events, cutoff, horizon_days, training_weeks)
    eligible = snapshots.filter(F.col("level") == "free")
    labelled = eligible.withColumn("upgraded", F.col("upgrades_after") > 0)
    return _predict(labelled, cutoff, "events_before", "upgraded")


def _build_feature_snapshots(
    events: DataFrame, cutoff: int, horizon_days: int, max_weeks: int | None
) -> DataFrame:
    """Build historical ``features`` and label-window counts per user and ``as_of`` day."""
    daily = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", epoch_day().alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.max(F.when(all_not_null("level"), F.struct("ts", "level"))).alias(
                "latest"
            ),
            *(
                F.count_if(F.col("page") == page).alias(n)
                for n, page in _COUNTED_PAGES.items()
            ),
        )
    )
    # Each user has one snapshot per week since their first event, and at most one row per day.
    last_training_day = cutoff - horizon_days
    n_weeks = F.ceil(
        (last_training_day - F.min("day").over(Window.partitionBy("user_id"))) / 7
    )
    n_weeks = F.greatest(F.least(n_weeks, F.lit(max_weeks)), F.lit(0))
    as_of = F.when(F.col("week") == 0, cutoff).otherwise(
        last_training_day - 7 * (F.col("week") - 1)
    )
    age = F.col("as_of") - F.col("day")
    is_past = age > 0
    in_horizon = age.between(1 - horizon_days, 0)

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    recency = F.min(F.when(is_past, age))
    tenure = F.max(F.when(is_past, age))
    active_days = F.count_if(is_past)
    level = F.max(F.when(is_past, F.col("latest")))["level"]
    feature_exprs = [
        recency,
        tenure,
        active_days,
        recency * active_days / tenure,
        (level.eqNullSafe("paid")).cast("int"),
        sum_if("offers", is_past) * 100 / (sum_if("events", is_past) + 20),
        *(sum_if(name, is_past) for name in _COUNTED_PAGES),
        *(F.count_if(age.between(1, lookback_days)) for lookback_days in (7, 14, 28)),
        *(sum_if(name, age.between(1, 14)) for name in ("plays", "offers")),
    ]
    return (
        daily.withColumn("n_weeks", n_weeks)
        .withColumn("week", F.explode(F.sequence(F.lit(0), "n_weeks")))
        .withColumn("as_of", as_of)
        .groupBy("user_id", "as_of")
        .agg(
            F.array(*map(F.log1p, feature_exprs)).alias("features"),
            level.alias("level"),
            sum_if("events", is_past).alias("events_before"),
            sum_if("plays", is_past).alias("plays_before"),
            sum_if("plays", in_horizon).alias("plays_after"),
            sum_if("upgrades", in_horizon).alias("upgrades_after"),
        )
    )


def _predict(
    labelled: DataFrame, cutoff: int, activity_col: str, label_col: str
) -> EvaluationResult:
    examples = materialize(
        labelled.select("user_id", "as_of", "features", activity_col, label_col)
    )
    vectors = examples.withColumn("features", array_to_vector("features"))
    label = F.col(label_col).cast("int").alias("label")
    train_df = vectors.filter(F.col("as_of") < cutoff).select("features", label)
    test_df = vectors.filter(F.col("as_of") == cutoff)

    n_examples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_positive < n_examples:
        model = LogisticRegression(
            regParam=0.01, tol=1e-4, maxIter=_MAX_ITERATIONS
        ).fit(train_df)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise NotConvergedError(f"the model of {label_col} did not converge")
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        # The training set has at most one class, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((n_positive + 1) / (n_examples + 2))
    scored = test_df.select(
        "user_id", activity_col, label_col, probability.alias("probability")
    )
    return EvaluationResult(
        scored,
        f"area under the ROC curve for {label_col}",
        compute_roc_auc(scored, label_col),
        0.5,
    )


def compute_roc_auc(predictions: DataFrame, label_col: str) -> float | None:
    """Compute ROC AUC: the chance that a positive row has a higher ``probability`` than a negative.

    Probabilities are rounded first to bound the number of rows in the global sort.
    """
    bins = predictions.groupBy(F.round("probability", _ROC_DIGITS).alias("step")).agg(
        F.count_if(label_col).cast("double").alias("yes"),
        F.count_if(~F.col(label_col)).alias("no"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    pair_counts = bins.withColumn("wins", F.col("yes") * negatives_below)
    return pair_counts.agg(
        F.try_divide(F.sum("wins"), F.sum("yes") * F.sum("no"))
    ).first()[0]
