"""Predict which chatters will give a gift in the coming week."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.viewers import build_user_events
from roomtide.functions.clock import DAY_SECONDS
from roomtide.models.holdout import WEEK_SECONDS
from roomtide.workspace import materialize

# A fixed lookback window keeps features consistent between training and inference.
LOOK_BACK_DAYS = 14

_FEATURES = (
    "log1p(chats)",
    "log1p(chat_days)",
    "log1p(days_since_chat)",
    "log1p(gifts)",
    "log1p(gift_days)",
    "log1p(days_since_gift)",
    "double(gifts > 0)",
    "log1p(days_known)",
)


def predict_gifter_propensity(
    chats: DataFrame,
    gifts: DataFrame,
    cutoff: int,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return ``(uid, probability, gave)`` per user who chatted before ``cutoff`` (epoch seconds).

    Trains a logistic regression on features as of one week before the cutoff, labelled by gifting
    in that week, then scores features as of the cutoff. No data from the cutoff onward leaks into
    ``probability``. ``gave`` is the evaluation label for the week after the cutoff.
    """
    train_cutoff = cutoff - WEEK_SECONDS
    features_df = materialize(
        _build_user_features(
            build_user_events(chats, gifts), look_back_days, train_cutoff, cutoff
        )
    )
    intercept, *weights = _fit_logistic_regression(
        features_df.filter(f"cut = {train_cutoff}")
    )
    # Round to six decimals to remove summation-order noise and keep results reproducible.
    terms = [
        f"{weight:.6f}D * {feature}" for weight, feature in zip(weights, _FEATURES)
    ]
    log_odds = " + ".join([f"{intercept:.6f}D", *terms])
    return features_df.filter(f"cut = {cutoff}").selectExpr(
        "uid", f"1 / (1 + exp(-({log_odds}))) AS probability", "gave"
    )


def _fit_logistic_regression(features_df: DataFrame) -> list[float]:
    """Fit the model and return the intercept followed by the feature weights."""
    num_examples, num_gifters = features_df.selectExpr(
        "count(*)", "count_if(gave)"
    ).first()
    if num_gifters in (0, num_examples):
        # Fall back to a smoothed base rate if the training set is empty or has a single class.
        return [math.log((num_gifters + 1) / (num_examples - num_gifters + 1))]
    train_df = features_df.select(
        array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        F.expr("double(gave) AS label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)
    return [model.intercept, *model.coefficients]


def _build_user_features(
    events: DataFrame, look_back_days: int, *cutoffs: int
) -> DataFrame:
    """Build lookback features and a next-week gift label per cutoff and user with a prior chat."""
    daily_activity = (
        events.filter("sent_at IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{cutoff}L' for cutoff in cutoffs)})) AS cut",
        )
        .groupBy(
            "cut",
            "uid",
            F.expr(f"-floor((unix_seconds(sent_at) - cut) / {DAY_SECONDS}) AS ago"),
        )
        .agg(F.expr("sum(chats) AS day_chats"), F.expr("sum(gifts) AS day_gifts"))
    )
    in_window = f"ago BETWEEN 1 AND {look_back_days}"
    default_recency_days = look_back_days + 1
    agg_exprs = [
        "bool_or(ago >= 1 AND day_chats > 0) AS had_chatted",
        "bool_or(ago BETWEEN -6 AND 0 AND day_gifts > 0) AS gave",
        f"least(max(ago), {look_back_days}) AS days_known",
    ]
    for event_type in ("chat", "gift"):
        is_active = f"{in_window} AND day_{event_type}s > 0"
        agg_exprs += [
            f"sum(if({in_window}, day_{event_type}s, 0)) AS {event_type}s",
            f"count_if({is_active}) AS {event_type}_days",
            f"min(if({is_active}, ago, {default_recency_days})) AS days_since_{event_type}",
        ]
    return (
        daily_activity.groupBy("cut", "uid")
        .agg(*map(F.expr, agg_exprs))
        .filter("had_chatted")
    )
