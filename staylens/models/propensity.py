"""Predict which users will reach the first key action, as of one day after signup."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.event_types import min_event_time, as_flag, is_event_type
from staylens.models.labels import TargetEncoder
from staylens.models.logistic import fit_logistic
from staylens.operators.engagement import AsOf, filter_valid_events, last_day
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

FEATURE_WINDOW = timedelta(hours=24)
ACTIVATION_WINDOW = timedelta(days=14)
_SEGMENT_COLUMNS = ("plan", "channel")


def _select_eligible_users(
    users: DataFrame, events: DataFrame, end_date: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Select users who did not activate on their first day and whose activation window has closed."""

    def occurred_within(event_type: str, duration: timedelta) -> Column:
        return as_flag(
            min_event_time(event_type)
            <= min_event_time(vocabulary.signup) + F.lit(duration)
        )

    user_features = (
        filter_valid_events(events)
        .filter(is_event_type(*vocabulary.known_types))
        .groupBy("user_id")
        .agg(
            F.to_date(min_event_time(vocabulary.signup)).alias("started"),
            occurred_within(vocabulary.onboarding, FEATURE_WINDOW).alias(
                "onboarded_day_1"
            ),
            sum(
                occurred_within(name, FEATURE_WINDOW) for name in vocabulary.engagement
            ).alias("kinds_of_use"),
            occurred_within(vocabulary.key_action, FEATURE_WINDOW).alias(
                "activated_day_1"
            ),
            occurred_within(vocabulary.key_action, ACTIVATION_WINDOW).alias(
                "activated"
            ),
        )
        .withColumn("age", F.datediff(end_date, "started"))
    )
    eligible_users = user_features.filter(
        (F.col("activated_day_1") == 0) & (F.col("age") > ACTIVATION_WINDOW.days)
    )
    return eligible_users.join(users.select("user_id", *_SEGMENT_COLUMNS), "user_id")


def activation_propensity(
    users: DataFrame,
    events: DataFrame,
    scored_days: int = 180,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Predict the two-week activation probability of eligible signups from the last `scored_days` days.

    Features come only from account attributes and first-day activity. The model is trained on
    users whose activation window closed before the first scored user signed up.
    """
    candidates = materialize(
        _select_eligible_users(users, events, last_day(events, as_of), vocabulary)
    )
    is_training = F.col("age") > scored_days + ACTIVATION_WINDOW.days
    encoder = TargetEncoder(
        candidates.filter(is_training), _SEGMENT_COLUMNS, ["activated"]
    )
    candidates = encoder.attach(candidates)
    training_df = candidates.filter(is_training)
    onboarded = F.col("onboarded_day_1")
    has_engaged = as_flag(F.col("kinds_of_use") > 0)
    features = {
        "onboarded": onboarded,
        "has_used": has_engaged,
        "onboarded_and_used": onboarded * has_engaged,
        "kinds_of_use": F.col("kinds_of_use"),
        **encoder.features("activated"),
    }
    propensity = fit_logistic(training_df, features, "activated").probability(features)
    scoring_df = candidates.filter(F.col("age") <= scored_days)
    return scoring_df.select(
        "user_id", "onboarded_day_1", "activated", propensity.alias("propensity")
    )
