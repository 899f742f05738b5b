"""Predict which recently active users will become inactive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.functions.day_masks import (
    count_active_days,
    last_day_in_mask,
    day_mask_agg,
    truncate_mask,
)
from staylens.functions.event_types import min_event_time, as_flag, is_event_type
from staylens.functions.rates import zero_if_null
from staylens.models.labels import TargetEncoder
from staylens.models.logistic import fit_logistic
from staylens.operators.engagement import (
    AsOf,
    filter_valid_events,
    collect_log_end_date,
    filter_as_of,
)
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_SEGMENT_COLUMNS = ("plan", "channel")


def _build_snapshots(
    users: DataFrame,
    events: DataFrame,
    cutoffs: Column,
    horizon: int,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Build point-in-time features and the `lapsed` label for recently active users per cutoff."""
    event_date = F.to_date("event_time")
    user_months = (
        filter_valid_events(events)
        .filter(
            is_event_type(
                *vocabulary.engagement, vocabulary.churn, vocabulary.key_action
            )
        )
        .groupBy("user_id", month_start("event_time").alias("activity_month"))
        .agg(
            day_mask_agg(
                F.when(is_event_type(*vocabulary.engagement), event_date)
            ).alias("day_mask"),
            day_mask_agg(F.when(is_event_type(vocabulary.churn), event_date)).alias(
                "churn_mask"
            ),
            F.to_date(min_event_time(vocabulary.key_action)).alias("key_action_date"),
        )
    )
    cutoff = F.col("cutoff")

    def sum_active_days(start_offset: int, end_offset: int) -> Column:
        return F.sum(
            count_active_days(
                F.date_add(cutoff, start_offset), F.date_add(cutoff, end_offset)
            )
        )

    last_active_date = F.max(last_day_in_mask(truncate_mask(cutoff)))
    last_churn_date = F.max(last_day_in_mask(truncate_mask(cutoff, "churn_mask")))
    return (
        user_months.repartition("user_id")
        .join(users, "user_id")
        .select("*", F.posexplode(cutoffs).alias("snapshot", "cutoff"))
        .groupBy("user_id", "signup_date", *_SEGMENT_COLUMNS, "snapshot", "cutoff")
        .agg(
            F.datediff(cutoff, last_active_date).alias("idle_days"),
            sum_active_days(-13, 0).alias("fortnight_days"),
            sum_active_days(1 - horizon, 0).alias("recent_days"),
            sum_active_days(1 - 3 * horizon, -horizon).alias("earlier_days"),
            as_flag(last_churn_date >= last_active_date).alias("has_churned"),
            as_flag(F.min("key_action_date") <= cutoff).alias("has_key_action"),
            as_flag(sum_active_days(1, horizon) == 0).alias("lapsed"),
        )
        .filter(F.col("recent_days") > 0)
    )


def _behaviour_features() -> dict[str, Column]:
    tenure = F.greatest(zero_if_null(F.datediff("cutoff", "signup_date")), F.lit(0))
    count_columns = ("idle_days", "fortnight_days", "recent_days", "earlier_days")
    return {
        **{f"log_{name}": F.log1p(name) for name in count_columns},
        "idle_weeks": F.col("idle_days") / 7,
        "tenure_doublings": F.floor(F.log2(tenure + 1)),
        "has_churned": F.col("has_churned"),
        "has_key_action": F.col("has_key_action"),
    }


def churn_risk(
    users: DataFrame,
    events: DataFrame,
    horizon: int = 45,
    backtest: bool = True,
    training_periods: int = 4,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Predict each user's probability of having no activity in the `horizon` days after a cutoff.

    Only users active in the `horizon` days up to the cutoff are scored. With `backtest`, the cutoff
    is `horizon` days before the end of the log and the output includes the observed `lapsed` label
    alongside `risk`; otherwise the cutoff is the end of the log. To avoid leakage, the model is
    trained only on earlier cutoffs whose outcomes were known by the scoring cutoff.

    `training_periods` limits the training set to all active users at that many earlier cutoffs,
    spaced `horizon` days apart. Their features are still computed from the full history.
    """
    cutoff = F.date_sub(collect_log_end_date(events, as_of), horizon if backtest else 0)
    cutoffs = F.array(
        *[F.date_sub(cutoff, horizon * lag) for lag in range(training_periods + 1)]
    )
    observed_events = filter_as_of(events, as_of)
    snapshots = materialize(
        _build_snapshots(users, observed_events, cutoffs, horizon, vocabulary)
    )
    is_training = F.col("snapshot") > 0
    encoder = TargetEncoder(snapshots.filter(is_training), _SEGMENT_COLUMNS, ["lapsed"])
    snapshots = encoder.attach(snapshots)
    train_df = snapshots.filter(is_training)
    features = {**_behaviour_features(), **encoder.features("lapsed")}
    risk = (
        fit_logistic(train_df, features, "lapsed").probability(features).alias("risk")
    )
    predictions = snapshots.filter(F.col("snapshot") == 0).select(
        "user_id", "idle_days", "lapsed", risk
    )
    return predictions if backtest else predictions.drop("lapsed")
