"""A dense user-month panel and a heuristic score of expected activity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import ascending_sequence, months_apart
from staylens.functions.event_types import as_flag
from staylens.functions.rates import lookup_by_label, zero_if_null
from staylens.operators.cohorts import OFFSET_COLUMN, assign_signup_cohorts
from staylens.operators.engagement import (
    AsOf,
    is_active_month,
    last_day,
    aggregate_per_user,
    filter_as_of,
    user_months,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

PANEL_COLUMNS = ("user_id", "activity_month", OFFSET_COLUMN, "is_active")

# Additive lifts to expected monthly activity, by plan and by acquisition channel.
PLAN_LIFTS = {"Free": -0.05, "Starter": 0.05, "Pro": 0.11}
CHANNEL_LIFTS = {
    "Referral": 0.08,
    "Organic Search": 0.03,
    "Email": 0.01,
    "Paid Search": -0.04,
    "Social": -0.06,
}


@dataclass(frozen=True)
class ScoreModel:
    """Expected activity: exponential decay with tenure, plus lifts, clamped to [lowest, highest].

    The key-action lift is added after clamping. Labels without a configured lift contribute 0.
    """

    amplitude: float = 0.82
    decay: float = 0.22
    lowest: float = 0.06
    highest: float = 0.94
    key_action_lift: float = 0.06
    plan_lifts: Mapping[str, float] = field(default_factory=PLAN_LIFTS.copy)
    channel_lifts: Mapping[str, float] = field(default_factory=CHANNEL_LIFTS.copy)

    def score(self) -> Column:
        """Return the score expression for a panel with `plan`, `channel` and `has_key_action`."""
        base_score = (
            self.amplitude * F.exp(-self.decay * F.col(OFFSET_COLUMN))
            + lookup_by_label("plan", self.plan_lifts)
            + lookup_by_label("channel", self.channel_lifts)
        )
        clamped_score = F.least(
            F.greatest(base_score, F.lit(self.lowest)), F.lit(self.highest)
        )
        return clamped_score + self.key_action_lift * F.col("has_key_action")


def build_detailed_panel(
    users: DataFrame,
    events: DataFrame,
    user_cols: Sequence[str] = (),
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the panel with `has_churn_event`, `has_key_action` and `user_cols` from `users`.

    Each user's active and churn months are first collected into arrays, whose size is bounded by
    the number of calendar months. The dense rows are exploded last, so they are never shuffled.
    """
    end_date = last_day(events, as_of)
    month_offset = months_apart("activity_month", "cohort_month")
    histories = aggregate_per_user(
        assign_signup_cohorts(
            users.filter(F.col("signup_date") <= end_date), user_cols
        ),
        user_months(filter_as_of(events, as_of), vocabulary),
        active_offsets=F.collect_list(F.when(is_active_month(), month_offset)),
        churn_offsets=F.collect_list(F.when(F.col("churned") == 1, month_offset)),
        has_key_action=zero_if_null(F.max("first_key_action")),
    ).withColumn("tenure", months_apart(end_date, "cohort_month"))
    return histories.withColumn(
        OFFSET_COLUMN, F.explode(ascending_sequence(0, F.col("tenure")))
    ).select(
        "user_id",
        F.add_months("cohort_month", OFFSET_COLUMN).alias("activity_month"),
        OFFSET_COLUMN,
        as_flag(F.array_contains("active_offsets", F.col(OFFSET_COLUMN))).alias(
            "is_active"
        ),
        as_flag(F.array_contains("churn_offsets", F.col(OFFSET_COLUMN))).alias(
            "has_churn_event"
        ),
        "has_key_action",
        (F.col("tenure") - F.col(OFFSET_COLUMN)).alias("months_ago"),
        *user_cols,
    )


def user_month_panel(
    users: DataFrame,
    events: DataFrame,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one row per registered user and month from signup to the end of the log, active or not."""
    return build_detailed_panel(users, events, (), as_of, vocabulary).select(
        *PANEL_COLUMNS
    )


def retention_score(
    users: DataFrame,
    events: DataFrame,
    model: ScoreModel | None = None,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the panel with observed activity and the expected activity score from `model`."""
    panel = build_detailed_panel(users, events, ("plan", "channel"), as_of, vocabulary)
    return panel.select(*PANEL_COLUMNS, (model or ScoreModel()).score().alias("score"))
