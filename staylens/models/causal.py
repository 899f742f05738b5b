"""Estimate the causal effect of early onboarding on retention."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.event_types import as_flag
from staylens.models.labels import TargetEncoder
from staylens.models.logistic import fit_logistic
from staylens.operators.comparisons import SECOND_MONTH, count_active_days_after_signup
from staylens.operators.engagement import (
    AsOf,
    last_day,
    aggregate_per_user,
    user_months,
)
from staylens.operators.shaping import union_by_name
from staylens.sources.scratch import materialize, run_concurrently
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary

EARLY_ONBOARDING_WINDOW = timedelta(hours=24)
_Z_95 = 1.96
# Clip propensity scores this far from 0 and 1 so that no single user dominates a channel.
_OVERLAP_THRESHOLD = 0.02


def _build_study_population(
    users: DataFrame, events: DataFrame, end_date: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Return treatment, outcome and covariates for users with a fully observed second month."""
    accounts = users.select("user_id", "signup_date", *SEGMENTS)
    accounts_with_age = accounts.withColumn("age", F.datediff(end_date, "signup_date"))
    onboarded_time = F.min("onboarded_time")
    outcome_window_start = F.date_add("signup_date", SECOND_MONTH[0])
    population = aggregate_per_user(
        accounts_with_age.filter(F.col("age") >= SECOND_MONTH[1]),
        user_months(events, vocabulary),
        has_signup=F.count("signup_time") > 0,
        early=as_flag(
            onboarded_time <= F.min("signup_time") + F.lit(EARLY_ONBOARDING_WINDOW)
        ),
        onboarded_in_time=as_flag(F.to_date(onboarded_time) < outcome_window_start),
        retained=as_flag(F.sum(count_active_days_after_signup(SECOND_MONTH)) > 0),
    )
    return population.filter("has_signup").drop("user_id", "has_signup")


def _estimate_effects(members: DataFrame, compared_with: str) -> DataFrame:
    treated = F.col("early")
    retained = F.col("retained")
    encoder = TargetEncoder(members, SEGMENTS, ["early", "retained"])
    members = encoder.attach(members)
    signup_features = {
        "quarters_old": F.floor(F.col("age") / 91),
        "weekend_signup": as_flag(F.weekday("signup_date") >= 5),
    }
    propensity_features = {**signup_features, **encoder.features("early")}
    covariates = {**propensity_features, **encoder.features("retained")}
    propensity = fit_logistic(members, propensity_features, "early").probability(
        propensity_features
    )
    outcome_model = fit_logistic(members, {**covariates, "early": treated}, "retained")
    predictions = members.withColumns(
        {
            "chance": F.least(
                F.greatest(propensity, F.lit(_OVERLAP_THRESHOLD)),
                F.lit(1 - _OVERLAP_THRESHOLD),
            ),
            "if_early": outcome_model.probability({**covariates, "early": F.lit(1)}),
            "if_not": outcome_model.probability({**covariates, "early": F.lit(0)}),
        }
    )
    propensity = F.col("chance")
    pred_treated = F.col("if_early")
    pred_control = F.col("if_not")
    correction = F.when(treated == 1, (retained - pred_treated) / propensity).otherwise(
        (pred_control - retained) / (1 - propensity)
    )
    aipw_score = pred_treated - pred_control + correction
    raw_difference = F.avg(F.when(treated == 1, retained)) - F.avg(
        F.when(treated == 0, retained)
    )
    has_both_groups = raw_difference.isNotNull()
    return predictions.groupBy("channel").agg(
        F.lit(compared_with).alias("compared_with"),
        F.lit(compared_with == "late_onboarders").alias("is_answer"),
        F.sum(treated).alias("early_users"),
        F.sum(1 - treated).alias("other_users"),
        raw_difference.alias("raw_difference"),
        F.when(has_both_groups, F.avg(aipw_score)).alias("effect"),
        F.when(has_both_groups, F.stddev(aipw_score) / F.sqrt(F.count("*"))).alias(
            "standard_error"
        ),
    )


def onboarding_causal_effect(
    users: DataFrame,
    events: DataFrame,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Estimate the per-channel effect of onboarding within 24 hours on retention in days 30 to 59.

    The estimator is doubly robust (augmented inverse propensity weighting, AIPW) and adjusts only
    for pre-treatment covariates: channel, plan, country and signup timing.

    Each channel has two rows. The primary estimate, flagged by `is_answer`, isolates the effect of
    timing by using `late_onboarders` (users who onboard later in their first month) as the control
    group. `all_others` includes users who never onboard, so it is confounded by their unobserved
    lower motivation and serves only as an upper reference. The estimate is null for a channel that
    lacks either treated or control users.
    """
    population = materialize(
        _build_study_population(users, events, last_day(events, as_of), vocabulary)
    )
    onboarders = population.filter(F.col("early") + F.col("onboarded_in_time") > 0)
    tasks = [
        partial(_estimate_effects, onboarders, "late_onboarders"),
        partial(_estimate_effects, population, "all_others"),
    ]
    effect = F.col("effect")
    margin = _Z_95 * F.col("standard_error")
    metrics = {
        "raw_difference": F.col("raw_difference"),
        "effect": effect,
        "standard_error": F.col("standard_error"),
        "effect_low": effect - margin,
        "effect_high": effect + margin,
    }
    estimates = union_by_name(*run_concurrently(users.sparkSession, tasks))
    return estimates.withColumns(
        {name: F.round(value, 6) for name, value in metrics.items()}
    )
