"""Product analytics on Spark: active users, cohort retention, churn and activation funnels."""

from staylens.vocabulary import Vocabulary

__all__ = ["Vocabulary"]
