"""The inputs and the four core reports as named relations for SQL users."""

from pyspark.sql import DataFrame

from staylens.operators import activity, churn, cohorts, funnel
from staylens.operators.engagement import is_active_month
from staylens.operators.kpis import build_user_month_summary
from staylens.sources import schemas
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MONTHLY_OVERVIEW_SQL = """
WITH peaks AS (
    SELECT activity_month, max(dau) AS peak_dau FROM stickiness GROUP BY activity_month
), signups AS (
    SELECT trunc(signup_date, 'month') AS activity_month, count(*) AS new_users
    FROM app_users
    GROUP BY trunc(signup_date, 'month')
), second_months AS (
    SELECT cohort_month AS activity_month, retention_rate AS month_1_retention
    FROM cohort_retention
    WHERE months_since_signup = 1
)
SELECT activity_month, active_users, peak_dau, coalesce(new_users, 0) AS new_users, churn_rate,
       month_1_retention
FROM monthly_churn
LEFT JOIN peaks USING (activity_month)
LEFT JOIN signups USING (activity_month)
LEFT JOIN second_months USING (activity_month)
"""


def register_views(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> list[str]:
    """Register, or refresh, the session's views and return their names.

    The log is summarised once here, so queries on the reports do not scan it again.
    """
    users = schemas.enforce_schema(users, schemas.USERS, "users")
    events = schemas.enforce_schema(events, schemas.EVENTS, "events")
    ledger = build_user_month_summary(events, vocabulary)
    stages = funnel.join_stage_flags(
        users.select("user_id", "channel"), ledger, vocabulary
    )
    views = {
        "app_users": users,
        "app_events": events,
        "stickiness": activity.build_daily_series(ledger),
        "cohort_retention": cohorts.retention_from_activity(
            users, ledger.filter(is_active_month())
        ),
        "monthly_churn": churn.build_churn_series(ledger),
        "funnel_by_segment": funnel.build_wide_funnel(stages, "channel"),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
