WITH states AS (
    SELECT user_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, plan FROM app_users
    UNION ALL
    SELECT user_id, changed_at, is_deleted, plan
    FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT *
    FROM states
    WINDOW history AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER history
            OR plan IS DISTINCT FROM lag(plan) OVER history
)
SELECT user_id, (count(*) FILTER (NOT is_deleted) OVER history)::INT AS period_no, plan,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
