WITH cutoff AS (
    SELECT date_trunc('month', max(received_at)) FROM app_events
), early_events AS (
    FROM app_events WHERE received_at < (FROM cutoff)
), early_updates AS (
    FROM user_updates WHERE changed_at < (FROM cutoff)
), early_users AS (
    WITH user_updates AS (FROM early_updates) FROM ($merge_user_updates)
), final_users AS (
    FROM ($merge_user_updates)
), early AS (
    WITH app_events AS (FROM early_events), app_users AS (FROM early_users) FROM ($key_figures)
), final AS (
    WITH app_users AS (FROM final_users) FROM ($key_figures)
)
SELECT table_name, row_key, early.value AS value_before, final.value AS value_after
FROM early
FULL JOIN final USING (table_name, row_key)
