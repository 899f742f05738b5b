-- The constants are the defaults of the score model: decay curve, plan and channel lifts, limits.
SELECT user_id, activity_month, months_since_signup, is_active,
       least(0.94, greatest(0.06,
           0.82 * exp(-0.22 * months_since_signup)
           + CASE plan WHEN 'Free' THEN -0.05 WHEN 'Starter' THEN 0.05 WHEN 'Pro' THEN 0.11 ELSE 0 END
           + CASE channel WHEN 'Referral' THEN 0.08 WHEN 'Organic Search' THEN 0.03
                          WHEN 'Email' THEN 0.01 WHEN 'Paid Search' THEN -0.04
                          WHEN 'Social' THEN -0.06 ELSE 0 END
       )) + 0.06 * first_key_action AS score
FROM ($user_month_panel)
JOIN ($user_stages) USING (user_id)
