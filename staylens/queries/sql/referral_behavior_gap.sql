WITH members AS (
    SELECT channel,
           list(DISTINCT feature) FILTER (activity_date - signup_date BETWEEN 0 AND 6) AS tried
    FROM app_users
    LEFT JOIN ($engaged) USING (user_id)
    WHERE signup_date + 6 <= ($last_day)
    GROUP BY channel, user_id
), trials AS (
    SELECT *, unnest((
               SELECT list_distinct(flatten(list(tried))) FROM members WHERE channel = 'Referral'
           )) AS feature
    FROM members
), shares AS (
    SELECT channel, feature, count(*) FILTER (list_contains(tried, feature)) / count(*) AS part
    FROM trials
    GROUP BY channel, feature
)
SELECT own.channel, feature, own.part AS channel_share, referral.part AS referral_share,
       own.part / referral.part AS relative_use
FROM shares AS own
JOIN shares AS referral USING (feature)
WHERE referral.channel = 'Referral' AND own.channel IS DISTINCT FROM 'Referral'
