WITH visits AS (
    SELECT user_id, feature, activity_date - signup_date AS day
    FROM app_users
    LEFT JOIN ($engaged) USING (user_id)
    WHERE signup_date + 59 <= ($last_day)
), members AS (
    SELECT user_id, count(*) FILTER (day BETWEEN 30 AND 59) > 0 AS retained FROM visits GROUP BY user_id
), habits AS (
    SELECT user_id, feature, unnest(range(1, least(count(DISTINCT day), 3) + 1))::INT AS min_days
    FROM visits
    WHERE feature IS NOT NULL AND day BETWEEN 0 AND 6
    GROUP BY user_id, feature
), counts AS (
    SELECT feature, min_days, count(*) AS adopters, count(*) FILTER (retained) AS stayed,
           (SELECT count(*) FROM members) - count(*) AS rest,
           (SELECT count(*) FROM members WHERE retained) - count(*) FILTER (retained) AS rest_stayed
    FROM habits
    JOIN members USING (user_id)
    GROUP BY feature, min_days
)
SELECT feature, min_days, adopters,
       (20000 * stayed // nullif(adopters, 0) + 1) // 2 / 1e4 AS adopter_retention,
       (20000 * rest_stayed // nullif(rest, 0) + 1) // 2 / 1e4 AS other_retention
FROM counts
