WITH series AS (SELECT activity_date, dau FROM ($rolling_active_users)),
baselines AS (
    SELECT today.activity_date, today.dau,
           median(past.dau::DOUBLE) AS expected_dau, mad(past.dau::DOUBLE) AS spread
    FROM series AS today
    JOIN series AS past ON today.activity_date - past.activity_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, abs(dau - expected_dau) > 5 * greatest(spread, sqrt(expected_dau), 1) AS is_anomaly
FROM baselines
