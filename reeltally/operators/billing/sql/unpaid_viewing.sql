WITH cover AS (
    SELECT DISTINCT user_id, payment_date::DATE AS first_day FROM payments WHERE is_trial IN (0, 1)
)
SELECT day, count(*) AS views, count(*) FILTER (unpaid) AS unpaid_views,
       count(DISTINCT user_id) FILTER (unpaid) AS unpaid_viewers,
       unpaid_views / views AS unpaid_share
FROM (
    SELECT day, user_id, NOT EXISTS (
        SELECT 1 FROM cover c
        WHERE c.user_id = a.user_id AND day >= first_day AND day < first_day + INTERVAL 1 MONTH
    ) AS unpaid
    FROM ($dated_playbacks) a WHERE user_id IS NOT NULL
)
GROUP BY day
