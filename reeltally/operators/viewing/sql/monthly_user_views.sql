-- The exact counts that the estimated heavy viewers are held to.
SELECT month, user_id, count(*) AS views,
       (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_views
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM ($dated_playbacks))
WHERE user_id IS NOT NULL
GROUP BY month, user_id
