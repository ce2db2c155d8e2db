-- The cases of the hazard model.
WITH paid AS (
    SELECT DISTINCT user_id, date_trunc('month', payment_date) AS month FROM payments
    WHERE is_trial = 0 AND user_id IS NOT NULL AND payment_date < date_trunc('month', DATE '$as_of')
), runs AS (
    SELECT user_id, month, row_number() OVER own AS tenure FROM paid
    WINDOW own AS (PARTITION BY user_id ORDER BY month)
    QUALIFY date_diff('month', min(month) OVER own, month) + 1 = tenure
), cases AS (
    SELECT *, tenure = max(tenure) OVER (PARTITION BY user_id) AS churns FROM runs
), plays AS (
    SELECT user_id, date_trunc('month', play_start) AS month, duration,
           date_diff('microsecond', play_start, play_end) / 6e7 AS minutes
    FROM activity JOIN ($longest_durations) USING (title_id)
    WHERE user_id IS NOT NULL AND play_end > play_start
), viewing AS (
    SELECT user_id, month, ln(1 + count(*)) AS views, ln(1 + avg(minutes)) AS session_minutes,
           avg(least(minutes / duration, 1)) AS completion
    FROM plays GROUP BY user_id, month
)
SELECT tenure, churns, coalesce(views, 0) AS views, coalesce(session_minutes, 0) AS session_minutes,
       coalesce(completion, 0) AS completion
FROM cases LEFT JOIN viewing USING (user_id, month)
WHERE month IN (SELECT month FROM plays)
    AND month < date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH
