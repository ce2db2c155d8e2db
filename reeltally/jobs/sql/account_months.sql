WITH accounts AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort FROM users GROUP BY user_id
), paid AS (
    SELECT user_id, date_trunc('month', payment_date)::DATE AS month,
           count(*) FILTER (is_trial = 1) AS trial_rows,
           count(*) FILTER (is_trial = 0) AS charge_rows
    FROM payments WHERE is_trial IN (0, 1) AND payment_date IS NOT NULL GROUP BY ALL
), watched AS (
    SELECT user_id, date_trunc('month', play_start)::DATE AS month,
           count(DISTINCT play_start::DATE) AS viewing_days, count(*) AS views,
           sum(greatest(date_diff('microsecond', play_start, play_end), 0)) / 6e7 AS minutes
    FROM activity WHERE play_start IS NOT NULL GROUP BY ALL
), months AS (
    SELECT * FROM paid FULL JOIN watched USING (user_id, month)
), judged AS (
    SELECT *, CASE
        WHEN charge_rows > 0 THEN if(views > 0, 'paying', 'idle')
        WHEN trial_rows > 0 THEN 'trial'
        WHEN EXISTS (
            FROM paid WHERE user_id = months.user_id AND month = months.month - INTERVAL 1 MONTH
        ) THEN 'ending'
        ELSE 'unpaid'
    END AS status
    FROM months
), runs AS (
    SELECT *, 12 * year(month) + month(month)
              - row_number() OVER (PARTITION BY user_id, status ORDER BY month) AS run
    FROM judged
)
SELECT user_id, month, cohort,
       coalesce(trial_rows, 0) AS trial_rows, coalesce(charge_rows, 0) AS charge_rows,
       coalesce(viewing_days, 0) AS viewing_days, coalesce(views, 0) AS views,
       coalesce(minutes, 0) AS minutes, status,
       if(status = 'idle', row_number() OVER own_run, 0)::INTEGER AS idle_months
FROM runs JOIN accounts USING (user_id)
WINDOW own_run AS (PARTITION BY user_id, status, run ORDER BY month)
