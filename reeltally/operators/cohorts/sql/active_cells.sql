-- The cells of the retention table that have an active user.
SELECT date_trunc('month', created_at)::DATE AS cohort,
       date_trunc('month', payment_date)::DATE AS payment_month,
       count(DISTINCT user_id) AS active_users
FROM payments JOIN users USING (user_id)
WHERE created_at IS NOT NULL AND payment_date IS NOT NULL
GROUP BY ALL
