WITH periods AS (
    SELECT user_id, payment_date::DATE AS period_start, bool_and(is_trial = 1) AS after_trial
    FROM payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND is_trial IN (0, 1)
    GROUP BY ALL
), followed AS (
    SELECT user_id, period_start, (period_start + INTERVAL 1 MONTH)::DATE AS due_day, after_trial,
           lead(period_start) OVER (PARTITION BY user_id ORDER BY period_start) AS returned_day
    FROM periods
)
SELECT * FROM followed
WHERE due_day + 5 < DATE '$as_of' AND (returned_day IS NULL OR returned_day > due_day + 5)
