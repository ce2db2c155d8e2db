WITH accounts AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort FROM users GROUP BY user_id
), days AS (
    SELECT user_id, payment_date::DATE AS payment_day, cohort,
           count(*) AS payment_rows,
           count(*) FILTER (is_trial = 1) AS trial_rows,
           count(*) FILTER (is_trial = 0) AS charge_rows
    FROM payments JOIN accounts USING (user_id)
    WHERE payment_date IS NOT NULL GROUP BY ALL
)
SELECT user_id, payment_day, cohort,
       min(payment_day) OVER own AS first_payment_day,
       (payment_day - lag(payment_day) OVER own)::INTEGER AS days_since_previous,
       payment_rows, trial_rows, charge_rows
FROM days WINDOW own AS (PARTITION BY user_id ORDER BY payment_day)
