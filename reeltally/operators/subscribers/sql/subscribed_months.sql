-- Each month in which a user has a trial or a charge.
SELECT user_id, date_trunc('month', payment_date)::DATE AS month,
       bool_or(is_trial = 0) AS paid, bool_or(is_trial = 1) AS tried
FROM payments WHERE is_trial IN (0, 1) AND user_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1, 2
