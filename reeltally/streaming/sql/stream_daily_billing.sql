SELECT day, trial_count, payment_count, payment_count * $price AS cash_in, cac
FROM (
    SELECT payment_date::DATE AS day,
           count(user_payment_id) FILTER (is_trial = 1) AS trial_count,
           count(user_payment_id) FILTER (is_trial = 0) AS payment_count
    FROM payments WHERE payment_date IS NOT NULL GROUP BY 1
)
LEFT JOIN ($daily_acquisition_cost) USING (day)
