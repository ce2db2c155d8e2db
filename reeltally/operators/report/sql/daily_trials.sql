SELECT day, count(user_payment_id) AS trial_count
FROM ($window_payments) WHERE is_trial = 1 GROUP BY day
