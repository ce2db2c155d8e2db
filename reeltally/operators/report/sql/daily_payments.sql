SELECT day, count(user_payment_id) AS payment_count
FROM ($window_payments) WHERE is_trial = 0 GROUP BY day
