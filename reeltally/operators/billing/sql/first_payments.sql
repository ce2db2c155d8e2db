SELECT user_id, min(payment_date)::DATE AS first_payment_day
FROM payments WHERE user_id IN (SELECT user_id FROM users) GROUP BY user_id
