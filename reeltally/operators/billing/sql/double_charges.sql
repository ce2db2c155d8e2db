SELECT user_id, payment_date::DATE AS day, count(DISTINCT user_payment_id) AS charges,
       first(user_payment_id ORDER BY payment_date, user_payment_id) AS first_payment_id,
       (charges - 1) * $price AS excess_amount
FROM payments
WHERE is_trial = 0 AND user_payment_id IS NOT NULL AND user_id IS NOT NULL
  AND payment_date IS NOT NULL
GROUP BY 1, 2 HAVING charges >= 2
