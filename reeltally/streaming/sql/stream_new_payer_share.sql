SELECT payment_date::DATE AS day, count(DISTINCT user_id) AS paying_users,
       count(DISTINCT user_id) FILTER (payment_date::DATE = first_payment_day) AS new_paying_users,
       round_even(new_paying_users / paying_users * 100 * 100, 0) / 100 AS new_payer_share
FROM payments JOIN ($first_payments) USING (user_id)
WHERE payment_date IS NOT NULL GROUP BY 1
