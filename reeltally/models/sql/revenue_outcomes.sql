-- The users that revenue prediction scores, what they paid, and the rule it must beat: everyone
-- subscribed in the last month pays for three more, and nobody else pays.
SELECT user_id,
       $price * count(user_payment_id) FILTER (is_trial = 0 AND months_ago BETWEEN 1 AND 3)
           AS actual_revenue,
       if(bool_or(months_ago = 4), 3 * $price, 0) AS rule
FROM (SELECT *, date_diff('month', payment_date::DATE, DATE '$as_of') AS months_ago FROM payments)
WHERE is_trial IN (0, 1) AND user_id IS NOT NULL
GROUP BY user_id HAVING max(months_ago) > 3
