SELECT t.user_id, t.payment_date::DATE AS trial_day, c.payment_date::DATE AS paid_day,
       count(*) AS pairs
FROM payments t
JOIN payments c
    ON c.user_id = t.user_id AND c.payment_date::DATE = (t.payment_date + INTERVAL 1 MONTH)::DATE
WHERE t.is_trial = 1 AND c.is_trial = 0 AND c.user_payment_id IS NOT NULL
GROUP BY ALL
