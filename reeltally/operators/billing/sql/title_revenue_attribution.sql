WITH charges AS (
    SELECT user_id, date_trunc('month', payment_date)::DATE AS month, count(*) * $price AS amount
    FROM payments
    WHERE is_trial = 0 AND user_payment_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT user_id, title_id, date_trunc('month', day)::DATE AS month,
           minutes / sum(minutes) OVER (PARTITION BY user_id, date_trunc('month', day)) AS share
    FROM ($dated_playbacks) WHERE title_id IS NOT NULL AND play_end > play_start
)
SELECT month, title_id, sum(amount * coalesce(share, 1)) AS revenue
FROM charges LEFT JOIN shares USING (user_id, month) GROUP BY month, title_id
