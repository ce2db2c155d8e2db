WITH accounts AS (
    SELECT user_id, min(created_at)::DATE AS signup_day
    FROM users WHERE user_id IS NOT NULL GROUP BY user_id
), billing AS (
    SELECT user_id, max(payment_date)::DATE AS last_charge_day, count(*) AS charges
    FROM payments
    WHERE is_trial = 0 AND user_payment_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY user_id
), viewing AS (
    SELECT user_id, count(*) AS plays, sum(minutes) FILTER (minutes > 0) AS watched,
           max(day) AS last_watch_day,
           bool_or(day BETWEEN (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1 AND DATE '$as_of' - 1)
               AS watches
    FROM ($dated_playbacks) GROUP BY user_id
), paying AS (
    SELECT DISTINCT user_id, TRUE AS pays
    FROM ($window_payments) WHERE is_trial = 0 AND user_payment_id IS NOT NULL
)
SELECT user_id, signup_day, trial_day AS first_trial_day, last_charge_day,
       coalesce(charges, 0) * $price AS cash_in, coalesce(plays, 0) AS views,
       coalesce(watched, 0) AS minutes, last_watch_day,
       coalesce(pays, FALSE) AND NOT coalesce(watches, FALSE) AS dormant
FROM accounts
LEFT JOIN ($trial_outcomes) USING (user_id)
LEFT JOIN billing USING (user_id)
LEFT JOIN viewing USING (user_id)
LEFT JOIN paying USING (user_id)
