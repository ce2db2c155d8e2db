SELECT grain, date_trunc(grain, day)::DATE AS period_start,
       count(user_payment_id) FILTER (is_trial = 1) AS trial_count,
       count(user_payment_id) FILTER (is_trial = 0) AS payment_count,
       payment_count * $price AS cash_in,
       count(DISTINCT payer) AS paying_users,
       count(play_start) AS views,
       count(DISTINCT viewer) AS viewers,
       avg(minutes) AS avg_session_time
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM ($billing_and_viewing_rows))
GROUP BY 1, 2
