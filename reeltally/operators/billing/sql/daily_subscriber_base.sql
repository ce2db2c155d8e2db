SELECT day, count(DISTINCT user_id) AS subscribers,
       count(DISTINCT user_id) FILTER (is_trial = 0) AS paid_subscribers,
       subscribers - paid_subscribers AS trial_subscribers
FROM ($covered_days) WHERE user_id IS NOT NULL AND day < DATE '$as_of' GROUP BY day
